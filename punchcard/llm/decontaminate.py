"""Benchmark decontamination: spaced-seed hashing with substitution-tolerant verification.

A seed looks at some positions of a word window and ignores the others, so a
window still matches after ignored words were replaced. Windows of benchmark
items and of training texts meet on hashed seeds. Each meeting lays the item
over the text at one offset; there its words are compared one by one. Words
inserted or left out shift what follows, so offsets close to each other count
together. All of it is built from Spark's own functions, and only hashes and
positions are joined: a text's cost grows with its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.tables import read_table, stored

# A seed looks at window positions 0, 1, 6 and one of MIDDLES. Wherever a quarter
# of 18 or more words is replaced, one of the seeds still fits somewhere.
WINDOW = 7
MIDDLES = (3, 4, 5)
SIMILARITY = 0.75
# Seeds of the benchmark up to this many go to every executor; more are joined by shuffle.
BROADCAST_SEEDS = 100_000

# Two hashes stand for a text, so that rows without an id, or with one id, are told apart.
TEXT = ["text_a", "text_b"]


def word_array(text: Column) -> Column:
    """Hashed words of a text: runs of letters and digits in lower case."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def text_key() -> list[Column]:
    """The columns ``TEXT`` of a row's text."""
    return [F.xxhash64(F.lit(k), "text").alias(name) for k, name in enumerate(TEXT)]


def starts(window: int) -> Column:
    """Every place of ``words`` at which a window of that many words begins."""
    return F.explode(F.when(F.size("words") >= window, F.sequence(F.lit(0), F.size("words") - window)))


def windows(texts: DataFrame, *kept: str) -> DataFrame:
    """Every window by its start ``at``: hash of the positions that all seeds share, and the seeds' own words."""
    found = texts.select(*kept, "words", starts(WINDOW).alias("at"))
    shared = [F.get("words", F.col("at") + k) for k in (0, 1, WINDOW - 1)]
    own = [F.get("words", F.col("at") + k).alias(f"word_{k}") for k in MIDDLES]
    return found.select(*kept, "at", F.xxhash64(*shared).alias("anchor"), *own)


def seeds(found: DataFrame, *kept: str) -> DataFrame:
    """One row per window and seed, with the seed's hash."""
    return found.select(*kept, "at", F.explode(F.array(*[F.xxhash64(F.lit(k), "anchor", f"word_{k}") for k in MIDDLES])).alias("seed"))


def seed_offsets(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Where items of a window or more may lie: ``TEXT``, item_id, and the text's place ``start`` of the first word."""
    item_windows = windows(items, "item_id")
    item_seeds = seeds(item_windows, "item_id").withColumnRenamed("at", "item_at")
    anchors = item_windows.select("anchor").distinct()
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds, anchors = F.broadcast(item_seeds), F.broadcast(anchors)
    near = windows(texts, *TEXT).join(anchors, "anchor", "left_semi")
    return seeds(near, *TEXT).join(item_seeds, "seed").select(*TEXT, "item_id", (F.col("at") - F.col("item_at")).alias("start"))


def short_offsets(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """The same for items shorter than a window, which have to be there word for word; None without such items."""
    short = items.filter((F.size("words") > 0) & (F.size("words") < WINDOW))
    found = None
    for (size,) in short.select(F.size("words")).distinct().collect():  # fewer than WINDOW rows
        wanted = short.filter(F.size("words") == size).select("item_id", F.xxhash64("words").alias("whole"))
        here = texts.select(*TEXT, "words", starts(size).alias("start"))
        here = here.select(*TEXT, F.xxhash64(F.slice("words", F.col("start") + 1, size)).alias("whole"), "start")
        part = here.join(wanted, "whole").select(*TEXT, "item_id", "start")
        found = part if found is None else found.union(part)
    return found


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``TEXT``, item_id and similarity of every text and benchmark item that it contains."""
    no_word = F.xxhash64(F.lit(""))
    items = benchmark.select("item_id", F.filter(word_array(F.col("text")), lambda w: w != no_word).alias("words")).distinct()
    texts = docs.filter("text <> ''").select(*text_key(), word_array(F.col("text")).alias("words"))
    offsets = seed_offsets(texts, items)
    if (short := short_offsets(texts, items)) is not None:
        offsets = offsets.union(short)
    # A rest too short for a window lies one place further or nearer after a word was inserted or left out.
    offsets = offsets.withColumn("start", F.explode(F.array(*[F.col("start") + k for k in (-1, 0, 1)]))).distinct()
    # Found once and read twice; where the stored table is small, Spark broadcasts it and no text is shuffled.
    offsets = stored(offsets, "benchmark-offsets")

    # The item's words at the places where the text should have them, against the words that are there.
    laid = offsets.join(items, "item_id").select(
        *TEXT, "item_id", "start", F.size("words").alias("size"), F.posexplode("words").alias("k", "word")
    )
    laid = laid.withColumn("place", F.col("start") + F.col("k"))
    there = texts.join(offsets.select(*TEXT).distinct(), TEXT, "left_semi").dropDuplicates(TEXT)
    same = laid.join(there.select(*TEXT, F.posexplode("words").alias("place", "word")), [*TEXT, "place", "word"])
    # Offsets within a quarter of the item count together: all of them lie in one of two overlapping cells.
    slack = F.ceil(F.col("size") / 4)
    cell = F.floor(F.col("start") / slack)
    counted = same.select(*TEXT, "item_id", "size", "k", F.explode(F.array(cell, cell - 1)).alias("cell")).distinct()
    shares = counted.groupBy(*TEXT, "item_id", "size", "cell").agg((F.count(F.lit(1)) / F.col("size")).alias("share"))
    return shares.groupBy(*TEXT, "item_id").agg(F.max("share").alias("similarity")).filter(F.col("similarity") >= SIMILARITY)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find documents that contain benchmark items, also with words replaced, inserted or left out.

    Needs ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Returns one row per document and
    item: doc_id, item_id, similarity, the largest share of the item's words
    that a stretch of the document has in their order, 0.75 or more. Case and
    punctuation don't count. Items of fewer than seven words have to be there
    word for word. Null and empty texts contain nothing, and items without
    words are in no text. Rows without a doc_id are judged like others.
    Repeated rows count once. Empty tables give an empty result.
    """
    found = stored(contaminated_texts(docs, benchmark), "benchmark-texts")
    return docs.select("doc_id", *text_key()).join(found, TEXT).select("doc_id", "item_id", "similarity").distinct()


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The input rows whose text contains no benchmark item, with all their columns."""
    found = stored(contaminated_texts(docs, benchmark).select(*TEXT).distinct(), "benchmark-texts")
    return docs.select(F.struct("*").alias("row"), *text_key()).join(found, TEXT, "left_anti").select("row.*")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
