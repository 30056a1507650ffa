"""Near duplicates: SuperMinHash signatures, banding, verification on whole shingle sets, union-find groups.

A document is the set of its distinct five-word shingles. SuperMinHash gives
each shingle a random permutation of the signature's positions and takes, per
position, the smallest (rank, random) pair over all shingles. The ranks tie the
positions together, which lowers the variance against independent hashes, and
once every position holds a rank no later step can beat, the rest of the
permutations need not be drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.components import connected_components
from punchcard.llm.tables import read_table, stored
from punchcard.llm.words import mix, shingle_hashes, text_buffers, text_chunks, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 32 bands of 4 positions: two sets of similarity 0.75 share no band once in 200,000 times.
BANDS = 32
BAND_ROWS = 4
# Documents of a bucket with which those of its other components are compared before all that are left.
PIVOTS = 6
# Bits that a sketch keeps of each position, and positions that may differ in them: about 40 do at similarity 0.67.
SKETCH_BITS = 4
SKETCH_DIFFERENCES = 40

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def super_min_hash(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures (sets x size) of several sets of hashed shingles stored one after another.

    A value holds the rank in its top byte and the random part below it. Sets
    without shingles keep the largest value everywhere.
    """
    sets = len(bounds) - 1
    signature = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    steps = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    for rank in range(size):
        draw = mix(shingles + steps[rank])
        pick = rank + ((draw >> np.uint64(40)) * np.uint64(size - rank) >> np.uint64(24)).astype(np.int64)
        if order is None:
            place = pick
        else:  # swap the picked position to the front of the permutation
            rows = np.arange(len(pick))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        value = (np.uint64(rank) << np.uint64(56)) | (mix(draw) >> np.uint64(8))
        np.minimum.at(signature, owner * size + place, value)
        worst = signature.reshape(sets, size).max(axis=1)
        going = (worst >= np.uint64(rank + 1) << np.uint64(56))[owner]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (int(going.sum()), 1))
            order[np.arange(len(order)), pick[going]] = 0
        elif not going.all():
            order = order[going]
        if not going.all():
            shingles, owner = shingles[going], owner[going]
    return signature.reshape(sets, size)


def sketches(signature: np.ndarray) -> pa.Array:
    """The lowest bits of every position, one list a set: first the first bit of all positions, 64 a number, then the second."""
    planes = [np.packbits((signature >> np.uint64(k)) & np.uint64(1) > 0, axis=1).view(np.int64) for k in range(SKETCH_BITS)]
    numbers = np.concatenate(planes, axis=1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]), pa.array(numbers.ravel()))


def alike(one: str, other: str) -> Column:
    """Whether two sketches promise a similarity near the one sought; so does a missing sketch."""
    words = BANDS * BAND_ROWS // 64
    bits = [F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i))) for i in range(words * SKETCH_BITS)]
    unlike = [reduce(Column.bitwiseOR, bits[w::words]) for w in range(words)]
    return F.coalesce(reduce(Column.__add__, map(F.bit_count, unlike)) <= SKETCH_DIFFERENCES, F.lit(True))


def signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two set digests, hashed bands and a sketch of each document (columns doc_id, text)."""
    for batch in batches:
        offsets, data = text_buffers(batch.column(1))
        for start, end in text_chunks(offsets):
            words, word_bounds = word_hashes(offsets[start : end + 1], data)
            shingles, bounds = shingle_hashes(words, word_bounds, SHINGLE_WORDS)
            signature = super_min_hash(shingles, bounds, BANDS * BAND_ROWS)
            sketch = sketches(signature)
            signature = signature.reshape(-1, BANDS, BAND_ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (end - start, 1))
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(3) + signature[:, :, k])
            sizes = np.diff(bounds)
            full = sizes > 0
            digests = []
            for seed in (np.uint64(11), np.uint64(13)):
                sums = np.zeros(end - start, np.uint64)
                if full.any():
                    sums[full] = np.add.reduceat(mix(shingles ^ mix(np.array([seed]))), bounds[:-1][full])
                digests.append(pa.array(sums.view(np.int64)))
            band_bounds = np.concatenate([[0], np.cumsum(np.where(full, BANDS, 0))]).astype(np.int32)
            band_lists = pa.ListArray.from_arrays(pa.array(band_bounds), pa.array(bands[full].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), pa.array(sizes), *digests, band_lists, sketch],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
            )


def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct hashed shingles of each document (columns doc_id, text)."""
    for batch in batches:
        offsets, data = text_buffers(batch.column(1))
        for start, end in text_chunks(offsets):
            words, word_bounds = word_hashes(offsets[start : end + 1], data)
            shingles, bounds = shingle_hashes(words, word_bounds, SHINGLE_WORDS)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists], ["doc_id", "shingles"])


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole shingle sets of the documents that ``wanted`` (doc_id) names."""
    # As many documents are wanted as there are copies, so their ids are not broadcast.
    texts = docs.select("doc_id", "text").join(wanted.distinct().hint("merge"), "doc_id", "left_semi")
    return stored(texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>"), "shingles")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the similarity."""
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - common
    return both.filter(100 * common >= SIMILARITY_PERCENT * union).select("a", "b")


def rare_shingle_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components that can still reach the similarity.

    Of two sets that are similar enough, each has a shared shingle among its
    first quarter and one more when all are put in the same order. Ordered from
    the rarest on, a copy with many changes has only its own shingles there and
    meets nobody, whereas the shingles of a large group come last.
    """
    entries = members.join(sets, "doc_id").select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"))
    ordered = (
        entries.join(counts, "shingle")
        .groupBy("doc_id", "component", "n")
        .agg(F.array_sort(F.collect_list(F.struct("documents", "shingle"))).alias("ordered"))
    )
    first = F.col("n") - F.ceil(F.col("n") * SIMILARITY_PERCENT / 100) + 1
    heads = stored(
        ordered.select("doc_id", "component", "n", F.posexplode(F.slice("ordered", 1, first.cast("int"))).alias("at", "head"))
        .filter("head.documents > 1")
        .select("doc_id", "component", "n", "at", "head.shingle"),
        "rare-shingles",
    )
    mixed = heads.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    left = heads.join(mixed.select("shingle"), "shingle", "left_semi")
    right = left.select("shingle", *[F.col(c).alias(f"b_{c}") for c in ("doc_id", "component", "n", "at")])
    # Nothing before the first shared shingle is shared: what follows it must suffice.
    most_common = F.least(F.col("n") - F.col("at"), F.col("b_n") - F.col("b_at"))
    fits = (100 + SIMILARITY_PERCENT) * most_common >= SIMILARITY_PERCENT * (F.col("n") + F.col("b_n"))
    return (
        left.join(right, "shingle")
        .filter((F.col("component") < F.col("b_component")) & fits)
        .select(F.greatest("doc_id", "b_doc_id").alias("a"), F.least("doc_id", "b_doc_id").alias("b"))
        .distinct()
    )


def open_members(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of the buckets that hold more than one component, with their ``component``."""
    members = shared.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return members.join(mixed, "band", "left_semi")


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each entry's document with those of ``PIVOTS`` hashed choices from its bucket that are alike and of another component.

    A large component is chosen most often. A document outside it that has any
    share of similar ones there soon meets one of them in one of its buckets.
    """
    pivot = F.struct(F.col("doc_id").alias("pivot"), F.col("component").alias("other"), F.col("sketch").alias("look"))
    chosen = [F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), pivot.alias("c"))) for k in range(PIVOTS)]
    pivots = members.groupBy("band").agg(F.array_distinct(F.array(*[c["c"] for c in chosen])).alias("pivots"))
    return (
        members.join(pivots, "band")
        .select("doc_id", "component", "sketch", F.explode("pivots").alias("c"))
        .filter((F.col("c.other") != F.col("component")) & alike("sketch", "c.look"))
        .select(F.greatest("doc_id", "c.pivot").alias("a"), F.least("doc_id", "c.pivot").alias("b"))
        .distinct()
    )


def near_duplicate_links(signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join all documents of one near-duplicate component.

    Documents with one and the same shingle set are linked to the smallest of
    them, and only that one is compared further. In each band's bucket every
    document is first compared with the smallest one. Where a bucket then still
    holds different components, its documents are compared with a few chosen
    ones of other components, which joins nearly all that belong together. Both
    steps leave out pairs whose sketches are too different, as most are that
    only share a common passage. The few documents left are compared across
    components by their rarest shingles, whatever their sketches say. So no
    link between components is lost, and a large group's copies are never
    paired with each other.
    """
    filled = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    same_set = filled.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    marked = stored(filled.join(same_set, ["n_shingles", "set_a", "set_b"]).select("doc_id", "first_id", "bands", "sketch"), "bands")
    copies = marked.filter("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))

    entries = marked.filter("doc_id = first_id").select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Different texts under one doc_id have no common sketch.
    looks = marked.groupBy("doc_id").agg(F.when(F.min("sketch") == F.max("sketch"), F.min("sketch")).alias("sketch"))
    shared = stored(entries.join(buckets.select("band", "pivot"), "band").join(looks, "doc_id"), "buckets")
    sets = shingle_sets(docs, shared.select("doc_id"))
    firsts = shared.filter("doc_id = pivot").select("band", F.col("sketch").alias("look")).dropDuplicates(["band"])
    met = shared.filter("doc_id <> pivot").join(firsts, "band").filter(alike("sketch", "look"))
    pairs = met.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    stars = connected_components(stored(verified(pairs, sets), "links"))  # all that the links say, in one link a document

    members = stored(open_members(shared.drop("pivot"), stars.withColumnRenamed("node", "doc_id")), "open-buckets")
    stars = connected_components(stars.union(stored(verified(pivot_pairs(members), sets), "links")))
    left = open_members(members.select("band", "doc_id"), stars.withColumnRenamed("node", "doc_id")).select("doc_id", "component").distinct()
    return copies.union(stars.toDF("a", "b")).union(verified(rare_shingle_pairs(left, sets), sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets have a similarity of 0.75 or more.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are runs
    between ASCII white space with A-Z lower-cased. Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links), kept (doc_id = component_id). Texts of one to four words have their
    whole word sequence as their one shingle; null, empty and blank texts have
    none and are linked with nothing. Rows that share a doc_id count as one
    document; a null doc_id is never linked, has a null component_id and is
    kept. An empty table gives an empty result.
    """
    signatures = stored(docs.select("doc_id", "text").mapInArrow(signature_batches, SIGNATURE_SCHEMA), "signatures")
    groups = connected_components(near_duplicate_links(signatures, docs)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signatures.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The input rows of one document per near-duplicate group, with all their columns."""
    dropped = near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
