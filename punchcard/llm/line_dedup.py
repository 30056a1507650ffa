"""Near-duplicate lines by deletion neighbourhoods over words.

Two lines are one edit apart when one word is replaced, inserted or removed.
Then deleting at most one word of each leaves the same words, so equal hashed
variants bring all such pairs together without comparing lines pairwise. A
long line has many variants, but one edit leaves the first or the second half
of a line as it was: only lines that share a half with another one need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.tables import read_table, stored
from punchcard.llm.words import mix, powers, text_buffers, text_chunks, word_hashes

# A line with fewer words is a duplicate only of an equal one.
LEAST_WORDS = 5

LINES_SCHEMA = "doc_id long, line_no int, line long, n_words int, halves array<long>"
WORDS_SCHEMA = "doc_id long, line_no int, words array<long>"
VARIANTS_SCHEMA = "doc_id long, line_no int, variant long, kind int"
PLACED, LONGER, WHOLE = range(3)

SUFFIX, REPLACED, REMOVED = (np.uint64(x) for x in (0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x2545F4914F6CDD1D))


class Sequences:
    """Hashes of word ranges, each from two running sums."""

    def __init__(self, words: np.ndarray) -> None:
        self.up, self.down = powers(len(words) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words) * self.up[: len(words)], dtype=np.uint64)])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end) + mix((end - start).astype(np.uint64)))


def line_bounds(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte bounds of all lines of consecutive texts, and each line's text and number in it."""
    feeds = np.flatnonzero(data[offsets[0] : offsets[-1]] == 10) + offsets[0] + 1
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, feeds - 1, "right") - 1])
    starts = np.concatenate([offsets[:-1], feeds])
    order = np.lexsort((starts, owner))
    owner, starts = owner[order], starts[order]
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return np.append(starts, offsets[-1]), owner, number


def lines_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """Words, their bounds by line, and doc_id and number of each line, some texts at a time."""
    offsets, data = text_buffers(batch.column(1))
    for start, end in text_chunks(offsets):
        bounds, owner, number = line_bounds(offsets[start : end + 1], data)
        words, word_bounds = word_hashes(bounds, data)
        yield words, word_bounds, batch.column(0).slice(start, end - start).take(pa.array(owner)), number


def line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that has words, with hashes of the whole line and of its halves."""
    for batch in batches:
        for words, bounds, doc_ids, number in lines_of(batch):
            filled = np.flatnonzero(np.diff(bounds))
            start, end = bounds[:-1][filled], bounds[1:][filled]
            size, hashed = end - start, Sequences(words)
            # Two lengths of each half, so that lines of n and n + 1 words have one in common.
            halves = [hashed.hashes(start, start + (size - k) // 2) for k in (0, 1)]
            halves += [hashed.hashes(end - (size - k + 1) // 2, end) ^ SUFFIX for k in (0, 1)]
            long = size >= LEAST_WORDS
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(4 * long)]).astype(np.int32)),
                pa.array(np.stack(halves, axis=1)[long].ravel().view(np.int64)),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids.take(pa.array(filled)),
                    pa.array(number[filled].astype(np.int32)),
                    pa.array(hashed.hashes(start, end).view(np.int64)),
                    pa.array(size.astype(np.int32)),
                    lists,
                ],
                [field.split()[0] for field in LINES_SCHEMA.split(", ")],
            )


def variant_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The deletion neighbourhood of lines (columns doc_id, line_no, words).

    For each of its words a line gives a variant that remembers the deleted
    place (PLACED, which meets lines with another word there) and one that
    doesn't (LONGER, which meets the line without that word), and for the latter
    itself (WHOLE).
    """
    for batch in batches:
        lists = batch.column(2)
        words = lists.flatten().to_numpy().view(np.uint64)
        size = np.diff(lists.offsets.to_numpy())
        end = np.cumsum(size)
        start = end - size
        hashed = Sequences(words)
        line = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(words))
        first, last = start[line], end[line]
        left = hashed.raw(first, at) + hashed.raw(at + 1, last) * hashed.up[at - first]
        left = mix(left + mix((size[line] - 1).astype(np.uint64)))
        placed = mix(left + REPLACED * (at - first + 1).astype(np.uint64))
        variants = np.concatenate([placed, left ^ REMOVED, hashed.hashes(start, end) ^ REMOVED])
        owner = np.concatenate([line, line, np.arange(len(size))])
        kinds = np.repeat(np.array([PLACED, LONGER, WHOLE], np.int32), [len(line), len(line), len(size)])
        owner = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(variants.view(np.int64)), pa.array(kinds)],
            [field.split()[0] for field in VARIANTS_SCHEMA.split(", ")],
        )


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the wanted lines of documents (columns doc_id, text, wanted line numbers)."""
    for batch in batches:
        wanted = batch.column(2).to_pylist()
        at = 0
        for words, bounds, doc_ids, number in lines_of(batch):
            starts = np.flatnonzero(number == 0)
            picked = [s + n for s, some in zip(starts.tolist(), wanted[at : at + len(starts)], strict=True) for n in some]
            at += len(starts)
            found = [words[bounds[k] : bounds[k + 1]].view(np.int64) for k in picked]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(picked, pa.int64())), pa.array(number[picked].astype(np.int32)), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "line_no", "words"],
            )


def within_one_edit(a: str, b: str) -> Column:
    """Whether two word arrays differ by at most one word replaced, inserted or removed."""
    shorter = F.least(F.size(a), F.size(b))
    differing = F.filter(F.sequence(F.lit(0), shorter), lambda k: ~F.get(a, k).eqNullSafe(F.get(b, k)))
    same = F.coalesce(F.get(differing, F.lit(0)), shorter)
    skip_a, skip_b = ((F.size(x) >= F.size(y)).cast("int") for x, y in ((a, b), (b, a)))
    rest_a, rest_b = (F.slice(w, same + 1 + skip, F.size(w)) for w, skip in ((a, skip_a), (b, skip_b)))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (rest_a == rest_b)


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs (later, earlier) of line places one edit apart, with each line's earliest neighbour among them."""
    variants = words.select("doc_id", "line_no", "words").mapInArrow(variant_batches, VARIANTS_SCHEMA)
    variants = stored(variants.select(F.struct("doc_id", "line_no").alias("place"), "variant", "kind"), "variants")
    groups = (
        variants.groupBy("variant")
        .agg(F.min(F.when(F.col("kind") != WHOLE, F.col("place"))).alias("least"), F.max(F.when(F.col("kind") == WHOLE, F.col("place"))).alias("whole"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    # Lines that differ in one place are paired with the earliest of them; a line
    # that lost a word with the earliest line that has it, and the others with it.
    partner = F.when(F.col("kind") == LONGER, F.col("whole")).otherwise(F.col("least"))
    pairs = variants.join(groups, "variant").select("place", partner.alias("partner")).filter("place <> partner")
    return pairs.select(F.greatest("place", "partner").alias("later"), F.least("place", "partner").alias("earlier")).distinct()


def lines_near_kept_ones(words: DataFrame) -> DataFrame:
    """Each line (later) that is one edit from an earlier line that stays (near).

    A line with no earlier neighbour stays, and its neighbours go. Lines whose
    earlier neighbours all resemble still earlier ones are then compared again
    among themselves, so that no line goes for the sake of one that went too.
    """
    found = []
    while True:
        contents = words.select(F.struct("doc_id", "line_no").alias("place"), "words")
        pairs = stored(
            neighbours(words)
            .join(contents.toDF("later", "later_words"), "later")
            .join(contents.toDF("earlier", "earlier_words"), "earlier")
            .filter(within_one_edit("later_words", "earlier_words"))
            .select("later", "earlier"),
            "near-lines",
        )
        followers = pairs.select("later").distinct()
        settled = pairs.join(followers.toDF("earlier"), "earlier", "left_anti")
        found.append(settled.groupBy("later").agg(F.min("earlier").alias("near")))
        undecided = followers.join(settled, "later", "left_anti").select("later.*")
        words = stored(words.join(undecided, ["doc_id", "line_no"], "left_semi"), "undecided-lines")
        if words.isEmpty():
            return reduce(DataFrame.union, found)


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """Find lines that repeat an earlier one or are one word away from it.

    Needs ``doc_id`` and ``text``; other columns are ignored. Lines end at line
    feeds; words lie between ASCII white space, A-Z in lower case. Earlier means
    a smaller (doc_id, line number). Returns one row per line to drop: doc_id,
    line_no (from 0), kept_doc_id, kept_line_no (an earlier line within one edit
    that stays, or the first of equal lines), edits (0 or 1). Lines under five words only count as copies of equal
    ones; blank lines, null and empty texts have no duplicates, and rows without
    a doc_id are left out. Rows that share a doc_id are compared like others.
    """
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    lines = stored(docs.mapInArrow(line_batches, LINES_SCHEMA), "lines")
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    distinct = stored(lines.groupBy("line", "n_words").agg(first, F.any_value("halves").alias("halves")), "distinct-lines")

    halves = distinct.select("first", F.explode(F.array_distinct("halves")).alias("half"))
    common = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    close = halves.join(common, "half", "left_semi").select("first.*").distinct()
    wanted = close.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    words = stored(docs.join(wanted, "doc_id").mapInArrow(word_batches, WORDS_SCHEMA), "line-words")

    near = lines_near_kept_ones(words)
    kept = distinct.join(near, F.col("first") == F.col("later"), "left").select("line", "n_words", "first", "near")
    place = F.struct("doc_id", "line_no")
    target = F.coalesce("near", "first")
    return (
        lines.drop("halves")
        .join(kept, ["line", "n_words"])
        .filter(place != target)
        .select(
            "doc_id",
            "line_no",
            target.doc_id.alias("kept_doc_id"),
            target.line_no.alias("kept_line_no"),
            F.col("near").isNotNull().cast("int").alias("edits"),
        )
    )


def document_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate lines of the whole ``documents`` table."""
    return duplicate_lines(read_table(spark, folder, "documents"))
