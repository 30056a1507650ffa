"""Scoring texts with an online mix of bit predictors.

Several predictors each look at another context of a byte (the bytes before it,
or the word so far), hashed into a table, and predict its bits one by one. A
mixer adds their predictions with weights that depend on the bit's place in the
byte, and refines the weights after every byte by the errors it made. The tables
hold what followed each context in the whole training corpus.

Spelling alone can't learn more from a larger corpus once its tables are full.
So each whole word is also predicted by its count among all training words, a
table as large as the corpus's vocabulary that is joined to the texts. A text
leans on that prediction as often as it beat the spelling in its earlier words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard.llm.language import held_out
from punchcard.llm.tables import read_table, stored
from punchcard.llm.words import SPACES, powers, text_buffers, text_chunks, word_hashes

# Contexts of each table: the byte before, the two, the three before, and the word so far with the word's start.
TABLE_CONTEXTS = (1 << 8, 1 << 12, 1 << 14, 1 << 14)
TABLE_STARTS = np.cumsum([0, *TABLE_CONTEXTS])
PRIOR_COUNT = 0.4
FIRST_WEIGHT = 0.25
RATE = 0.02
LEAST_CHANCE = np.float32(1e-4)  # of a bit
# Log odds are kept as small integers, in steps of this size.
STEP = 0.1
# Texts are scored side by side in segments; a text's later ones start with the weights that its first one ended with.
SEGMENT_BYTES = 2048

# About how much text has its words counted and looked up together.
BLOCK_BYTES = 16 << 20

WORD_SCHEMA = "block int, word long, n long"
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double"
# Odd factors that bring every bit of a context to the top bits of its product.
SPREAD, SHORT_SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint32(0x9E3779B1)
END_WORD = np.uint64(0x9D39247E33776D41)

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_separates = np.zeros(256, bool)
_separates[list(SPACES)] = True


def byte_contexts(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of consecutive texts, each closed by a zero byte, their bounds, and each byte's context in every table."""
    bounds = offsets - offsets[0] + np.arange(len(offsets))
    text = np.zeros(bounds[-1], np.uint8)
    inside = np.ones(len(text), bool)
    inside[bounds[1:] - 1] = False
    text[inside] = _lower[data[offsets[0] : offsets[-1]]]
    # The zero byte that closes a text also hides it from the next one.
    last = np.concatenate([[np.uint8(0)], text[:-1]])
    second, third = np.zeros_like(text), np.zeros_like(text)
    second[1:] = last[:-1] * (last[1:] > 0)
    third[1:] = second[:-1] * (last[1:] > 0)
    pair = last | second.astype(np.uint32) << np.uint32(8)
    triple = pair | third.astype(np.uint32) << np.uint32(16)
    place = np.arange(len(text), dtype=np.int32)
    word_start = np.maximum.accumulate(place * ((last == 32) | (last == 10) | (last == 0)))
    up, down = powers(len(text) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((text + np.uint64(1)) * up[: len(text)], dtype=np.uint64)])
    word = ((sums[:-1] - sums[word_start]) * down[word_start] * SPREAD >> np.uint64(32)).astype(np.uint32)
    hashed = (last, pair * SHORT_SPREAD, triple * SHORT_SPREAD, word)
    contexts = np.empty((len(hashed), len(text)), np.int32)
    for into, h, size, start in zip(contexts, hashed, TABLE_CONTEXTS, TABLE_STARTS[:-1], strict=False):
        into[:] = h if h.dtype == np.uint8 else h >> np.uint32(33 - size.bit_length())
        into += np.int32(start)
    return text, bounds, contexts


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte followed each context in a task's texts (one column)."""
    counts = np.zeros(int(TABLE_STARTS[-1]) * 256, np.int64)
    one = np.int64(1)
    for batch in batches:
        offsets, data = text_buffers(batch.column(0))
        for start, end in text_chunks(offsets):
            text, _, contexts = byte_contexts(offsets[start : end + 1], data)
            for table in contexts:
                np.add.at(counts, table.astype(np.intp) * 256 + text, one)
    cells = np.flatnonzero(counts)
    for at in range(0, len(cells), 1 << 16):
        some = cells[at : at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["cell", "n"])


def bit_predictions(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one, in steps, at each node of the byte's bit tree, per context; 0 where nothing was counted."""
    counts = counts.reshape(-1, 256)
    odds = np.zeros(counts.shape, np.int8)
    for depth in range(8):
        halves = counts.reshape(len(counts), 1 << depth, 2, -1).sum(axis=3)
        ratio = np.log((halves[:, :, 1] + PRIOR_COUNT) / (halves[:, :, 0] + PRIOR_COUNT))
        odds[:, 1 << depth : 2 << depth] = np.clip(np.rint(ratio / STEP), -127, 127)
    return odds.ravel()


def word_end_logs(counts: np.ndarray) -> np.ndarray:
    """Natural log of how often each byte closes a word; ``counts`` tell what followed each byte."""
    closing = counts[1:][~_separates[1:]].sum(axis=0) + 1.0
    closing[1:][~_separates[1:]] = 0  # texts end with a zero byte
    with np.errstate(divide="ignore"):
        return np.log(closing / closing.sum())


def train_tables(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bit predictions and word ends from all ``texts`` (one column). The tables' size is fixed, whatever the corpus."""
    cells = texts.mapInArrow(count_batches, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(TABLE_STARTS[-1]) * 256, np.float32)
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return bit_predictions(counts), word_end_logs(counts[: 1 << 16].reshape(256, 256))


def path_odds(odds: np.ndarray) -> np.ndarray:
    """For every context and byte, the log odds, in steps, against each of the byte's eight bits; eight to an integer."""
    odds = odds.reshape(-1, 256)
    byte = np.arange(256)
    paths = np.empty((*odds.shape, 8), np.int8)
    for k in range(8):
        paths[:, :, k] = odds[:, (byte | 256) >> (8 - k)] * (1 - 2 * (byte >> (7 - k) & 1)).astype(np.int8)
    return paths.view(np.uint64).ravel()


def mix_segments(against: np.ndarray, starts: np.ndarray, lengths: np.ndarray, weights: np.ndarray, hits: np.ndarray) -> None:
    """Write the probability of every bit of some segments to ``hits`` (byte, bit).

    ``against`` holds each table's log odds against the bits of every byte.
    ``weights`` (table, segment, bit) are refined in place.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    refined = np.ascontiguousarray(weights[:, order]).reshape(len(against), -1)
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    rate = np.float32(RATE * STEP * STEP)
    for t, width in enumerate(running.tolist()):
        at = starts[:width] + t
        bits = against.take(at, axis=1, mode="clip").view(np.int8).astype(np.float32)
        current = refined[:, : 8 * width]
        hit = (current * bits).sum(axis=0)
        with np.errstate(over="ignore"):
            np.exp(hit, out=hit)
        hit += 1
        np.reciprocal(hit, out=hit)
        hits[at] = hit.reshape(width, 8)
        hit -= 1
        hit *= rate
        bits *= hit
        current += bits
    weights[:, order] = refined.reshape(weights.shape)


def byte_scores(text: np.ndarray, bounds: np.ndarray, contexts: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Natural log probability of each byte of consecutive texts under the mixed bit predictors."""
    against = np.empty(contexts.shape, np.uint64)
    for into, context in zip(against, contexts, strict=True):
        np.take(paths, context * 256 + text, out=into, mode="clip")
    hits = np.empty((len(text), 8), np.float32)
    sizes = np.diff(bounds)
    weights = np.full((len(against), len(sizes), 8), FIRST_WEIGHT * STEP, np.float32)
    mix_segments(against, bounds[:-1], np.minimum(sizes, SEGMENT_BYTES), weights, hits)
    later = (sizes - 1) // SEGMENT_BYTES
    owner = np.repeat(np.arange(len(sizes)), later)
    starts = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(later) - later, later) + 1) * SEGMENT_BYTES
    mix_segments(against, starts, np.minimum(SEGMENT_BYTES, bounds[owner + 1] - starts), weights[:, owner], hits)
    np.maximum(hits, LEAST_CHANCE, out=hits)
    return np.log(hits[:, :4].prod(axis=1)) + np.log(hits[:, 4:].prod(axis=1))


def whole_word_gains(text: np.ndarray, bounds: np.ndarray, logs: np.ndarray, word_logs: np.ndarray, word_bounds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What each word's natural log probability gains when its count predicts it beside its spelling.

    ``word_logs`` are the log shares of the texts' words among training words
    (minus infinity: not among them), ``ends`` those of the bytes after words.
    """
    inside = ~_separates[text]
    inside[bounds[1:] - 1] = False
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    first, after = edges[::2], edges[1::2]
    sums = np.concatenate([[0.0], np.cumsum(logs)])
    ratio = np.exp(np.minimum(word_logs + ends[text[after]] - (sums[after + 1] - sums[first]), 500))
    better = np.concatenate([[0], np.cumsum(ratio > 1)])
    opening = np.repeat(word_bounds[:-1], np.diff(word_bounds))
    place = np.arange(len(ratio))
    trust = (better[place] - better[opening] + 0.5) / (place - opening + 1)
    return np.log(1 - trust + trust * ratio)


def text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def block_words(table: pa.Table) -> pa.Table:
    """Distinct words of a block (block, doc_id, text, trains) with their counts in its training texts; ends count as a word."""
    table = table.combine_chunks()
    found, trained = [], []
    for batch in table.to_batches():
        offsets, data = text_buffers(batch.column("text"))
        trains = batch.column("trains").to_numpy(zero_copy_only=False)
        for start, end in text_chunks(offsets):
            words, bounds = word_hashes(offsets[start : end + 1], data)
            found.append(np.append(words, np.full(end - start, END_WORD)))
            trained.append(np.append(np.repeat(trains[start:end], np.diff(bounds)), trains[start:end]))
    words, place = np.unique(np.concatenate(found), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate(trained), minlength=len(words)).astype(np.int64)
    block = pa.repeat(table.column("block")[0], len(words))
    return pa.table([block, pa.array(words.view(np.int64)), pa.array(counts)], names=["block", "word", "n"])


def language_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with a word count model and with the mixed bit predictors.

    Needs ``doc_id`` and ``text``; other columns are ignored. Both models learn
    from the rows where ``training`` holds. A-Z counts as lower case. Returns
    one row per input row: doc_id, n_tokens (words and one end), n_known (those
    that training texts have), train_tokens, base_score (log10 probability with
    one added to each count), score (log10 probability of the text's bytes and
    its end by the mixed predictors; it gets closer to the truth with more
    training text). Null and empty texts are their end alone.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("trains"))
    tables = spark.sparkContext.broadcast(train_tables(docs.filter("trains").select("text")))

    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    blocked = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"), "*")
    same_word = Window.partitionBy("word")
    words = stored(
        blocked.groupBy("block")
        .applyInArrow(block_words, WORD_SCHEMA)
        .select("block", "word", F.sum("n").over(same_word).alias("n"), (F.min("block").over(same_word) == F.col("block")).alias("first")),
        "word-counts",
    )
    sums = words.filter("first AND n > 0").agg(F.sum("n"), F.count(F.lit(1))).first()
    train_tokens, vocabulary = sums[0] or 0, sums[1]

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        known = counts.column("word").to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, n = known[order], counts.column("n").to_numpy()[order]
        odds, ends = tables.value
        paths = path_odds(odds)
        parts = []
        for batch in texts.combine_chunks().to_batches():
            offsets, data = text_buffers(batch.column("text"))
            tokens, seen, logs, scores = (np.zeros(len(batch), kind) for kind in (np.int64, np.int64, float, float))
            end_count = n[np.searchsorted(known, END_WORD)]
            for start, end in text_chunks(offsets):
                found, word_bounds = word_hashes(offsets[start : end + 1], data)
                count = n[np.searchsorted(known, found)]
                seen[start:end] = text_sums(count > 0, word_bounds) + (end_count > 0)
                logs[start:end] = text_sums(np.log10(count + 1.0), word_bounds) + np.log10(end_count + 1.0)
                tokens[start:end] = np.diff(word_bounds) + 1
                text, bounds, contexts = byte_contexts(offsets[start : end + 1], data)
                spelled = byte_scores(text, bounds, contexts, paths)
                with np.errstate(divide="ignore"):
                    shares = np.log(count / max(train_tokens, 1))
                gains = whole_word_gains(text, bounds, spelled, shares, word_bounds, ends)
                scores[start:end] = (text_sums(spelled, bounds) + text_sums(gains, word_bounds)) / np.log(10)
            columns = [tokens, seen, logs, scores]
            parts.append(pa.table([batch.column("doc_id"), *map(pa.array, columns)], names=names))
        return pa.concat_tables(parts)

    names = [field.split()[0] for field in SCORE_SCHEMA.split(", ")]
    scored = blocked.groupBy("block").cogroup(words.select("block", "word", "n").groupBy("block")).applyInArrow(score, SCORE_SCHEMA)
    spread = F.log10(F.lit(float(train_tokens + vocabulary + 1)))
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * spread).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learnt from six sevenths of it."""
    apart = held_out(F.col("doc_id"), 7)
    scores = language_scores(read_table(spark, folder, "documents"), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), *scores.columns[1:])
