"""Toxicity of texts from averaged embeddings of words and their character n-grams.

Every word is the mean of the vectors of its n-grams and of itself as a whole,
a text is the mean of its words, and a linear softmax over that mean gives the
labels' probabilities. Vectors and softmax are learnt together. A misspelt word
shares most n-grams with the right one, so it scores alike without having been
seen. Vectors live in ``BUCKETS`` hashed slots.

Averages and softmax scores are linear in the vectors, so a vector's share in
each label's score is worked out once, and texts are scored by averaging those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.tables import read_table
from punchcard.llm.words import mix, powers, text_buffers, text_chunks

NGRAMS = range(3, 6)
BUCKETS = 1 << 17
SIZE = 16
# Labelled texts learnt from: about so many of each label, or all that it has.
SAMPLE_TEXTS = 2500
# Buckets in fewer texts of the sample are left out, and rare ones count more: by this power of their rarity.
LEAST_TEXTS = 10
RARITY_POWER = 0.4
# Every text is averaged with so many words that say nothing, so that a few words alone decide little.
NEUTRAL_WORDS = 30
STEPS = 700
BATCH = 100
RATE = 1.5
MOMENTUM = 0.9
DECAY = 1e-3
SEED = 5

SLOTS = 1 << 20
BAG_SCHEMA = "label int, buckets array<int>, weights array<float>"

# Letters and digits among the first 65,536 characters; those beyond all count as such.
_in_word = np.array([chr(c).isalnum() for c in range(1 << 16)] + [True])


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased characters of all texts, first and one past the last character of each word, and its text."""
    texts = pc.utf8_lower(texts)
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    text = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    inside = _in_word[np.minimum(text, 1 << 16)]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    edge = np.zeros(len(text) + 1, bool)
    edge[bounds] = True
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return text, begin, end, np.searchsorted(bounds, begin, "right") - 1


def distinct_words(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word among the different ones, and one place of each of those."""
    up, down = powers(len(text))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(text.astype(np.uint64)) * up[: len(text)], dtype=np.uint64)])
    code, names = pd.factorize(mix((sums[end] - sums[begin]) * down[begin]))
    place = np.zeros(len(names), np.int64)
    place[code[::-1]] = np.arange(len(code))[::-1]
    return code, place


def word_buckets(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word, with a mark at both ends, and of the word; and each one's word."""
    sizes = end - begin + 2
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(word)) - first[word]
    letters = np.where((at == 0) | (at == sizes[word] - 1), 0, text[np.clip(begin[word] + at - 1, 0, len(text) - 1)]).astype(np.uint64)
    left = sizes[word] - at
    rolled = np.zeros(len(letters), np.uint64)
    buckets, owners = [], []
    for n in range(1, NGRAMS.stop):
        rolled = mix(rolled[: len(letters) - n + 1] * np.uint64(3) + letters[n - 1 :] + np.uint64(1))
        if n in NGRAMS:
            whole = left[: len(rolled)] >= n
            buckets.append(rolled[whole])
            owners.append(word[: len(rolled)][whole])
    weights = mix(letters + np.uint64(7)) * mix(at.astype(np.uint64))
    buckets.append(mix(np.add.reduceat(weights, first)))
    owners.append(np.arange(len(sizes)))
    return (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def bag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the share of its buckets in its average (columns label, text)."""
    for batch in batches:
        for label, content in zip(batch.column(0), batch.column(1), strict=True):
            text, begin, end, _ = text_words(pa.array([content.as_py() or ""]))
            buckets = weights = np.zeros(0, np.int64)
            if len(begin):
                code, place = distinct_words(text, begin, end)
                found, word = word_buckets(text, begin[place], end[place])
                share = np.bincount(code) / (len(code) + NEUTRAL_WORDS) / np.bincount(word)
                weights = np.bincount(found, share[word])
                buckets = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label.as_py()], pa.int32()), pa.array([buckets], pa.list_(pa.int32())), pa.array([weights[buckets]], pa.list_(pa.float32()))],
                ["label", "buckets", "weights"],
            )


@dataclass
class Model:
    """Each bucket's part in the score of label 1 against label 0, and the score that every text starts from."""

    parts: np.ndarray
    start: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        text, begin, end, owner = text_words(texts)
        score = np.full(len(texts), self.start)
        if len(begin):
            code, place = distinct_words(text, begin, end)
            buckets, word = word_buckets(text, begin[place], end[place])
            of_word = np.bincount(word, self.parts[buckets]) / np.bincount(word)
            score += np.bincount(owner, of_word[code], len(texts)) / (np.bincount(owner, minlength=len(texts)) + NEUTRAL_WORDS)
        return 1 / (1 + np.exp(-np.clip(score, -700, 700)))


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(labels: np.ndarray, bounds: np.ndarray, buckets: np.ndarray, weights: np.ndarray) -> Model:
    """Learn vectors and softmax together, by gradient descent over bags of buckets stored one after another."""
    texts = np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(texts >= LEAST_TEXTS)
    rarity = np.zeros(BUCKETS, np.float32)
    rarity[used] = (len(labels) / texts[used]) ** RARITY_POWER
    # Bring bags to a length of about 1, for which the rate is meant.
    rarity /= np.sqrt(np.sum((weights * rarity[buckets]) ** 2) / len(labels)) + 1e-9
    weights = weights * rarity[buckets]
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    kept = np.concatenate([[0], np.cumsum(weights > 0)])[bounds]
    buckets, weights, bounds = place[buckets[weights > 0]], weights[weights > 0], kept

    rng = np.random.default_rng(SEED)
    parameters = [rng.normal(0, 0.1, (len(used), SIZE)), rng.normal(0, 0.3, (SIZE, 2)), np.zeros((1, 2))]
    parameters = [p.astype(np.float32) for p in parameters]
    moving = [np.zeros_like(p) for p in parameters]
    vectors, out, start = parameters
    # Every step also sees a text without words, which has label 0.
    targets = np.eye(2, dtype=np.float32)[np.append(labels, 0)]
    bounds = np.append(bounds, bounds[-1])
    order = np.zeros(0, np.int64)
    for step in range(STEPS):
        rate = RATE * (1 - step / STEPS)
        if len(order) < BATCH:
            order = np.concatenate([order, *[rng.permutation(len(labels)) for _ in range(1 + BATCH // len(labels))]])
        rows, order = np.append(order[:BATCH], len(labels)), order[BATCH:]
        sizes = np.diff(bounds)[rows]
        item = np.arange(sizes.sum()) + np.repeat(bounds[rows] - np.cumsum(sizes) + sizes, sizes)
        row = np.repeat(np.arange(len(rows)), sizes)
        bucket, weight = buckets[item], weights[item]
        parts = vectors @ out
        scores = np.stack([np.bincount(row, weight * parts[bucket, k], len(rows)) for k in range(2)], axis=1) + start
        wrong = (softmax(scores) - targets[rows]) / len(rows)
        # Both labels' error that each bucket took part in; the gradients of its vector and of the softmax follow.
        error = np.stack([np.bincount(bucket, weight * wrong[row, k], len(used)) for k in range(2)], axis=1).astype(np.float32)
        gradients = [error @ out.T, vectors.T @ error, wrong.sum(axis=0, keepdims=True)]
        for p, gradient, move in zip(parameters, gradients, moving, strict=True):
            move *= MOMENTUM
            move += gradient
            p -= rate * move
        vectors *= 1 - rate * DECAY
        out *= 1 - rate * DECAY
    parts = np.zeros(BUCKETS)
    parts[used] = (vectors @ (out[:, 1] - out[:, 0])) * rarity[used]
    return Model(parts, float(start[0, 1] - start[0, 0]))


def in_sample(found: Column, counts: dict[int, int]) -> Column:
    """Whether a row's hashed id is among about ``SAMPLE_TEXTS`` of its label; the choice is the same in every run."""
    slot = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(SLOTS))
    return F.coalesce(*[F.when(found == label, slot < SLOTS * SAMPLE_TEXTS // n) for label, n in counts.items()])


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the whole texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label of 0 or 1) names.

    At most about ``SAMPLE_TEXTS`` documents of each label are read, chosen by
    a hash of their id, and reach the driver as one bag of at most ``BUCKETS``
    numbers each. Repeated ids count once. Where all examples have one label,
    every text gets that label for certain; without examples, label 0.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Model(np.zeros(BUCKETS), 700.0 if 1 in counts else -700.0)
    chosen = labels.filter(in_sample(F.col("label"), counts)).groupBy("doc_id").agg(F.max("label").alias("label"))
    # About twice SAMPLE_TEXTS rows whatever the table's size.
    texts = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max("label").alias("label"), F.max("text").alias("text"))
    bags = texts.select("label", "text").mapInArrow(bag_batches, BAG_SCHEMA).toArrow().combine_chunks()
    if not len(bags):
        return Model(np.zeros(BUCKETS), -700.0)
    buckets, weights = bags["buckets"].chunk(0), bags["weights"].chunk(0)
    found = bags["label"].to_numpy()
    model = train(found, buckets.offsets.to_numpy(), buckets.flatten().to_numpy(), weights.flatten().to_numpy())
    # The sample holds the labels in other shares than the table.
    drawn = np.bincount(found, minlength=2) + 1
    model.start += np.log(counts[1] / counts[0]) - np.log(drawn[1] / drawn[0])
    return model


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Probability that each text is toxic.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, score (0 to 1). Null, empty and wordless texts get
    the score that the model starts from; rows that share a doc_id, or have
    none, are each scored by their own text. An empty table gives an empty
    result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for row, end in text_chunks(text_buffers(texts)[0]):
                part = slice(row, end)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(model.probabilities(texts[part]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score_batches, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; the others are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity_scores(docs, learn(docs.select("doc_id", "text"), labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
