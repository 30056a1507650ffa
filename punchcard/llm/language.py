"""Language identification: a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions, labels every byte position
with language probabilities from both states, and a document's probabilities
are their mean over its positions. It is trained here, in numpy, by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard.llm.tables import read_table
from punchcard.llm.words import text_buffers

STATES = 12
# Texts are read in segments of so many bytes, each from a fresh state.
SEGMENT_BYTES = 128
SEGMENTS_AT_ONCE = 2048

# Training: a bounded sample of labelled documents, one segment from each.
SAMPLE_PER_LANGUAGE = 1000
EPOCHS = 12
BATCH = 64
RATE = 0.01

UNKNOWN = "und"
LEAST_SCORE = 0.5
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Direction:
    """One reading direction: a gate keeps part of the old state and lets a candidate replace the rest.

    ``inputs`` (256 x 2 states) holds each byte's share of gate and candidate,
    ``gate`` and ``candidate`` (states x states) the old state's share.
    """

    inputs: np.ndarray
    gate: np.ndarray
    candidate: np.ndarray

    @classmethod
    def fresh(cls, states: int, rng: np.random.Generator) -> Direction:
        spread = 1 / np.sqrt(states)
        return cls(
            rng.normal(0, 0.5, (256, 2 * states)).astype(np.float32),
            rng.normal(0, spread, (states, states)).astype(np.float32),
            rng.normal(0, spread, (states, states)).astype(np.float32),
        )

    def read(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States after each step, and the gates and candidates that made them (steps x states x segments)."""
        n, width = steps.shape
        size = len(self.gate)
        table = np.ascontiguousarray(self.inputs.T)
        states = np.zeros((n + 1, size, width), np.float32)
        gates = np.empty((n, size, width), np.float32)
        candidates = np.empty((n, size, width), np.float32)
        for t in range(n):
            given = table[:, steps[t]]
            gates[t] = sigmoid(given[:size] + self.gate @ states[t])
            candidates[t] = np.tanh(given[size:] + self.candidate @ (gates[t] * states[t]))
            states[t + 1] = states[t] + (1 - gates[t]) * (candidates[t] - states[t])
        return states, gates, candidates

    def gradients(self, steps: np.ndarray, run: tuple, above: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of ``above``, the loss gradient at each state."""
        states, gates, candidates = run
        size = len(self.gate)
        d_inputs, d_gate, d_candidate = (np.zeros_like(x) for x in (self.inputs, self.gate, self.candidate))
        carried = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            old, gate, candidate = states[t], gates[t], candidates[t]
            d_state = above[t] + carried
            d_cand_in = d_state * (1 - gate) * (1 - candidate**2)
            through = self.candidate.T @ d_cand_in
            d_gate_in = (d_state * (old - candidate) + through * old) * gate * (1 - gate)
            carried = d_state * gate + through * gate + self.gate.T @ d_gate_in
            d_candidate += d_cand_in @ (gate * old).T
            d_gate += d_gate_in @ old.T
            np.add.at(d_inputs, steps[t], np.concatenate([d_gate_in, d_cand_in]).T)
        return [d_inputs, d_gate, d_candidate]


@dataclass
class ByteNetwork:
    """Both directions and the output weights (languages x (2 states + 1))."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        sides = (self.forward, self.backward)
        return [w for d in sides for w in (d.inputs, d.gate, d.candidate)] + [self.output]

    def run(self, steps: np.ndarray) -> tuple[tuple, tuple, np.ndarray, np.ndarray]:
        """Both directions' runs, their joint states and label probabilities at every position."""
        ahead, back = self.forward.read(steps), self.backward.read(steps[::-1])
        n, width = steps.shape
        joint = np.concatenate([ahead[0][1:], back[0][:0:-1], np.ones((n, 1, width), np.float32)], axis=1)
        logits = np.matmul(self.output, joint)
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        return ahead, back, joint, logits / logits.sum(axis=1, keepdims=True)

    def gradients(self, steps: np.ndarray, labels: np.ndarray, real: np.ndarray) -> list[np.ndarray]:
        """Cross-entropy gradients of every weight, averaged over the ``real`` (not padded) positions."""
        ahead, back, joint, wrong = self.run(steps)
        wrong[:, labels, np.arange(len(labels))] -= 1
        wrong *= (real / real.sum())[:, None, :]
        below = np.matmul(self.output.T, wrong)
        size = len(self.forward.gate)
        return [
            *self.forward.gradients(steps, ahead, below[:, :size]),
            *self.backward.gradients(steps[::-1], back, below[::-1, size : 2 * size]),
            np.einsum("tlb,tsb->ls", wrong, joint),
        ]


class SegmentReader:
    """Label sums of many segments at once: the network's forward pass in place, without what training keeps."""

    def __init__(self, network: ByteNetwork) -> None:
        size = len(network.forward.gate)
        self.bias = network.output[:, -1:]
        self.sides = []
        for k, side in enumerate((network.forward, network.backward)):
            # The gate's weights are halved for sigmoid(x) = 0.5 + 0.5 tanh(x / 2).
            weights = (
                side.inputs[:, :size] / 2,
                side.inputs[:, size:],
                side.gate.T / 2,
                side.candidate.T,
                network.output[:, k * size : (k + 1) * size],
            )
            self.sides.append([np.ascontiguousarray(w) for w in weights])

    def label_sums(self, steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sum of the label probabilities over each segment's own positions (segments x languages)."""
        n, width = steps.shape
        logits = np.empty((n, len(self.bias), width), np.float32)
        logits[:] = self.bias
        for k, (gate_in, candidate_in, gate, candidate, output) in enumerate(self.sides):
            state = np.zeros((width, len(gate)), np.float32)
            keep, new, given = (np.empty_like(state) for _ in range(3))
            for t in reversed(range(n)) if k else range(n):
                np.matmul(state, gate, out=keep)
                keep += np.take(gate_in, steps[t], axis=0, out=given, mode="clip")
                np.tanh(keep, out=keep)
                keep *= 0.5
                keep += 0.5
                state *= keep
                np.matmul(state, candidate, out=new)
                new += np.take(candidate_in, steps[t], axis=0, out=given, mode="clip")
                np.tanh(new, out=new)
                new *= np.subtract(1, keep, out=keep)
                state += new
                logits[t] += output @ state.T
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        logits *= (np.arange(n)[:, None] < lengths)[:, None, :]
        return logits.sum(axis=0).T


def segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first byte and length of the segments that cover every text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // SEGMENT_BYTES)
    owner = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][owner] + within * SEGMENT_BYTES
    return owner, starts, np.minimum(SEGMENT_BYTES, offsets[1:][owner] - starts)


def segment_steps(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bytes of segments side by side (positions x segments), padded with zero."""
    at = np.arange(lengths.max())[:, None]
    places = np.minimum(starts + at, len(data) - 1)
    return np.where(at < lengths, data[places], 0)


def train(texts: list[bytes], labels: list[str], seed: int = 5) -> ByteNetwork:
    """Fit a network to labelled segments with Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = ByteNetwork(
        languages,
        Direction.fresh(STATES, rng),
        Direction.fresh(STATES, rng),
        np.zeros((len(languages), 2 * STATES + 1), np.float32),
    )
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    known = np.array([languages.index(x) for x in labels])
    owner, starts, lengths = segments(offsets)
    means = [np.zeros_like(w) for w in network.weights]
    squares = [np.zeros_like(w) for w in network.weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(owner))
        for chosen in np.split(order, range(BATCH, len(order), BATCH)):
            steps = segment_steps(data, starts[chosen], lengths[chosen])
            real = (np.arange(len(steps))[:, None] < lengths[chosen]).astype(np.float32)
            step += 1
            found = network.gradients(steps, known[owner[chosen]], real)
            for w, g, m, s in zip(network.weights, found, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network


def language_model(labelled: DataFrame) -> ByteNetwork | None:
    """Train on a bounded sample of ``labelled``: the first segment of SAMPLE_PER_LANGUAGE texts a language.

    Needs doc_id, text and lang. The sample is the rows whose doc_id hashes
    lowest, so every run draws the same. None if no row has a label and a letter.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "head")
    drawn = (
        labelled.filter("lang IS NOT NULL")
        .select("doc_id", "lang", F.substring("text", 1, SEGMENT_BYTES).alias("head"))
        .filter(F.col("head").rlike("\\p{L}"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= SAMPLE_PER_LANGUAGE)
        .orderBy("lang", "place")
        .select("head", "lang")
        .collect()
    )
    return train([r.head.encode()[:SEGMENT_BYTES] for r in drawn], [r.lang for r in drawn]) if drawn else None


def text_languages(texts: pa.Array, network: ByteNetwork | None, reader: SegmentReader | None) -> tuple[np.ndarray, np.ndarray]:
    """Best language of every text and its mean probability; UNKNOWN and 0 for texts without a letter."""
    texts = texts.fill_null("")
    readable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if reader and readable.any():
        offsets, data = text_buffers(texts)
        sums = np.zeros((len(texts), len(network.languages)))
        owner, starts, lengths = segments(offsets)
        for at in range(0, len(owner), SEGMENTS_AT_ONCE):
            some = slice(at, at + SEGMENTS_AT_ONCE)
            steps = segment_steps(data, starts[some], lengths[some])
            np.add.at(sums, owner[some], reader.label_sums(steps, lengths[some]))
        languages[readable] = np.array(network.languages, object)[sums[readable].argmax(axis=1)]
        scores[readable] = np.minimum(1, sums[readable].max(axis=1) / np.diff(offsets)[readable])
    return languages, scores


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Predict each document's language from its whole text alone.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, lang_pred, score (the mean probability of that
    language over all byte positions). Null, empty and letterless texts, and
    all texts without a trained network, are ``und`` with score 0. An empty
    table gives an empty result.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SegmentReader(network) if network else None
        for batch in batches:
            languages, scores = text_languages(batch.column(1), network, reader)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(predict, PREDICTION_SCHEMA)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 2 over ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The input rows in which one language prevails, with all their columns.

    Rows go whose text has no letter or whose best language has a mean
    probability below LEAST_SCORE. Each row is judged by its own text, whatever
    its doc_id. The model is trained on the rows' own labels.
    """
    network = language_model(docs)

    @F.arrow_udf("boolean")
    def prevails(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = SegmentReader(network) if network else None
        for texts in batches:
            languages, scores = text_languages(texts, network, reader)
            yield pa.array((languages != UNKNOWN) & (scores >= LEAST_SCORE))

    return docs.filter(prevails("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``, learnt from three quarters of its labels."""
    docs = read_table(spark, folder, "documents")
    network = language_model(docs.filter(~held_out(F.col("doc_id"), 4)))
    return identify_languages(docs, network).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score"
    )
