"""Text scores against a plain bit-by-bit mixer, and what more training text is worth."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from punchcard.llm import scoring
from punchcard.llm.words import text_buffers


def plain_scores(text, contexts, odds):
    """Natural log probability of each byte, one bit after another."""
    tables = range(len(contexts))
    weights = carried = [[scoring.FIRST_WEIGHT] * len(tables) for _ in range(8)]
    logs = []
    for i, byte in enumerate(text.tolist()):
        if i % scoring.SEGMENT_BYTES == 0:
            if i == scoring.SEGMENT_BYTES:
                carried = weights
            weights = [list(w) for w in carried]
        total = 0.0
        for k in range(8):
            bit = byte >> (7 - k) & 1
            given = [int(odds[int(contexts[t, i]) * 256 + ((byte | 256) >> (8 - k))]) * scoring.STEP for t in tables]
            one = 1 / (1 + math.exp(-sum(w * g for w, g in zip(weights[k], given, strict=True))))
            total += math.log(max(one if bit else 1 - one, scoring.LEAST_CHANCE))
            weights[k] = [w + scoring.RATE * (bit - one) * g for w, g in zip(weights[k], given, strict=True)]
        logs.append(total)
    return logs


def test_mixed_bits_match_a_plain_mixer(monkeypatch):
    monkeypatch.setattr(scoring, "SEGMENT_BYTES", 50)
    rng = random.Random(4)
    texts = ["The cat sat. " * 14, "", "é", None, "".join(rng.choices("ab \n\0", k=130)), "x" * 50, "y" * 51]
    offsets, data = text_buffers(pa.array(texts))
    text, bounds, contexts = scoring.byte_contexts(offsets, data)
    odds = np.random.default_rng(1).integers(-60, 60, int(scoring.TABLE_STARTS[-1]) * 256).astype(np.int8)
    logs = scoring.byte_scores(text, bounds, contexts, scoring.path_odds(odds))
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        assert np.allclose(logs[start:end], plain_scores(text[start:end], contexts[:, start:end], odds), atol=1e-3)


def test_a_text_has_the_same_contexts_alone_and_among_others():
    texts = ["one two", "", "two one two", "a"]
    together, bounds, contexts = scoring.byte_contexts(*text_buffers(pa.array(texts)))
    for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
        alone = scoring.byte_contexts(*text_buffers(pa.array([text])))
        assert (alone[0] == together[start:end]).all() and (alone[2] == contexts[:, start:end]).all()


def test_more_training_text_gives_better_scores(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=60))) for i in range(660)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    totals = [
        scoring.language_scores(docs, (docs.doc_id >= 60) & (docs.doc_id < 60 + n)).filter("doc_id < 60").agg({"score": "sum"}).first()[0]
        for n in (0, 60, 600)
    ]
    assert totals[0] < totals[1] < 0.97 * totals[1] < totals[2] < 0


def test_an_empty_table_has_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.language_scores(docs, docs.doc_id > 0).count() == 0
