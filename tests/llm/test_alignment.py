"""Tokens of two vocabularies beside each other, against plain Python over each text."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from punchcard.llm import alignment


def test_merged_ends_match_shared_ends():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n = int(rng.integers(1, 400))
        ends = [np.unique(np.append(rng.integers(1, n + 1, rng.integers(0, n + 1)), n)) for _ in range(2)]
        shared = np.intersect1d(*ends)
        for found, own in zip(alignment.common_groups(*ends), ends, strict=True):
            assert found.tolist() == np.searchsorted(shared, own).tolist()


def groups_by_hand(text, encode_a, bytes_a, encode_b, bytes_b):
    """(a ids, b ids) of each group by walking over all byte positions."""
    whole = (" " + text).encode()
    a, b = encode_a(" " + text), encode_b(text)
    if not text or b"".join(map(bytes_a, a)) != whole or b"".join(map(bytes_b, b)) != whole:
        return []
    at_a = dict(zip(accumulate(len(bytes_a(i)) for i in a), range(1, len(a) + 1), strict=True))
    at_b = dict(zip(accumulate(len(bytes_b(i)) for i in b), range(1, len(b) + 1), strict=True))
    cuts = [(0, 0)] + [(at_a[k], at_b[k]) for k in range(1, len(whole) + 1) if k in at_a and k in at_b]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:], strict=False)]


def test_alignment_of_odd_texts_matches_plain_python(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
    byte_level = Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=paths[1])
    back = {chr(c): b for b, c in alignment.BYTE_CHARACTERS.items()}

    def bytes_a(i):
        return bytes(back.get(c, ord(c) % 256) for c in byte_level.id_to_token(i))

    def bytes_b(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    rng = random.Random(2)
    parts = ["the", " ", "  ", "\n", "élève", "naïve—so", "<|endoftext|>", "</s>", "42", "①", "don't", "日本", "\t", "unhappiness", "🙂"]
    texts = [None, "", " ", "a▁b", "same text", "same text", "é" * 3000, "word " * 20_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    rows = [(None if i == 5 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    aligned = alignment.aligned_tokens(docs, *paths).withColumn("groups_sha256", F.col("groups")).drop("groups").checkpoint()
    found = Counter(map(tuple, alignment.link_counts(aligned).collect()))

    groups = [groups_by_hand(t or "", lambda x: byte_level.encode(x).ids, bytes_a, pieces.encode, bytes_b) for t in texts]
    links = [[(p, q) for a, b in g for p in a for q in b] for g in groups]
    count = Counter(link for own in links for link in set(own))
    best = {}
    for (p, _), n in count.items():
        best[p] = max(best.get(p, 0), n)
    want = Counter()
    for (doc_id, *_), g, own in zip(rows, groups, links, strict=True):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        sizes = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own))
        want[doc_id, *sizes, sum(count[k] == best[k[0]] for k in own), sum(count[k] for k in own), text] += 1
    assert found == want
    assert alignment.aligned_tokens(docs.limit(0), *paths).count() == 0
