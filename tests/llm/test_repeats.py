"""Periodic runs of words against a search over all periods."""

from __future__ import annotations

import hashlib
import random

from punchcard.llm import repeats


def runs_by_search(words):
    """(start, length, smallest period) of every run, by trying each period at each word."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating_words(rng, letters):
    words = []
    while len(words) < rng.choice([3, 8, 30, 90]):
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
        words += (unit * rng.randint(1, 9))[: rng.randint(1, 60)]
    return words


def test_runs_match_a_search_over_all_periods(spark):
    rng = random.Random(1)
    texts = [repeating_words(rng, "abcdeé"[: rng.choice([1, 2, 3, 6])]) for _ in range(600)]
    texts += texts[:20]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row in repeats.repeated_runs(docs).collect():
        want = runs_by_search(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == want, texts[row.doc_id]
        assert (row.n_words, row.collapsed) == (len(texts[row.doc_id]), collapsed(texts[row.doc_id], want))


def test_report_of_odd_texts(spark):
    long = "a " * 30_000 + "b c d e " * 20_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "A a A a A a A a"), (4, "\x0bx x\tx x  x x"), (None, "x x x x x"), (7, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r)[:-2]: r for r in repeats.run_report(docs).collect()}
    none = (0, None, None, None, None)
    assert set(found) == {(1, *none), (2, *none), (3, *none), (4, 1, 0, 8, 2, 4000), (4, 1, 0, 6, 1, 6000), (None, *none), (7, 2, 0, 30000, 1, 30000000)}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert {found[(k, *none)].runs_sha256 for k in (1, 2, 3, None)} == {digest("")}
    last = found[(7, 2, 0, 30000, 1, 30000000)]
    assert last.runs_sha256 == digest("0,30000,1\n30000,80000,4\n") and last.collapsed_sha256 == digest("a b c d e")
    assert repeats.run_report(docs.limit(0)).count() == 0
