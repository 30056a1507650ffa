"""Exact, near and line deduplication, with odd rows, against plain Python."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from punchcard.llm import exact_dedup, line_dedup, near_dedup

TEXTS = "doc_id long, text string, keep_id string"
ODD = [(1, None, "x"), (2, "", "x"), (3, "One Text", "x"), (4, "one text", "x"), (4, "one text", "x"), (None, "alone", "x")]


def test_exact_duplicates_match_sql(spark, sf0001):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{os.path.join(sf0001, 'documents.parquet')}'")
    want = sorted(duckdb.sql(exact_dedup.DOCUMENT_EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.document_exact_duplicates(spark, sf0001).collect())) == want


def test_exact_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, TEXTS)
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 3, False), (4, 4, 3, True), (None, None, 1, True)}
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 4, None} and kept.count() == 3
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
    clashing = docs.withColumnsRenamed({"keep_id": "_keep_id"})
    assert exact_dedup.without_exact_duplicates(clashing).columns == clashing.columns


def _components(sets):
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    base = [f"w{n}" for n in range(90)]
    texts = {}
    for i in range(120):  # copies of one text with few to many changes
        words = [w if rng.random() > i / 1500 else f"x{rng.randrange(10**6)}" for w in base]
        texts[i] = " ".join(words)
    texts |= {200: "a b", 201: "A  b", 202: "", 203: None, 204: " \n"}
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "a b", "x")], TEXTS)
    found = near_dedup.near_duplicates(docs).collect()
    want = _components(sets)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(s), want[i]) for i, s in sets.items()
    }
    assert [r.kept for r in found if r.doc_id is None] == [True]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    passage = " ".join(f"p{n}" for n in range(50))
    texts = [f"{passage} " + " ".join(f"d{i}w{n}" for n in range(30)) for i in range(80)]
    texts.append(texts[0].replace("d0w29", "other"))
    compared = []
    verified = near_dedup.verified

    def counted(pairs, sets):
        compared.extend(map(tuple, pairs.collect()))
        return verified(pairs, sets)

    monkeypatch.setattr(near_dedup, "verified", counted)
    found = near_dedup.near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], TEXTS)).collect()
    assert {(r.doc_id, r.component_id) for r in found if not r.kept} == {(80, 0)}
    assert set(compared) == {(80, 0)}


def test_rare_shingles_pair_similar_sets_of_different_components(spark):
    sets = spark.createDataFrame(
        [(1, list(range(100))), (2, list(range(5, 105))), (3, list(range(1000, 1100)))], "doc_id long, shingles array<long>"
    )
    members = sets.selectExpr("doc_id", "doc_id AS component")
    assert [tuple(r) for r in near_dedup.rare_shingle_pairs(members, sets).collect()] == [(2, 1)]


@pytest.mark.parametrize(
    ("line", "edits"),
    [
        ("a b c d e f g h i", 0),
        ("a b c d X f g h i", 1),
        ("a b c d f g h i", 1),
        ("a b c d e f g h i j", 1),
        ("b a c d e f g h i", None),
        ("a b c d e f g", None),
    ],
)
def test_lines_within_one_word(spark, line, edits):
    docs = spark.createDataFrame([(1, "short\n\nA b c d e f g h i", "x"), (2, f"short\n\n{line}", "x"), (3, None, "x")], TEXTS)
    found = {tuple(r) for r in line_dedup.duplicate_lines(docs).collect()}
    assert found == {(2, 0, 1, 0, 0)} | ({(2, 2, 1, 2, edits)} if edits is not None else set())


def test_lines_go_only_for_lines_that_stay(spark):
    rng = random.Random(6)
    lines = []
    for _ in range(12):
        line = rng.choices("abcdefgh", k=rng.randint(4, 11))
        for _ in range(12):  # a chain of lines, each one word from another
            place = rng.randrange(len(line))
            line = [*line[:place], *rng.choices("abcdefgh", k=rng.randint(0, 2)), *line[place + 1 :]]
            lines.append(line)
    rng.shuffle(lines)

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if min(len(a), len(b)) < line_dedup.LEAST_WORDS:
            return a == b
        cut = [b[:k] + b[k + 1 :] for k in range(len(b))]
        return a == b or (a in cut if len(a) < len(b) else any(a[:k] + a[k + 1 :] == c for k, c in enumerate(cut))) and len(b) - len(a) < 2

    stay, go = {}, set()
    places = {(n // 5, n % 5): line for n, line in enumerate(lines) if line}
    for place, line in places.items():
        if any(near(line, other) for other in stay.values()):
            go.add(place)
        else:
            stay[place] = line
    docs = [(d, "\n".join(" ".join(line) for line in lines[5 * d : 5 * d + 5]), "x") for d in range(-(-len(lines) // 5))]
    found = line_dedup.duplicate_lines(spark.createDataFrame(docs, TEXTS)).collect()
    assert {(r.doc_id, r.line_no) for r in found} == go
    for r in found:
        kept = (r.kept_doc_id, r.kept_line_no)
        assert kept in stay and near(places[r.doc_id, r.line_no], stay[kept])
    assert line_dedup.duplicate_lines(spark.createDataFrame([], TEXTS)).count() == 0
