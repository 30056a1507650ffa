"""Toxicity: held-out accuracy, unseen misspellings, odd rows and tables."""

from __future__ import annotations

import random

from punchcard.llm import toxicity

# Made up for the test: words that stand for insults, among words that stand for all others.
INSULTS = ("blorgitz", "snurfwak", "quizzmog")
WORDS = [a + b for a in ("ra", "te", "mi", "lo", "nu") for b in ("sen", "dal", "fir", "ton", "pel")]


def invented_text(rng, toxic):
    words = rng.choices(WORDS, k=rng.randint(20, 120))
    for at in range(0, len(words), 15) if toxic else ():
        words[at] = rng.choice(INSULTS)
    return " ".join(words)


def test_toxic_texts_are_told_apart_also_by_unseen_misspellings(spark):
    rng = random.Random(3)
    rows = [(i, invented_text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    examples = spark.createDataFrame(rows[:300], "doc_id long, text string, label int")
    model = toxicity.learn(examples.select("doc_id", "text"), examples.select("doc_id", "label"))
    new = [(i, t) for i, t, _ in rows[300:]]
    misspelt = invented_text(rng, True).replace("blorgitz", "blorgits").replace("snurfwak", "Snurfwaak").replace("quizzmog", "quizzmogg")
    odd = [(1000, misspelt), (1001, None), (1002, ""), (1003, " ?! "), (None, "ra"), (1004, "lodal " * 200_000), (5, "ra"), (5, misspelt)]
    docs = spark.createDataFrame([(*r, "x") for r in new + odd], "doc_id long, text string, label string")
    found = toxicity.toxicity_scores(docs, model).collect()
    assert len(found) == len(new) + len(odd) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score >= 0.5 for r in found}
    assert sum(by_id[i] == (i % 4 == 0) for i, _ in new) >= 98
    assert {i for i in (1000, 1001, 1002, 1003, None, 1004) if by_id[i]} == {1000}
    assert sorted(r.score >= 0.5 for r in found if r.doc_id == 5) == [False, True]
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_learning_from_odd_examples(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "doc_id long, text string")
    for labels, score in (([], 0.0), ([(1, 1), (None, 0), (2, None)], 1.0), ([(9, 0), (8, 1)], 0.0)):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert {round(r.score, 6) for r in toxicity.toxicity_scores(docs, model).collect()} == {score}
    model = toxicity.learn(docs, spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "doc_id long, label int"))
    assert toxicity.toxicity_scores(docs, model).count() == 4
