"""Toxicity on made-up documents: held-out accuracy, misspellings, and subwords against plain slicing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civicseries.llm import toxicity

#: Rude words that the made-up documents use, and misspellings that they do not.
RUDE = ["idiot", "moron", "pathetic", "worthless"]
MISSPELT = ["idiiot", "morron", "pathetick", "worthles"]


def document(seed: int, rude: list[str]) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeghilnorst", k=rng.randint(2, 7))) for _ in range(150)]
    for w in rude:
        words[rng.randrange(150)] = w
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, document(k, random.Random(k).choices(RUDE, k=3) if k % 4 == 0 else []), int(k % 4 == 0)) for k in range(600)]
    df = spark.createDataFrame(rows + [(None, "x", 1), (601, None, 1), (602, "y", None)], "doc_id long, text string, toxic int")
    return toxicity.learn(df.select("doc_id", "text"), df.select("doc_id", "toxic"))


def test_unseen_documents_are_judged_rightly(spark, model):
    texts = [(k, document(k, random.Random(k).choices(MISSPELT if k % 4 else RUDE, k=3) if k % 2 == 0 else [])) for k in range(1000, 1200)]
    df = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", toxicity.toxicity(F.col("text"), model))
    flagged = {r.doc_id for r in df.filter(F.col("score") >= toxicity.TOXIC).collect()}
    seen, misspelt, clean = (set(range(1000 + a, 1200, b)) for a, b in ((0, 4), (2, 4), (1, 2)))
    assert len(flagged & seen) >= 0.95 * len(seen) and len(flagged & misspelt) >= 0.8 * len(misspelt)
    assert len(flagged & clean) <= 0.03 * len(clean)


def test_odd_texts(model):
    long = document(5, []) * 700
    scores = list(toxicity.score(["", "12 !?", "idiot", f"{long} idiot", "x" * 300_000, "ÉCOLE straße"], model))
    assert scores[:2] == [0, 0] and min(scores[2:4]) >= toxicity.TOXIC and all(0 <= s <= 1 for s in scores)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "idiot")], "doc_id long, text string")
    for labels in ([(1, 1)], [(2, 0), (2, 1)]):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert list(toxicity.score(["idiot", ""], model)) == [pytest.approx(0, abs=1e-6)] * 2


def test_subwords_are_those_of_plain_slicing():
    words = ["a", "of", "straße", "of", "abcdefghij"]
    owner, parts = toxicity.subwords(words)
    found: dict[str, set[int]] = {}
    for k, word in enumerate(words):
        padded = f" {word} "
        grams = [padded[i:i + n] for n in toxicity.LENGTHS for i in range(len(padded) - n + 1)]
        mine = parts[owner == k]
        assert len(mine) == len(grams) + 1
        # The same string has the same number wherever it stands.
        for gram, part in zip(grams, mine):
            found.setdefault(gram, set()).add(int(part))
    assert all(len(v) == 1 for v in found.values()) and len({min(v) for v in found.values()}) > 0.95 * len(found)


def test_report(spark, sf001):
    rows = toxicity.toxic_documents(spark, sf001)
    assert rows.columns == ["doc_id", "held_out", "score", "predicted"] and rows.count() == 1000
    assert rows.filter("score between 0 and 1 and predicted = cast(score >= 0.7 as int)").count() == 1000
