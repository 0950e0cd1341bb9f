"""The corpus pipeline as a whole, and its stages on odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from civicseries.llm import mixing, pieces

COMMON = {"en": "the and of to in is that for with was".split(), "fr": "le la les des et dans pour que est une".split()}


def text(lang: str, seed: int) -> str:
    """Made-up prose: a language's common words among invented ones."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(COMMON[lang]) if rng.random() < 0.6 else "".join(rng.choices("aeioulnrst", k=6)) for _ in range(120))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Documents with near copies, a made-up password, a null text, an empty one and columns that operators use inside."""
    rows = [(k, text(("en", "fr")[k % 2], k), ("en", "fr")[k % 2], ("web", "news", None)[k % 3]) for k in range(60)]
    rows += [(100 + k, text("en", 0) + " more" * k, "en", "web") for k in range(4)]
    rows += [(200, text("en", 7) + " password: T7#kq!9Z", "en", "news"), (201, None, "en", "web"), (202, "", None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumns({c: F.lit(1) for c in ("m_source", "m_block", "m_plan", "root", "row")}).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_pipeline_ends_in_the_ids_of_clean_documents(spark, landed):
    out = P.run(spark, landed).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{landed}/documents.parquet").collect()}
    found = Counter(r.doc_id for r in out)
    assert len(set(found) & {0, 100, 101, 102, 103}) <= 1 and not {201, 202} & set(found) and max(found.values()) <= 2
    assert len(found) > 40
    model = pieces.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    encoder = pieces.Encoder(model)
    for r in out:
        assert list(r.ids) == encoder.encode(docs[r.doc_id].replace("T7#kq!9Z", "[secret]"))


def test_stages_take_odd_and_no_rows(spark, landed):
    docs = spark.read.parquet(f"{landed}/documents.parquet")
    assert P.without_secrets(spark, docs, landed).count() == docs.count()
    masked = P.without_secrets(spark, docs.withColumn("n_chars", F.length("text")), landed)
    assert masked.filter("n_chars <> length(text)").count() == 0 and masked.filter("doc_id = 200 and text like '%[secret]'").count() == 1
    assert P.weighted(spark, docs, landed).columns == docs.columns
    for _, stage in P.STAGES:
        assert stage(spark, docs.limit(0), landed).count() == 0


def test_mix_comes_near_its_targets(spark, sf001):
    rows = mixing.mix_report(spark, sf001)
    assert rows.columns == ["doc_id", "size", "source_size", "target", "taken"]
    near = (rows.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source"), "doc_id")
            .groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect())
    assert len(near) > 3 and all(abs(r.taken - r.target) <= 0.05 * r.target for r in near)
    assert rows.filter("taken > 2 * size").count() == 0
