"""From landed documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet and read
again as the next stage's documents, so a lost executor never costs more than one stage.
Texts of any length are taken as a whole, an empty table passes through all stages, and
columns beyond doc_id, text, lang and source are carried along as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.llm import languages, mixing, near_copies, pieces, secrets
from civicseries.llm.text import prepare
from civicseries.session import run_dir, table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is told clearly; null texts and those without letters go, repeated rows alike.

    Where no document has a language to learn from, none can be told, and all stay.
    """
    prepare(spark)
    learned = languages.learn(docs)
    return docs.filter(languages.predicted(docs["text"], learned)["accepted"]) if learned else docs


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, repeated rows among them; null and empty texts all stay."""
    prepare(spark)
    return near_copies.without_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets replaced and their lengths renewed, if they have any; null texts stay null."""
    prepare(spark)
    clean = docs.withColumn("text", secrets.redacted(docs["text"]))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def weighted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target proportions, in training order; a document may come twice.

    A null source is one of its own; null and empty texts have no size, and come as often as their block.
    """
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of every document, with the vocabulary in the folder ``TOKENIZER_DIR``.

    A null text has the ids of an empty one.
    """
    prepare(spark)
    return pieces.encode(docs, pieces.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)))


STAGES = [
    ("language", identified),
    ("near copies", distinct),
    ("secrets", without_secrets),
    ("mixing", weighted),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed documents; results lie in a new folder of the shared one."""
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
