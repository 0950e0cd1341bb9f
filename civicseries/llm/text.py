"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.session import table

#: What separates words: the ASCII white space characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"


#: Rows that Python workers get at a time.  Spark's default of 10,000 is meant for narrow rows.
BATCH_ROWS = 250


def prepare(spark: SparkSession) -> None:
    """Sets up a session for jobs over whole texts.

    Texts go to Python workers in batches that fit their memory, unless the session sets a
    size itself, and the shuffle files of a finished step are removed at once: the steps
    are checkpointed, so nothing reads them again.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(BATCH_ROWS))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def landed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents, for jobs that hand their texts to Python workers."""
    prepare(spark)
    return table(spark, data_dir, "documents")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, null texts as empty ones.

    Other columns are left behind, so their names cannot clash with an operator's own.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def words(text: Column) -> Column:
    """Words of a text in order; an empty array for an empty or null text."""
    return F.coalesce(F.array_remove(F.split(text, WORD_BREAK), ""), F.array().cast("array<string>"))
