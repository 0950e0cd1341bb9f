"""Federal award extracts: declared schema, validation, quarantine and stores.

Each landed row is text as delivered by the yearly extract, plus the stamped
October-start ``fiscal_year``.  A row is valid when its action date is null or
a real ``yyyy-MM-dd`` date and its amount is empty, null or a plain decimal
with at most two places.  Valid rows are typed (date, ``decimal(20,2)``) and
every other column is kept as landed text.  Exact repeats count once.

Row identity for de-duplication is a SHA-256 digest of the whole landed row,
so the shuffle that removes repeats carries 32 bytes plus the columns a query
needs instead of every text column (descriptions run to 20,000 characters).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicseries.functions.amounts import award_amount, award_amount_ok, iso_date
from civicseries.session import checkpointed
from civicseries.sources.store import open_folders

TEXT_COLUMNS = [
    "assistance_transaction_unique_key", "award_id_fain", "modification_number", "action_date",
    "federal_action_obligation", "awarding_agency_code", "awarding_agency_name",
    "awarding_sub_agency_name", "funding_agency_name", "funding_sub_agency_name", "recipient_name",
    "recipient_uei", "cfda_number", "cfda_title", "assistance_type_code",
    "primary_place_of_performance_state_name", "primary_place_of_performance_county_name",
    "award_description",
]

# Column order of the typed award table.
TYPED_COLUMNS = [
    "assistance_transaction_unique_key", "award_id_fain", "modification_number", "action_date",
    "fiscal_year", "federal_action_obligation", "awarding_agency_code", "awarding_agency_name",
    "awarding_sub_agency_name", "funding_agency_name", "funding_sub_agency_name", "recipient_name",
    "recipient_uei", "cfda_number", "cfda_title", "assistance_type_code",
    "primary_place_of_performance_state_name", "primary_place_of_performance_county_name",
    "award_description",
]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TYPED_COLUMNS[:4]]
    + [T.StructField("fiscal_year", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in TYPED_COLUMNS[5:]]
)

DIGEST = "_row_digest"
# A 64-bit hash of the landed row: equal for equal rows, and rarely for others.
MARK = "_row_mark"
# Hashes of repeated rows that each executor may hold at once.
REPEATS_HELD = 4_000_000
# Free-text columns that run to thousands of characters.
LONG_TEXT = {"award_description"}


def read_award_actions(spark: SparkSession, path: str) -> DataFrame:
    """Read landed award rows with the declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of the whole landed row; JSON encoding keeps nulls and separators apart."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_SCHEMA.fieldNames()])), 256))


def _checks() -> tuple[Column, Column]:
    date_ok = F.col("action_date").isNull() | iso_date(F.col("action_date")).isNotNull()
    amount_ok = award_amount_ok(F.col("federal_action_obligation"))
    return date_ok, amount_ok


def _typed_projection(columns: list[str]) -> list[Column]:
    out = []
    for c in columns:
        if c == "action_date":
            out.append(iso_date(F.col("action_date")).alias("action_date"))
        elif c == "federal_action_obligation":
            out.append(award_amount(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def _once_each(rows: DataFrame, columns: list[Column | str]) -> DataFrame:
    """``columns`` (with the digest) of every distinct landed row; few rows are shuffled.

    Equal rows have equal 64-bit hashes, so a first pass sends only hashes and finds those
    met more than once.  Rows with any other hash stay where they are read; the rest are
    compared by digest.  With more than ``REPEATS_HELD`` such hashes all rows are.
    """
    marked = rows.withColumn(MARK, F.xxhash64(*RAW_SCHEMA.fieldNames()))
    repeated = checkpointed(marked.groupBy(MARK).count().where(F.col("count") > 1).select(MARK))
    if repeated.count() > REPEATS_HELD:
        return rows.select(*columns).dropDuplicates([DIGEST])
    single = marked.join(F.broadcast(repeated), MARK, "left_anti").select(*columns)
    return single.unionByName(marked.join(F.broadcast(repeated), MARK, "left_semi").select(*columns).dropDuplicates([DIGEST]))


def valid_awards(raw: DataFrame, columns: list[str] | None = None, distinct: bool = True,
                 keep_digest: bool = False) -> DataFrame:
    """Distinct valid award rows, typed, restricted to ``columns`` (default all).

    Filters on raw columns placed before this call (for example a date range
    on the ISO text) reach the Parquet scan.  ``keep_digest`` also returns the
    whole-row digest, which stores keep so later loads can recognise rows.
    """
    columns = columns or TYPED_COLUMNS
    date_ok, amount_ok = _checks()
    checked = raw.where(date_ok & amount_ok)
    if distinct:
        wanted = set(columns) | {"action_date", "federal_action_obligation"}
        keep = [c for c in RAW_SCHEMA.fieldNames() if c in wanted]
        narrow = [*keep, row_digest(raw).alias(DIGEST)]
        # Equal digests mean equal rows, so a narrow projection is de-duplicated by
        # grouping on digest and kept columns: a hash aggregate that combines map-side.
        # With the long description, sending every row would cost more than reading twice.
        checked = _once_each(checked, narrow) if LONG_TEXT & wanted else checked.select(*narrow).distinct()
    elif keep_digest:
        checked = checked.withColumn(DIGEST, row_digest(raw))
    return checked.select(*_typed_projection(columns), *([F.col(DIGEST)] if keep_digest else []))


def invalid_awards(raw: DataFrame) -> DataFrame:
    """Landed rows that fail validation, once each, with the reason."""
    date_ok, amount_ok = _checks()
    reason = F.concat_ws("; ",
                         F.when(~date_ok, F.lit("action_date is not a real yyyy-MM-dd date")),
                         F.when(~amount_ok, F.lit("federal_action_obligation is not a plain decimal")))
    return (raw.where(~(date_ok & amount_ok)).dropDuplicates()
               .withColumn("reason", reason))


def ingest_awards(raw: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Write valid rows partitioned by ``fiscal_year`` and invalid rows to quarantine.

    Both keep the whole-row digest and share the streaming load's layout, so
    a stream of later extracts can continue into the same store.

    Partitions are overwritten dynamically, so a rerun over the same input
    leaves the store unchanged and other years untouched.  Rows are written by
    the tasks that read them, one file per fiscal year and task, so no year,
    however large, is funnelled through a single task.
    """
    with open_folders(raw.sparkSession):
        (valid_awards(raw, keep_digest=True)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("fiscal_year").parquet(store_path))
        (invalid_awards(raw).withColumn(DIGEST, row_digest(raw))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("fiscal_year").parquet(quarantine_path))


def read_award_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The typed award store with its columns in table order."""
    return spark.read.parquet(store_path).select(*TYPED_COLUMNS)


def append_new_years(raw: DataFrame, store_path: str) -> list[int]:
    """Append each stamped fiscal year only if the store has no row of it; returns the years written.

    A stored year is never touched, however it was loaded.  The missing years are
    written in one pass over the landed rows with dynamic partition overwrite, which
    moves complete partitions into place when the job commits: a stop before that
    leaves a year absent, and the next run writes it.
    """
    spark = raw.sparkSession
    years = sorted(r[0] for r in raw.select("fiscal_year").distinct().collect() if r[0] is not None)
    stored = _stored_years(spark, store_path)
    pending = [y for y in years if y not in stored]
    if pending:
        with open_folders(spark):
            (valid_awards(raw.where(F.col("fiscal_year").isin(pending)), keep_digest=True)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("fiscal_year").parquet(store_path))
    return pending


def _stored_years(spark: SparkSession, store_path: str) -> set[int]:
    """Fiscal years that hold at least one stored row (one value per year)."""
    if not _exists(spark, store_path):
        return set()
    return {r[0] for r in spark.read.parquet(store_path).select("fiscal_year").distinct().collect()}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
