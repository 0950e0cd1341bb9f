"""Ledger jobs: dictionary names, drift, the labelled long ledger and account series."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicseries.functions.display import ledger_display
from civicseries.functions.periods import check_grain, period_label, fiscal_year
from civicseries.operators.fill import fill_months
from civicseries.session import run_dir, table
from civicseries.sources import ledger as L
from civicseries.sources.store import open_folders

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "ledger_months"), table(spark, data_dir, "ledger_labels")


def dedupe_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique identifier name for every dictionary account code."""
    return L.dedupe_labels(table(spark, data_dir, "ledger_labels"))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart label of every dictionary account, spending codes in parentheses."""
    names = L.dedupe_labels(table(spark, data_dir, "ledger_labels"))
    return names.select("account", ledger_display(F.col("account")).alias("display")).distinct()


def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account codes present on only one side of ledgers and dictionary."""
    return L.metric_drift(*_tables(spark, data_dir))


def split_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger cell, nulls included, sent to the spending or revenue side."""
    ledger, _ = _tables(spark, data_dir)
    return L.ledger_long(ledger, include_totals=True, keep_nulls=True).select(
        "entity", "unnamed_0", "year", "side", "code", "amount")


def apply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null account cells with their dictionary name (null when unmapped)."""
    ledger, labels = _tables(spark, data_dir)
    long = L.ledger_long(ledger, include_totals=False, keep_nulls=False)
    return L.apply_labels(long, L.dedupe_labels(labels)).select(
        "entity", "unnamed_0", "year", "code", "account", "amount")


def load_ledger(ledger: DataFrame, labels: DataFrame, out_dir: str, on_drift: str = "report") -> dict:
    """Check drift, then write the spending and revenue tables and the label dictionary.

    ``on_drift="raise"`` stops the load on any code difference; the default
    logs their number; the drift table beside the others always lists them all.  Returns the paths.
    """
    drift = L.metric_drift(ledger, labels)
    accounts = os.path.join(out_dir, "accounts")
    paths = {"drift": os.path.join(out_dir, "drift"), "labels_csv": os.path.join(out_dir, "labels_csv"),
             "spending": os.path.join(accounts, "side=spending"),
             "revenue": os.path.join(accounts, "side=revenue")}
    drift.write.mode("overwrite").parquet(paths["drift"])
    found = drift.sparkSession.read.parquet(paths["drift"]).count()
    if found:
        message = f"{found} ledger accounts differ from the dictionary; {paths['drift']} lists them"
        if on_drift == "raise":
            raise ValueError(message)
        log.warning(message)
    with open_folders(drift.sparkSession):
        (L.labelled_accounts(ledger, labels)
            .write.mode("overwrite").partitionBy("side").parquet(accounts))
    L.dedupe_labels(labels).coalesce(1).write.mode("overwrite").option("header", True).csv(paths["labels_csv"])
    return paths


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledgers into labelled spending and revenue tables; returns both, long."""
    ledger, labels = _tables(spark, data_dir)
    paths = load_ledger(ledger, labels, run_dir(spark, "ledger"))
    cols = ["entity", "side", "account", "date", "amount"]
    return spark.read.parquet(os.path.dirname(paths["spending"])).select(*cols)


def account_series(long: DataFrame, names: DataFrame, side: str, metric: str, grain: str) -> DataFrame:
    """One account (or the side's total) per entity and period; months zero-filled.

    ``long`` is the labelled ledger of ``labelled_accounts``.  Periods come from
    every row the entity has on this side, so a month or year in which the
    account is empty still appears with 0.
    """
    check_grain(grain)
    total = {"spending": "expenditures", "revenue": "revenues"}[side]
    if metric != total:
        prefix = "e" if side == "spending" else "r"
        known = names.where((F.col("account") == metric) & F.col("code").startswith(prefix)).limit(1).count()
        if not known:
            raise ValueError(f"unknown {side} account {metric!r}")
    rows = long.where(F.col("side") == side).select(
        "entity", "date", F.when(F.col("account") == metric, F.col("amount")).alias("value"))
    if grain == "monthly":
        filled = fill_months(rows, ["entity"], "date", "value")
        d = F.make_date("year", "month", F.lit(1))
        return filled.select("entity", period_label(d, "monthly", "ledgers").alias("time_period"),
                             F.date_format(d, "MMMM").alias("month_name"), "year", "value")
    year = fiscal_year(F.col("date"), 7) if grain == "fiscal" else F.year("date")
    return (rows.groupBy("entity", period_label(F.col("date"), grain, "ledgers").alias("time_period"),
                         F.lit(None).cast("string").alias("month_name"), year.cast("int").alias("year"))
                .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")))


def account_shares(long: DataFrame) -> DataFrame:
    """Each account's share of its side's published total per entity and July-June fiscal year.

    ``long`` is the labelled ledger of ``labelled_accounts``.  ``amount`` sums
    the account's non-null months; ``side_total`` sums the side's published
    total (expenditures or revenues) over the fiscal year's months, nulls
    skipped; ``share`` is their ratio, null when the total is 0 or missing.
    Published totals include accounts the dictionary does not list, so the
    shares of a side need not add up to one.  The totals reach each account
    through a window over the already aggregated sums (tens of accounts per
    entity, year and side), not through a join.
    """
    keys = ["entity", "fiscal_year", "side"]
    sums = (long.groupBy("entity", fiscal_year(F.col("date"), 7).alias("fiscal_year"), "side", "account")
                .agg(F.sum("amount").alias("amount")))
    is_total = F.col("account").isin(list(L.TOTALS))
    side_total = F.max(F.when(is_total, F.col("amount"))).over(Window.partitionBy(*keys))
    return (sums.withColumn("side_total", side_total).where(~is_total)
                .select("entity", F.col("fiscal_year").cast("int").alias("fiscal_year"), "side", "account",
                        "amount", "side_total",
                        F.try_divide(F.col("amount"), F.nullif(F.col("side_total"), F.lit(0.0))).alias("share")))


def account_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each spending and revenue account in its side's published total, per entity and fiscal year."""
    ledger, labels = _tables(spark, data_dir)
    return account_shares(L.labelled_accounts(ledger, labels))


def spending_series(spark: SparkSession, data_dir: str, metric: str = "expenditures",
                    grain: str = "monthly") -> DataFrame:
    """One spending account, or total expenditures, per entity and period."""
    ledger, labels = _tables(spark, data_dir)
    return account_series(L.labelled_accounts(ledger, labels), L.dedupe_labels(labels),
                          "spending", metric, grain)


def revenue_series(spark: SparkSession, data_dir: str, metric: str = "revenues",
                   grain: str = "monthly") -> DataFrame:
    """One revenue account, or total revenues, per entity and period."""
    ledger, labels = _tables(spark, data_dir)
    return account_series(L.labelled_accounts(ledger, labels), L.dedupe_labels(labels),
                          "revenue", metric, grain)
