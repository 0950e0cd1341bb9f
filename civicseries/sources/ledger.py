"""Public ledgers: wide monthly account tables and their code dictionary.

A ledger row is one entity-month with one column per account code (``e...``
spending, ``r...`` revenue) plus the published totals ``expenditures`` and
``revenues``.  Everything downstream works on the long form
``(entity, unnamed_0, year, code, amount)``, so the schema stays static no
matter how many accounts a ledger carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicseries.functions.names import ledger_name, strip_ws
from civicseries.functions.periods import ledger_period_date

ID_COLUMNS = ["unnamed_0", "entity", "year"]
TOTALS = {"expenditures": "spending", "revenues": "revenue"}


def account_columns(ledger: DataFrame, include_totals: bool = True) -> list[str]:
    """Account column names of a wide ledger (schema metadata, not data)."""
    skip = set(ID_COLUMNS) | (set() if include_totals else set(TOTALS))
    return [c for c in ledger.columns if c not in skip]


def side_of(code: F.Column) -> F.Column:
    """``spending`` for ``e`` codes and the expenditure total, ``revenue`` for ``r`` and revenues."""
    return (F.when(code.startswith("e"), F.lit("spending"))
            .when(code.startswith("r"), F.lit("revenue")))


def ledger_long(ledger: DataFrame, include_totals: bool = True, keep_nulls: bool = True,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Melt a wide ledger to ``(entity, unnamed_0, year, side, code, amount)``."""
    ids = ID_COLUMNS + list(extra)
    cols = [c for c in account_columns(ledger, include_totals) if c not in extra]
    melted = ledger.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in cols]) \
        .unpivot(ids, cols, "__column", "amount")
    code = strip_ws(F.lower(F.col("__column")))
    out = melted.select("entity", F.col("unnamed_0").cast("bigint").alias("unnamed_0"), "year", *extra,
                        side_of(code).alias("side"), code.alias("code"), "amount")
    return out if keep_nulls else out.where(F.col("amount").isNotNull())


def latest_publication(ledger: DataFrame) -> DataFrame:
    """One row per entity and month: a republished month keeps its larger ``unnamed_0``.

    Rows whose month cannot be read are no repeats of each other: all stay.
    """
    dated = ledger.withColumn("__date", ledger_period_date(F.col("year")))
    w = Window.partitionBy("entity", "__date").orderBy(F.col("unnamed_0").desc())
    return dated.withColumn("__rn", F.row_number().over(w)).where(F.col("__date").isNull() | (F.col("__rn") == 1)).drop("__rn")


def dedupe_labels(labels: DataFrame) -> DataFrame:
    """Unique account name per dictionary code: ``label`` or, on a collision, ``label_code``."""
    base = labels.select(strip_ws(F.lower(F.col("name"))).alias("code"),
                         ledger_name(F.col("varlab")).alias("label")).dropDuplicates(["code", "label"])
    clash = F.size(F.collect_set("code").over(Window.partitionBy("label"))) > 1
    named = base.withColumn("account", F.when(clash, F.concat("label", F.lit("_"), "code")).otherwise(F.col("label")))
    return named.groupBy("code").agg(F.min("account").alias("account"))


def metric_drift(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Codes found only in the ledgers (``not_in_dictionary``) or only in the dictionary."""
    spark = ledger.sparkSession
    ledger_codes = spark.createDataFrame(
        [(c.strip().lower(),) for c in account_columns(ledger, include_totals=False)], "code string").distinct()
    dict_codes = labels.select(strip_ws(F.lower(F.col("name"))).alias("code")).distinct()
    return (ledger_codes.subtract(dict_codes).withColumn("direction", F.lit("not_in_dictionary"))
            .unionByName(dict_codes.subtract(ledger_codes).withColumn("direction", F.lit("not_in_ledger"))))


def apply_labels(long: DataFrame, names: DataFrame, how: str = "left") -> DataFrame:
    """Attach the dictionary account name to each long ledger row by code."""
    return long.join(names.select("code", "account"), "code", how)


def labelled_accounts(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Long, labelled, de-republished ledger: ``(entity, side, account, date, amount)``.

    Codes missing from the dictionary are dropped; totals keep their word as
    account; null cells give no row.
    """
    latest = latest_publication(ledger)
    long = ledger_long(latest, include_totals=True, keep_nulls=False, extra=("__date",))
    names = dedupe_labels(labels)
    accounts = long.where(~F.col("code").isin(list(TOTALS)))
    named = apply_labels(accounts, names, "inner")
    totals = long.where(F.col("code").isin(list(TOTALS))).withColumn("account", F.col("code"))
    cols = ["entity", "side", "account", F.col("__date").alias("date"), "amount"]
    return named.select(*cols).unionByName(totals.select(*cols))
