"""Inventory jobs over the landed texts: names, amounts and period labels as parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.functions.amounts import workbook_amount
from civicseries.functions.names import energy_name, ledger_name, sheet_name
from civicseries.functions.periods import activity_period_date, energy_date, ledger_period_date
from civicseries.session import table
from civicseries.sources import sheets as S
from civicseries.sources.award_pages import flatten_pages
from civicseries.sources.energy import energy_long, headers


def ingest_award_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved award-search pages flattened to one row per award result."""
    return flatten_pages(table(spark, data_dir, "award_pages"))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier names of the header and label texts under each naming profile."""
    cells = table(spark, data_dir, "sheet_cells")
    price_heads = S.book(cells, S.PRICE_BOOK, 1).where(F.col("row") == 2).select(F.col("text").alias("source"))
    ind_heads = (S.book(cells, S.INDICATOR_BOOK, S.INDICATOR_SHEETS)
                 .where((F.col("row") == 1) & (F.col("col") == 2)).select(F.col("text").alias("source")))
    sheet = price_heads.unionByName(ind_heads).distinct().select(
        F.lit("sheet").alias("profile"), "source", sheet_name(F.col("source")).alias("name"))
    energy = headers(table(spark, data_dir, "energy_lines")).select("source").distinct().select(
        F.lit("energy").alias("profile"), "source", energy_name(F.col("source")).alias("name"))
    ledger = (table(spark, data_dir, "ledger_labels").where(F.col("varlab").isNotNull())
              .select(F.col("varlab").alias("source")).distinct()
              .select(F.lit("ledger").alias("profile"), "source", ledger_name(F.col("source")).alias("name")))
    return sheet.unionByName(energy).unionByName(ledger)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct amount text of indicator grids and macro bodies with its value."""
    cells = table(spark, data_dir, "sheet_cells")
    grid = (S.year_grid(cells).where(F.col("text").isNotNull())
            .select(F.lit("panel").alias("profile"), "text").distinct())
    macro_rows = S.data_rows(S.book(cells, list(S.MACRO_BOOKS), 1)).select("path", "sheet", "row")
    macro = (S.book(cells, list(S.MACRO_BOOKS), 1).where(F.col("col") >= 2)
             .join(macro_rows, ["path", "sheet", "row"], "left_semi")
             .select(F.lit("macro").alias("profile"), "text").distinct())
    texts = grid.unionByName(macro)
    value = (F.when(F.col("profile") == "panel", workbook_amount(F.col("text"), "panel"))
             .otherwise(workbook_amount(F.col("text"), "macro")))
    return texts.select("profile", "text", value.alias("value"))


def parse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, ledger and energy period labels read as first-of-month dates."""
    cells = table(spark, data_dir, "sheet_cells")
    activity = (S.data_rows(S.book(cells, S.ACTIVITY_BOOK, 3)).select(F.col("label").alias("text")).distinct()
                .select(F.lit("activity").alias("style"), "text", activity_period_date(F.col("text")).alias("date")))
    ledger = (table(spark, data_dir, "ledger_months").select(F.col("year").alias("text")).distinct()
              .select(F.lit("ledger").alias("style"), "text", ledger_period_date(F.col("text")).alias("date")))
    energy = (energy_long(table(spark, data_dir, "energy_lines")).select(F.col("mes").alias("text")).distinct()
              .select(F.lit("energy").alias("style"), "text",
                      F.trunc(energy_date(F.col("text")), "month").alias("date")))
    return activity.unionByName(ledger).unionByName(energy)
