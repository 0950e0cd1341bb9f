"""Award jobs: typed store, yearly appends, obligations by agency, month and category."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicseries.functions.display import category_label, format_money as money_label
from civicseries.functions.names import agency_slug, strip_ws
from civicseries.functions.periods import fiscal_year, period_bounds, period_label
from civicseries.operators.fill import fill_months
from civicseries.operators.ranking import rank_within
from civicseries.session import run_dir
from civicseries.streaming.awards import run_stream, stream_paths
from civicseries.sources.store import is_folder
from civicseries.sources.awards import (
    append_new_years, ingest_awards, read_award_actions, read_award_store, valid_awards,
)

# Text dimensions offered for category breakdowns.
CATEGORY_COLUMNS = [
    "awarding_agency_name", "awarding_sub_agency_name", "funding_agency_name",
    "funding_sub_agency_name", "recipient_name", "cfda_title",
]

# Assistance type codes of the grant group (block, formula, project and cooperative agreements).
GRANT_TYPE_CODES = ["02", "03", "04", "05"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_award_actions(spark, os.path.join(data_dir, "award_actions.parquet"))


def award_rows(spark: SparkSession, data_dir: str, columns: list[str], store: str | None = None,
               condition: Column | None = None) -> DataFrame:
    """Distinct valid award rows, typed, with ``columns``; ``condition`` is applied first.

    By default the rows come from the landed table, which is validated and
    de-duplicated by whole-row digest on every call, so every column is read.
    With ``store``, the typed table written by ``ingest_award_extracts``, they
    come from rows already validated and stored once each: only ``columns``
    (and the condition's columns) are read and date or year filters reach
    its scan.  A condition on ``action_date`` against ISO text literals means
    the same on both, since the store casts the literals to dates.
    """
    if store is None:
        raw = _raw(spark, data_dir)
        return valid_awards(raw if condition is None else raw.where(condition), columns)
    rows = read_award_store(spark, store)
    return (rows if condition is None else rows.where(condition)).select(*columns)


def _dated(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("action_date").isNotNull())


def obligations_by_agency(rows: DataFrame, grain: str = "fiscal") -> DataFrame:
    """Sum of obligations per agency slug and period (awards label style).

    ``rows`` are typed award rows with ``action_date``, ``awarding_agency_name``
    and ``federal_action_obligation``.  Monthly output is zero-filled within
    each agency's years (see ``fill_months``).
    """
    df = _dated(rows).withColumn("agency", agency_slug(F.col("awarding_agency_name")))
    if grain == "monthly":
        filled = fill_months(df, ["agency"], "action_date", "federal_action_obligation")
        d = F.make_date("year", "month", F.lit(1))
        return filled.select(
            "agency",
            period_label(d, "monthly", "awards").alias("time_period"),
            F.date_format(d, "yyyy-MM").alias("parsed_period"),
            "federal_action_obligation",
        )
    return (df.groupBy("agency", period_label(F.col("action_date"), grain, "awards").alias("time_period"))
              .agg(F.coalesce(F.sum("federal_action_obligation"), F.lit(0)).cast("double")
                   .alias("federal_action_obligation")))


def _monthly_sums(rows: DataFrame, *keys) -> DataFrame:
    """One row per key and month with the sum of amounts: all that longer periods need."""
    month = F.trunc("action_date", "month").alias("month")
    return _dated(rows).groupBy(*keys, month).agg(F.coalesce(F.sum("federal_action_obligation"), F.lit(0)).alias("amount"))


def _by_grain(months: DataFrame, keys: list[str], grains: tuple[str, ...]) -> DataFrame:
    """Monthly sums added up to each grain, with the awards' period labels."""
    labels = F.array(*(F.struct(F.lit(g).alias("grain"), period_label(F.col("month"), g, "awards").alias("time_period"))
                       for g in grains))
    return (months.select(*keys, "amount", F.explode(labels).alias("p"))
            .groupBy(*keys, "p.grain", "p.time_period").agg(F.sum("amount").cast("double").alias("federal_action_obligation")))


def award_obligation_series(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Obligations in total and per awarding agency at every grain, for the award charts.

    A monthly series has all twelve months of each calendar year in which it has a row.
    """
    rows = award_rows(spark, data_dir, ["action_date", "awarding_agency_name", "federal_action_obligation"], store)
    agencies = (_monthly_sums(rows, agency_slug(F.col("awarding_agency_name")).alias("agency"))
                .select(F.lit("agency").alias("scope"), "agency", "month", "amount"))
    total = (agencies.groupBy("month").agg(F.sum("amount").alias("amount"))
             .select(F.lit("total").alias("scope"), F.lit(None).cast("string").alias("agency"), "month", "amount"))
    months = agencies.unionByName(total)
    start = F.trunc("month", "year")
    empty = (months.select("scope", "agency", start.alias("start")).distinct()
             .select("scope", "agency", F.explode(F.sequence("start", F.add_months("start", 11), F.expr("interval 1 month"))).alias("month"),
                     F.lit(0).alias("amount")))
    keys = ["scope", "agency"]
    return (_by_grain(months.unionByName(empty), keys, ("monthly",))
            .unionByName(_by_grain(months, keys, ("quarterly", "yearly", "fiscal")))
            .select(*keys, "grain", "time_period", "federal_action_obligation"))


def award_category_periods(spark: SparkSession, data_dir: str, column: str = "awarding_sub_agency_name",
                           time_period: str | None = None, store: str | None = None) -> DataFrame:
    """Obligations by a sentence-cased award dimension per calendar year, quarter and month.

    ``time_period`` (``2020``, ``2020q1`` or ``2020Mar``) returns that period alone.
    """
    if column not in CATEGORY_COLUMNS:
        raise ValueError(f"unknown category column {column!r}; expected one of {CATEGORY_COLUMNS}")
    rows = obligations_by_category(_dated(award_rows(spark, data_dir, ["action_date", column, "federal_action_obligation"], store)), column)
    out = (_by_grain(_monthly_sums(rows, "category"), ["category"], ("yearly", "quarterly", "monthly"))
           .select("grain", "time_period", "category", "federal_action_obligation"))
    return out if time_period is None else out.where(F.col("time_period") == time_period)


def ingest_award_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the landed award rows into a store partitioned by fiscal year.

    Invalid rows go to a quarantine table with the reason.  Returns the store.
    """
    base = run_dir(spark, "awards")
    store, quarantine = os.path.join(base, "store"), os.path.join(base, "quarantine")
    ingest_awards(_raw(spark, data_dir), store, quarantine)
    return read_award_store(spark, store)


def append_award_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each fiscal year the store lacks, guarded year by year, twice over.

    The second pass stands for a restart after a stop; it must add nothing.
    Returns the stored row count per fiscal year.
    """
    store = os.path.join(run_dir(spark, "award_years"), "store")
    raw = _raw(spark, data_dir)
    append_new_years(raw, store)
    append_new_years(raw, store)
    return (spark.read.parquet(store).groupBy(F.col("fiscal_year").cast("int").alias("fiscal_year"))
                 .agg(F.count(F.lit(1)).alias("rows")))


def award_totals_by_agency(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Obligations per awarding agency and July-June fiscal year (``store``: see ``award_rows``)."""
    rows = award_rows(spark, data_dir, ["action_date", "awarding_agency_name", "federal_action_obligation"], store)
    return obligations_by_agency(rows, "fiscal")


def award_monthly_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Monthly obligations per awarding agency, every month of each year with data."""
    rows = award_rows(spark, data_dir, ["action_date", "awarding_agency_name", "federal_action_obligation"], store)
    return obligations_by_agency(rows, "monthly")


def obligations_by_category(rows: DataFrame, column: str) -> DataFrame:
    """Sum of obligations per sentence-cased category (and any other grouping present)."""
    if column not in CATEGORY_COLUMNS:
        raise ValueError(f"unknown category column {column!r}; expected one of {CATEGORY_COLUMNS}")
    return rows.where(F.col(column).isNotNull()).withColumn("category", category_label(F.col(column)))


def period_condition(year: int, grain: str = "fiscal", quarter: int | None = None,
                     month: int | None = None) -> Column:
    """Action dates in one period (see ``period_bounds``), as ISO literals a scan can apply."""
    lo, hi = period_bounds(year, grain, quarter, month)
    return F.col("action_date").between(lo, hi)


def filter_period(rows: DataFrame, year: int, grain: str = "fiscal", quarter: int | None = None,
                  month: int | None = None, require_rows: bool = False) -> DataFrame:
    """Award rows, landed or stored, whose action date falls in one period.

    ``require_rows`` raises ``ValueError`` when the period has no row at all,
    checking the requested period itself; it costs a job.
    """
    out = rows.where(period_condition(year, grain, quarter, month))
    if require_rows and out.limit(1).count() == 0:
        lo, hi = period_bounds(year, grain, quarter, month)
        raise ValueError(f"no award rows between {lo} and {hi}")
    return out


def award_totals_by_category(spark: SparkSession, data_dir: str, fiscal_year_july: int = 2024,
                             column: str = "awarding_sub_agency_name", grain: str = "fiscal",
                             quarter: int | None = None, month: int | None = None,
                             require_rows: bool = False, store: str | None = None) -> DataFrame:
    """Obligations in one period by a sentence-cased award dimension.

    By default the period is the July-June fiscal year ``fiscal_year_july``;
    ``grain`` ``yearly``, ``quarterly`` or ``monthly`` select that calendar
    year, or a quarter or month of it, instead.
    """
    if column not in CATEGORY_COLUMNS:
        raise ValueError(f"unknown category column {column!r}; expected one of {CATEGORY_COLUMNS}")
    cond = period_condition(fiscal_year_july, grain, quarter, month)
    rows = award_rows(spark, data_dir, ["action_date", column, "federal_action_obligation"], store, cond)
    if require_rows:
        filter_period(rows, fiscal_year_july, grain, quarter, month, require_rows=True)
    cats = obligations_by_category(_dated(rows), column)
    return (cats.groupBy("category")
                .agg(F.coalesce(F.sum("federal_action_obligation"), F.lit(0)).cast("double")
                     .alias("federal_action_obligation")))


def rank_award_categories(spark: SparkSession, data_dir: str,
                          column: str = "awarding_sub_agency_name", store: str | None = None) -> DataFrame:
    """Each fiscal year's categories ranked by obligations, largest first, ties by name."""
    rows = award_rows(spark, data_dir, ["action_date", column, "federal_action_obligation"], store)
    cats = obligations_by_category(_dated(rows), column)
    totals = (cats.groupBy(fiscal_year(F.col("action_date"), 7).alias("fiscal_year"), "category")
                  .agg(F.coalesce(F.sum("federal_action_obligation"), F.lit(0)).cast("double")
                       .alias("federal_action_obligation")))
    order = [F.col("federal_action_obligation").desc(), F.col("category").asc()]
    # Recipients grow with the data, so ranks come from a global sort, not one task per year.
    return rank_within(totals, ["fiscal_year"], order)


def recipient_concentration(rows: DataFrame, top: int = 10) -> DataFrame:
    """Share of each July-June fiscal year's obligations held by its ``top`` recipients.

    ``rows`` are typed award rows with ``action_date``, ``recipient_name`` and
    ``federal_action_obligation``.  Recipients are ranked by their exact
    decimal sum, largest first, ties by name; rows without a recipient count
    toward the year's total but are not ranked.  ``share`` is the recipient's
    sum over the year's total (null when the total is 0) and
    ``cumulative_share`` the share of ranks 1 to ``rank`` together.

    Sums are combined map-side before any shuffle, so a recipient holding a
    large part of all rows costs one partial sum per task; the rank filter
    becomes a per-task group limit, so at most ``top`` rows per year and task
    reach the final sort, and the per-year totals are a handful of rows that
    adaptive execution broadcasts once their size is known.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    dated = _dated(rows).withColumn("fiscal_year", fiscal_year(F.col("action_date"), 7))
    amount = F.coalesce(F.sum("federal_action_obligation"), F.lit(0))
    by_recipient = (dated.where(F.col("recipient_name").isNotNull())
                    .groupBy("fiscal_year", "recipient_name").agg(amount.alias("amount")))
    order = Window.partitionBy("fiscal_year").orderBy(F.col("amount").desc(), F.col("recipient_name").asc())
    leaders = by_recipient.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = dated.groupBy("fiscal_year").agg(amount.alias("year_total"))
    running = Window.partitionBy("fiscal_year").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    out = (leaders.join(totals, "fiscal_year")
           .withColumn("cumulative", F.sum("amount").over(running)))
    total = F.nullif(F.col("year_total").cast("double"), F.lit(0.0))
    return out.select(
        F.col("fiscal_year").cast("int").alias("fiscal_year"), F.col("rank").cast("int").alias("rank"),
        "recipient_name", F.col("amount").cast("double").alias("federal_action_obligation"),
        F.col("year_total").cast("double").alias("year_total"),
        F.try_divide(F.col("amount").cast("double"), total).alias("share"),
        F.try_divide(F.col("cumulative").cast("double"), total).alias("cumulative_share"))


def award_recipient_concentration(spark: SparkSession, data_dir: str, top: int = 10,
                                  store: str | None = None) -> DataFrame:
    """Share of obligations held by the ten largest recipients of each July-June fiscal year."""
    rows = award_rows(spark, data_dir, ["action_date", "recipient_name", "federal_action_obligation"], store)
    return recipient_concentration(rows, top)


def distinct_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency menu: ``Total`` first, then each distinct agency slug in binary order."""
    slugs = (_raw(spark, data_dir).where(F.col("awarding_agency_name").isNotNull())
             .select(agency_slug(F.col("awarding_agency_name")).alias("agency")).distinct())
    # One ordered window over the distinct agencies: a menu of tens of names, however many rows.
    ranked = slugs.withColumn("position", (F.row_number().over(Window.orderBy("agency")) + 1).cast("int"))
    total = slugs.sparkSession.createDataFrame([("Total", 1)], "agency string, position int")
    return total.unionByName(ranked)


def select_awards(spark: SparkSession, data_dir: str, type_codes: list[str] | None = None,
                  fiscal_year_october: int = 2020, place: str = "ISLA SERENA",
                  store: str | None = None) -> DataFrame:
    """Award rows of one type group, October-September fiscal year and place of performance."""
    codes = list(type_codes or GRANT_TYPE_CODES)
    lo, hi = f"{fiscal_year_october - 1}-10-01", f"{fiscal_year_october}-09-30"
    wanted = strip_ws(F.upper(F.col("primary_place_of_performance_state_name"))) == place.strip().upper()
    cond = F.col("action_date").between(lo, hi) & F.col("assistance_type_code").isin(codes) & wanted
    cols = ["assistance_transaction_unique_key", "action_date", "federal_action_obligation",
            "assistance_type_code", "awarding_agency_name", "recipient_name"]
    return _dated(award_rows(spark, data_dir, cols, store, cond))


def agency_condition(agency: str) -> Column | None:
    """Rows of one agency named in any case or spacing; None for ``total``, which keeps every row."""
    slug = "_".join(agency.strip().lower().split())
    return None if slug == "total" else agency_slug(F.col("awarding_agency_name")) == slug


def filter_agency(rows: DataFrame, agency: str) -> DataFrame:
    """Rows of one agency named in any case or spacing; ``total`` keeps every row."""
    cond = agency_condition(agency)
    return rows if cond is None else rows.where(cond)


def filter_entity(spark: SparkSession, data_dir: str,
                  agency: str = "Department of Health Services", store: str | None = None) -> DataFrame:
    """Award rows of one awarding agency, matched on the normalised name."""
    cols = ["assistance_transaction_unique_key", "action_date", "federal_action_obligation",
            "awarding_agency_name"]
    return award_rows(spark, data_dir, cols, store, agency_condition(agency))


def format_money(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Agency fiscal-year totals with a compact dollar label such as ``-$1.5M``."""
    totals = award_totals_by_agency(spark, data_dir, store)
    return totals.withColumn("label", money_label(F.col("federal_action_obligation")))


def add_calendar(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Calendar parts of each distinct valid action date, with both fiscal years."""
    if store is None:
        dates = valid_awards(_raw(spark, data_dir), ["action_date"], distinct=False)
    else:
        dates = read_award_store(spark, store).select("action_date")
    dates = dates.where(F.col("action_date").isNotNull()).distinct()
    d = F.col("action_date")
    return dates.select(
        d, F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"), fiscal_year(d, 7).alias("fiscal_july"),
        fiscal_year(d, 10).alias("fiscal_october"))


# Columns returned by the streaming load.
STREAM_COLUMNS = ["assistance_transaction_unique_key", "action_date", "fiscal_year", "federal_action_obligation",
                  "awarding_agency_name", "recipient_name", "assistance_type_code"]


def stream_award_extracts(spark: SparkSession, data_dir: str, name: str = "award_actions.parquet") -> DataFrame:
    """Stream the landed award files into the typed store, then restart from the checkpoint.

    The restart finds no new input and must leave the store unchanged.
    Late rows (an action date in an earlier fiscal year) stay under their
    stamped year.  Returns the store.
    """
    paths = stream_paths(run_dir(spark, "award_stream"))
    # A table is one file, or a folder of part files.
    table_path = os.path.join(data_dir, name)
    source, glob = (table_path, "*.parquet") if is_folder(spark, table_path) else (data_dir, name)
    for _ in range(2):
        run_stream(spark, source, glob, paths["store"], paths["quarantine"], paths["checkpoint"])
    return spark.read.parquet(paths["store"]).select(*STREAM_COLUMNS)
