"""Award reports across agencies, types, places and time: running awards and the cube of obligations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.functions.names import agency_slug, strip_ws
from civicseries.functions.periods import fiscal_year
from civicseries.operators.sweep import running_totals
from civicseries.plans.awards import award_rows
from civicseries.session import checkpointed, run_dir, table
from civicseries.sources.award_pages import flatten_pages
from civicseries.sources.store import is_folder
from civicseries.streaming.award_totals import read_totals, run_totals

CUBE = ["agency", "award_type", "place", "fiscal_year"]


def awards_by_day(results: DataFrame) -> DataFrame:
    """Awards running on each day per awarding agency, and their full amounts.

    ``results`` are flattened pages with their fetch time.  An award found more than once
    counts as it was found last.  It runs from its start to its end date, both included, or
    on to the last day shown; awards without a start, or that end before it, are left out.
    """
    found = F.struct("awarding_agency", "start_date", "end_date", "award_amount")
    awards = (results.groupBy("internal_id").agg(F.max_by(found, F.struct("fetched_at", "request_id", "page")).alias("a"))
              .select(agency_slug(F.col("a.awarding_agency")).alias("agency"), "a.start_date", "a.end_date",
                      # Exact sums come back to zero when the last award ends.
                      F.coalesce(F.col("a.award_amount").cast("decimal(28,6)"), F.lit(0)).alias("amount"))
              .where("start_date is not null and (end_date is null or end_date >= start_date)"))
    steps = F.array(F.struct(F.col("start_date").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("sign")))
    changes = checkpointed(awards.select("agency", "amount", F.inline(steps)).where("day is not null")
                           .groupBy("agency", "day").agg(
        F.sum("sign").alias("awards"), F.sum(F.col("amount") * F.col("sign")).alias("award_amount"),
        F.max(F.when(F.col("sign") > 0, F.col("day")).otherwise(F.date_sub("day", 1))).alias("seen")))
    last = changes.agg(F.max("seen")).first()[0]
    totals = running_totals(changes.withColumn("last", F.lit(last).cast("date")), ["agency"], "day", ["awards", "award_amount"], "last")
    return totals.select("agency", "day", "awards", F.col("award_amount").cast("double").alias("award_amount"))


def active_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many awards run on each day, and what they are worth, per awarding agency."""
    return awards_by_day(flatten_pages(table(spark, data_dir, "award_pages"), fetched=True))


def award_cube(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Obligations by every combination of agency, award type, place and July-June fiscal year.

    ``grouped_by`` names the dimensions of a row, so that a null in one of them (rows that
    lack it) is told apart from a subtotal.  Rows are added up by all four first; the
    subtotals are made from those sums.  ``store``: see ``award_rows``.
    """
    columns = ["action_date", "awarding_agency_name", "assistance_type_code", "primary_place_of_performance_county_name",
               "federal_action_obligation"]
    rows = award_rows(spark, data_dir, columns, store).where(F.col("action_date").isNotNull())
    cells = rows.groupBy(
        agency_slug(F.col("awarding_agency_name")).alias("agency"), F.col("assistance_type_code").alias("award_type"),
        strip_ws(F.upper("primary_place_of_performance_county_name")).alias("place"), fiscal_year(F.col("action_date")).alias("fiscal_year"),
    ).agg(F.coalesce(F.sum("federal_action_obligation"), F.lit(0)).alias("amount"), F.count("*").alias("actions"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return (cells.cube(*CUBE).agg(named.alias("grouped_by"), F.sum("amount").cast("double").alias("federal_action_obligation"),
                                  F.sum("actions").alias("actions"))
            .select("grouped_by", *CUBE, "federal_action_obligation", "actions"))


def award_stream_totals(spark: SparkSession, data_dir: str, name: str = "award_actions.parquet") -> DataFrame:
    """Obligations, actions and late actions per agency and month, from the landed awards read as a stream.

    The stream is started again from its checkpoint, where it finds nothing new.
    """
    base = run_dir(spark, "award_totals")
    table_path = os.path.join(data_dir, name)
    source, glob = (table_path, "*.parquet") if is_folder(spark, table_path) else (data_dir, name)
    for _ in range(2):
        run_totals(spark, source, glob, f"{base}/store", f"{base}/checkpoint")
    return read_totals(spark, f"{base}/store")
