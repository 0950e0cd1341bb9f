"""Who received awards: names and identifiers that belong together, and how many each agency reached."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicseries.functions.names import agency_slug, collapse_ws
from civicseries.operators.components import connected
from civicseries.operators.sweep import running_totals
from civicseries.plans.awards import award_rows
from civicseries.session import run_dir

#: Names that stand for many recipients, and so link nothing.
COLLECTIVE_NAMES = ["REDACTED DUE TO PII", "MULTIPLE RECIPIENTS"]


def recipient_name(text: Column) -> Column:
    """A name or identifier in upper case with single spaces; null without any text."""
    return F.nullif(collapse_ws(F.upper(text)), F.lit(""))


def identities(rows: DataFrame) -> DataFrame:
    """Every name and identifier of ``rows`` (recipient_name, recipient_uei) with the recipient it belongs to.

    A row with both links them, directly or through any number of others.  A recipient is
    called by its first name, or by its first identifier if it has no name.  Collective
    names link nothing and are not listed.
    """
    name, uei = recipient_name(F.col("recipient_name")), recipient_name(F.col("recipient_uei"))
    # Names sort before identifiers, so the smallest member of a group is its first name.
    pairs = rows.select(F.when(~name.isin(COLLECTIVE_NAMES), F.concat(F.lit("1"), name)).alias("a"),
                        F.concat(F.lit("2"), uei).alias("b")).distinct()
    links = pairs.select(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b")).where("a is not null")
    kind = F.when(F.col("node").startswith("1"), "name").otherwise("uei")
    return connected(links).select(kind.alias("kind"), F.substr("node", F.lit(2)).alias("value"), F.substr("root", F.lit(2)).alias("recipient"))


def recipient_identities(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Recipient names and identifiers of the awards that belong to the same recipient."""
    return identities(award_rows(spark, data_dir, ["recipient_name", "recipient_uei"], store))


def monthly_recipients(rows: DataFrame) -> DataFrame:
    """Each agency's different recipients in each month, from dated award rows with a recipient."""
    name = F.coalesce(recipient_name(F.col("recipient_name")), F.lit(""))
    return (rows.where("action_date is not null and recipient_name is not null")
            .select(agency_slug(F.col("awarding_agency_name")).alias("agency"), F.trunc("action_date", "month").alias("month"),
                    name.alias("recipient")).distinct())


def sketched(recipients: DataFrame) -> DataFrame:
    """One sketch per agency and month; sketches of any months can be merged to count their recipients together."""
    return recipients.groupBy("agency", "month").agg(F.hll_sketch_agg("recipient", 12).alias("sketch"))


def reach(sketches: DataFrame, span: int = 12) -> DataFrame:
    """Recipients in the ``span`` months up to each month, from stored sketches (within about 2 %).

    Every month from an agency's first to its last is listed, with 0 where the span is empty.
    """
    months = sketches.groupBy("agency").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    empty = months.select("agency", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"),
                          F.lit(None).cast("binary").alias("sketch"), F.lit(None).cast("date").alias("last"))
    seen = F.sequence(F.lit(0), F.lit(span - 1))
    covered = (sketches.select("agency", F.explode(F.transform(seen, lambda k: F.add_months("month", k))).alias("month"), "sketch",
                               F.lit(None).cast("date").alias("last")))
    merged = covered.union(empty).groupBy("agency", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("recipients"), F.count_if(F.col("sketch").isNull()).alias("listed"))
    return merged.where("listed > 0").select("agency", "month", F.coalesce("recipients", F.lit(0)).alias("recipients"))


def exact_reach(recipients: DataFrame, span: int = 12) -> DataFrame:
    """As ``reach``, without error, from each month's different recipients.

    A recipient counts from a month it appears in until ``span`` months later or until it
    appears again, so no month is counted twice and none is copied for every span.
    """
    last = F.max("month").over(Window.partitionBy("agency"))
    again = F.lead("month").over(Window.partitionBy("agency", "recipient").orderBy("month"))
    spells = recipients.select("agency", "month", F.least(again, F.add_months("month", span)).alias("until"))
    steps = F.array(F.struct(F.col("month").alias("at"), F.lit(1).alias("recipients")),
                    F.struct(F.col("until").alias("at"), F.lit(-1).alias("recipients")))
    changes = spells.select("agency", F.inline(steps)).groupBy("agency", "at").agg(
        F.sum("recipients").alias("recipients"), F.max(F.when(F.col("recipients") > 0, F.col("at"))).alias("month"))
    dated = changes.select("agency", "at", "recipients", last.alias("last"))
    return running_totals(dated, ["agency"], "at", ["recipients"], "last", "month").withColumnRenamed("at", "month")


def recipient_reach(spark: SparkSession, data_dir: str, span: int = 12, exact: bool = False, store: str | None = None) -> DataFrame:
    """Different recipients that each agency reached in the ``span`` months up to each month.

    The awards are read once, into a stored summary per agency and month that answers every
    span: a sketch, or each month's recipients where ``exact`` counts are asked for.
    """
    if span < 1:
        raise ValueError("span must be at least one month")
    recipients = monthly_recipients(award_rows(spark, data_dir, ["action_date", "awarding_agency_name", "recipient_name"], store))
    summary = os.path.join(run_dir(spark, "recipient_reach"), "months")
    (recipients if exact else sketched(recipients)).write.parquet(summary)
    return (exact_reach if exact else reach)(spark.read.parquet(summary), span)
