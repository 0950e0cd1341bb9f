"""Saved award-search responses: one JSON page per row, flattened to award results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one award result in a saved response and the output column for each.
RESULT_FIELDS = {
    "internal_id": "internal_id",
    "Award ID": "award_id",
    "Recipient Name": "recipient_name",
    "Start Date": "start_date",
    "End Date": "end_date",
    "Award Amount": "award_amount",
    "Award Type": "award_type",
    "Awarding Agency": "awarding_agency",
    "Awarding Sub Agency": "awarding_sub_agency",
    "Funding Agency": "funding_agency",
    "Funding Sub Agency": "funding_sub_agency",
}

RESULT_SCHEMA = T.StructType(
    [T.StructField("internal_id", T.LongType())]
    + [T.StructField(k, T.DoubleType() if k == "Award Amount" else T.StringType())
       for k in RESULT_FIELDS if k != "internal_id"])

PAGE_SCHEMA = T.StructType([
    T.StructField("limit", T.LongType()),
    T.StructField("results", T.ArrayType(RESULT_SCHEMA)),
    T.StructField("page_metadata", T.StructType([T.StructField("page", T.LongType()),
                                                 T.StructField("hasNext", T.BooleanType())])),
])


def flatten_pages(pages: DataFrame, fetched: bool = False) -> DataFrame:
    """One row per distinct (request_id, page, internal_id); a retried page counts once.

    Bodies are parsed with the declared schema.  When a page was saved more
    than once, the copy fetched last supplies the values; ``fetched`` adds its time.
    """
    parsed = pages.select("request_id", "page", "fetched_at",
                          F.from_json("body", PAGE_SCHEMA).alias("b"))
    results = parsed.select("request_id", "page", "fetched_at", F.explode("b.results").alias("r"))
    flat = results.select(
        F.col("request_id").cast("bigint").alias("request_id"), F.col("page").cast("int").alias("page"),
        "fetched_at", *[F.col("r")[k].alias(v) for k, v in RESULT_FIELDS.items()])
    latest = (flat.where(F.col("internal_id").isNotNull())
              .groupBy("request_id", "page", "internal_id")
              .agg(F.max_by(F.struct(*[v for v in RESULT_FIELDS.values() if v != "internal_id"]),
                            F.col("fetched_at")).alias("x"), F.max("fetched_at").alias("fetched_at")))
    return latest.select(
        "request_id", "page", "internal_id", F.col("x.award_id"), F.col("x.recipient_name"),
        F.try_to_date(F.col("x.start_date"), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(F.col("x.end_date"), "yyyy-MM-dd").alias("end_date"),
        F.col("x.award_amount"), F.col("x.award_type"), F.col("x.awarding_agency"),
        F.col("x.awarding_sub_agency"), F.col("x.funding_agency"), F.col("x.funding_sub_agency"),
        *(["fetched_at"] if fetched else []))
