"""Utility CSV lines (ISO-8859-1) decoded into a long table of dated metrics.

The landed table holds one row per raw line.  Line 1 of each file is its
header; headers become metric names by the energy naming profile and the
spare trailing column is dropped.  Each data line is split on commas outside
double quotes, exploded to one row per field and matched to the header by
position.  Each line meets its file's header once, as a small map from
position to metric name, and is exploded only after that join, so no shuffle
carries a row per field; a single metric is read by its position without any
explode at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicseries.functions.amounts import energy_amount
from civicseries.functions.names import energy_name, strip_ws
from civicseries.functions.periods import energy_date

# Comma not inside a double-quoted field.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line with double-quote quoting, quotes removed."""
    raw = F.split(line, _FIELD_SPLIT)
    return F.transform(raw, lambda f: F.regexp_replace(F.regexp_replace(f, r'^"(.*)"$', "$1"), '""', '"'))


def decoded(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", F.decode(F.col("line"), "ISO-8859-1").alias("text"))


def headers(lines: DataFrame) -> DataFrame:
    """``(path, pos, source, metric)`` for every named header field of each file."""
    head = decoded(lines.where(F.col("line_no") == 1)).select("path", "text").distinct()
    fields = head.select("path", F.posexplode(csv_fields(F.regexp_replace("text", r"[\r\n]+$", ""))))
    return (fields.where(strip_ws(F.col("col")) != "")
                  .select("path", "pos", F.col("col").alias("source"), energy_name(F.col("col")).alias("metric")))


def header_maps(lines: DataFrame) -> DataFrame:
    """``(path, names)``: each file's data columns as a map from field position to metric."""
    head = headers(lines).where(F.col("pos") > 0)
    return head.groupBy("path").agg(
        F.map_from_entries(F.array_sort(F.collect_set(F.struct("pos", "metric")))).alias("names"))


def _data_fields(lines: DataFrame) -> DataFrame:
    data = decoded(lines.where(F.col("line_no") > 1)).select("path", "text").distinct()
    return data.select("path", csv_fields(F.regexp_replace("text", r"[\r\n]+$", "")).alias("f"))


def energy_long(lines: DataFrame, on_error: str = "raise") -> DataFrame:
    """``(path, mes, date, metric, value)``: one row per path, distinct data line and metric.

    ``mes`` is read as month/day/year (null when impossible, row kept);
    values lose commas and surrounding space, ``-`` or empty is null, and
    anything else that is not a number raises.
    """
    # Exploding the header's names keeps the metrics that a short line lacks, as nulls.
    named = _data_fields(lines).join(header_maps(lines), "path")
    rows = (named.select("path", F.get(F.col("f"), 0).alias("mes"), "f", F.explode("names").alias("pos", "metric"))
                 .withColumn("col", F.get(F.col("f"), F.col("pos"))))
    return rows.select(
        "path", "mes", energy_date(F.col("mes")).alias("date"), "metric",
        energy_amount(F.col("col"), on_error, guard=F.col("metric").isNotNull()).alias("value"))


def metric_values(lines: DataFrame, metric: str, on_error: str = "raise") -> DataFrame:
    """``energy_long`` restricted to one metric, read by its header position without exploding lines."""
    where = headers(lines).where((F.col("metric") == metric) & (F.col("pos") > 0)).select("path", "pos").distinct()
    rows = _data_fields(lines).join(where, "path")
    return rows.select("path", F.get(F.col("f"), 0).alias("mes"), energy_date(F.get(F.col("f"), 0)).alias("date"),
                       F.lit(metric).alias("metric"),
                       energy_amount(F.get(F.col("f"), F.col("pos")), on_error, guard=F.lit(True)).alias("value"))
