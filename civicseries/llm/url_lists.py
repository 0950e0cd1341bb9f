"""Web captures judged by the URL lists of their day.

Dated list entries become intervals in which a domain is listed; a capture is
matched with the intervals of its host and parent domains that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Scheme, user info and host of a URL; like browsers, it takes a backslash for a slash.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^/?#\\:]*)"


def host(url: Column) -> Column:
    """Lower-case host of a URL without a final dot; null where there is none.

    Crawled URLs often hold characters that the standard forbids, so only the host's place counts.
    """
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (list, domain, valid_from, valid_to) from dated ``add`` and ``remove`` entries.

    ``valid_to`` is exclusive and null while the entry stands.  Of several entries at one
    time a removal wins; entries without list, domain or time, or with another action, are ignored.
    """
    dated = (entries.select("list", F.lower("domain").alias("domain"), "action", F.col("dated").cast("timestamp").alias("dated"))
             .filter("list is not null and domain is not null and dated is not null and action in ('add', 'remove')")
             .groupBy("list", "domain", "dated").agg(F.max("action").alias("action")))
    history = Window.partitionBy("list", "domain").orderBy("dated")
    changes = dated.withColumn("was", F.lag("action", 1, "remove").over(history)).filter("action <> was")
    return (changes.withColumn("valid_to", F.lead("dated").over(history)).filter("action = 'add'")
            .select("list", "domain", F.col("dated").alias("valid_from"), "valid_to"))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the list entry in force when it was fetched.

    ``captures`` has page_id, url and fetched_at; ``entries`` has list, domain, action
    (add, remove) and dated.  Returns page_id, host, fetched_at, listed, and of the most
    specific domain that applies (then the first list by name) list, domain and
    valid_from.

    Visits are looked up once per host and time, so repeated rows and hot hosts add
    little; names without a dot, such as com, are only looked up if a list has such an entry.  A capture with a null or unreadable URL or no fetch time is not listed;
    repeated rows stay repeated; without captures there are no rows; other columns are
    ignored.
    """
    captures = captures.select("page_id", host(F.col("url")).alias("host"), F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    labels = F.split("host", r"\.")
    intervals = listed_intervals(entries)
    shortest = 2 if intervals.filter("not contains(domain, '.')").isEmpty() else 1
    suffixes = F.transform(F.sequence(F.lit(0), F.size(labels) - shortest),
                           lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    suffixes = F.when(F.size(labels) >= shortest, suffixes)
    visits = (captures.filter("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
              .select("host", "fetched_at", F.explode(suffixes).alias("domain")))
    found = (visits.join(intervals, "domain")
             .filter("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
             .groupBy("host", "fetched_at")
             .agg(F.min(F.struct((-F.length("domain")).alias("n"), "list", "domain", "valid_from")).alias("entry")))
    return captures.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "host", "fetched_at", F.col("entry").isNotNull().alias("listed"),
        "entry.list", "entry.domain", "entry.valid_from")
