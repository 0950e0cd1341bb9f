"""Recipient identities and reach against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from civicseries.operators.components import connected
from civicseries.plans import recipients as R


def components(pairs):
    root = {x: x for p in pairs for x in p}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


@pytest.mark.parametrize("seed", range(3))
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    # A long chain in no order and a star around the largest node.
    chain = rng.sample(range(1000, 1200), 200)
    pairs += list(zip(chain, chain[1:])) + [(2999, k) for k in range(2000, 2100)] + [(5000, 5000)]
    got = connected(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == components(pairs) and len(got) == len({x for p in pairs for x in p})


def test_identities(spark):
    # Recipients made up for this test.
    rows = [("Acme  corp", "u1"), ("ACME CORP ", "u2"), ("Acme Holding", "U2"), ("Zeta", None), (None, "u9"), ("", " "), (None, None),
            ("Redacted due to PII", "u1"), ("redacted due to pii", "u7"), ("Multiple Recipients", None), ("José", "u5"), ("Jose", "u6")]
    got = R.identities(spark.createDataFrame(rows + rows, "recipient_name string, recipient_uei string")).collect()
    assert sorted(map(tuple, got)) == sorted([
        ("name", "ACME CORP", "ACME CORP"), ("name", "ACME HOLDING", "ACME CORP"), ("uei", "U1", "ACME CORP"), ("uei", "U2", "ACME CORP"),
        ("name", "ZETA", "ZETA"), ("uei", "U9", "U9"), ("uei", "U7", "U7"), ("name", "JOSÉ", "JOSÉ"), ("uei", "U5", "JOSÉ"),
        ("name", "JOSE", "JOSE"), ("uei", "U6", "JOSE")])


def plain_reach(rows, span):
    months = defaultdict(lambda: defaultdict(set))
    for agency, m, name in rows:
        months[agency][m].add(name)
    return {(a, m): len(set().union(*(v for k, v in by.items() if m - span < k <= m))) for a, by in months.items() for m in range(min(by), max(by) + 1)}


@pytest.mark.parametrize("span", [1, 5, 12])
def test_reach_matches_plain_sets(spark, span):
    rng = random.Random(span)
    rows = [(rng.choice(("X", "Y", None)), rng.choice((1, 2, 3, 20, 21, 30, 47)), f"r{rng.randrange(400)}") for _ in range(3000)]
    df = spark.createDataFrame([(a, date(2020 + m // 12, m % 12 + 1, 9), n) for a, m, n in rows],
                               "awarding_agency_name string, action_date date, recipient_name string")
    want = plain_reach(((a and a.lower(), m, n) for a, m, n in rows), span)
    months = R.monthly_recipients(df.union(df.withColumn("recipient_name", F.concat(F.lit(" "), F.upper("recipient_name")))))
    place = lambda r: (r.agency, (r.month.year - 2020) * 12 + r.month.month - 1)  # a month as a number
    assert {place(r): r.recipients for r in R.exact_reach(months, span).collect()} == want
    near = {place(r): r.recipients for r in R.reach(R.sketched(months), span).collect()}
    assert near.keys() == want.keys() and all(abs(near[k] - n) <= max(1, 0.1 * n) for k, n in want.items())


def test_jobs_agree_on_landed_awards(spark, sf001):
    exact = {(r.agency, r.month): r.recipients for r in R.recipient_reach(spark, sf001, exact=True).collect()}
    near = R.recipient_reach(spark, sf001).collect()
    assert len(near) == len(exact) and all(abs(r.recipients - exact[r.agency, r.month]) <= max(1, 0.1 * exact[r.agency, r.month]) for r in near)
    rows = R.recipient_identities(spark, sf001)
    assert rows.count() == rows.select("kind", "value").distinct().count() > 100
