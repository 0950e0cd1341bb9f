"""Nearest neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from civicseries.llm import neighbours

def is_query():
    return F.col("vec_id") % 50 == 0



def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({c: F.lit(1) for c in ("node", "query", "vector", "met")})


def share_found(found, m: np.ndarray, tolerance: float = 0.0) -> float:
    """Share of the five true neighbours of every query that were found, any of equally near ones counting."""
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    scores: dict[int, list[float]] = {}
    for r in found:
        scores.setdefault(r.query_id, []).append(r.score)
    hits = 0
    queries = range(0, len(m), 50)
    for q in queries:
        near = unit @ unit[q]
        near[q] = -2
        least = np.sort(near)[-5]
        hits += sum(s >= least - tolerance - 1e-12 for s in scores[q])
    return hits / (5 * len(queries))


def test_order_scores_and_odd_vectors(spark):
    m = np.random.default_rng(2).standard_normal((300, 8))
    rows = list(enumerate(m.tolist()))
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [0.0] * 8), (304, [float("nan")] * 8), (305, [None] * 8),
             (350, [1.0]), (351, [2.0]), (5, rows[5][1]), (None, rows[6][1])]
    found = neighbours.nearest(table(spark, rows), is_query()).collect()
    vectors = {k: np.pad(v, (0, 8 - len(v))) for k, v in rows if k not in (302, 303, 304, 305, None)}
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {0, 50, 100, 150, 200, 250, 300, 350}
    for q, mine in by_query.items():
        score = {k: float(v @ vectors[q] / np.sqrt((v @ v) * (vectors[q] @ vectors[q]))) for k, v in vectors.items() if k != q}
        best = sorted(score, key=lambda k: (-round(score[k], 12), k))[:5]
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5] and [r.vec_id for r in mine] == best
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in mine)
    assert by_query[350][0].vec_id == 351 and [r.vec_id for r in by_query[0][:2]] == [300, 301]


def test_few_vectors(spark):
    df = table(spark, [(0, [1.0, 0.0]), (7, [1.0, 1.0]), (8, [0.0, 1.0])])
    assert [(r.vec_id, r.rank) for r in neighbours.nearest(df, is_query()).orderBy("rank").collect()] == [(7, 1), (8, 2)]
    assert neighbours.nearest(df.limit(0), is_query()).count() == 0


def test_hard_tables_are_searched_more_widely(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 64)
    monkeypatch.setattr(neighbours, "WIDTH", 8)
    m = np.random.default_rng(3).standard_normal((3000, 48))
    assert share_found(neighbours.nearest(table(spark, list(enumerate(m.tolist()))), is_query(), degree=6).collect(), m) >= 0.9


def test_near_copies_are_found(spark):
    rng = np.random.default_rng(4)
    m = rng.standard_normal((2000, 32))
    m[::2] = m[0] + 1e-6 * rng.standard_normal((1000, 32))
    assert share_found(neighbours.nearest(table(spark, list(enumerate(m.tolist()))), is_query()).collect(), m, 1e-9) >= 0.95
