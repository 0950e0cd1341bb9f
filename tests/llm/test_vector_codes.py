"""Vector codes against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicseries.llm import vector_codes


def plain_version(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = max(-(-max(len(r[1]) for r in kept) // parts), 1)
    cut = [[[math.floor(256 * x) for x in (r[1] + [0.0] * (parts * width))[p * width:(p + 1) * width]] for p in range(parts)] for r in kept]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        groups = defaultdict(list)
        for v, found in zip(cut, assign()):
            for p, (_, k) in enumerate(found):
                groups[p, k].append(v[p])
        for (p, k), members in groups.items():
            books[p][k] = [sum(x) // len(members) for x in zip(*members)]
    labels, out = Counter(), []
    for r, found in zip(kept, assign()):
        out.append((r[0], "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), r[2]))
        labels[r[2]] += out[-1][2]
    mark = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return Counter((i, c, e, labels[label], mark) for i, c, e, label in out)


@pytest.mark.parametrize("parts, size, entries", [(4, 12, 5), (3, 15, 7), (16, 64, 64)])
def test_codes_match_plain_integers(spark, parts, size, entries):
    rng = random.Random(size)
    # Few distinct components make many ties.
    rows = [(k, [rng.choice((-1.5, -0.25, 0.0, 0.3, 1.0)) for _ in range(size)], rng.choice((None, 1, 2))) for k in range(150)]
    rows += [(7, rows[7][1], 1), (None, rows[3][1], None), (200, None, 1), (201, [None] * size, 1), (202, [float("nan")] * size, 2),
             (203, [float("inf")] * size, 2), (204, [1.0, 2.0], 2), (205, [], None), (206, [1e-9, -1e-9] + [900.0] * (size - 2), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    df = df.withColumns({c: F.lit(1) for c in ("code", "error", "own", "n", "part")})
    got = vector_codes.coded_vectors(df, parts, entries)
    assert Counter(map(tuple, got.collect())) == plain_version(rows, parts, entries, 2)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 16, 3)], "vec_id long, embedding array<float>, label int")
    assert [r[:4] for r in vector_codes.coded_vectors(df).collect()] == [(1, "00" * 16, 0, 0)]
    assert vector_codes.coded_vectors(df.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [3e38] * 16, 3), (2, [-3e38] * 16, 3)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.coded_vectors(huge, entries=1).count() == 2


def test_transform_keeps_distances():
    m = np.random.default_rng(1).integers(-99, 99, (6, 5))
    t = vector_codes.walsh(m)
    assert (((t[0] - t) ** 2).sum(axis=1) == 8 * ((m[0] - m) ** 2).sum(axis=1)).all() and (t[:, 0] == m.sum(axis=1)).all()


def test_codes_stand_for_near_vectors(spark):
    m = np.random.default_rng(2).standard_normal((300, 16))
    df = spark.createDataFrame([(k, v, 0) for k, v in enumerate(m.tolist())], "vec_id long, embedding array<double>, label int")
    rows = vector_codes.usable_vectors(df)
    books = vector_codes.learn(rows, parts=8)
    back = vector_codes.decoded(vector_codes.encoded(rows, books), books).collect()
    assert np.mean([((m[r.vec_id] - r.embedding) ** 2).sum() for r in back]) < 0.1 * (m ** 2).sum(axis=1).mean()
