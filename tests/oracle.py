"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["award_actions", "award_pages", "sheet_cells", "energy_lines", "ledger_months",
          "ledger_labels", "population_accounts", "population_projections", "vital_counts",
          "effect_forecasts"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else str(x))) for x in row)


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    """Assert the same multiset of rows, floats within tolerance, column names included."""
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    exp = rows_of(expected.to_dict("records"), cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, g, e)
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert a == b, (c, g, e)
