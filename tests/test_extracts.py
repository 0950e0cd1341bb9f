"""Extracts with changing columns keep every column and every character."""

from __future__ import annotations

import os

from civicseries.sources.extracts import load_extract, read_extracts

# Rows made up for this test, with quotes, line breaks, outer spaces and zeros.
OLD = 'Award-ID,fiscal_year,Note\n007,2020," a ""b""\r\nc\\ "\n008,2020,\n008,2020,\n'
NEW = 'Total-Amount,Note,fiscal_year,award_id\n-1.50,"x,y",2021,009\n'


def test_columns_are_merged_and_years_stay(spark, tmp_path):
    store, rows = str(tmp_path / "store"), {}
    for order in (("old", "new"), ("new", "old"), ("old",)):
        for name in order:
            path = tmp_path / f"{name}.csv"
            path.write_bytes((OLD if name == "old" else NEW).encode())
            before = {f: os.stat(tmp_path / "store" / f).st_mtime_ns for f in os.listdir(store)} if os.path.exists(store) else {}
            load_extract(spark, str(path), store)
            kept = "fiscal_year=2021" if name == "old" else "fiscal_year=2020"
            assert kept not in before or os.stat(tmp_path / "store" / kept).st_mtime_ns == before[kept]
        rows[order] = sorted(tuple(map(str, (r.award_id, r.fiscal_year, r.note, r.total_amount))) for r in read_extracts(spark, store).collect())
    assert set(map(tuple, rows.values())) == {(("007", "2020", ' a "b"\r\nc\\ ', "None"), ("008", "2020", "None", "None"),
                                               ("008", "2020", "None", "None"), ("009", "2021", "x,y", "-1.50"))}
