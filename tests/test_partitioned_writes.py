"""Stores partitioned by year are written row by row: no task holds or spills its rows to sort them."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

import pytest

from civicseries.sources import store as S

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_award_loads_spill_nothing(tmp_path):
    # Award rows made up for this test; every sort of more than 100 rows spills.
    events = tmp_path / "events"
    events.mkdir()
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from civicseries.sources import awards as A
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.ui.showConsoleProgress", "false").config("spark.sql.shuffle.partitions", "2")
                 .config("spark.checkpoint.dir", {str(tmp_path / "shared")!r})
                 .config("spark.shuffle.spill.numElementsForceSpillThreshold", "100")
                 .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", {events.as_uri()!r})
                 .config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.compress", "false").getOrCreate())
        rows = [tuple(str(k) if c == "award_id_fain" else 2020 + k % 3 if c == "fiscal_year" else None
                      for c in A.RAW_SCHEMA.fieldNames()) for k in range(2000)]
        raw = spark.createDataFrame(rows + rows[:20], A.RAW_SCHEMA)
        A.append_new_years(raw, {str(tmp_path / "years")!r})
        A.ingest_awards(raw, {str(tmp_path / "store")!r}, {str(tmp_path / "quarantine")!r})
        print("rows", *(spark.read.parquet(p).count() for p in ({str(tmp_path / "years")!r}, {str(tmp_path / "store")!r})))
        spark.stop()
    """)
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows 2000 2000" in out.stdout
    tasks = [json.loads(line)["Task Metrics"] for file in events.iterdir() if not file.name.startswith(".")
             for line in file.read_text().splitlines() if '"SparkListenerTaskEnd"' in line]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) >= 4000
    assert sum(t["Memory Bytes Spilled"] + t["Disk Bytes Spilled"] for t in tasks) == 0


@pytest.mark.parametrize("folders", [2, 32])
def test_rows_of_more_folders_than_are_open_are_written_too(spark, tmp_path, monkeypatch, folders):
    monkeypatch.setattr(S, "OPEN_FOLDERS", folders)
    rows = spark.range(0, 1000, 1, 3).selectExpr("id", "if(id % 7 = 0, null, id % 7) AS part")
    stored = S.load_if_empty(rows, str(tmp_path / "store"), partition_by=["part"])
    assert {tuple(r) for r in stored.select("id", "part").collect()} == {(k, k % 7 or None) for k in range(1000)}
    assert stored.count() == 1000


def test_a_partitioned_write_leaves_the_session_as_it_was(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with pytest.raises(ValueError), S.open_folders(spark):
        assert spark.conf.get(setting) == str(S.OPEN_FOLDERS)
        raise ValueError
    assert spark.conf.get(setting) == before
