"""Jobs without reference SQL: brute-force checks, small built inputs, laws and plans."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from civicseries.operators.fill import fill_months
from civicseries.operators.resample import resample
from civicseries.plans import demography as D
from civicseries.plans import energy as E
from civicseries.plans import macro as M
from civicseries.plans import parsing as P
from civicseries.plans import prices as PR
from civicseries.sources.store import load_if_empty
from civicseries.sources.awards import read_award_actions, valid_awards, append_new_years


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# --------------------------------------------------------------- operators
def test_fill_months_case(spark):
    df = spark.createDataFrame([("a", dt.date(2018, 3, 1), 5.0), ("a", dt.date(2020, 1, 1), 7.0)],
                               "k string, date date, value double")
    out = fill_months(df, ["k"])
    assert out.count() == 24 and out.agg(F.sum("value")).first()[0] == 12
    assert out.where(F.col("year") == 2019).count() == 0


def test_resample_mean_and_sum_null_rules(spark):
    df = spark.createDataFrame([("a", dt.date(2020, 1, 1), 10.0), ("a", dt.date(2020, 2, 1), None),
                                ("a", dt.date(2020, 3, 1), 20.0), ("a", dt.date(2020, 4, 1), None)],
                               "k string, date date, value double")
    mean = {(r.year, r.quarter): r.value for r in resample(df, ["k"], "quarterly", "mean").collect()}
    total = {(r.year, r.quarter): r.value for r in resample(df, ["k"], "quarterly", "sum").collect()}
    assert mean == {(2020, 1): 15.0, (2020, 2): None} and total == {(2020, 1): 30.0, (2020, 2): 0.0}


# ------------------------------------------------------------------ energy
def _brute_energy(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"select path, line_no, line from '{data_dir}/energy_lines.parquet'").fetchall()
    heads, seen, out = {}, set(), []
    for path, no, line in rows:
        if no == 1:
            heads[path] = next(csv.reader(io.StringIO(bytes(line).decode("latin-1"))))
    for path, no, line in rows:
        text = bytes(line).decode("latin-1")
        if no == 1 or (path, text) in seen:
            continue
        seen.add((path, text))
        fields = next(csv.reader(io.StringIO(text)))
        for i, h in enumerate(heads[path]):
            if i == 0 or not h.strip() or i >= len(fields):
                continue
            v = fields[i].replace(",", "").strip()
            out.append((path, fields[0], i, None if v in ("", "-") else float(v)))
    return out


def test_energy_decode_matches_python_csv(spark, sf001):
    from civicseries.sources.energy import energy_long
    got = energy_long(spark.read.parquet(os.path.join(sf001, "energy_lines.parquet")))
    expected = _brute_energy(sf001)
    assert got.count() == len(expected)
    total = sum(v for *_, v in expected if v is not None)
    assert math.isclose(got.agg(F.sum("value")).first()[0], total, rel_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_metric_read_equals_full_decode(spark, data_root, scale):
    from civicseries.sources.energy import energy_long, metric_values
    lines = spark.read.parquet(os.path.join(data_root, scale, "energy_lines.parquet"))
    for metric in ["generacion_neta_mkwh", "no_such_metric"]:
        one = metric_values(lines, metric)
        full = energy_long(lines).where(F.col("metric") == metric)
        assert one.columns == full.columns
        assert one.exceptAll(full).count() == 0 and full.exceptAll(one).count() == 0
        assert one.count() == full.count()


def test_energy_series_unknown_metric(spark, sf001):
    with pytest.raises(ValueError):
        E.energy_series(spark, sf001, metric="no_such_metric")


def test_energy_fill_preserves_sums(spark, sf001):
    long = E.energy_long(spark.read.parquet(os.path.join(sf001, "energy_lines.parquet")))
    src = long.where((F.col("metric") == E.NET_GENERATION) & F.col("date").isNotNull()).agg(F.sum("value")).first()[0]
    filled = E.fill_months(spark, sf001)
    assert math.isclose(filled.agg(F.sum("value")).first()[0], src, rel_tol=1e-9)
    per_year = filled.groupBy("path", "year").count().select("count").distinct().collect()
    assert [r[0] for r in per_year] == [12]


def test_price_months_and_override(spark, sf001):
    labels = {r.label: r.date for r in PR.parse_month_labels(spark, sf001).collect()}
    assert labels.get("2016-05-15 00:00:00") == dt.date(2015, 5, 1)
    prices = PR.ingest_consumer_prices(spark, sf001)
    dup = prices.groupBy("path", "metric", "date").count().where("count > 1").count()
    assert dup == 0


def test_price_series_rejects_unknown_measure(spark, sf001):
    with pytest.raises(ValueError):
        PR.consumer_price_series(spark, sf001, measure="levels")


def test_macro_quarters_and_spline(spark, sf001):
    q = M.annual_to_quarterly(spark, sf001)
    annual = {(r.path, r.metric, r.fiscal_year): r.value for r in M.macro_series(spark, sf001).collect()}
    # Annual knots keep their quarter of the value; a missing year between knots is interpolated.
    checked = 0
    for r in q.where(F.col("quarter") == 2).collect():
        a = annual[(r.path, r.metric, r.fiscal_year)]
        if a is not None:
            assert math.isclose(r.value, a / 4)
            checked += 1
    assert checked


def test_parse_amounts_signs(spark, sf001):
    rows = {(r.profile, r.text): r.value for r in P.parse_amounts(spark, sf001).collect()}
    for (profile, text), value in rows.items():
        t = text.strip()
        if t in ("n/d", "**", "-", "no disponible", ""):
            assert value is None
        elif t.startswith("(") or t.startswith("-"):
            assert value < 0 or value == 0


# -------------------------------------------------------------- demography
def _vital(spark, rows):
    return spark.createDataFrame(rows, "region_code string, measure string, sex string, kind string, "
                                       "year int, age int, value double")


def test_rates_transform_center_decompose_small(spark):
    # Two ages by three years with rates (1, 2, 3)/10 and (2, 4, 6)/10 and log rates.
    rows = []
    for age, vals in ((0, (1, 2, 3)), (1, (2, 4, 6))):
        for year, v in zip((2000, 2001, 2002), vals):
            rows += [("R", "mortality", "male", "count", year, age, float(v)),
                     ("R", "mortality", "male", "exposure", year, age, 10.0)]
    r = D.rates(_vital(spark, rows))
    z = D.transform(r)
    back = {(x.age, x.year): (x.rate, x.back) for x in z.collect()}
    assert all(math.isclose(a, b) for a, b in back.values())
    centered = D.center(z)
    sums = centered.groupBy("age").agg(F.sum("centered")).collect()
    assert all(abs(s[1]) < 1e-12 for s in sums)
    factors = D.decompose(centered)
    full = D.reconstruct(factors, centered, 6)
    for x in full.join(z.select("age", "year", "z", "back"), ["age", "year"]).collect():
        assert math.isclose(x.z_hat, x.z, abs_tol=1e-9) and math.isclose(x.rate_hat, x.back, rel_tol=1e-9)


def test_vital_rates_edges(spark):
    rows = [("R", "fertility", "female", "count", 2000, 0, 0.0), ("R", "fertility", "female", "exposure", 2000, 0, 5.0),
            ("R", "fertility", "female", "exposure", 2000, 1, 0.0), ("R", "fertility", "female", "count", 2000, 1, 3.0),
            ("R", "fertility", "female", "exposure", 2000, 2, 4.0)]
    got = {r.age: r.rate for r in D.rates(_vital(spark, rows)).collect()}
    assert got == {0: 0.0, 1: None, 2: None}
    z = {r.age: r.z for r in D.transform(D.rates(_vital(spark, rows))).collect()}
    assert z[0] is None
    floored = {r.age: r.z for r in D.transform(D.rates(_vital(spark, rows)), rate_floor=1e-4).collect()}
    assert floored[0] is not None


def test_forecast_bands_law(spark, sf001):
    rows = D.forecast_bands(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault((r.region_code, r.year, r.sex), []).append((r.prob, r.value))
    for (reg, year, sex), vals in by.items():
        sigma, lo, hi = D.BAND_CONSTANTS[sex]
        vals.sort()
        assert len(vals) == 7 and all(lo - 1e-9 <= v <= hi + 1e-9 for _, v in vals)
        assert all(a[1] <= b[1] for a, b in zip(vals, vals[1:]))


def test_forecasts_have_history_and_horizon(spark, sf001):
    out = D.fertility_forecast(spark, sf001)
    kinds = {r.kind: r.n for r in out.groupBy("kind").agg(F.countDistinct("year").alias("n")).collect()}
    assert kinds["forecast"] == 30 and kinds["fitted"] > 5
    assert out.where(F.col("rate").isNull() | F.isnan("rate") | (F.col("rate") < 0)).count() == 0


def test_tune_damping_in_grid(spark, sf001):
    rows = D.tune_damping(spark, sf001).collect()
    assert rows and all(0.8 - 1e-9 <= r.phi <= 1.0 + 1e-9 for r in rows)


# ------------------------------------------------------------ stores, plans
def test_load_if_empty_and_refresh(spark, tmp_path):
    path = str(tmp_path / "store")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert load_if_empty(a, path).count() == 1
    assert load_if_empty(b, path).count() == 1
    assert load_if_empty(b, path, refresh=True).count() == 2


def test_append_years_restart_adds_nothing(spark, sf001, tmp_path):
    raw = read_award_actions(spark, os.path.join(sf001, "award_actions.parquet"))
    store = str(tmp_path / "awards" / "store")
    first = append_new_years(raw, store)
    assert first and append_new_years(raw, store) == []
    assert spark.read.parquet(store).count() == valid_awards(raw).count()


@pytest.mark.parametrize("held", [0, 100])
def test_only_rows_with_repeats_are_shuffled(spark, monkeypatch, held):
    from civicseries.sources import awards as A
    monkeypatch.setattr(A, "REPEATS_HELD", held)
    # Rows made up for this test; the hashes of a null before and after a text are the same.
    blank = dict.fromkeys(A.TYPED_COLUMNS)
    rows = [{**blank, "assistance_transaction_unique_key": str(k), "fiscal_year": 2020} for k in range(20)]
    rows += [{**blank, "recipient_name": "a"}, {**blank, "recipient_uei": "a"}] + rows[:3] * 2
    out = A.valid_awards(spark.createDataFrame([tuple(r[c] for c in A.RAW_SCHEMA.fieldNames()) for r in rows], A.RAW_SCHEMA))
    assert sorted(map(str, out.collect())) == sorted({str(r) for r in out.collect()}) and out.count() == 22
    if held:
        plan = out._jdf.queryExecution().sparkPlan().toString()
        above, rest = plan.split("LeftAnti", 1)
        assert "Union" in above and "Aggregate" not in above and "Aggregate" in rest


def test_append_years_counts_repeated_rows_once(spark, tmp_path, monkeypatch):
    from civicseries.sources import awards as A
    # Rows made up for this test.
    rows = [tuple(str(k) if c == "award_id_fain" else 2020 + k % 2 if c == "fiscal_year" else None
                  for c in A.RAW_SCHEMA.fieldNames()) for k in range(10)]
    compared = []
    monkeypatch.setattr(A, "_once_each", lambda *a, one=A._once_each: compared.append(a) or one(*a))
    raw, store = spark.createDataFrame(rows + rows[:4], A.RAW_SCHEMA), str(tmp_path / "store")
    assert append_new_years(raw, store) == [2020, 2021] and append_new_years(raw, store) == []
    assert len(compared) == 1
    assert {tuple(r) for r in spark.read.parquet(store).groupBy("fiscal_year").count().collect()} == {(2020, 5), (2021, 5)}


def test_append_years_keeps_a_batch_loaded_store(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from civicseries.sources.awards import ingest_awards
    raw = read_award_actions(spark, os.path.join(sf001, "award_actions.parquet"))
    last = raw.agg(F.max("fiscal_year")).first()[0]
    store = str(tmp_path / "store")
    ingest_awards(raw.where(F.col("fiscal_year") < last), store, str(tmp_path / "quarantine"))
    before = {tuple(r) for r in spark.read.parquet(store).groupBy("fiscal_year").count().collect()}
    # A partial delivery of stored years beside a new one.
    partial = raw.where((F.col("fiscal_year") == last) | (F.crc32("assistance_transaction_unique_key") % 2 == 0))
    assert append_new_years(partial, store) == [last]
    after = {tuple(r) for r in spark.read.parquet(store).groupBy("fiscal_year").count().collect()}
    assert before < after and len(after) == len(before) + 1


def test_period_bounds():
    from civicseries.functions.periods import period_bounds
    assert period_bounds(2020) == ("2019-07-01", "2020-06-30")
    assert period_bounds(2020, "yearly") == ("2020-01-01", "2020-12-31")
    assert period_bounds(2020, "quarterly", quarter=1) == ("2020-01-01", "2020-03-31")
    assert period_bounds(2021, "quarterly", quarter=4) == ("2021-10-01", "2021-12-31")
    assert period_bounds(2020, "monthly", month=2) == ("2020-02-01", "2020-02-29")
    assert period_bounds(2019, "monthly", month=2) == ("2019-02-01", "2019-02-28")
    for kwargs in ({"grain": "quarterly"}, {"grain": "monthly", "month": 13}, {"grain": "weekly"}):
        with pytest.raises(ValueError):
            period_bounds(2020, **kwargs)


@pytest.mark.parametrize("grain,quarter,month,where", [
    ("quarterly", 2, None, "year(d) = 2020 AND month(d) IN (4, 5, 6)"),
    ("monthly", None, 11, "year(d) = 2020 AND month(d) = 11"),
    ("yearly", None, None, "year(d) = 2020"),
])
def test_category_totals_for_calendar_periods(spark, sf001, grain, quarter, month, where):
    from civicseries.plans.awards import award_totals_by_category
    from oracle import compare, duck
    got = award_totals_by_category(spark, sf001, 2020, "awarding_agency_name", grain, quarter, month)
    sql = f"""
    WITH valid AS (
      SELECT DISTINCT * FROM award_actions
      WHERE action_date IS NOT NULL AND regexp_full_match(action_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
        AND try_strptime(action_date, '%Y-%m-%d') IS NOT NULL
        AND (federal_action_obligation IS NULL OR federal_action_obligation = ''
             OR regexp_full_match(federal_action_obligation, '-?\\d+(\\.\\d{{1,2}})?'))
    ), typed AS (
      SELECT CAST(action_date AS DATE) AS d,
             regexp_replace(trim(awarding_agency_name), '_', ' ', 'g') AS c,
             CAST(NULLIF(federal_action_obligation, '') AS DECIMAL(20,2)) AS amt
      FROM valid WHERE awarding_agency_name IS NOT NULL
    )
    SELECT upper(substr(c, 1, 1)) || lower(substr(c, 2)) AS category,
           CAST(COALESCE(SUM(amt), 0) AS DOUBLE) AS federal_action_obligation
    FROM typed WHERE {where} GROUP BY 1
    """
    compare(got, duck(sf001, sql))


def test_period_filter_can_require_rows(spark, sf001):
    from civicseries.plans.awards import award_totals_by_category
    assert award_totals_by_category(spark, sf001, 1990).count() == 0
    with pytest.raises(ValueError, match="no award rows"):
        award_totals_by_category(spark, sf001, 1990, require_rows=True)


@pytest.fixture(scope="module")
def award_store(spark, sf001, tmp_path_factory):
    from civicseries.sources.awards import ingest_awards
    base = tmp_path_factory.mktemp("awards")
    store = str(base / "store")
    ingest_awards(read_award_actions(spark, os.path.join(sf001, "award_actions.parquet")), store,
                  str(base / "quarantine"))
    return store


@pytest.mark.parametrize("job,kwargs", [
    ("award_totals_by_agency", {}), ("award_monthly_totals", {}), ("format_money", {}),
    ("award_totals_by_category", {}), ("award_totals_by_category", {"fiscal_year_july": 2020, "grain": "monthly",
                                                                    "month": 3, "column": "recipient_name"}),
    ("rank_award_categories", {}), ("award_recipient_concentration", {}), ("select_awards", {}),
    ("filter_entity", {}), ("filter_entity", {"agency": "total"}), ("add_calendar", {}),
])
def test_reports_from_store_equal_reports_from_landed_rows(spark, sf001, award_store, job, kwargs):
    from civicseries.plans import awards
    fn = getattr(awards, job)
    landed = fn(spark, sf001, **kwargs)
    stored = fn(spark, sf001, store=award_store, **kwargs)
    assert landed.columns == stored.columns
    assert landed.count() == stored.count() > 0
    assert landed.exceptAll(stored).count() == 0 and stored.exceptAll(landed).count() == 0


def test_store_reports_read_only_their_columns(spark, sf001, award_store):
    from civicseries.plans.awards import award_totals_by_category
    plan = award_totals_by_category(spark, sf001, store=award_store)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "award_description" not in scan and "PushedFilters" in scan and "action_date" in scan


def test_recipient_ranks_by_global_sort_equal_window_ranks(spark, sf001):
    from pyspark.sql import Window
    from civicseries.plans.awards import rank_award_categories
    got = rank_award_categories(spark, sf001, "recipient_name")
    order = [F.col("federal_action_obligation").desc(), F.col("category").asc()]
    want = got.drop("rank").withColumn("rank", F.row_number().over(
        Window.partitionBy("fiscal_year").orderBy(*order)).cast("int"))
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_restart_with_new_files_and_repeats_across_batches(spark, sf001, tmp_path):
    from civicseries.plans.awards import STREAM_COLUMNS
    from civicseries.streaming.awards import run_stream, stream_paths
    src = os.path.join(sf001, "award_actions.parquet")
    land = tmp_path / "land"
    land.mkdir()
    con = duckdb.connect()
    part = "hash(assistance_transaction_unique_key) % 3"
    for i in range(2):
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE {part} = {i}) "
                    f"TO '{land}/award_actions_{i}.parquet' (FORMAT parquet)")
    paths = stream_paths(str(tmp_path / "run"))
    args = (str(land), "award_actions*.parquet", paths["store"], paths["quarantine"], paths["checkpoint"])
    run_stream(spark, *args, files_per_batch=1)
    first = spark.read.parquet(paths["store"]).count()
    # A file landing after a stop, which also repeats rows already stored from the first file.
    con.execute(f"COPY (SELECT * FROM '{src}' WHERE {part} = 2 UNION ALL "
                f"(SELECT * FROM '{land}/award_actions_0.parquet' LIMIT 50)) "
                f"TO '{land}/award_actions_2.parquet' (FORMAT parquet)")
    run_stream(spark, *args)
    run_stream(spark, *args, files_per_batch=1)
    store = spark.read.parquet(paths["store"]).select(*STREAM_COLUMNS)
    expected = valid_awards(read_award_actions(spark, src), STREAM_COLUMNS)
    assert 0 < first < store.count() == expected.count()
    assert store.exceptAll(expected).count() == 0 and expected.exceptAll(store).count() == 0


def test_stream_continues_a_batch_loaded_store(spark, sf001, tmp_path):
    from civicseries.sources.awards import ingest_awards
    from civicseries.streaming.awards import run_stream, stream_paths
    paths = stream_paths(str(tmp_path / "awards"))
    raw = read_award_actions(spark, os.path.join(sf001, "award_actions.parquet"))
    ingest_awards(raw, paths["store"], paths["quarantine"])
    stored = spark.read.parquet(paths["store"]).count()
    quarantined = spark.read.parquet(paths["quarantine"]).count()
    assert stored > 0 and quarantined > 0
    run_stream(spark, sf001, "award_actions*.parquet", paths["store"], paths["quarantine"], paths["checkpoint"])
    assert spark.read.parquet(paths["store"]).count() == stored
    assert spark.read.parquet(paths["quarantine"]).count() == quarantined


def test_category_scan_pushes_filters_and_prunes(spark, sf001):
    from civicseries.plans.awards import award_totals_by_category
    plan = award_totals_by_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "action_date" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "award_description" in scan  # whole-row identity needs every column once
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_agency_totals_stay_in_jvm(spark, sf001):
    from civicseries.plans.awards import award_totals_by_agency
    plan = award_totals_by_agency(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    from civicseries.plans.awards import stream_award_extracts
    raw = read_award_actions(spark, os.path.join(sf001, "award_actions.parquet"))
    raw.repartition(3).write.parquet(str(tmp_path / "award_actions.parquet"))
    assert stream_award_extracts(spark, str(tmp_path)).count() == valid_awards(raw).count()


def test_award_series_add_up(spark, sf001):
    from pyspark.sql import functions as F
    from civicseries.plans.awards import award_obligation_series
    rows = award_obligation_series(spark, sf001).cache()
    sums = {(r[0], r[1]): r[2] for r in rows.groupBy("scope", "grain").agg(F.sum("federal_action_obligation")).collect()}
    assert len(sums) == 8 and all(abs(v - sums["total", "yearly"]) < 0.01 for v in sums.values())
    months = rows.where("scope = 'total' and grain = 'monthly'").groupBy(F.substring("time_period", 1, 4)).count()
    assert {r[1] for r in months.collect()} == {12}


def test_award_amounts_that_do_not_fit_are_refused(spark):
    from civicseries.functions.amounts import award_amount, award_amount_ok
    rows = spark.createDataFrame([("12.5",), ("12.5\n",), ("9" * 22,), (None,), ("",)], "t string")
    got = [tuple(r) for r in rows.select(award_amount_ok(rows.t), award_amount(rows.t).cast("string")).collect()]
    assert got == [(True, "12.50"), (False, None), (False, None), (True, None), (True, None)]


def test_short_history_is_forecast_with_defaults(spark):
    from civicseries.plans.demography import argmin, damping_errors, forecast, with_defaults, POP
    cells = spark.createDataFrame(
        [("R", "fertility", "female", y, a, 0.01 * (a + 1) + 0.001 * (y - 2010)) for y in range(2010, 2016) for a in range(4)],
        "region_code string, measure string, sex string, year int, age int, rate double")
    tuned = argmin(damping_errors(cells), POP + ["lambda"], "phi")
    rows = forecast(cells, with_defaults(cells, tuned), 3).collect()
    assert {(r.year, r.phi) for r in rows if r.kind == "forecast"} == {(y, 0.98) for y in (2016, 2017, 2018)}


def test_short_energy_line_keeps_its_missing_metrics(spark):
    from civicseries.sources.energy import energy_long
    lines = [("f", 1, "Mes,Ventas,Costo,".encode("latin-1")), ("f", 2, b"7/1/1999,5,6,"), ("f", 3, b"8/1/1999,7")]
    rows = energy_long(spark.createDataFrame(lines, "path string, line_no int, line binary")).collect()
    assert sorted((r.date.month, r.metric, r.value) for r in rows if r.value is not None) == [
        (7, "costo", 6.0), (7, "ventas", 5.0), (8, "ventas", 7.0)]
    assert [(r.date.month, r.metric) for r in rows if r.value is None] == [(8, "costo")]


def test_ledger_rows_with_unreadable_months_stay(spark):
    from civicseries.sources.ledger import latest_publication
    rows = [(1, "E", "2020-7"), (2, "E", "2020-7"), (3, "E", "?"), (4, "E", "?"), (5, "E", None)]
    kept = latest_publication(spark.createDataFrame(rows, "unnamed_0 long, entity string, year string")).collect()
    assert sorted(r.unnamed_0 for r in kept) == [2, 3, 4, 5]


def test_held_out_years_do_not_reach_the_training(spark):
    from civicseries.plans.demography import damping_errors
    # Age 0 lacks its last training year; only the scored years differ between the two tables.
    def cells(last):
        return spark.createDataFrame(
            [("R", "mortality", "male", y, a, last if (y, a) == (2015, 0) else 0.01 * (a + 1) * 0.97 ** (y - 2000))
             for y in range(2000, 2020) for a in range(4) if (y, a) != (2014, 0)],
            "region_code string, measure string, sex string, year int, age int, rate double")
    one, other = ([r.mse for r in damping_errors(cells(v)).orderBy("phi").collect()] for v in (0.01, 0.02))
    # With equal forecasts f, the errors differ by ((f - 0.02)^2 - (f - 0.01)^2) / 20, whose slope in f is known.
    forecasts = [(0.0003 - 20 * (b - a)) / 0.02 for a, b in zip(one, other)]
    assert all(0.004 < f < 0.009 for f in forecasts)


def test_metric_catalog_lists_the_metrics_of_files_with_data(spark, sf001, tmp_path):
    from civicseries.plans.energy import metric_catalog
    from civicseries.sources.energy import energy_long

    lines = spark.read.parquet(os.path.join(sf001, "energy_lines.parquet"))
    rows = metric_catalog(spark, sf001).collect()
    assert {r.metric for r in rows} == {r.metric for r in energy_long(lines).select("metric").distinct().collect()} and len(rows) > 5
    made = [("a", 1, b"Mes,Ventas (MkWh),,"), ("a", 2, b"1/1/2000,5,,"), ("b", 1, b"Mes,Sin datos (MW)")]
    spark.createDataFrame(made, "path string, line_no int, line binary").write.parquet(str(tmp_path / "energy_lines.parquet"))
    assert [tuple(r) for r in metric_catalog(spark, str(tmp_path)).collect()] == [("ventas_mkwh", "Ventas mkwh", "kWh")]


def test_category_periods_match_plain_sums(spark, sf001):
    from collections import Counter

    from civicseries.plans import awards

    rows = awards.award_rows(spark, sf001, ["action_date", "awarding_sub_agency_name", "federal_action_obligation"]).collect()
    want = Counter()
    for r in rows:
        if r.action_date and r.awarding_sub_agency_name is not None:
            d, name = r.action_date, r.awarding_sub_agency_name.lower()
            for grain, period in (("yearly", f"{d:%Y}"), ("quarterly", f"{d:%Y}q{(d.month + 2) // 3}"), ("monthly", f"{d:%Y%b}")):
                want[grain, period, name] += r.federal_action_obligation or 0
    got = Counter()
    for r in awards.award_category_periods(spark, sf001).collect():
        got[r.grain, r.time_period, r.category.lower()] += r.federal_action_obligation
    assert got.keys() == want.keys() and all(abs(got[k] - float(v)) < 0.01 for k, v in want.items())
