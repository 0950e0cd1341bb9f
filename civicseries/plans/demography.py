"""Fertility and mortality jobs: rates, transforms, smoothing, factors, tuning and forecasts.

A population is ``(region_code, measure, sex)``.  Rates are events over
exposure by age group and year.  Fertility uses a Box-Cox power (0.21 by
default) and mortality the log (power 0).  Column arithmetic does the rate,
transform, centring and reconstruction; NumPy kernels run per population on
executors for the age smoothing, the singular value decomposition and the
damped-trend fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicseries.functions.normal import with_truncated_normal_quantile
from civicseries.operators import demography as K
from civicseries.operators.quantiles import BAND_PROBABILITIES
from civicseries.session import checkpointed, heavy_tasks, spread, table

POP = ["region_code", "measure", "sex"]
CELL = POP + ["year", "age"]
# Default transform power per measure.
DEFAULT_LAMBDA = {"fertility": 0.21, "mortality": 0.0}
# Damping values searched when tuning: 0.800 to 1.000 in steps of 0.001.
PHI_GRID = np.round(np.arange(800, 1001) / 1000.0, 3)
# Box-Cox powers searched when tuning: 0.01 to 1.00 in steps of 0.01.
LAMBDA_GRID = np.round(np.arange(1, 101) / 100.0, 2)
# Powers tried in one row, so that a population's rates are sent once for all of them.
POWERS_TOGETHER = 10
# Backtests whose year effects are fitted together; bounds a task's memory.
BACKTESTS_TOGETHER = 1500
# Band constants per sex: (sigma, lower bound, upper bound) of the year-effect draws.
BAND_CONSTANTS = {"male": (0.2996471, -0.3236444, 0.8), "female": (0.3225237, -0.25307, 0.8)}
# Rates below this are raised to it before a transform in the forecasting jobs.
FORECAST_RATE_FLOOR = 1e-6


def _lambda_col(lambdas: dict[str, float] | None = None) -> Column:
    lambdas = {**DEFAULT_LAMBDA, **(lambdas or {})}
    expr = None
    for m, lam in lambdas.items():
        expr = F.when(F.col("measure") == m, F.lit(float(lam))) if expr is None \
            else expr.when(F.col("measure") == m, F.lit(float(lam)))
    return expr


# ------------------------------------------------------------------ rates
def rates(counts: DataFrame) -> DataFrame:
    """Events over exposure per cell; cells present on either side are kept.

    One aggregation replaces the full outer join of counts and exposures.
    """
    agg = counts.groupBy(*[F.col(c) for c in POP], F.col("year").cast("int").alias("year"),
                         F.col("age").cast("int").alias("age")).agg(
        F.max(F.when(F.col("kind") == "count", F.col("value"))).alias("count"),
        F.max(F.when(F.col("kind") == "exposure", F.col("value"))).alias("exposure"))
    return agg.withColumn("rate", F.try_divide(F.col("count"), F.nullif(F.col("exposure"), F.lit(0.0))))


def transform(r: DataFrame, lambdas: dict[str, float] | None = None, rate_floor: float | None = None) -> DataFrame:
    """``z`` = Box-Cox (or log) of the rate and ``back``, its inverse.

    Rates that are null or not positive give null z unless ``rate_floor`` is
    given, which replaces rates below it.
    """
    lam = _lambda_col(lambdas)
    rate = F.col("rate")
    if rate_floor is not None:
        rate = F.when(rate < rate_floor, F.lit(float(rate_floor))).otherwise(rate)
    z = F.when(rate > 0, F.when(lam == 0, F.log(rate)).otherwise((F.pow(rate, lam) - 1) / lam))
    out = r.withColumn("__lam", lam).withColumn("z", z)
    back = F.when(F.col("__lam") == 0, F.exp("z")).otherwise(
        F.pow(F.col("__lam") * F.col("z") + 1, 1 / F.col("__lam")))
    return out.withColumn("back", back).drop("__lam")


def inverse(z: Column, lam: Column) -> Column:
    return F.when(lam == 0, F.exp(z)).otherwise(F.pow(lam * z + 1, 1 / lam))


def center(z: DataFrame, divisor: str = "years") -> DataFrame:
    """Subtract each age's level over the population's years.

    ``divisor="ages"`` divides the sum over years by the number of ages.
    """
    if divisor not in ("years", "ages"):
        raise ValueError("divisor must be 'years' or 'ages'")
    z = z.where(F.col("z").isNotNull())
    by_age = Window.partitionBy(*POP, "age")
    if divisor == "years":
        level = F.avg("z").over(by_age)
    else:
        level = F.sum("z").over(by_age) / F.size(F.collect_set("age").over(Window.partitionBy(*POP)))
    return (z.withColumn("level", level).withColumn("centered", F.col("z") - F.col("level"))
             .select(*CELL, "level", "centered"))


_FACTOR_SCHEMA = T.StructType([
    T.StructField("region_code", T.StringType()), T.StructField("measure", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("component", T.IntegerType()),
    T.StructField("age", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("singular_value", T.DoubleType()), T.StructField("age_effect", T.DoubleType()),
    T.StructField("year_effect", T.DoubleType())])


def _decompose_group(pdf: pd.DataFrame) -> pd.DataFrame:
    ages = np.sort(pdf["age"].unique())
    years = np.sort(pdf["year"].unique())
    if len(pdf) != len(ages) * len(years):
        return pd.DataFrame(columns=_FACTOR_SCHEMA.fieldNames())
    m = pdf.pivot(index="age", columns="year", values="centered").loc[ages, years].to_numpy(dtype=float)
    s, u, v = K.decompose(m, 6)
    k = len(s)
    comp, a_i, y_i = np.meshgrid(np.arange(k), np.arange(len(ages)), np.arange(len(years)), indexing="ij")
    out = pd.DataFrame({
        "component": (comp + 1).ravel(), "age": ages[a_i].ravel(), "year": years[y_i].ravel(),
        "singular_value": s[comp].ravel(), "age_effect": u[a_i, comp].ravel(), "year_effect": v[y_i, comp].ravel()})
    for c in POP:
        out.insert(0 if c == "region_code" else POP.index(c), c, pdf[c].iloc[0])
    return out[_FACTOR_SCHEMA.fieldNames()]


def decompose(centered: DataFrame) -> DataFrame:
    """Leading singular components of each complete population matrix."""
    src = spread(centered.select(*CELL, "centered"), POP)
    return src.groupBy(*POP).applyInPandas(_decompose_group, _FACTOR_SCHEMA)


def reconstruct(factors: DataFrame, centered: DataFrame, components: int | Column = 6,
                lambdas: dict[str, float] | None = None) -> DataFrame:
    """``z_hat`` = level + sum of the first K components; ``rate_hat`` inverts the transform."""
    parts = (factors.where(F.col("component") <= components)
             .groupBy(*POP, "age", "year")
             .agg(F.sum(F.col("singular_value") * F.col("age_effect") * F.col("year_effect")).alias("__s")))
    levels = centered.select(*CELL, "level")
    z_hat = parts.join(levels, CELL).withColumn("z_hat", F.col("level") + F.col("__s"))
    return z_hat.select(*CELL, "z_hat", inverse(F.col("z_hat"), _lambda_col(lambdas)).alias("rate_hat"))


def score(fitted: DataFrame, observed: DataFrame, keys: list[str] = POP) -> DataFrame:
    """Squared mean error and mean squared error of ``rate_hat`` against ``rate``."""
    cells = (fitted.join(observed.select(*CELL, "rate"), CELL)
             .where(F.col("rate_hat").isNotNull() & F.col("rate").isNotNull())
             .withColumn("err", F.col("rate_hat") - F.col("rate")))
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("cells"),
                                    F.pow(F.avg("err"), 2).alias("squared_bias"),
                                    F.avg(F.col("err") * F.col("err")).alias("mse"))


def argmin(scores: DataFrame, keys: list[str], candidate: str, error: str = "mse") -> DataFrame:
    """Candidate with the least error per key, the smaller candidate on ties; null errors dropped."""
    best = (scores.where(F.col(error).isNotNull() & ~F.isnan(error))
            .groupBy(*keys).agg(F.min(F.struct(F.col(error).alias("e"), F.col(candidate).alias("c"))).alias("b")))
    return best.select(*keys, F.col("b.c").alias(candidate), F.col("b.e").alias(error))


# ------------------------------------------------------------------- jobs
def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "vital_counts")


def vital_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-specific rates: events divided by exposure per population, age and year."""
    return rates(_counts(spark, data_dir)).select(*CELL, "count", "exposure", "rate")


def transform_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox transform of fertility rates and log of mortality rates, with the inverse."""
    return transform(rates(_counts(spark, data_dir))).select(*CELL, "z", "back")


_SMOOTH_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("region_code", T.StringType()), ("measure", T.StringType()), ("sex", T.StringType()),
    ("year", T.IntegerType()), ("age", T.IntegerType()), ("z", T.DoubleType()), ("z_smooth", T.DoubleType())]])


def smooth(z: DataFrame, frac: float = 0.2) -> DataFrame:
    """Robust local-linear smoothing of each year's z across age positions."""
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, g in pdf.groupby("year", sort=False):
            g = g.sort_values("age")
            zz = g["z"].to_numpy(dtype=float)
            g = g.assign(z_smooth=zz if np.isnan(zz).any() else K.lowess(zz, frac))
            parts.append(g)
        out = pd.concat(parts) if parts else pdf.assign(z_smooth=pd.Series(dtype=float))
        return out[_SMOOTH_SCHEMA.fieldNames()]

    src = spread(z.select(*CELL, "z"), POP)
    return src.groupBy(*POP).applyInPandas(kernel, _SMOOTH_SCHEMA)


def smooth_ages(spark: SparkSession, data_dir: str, frac: float = 0.2) -> DataFrame:
    """Transformed rates of every year smoothed across ages (span 0.2)."""
    return smooth(transform(rates(_counts(spark, data_dir))), frac)


def center_rates(spark: SparkSession, data_dir: str, divisor: str = "years") -> DataFrame:
    """Transformed rates minus each age's level over years."""
    return center(transform(rates(_counts(spark, data_dir))), divisor)


def _factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    r = rates(_counts(spark, data_dir))
    centered = center(transform(r))
    return r, centered, decompose(centered)


def decompose_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading singular components of each population's centred rate matrix."""
    return _factors(spark, data_dir)[2]


def reconstruct_rates(spark: SparkSession, data_dir: str, components: int = 6) -> DataFrame:
    """Fitted rates rebuilt from level and the first K components."""
    _, centered, factors = _factors(spark, data_dir)
    return reconstruct(factors, centered, components)


def backtest_error(spark: SparkSession, data_dir: str, components: int = 6) -> DataFrame:
    """Squared mean error and mean squared error of fitted against observed rates."""
    r, centered, factors = _factors(spark, data_dir)
    return score(reconstruct(factors, centered, components), r).select(
        *POP, "cells", "squared_bias", "mse")


def best_parameters(spark: SparkSession, data_dir: str, max_components: int = 6) -> DataFrame:
    """Number of components, 1 to 6, whose reconstruction has the least error."""
    r, centered, factors = _factors(spark, data_dir)
    first_k = Window.partitionBy(*CELL).orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    parts = factors.where(F.col("component") <= max_components).select(
        *CELL, F.col("component").alias("k"),
        F.sum(F.col("singular_value") * F.col("age_effect") * F.col("year_effect")).over(first_k).alias("__s"))
    fitted = (parts.join(centered.select(*CELL, "level"), CELL)
              .withColumn("rate_hat", inverse(F.col("level") + F.col("__s"), _lambda_col())))
    scores = score(fitted, r, POP + ["k"])
    best = argmin(scores, POP, "k")
    return best.select(*POP, F.col("k").cast("int").alias("best_components"), "mse")


# -------------------------------------------------------- damped-trend fits
_FIT_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("region_code", T.StringType()), ("measure", T.StringType()), ("sex", T.StringType()),
    ("component", T.IntegerType()), ("year", T.IntegerType()), ("kind", T.StringType()),
    ("value", T.DoubleType()), ("alpha", T.DoubleType()), ("beta", T.DoubleType()), ("phi", T.DoubleType()),
    ("level0", T.DoubleType()), ("trend0", T.DoubleType()), ("sse", T.DoubleType())]])


def fit_year_effects(cells: DataFrame, phi: float = 0.98, horizon: int = 30,
                     floor: float = FORECAST_RATE_FLOOR) -> DataFrame:
    """Damped-trend fit of every component's year effects, with forecasts.

    Each population's rates form a complete matrix (rates floored, missing
    cells interpolated over years), are transformed with the measure's
    power, smoothed across ages, centred and decomposed; each component's
    year effects are then fitted by least squared one-step error.
    """
    src = cells.withColumn("lambda", _lambda_col())

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        ages, years, m = _matrix(pdf, floor)
        lam = float(pdf["lambda"].iloc[0])
        z = K.prepare(m, lam, 0.2)
        s, u, v = K.decompose(z - z.mean(axis=1)[:, None], 6)
        frames = []
        for j in range(len(s)):
            y = v[:, j]
            a, b, l0, b0, sse = (x[0] for x in K.fit_damped(y, [phi]))
            fitted, fc = K.damped_path(y, a, b, phi, l0, b0, horizon)
            rows = pd.DataFrame({
                "year": np.concatenate([years, years[-1] + np.arange(1, horizon + 1)]),
                "kind": ["fitted"] * len(y) + ["forecast"] * horizon,
                "value": np.concatenate([fitted, fc])})
            rows["component"] = j + 1
            rows["alpha"], rows["beta"], rows["phi"] = a, b, phi
            rows["level0"], rows["trend0"], rows["sse"] = l0, b0, sse
            frames.append(rows)
        out = pd.concat(frames) if frames else pd.DataFrame(columns=_FIT_SCHEMA.fieldNames())
        for c in POP:
            out[c] = pdf[c].iloc[0]
        return out[_FIT_SCHEMA.fieldNames()]

    return spread(src, POP).groupBy(*POP).applyInPandas(kernel, _FIT_SCHEMA)


def fit_damped_trend(spark: SparkSession, data_dir: str, phi: float = 0.98, horizon: int = 30) -> DataFrame:
    """Fitted smoothing parameters, starting states and forecasts of each year-effect series."""
    return fit_year_effects(_rate_cells(spark, data_dir), phi, horizon)


def _rate_cells(spark: SparkSession, data_dir: str, measure: str | None = None) -> DataFrame:
    """Cells that have a rate; a population without any takes no part in fits and forecasts."""
    r = rates(_counts(spark, data_dir)).where(F.col("rate").isNotNull())
    if measure is not None:
        r = r.where(F.col("measure") == measure)
    return r.select(*CELL, "rate")


def _matrix(pdf: pd.DataFrame, floor: float):
    rate = pdf["rate"].to_numpy(dtype=float)
    return K.complete_matrix(pdf["age"].to_numpy(), pdf["year"].to_numpy(), rate, floor)


_ERR_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("region_code", T.StringType()), ("measure", T.StringType()), ("sex", T.StringType()),
    ("lambda", T.DoubleType()), ("phi", T.DoubleType()), ("mse", T.DoubleType())]])


def damping_errors(cells: DataFrame, lambdas=None, holdout: int = 5,
                   floor: float = FORECAST_RATE_FLOOR) -> DataFrame:
    """Holdout error of every damping value per population and power.

    ``lambdas`` (a list of candidate powers) fans each population out to one
    row per ``POWERS_TOGETHER`` of them; by default each measure's own power is used.
    A task takes many populations at once, ordered by the length of their history, as
    the fits of equally long series share most of their work.
    """
    if lambdas is None:
        powers = F.array(_lambda_col())
    else:
        values = [F.lit(float(v)) for v in lambdas]
        powers = F.explode(F.array(*[F.array(*values[i:i + POWERS_TOGETHER])
                                     for i in range(0, len(values), POWERS_TOGETHER)]))
    histories = cells.groupBy(*POP).agg(F.collect_list(F.struct("age", "year", "rate")).alias("c"))
    length = (F.array_max("c.year") - F.array_min("c.year")).alias("length")
    src = histories.select(*POP, length, F.col("c.age").alias("ages"), F.col("c.year").alias("years"),
                           F.col("c.rate").alias("rates"), powers.alias("powers"))

    def errors(rows: pd.DataFrame) -> pd.DataFrame:
        cases, of = [], []
        for row in rows.itertuples(index=False):
            first = row.years.max() - holdout + 1
            # Gaps are filled from the training years alone.
            known = row.years < first
            ages, _, m = K.complete_matrix(row.ages[known], row.years[known], row.rates[known], floor)
            if m.shape[1] <= 2 or m.shape[0] < 2:
                continue
            held = ~known & np.isin(row.ages, ages)
            observed = np.full((len(ages), holdout), np.nan)
            observed[np.searchsorted(ages, row.ages[held]), row.years[held] - first] = row.rates[held]
            for power in row.powers:
                cases.append((m, float(power), observed))
                of.append((row.region_code, row.measure, row.sex, float(power)))
        found = K.holdout_errors(cases, PHI_GRID)
        out = pd.DataFrame([of[i] for i in np.repeat(np.arange(len(of)), len(PHI_GRID))], columns=POP + ["lambda"])
        out["phi"] = np.tile(PHI_GRID, len(of))
        out["mse"] = np.concatenate(found) if found else np.empty(0)
        return out

    def kernel(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            together = max(1, BACKTESTS_TOGETHER // max(map(len, rows["powers"]), default=1))
            for start in range(0, len(rows), together):
                yield errors(rows.iloc[start:start + together])

    ordered = src.repartitionByRange(heavy_tasks(cells.sparkSession), "length", F.xxhash64(*POP, "powers"))
    return ordered.sortWithinPartitions("length").mapInPandas(kernel, _ERR_SCHEMA)


def tune_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best damping value (0.800-1.000) per population by five-year holdout error."""
    errs = damping_errors(_rate_cells(spark, data_dir))
    return argmin(errs, POP + ["lambda"], "phi")


def tune_power_and_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox power with the least mean error over all damping values, then its best damping."""
    cells = _rate_cells(spark, data_dir, "fertility")
    errs = checkpointed(damping_errors(cells, LAMBDA_GRID))
    mean_by_power = errs.groupBy(*POP, "lambda").agg(F.avg("mse").alias("mean_mse"))
    best_power = argmin(mean_by_power, POP, "lambda", "mean_mse")
    at_power = errs.join(best_power.select(*POP, "lambda"), POP + ["lambda"])
    best_phi = argmin(at_power, POP + ["lambda"], "phi")
    return best_phi.join(best_power, POP + ["lambda"]).select(*POP, "lambda", "phi", "mse", "mean_mse")


# Damping of populations whose history is too short to tune it.
DEFAULT_DAMPING = 0.98

_FORECAST_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("region_code", T.StringType()), ("measure", T.StringType()), ("sex", T.StringType()),
    ("age", T.IntegerType()), ("year", T.IntegerType()), ("kind", T.StringType()), ("rate", T.DoubleType()),
    ("lambda", T.DoubleType()), ("phi", T.DoubleType())]])


def forecast(cells: DataFrame, params: DataFrame, horizon: int = 30,
             floor: float = FORECAST_RATE_FLOOR) -> DataFrame:
    """Fitted and forecast rates per population with its tuned power and damping."""
    src = cells.join(params.select(*POP, "lambda", "phi"), POP)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        ages, years, m = _matrix(pdf, floor)
        lam, phi = float(pdf["lambda"].iloc[0]), float(pdf["phi"].iloc[0])
        hist, ahead = K.forecast_rates(m, lam, phi, horizon)
        fy = years[-1] + np.arange(1, horizon + 1)
        a_h, y_h = np.meshgrid(ages, years, indexing="ij")
        a_f, y_f = np.meshgrid(ages, fy, indexing="ij")
        out = pd.DataFrame({
            "age": np.concatenate([a_h.ravel(), a_f.ravel()]),
            "year": np.concatenate([y_h.ravel(), y_f.ravel()]),
            "kind": ["fitted"] * hist.size + ["forecast"] * ahead.size,
            "rate": np.concatenate([hist.ravel(), ahead.ravel()])})
        for c in POP:
            out[c] = pdf[c].iloc[0]
        out["lambda"], out["phi"] = lam, phi
        return out[_FORECAST_SCHEMA.fieldNames()]

    return spread(src, POP).groupBy(*POP).applyInPandas(kernel, _FORECAST_SCHEMA)


def with_defaults(cells: DataFrame, tuned: DataFrame) -> DataFrame:
    """Parameters of every population: the tuned ones, or its measure's power and a usual damping.

    Histories too short for a holdout cannot be tuned, but they are forecast all the same.
    """
    own = cells.select(*POP, _lambda_col().alias("own")).distinct()
    return own.join(tuned, POP, "left").select(
        *POP, F.coalesce("lambda", "own").alias("lambda"), F.coalesce("phi", F.lit(DEFAULT_DAMPING)).alias("phi"))


def tuned_rates(spark: SparkSession, data_dir: str, measure: str | None = None, horizon: int = 30) -> DataFrame:
    """Fitted and forecast rates of every population, or of one measure's, each with its best damping."""
    cells = _rate_cells(spark, data_dir, measure)
    params = argmin(damping_errors(cells), POP + ["lambda"], "phi")
    return forecast(cells, with_defaults(cells, params), horizon)


def tuned_fertility_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Fertility rates per region, fitted and 30 years ahead, with the power tuned per region too."""
    cells = _rate_cells(spark, data_dir, "fertility")
    ahead = forecast(cells, with_defaults(cells, tune_power_and_damping(spark, data_dir)), horizon)
    return ahead.select("region_code", "age", "year", "kind", F.col("lambda").alias("power"),
                        F.col("phi").alias("damping"), "rate")


def fertility_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Age-specific fertility rates per region, fitted history and 30 years ahead."""
    return tuned_rates(spark, data_dir, "fertility", horizon)


def mortality_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Death rates per region and sex from log rates, fitted history and 30 years ahead."""
    return tuned_rates(spark, data_dir, "mortality", horizon)


# ------------------------------------------------------------------ bands
def bands(effects: DataFrame, probs=BAND_PROBABILITIES) -> DataFrame:
    """Seven quantiles of a truncated normal around each projected year effect and sex."""
    parts = []
    for sex, column in (("male", "kt_m_p"), ("female", "kt_f_p")):
        sigma, lower, upper = BAND_CONSTANTS[sex]
        parts.append(effects.where(F.col(column).isNotNull()).select(
            "region_code", F.col("year").cast("int").alias("year"), F.lit(sex).alias("sex"),
            F.col(column).alias("mu"), F.lit(sigma).alias("sigma"), F.lit(lower).alias("lower"),
            F.lit(upper).alias("upper")))
    rows = parts[0].unionByName(parts[1])
    rows = rows.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    q = with_truncated_normal_quantile(rows, "mu", "sigma", "lower", "upper", "prob", "value")
    return q.select("region_code", "year", "sex", "prob", "value")


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncertainty bands of the projected year effects per region, year and sex."""
    return bands(table(spark, data_dir, "effect_forecasts"))
