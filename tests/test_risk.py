"""Risk measures, samples and regression tests against brute-force versions and hand-worked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlake.functions.stats import student_t_two_sided_p
from factorlake.plans import reports, risk, universes
from tests.oracle import assert_matches, duckdb_frame


@pytest.mark.parametrize("job,sql", [
    (universes.factor_sample_universe, universes.FACTOR_SAMPLE_UNIVERSE_SQL),
    (universes.sample_universe_daily, universes.SAMPLE_UNIVERSE_DAILY_SQL),
    (risk.rolling_market_betas, risk.ROLLING_MARKET_BETAS_SQL),
    (reports.replicated_factor_series, reports.REPLICATED_FACTOR_SERIES_SQL),
], ids=["factor_sample", "daily_universe", "betas", "factor_series"])
def test_against_sql(spark, sf, odd, job, sql):
    assert assert_matches(job(spark, sf), sql, sf) > 0
    assert_matches(job(spark, odd), sql, odd)


def test_volatility_matches_least_squares(spark, sf):
    days = duckdb_frame(risk.FACTOR_DAYS_SQL, sf)
    got = {(r["permno"], r["date"]): r for r in risk.idiosyncratic_volatility(spark, sf).collect()}
    groups = {(p, m.date()): g for (p, m), g in days.groupby(["permno", "month"]) if len(g) >= 15}
    assert set(got) == set(groups) and got
    for key in sorted(groups)[::7]:
        g = groups[key]
        design = np.column_stack([np.ones(len(g)), g[["mkt", "smb", "hml"]].to_numpy()])
        residuals = g["y"].to_numpy() - design @ np.linalg.lstsq(design, g["y"].to_numpy(), rcond=None)[0]
        assert got[key]["n"] == len(g)
        assert got[key]["ivol"] == pytest.approx(math.sqrt(residuals @ residuals / (len(g) - 4)), rel=1e-6)


def test_volatility_without_a_single_fit_is_null(spark):
    rows = [(1, i, 0.01 * (i % 5), 0.001 * i, 0.002 * i, 0.01 * (i % 3)) for i in range(20)]  # smb is twice the market
    df = spark.createDataFrame(rows, "permno long, day int, ret_excess double, mkt_excess double, smb double, hml double")
    df = df.withColumn("date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")))
    row = risk.three_factor_volatility(df.select("permno", "date", "ret_excess"), df.drop("permno", "ret_excess")).collect()
    assert [(r["n"], r["ivol"]) for r in row] == [(20, None)]


PAIRS = "model string, factor string, x double, y double"


def test_regression_tests_worked_example(spark):
    rows = [("m", "f", float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])]
    rows += [("m", "exact", float(x), 2.0 * x + 0.1) for x in range(6)] + [("m", "flat", float(x), 1.0) for x in range(6)]
    out = {r["factor"]: r for r in reports.regression_tests(spark.createDataFrame(rows, PAIRS)).collect()}
    want = {"df_resid": 3, "intercept_t": 2.345208, "intercept_p": 0.100743, "f_statistic": 4.5, "f_p": 0.124027}
    for name, value in want.items():
        assert out["f"][name] == pytest.approx(value, abs=1e-6), name
    for factor in ("exact", "flat"):
        assert tuple(out[factor])[2:] == (6, 4, None, None, None, None)


@pytest.mark.parametrize("t,df,p", [
    # Closed forms: df = 1 is 2/pi * atan(1/t); df = 2 is 2 / (s * (s + t)) with s = sqrt(t^2 + 2).
    (1e9, 1, 2 / math.pi * math.atan(1e-9)),
    (1e9, 2, 2 / (math.sqrt(1e18 + 2) * (math.sqrt(1e18 + 2) + 1e9))),
    (0.5, 2, 1 - 0.5 / math.sqrt(2.25)),
])
def test_small_p_values_keep_their_precision(spark, t, df, p):
    assert spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(df))).first()[0] == pytest.approx(p, rel=1e-9)


def test_tail_far_below_double_rounding(spark):
    # Brute force: the density's tail integral on a log grid.
    t, df = 20.0, 700
    x = np.linspace(t, t + 8, 400_001)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    want = 2 * np.trapezoid(np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df)), x)
    assert want < 1e-60
    assert spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(df))).first()[0] == pytest.approx(want, rel=1e-6)
