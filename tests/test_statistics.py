"""Regression, correlation and p-values against hand-worked cases and a brute-force NumPy version."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlake.functions.stats import correlation_p_value, student_t_two_sided_p
from factorlake.plans.reports import correlation_table, regression_table


def t_two_sided_p(t: float, df: int) -> float:
    """Brute force: 1 - 2 * integral of the Student t density from 0 to |t| (Simpson's rule)."""
    x = np.linspace(0.0, abs(t), 200_001)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    pdf = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
    h = x[1] - x[0]
    integral = h / 3 * (pdf[0] + pdf[-1] + 4 * pdf[1:-1:2].sum() + 2 * pdf[2:-1:2].sum())
    return 1.0 - 2.0 * integral


def ols(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    n = len(x)
    design = np.column_stack([np.ones(n), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    s2 = resid @ resid / (n - 2)
    cov = s2 * np.linalg.inv(design.T @ design)
    se = np.sqrt(np.diag(cov))
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    t = coef[1] / se[1]
    return {
        "n": n, "intercept": coef[0], "intercept_se": se[0], "slope": coef[1], "slope_se": se[1],
        "slope_t": t, "slope_p": t_two_sided_p(t, n - 2), "r2": r2, "adj_r2": 1 - (1 - r2) * (n - 1) / (n - 2),
    }


def test_worked_example(spark):
    df = spark.createDataFrame(
        [("ff3", "smb", float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])],
        "model string, factor string, x double, y double",
    )
    row = regression_table(df).collect()[0]
    assert row["n"] == 5
    assert row["slope"] == pytest.approx(0.6)
    assert row["intercept"] == pytest.approx(2.2)
    assert row["slope_se"] == pytest.approx(0.282843, abs=1e-6)
    assert row["slope_p"] == pytest.approx(0.124027, abs=1e-6)
    assert row["r2"] == pytest.approx(0.6)


@pytest.mark.parametrize("n", [3, 4, 7, 12, 33, 120, 481])
def test_regression_matches_brute_force(spark, n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    y = 0.3 * x + rng.normal(size=n)
    rows = [("m", "f", float(a), float(b)) for a, b in zip(x, y)]
    rows.append(("m", "f", None, 1.0))  # an incomplete pair is left out
    got = regression_table(spark.createDataFrame(rows, "model string, factor string, x double, y double")).collect()[0]
    want = ols(x, y)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-9), k


def test_degenerate_regressions_are_null(spark):
    rows = [("m", "short", 1.0, 2.0), ("m", "short", 2.0, 3.0), ("m", "flat", 1.0, 2.0), ("m", "flat", 1.0, 3.0), ("m", "flat", 1.0, 5.0)]
    out = {r["factor"]: r for r in regression_table(spark.createDataFrame(rows, "model string, factor string, x double, y double")).collect()}
    for factor in ("short", "flat"):
        assert out[factor]["slope"] is None and out[factor]["slope_p"] is None and out[factor]["r2"] is None


@pytest.mark.parametrize("df", [1, 2, 3, 4, 5, 10, 11, 58, 59, 400])
def test_t_p_value_series(spark, df):
    ts = [0.0, 0.3, 1.0, 1.96, 2.5, 4.0, -3.1]
    frame = spark.createDataFrame([(t,) for t in ts], "t double")
    got = [r[0] for r in frame.select(student_t_two_sided_p(F.col("t"), F.lit(df))).collect()]
    for t, p in zip(ts, got):
        assert p == pytest.approx(t_two_sided_p(t, df), abs=1e-7)


def test_correlation_and_its_p_value(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=60)
    y = 0.5 * x + rng.normal(size=60)
    rows = [("m", "f", None, float(a), float(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "model string, factor string, date date, x double, y double")
    got = correlation_table(df).withColumn("p", correlation_p_value(F.col("r"), F.col("n"))).collect()[0]
    r = float(np.corrcoef(x, y)[0, 1])
    assert got["n"] == 60 and got["r"] == pytest.approx(r, rel=1e-9)
    t = r * math.sqrt(58 / (1 - r * r))
    assert got["p"] == pytest.approx(t_two_sided_p(t, 58), abs=1e-7)


def test_constant_side_gives_null_correlation(spark):
    rows = [("m", "f", None, float(i), 1.0) for i in range(5)]
    got = correlation_table(spark.createDataFrame(rows, "model string, factor string, date date, x double, y double")).collect()[0]
    assert got["n"] == 5 and got["r"] is None
