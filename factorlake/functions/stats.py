"""Regression and correlation statistics as column expressions.

Spark SQL has no Student t distribution.  Its two-sided p-value with v degrees
of freedom is the regularised incomplete beta function I_x(v/2, 1/2) at
x = v / (v + t^2), computed from its continued fraction (Abramowitz and Stegun
26.5.8).  The small tail is computed itself, not as a difference from 1, so a
p-value keeps its relative precision however small it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _beta_fraction(a: Column, b: Column, x: Column, steps: Column) -> Column:
    """Denominator of the continued fraction of I_x(a, b), evaluated from its last term inwards."""

    def inwards(tail: Column, j: Column) -> Column:
        m = F.floor(j / 2).cast("double")
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return F.lit(1.0) + F.when(j % 2 == 0, even).otherwise(odd) / tail

    return F.aggregate(F.sequence(steps, F.lit(1), F.lit(-1)), F.lit(1.0), inwards)


def _inverse_beta(v: Column) -> Column:
    """1 / B(v/2, 1/2) for whole v, by its recurrence in steps of 2 from v = 1 or v = 2."""
    first = F.when(v % 2 == 0, F.lit(2)).otherwise(F.lit(1))
    start = F.when(v % 2 == 0, F.lit(0.5)).otherwise(F.lit(1 / math.pi))
    below = F.filter(F.sequence(first, F.greatest(v, first), F.lit(2)), lambda k: k < v)
    return F.aggregate(below, start, lambda acc, k: acc * (k + 1) / k)


def student_t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of a t statistic with whole ``df`` degrees of freedom; NULL if df < 1."""
    t = _c(t)
    v = F.greatest(_c(df).cast("int"), F.lit(1))
    a, half = v / F.lit(2.0), F.lit(0.5)
    t2 = t * t
    x, rest = v / (v + t2), t2 / (v + t2)
    front = F.exp(-a * F.log1p(t2 / v)) * F.sqrt(rest) * _inverse_beta(v)
    # The fraction converges fast on one side of the distribution's mean; the other side is its complement.
    tail = x < (a + 1) / (a + 2.5)
    p, q = F.when(tail, a).otherwise(half), F.when(tail, half).otherwise(a)
    steps = (F.lit(200) + 8 * F.ceil(F.sqrt(v))).cast("int")
    part = front / (p * _beta_fraction(p, q, F.when(tail, x).otherwise(rest), steps))
    value = F.when(tail, part).otherwise(F.lit(1.0) - part)
    return F.when((_c(df) >= 1) & t.isNotNull() & ~F.isnan(t), F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)))


def ols_statistics(y, x) -> dict[str, Column]:
    """Aggregate expressions of the simple regression of ``y`` on ``x`` with intercept.

    Uses Spark's ``regr_*`` aggregates over complete pairs.  Standard errors
    follow sse = syy - sxy^2/sxx and s2 = sse/(n-2).  Everything is NULL when
    n <= 2 or x is constant; a constant y has no slope_t and no slope_p.
    """
    y, x = _c(y), _c(x)
    n = F.regr_count(y, x)
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    mean_x = F.regr_avgx(y, x)
    ok = (n > 2) & (sxx > 0)
    slope = F.try_divide(sxy, sxx)
    intercept = F.regr_avgy(y, x) - slope * mean_x
    sse = F.greatest(syy - F.try_divide(sxy * sxy, sxx), F.lit(0.0))
    s2 = F.try_divide(sse, (n - 2).cast("double"))
    slope_se = F.sqrt(F.try_divide(s2, sxx))
    intercept_se = F.sqrt(s2 * (F.try_divide(F.lit(1.0), n.cast("double")) + F.try_divide(mean_x * mean_x, sxx)))
    slope_t = F.try_divide(slope, slope_se)
    r2 = F.try_divide(sxy * sxy, sxx * syy)
    adj_r2 = F.lit(1.0) - (F.lit(1.0) - r2) * F.try_divide((n - 1).cast("double"), (n - 2).cast("double"))
    exact_fit = F.when(syy > 0, F.lit(0.0))
    slope_p = F.when(slope_se == 0, exact_fit).otherwise(student_t_two_sided_p(slope_t, n - 2))
    return {
        "n": n,
        "intercept": F.when(ok, intercept),
        "intercept_se": F.when(ok, intercept_se),
        "slope": F.when(ok, slope),
        "slope_se": F.when(ok, slope_se),
        "slope_t": F.when(ok, slope_t),
        "slope_p": F.when(ok, slope_p),
        "r2": F.when(ok, r2),
        "adj_r2": F.when(ok, adj_r2),
    }


def ols_tests(y, x) -> dict[str, Column]:
    """Aggregate expressions of the intercept's t test and the overall F test of ``y`` on ``x``.

    With one regressor F is the square of the slope's t, and its upper tail is
    the slope's two-sided p-value.  The tests are NULL without a residual
    degree of freedom, for a constant side, and for an exact fit (residuals
    that are rounding noise of ``y`` count as 0).
    """
    y, x = _c(y), _c(x)
    s = ols_statistics(y, x)
    syy = F.regr_syy(y, x)
    ok = (syy > 0) & (s["r2"] < 1 - 1e-13)
    intercept_t = F.try_divide(s["intercept"], s["intercept_se"])
    return {
        "n": s["n"],
        "df_resid": s["n"] - 2,
        "intercept_t": F.when(ok, intercept_t),
        "intercept_p": F.when(ok, student_t_two_sided_p(intercept_t, s["n"] - 2)),
        "f_statistic": F.when(ok, s["slope_t"] * s["slope_t"]),
        "f_p": F.when(ok, s["slope_p"]),
    }


def pearson(x, y) -> Column:
    """Pearson r over complete pairs; NULL when either side is constant or n < 2."""
    x, y = _c(x), _c(y)
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_p_value(r, n) -> Column:
    """Two-sided p-value of Pearson ``r`` from ``n`` pairs (t = r sqrt((n-2)/(1-r^2)))."""
    r, n = _c(r), _c(n)
    one_minus = F.lit(1.0) - r * r
    t = F.when(one_minus > 0, r * F.sqrt((n - 2).cast("double") / one_minus))
    p = F.when(one_minus <= 0, F.lit(0.0)).otherwise(student_t_two_sided_p(t, n - 2))
    return F.when(r.isNotNull() & (n > 2), p)
