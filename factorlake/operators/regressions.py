"""Least squares on several regressors, solved from moments that Spark aggregates map-side.

No row leaves its partition: a group is reduced to its means and covariances, and the
normal equations are solved as column expressions, one regressor after the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A regressor whose variation the others explain up to this share leaves no single best fit.
COLLINEAR = 1e-10


def mean_name(a: str) -> str:
    return f"mean~{a}"


def covariance_name(a: str, b: str) -> str:
    return f"covariance~{a}~{b}"


def moments(rows: DataFrame, keys: Sequence[str], y: str, xs: Sequence[str]) -> DataFrame:
    """Per group the number ``n`` of complete rows, their means and their covariances (divisor n).

    A group without complete rows stays, with n = 0.
    """
    names = [*xs, y]
    complete = F.lit(True)
    for name in names:
        complete = complete & F.col(name).isNotNull()
    known = {name: F.when(complete, F.col(name)) for name in names}
    return rows.groupBy(*keys).agg(
        F.count(known[y]).alias("n"),
        *[F.avg(known[a]).alias(mean_name(a)) for a in names],
        *[F.covar_pop(known[a], known[b]).alias(covariance_name(a, b)) for i, a in enumerate(names) for b in names[i:]],
    )


def least_squares(groups: DataFrame, keys: Sequence[str], y: str, xs: Sequence[str], ridge: float = 0.0) -> DataFrame:
    """The fit of ``y`` on an intercept and ``xs`` for each row of ``moments``.

    Returns the keys, ``n``, ``intercept``, one coefficient per regressor under its own name,
    ``intercept_se``, ``r2`` and ``residual_se``. All are NULL where the rows don't determine a
    single best fit; the errors also where no degree of freedom is left. ``ridge`` is added to
    each regressor's variance: it minimises the mean squared error plus ``ridge`` times the
    sum of squared coefficients.
    """
    names = [*xs, y]
    left = {(a, b): F.col(covariance_name(a, b)) + F.lit(ridge if a == b != y else 0.0) for i, a in enumerate(names) for b in names[i:]}

    def of(a: str, b: str) -> Column:
        return left[a, b] if (a, b) in left else left[b, a]

    out, determined = groups, F.col("n") > len(xs)
    for k, x in enumerate(xs):
        # Sweep out x: what remains of the other covariances is that of the residuals on x.
        own = of(x, x)
        determined = determined & (own > COLLINEAR * (F.col(covariance_name(x, x)) + ridge)) & (own > 0)
        swept = {}
        for a, b in left:
            if a == b == x:
                swept[a, b] = -F.try_divide(F.lit(1.0), own)
            elif x in (a, b):
                swept[a, b] = F.try_divide(of(a, b), own)
            else:
                swept[a, b] = of(a, b) - F.try_divide(of(a, x) * of(x, b), own)
        out = out.withColumns({f"{k}~{a}~{b}": value for (a, b), value in swept.items()} | {f"{k}~determined": determined})
        left = {(a, b): F.col(f"{k}~{a}~{b}") for a, b in left}
        determined = F.col(f"{k}~determined")

    means = {a: F.col(mean_name(a)) for a in names}
    intercept, spread = means[y], F.lit(1.0)
    for a in xs:
        intercept = intercept - of(a, y) * means[a]
        for b in xs:
            spread = spread - means[a] * means[b] * of(a, b)  # minus the inverse covariance stands there now
    unexplained = F.greatest(of(y, y), F.lit(0.0))
    free = F.col("n") - len(xs) - 1
    variance = F.when(free > 0, F.try_divide(unexplained * F.col("n"), free))
    fit = {
        "intercept": intercept,
        **{a: of(a, y) for a in xs},
        "intercept_se": F.sqrt(F.try_divide(variance * spread, F.col("n"))),
        "r2": 1 - F.try_divide(unexplained, F.col(covariance_name(y, y))),
        "residual_se": F.sqrt(variance),
    }
    return out.select(*keys, "n", *[F.when(determined, value).alias(name) for name, value in fit.items()])
