"""What explains average returns: factor models put to the test, and premia of security characteristics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import month_start
from factorlake.operators.regressions import least_squares, moments
from factorlake.operators.sets import stack
from factorlake.plans.monthly_sorts import monthly_sort_variables, value_premium_cells_independent
from factorlake.plans.panels import prepared_panel
from factorlake.plans.risk import market_betas
from factorlake.plans.series import factors_ff5_monthly, factors_q_monthly, monthly_factors
from factorlake.sources.raw import RawTables
from factorlake.sources.store import TableStore, materialize

MODELS = {
    "capm": ("mkt_excess",),
    "ff3": ("mkt_excess", "smb", "hml"),
    "ff5": ("mkt_excess", "smb", "hml", "rmw", "cma"),
    "q": ("mkt_excess", "me", "ia", "roe", "eg"),
}
CHARACTERISTICS = ("beta", "size", "bm")
MIN_STOCKS = 10
NEWEY_WEST_LAGS = 6


def model_alphas(cells: DataFrame, factors: DataFrame, models: dict[str, tuple[str, ...]] = MODELS) -> DataFrame:
    """The monthly return of every portfolio that each factor model leaves unexplained.

    ``alpha`` is the intercept of the portfolio's returns on the model's factors, ``alpha_t`` its
    t statistic and ``r2`` the explained share of variance, over the ``n`` months with all
    values. They are NULL without a degree of freedom left or without a single best fit.
    """
    # One row per month: bounded by the calendar.
    months = cells.join(F.broadcast(factors.dropDuplicates(["date"])), "date", "left")
    keys = ["portfolio_bm", "portfolio_me"]

    def alphas(model: str, names: tuple[str, ...]) -> DataFrame:
        fit = least_squares(moments(months, keys, "ret", names), keys, "ret", names)
        free = F.col("n") > len(names) + 1
        return fit.select(
            F.lit(model).alias("model"), *keys, "n",
            F.when(free, F.col("intercept")).alias("alpha"),
            F.when(free, F.try_divide("intercept", "intercept_se")).alias("alpha_t"),
            F.when(free, F.col("r2")).alias("r2"),
        )

    return stack(*[alphas(model, names) for model, names in models.items()])


def mean_tests(series: DataFrame, key: str, value: str, order: str, lags: int = NEWEY_WEST_LAGS) -> DataFrame:
    """Mean of each series with its Newey-West standard error and t statistic.

    Autocovariances up to ``lags`` places count with falling weight, so that slow swings of a
    series don't pass for many independent observations. The error needs two observations.
    """
    whole, along = Window.partitionBy(key), Window.partitionBy(key).orderBy(order)
    off = series.select(key, order, value, (F.col(value) - F.avg(value).over(whole)).alias("off"))
    off = off.withColumns({f"off{lag}": F.lag("off", lag).over(along) for lag in range(1, lags + 1)})
    total = F.sum(F.col("off") * F.col("off"))
    for lag in range(1, lags + 1):
        total = total + 2 * (1 - lag / (lags + 1)) * F.coalesce(F.sum(F.col("off") * F.col(f"off{lag}")), F.lit(0.0))
    n = F.count(value)
    tests = off.groupBy(key).agg(n.alias("months"), F.avg(value).alias("premium"), F.when(n > 1, F.sqrt(F.greatest(total, F.lit(0.0))) / n).alias("se"))
    return tests.withColumn("t", F.try_divide("premium", "se"))


def risk_premia(securities: DataFrame, min_stocks: int = MIN_STOCKS) -> DataFrame:
    """Average monthly reward for each characteristic, from one cross-sectional regression per month.

    ``securities`` has date, ret_excess, beta, size and bm. Months of fewer than ``min_stocks``
    complete rows, and months without a single best fit, are left out. There is always one row
    per regressor, with 0 months if none could be fitted.
    """
    monthly = moments(securities, ["date"], "ret_excess", CHARACTERISTICS).where(F.col("n") >= min_stocks)
    fits = least_squares(monthly, ["date"], "ret_excess", CHARACTERISTICS).where(F.col("intercept").isNotNull())
    names = ["intercept", *CHARACTERISTICS]
    tests = mean_tests(fits.unpivot("date", names, "regressor", "coefficient"), "regressor", "coefficient", "date")
    every = securities.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("regressor"))
    return every.join(tests, "regressor", "left").fillna(0, ["months"])


# -- jobs over a data folder ---------------------------------------------
def factor_model_alphas(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    factors = factors_ff5_monthly(spark, root).join(factors_q_monthly(spark, root).drop("month"), "date", "left")
    return model_alphas(materialize(value_premium_cells_independent(spark, root, store)), factors)


def characteristic_risk_premia(spark: SparkSession, root: str, min_stocks: int = MIN_STOCKS, store: TableStore | None = None) -> DataFrame:
    """Premia of market beta (known a month before), log size and book-to-market."""
    market = monthly_factors(RawTables(spark, root).ff_monthly_raw, start=None, end=None)
    betas = market_betas(prepared_panel(spark, root, store), market).select("permno", month_start("date", 1).alias("date"), "beta")
    rows = monthly_sort_variables(spark, root, store).where(F.col("me") > 0).join(betas, ["permno", "date"])
    return risk_premia(rows.select("date", "ret_excess", "beta", F.ln("me").alias("size"), "bm"), min_stocks)
