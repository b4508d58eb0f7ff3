"""Forecasts of returns that use earlier months only: the market from macro series, securities from characteristics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import month_start, sorting_date
from factorlake.functions.stats import ols_statistics
from factorlake.operators.regressions import covariance_name, least_squares, mean_name
from factorlake.plans.annual_sorts import annual_sort_inputs
from factorlake.plans.fundamentals import prepared_accounts
from factorlake.plans.momentum import with_momentum
from factorlake.plans.monthly_sorts import monthly_sort_inputs
from factorlake.plans.panels import prepared_panel
from factorlake.plans.risk import market_betas
from factorlake.plans.series import MACRO_COLUMNS, factors_ff3_monthly, macro_predictors_job, monthly_factors
from factorlake.sources.raw import RawTables
from factorlake.sources.store import TableStore, materialize

MIN_PAIRS = 240
MIN_MONTHS = 60
RIDGE = 0.01
RANKED = ("size", "momentum", "beta", "bm", "op", "inv")


def predictor_tests(predictors: DataFrame, market: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """How well each predictor foretells next month's market excess return.

    ``slope``, ``slope_t`` and ``r2`` describe the line over all pairs. ``r2_os`` compares, for
    each pair after the first ``min_pairs``, the line through all earlier pairs with their mean
    return: it is negative where the mean forecasts better. A predictor without pairs keeps its row.
    """
    following = market.select(month_start("date", -1).alias("date"), "mkt_excess").where(F.col("mkt_excess").isNotNull())
    pairs = predictors.unpivot("date", MACRO_COLUMNS, "predictor", "x").join(F.broadcast(following), "date")
    # Each window runs over one monthly series, which the calendar bounds.
    along = Window.partitionBy("predictor").orderBy("date")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    pairs = pairs.withColumns({
        "place": F.row_number().over(along),
        "mean": F.avg("mkt_excess").over(before),
        "line": F.regr_intercept("mkt_excess", "x").over(before) + F.regr_slope("mkt_excess", "x").over(before) * F.col("x"),
    })
    late = F.col("place") > min_pairs

    def squares(forecast: str) -> Column:
        return F.sum(F.when(late, F.pow(F.col("mkt_excess") - F.col(forecast), 2)))

    line = ols_statistics("mkt_excess", "x")
    n_os = F.count_if(late)
    tests = pairs.groupBy("predictor").agg(
        *[line[name].alias(name) for name in ("n", "slope", "slope_t", "r2")],
        n_os.alias("n_os"),
        F.when(F.count(F.when(late, F.col("line"))) == n_os, 1 - F.try_divide(squares("line"), squares("mean"))).alias("r2_os"),
    )
    every = predictors.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MACRO_COLUMNS))).alias("predictor"))
    return every.join(tests, "predictor", "left").fillna(0, ["n", "n_os"])


def balanced_rank(value: str) -> Column:
    """Place of a value within its month from -1 (smallest) to 1 (largest); 0 if it is missing or alone."""
    month = Window.partitionBy("date")
    order = month.orderBy(F.col(value).asc_nulls_last())
    known = F.count(value).over(month)
    smaller = F.rank().over(order) - 1
    larger = known - smaller - F.count(value).over(order.rangeBetween(Window.currentRow, Window.currentRow))
    return F.when(F.col(value).isNotNull() & (known > 1), (smaller - larger) / (known - 1)).otherwise(0.0)


def yearly_fits(rows: DataFrame, min_months: int = MIN_MONTHS, ridge: float = RIDGE) -> DataFrame:
    """Ridge regression of ``ret_excess`` on the ranks, for each year from the months before it.

    Rows are summed up once per calendar year; running totals over the years then give every
    fit, so no row is read again for a later year. Years with fewer than ``min_months`` earlier
    months are left out.
    """
    names = [*RANKED, "ret_excess"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    known = {a: F.when(F.col("ret_excess").isNotNull(), F.col(a)) for a in names}
    years = rows.groupBy(F.year("date").alias("year")).agg(
        F.count_distinct("date").alias("months"), F.count("ret_excess").alias("n"),
        *[F.sum(known[a]).alias(a) for a in names], *[F.sum(known[a] * known[b]).alias(f"{a}~{b}") for a, b in pairs],
    )
    # One row per calendar year.
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    totals = years.select("year", *[F.sum(c).over(earlier).alias(c) for c in years.columns if c != "year"]).where(F.col("months") >= min_months)
    means = totals.select("year", "n", *[F.try_divide(a, "n").alias(mean_name(a)) for a in names], *[F.try_divide(f"{a}~{b}", "n").alias(f"{a}~{b}") for a, b in pairs])
    centred = means.withColumns({covariance_name(a, b): F.col(f"{a}~{b}") - F.col(mean_name(a)) * F.col(mean_name(b)) for a, b in pairs})
    return least_squares(centred, ["year"], "ret_excess", RANKED, ridge)


def forecast_returns(characteristics: DataFrame, min_months: int = MIN_MONTHS, ridge: float = RIDGE) -> DataFrame:
    """Excess returns forecast from ranked characteristics, with weights refitted each year on earlier years only."""
    ranked = materialize(characteristics.select("permno", "date", "ret_excess", *[balanced_rank(a).alias(a) for a in RANKED]))
    fits = yearly_fits(ranked, min_months, ridge).select("year", "intercept", *[F.col(a).alias(f"{a}_weight") for a in RANKED])
    rows = ranked.join(F.broadcast(fits), F.year("date") == F.col("year"))
    forecast = F.col("intercept")
    for a in RANKED:
        forecast = forecast + F.col(a) * F.col(f"{a}_weight")
    return rows.select("permno", "date", forecast.alias("forecast"), "ret_excess")


def security_characteristics(panel: DataFrame, accounts: DataFrame, market: DataFrame) -> DataFrame:
    """Panel rows with what was known of the security: size, momentum, last month's beta, book-to-market, profitability, investment."""
    key = ["permno", "date"]
    betas = market_betas(panel, market).select("permno", month_start("date", 1).alias("date"), "beta")
    yearly = annual_sort_inputs(panel, accounts).select("permno", "sorting_date", "op", "inv")
    rows = panel.select(*key, "ret_excess", F.col("mktcap_lag").alias("size"), sorting_date("date").alias("sorting_date"))
    rows = rows.join(with_momentum(panel).select(*key, "momentum"), key, "left").join(betas, key, "left")
    rows = rows.join(monthly_sort_inputs(panel, accounts).select(*key, "bm"), key, "left")
    return rows.join(yearly, ["permno", "sorting_date"], "left").drop("sorting_date")


# -- jobs over a data folder ---------------------------------------------
def market_premium_forecasts(spark: SparkSession, root: str, min_pairs: int = MIN_PAIRS) -> DataFrame:
    return predictor_tests(macro_predictors_job(spark, root), factors_ff3_monthly(spark, root), min_pairs)


def return_forecasts(spark: SparkSession, root: str, min_months: int = MIN_MONTHS, store: TableStore | None = None) -> DataFrame:
    # Every characteristic reads the panel, most read the accounts.
    panel = prepared_panel(spark, root, store) if store else materialize(prepared_panel(spark, root))
    accounts = prepared_accounts(spark, root, store) if store else materialize(prepared_accounts(spark, root))
    market = monthly_factors(RawTables(spark, root).ff_monthly_raw, start=None, end=None)
    return forecast_returns(security_characteristics(panel, accounts, market), min_months)
