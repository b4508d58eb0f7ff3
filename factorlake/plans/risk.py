"""Risk measures per security and month: idiosyncratic volatility and rolling market betas.

Both are aggregates over the prepared panels.  A group never holds more than
one security's month or five years of months, and the regression on three
factors is solved from variances and covariances that Spark aggregates
map-side, so no rows are gathered and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import month_index, month_start
from factorlake.operators.regressions import least_squares, moments
from factorlake.plans.panels import DAILY_PANEL_CTES, MONTHLY_PANEL_CTES, prepared_panel, security_days
from factorlake.plans.series import factors_ff3_daily, monthly_factors
from factorlake.sources.raw import RawTables
from factorlake.sources.store import TableStore

THREE_FACTORS = ("mkt_excess", "smb", "hml")
MIN_DAYS = 15
BETA_MONTHS = 60
BETA_MIN_OBS = 48


def three_factor_volatility(daily: DataFrame, factors: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Monthly standard error of a security's daily excess returns around the three-factor model.

    ``ivol`` = sqrt(residual sum of squares / (n - 4)) over the month's days
    that have factors; NULL where they do not determine a single fit.  Months
    of fewer than ``min_days`` days give no row.
    """
    days = daily.where(F.col("ret_excess").isNotNull())
    # One row per trading date: bounded by the calendar.
    days = days.join(F.broadcast(factors.select("date", *THREE_FACTORS).dropna()), "date")
    key = ["permno", "date"]
    months = moments(days.withColumn("date", month_start("date")), key, "ret_excess", THREE_FACTORS).where(F.col("n") >= min_days)
    return least_squares(months, key, "ret_excess", THREE_FACTORS).select(*key, F.col("residual_se").alias("ivol"), "n")


def market_betas(panel: DataFrame, market: DataFrame, months: int = BETA_MONTHS, min_obs: int = BETA_MIN_OBS) -> DataFrame:
    """Slope of a security's excess returns on the market's over its last ``months`` calendar months.

    Missing months are not filled and older rows do not take their place.
    Rows with fewer than ``min_obs`` months in their window are left out; a
    market that does not move in the window gives a NULL beta.
    """
    rows = panel.select("permno", "date", "ret_excess").join(F.broadcast(market.select("date", "mkt_excess")), "date", "left")
    last = Window.partitionBy("permno").orderBy(month_index("date")).rangeBetween(1 - months, 0)
    rows = rows.withColumns({"beta": F.regr_slope("ret_excess", "mkt_excess").over(last), "n": F.count(F.lit(1)).over(last)})
    return rows.where(F.col("n") >= min_obs).select("permno", "date", "beta", "n")


# -- jobs over a data folder ---------------------------------------------
def idiosyncratic_volatility(spark: SparkSession, root: str, min_days: int = MIN_DAYS, store: TableStore | None = None) -> DataFrame:
    return three_factor_volatility(security_days(spark, root, store), factors_ff3_daily(spark, root), min_days)


def rolling_market_betas(spark: SparkSession, root: str, months: int = BETA_MONTHS, min_obs: int = BETA_MIN_OBS, store: TableStore | None = None) -> DataFrame:
    market = monthly_factors(RawTables(spark, root).ff_monthly_raw, start=None, end=None)
    return market_betas(prepared_panel(spark, root, store), market, months, min_obs)


# -- reference SQL (DuckDB) ------------------------------------------------
ROLLING_MARKET_BETAS_SQL = "WITH " + MONTHLY_PANEL_CTES + """,
rows_with_market AS (
  SELECT p.permno, p.date, p.ret_excess, f.mkt_rf / 100.0 AS mkt
  FROM panel p LEFT JOIN ff_monthly_raw f ON CAST(strptime(f.period, '%Y-%m') AS DATE) = p.date
)
SELECT a.permno, a.date, CASE WHEN min(b.mkt) < max(b.mkt) THEN regr_slope(b.ret_excess, b.mkt) END AS beta, count(*) AS n
FROM rows_with_market a JOIN rows_with_market b
  ON b.permno = a.permno AND b.date <= a.date AND b.date >= CAST(a.date - INTERVAL 59 MONTH AS DATE)
GROUP BY a.permno, a.date HAVING count(*) >= 48"""

# The days of each security-month with their factors: the input of a brute-force fit.
FACTOR_DAYS_SQL = "WITH " + DAILY_PANEL_CTES + """
SELECT d.permno, CAST(date_trunc('month', d.date) AS DATE) AS month, d.ret_excess AS y,
       f.mkt_rf / 100.0 AS mkt, f.smb / 100.0 AS smb, f.hml / 100.0 AS hml
FROM daily d JOIN ff_daily_raw f ON f.date = d.date
WHERE d.ret_excess IS NOT NULL AND d.date BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'"""
