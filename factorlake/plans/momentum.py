"""The monthly momentum factor: past winners minus past losers, each averaged over small and big stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import month_index
from factorlake.operators.aggregates import side_mean, weighted_returns
from factorlake.operators.portfolios import independent_sort
from factorlake.plans.annual_sorts import SIZE_SPLIT, TERCILE_SPLIT, nyse
from factorlake.plans.panels import MONTHLY_PANEL_CTES, prepared_panel
from factorlake.sources.store import TableStore, materialize

MOMENTUM_MONTHS = (12, 2)
MIN_MONTHS = 8


def with_momentum(panel: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Panel rows with ``momentum``, the security's return from 12 to 2 calendar months before.

    The latest month is left out, as it tends to reverse. Missing months are not filled; rows
    with fewer than ``min_months`` months in the span are dropped.
    """
    first, last = MOMENTUM_MONTHS
    span = Window.partitionBy("permno").orderBy(month_index("date")).rangeBetween(-first, -last)
    rows = panel.withColumns({"momentum": F.product(F.col("ret") + 1).over(span) - 1, "months": F.count("ret").over(span)})
    return rows.where(F.col("months") >= min_months).drop("months")


def momentum_legs(rows: DataFrame) -> DataFrame:
    """Winners, losers and their spread ``wml`` per date, from the 2x3 sort on size and momentum at NYSE breakpoints."""
    variables = {"size_label": ("mktcap_lag", SIZE_SPLIT), "momentum_label": ("momentum", TERCILE_SPLIT)}
    labelled = independent_sort(rows, ["date"], variables, universe=nyse()).where("size_label IS NOT NULL AND momentum_label IS NOT NULL")
    cells = weighted_returns(labelled, ["date", "size_label", "momentum_label"], "ret_excess", "mktcap_lag")
    label = F.col("momentum_label")
    legs = cells.groupBy("date").agg(side_mean("ret", label == 3).alias("winners"), side_mean("ret", label == 1).alias("losers"), F.sum("n").alias("n"))
    return legs.select("date", "winners", "losers", (F.col("winners") - F.col("losers")).alias("wml"), "n")


# -- jobs over a data folder ---------------------------------------------
def momentum_factor(spark: SparkSession, root: str, min_months: int = MIN_MONTHS, store: TableStore | None = None) -> DataFrame:
    panel = prepared_panel(spark, root, store).select("permno", "date", "exchange", "ret", "ret_excess", "mktcap_lag")
    # Read twice, for the breakpoints and for the labels.
    return momentum_legs(materialize(with_momentum(panel, min_months)))


# -- reference SQL (DuckDB) ------------------------------------------------
MOMENTUM_FACTOR_SQL = "WITH " + MONTHLY_PANEL_CTES + """,
spans AS (
  SELECT a.permno, a.date, a.exchange, a.ret_excess, a.mktcap_lag, product(1 + b.ret) - 1 AS momentum
  FROM panel a JOIN panel b ON b.permno = a.permno
   AND b.date BETWEEN CAST(a.date - INTERVAL 12 MONTH AS DATE) AND CAST(a.date - INTERVAL 2 MONTH AS DATE)
  GROUP BY ALL HAVING count(*) >= 8
),
edges AS (
  SELECT date, quantile_cont(mktcap_lag, 0.5) AS size, quantile_cont(momentum, 0.3) AS low, quantile_cont(momentum, 0.7) AS high
  FROM spans WHERE exchange = 'NYSE' GROUP BY date
),
cells AS (
  SELECT date, mktcap_lag >= size AS big, CASE WHEN momentum >= high THEN 3 WHEN momentum >= low THEN 2 ELSE 1 END AS label,
         sum(ret_excess * mktcap_lag) / sum(mktcap_lag) AS ret, count(*) AS n
  FROM spans JOIN edges USING (date) GROUP BY ALL
)
SELECT date, avg(ret) FILTER (label = 3) AS winners, avg(ret) FILTER (label = 1) AS losers,
       avg(ret) FILTER (label = 3) - avg(ret) FILTER (label = 1) AS wml, CAST(sum(n) AS BIGINT) AS n
FROM cells GROUP BY date"""
