"""Monthly portfolio sorts: the 5x5 value-premium sorts, size deciles, bm quintiles, industries.

Book-to-market is measured on the report's fiscal-end month and becomes
usable six months later; each month a security uses its latest usable
value if it is under a year old (an as-of lookup written as a union of
stamps and panel months plus a running ``last`` window per security, so it
needs neither a Cartesian product nor a per-group Python function).
Edges are NYSE percentiles at 0, 1/n, ..., 1 with duplicates removed and
infinite ends, so ties can leave fewer than n portfolios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import month_start
from factorlake.operators.aggregates import extreme_spread, weighted_returns
from factorlake.operators.portfolios import breakpoints, dependent_sort, independent_sort, quantile_probabilities
from factorlake.operators.windows import monthly_lag
from factorlake.plans.fundamentals import ANNUAL_ACCOUNTS_CTES, prepared_accounts
from factorlake.plans.panels import MONTHLY_PANEL_CTES, prepared_panel
from factorlake.sources.store import TableStore, materialize

def nyse():
    """Rows of NYSE securities: the breakpoint universe."""
    return F.col("exchange") == "NYSE"
MAX_AGE_MONTHS = 12


def monthly_sort_inputs(panel: DataFrame, accounts: DataFrame, max_age: int = MAX_AGE_MONTHS) -> DataFrame:
    """Per panel row: lagged cap ``me`` and the latest usable book-to-market ``bm``.

    A report meets the panel row of its gvkey in its fiscal-end month; bm =
    be / that row's cap, usable from that month start plus 6 months.  A row
    uses the latest usable bm of its (permno, gvkey) while the stamp is later
    than date - ``max_age`` months.  Rows without me, bm or ret_excess drop.
    """
    reports = accounts.where(F.col("be").isNotNull()).select("gvkey", month_start("datadate").alias("date"), "be")
    stamped = panel.select("permno", "gvkey", "date", "mktcap").join(reports, ["gvkey", "date"])
    stamps = stamped.select(
        "permno", "gvkey",
        F.add_months("date", 6).alias("date"),
        F.lit(0).alias("__kind"),
        F.try_divide(F.col("be"), F.col("mktcap")).alias("__bm"),
    ).where(F.col("__bm").isNotNull())
    rows = monthly_lag(panel, "permno", "date", "mktcap", 1, "me")
    rows = rows.select("permno", "gvkey", "date", "exchange", "ret_excess", "mktcap_lag", "me")
    timeline = rows.withColumn("__kind", F.lit(1)).withColumn("__bm", F.lit(None).cast("double")).unionByName(
        stamps.withColumn("exchange", F.lit(None).cast("string"))
        .withColumn("ret_excess", F.lit(None).cast("double"))
        .withColumn("mktcap_lag", F.lit(None).cast("double"))
        .withColumn("me", F.lit(None).cast("double"))
    )
    timeline = timeline.withColumn("__stamp", F.when(F.col("__kind") == 0, F.col("date")))
    # Stamps sort before panel rows of the same month, so "stamp <= date" includes that month.
    asof = Window.partitionBy("permno", "gvkey").orderBy("date", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    timeline = timeline.withColumns({
        "bm": F.last("__bm", ignorenulls=True).over(asof),
        "__last_stamp": F.last("__stamp", ignorenulls=True).over(asof),
    })
    out = timeline.where(
        (F.col("__kind") == 1) & (F.col("__last_stamp") > F.add_months("date", -max_age))
    )
    out = out.dropna(subset=["me", "bm", "ret_excess"])
    return out.select("permno", "date", "exchange", "ret_excess", "mktcap_lag", "me", "bm")


def quintile_breakpoints(inputs: DataFrame, n: int = 5) -> DataFrame:
    """Monthly NYSE edges of me and bm at i/n for i = 1..n-1, in long form."""
    probs = [i / n for i in range(1, n)]
    bps = breakpoints(inputs, ["date"], {"me": ("me", probs), "bm": ("bm", probs)}, nyse())
    long = bps.select(
        "date",
        F.inline(F.array(
            F.struct(F.lit("me").alias("variable"), F.col("me").alias("edges")),
            F.struct(F.lit("bm").alias("variable"), F.col("bm").alias("edges")),
        )),
    )
    return long.select("date", "variable", F.posexplode("edges").alias("i", "edge")).select(
        "date", "variable", (F.col("i") + 1).cast("int").alias("i"), "edge"
    )


def value_premium_cells(inputs: DataFrame, n: int = 5, dependent: bool = False) -> DataFrame:
    """Value-weighted returns of the n x n (bm, me) cells per month."""
    labelled = value_premium_labels(inputs, n, dependent)
    cells = weighted_returns(labelled, ["date", "portfolio_bm", "portfolio_me"], "ret_excess", "mktcap_lag", with_count=False)
    return cells.select("date", "portfolio_bm", "portfolio_me", "ret")


def cell_characteristics(labelled: DataFrame) -> DataFrame:
    """Plain means of size and book-to-market, and the number of securities, per month and cell."""
    return labelled.groupBy("date", "portfolio_bm", "portfolio_me").agg(
        F.avg("me").alias("size"), F.avg("bm").alias("bm"), F.count(F.lit(1)).alias("n")
    )


def value_premium_labels(inputs: DataFrame, n: int = 5, dependent: bool = False) -> DataFrame:
    """The inputs with their book-to-market and size labels; rows without both are left out."""
    probs = quantile_probabilities(n)
    size = {"portfolio_me": ("me", probs)}
    value = {"portfolio_bm": ("bm", probs)}
    if dependent:
        labelled = dependent_sort(inputs, ["date"], size, value, universe=nyse(), quantile_style=True)
    else:
        labelled = independent_sort(inputs, ["date"], {**value, **size}, universe=nyse(), quantile_style=True)
    return labelled.where(F.col("portfolio_bm").isNotNull() & F.col("portfolio_me").isNotNull())


def value_premium(cells: DataFrame) -> DataFrame:
    """Mean over months of (highest bm quintile minus lowest), averaging over size cells."""
    monthly = extreme_spread(cells, "date", "portfolio_bm")
    return monthly.agg(F.avg("premium").alias("value_premium"))


def single_sort_returns(rows: DataFrame, value: str, label: str, n: int, weight: str = "mktcap_lag") -> DataFrame:
    """One-variable NYSE quantile sort per month: value-weighted return and row count per label."""
    labelled = independent_sort(rows, ["date"], {label: (value, quantile_probabilities(n))}, universe=nyse(), quantile_style=True)
    labelled = labelled.where(F.col(label).isNotNull())
    return weighted_returns(labelled, ["date", label], "ret_excess", weight)


def industry_cell_returns(panel: DataFrame) -> DataFrame:
    return weighted_returns(panel, ["date", "industry"], "ret_excess", "mktcap_lag")


# -- jobs over a data folder ---------------------------------------------
def _inputs(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Monthly sort inputs, stored once: the sorts read them once per breakpoint pass and once to label."""
    return materialize(monthly_sort_variables(spark, root, store))


def monthly_sort_variables(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return monthly_sort_inputs(prepared_panel(spark, root, store), prepared_accounts(spark, root, store))


def monthly_quintile_breakpoints(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return quintile_breakpoints(_inputs(spark, root, store))


def value_premium_cells_independent(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return value_premium_cells(_inputs(spark, root, store), dependent=False)


def size_bm_characteristics(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return cell_characteristics(value_premium_labels(_inputs(spark, root, store)))


def value_premium_cells_dependent(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return value_premium_cells(_inputs(spark, root, store), dependent=True)


def value_premium_independent(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return value_premium(value_premium_cells_independent(spark, root, store))


def value_premium_dependent(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return value_premium(value_premium_cells_dependent(spark, root, store))


def size_decile_returns(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    # Read for the breakpoints and again for the labels, so the panel is stored first.
    sized = materialize(prepared_panel(spark, root, store).select("date", "exchange", "ret_excess", "mktcap_lag"))
    out = single_sort_returns(sized, "mktcap_lag", "portfolio", 10)
    return out.select("date", "portfolio", "ret", "n")


def bm_quintile_returns(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return single_sort_returns(_inputs(spark, root, store), "bm", "portfolio_bm", 5).select("date", "portfolio_bm", "ret", "n")


def industry_portfolio_returns(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return industry_cell_returns(prepared_panel(spark, root, store))


# -- reference SQL (DuckDB) ------------------------------------------------

MONTHLY_SORT_CTES = MONTHLY_PANEL_CTES + ",\n" + ANNUAL_ACCOUNTS_CTES + """,
bm_stamps AS (
  SELECT p.permno, p.gvkey, CAST(p.date + INTERVAL 6 MONTH AS DATE) AS stamp, a.be / p.mktcap AS bm
  FROM panel p JOIN accounts a ON a.gvkey = p.gvkey AND CAST(date_trunc('month', a.datadate) AS DATE) = p.date
  WHERE a.be IS NOT NULL AND a.be / p.mktcap IS NOT NULL
),
latest_stamp AS (
  SELECT p.permno, p.date, s.stamp, s.bm,
         row_number() OVER (PARTITION BY p.permno, p.date ORDER BY s.stamp DESC) AS rn
  FROM panel p JOIN bm_stamps s ON s.permno = p.permno AND s.gvkey = p.gvkey AND s.stamp <= p.date
),
msv AS (
  SELECT p.permno, p.date, p.exchange, p.ret_excess, p.mktcap_lag, l.mktcap AS me, s.bm
  FROM panel p
  JOIN panel l ON l.permno = p.permno AND l.date = CAST(p.date - INTERVAL 1 MONTH AS DATE)
  JOIN latest_stamp s ON s.permno = p.permno AND s.date = p.date AND s.rn = 1
  WHERE s.stamp > CAST(p.date - INTERVAL 12 MONTH AS DATE)
    AND l.mktcap IS NOT NULL AND s.bm IS NOT NULL AND p.ret_excess IS NOT NULL
),
edges5 AS (
  SELECT date,
         list_sort(list_distinct(quantile_cont(me, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS me_edges,
         list_sort(list_distinct(quantile_cont(bm, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS bm_edges
  FROM msv WHERE exchange = 'NYSE' GROUP BY date
),
ind5 AS (
  SELECT m.*,
         CASE WHEN len(e.me_edges) >= 2 THEN
           1 + len(list_filter(list_slice(e.me_edges, 2, len(e.me_edges) - 1), lambda x: m.me >= x)) END AS portfolio_me,
         CASE WHEN len(e.bm_edges) >= 2 THEN
           1 + len(list_filter(list_slice(e.bm_edges, 2, len(e.bm_edges) - 1), lambda x: m.bm >= x)) END AS portfolio_bm
  FROM msv m JOIN edges5 e USING (date)
),
dep_edges AS (
  SELECT date, portfolio_me,
         list_sort(list_distinct(quantile_cont(bm, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS bm_edges
  FROM ind5 WHERE exchange = 'NYSE' AND portfolio_me IS NOT NULL GROUP BY date, portfolio_me
),
dep5 AS (
  SELECT i.date, i.ret_excess, i.mktcap_lag, i.portfolio_me,
         CASE WHEN len(e.bm_edges) >= 2 THEN
           1 + len(list_filter(list_slice(e.bm_edges, 2, len(e.bm_edges) - 1), lambda x: i.bm >= x)) END AS portfolio_bm
  FROM ind5 i JOIN dep_edges e USING (date, portfolio_me)
),
cells_ind AS (
  SELECT date, CAST(portfolio_bm AS INTEGER) AS portfolio_bm, CAST(portfolio_me AS INTEGER) AS portfolio_me,
         sum(ret_excess * mktcap_lag) / nullif(sum(mktcap_lag), 0) AS ret
  FROM ind5 WHERE portfolio_bm IS NOT NULL AND portfolio_me IS NOT NULL GROUP BY ALL
),
cells_dep AS (
  SELECT date, CAST(portfolio_bm AS INTEGER) AS portfolio_bm, CAST(portfolio_me AS INTEGER) AS portfolio_me,
         sum(ret_excess * mktcap_lag) / nullif(sum(mktcap_lag), 0) AS ret
  FROM dep5 WHERE portfolio_bm IS NOT NULL AND portfolio_me IS NOT NULL GROUP BY ALL
)"""

MONTHLY_SORT_VARIABLES_SQL = "WITH " + MONTHLY_SORT_CTES + "\nSELECT * FROM msv"

MONTHLY_QUINTILE_BREAKPOINTS_SQL = "WITH " + MONTHLY_SORT_CTES + """,
q AS (
  SELECT date, quantile_cont(me, [0.2, 0.4, 0.6, 0.8]) AS me_q, quantile_cont(bm, [0.2, 0.4, 0.6, 0.8]) AS bm_q
  FROM msv WHERE exchange = 'NYSE' GROUP BY date
)
SELECT date, 'me' AS variable, CAST(i AS INTEGER) AS i, me_q[i] AS edge FROM q, range(1, 5) t(i)
UNION ALL
SELECT date, 'bm', CAST(i AS INTEGER), bm_q[i] FROM q, range(1, 5) t(i)"""

VALUE_PREMIUM_CELLS_INDEPENDENT_SQL = "WITH " + MONTHLY_SORT_CTES + "\nSELECT * FROM cells_ind"
VALUE_PREMIUM_CELLS_DEPENDENT_SQL = "WITH " + MONTHLY_SORT_CTES + "\nSELECT * FROM cells_dep"

SIZE_BM_CHARACTERISTICS_SQL = "WITH " + MONTHLY_SORT_CTES + """
SELECT date, CAST(portfolio_bm AS INTEGER) AS portfolio_bm, CAST(portfolio_me AS INTEGER) AS portfolio_me,
       avg(me) AS size, avg(bm) AS bm, count(*) AS n
FROM ind5 WHERE portfolio_bm IS NOT NULL AND portfolio_me IS NOT NULL GROUP BY ALL"""


def _premium_sql(cells: str) -> str:
    return "WITH " + MONTHLY_SORT_CTES + f""",
by_bm AS (SELECT date, portfolio_bm, avg(ret) AS r FROM {cells} GROUP BY date, portfolio_bm),
spread AS (SELECT date, arg_max(r, portfolio_bm) - arg_min(r, portfolio_bm) AS premium FROM by_bm GROUP BY date)
SELECT avg(premium) AS value_premium FROM spread"""


VALUE_PREMIUM_INDEPENDENT_SQL = _premium_sql("cells_ind")
VALUE_PREMIUM_DEPENDENT_SQL = _premium_sql("cells_dep")

BM_QUINTILE_RETURNS_SQL = "WITH " + MONTHLY_SORT_CTES + """
SELECT date, CAST(portfolio_bm AS INTEGER) AS portfolio_bm,
       sum(ret_excess * mktcap_lag) / nullif(sum(mktcap_lag), 0) AS ret, count(*) AS n
FROM ind5 WHERE portfolio_bm IS NOT NULL GROUP BY date, portfolio_bm"""

SIZE_DECILE_RETURNS_SQL = "WITH " + MONTHLY_PANEL_CTES + """,
dec_edges AS (
  SELECT date, list_sort(list_distinct(quantile_cont(mktcap_lag,
           [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM panel WHERE exchange = 'NYSE' GROUP BY date
),
deciles AS (
  SELECT p.date, p.ret_excess, p.mktcap_lag,
         CASE WHEN len(d.e) >= 2 THEN 1 + len(list_filter(list_slice(d.e, 2, len(d.e) - 1), lambda x: p.mktcap_lag >= x)) END AS portfolio
  FROM panel p JOIN dec_edges d USING (date)
)
SELECT date, CAST(portfolio AS INTEGER) AS portfolio,
       sum(ret_excess * mktcap_lag) / nullif(sum(mktcap_lag), 0) AS ret, count(*) AS n
FROM deciles WHERE portfolio IS NOT NULL GROUP BY date, portfolio"""

INDUSTRY_PORTFOLIO_RETURNS_SQL = "WITH " + MONTHLY_PANEL_CTES + """
SELECT date, industry, sum(ret_excess * mktcap_lag) / nullif(sum(mktcap_lag), 0) AS ret, count(*) AS n
FROM panel GROUP BY date, industry"""
