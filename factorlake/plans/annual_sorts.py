"""Yearly Fama-French sorts and factors on the monthly panel (lagged-cap weights).

Portfolios are formed each 1 July from June size and the previous
December's book-to-market (plus profitability and investment for the
five-factor model), on NYSE breakpoints, and held July to June.  Monthly
returns are value-weighted by the previous month's cap.

Plan shape: sort variables come from two joins of small monthly snapshots
(June and December rows); the breakpoint aggregate yields one row per
formation date and is broadcast back; the holding join meets the panel on
(permno, sorting_date); the final aggregates are partial-then-final
group-bys over a handful of cells per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions.dates import report_available, sorting_date
from factorlake.operators.aggregates import long_short, side_mean, weighted_returns
from factorlake.operators.portfolios import approximate_breakpoints, breakpoints, dependent_sort, independent_sort, large_breakpoints
from factorlake.operators.windows import latest_per_group
from factorlake.plans.fundamentals import ANNUAL_ACCOUNTS_CTES, prepared_accounts
from factorlake.plans.panels import MONTHLY_PANEL_CTES, prepared_panel
from factorlake.sources.store import TableStore, materialize

def nyse():
    """Rows of NYSE securities: the breakpoint universe."""
    return F.col("exchange") == "NYSE"
SIZE_SPLIT = [0.5]
TERCILE_SPLIT = [0.3, 0.7]


def annual_sort_inputs(panel: DataFrame, accounts: DataFrame, required: Sequence[str] = ("size", "bm", "op", "inv")) -> DataFrame:
    """Security-year sort variables at each 1 July.

    size: June cap; me: the previous December's cap; bm = be/me from the
    report of the previous calendar year; op and inv from the same report;
    exchange is June's.  Rows missing any ``required`` column drop; one row
    per (permno, sorting_date), the latest ``datadate`` if several remain.
    """
    reports = accounts.select(
        "gvkey", "datadate", "be", "op", "inv", report_available("datadate", "july").alias("sorting_date")
    )
    december = panel.where(F.month("date") == 12).select(
        "permno", "gvkey", F.make_date(F.year("date") + 1, F.lit(7), F.lit(1)).alias("sorting_date"), F.col("mktcap").alias("me")
    )
    june = panel.where(F.month("date") == 6).select(
        "permno", F.make_date(F.year("date"), F.lit(7), F.lit(1)).alias("sorting_date"), F.col("mktcap").alias("size"), "exchange"
    )
    firm_years = reports.join(december, ["gvkey", "sorting_date"]).join(june, ["permno", "sorting_date"])
    firm_years = firm_years.withColumn("bm", F.try_divide(F.col("be"), F.col("me")))
    firm_years = firm_years.dropna(subset=list(required))
    firm_years = latest_per_group(firm_years, ["permno", "sorting_date"], [F.col("datadate").desc(), F.col("gvkey").asc()])
    return firm_years.select("permno", "gvkey", "sorting_date", "exchange", "size", "me", "bm", "op", "inv")


def nyse_breakpoints(sort_inputs: DataFrame, approximate: bool = False, accuracy: int = 1000, large: bool = False) -> DataFrame:
    """NYSE size median and book-to-market 30th/70th percentiles per formation date.

    ``large`` finds the same exact values in two passes, without sorting a cross-section in one task.
    """
    specs = {"__size": ("size", SIZE_SPLIT), "__bm": ("bm", TERCILE_SPLIT)}
    if approximate:
        bps = approximate_breakpoints(sort_inputs, ["sorting_date"], specs, nyse(), accuracy)
    else:
        bps = (large_breakpoints if large else breakpoints)(sort_inputs, ["sorting_date"], specs, nyse())
    return bps.select(
        "sorting_date",
        F.col("__size")[0].alias("size_p50"),
        F.col("__bm")[0].alias("bm_p30"),
        F.col("__bm")[1].alias("bm_p70"),
    )


def ff3_assignments(sort_inputs: DataFrame) -> DataFrame:
    """Independent 2x3 labels: size on the NYSE median, bm on NYSE 30/70 (ties go up)."""
    labelled = independent_sort(
        sort_inputs,
        ["sorting_date"],
        {"portfolio_size": ("size", SIZE_SPLIT), "portfolio_bm": ("bm", TERCILE_SPLIT)},
        universe=nyse(),
    )
    return labelled.select("permno", "sorting_date", "portfolio_size", "portfolio_bm")


def hold(panel: DataFrame, assignments: DataFrame) -> DataFrame:
    """Give each panel month the labels formed on the latest 1 July on or before it."""
    months = panel.select("permno", "date", "ret_excess", "mktcap_lag").withColumn("sorting_date", sorting_date("date"))
    return months.join(assignments, ["permno", "sorting_date"])


def ff3_cell_returns(panel: DataFrame, assignments: DataFrame) -> DataFrame:
    held = hold(panel, assignments).where(F.col("portfolio_size").isNotNull() & F.col("portfolio_bm").isNotNull())
    return weighted_returns(held, ["date", "portfolio_size", "portfolio_bm"], "ret_excess", "mktcap_lag")


def ff3_from_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy("date").agg(
        long_short("ret", F.col("portfolio_size") == 1, F.col("portfolio_size") == 2).alias("smb_replicated"),
        long_short("ret", F.col("portfolio_bm") == 3, F.col("portfolio_bm") == 1).alias("hml_replicated"),
    )


def ff3_legs(cells: DataFrame) -> DataFrame:
    return cells.groupBy("date").agg(
        side_mean("ret", F.col("portfolio_size") == 1).alias("small"),
        side_mean("ret", F.col("portfolio_size") == 2).alias("big"),
        side_mean("ret", F.col("portfolio_bm") == 3).alias("value"),
        side_mean("ret", F.col("portfolio_bm") == 1).alias("growth"),
    )


FIVE_FACTOR_VARIABLES = ("bm", "op", "inv")


def ff5_assignments(sort_inputs: DataFrame, dependent: bool = True) -> DataFrame:
    """Size on the NYSE median; bm, op, inv on NYSE 30/70, within size (dependent) or not."""
    size = {"portfolio_size": ("size", SIZE_SPLIT)}
    others = {f"label_{v}": (v, TERCILE_SPLIT) for v in FIVE_FACTOR_VARIABLES}
    if dependent:
        labelled = dependent_sort(sort_inputs, ["sorting_date"], size, others, universe=nyse())
    else:
        labelled = independent_sort(sort_inputs, ["sorting_date"], {**size, **others}, universe=nyse())
    return labelled.select("permno", "sorting_date", "portfolio_size", *others)


def ff5_cell_returns(panel: DataFrame, assignments: DataFrame) -> DataFrame:
    """Returns of the 18 cells (variable, size label, label) in one aggregate.

    Each held row is expanded to its three (variable, label) pairs before the
    group-by, so the panel is joined and scanned once instead of three times.
    """
    held = hold(panel, assignments)
    pairs = F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"label_{v}").alias("label")) for v in FIVE_FACTOR_VARIABLES
    ])
    long = held.select("date", "portfolio_size", "ret_excess", "mktcap_lag", F.inline(pairs))
    long = long.where(F.col("portfolio_size").isNotNull() & F.col("label").isNotNull())
    return weighted_returns(long, ["date", "variable", "portfolio_size", "label"], "ret_excess", "mktcap_lag")


def ff5_from_cells(cells: DataFrame) -> DataFrame:
    v, lab, size = F.col("variable"), F.col("label"), F.col("portfolio_size")
    return cells.groupBy("date").agg(
        long_short("ret", size == 1, size == 2).alias("smb_replicated"),
        long_short("ret", (v == "bm") & (lab == 3), (v == "bm") & (lab == 1)).alias("hml_replicated"),
        long_short("ret", (v == "op") & (lab == 3), (v == "op") & (lab == 1)).alias("rmw_replicated"),
        long_short("ret", (v == "inv") & (lab == 1), (v == "inv") & (lab == 3)).alias("cma_replicated"),
    )


# -- jobs over a data folder ---------------------------------------------
def sort_panel_and_inputs(spark: SparkSession, root: str, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """The monthly panel and its security-year sort inputs, each computed once.

    Both are read several times by a factor job (June and December
    snapshots, the holding join, the breakpoint aggregates).  With a ``store``
    panel and accounts are its prepared tables; otherwise the panel is computed
    from the raw tables and kept for the job.
    """
    panel = prepared_panel(spark, root, store)
    if store is None:
        panel = materialize(panel)
    return panel, materialize(annual_sort_inputs(panel, prepared_accounts(spark, root, store)))


def annual_sort_variables(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return annual_sort_inputs(prepared_panel(spark, root, store), prepared_accounts(spark, root, store))


def nyse_breakpoints_annual(spark: SparkSession, root: str, store: TableStore | None = None, large: bool = False) -> DataFrame:
    return nyse_breakpoints(sort_panel_and_inputs(spark, root, store)[1], large=large)


def approx_nyse_breakpoints(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return nyse_breakpoints(sort_panel_and_inputs(spark, root, store)[1], approximate=True)


def ff3_portfolio_assignments(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return ff3_assignments(sort_panel_and_inputs(spark, root, store)[1])


def ff3_portfolio_returns(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    panel, inputs = sort_panel_and_inputs(spark, root, store)
    return ff3_cell_returns(panel, ff3_assignments(inputs))


def ff3_factors(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return ff3_from_cells(ff3_portfolio_returns(spark, root, store))


def hml_long_short_legs(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return ff3_legs(ff3_portfolio_returns(spark, root, store))


def ff5_portfolio_returns(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    panel, inputs = sort_panel_and_inputs(spark, root, store)
    return ff5_cell_returns(panel, ff5_assignments(inputs, dependent=True))


def ff5_factors(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return ff5_from_cells(ff5_portfolio_returns(spark, root, store))


def ff5_factors_independent(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    panel, inputs = sort_panel_and_inputs(spark, root, store)
    return ff5_from_cells(ff5_cell_returns(panel, ff5_assignments(inputs, dependent=False)))


# -- reference SQL (DuckDB) ------------------------------------------------

ANNUAL_SORT_CTES = MONTHLY_PANEL_CTES + ",\n" + ANNUAL_ACCOUNTS_CTES + """,
december AS (
  SELECT permno, gvkey, make_date(year(date) + 1, 7, 1) AS sorting_date, mktcap AS me FROM panel WHERE month(date) = 12
),
june AS (
  SELECT permno, make_date(year(date), 7, 1) AS sorting_date, mktcap AS size, exchange FROM panel WHERE month(date) = 6
),
firm_years AS (
  SELECT j.permno, a.gvkey, j.sorting_date, j.exchange, j.size, d.me, a.be / d.me AS bm, a.op, a.inv, a.datadate,
         row_number() OVER (PARTITION BY j.permno, j.sorting_date ORDER BY a.datadate DESC, a.gvkey) AS rn
  FROM accounts a
  JOIN december d ON d.gvkey = a.gvkey AND d.sorting_date = make_date(year(a.datadate) + 1, 7, 1)
  JOIN june j ON j.permno = d.permno AND j.sorting_date = d.sorting_date
  WHERE j.size IS NOT NULL AND a.be / d.me IS NOT NULL AND a.op IS NOT NULL AND a.inv IS NOT NULL
),
sort_vars AS (
  SELECT permno, gvkey, sorting_date, exchange, size, me, bm, op, inv FROM firm_years WHERE rn = 1
),
nyse_bp AS (
  SELECT sorting_date, quantile_cont(size, 0.5) AS size_p50, quantile_cont(bm, 0.3) AS bm_p30,
         quantile_cont(bm, 0.7) AS bm_p70
  FROM sort_vars WHERE exchange = 'NYSE' GROUP BY sorting_date
),
ff3_labels AS (
  SELECT v.permno, v.sorting_date,
         CAST(CASE WHEN b.size_p50 IS NULL OR v.size IS NULL THEN NULL WHEN v.size >= b.size_p50 THEN 2 ELSE 1 END AS INTEGER) AS portfolio_size,
         CAST(CASE WHEN b.bm_p30 IS NULL OR v.bm IS NULL THEN NULL
                   ELSE 1 + (v.bm >= b.bm_p30)::INTEGER + (v.bm >= b.bm_p70)::INTEGER END AS INTEGER) AS portfolio_bm
  FROM sort_vars v LEFT JOIN nyse_bp b USING (sorting_date)
),
held AS (
  SELECT p.date, p.ret_excess, p.mktcap_lag, l.portfolio_size, l.portfolio_bm
  FROM panel p JOIN ff3_labels l ON l.permno = p.permno
   AND l.sorting_date = make_date(year(p.date - INTERVAL 6 MONTH), 7, 1)
),
ff3_cells AS (
  SELECT date, portfolio_size, portfolio_bm,
         sum(ret_excess * mktcap_lag) FILTER (WHERE ret_excess IS NOT NULL AND mktcap_lag IS NOT NULL)
           / nullif(sum(mktcap_lag) FILTER (WHERE ret_excess IS NOT NULL AND mktcap_lag IS NOT NULL), 0) AS ret,
         count(*) FILTER (WHERE ret_excess IS NOT NULL AND mktcap_lag IS NOT NULL) AS n
  FROM held WHERE portfolio_size IS NOT NULL AND portfolio_bm IS NOT NULL
  GROUP BY date, portfolio_size, portfolio_bm
)"""

ANNUAL_SORT_VARIABLES_SQL = "WITH " + ANNUAL_SORT_CTES + "\nSELECT * FROM sort_vars"
NYSE_BREAKPOINTS_ANNUAL_SQL = "WITH " + ANNUAL_SORT_CTES + "\nSELECT * FROM nyse_bp"
FF3_PORTFOLIO_ASSIGNMENTS_SQL = "WITH " + ANNUAL_SORT_CTES + "\nSELECT * FROM ff3_labels"
FF3_PORTFOLIO_RETURNS_SQL = "WITH " + ANNUAL_SORT_CTES + "\nSELECT * FROM ff3_cells"
FF3_FACTORS_SQL = "WITH " + ANNUAL_SORT_CTES + """
SELECT date,
       avg(ret) FILTER (WHERE portfolio_size = 1) - avg(ret) FILTER (WHERE portfolio_size = 2) AS smb_replicated,
       avg(ret) FILTER (WHERE portfolio_bm = 3) - avg(ret) FILTER (WHERE portfolio_bm = 1) AS hml_replicated
FROM ff3_cells GROUP BY date"""
HML_LONG_SHORT_LEGS_SQL = "WITH " + ANNUAL_SORT_CTES + """
SELECT date,
       avg(ret) FILTER (WHERE portfolio_size = 1) AS small, avg(ret) FILTER (WHERE portfolio_size = 2) AS big,
       avg(ret) FILTER (WHERE portfolio_bm = 3) AS value, avg(ret) FILTER (WHERE portfolio_bm = 1) AS growth
FROM ff3_cells GROUP BY date"""


def _ff5_sql(dependent: bool) -> str:
    """Five-factor cells and factors; the bm/op/inv edges per sorting date, within size when dependent."""
    within = "sorting_date, portfolio_size" if dependent else "sorting_date"
    join_on = "b.sorting_date = s.sorting_date" + (" AND b.portfolio_size = s.portfolio_size" if dependent else "")
    return "WITH " + ANNUAL_SORT_CTES + f""",
sized AS (
  SELECT v.*, CAST(CASE WHEN b.size_p50 IS NULL THEN NULL WHEN v.size >= b.size_p50 THEN 2 ELSE 1 END AS INTEGER) AS portfolio_size
  FROM sort_vars v LEFT JOIN nyse_bp b USING (sorting_date)
),
inner_bp AS (
  SELECT {within},
         quantile_cont(bm, 0.3) AS bm30, quantile_cont(bm, 0.7) AS bm70,
         quantile_cont(op, 0.3) AS op30, quantile_cont(op, 0.7) AS op70,
         quantile_cont(inv, 0.3) AS inv30, quantile_cont(inv, 0.7) AS inv70
  FROM sized WHERE exchange = 'NYSE' GROUP BY {within}
),
labels AS (
  SELECT s.permno, s.sorting_date, s.portfolio_size,
         CASE WHEN b.bm30 IS NOT NULL THEN 1 + (s.bm >= b.bm30)::INTEGER + (s.bm >= b.bm70)::INTEGER END AS l_bm,
         CASE WHEN b.op30 IS NOT NULL THEN 1 + (s.op >= b.op30)::INTEGER + (s.op >= b.op70)::INTEGER END AS l_op,
         CASE WHEN b.inv30 IS NOT NULL THEN 1 + (s.inv >= b.inv30)::INTEGER + (s.inv >= b.inv70)::INTEGER END AS l_inv
  FROM sized s LEFT JOIN inner_bp b ON {join_on}
),
held5 AS (
  SELECT p.date, p.ret_excess, p.mktcap_lag, l.portfolio_size, l.l_bm, l.l_op, l.l_inv
  FROM panel p JOIN labels l ON l.permno = p.permno AND l.sorting_date = make_date(year(p.date - INTERVAL 6 MONTH), 7, 1)
),
long5 AS (
  SELECT date, ret_excess, mktcap_lag, portfolio_size, 'bm' AS variable, l_bm AS label FROM held5
  UNION ALL SELECT date, ret_excess, mktcap_lag, portfolio_size, 'op', l_op FROM held5
  UNION ALL SELECT date, ret_excess, mktcap_lag, portfolio_size, 'inv', l_inv FROM held5
),
cells5 AS (
  SELECT date, variable, portfolio_size, CAST(label AS INTEGER) AS label,
         sum(ret_excess * mktcap_lag) FILTER (WHERE ret_excess IS NOT NULL AND mktcap_lag IS NOT NULL)
           / nullif(sum(mktcap_lag) FILTER (WHERE ret_excess IS NOT NULL AND mktcap_lag IS NOT NULL), 0) AS ret,
         count(*) FILTER (WHERE ret_excess IS NOT NULL AND mktcap_lag IS NOT NULL) AS n
  FROM long5 WHERE portfolio_size IS NOT NULL AND label IS NOT NULL
  GROUP BY date, variable, portfolio_size, label
),
factors5 AS (
  SELECT date,
         avg(ret) FILTER (WHERE portfolio_size = 1) - avg(ret) FILTER (WHERE portfolio_size = 2) AS smb_replicated,
         avg(ret) FILTER (WHERE variable = 'bm' AND label = 3) - avg(ret) FILTER (WHERE variable = 'bm' AND label = 1) AS hml_replicated,
         avg(ret) FILTER (WHERE variable = 'op' AND label = 3) - avg(ret) FILTER (WHERE variable = 'op' AND label = 1) AS rmw_replicated,
         avg(ret) FILTER (WHERE variable = 'inv' AND label = 1) - avg(ret) FILTER (WHERE variable = 'inv' AND label = 3) AS cma_replicated
  FROM cells5 GROUP BY date
)"""


# The WITH clause of the size-dependent five-factor statement, which also
# holds the three-factor cells (``ff3_cells``); more CTEs can follow it.
FF5_WITH_SQL = _ff5_sql(True)

FF5_PORTFOLIO_RETURNS_SQL = _ff5_sql(True) + "\nSELECT * FROM cells5"
FF5_FACTORS_SQL = _ff5_sql(True) + "\nSELECT * FROM factors5"
FF5_FACTORS_INDEPENDENT_SQL = _ff5_sql(False) + "\nSELECT * FROM factors5"
