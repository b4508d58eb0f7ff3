"""Monthly and daily security panels (the new stock-file layout).

Plan shape of the monthly panel: repeated rows are dropped with a partial
aggregate before the first shuffle; the unique rows are hash-partitioned by
``permno`` once, and the interval join to the security history, the
one-month cap lag and the link resolution all reuse that partitioning.  The published risk-free
series (one row per month) is broadcast.  The history and link tables are
left to Spark's size check: broadcast when small, sort-merge on ``permno``
otherwise.

The daily panel filters, drops repeated rows with one partially aggregated
shuffle on (permno, date), semi-joins the screened history (a daily row is
kept once however many intervals contain it) and broadcasts the daily
risk-free series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_range, month_end, month_start
from factorlake.functions.measures import excess_return, exchange_name, industry_name, market_cap_millions
from factorlake.operators.intervals import interval_join, interval_semi_join
from factorlake.operators.windows import monthly_lag
from factorlake.plans.links import primary_links
from factorlake.plans.series import daily_factors, monthly_factors
from factorlake.sources.raw import RawTables
from factorlake.sources.store import TableStore, export_csv, materialize, shared_root

PANEL_START = "1960-01-01"
PANEL_END = "2024-06-30"
UNIVERSE_START = "2014-01-01"
UNIVERSE_END = "2024-06-30"

# Common-stock screen of the security history: column -> accepted codes (exact, case-sensitive).
COMMON_STOCK_SCREEN = {
    "sharetype": ["NS"],
    "securitytype": ["EQTY"],
    "securitysubtype": ["COM"],
    "usincflg": ["Y"],
    "issuertype": ["ACOR", "CORP"],
    "primaryexch": ["N", "A", "Q"],
    "conditionaltype": ["RW", "NW"],
    "tradingstatusflg": ["A"],
}


def common_stocks(history: DataFrame) -> DataFrame:
    """History intervals that pass the common-stock screen."""
    cond = F.lit(True)
    for col, codes in COMMON_STOCK_SCREEN.items():
        cond = cond & F.col(col).isin(codes)
    return history.where(cond)


def common_stock_intervals(history: DataFrame) -> DataFrame:
    """Screened intervals with exchange and industry names."""
    return common_stocks(history).select(
        "permno", "secinfostartdt", "secinfoenddt", "siccd", "primaryexch",
        exchange_name("primaryexch").alias("exchange"),
        industry_name("siccd").alias("industry"),
    )


def monthly_panel(
    msf: DataFrame,
    history: DataFrame,
    rf: DataFrame,
    links: DataFrame,
    start=PANEL_START,
    end=PANEL_END,
) -> DataFrame:
    """Clean, screened, linked monthly panel.

    ``msf`` is the new-layout monthly stock file, ``history`` the security
    attribute intervals, ``rf`` a (date, rf) series in decimals keyed by month
    start, and ``links`` primary links as returned by ``primary_links``.

    The cap is lagged before rows without ``ret_excess``, ``mktcap`` or
    ``mktcap_lag`` are dropped, so a month without a risk-free rate still
    gives the next month its lag.
    """
    # Copies collapse in the map-side partial aggregate before any row is
    # shuffled, so a security with very many repeated rows never lands whole
    # in one task; the unique rows are then partitioned by security once for
    # the windows below.
    stocks = (
        date_range(msf, "mthcaldt", start, end)
        .select("permno", "mthcaldt", "mthret", "mthprc", "shrout")
        .dropDuplicates(["permno", "mthcaldt"])
        .repartition("permno")
    )
    hist = common_stocks(history).select("permno", "secinfostartdt", "secinfoenddt", "siccd", "primaryexch")
    matched = interval_join(stocks, hist, "permno", "mthcaldt", "secinfostartdt", "secinfoenddt")
    matched = matched.withColumn("date", month_start("mthcaldt"))
    # One row per security-month: the latest trading date, then the latest interval.
    pick = Window.partitionBy("permno", "date").orderBy(
        F.col("mthcaldt").desc(), F.col("secinfostartdt").desc(), F.col("secinfoenddt").desc()
    )
    panel = matched.withColumn("__rn", F.row_number().over(pick)).where("__rn = 1")
    panel = panel.select(
        "permno", "date", "siccd", "primaryexch",
        F.col("mthret").alias("ret"),
        (F.col("shrout") * F.lit(1000.0)).alias("shrout"),
        F.col("mthprc").alias("altprc"),
        market_cap_millions("shrout", "mthprc").alias("mktcap"),
    )
    panel = monthly_lag(panel, "permno", "date", "mktcap", 1, "mktcap_lag")
    panel = panel.join(F.broadcast(rf.select("date", "rf")), "date", "left")
    panel = panel.withColumn("ret_excess", excess_return("ret", "rf")).drop("rf")
    panel = panel.dropna(subset=["ret_excess", "mktcap", "mktcap_lag"])
    panel = attach_firm_id(panel, links)
    return panel.select(
        "permno", "date", "gvkey", "siccd", "primaryexch",
        exchange_name("primaryexch").alias("exchange"),
        industry_name("siccd").alias("industry"),
        "ret", "shrout", "altprc", "mktcap", "mktcap_lag", "ret_excess",
    )


def attach_firm_id(panel: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``gvkey`` from the link valid on each month start; unlinked months keep NULL.

    Several valid links: the latest ``linkdt``, then the smallest ``gvkey``.
    """
    lk = links.where(F.col("gvkey").isNotNull()).select(
        F.col("permno").alias("__lpermno"), F.col("gvkey"), F.col("linkdt"), F.col("linkenddt")
    )
    joined = interval_join(panel, lk, [("permno", "__lpermno")], "date", "linkdt", "linkenddt", how="left")
    pick = Window.partitionBy("permno", "date").orderBy(F.col("linkdt").desc_nulls_last(), F.col("gvkey").asc_nulls_last())
    return (
        joined.withColumn("__rn", F.row_number().over(pick))
        .where("__rn = 1")
        .drop("__rn", "__lpermno", "linkdt", "linkenddt")
    )


def daily_panel(dsf: DataFrame, history: DataFrame, rf: DataFrame, start=PANEL_START, end=PANEL_END, repeats: bool = False) -> DataFrame:
    """Daily excess returns of screened common stocks: (permno, date, ret_excess).

    NULL returns drop before the risk-free join; a day without a published
    rate keeps its row with a NULL excess return. With ``repeats``, rows that come several
    times are left to the caller's own aggregate, which saves a shuffle.
    """
    days = date_range(dsf, "dlycaldt", start, end).where(F.col("dlyret").isNotNull()).select("permno", "dlycaldt", "dlyret")
    # One shuffle of the daily file, on the (permno, date) key: the scan
    # tasks collapse repeated rows in a partial aggregate before the shuffle,
    # so however many copies one security-day has, one row per task crosses
    # the network, and every output task owns a disjoint slice of the keys.
    if not repeats:
        days = days.dropDuplicates(["permno", "dlycaldt"])
    hist = common_stocks(history).select("permno", "secinfostartdt", "secinfoenddt")
    days = interval_semi_join(days, hist, "permno", "dlycaldt", "secinfostartdt", "secinfoenddt")
    days = days.join(F.broadcast(rf.select(F.col("date").alias("dlycaldt"), "rf")), "dlycaldt", "left")
    return days.select("permno", F.col("dlycaldt").alias("date"), excess_return("dlyret", "rf").alias("ret_excess"))


def universe_months(stocks: DataFrame, history: DataFrame, date: str, start=UNIVERSE_START, end=UNIVERSE_END) -> DataFrame:
    """Distinct (permno, month end) pairs of stock rows inside a screened history interval."""
    rows = date_range(stocks, date, start, end).select("permno", date)
    hist = common_stocks(history).select("permno", "secinfostartdt", "secinfoenddt")
    rows = interval_semi_join(rows, hist, "permno", date, "secinfostartdt", "secinfoenddt")
    return rows.select("permno", month_end(date).alias("date")).distinct()


# -- jobs over a data folder ---------------------------------------------
def crsp_monthly_panel(spark: SparkSession, root: str, start=PANEL_START, end=PANEL_END) -> DataFrame:
    raw = RawTables(spark, root)
    rf = monthly_factors(raw.ff_monthly_raw, start=None, end=None)
    links = primary_links(raw.ccmxpf_linktable, method="A")
    return monthly_panel(raw.msf_v2, raw.stksecurityinfohist, rf, links, start, end)


def prepared_panel(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The monthly panel as ``store`` holds it; without a store, computed from the raw tables."""
    return store.read("crsp_monthly") if store else crsp_monthly_panel(spark, root)


def crsp_daily_panel(spark: SparkSession, root: str, start=PANEL_START, end=PANEL_END, repeats: bool = False) -> DataFrame:
    raw = RawTables(spark, root)
    rf = daily_factors(raw.ff_daily_raw, start=None, end=None)
    return daily_panel(raw.dsf_v2, raw.stksecurityinfohist, rf, start, end, repeats)


def prepared_days(spark: SparkSession, root: str, store: TableStore | None = None, repeats: bool = False) -> DataFrame:
    """The daily panel as ``store`` holds it; without a store, computed from the raw tables."""
    return store.read("crsp_daily") if store else crsp_daily_panel(spark, root, repeats=repeats)


def security_days(spark: SparkSession, root: str, store: TableStore | None = None, repeats: bool = False) -> DataFrame:
    """The daily panel with each security's days in one partition: groups of them need no further shuffle.

    A stored panel lies so already. Three columns cross the network here, many fewer than an
    aggregate over a security's month or year would send for each day. With ``repeats`` the days stay
    where they were read, for one aggregate that gathers them and drops repeated rows in the same shuffle.
    """
    days = prepared_days(spark, root, store, repeats)
    return days if store or repeats else days.repartition("permno")


def common_stock_history(spark: SparkSession, root: str) -> DataFrame:
    return common_stock_intervals(RawTables(spark, root).stksecurityinfohist)


def security_months(spark: SparkSession, root: str, start=UNIVERSE_START, end=UNIVERSE_END) -> DataFrame:
    raw = RawTables(spark, root)
    return universe_months(raw.dsf_v2, raw.stksecurityinfohist, "dlycaldt", start, end)


def sample_universe_monthly(
    spark: SparkSession, root: str, start=UNIVERSE_START, end=UNIVERSE_END, export_to: str | None = None
) -> DataFrame:
    """Eligible (permno, month end) pairs of the monthly file, exported as headed CSV.

    Two exports are written under ``export_to`` (by default a folder of the
    shared work folder): ``permnos`` with the distinct securities and
    ``security_months`` with the pairs.  A rerun replaces both.  The pairs are returned.
    """
    raw = RawTables(spark, root)
    pairs = materialize(universe_months(raw.msf_v2, raw.stksecurityinfohist, "mthcaldt", start, end))
    target = export_to or f"{shared_root(spark)}/factorlake/exports/monthly-universe"
    export_csv(pairs.select("permno").distinct(), f"{target}/permnos")
    export_csv(pairs, f"{target}/security_months")
    return pairs


# -- reference SQL (DuckDB) ------------------------------------------------
# Independent statements of the panels over the raw tables registered as
# views under their own names; the tests compare the Spark plans with them.

SCREENED_HISTORY_SQL = """
screened AS (
  SELECT * FROM stksecurityinfohist
  WHERE sharetype = 'NS' AND securitytype = 'EQTY' AND securitysubtype = 'COM' AND usincflg = 'Y'
    AND issuertype IN ('ACOR', 'CORP') AND primaryexch IN ('N', 'A', 'Q')
    AND conditionaltype IN ('RW', 'NW') AND tradingstatusflg = 'A'
)"""

EXCHANGE_SQL = "CASE primaryexch WHEN 'N' THEN 'NYSE' WHEN 'A' THEN 'AMEX' WHEN 'Q' THEN 'NASDAQ' ELSE 'Other' END"

INDUSTRY_SQL = """CASE
  WHEN siccd BETWEEN 1 AND 999 THEN 'Agriculture' WHEN siccd BETWEEN 1000 AND 1499 THEN 'Mining'
  WHEN siccd BETWEEN 1500 AND 1799 THEN 'Construction' WHEN siccd BETWEEN 2000 AND 3999 THEN 'Manufacturing'
  WHEN siccd BETWEEN 4000 AND 4899 THEN 'Transportation' WHEN siccd BETWEEN 4900 AND 4999 THEN 'Utilities'
  WHEN siccd BETWEEN 5000 AND 5199 THEN 'Wholesale' WHEN siccd BETWEEN 5200 AND 5999 THEN 'Retail'
  WHEN siccd BETWEEN 6000 AND 6799 THEN 'Finance' WHEN siccd BETWEEN 7000 AND 8999 THEN 'Services'
  WHEN siccd BETWEEN 9000 AND 9999 THEN 'Public' ELSE 'Missing' END"""

# The monthly panel as CTEs; the last one, ``panel``, is the result.
MONTHLY_PANEL_CTES = SCREENED_HISTORY_SQL + """,
stocks AS (
  SELECT DISTINCT permno, mthcaldt, mthret, mthprc, shrout FROM msf_v2
  WHERE mthcaldt BETWEEN DATE '1960-01-01' AND DATE '2024-06-30'
),
matched AS (
  SELECT s.*, h.siccd, h.primaryexch,
         row_number() OVER (PARTITION BY s.permno, s.mthcaldt ORDER BY h.secinfostartdt DESC, h.secinfoenddt DESC) AS rn
  FROM stocks s JOIN screened h ON s.permno = h.permno AND s.mthcaldt BETWEEN h.secinfostartdt AND h.secinfoenddt
),
base AS (
  SELECT permno, CAST(date_trunc('month', mthcaldt) AS DATE) AS date, siccd, primaryexch, mthret AS ret,
         shrout * 1000.0 AS shrout, mthprc AS altprc,
         CASE WHEN shrout * 1000.0 * mthprc / 1e6 <> 0 THEN shrout * 1000.0 * mthprc / 1e6 END AS mktcap
  FROM matched WHERE rn = 1
),
rf_monthly AS (
  SELECT CAST(strptime(period, '%Y-%m') AS DATE) AS date, rf / 100.0 AS rf FROM ff_monthly_raw
),
cleaned AS (
  SELECT b.*, l.mktcap AS mktcap_lag,
         CASE WHEN b.ret - r.rf < -1 THEN -1.0 ELSE b.ret - r.rf END AS ret_excess
  FROM base b
  LEFT JOIN base l ON l.permno = b.permno AND l.date = CAST(b.date - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN rf_monthly r ON r.date = b.date
),
links_a AS (
  SELECT gvkey, lpermno AS permno, linkdt, linkenddt FROM ccmxpf_linktable
  WHERE linktype IN ('LU', 'LC') AND linkprim IN ('P', 'C') AND lpermno IS NOT NULL AND gvkey IS NOT NULL
),
linked AS (
  SELECT c.*, k.gvkey,
         row_number() OVER (PARTITION BY c.permno, c.date ORDER BY k.linkdt DESC NULLS LAST, k.gvkey ASC NULLS LAST) AS rn
  FROM cleaned c
  LEFT JOIN links_a k ON k.permno = c.permno AND c.date >= k.linkdt AND (k.linkenddt IS NULL OR c.date <= k.linkenddt)
  WHERE c.ret_excess IS NOT NULL AND c.mktcap IS NOT NULL AND c.mktcap_lag IS NOT NULL
),
panel AS (
  SELECT permno, date, gvkey, siccd, primaryexch, """ + EXCHANGE_SQL + """ AS exchange,
         """ + INDUSTRY_SQL + """ AS industry,
         ret, shrout, altprc, mktcap, mktcap_lag, ret_excess
  FROM linked WHERE rn = 1
)"""

CRSP_MONTHLY_PANEL_SQL = "WITH " + MONTHLY_PANEL_CTES + "\nSELECT * FROM panel"

# The daily panel over an already defined ``screened`` CTE; ``daily`` is the result.
DAILY_ROWS_CTES = """
days AS (
  SELECT DISTINCT d.permno, d.dlycaldt, d.dlyret FROM dsf_v2 d
  WHERE d.dlyret IS NOT NULL AND d.dlycaldt BETWEEN DATE '1960-01-01' AND DATE '2024-06-30'
    AND EXISTS (SELECT 1 FROM screened h WHERE h.permno = d.permno AND d.dlycaldt BETWEEN h.secinfostartdt AND h.secinfoenddt)
),
daily AS (
  SELECT d.permno, d.dlycaldt AS date,
         CASE WHEN d.dlyret - f.rf / 100.0 < -1 THEN -1.0 ELSE d.dlyret - f.rf / 100.0 END AS ret_excess
  FROM days d LEFT JOIN ff_daily_raw f ON f.date = d.dlycaldt
)"""

DAILY_PANEL_CTES = SCREENED_HISTORY_SQL + ",\n" + DAILY_ROWS_CTES

CRSP_DAILY_PANEL_SQL = "WITH " + DAILY_PANEL_CTES + "\nSELECT * FROM daily"

COMMON_STOCK_HISTORY_SQL = "WITH " + SCREENED_HISTORY_SQL + """
SELECT permno, secinfostartdt, secinfoenddt, siccd, primaryexch, """ + EXCHANGE_SQL + """ AS exchange,
       """ + INDUSTRY_SQL + """ AS industry
FROM screened"""


def _universe_sql(table: str, date: str) -> str:
    return "WITH " + SCREENED_HISTORY_SQL + f"""
SELECT DISTINCT s.permno, last_day(s.{date}) AS date FROM {table} s
WHERE s.{date} BETWEEN DATE '2014-01-01' AND DATE '2024-06-30'
  AND EXISTS (SELECT 1 FROM screened h WHERE h.permno = s.permno AND s.{date} BETWEEN h.secinfostartdt AND h.secinfoenddt)"""


SECURITY_MONTHS_SQL = _universe_sql("dsf_v2", "dlycaldt")
SAMPLE_UNIVERSE_MONTHLY_SQL = _universe_sql("msf_v2", "mthcaldt")
