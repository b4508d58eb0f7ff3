"""Annual company accounts: book equity, profitability, asset growth, legacy reports.

The annual file is small next to the stock files (one row per firm-year and
presentation).  Both windows here are partitioned by ``gvkey``; the plan
repartitions by ``gvkey`` once so the pick-latest window and the year lag
share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_range, report_available
from factorlake.functions.measures import book_equity, book_equity_legacy, operating_profitability
from factorlake.operators.windows import calendar_lag, latest_per_group, observation_number
from factorlake.plans.links import primary_links
from factorlake.sources.raw import RawTables
from factorlake.sources.schemas import FUNDA_MEASURES
from factorlake.sources.store import TableStore

ANNUAL_START = "1960-01-01"
ANNUAL_END = "2024-06-30"
LEGACY_START = "1959-01-01"


def standard_reports(funda: DataFrame, method: str = "A") -> DataFrame:
    """Industrial, standard-format, consolidated reports; USD (A) or domestic population (B)."""
    cond = (F.col("indfmt") == "INDL") & (F.col("datafmt") == "STD") & (F.col("consol") == "C")
    if method == "A":
        cond = cond & (F.col("curcd") == "USD")
    elif method == "B":
        cond = cond & (F.col("popsrc") == "D")
    else:
        raise ValueError(f"unknown report method {method!r}")
    return funda.where(cond)


def _distinct_reports(funda: DataFrame, start, end) -> DataFrame:
    cols = ["gvkey", "datadate", "popsrc", *FUNDA_MEASURES]
    reports = date_range(standard_reports(funda, "A"), "datadate", start, end).select(*cols)
    # Rows equal on the report key are copies; they collapse before the shuffle, however many a firm has.
    return reports.dropDuplicates(["gvkey", "datadate", "popsrc"])


def book_equity_reports(funda: DataFrame, start=None, end=None) -> DataFrame:
    """One row per (gvkey, datadate): ``be`` by the three-level fallback; ties take popsrc ascending."""
    reports = _distinct_reports(funda, start, end)
    reports = latest_per_group(reports, ["gvkey", "datadate"], [F.col("popsrc").asc_nulls_last()])
    return reports.select("gvkey", "datadate", book_equity().alias("be"))


def annual_accounts(funda: DataFrame, start=ANNUAL_START, end=ANNUAL_END) -> DataFrame:
    """One report per (gvkey, calendar year) with be, op, at_lag and inv.

    The latest ``datadate`` of the year wins even when its values are NULL;
    remaining ties take ``popsrc`` ascending.  ``at_lag`` is total assets of
    the kept report of the previous calendar year; ``inv`` = at/at_lag - 1,
    NULL unless at_lag > 0.
    """
    reports = _distinct_reports(funda, start, end).withColumn("year", F.year("datadate").cast("int"))
    reports = latest_per_group(reports, ["gvkey", "year"], [F.col("datadate").desc(), F.col("popsrc").asc_nulls_last()])
    reports = reports.withColumn("be", book_equity())
    reports = reports.withColumn("op", operating_profitability())
    reports = calendar_lag(reports, "gvkey", F.col("year"), "at", 1, "at_lag")
    reports = reports.withColumn("inv", F.when(F.col("at_lag") > 0, F.try_divide(F.col("at"), F.col("at_lag")) - 1))
    return reports.select("gvkey", "datadate", "year", *FUNDA_MEASURES, "be", "op", "at_lag", "inv")


def asset_growth_table(accounts: DataFrame) -> DataFrame:
    return accounts.select("gvkey", "year", "at", "at_lag", "inv")


def legacy_accounts(funda: DataFrame, start=LEGACY_START) -> DataFrame:
    """Every standard domestic report with legacy book equity and a seasoning count.

    ``count`` is the zero-based position of the report in its firm's history;
    two reports in one calendar year are both kept.
    """
    cols = ["gvkey", "datadate", *FUNDA_MEASURES]
    reports = date_range(standard_reports(funda, "B"), "datadate", start, None).select(*cols)
    reports = reports.dropDuplicates(["gvkey", "datadate"])
    reports = reports.select(
        "gvkey", "datadate", F.year("datadate").cast("int").alias("year"), book_equity_legacy().alias("be")
    )
    return observation_number(reports, "gvkey", "datadate", "count")


def latest_report_year(funda: DataFrame) -> int:
    return funda.agg(F.max(F.year("datadate"))).first()[0] or 0


def link_legacy_reports(reports: DataFrame, links: DataFrame, latest_year: int) -> DataFrame:
    """Each report mapped to every security linked on 30 June after its fiscal year.

    Reports without a valid link drop; two links give two rows.  A link is
    expanded to the Junes it covers, up to the one after ``latest_year`` (the latest
    report's), so the join's key is a company in one year and never its whole history.
    """
    reps = reports.withColumn("jdate", report_available("datadate", "june_end"))
    first = F.year("linkdt")
    last = F.least(F.year("linkenddt"), F.lit(latest_year)) + 1  # an open end counts as none
    covered = links.where(first <= last).select("gvkey", "permno", "linkdt", "linkenddt", F.explode(F.sequence(first, last)).alias("year"))
    covered = covered.withColumn("jdate", F.make_date("year", F.lit(6), F.lit(30)))
    covered = covered.where((F.col("jdate") >= F.col("linkdt")) & (F.col("linkenddt").isNull() | (F.col("jdate") <= F.col("linkenddt"))))
    joined = reps.join(covered.select("gvkey", "jdate", "permno"), ["gvkey", "jdate"])
    return joined.select("gvkey", "permno", "datadate", "jdate", "be", "count")


# -- jobs over a data folder ---------------------------------------------
def compustat_annual(spark: SparkSession, root: str, start=ANNUAL_START, end=ANNUAL_END) -> DataFrame:
    return annual_accounts(RawTables(spark, root).funda, start, end)


def prepared_accounts(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The annual accounts as ``store`` holds them; without a store, computed from the raw reports."""
    return store.read("compustat") if store else compustat_annual(spark, root)


def book_equity_job(spark: SparkSession, root: str) -> DataFrame:
    return book_equity_reports(RawTables(spark, root).funda)


def asset_growth(spark: SparkSession, root: str) -> DataFrame:
    return asset_growth_table(annual_accounts(RawTables(spark, root).funda))


def compustat_annual_legacy(spark: SparkSession, root: str, start=LEGACY_START) -> DataFrame:
    return legacy_accounts(RawTables(spark, root).funda, start)


def linked_reports_legacy(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return link_legacy_reports(legacy_accounts(raw.funda), primary_links(raw.ccmxpf_linktable, "B"), latest_report_year(raw.funda))


# -- reference SQL (DuckDB) ------------------------------------------------
# ``at`` is quoted: it is a keyword in DuckDB.

BOOK_EQUITY_SQL_EXPR = """CASE WHEN coalesce(seq, ceq + pstk, "at" - lt) + coalesce(txditc, txdb + itcb, 0)
  - coalesce(pstkrv, pstkl, pstk, 0) > 0 THEN coalesce(seq, ceq + pstk, "at" - lt) + coalesce(txditc, txdb + itcb, 0)
  - coalesce(pstkrv, pstkl, pstk, 0) END"""

STANDARD_REPORTS_CTE = """
reports AS (
  SELECT DISTINCT gvkey, datadate, popsrc, seq, ceq, "at", lt, txditc, txdb, itcb, pstkrv, pstkl, pstk,
         capx, oancf, sale, cogs, xint, xsga
  FROM funda
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND consol = 'C' AND curcd = 'USD'
)"""

ANNUAL_ACCOUNTS_CTES = STANDARD_REPORTS_CTE + """,
kept AS (
  SELECT *, CAST(year(datadate) AS INTEGER) AS year,
         row_number() OVER (PARTITION BY gvkey, year(datadate) ORDER BY datadate DESC, popsrc ASC NULLS LAST) AS rn
  FROM reports WHERE datadate BETWEEN DATE '1960-01-01' AND DATE '2024-06-30'
),
with_be AS (
  SELECT *, """ + BOOK_EQUITY_SQL_EXPR + """ AS be FROM kept WHERE rn = 1
),
accounts AS (
  SELECT a.gvkey, a.datadate, a.year, a.seq, a.ceq, a."at", a.lt, a.txditc, a.txdb, a.itcb, a.pstkrv, a.pstkl,
         a.pstk, a.capx, a.oancf, a.sale, a.cogs, a.xint, a.xsga, a.be,
         CASE WHEN a.sale IS NOT NULL AND a.be IS NOT NULL
              THEN (a.sale - coalesce(a.cogs, 0) - coalesce(a.xsga, 0) - coalesce(a.xint, 0)) / a.be END AS op,
         p."at" AS at_lag,
         CASE WHEN p."at" > 0 THEN a."at" / p."at" - 1 END AS inv
  FROM with_be a LEFT JOIN with_be p ON p.gvkey = a.gvkey AND p.year = a.year - 1
)"""

COMPUSTAT_ANNUAL_SQL = "WITH " + ANNUAL_ACCOUNTS_CTES + "\nSELECT * FROM accounts"

ASSET_GROWTH_SQL = "WITH " + ANNUAL_ACCOUNTS_CTES + '\nSELECT gvkey, year, "at", at_lag, inv FROM accounts'

BOOK_EQUITY_SQL = "WITH " + STANDARD_REPORTS_CTE + """,
one AS (
  SELECT *, row_number() OVER (PARTITION BY gvkey, datadate ORDER BY popsrc ASC NULLS LAST) AS rn FROM reports
)
SELECT gvkey, datadate, """ + BOOK_EQUITY_SQL_EXPR + """ AS be FROM one WHERE rn = 1"""

LEGACY_ACCOUNTS_CTES = """
legacy_reports AS (
  SELECT DISTINCT gvkey, datadate, seq, txditc, pstkrv, pstkl, pstk FROM funda
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND consol = 'C' AND popsrc = 'D' AND datadate >= DATE '1959-01-01'
),
legacy_accounts AS (
  SELECT gvkey, datadate, CAST(year(datadate) AS INTEGER) AS year,
         CASE WHEN seq + coalesce(txditc, 0) - coalesce(pstkrv, pstkl, pstk, 0) > 0
              THEN seq + coalesce(txditc, 0) - coalesce(pstkrv, pstkl, pstk, 0) END AS be,
         CAST(row_number() OVER (PARTITION BY gvkey ORDER BY datadate) - 1 AS INTEGER) AS count
  FROM legacy_reports
),
links_b AS (
  SELECT gvkey, lpermno AS permno, linkdt, linkenddt FROM ccmxpf_linktable
  WHERE linktype LIKE 'L%' AND linkprim IN ('P', 'C') AND lpermno IS NOT NULL
),
linked_reports AS (
  SELECT r.gvkey, k.permno, r.datadate, make_date(year(r.datadate) + 1, 6, 30) AS jdate, r.be, r.count
  FROM legacy_accounts r JOIN links_b k ON k.gvkey = r.gvkey
   AND make_date(year(r.datadate) + 1, 6, 30) >= k.linkdt
   AND (k.linkenddt IS NULL OR make_date(year(r.datadate) + 1, 6, 30) <= k.linkenddt)
)"""

COMPUSTAT_ANNUAL_LEGACY_SQL = "WITH " + LEGACY_ACCOUNTS_CTES + "\nSELECT * FROM legacy_accounts"
LINKED_REPORTS_LEGACY_SQL = "WITH " + LEGACY_ACCOUNTS_CTES + "\nSELECT * FROM linked_reports"
