"""Samples of securities: the factor sample with all its filters, and the daily universe as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_range, formation_year, month_end, month_start
from factorlake.plans.fundamentals import ANNUAL_ACCOUNTS_CTES, prepared_accounts
from factorlake.plans.panels import (
    MONTHLY_PANEL_CTES,
    PANEL_END,
    PANEL_START,
    SECURITY_MONTHS_SQL,
    prepared_panel,
    security_months,
)
from factorlake.sources.raw import RawTables
from factorlake.sources.store import TableStore, export_csv, shared_root


def company_of_month(msf: DataFrame, start=PANEL_START, end=PANEL_END) -> DataFrame:
    """The company (permco) of each security-month, from its latest stock row; copies collapse map-side."""
    rows = date_range(msf, "mthcaldt", start, end)
    return rows.groupBy("permno", month_start("mthcaldt").alias("date")).agg(F.max_by("permco", "mthcaldt").alias("permco"))


def seasoned_firm_years(accounts: DataFrame) -> DataFrame:
    """(gvkey, year) of reports with book equity that follow a report of any earlier year."""
    earliest = F.min("year").over(Window.partitionBy("gvkey"))
    return accounts.withColumn("earliest", earliest).where("be IS NOT NULL AND earliest < year").select("gvkey", "year")


def factor_sample(panel: DataFrame, companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Security-months that pass every filter of the factor sample, with their company's total cap ``me``.

    The panel already holds common stocks of the three exchanges.  Per company
    and month only the largest share class stays (equal largest ones all do);
    it then needs a seasoned report of the year before the latest 1 July.  A
    largest class that fails this is not replaced by a smaller one.
    """
    company_month = Window.partitionBy("permco", "date")
    rows = panel.select("permno", "date", "gvkey", "mktcap").join(companies, ["permno", "date"])
    rows = rows.withColumns({"me": F.sum("mktcap").over(company_month), "largest": F.max("mktcap").over(company_month)})
    rows = rows.where(F.col("mktcap") == F.col("largest")).withColumn("year", formation_year("date") - 1)
    rows = rows.join(seasoned_firm_years(accounts), ["gvkey", "year"], "left_semi")
    return rows.select("permno", month_end("date").alias("date"), "permco", "gvkey", "me")


# -- jobs over a data folder ---------------------------------------------
def factor_sample_universe(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    companies = company_of_month(RawTables(spark, root).msf_v2)
    return factor_sample(prepared_panel(spark, root, store), companies, prepared_accounts(spark, root, store))


def sample_universe_daily(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    """Export the daily file's universe as headed CSV and count the exported months per security.

    ``export_to`` (by default a folder of the shared work folder) gets the exports
    ``permnos`` and ``security_months``.  A rerun replaces both.
    """
    target = export_to or f"{shared_root(spark)}/factorlake/exports/daily-universe"
    pairs = security_months(spark, root).select("permno", F.date_format("date", "yyyy-MM-dd").alias("date"))
    exported = export_csv(pairs, f"{target}/security_months")
    months = spark.read.schema("permno long, date string").option("header", True).csv(exported)
    exported = export_csv(months.select("permno").distinct(), f"{target}/permnos")
    permnos = spark.read.schema("permno long").option("header", True).csv(exported)
    return permnos.join(months.groupBy("permno").agg(F.count(F.lit(1)).alias("n_months")), "permno")


# -- reference SQL (DuckDB) ------------------------------------------------
FACTOR_SAMPLE_UNIVERSE_SQL = "WITH " + MONTHLY_PANEL_CTES + ",\n" + ANNUAL_ACCOUNTS_CTES + """,
companies AS (
  SELECT permno, date_trunc('month', mthcaldt) AS month, arg_max(permco, mthcaldt) AS permco FROM msf_v2 GROUP BY ALL
),
owned AS (SELECT p.*, c.permco FROM panel p JOIN companies c ON c.permno = p.permno AND c.month = p.date),
caps AS (SELECT permco, date, sum(mktcap) AS me, max(mktcap) AS largest FROM owned GROUP BY permco, date)
SELECT o.permno, last_day(o.date) AS date, o.permco, o.gvkey, c.me
FROM owned o JOIN caps c ON c.permco = o.permco AND c.date = o.date AND c.largest = o.mktcap
WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.gvkey = o.gvkey AND a.be IS NOT NULL
              AND a.year = year(o.date - INTERVAL 6 MONTH) - 1
              AND EXISTS (SELECT 1 FROM accounts b WHERE b.gvkey = a.gvkey AND b.year < a.year))"""

SAMPLE_UNIVERSE_DAILY_SQL = f"SELECT permno, count(*) AS n_months FROM ({SECURITY_MONTHS_SQL}) GROUP BY permno"
