"""Published factor, q-factor, macro-predictor, industry and price-index series.

Each normaliser turns a landed raw series into decimal returns keyed by a
date.  Series have one row per period, so they are tiny next to the panels
and are broadcast wherever they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.functions.dates import date_range, make_month, period_start
from factorlake.functions.measures import percent_to_decimal, safe_log
from factorlake.operators.sets import stack
from factorlake.operators.windows import rebase_to_latest
from factorlake.sources.csv import parse_number, read_typed_csv
from factorlake.sources.raw import RawTables
from factorlake.sources.schemas import SCHEMAS
from factorlake.sources.store import TableStore

SERIES_START = "1960-01-01"
SERIES_END = "2023-12-31"


def monthly_factors(raw: DataFrame, five: bool = False, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Monthly Fama-French factors in decimals keyed by month start.

    ``raw`` has ``period`` (yyyy-MM) and percent columns mkt_rf, smb, hml,
    rmw, cma, rf.  The three-factor table omits rmw and cma.
    """
    names = ["mkt_rf", "smb", "hml"] + (["rmw", "cma"] if five else []) + ["rf"]
    df = raw.select(period_start("period").alias("date"), *names)
    df = percent_to_decimal(df, names).withColumnRenamed("mkt_rf", "mkt_excess")
    return date_range(df, "date", start, end)


def daily_factors(raw: DataFrame, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Daily three-factor series in decimals keyed by trading date."""
    names = ["mkt_rf", "smb", "hml", "rf"]
    df = percent_to_decimal(raw.select("date", *names), names).withColumnRenamed("mkt_rf", "mkt_excess")
    return date_range(df, "date", start, end)


def q_factors(raw: DataFrame, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """q-factors in decimals: each of me, ia, roe, eg scaled from its own source column."""
    df = raw.select(
        make_month("year", "month").alias("date"),
        F.col("month"),
        *[(F.col(f"R_{n.upper()}") / F.lit(100.0)).alias(n) for n in ("me", "ia", "roe", "eg")],
    )
    return date_range(df, "date", start, end)


MACRO_COLUMNS = ["dp", "dy", "ep", "de", "svar", "bm", "ntis", "tbl", "lty", "ltr", "tms", "dfy", "infl"]


def macro_predictors(raw: DataFrame, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """The thirteen monthly equity-premium predictors.

    The previous index level (for ``dy``) is taken over the whole input in
    month order before the date filter, and rows with any missing predictor
    are dropped last.  The series is a single monthly sequence, so its lag
    window is the one place where an unpartitioned window is acceptable: it
    holds one row per month.
    """
    index = parse_number(F.col("index_level"))
    df = raw.select("yyyymm", index.alias("index_level"), "d12", "e12", "bm", "tbl", "aaa", "baa", "lty", "ntis", "infl", "ltr", "svar")
    prev_index = F.lag("index_level").over(Window.orderBy("yyyymm"))
    df = df.select(
        period_start(F.col("yyyymm").cast("string"), "yyyyMM").alias("date"),
        (safe_log("d12") - safe_log("index_level")).alias("dp"),
        (safe_log("d12") - safe_log(prev_index)).alias("dy"),
        (safe_log("e12") - safe_log("index_level")).alias("ep"),
        (safe_log("d12") - safe_log("e12")).alias("de"),
        "svar", "bm", "ntis", "tbl", "lty", "ltr",
        (F.col("lty") - F.col("tbl")).alias("tms"),
        (F.col("baa") - F.col("aaa")).alias("dfy"),
        "infl",
    )
    return date_range(df, "date", start, end).dropna(subset=MACRO_COLUMNS)


def industry_returns(raw: DataFrame, period: str = "period", fmt: str = "yyyyMM", start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Published industry portfolio returns: lower-case names, decimals, month-start ``date``."""
    values = [c for c in raw.columns if c != period]
    df = raw.select(period_start(F.col(period).cast("string"), fmt).alias("date"), *[F.col(c).alias(c.lower()) for c in values])
    df = percent_to_decimal(df, [c.lower() for c in values])
    return date_range(df, "date", start, end)


def cpi_rebased(raw: DataFrame, date: str = "date", value: str = "cpi", start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Monthly price index divided by its last value in the range (that value becomes 1)."""
    df = date_range(raw.select(F.col(date).cast("date").alias("date"), F.col(value).cast("double").alias("cpi")), "date", start, end)
    return rebase_to_latest(df, "date", "cpi")


def import_published_series(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Load the published monthly series from headed CSV files, store their tables and list all values.

    ``folder`` holds ``<raw table>.csv`` for the factor, q-factor, macro,
    industry and price-index series, with columns in any order.  Each series
    is normalised, replaces its prepared table, and is returned in long form:
    source, series (its column), date, value.
    """
    def landed(name: str) -> DataFrame:
        return read_typed_csv(spark, f"{folder}/{name}.csv", SCHEMAS[name])

    industries = spark.read.option("header", True).csv(f"{folder}/industries_raw.csv")
    industries = industries.select("period", *[F.col(c).try_cast("double").alias(c) for c in industries.columns if c != "period"])
    prices = read_typed_csv(spark, f"{folder}/cpi_raw.csv", StructType().add("date", "date").add("cpi", "double"))
    tables = {
        "ff5": ("factors_ff5_monthly", monthly_factors(landed("ff_monthly_raw"), five=True)),
        "q": ("factors_q_monthly", q_factors(landed("q_factors_raw"))),
        "macro": ("macro_predictors", macro_predictors(landed("macro_raw"))),
        "industries": ("industries_ff_monthly", industry_returns(industries, fmt="yyyy-MM")),
        "cpi": ("cpi_monthly", cpi_rebased(prices)),
    }
    parts = []
    for source, (name, df) in tables.items():
        stored = store.write(name, df)
        values = [c for c in stored.columns if c not in ("date", "month")]
        parts.append(stored.unpivot("date", values, "series", "value").select(F.lit(source).alias("source"), "series", "date", "value"))
    return stack(*parts)


# -- jobs over a data folder ---------------------------------------------
def factors_ff3_monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly_factors(RawTables(spark, root).ff_monthly_raw, five=False)


def factors_ff5_monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly_factors(RawTables(spark, root).ff_monthly_raw, five=True)


def factors_ff3_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_factors(RawTables(spark, root).ff_daily_raw)


def factors_q_monthly(spark: SparkSession, root: str) -> DataFrame:
    return q_factors(RawTables(spark, root).q_factors_raw)


def macro_predictors_job(spark: SparkSession, root: str) -> DataFrame:
    return macro_predictors(RawTables(spark, root).macro_raw)


def cpi_monthly(spark: SparkSession, root: str, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Published price index keyed by month start, rebased so its last value in [start, end] is 1."""
    return cpi_rebased(spark.read.parquet(f"{root}/cpi_raw.parquet"), start=start, end=end)


def industries_ff_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Published returns of every industry portfolio in the file, as decimals keyed by month start."""
    return industry_returns(spark.read.parquet(f"{root}/industries_raw.parquet"), fmt="yyyy-MM")


# -- reference SQL (DuckDB) ------------------------------------------------
# Independent statements of the normalised series over the raw tables,
# registered as views under their own names; the tests compare with them.

FF_MONTHLY_DATE_SQL = "CAST(strptime(period, '%Y-%m') AS DATE)"

FACTORS_FF3_MONTHLY_SQL = f"""
SELECT {FF_MONTHLY_DATE_SQL} AS date, mkt_rf / 100.0 AS mkt_excess, smb / 100.0 AS smb, hml / 100.0 AS hml,
       rf / 100.0 AS rf
FROM ff_monthly_raw WHERE {FF_MONTHLY_DATE_SQL} BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'"""

FACTORS_FF5_MONTHLY_SQL = f"""
SELECT {FF_MONTHLY_DATE_SQL} AS date, mkt_rf / 100.0 AS mkt_excess, smb / 100.0 AS smb, hml / 100.0 AS hml,
       rmw / 100.0 AS rmw, cma / 100.0 AS cma, rf / 100.0 AS rf
FROM ff_monthly_raw WHERE {FF_MONTHLY_DATE_SQL} BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'"""

FACTORS_FF3_DAILY_SQL = """
SELECT date, mkt_rf / 100.0 AS mkt_excess, smb / 100.0 AS smb, hml / 100.0 AS hml, rf / 100.0 AS rf
FROM ff_daily_raw WHERE date BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'"""

FACTORS_Q_MONTHLY_SQL = """
SELECT make_date(year, month, 1) AS date, CAST(month AS INTEGER) AS month,
       R_ME / 100.0 AS me, R_IA / 100.0 AS ia, R_ROE / 100.0 AS roe, R_EG / 100.0 AS eg
FROM q_factors_raw WHERE make_date(year, month, 1) BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'"""

MACRO_PREDICTORS_SQL = """
WITH parsed AS (
  SELECT yyyymm, TRY_CAST(replace(trim(index_level), ',', '') AS DOUBLE) AS idx,
         d12, e12, bm, tbl, aaa, baa, lty, ntis, infl, ltr, svar
  FROM macro_raw
),
lagged AS (SELECT *, lag(idx) OVER (ORDER BY yyyymm) AS prev_idx FROM parsed),
logs AS (
  SELECT *,
         CASE WHEN d12 > 0 THEN ln(d12) END AS ld, CASE WHEN e12 > 0 THEN ln(e12) END AS le,
         CASE WHEN idx > 0 THEN ln(idx) END AS li, CASE WHEN prev_idx > 0 THEN ln(prev_idx) END AS lp
  FROM lagged
),
pred AS (
  SELECT CAST(strptime(CAST(yyyymm AS VARCHAR), '%Y%m') AS DATE) AS date,
         ld - li AS dp, ld - lp AS dy, le - li AS ep, ld - le AS de, svar, bm, ntis, tbl, lty, ltr,
         lty - tbl AS tms, baa - aaa AS dfy, infl
  FROM logs
)
SELECT * FROM pred
WHERE date BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'
  AND dp IS NOT NULL AND dy IS NOT NULL AND ep IS NOT NULL AND de IS NOT NULL AND svar IS NOT NULL
  AND bm IS NOT NULL AND ntis IS NOT NULL AND tbl IS NOT NULL AND lty IS NOT NULL AND ltr IS NOT NULL
  AND tms IS NOT NULL AND dfy IS NOT NULL AND infl IS NOT NULL"""
