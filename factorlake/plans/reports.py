"""Sample summaries, coverage, universes and the replication evaluation.

Every summary is a grouped aggregate (partial aggregation before the
shuffle); distinct counts use ``count(DISTINCT)`` or, for very large
inputs, a HyperLogLog++ sketch.  The evaluation pairs replicated and
published factors by date (one row per month on each side) and computes
OLS and Pearson statistics with Spark's ``regr_*`` aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_range, formation_month, formation_year, month_end, month_start, sorting_date
from factorlake.functions.stats import correlation_p_value, ols_statistics, ols_tests, pearson
from factorlake.operators.aggregates import weighted_returns
from factorlake.operators.intervals import interval_join
from factorlake.operators.sets import stack
from factorlake.plans.annual_sorts import (
    FF5_WITH_SQL,
    ff3_assignments,
    ff3_cell_returns,
    ff3_from_cells,
    ff5_assignments,
    ff5_cell_returns,
    ff5_from_cells,
    sort_panel_and_inputs,
)
from factorlake.plans.build import build_table
from factorlake.plans.fundamentals import ANNUAL_ACCOUNTS_CTES, prepared_accounts
from factorlake.plans.legacy import FF3_FACTORS_LEGACY_SQL, LEGACY_PANEL_CTES, ff3_factors_legacy, legacy_common_stocks, legacy_panel
from factorlake.plans.panels import (
    DAILY_ROWS_CTES,
    MONTHLY_PANEL_CTES,
    SCREENED_HISTORY_SQL,
    prepared_days,
    prepared_panel,
    security_months,
    universe_months,
)
from factorlake.plans.series import cpi_monthly, factors_ff3_monthly, factors_ff5_monthly, monthly_factors
from factorlake.sources.raw import RawTables
from factorlake.sources.schemas import SCHEMAS
from factorlake.sources.store import TableStore, default_store


# -- panel summaries -------------------------------------------------------
def counts_by(panel: DataFrame, by: str) -> DataFrame:
    return panel.groupBy("date", by).agg(F.count(F.lit(1)).alias("n"))


def market_cap_by(panel: DataFrame, by: str) -> DataFrame:
    return panel.groupBy("date", by).agg(F.sum("mktcap").alias("mktcap"))


def deflated_market_cap(panel: DataFrame, cpi: DataFrame, by=("exchange", "industry")) -> DataFrame:
    """sum(mktcap) / mean(cpi) per month and group, for each grouping column in ``by``.

    Output (date, dimension, group, mktcap, mktcap_real): ``dimension`` names
    the grouping column and ``group`` its value.  Each panel row is expanded
    to one (dimension, group) pair per grouping column before a single
    aggregate, so the panel is scanned and shuffled once for all groupings.
    ``cpi`` is (date, cpi) keyed by month start; it has one row per month and
    is broadcast.  Months without an index value give NULL real cap.
    """
    by = [by] if isinstance(by, str) else list(by)
    pairs = F.array(*[F.struct(F.lit(b).alias("dimension"), F.col(b).cast("string").alias("group")) for b in by])
    joined = panel.join(F.broadcast(cpi.select("date", "cpi")), "date", "left")
    long = joined.select("date", "mktcap", "cpi", F.inline(pairs))
    return long.groupBy("date", "dimension", "group").agg(
        F.sum("mktcap").alias("mktcap"),
        F.try_divide(F.sum("mktcap"), F.avg("cpi")).alias("mktcap_real"),
    )


def distinct_count(panel: DataFrame, col: str = "permno", date: str = "date", start=None, end=None) -> DataFrame:
    return date_range(panel, date, start, end).agg(F.count_distinct(col).alias("n"))


def yearly_members(panel: DataFrame, col: str = "permno", date: str = "date") -> DataFrame:
    """The distinct whole numbers ``col`` of each year as bitmaps: (year, bucket, members).

    A bucket covers 32,768 numbers in 4 kB. Bitmaps of any years merge with ``bitmap_or_agg``, so
    exact distinct counts of a range of years need these rows only, not the panel.
    """
    rows = panel.where(F.col(date).isNotNull() & F.col(col).isNotNull())
    keys = [F.year(date).alias("year"), F.bitmap_bucket_number(col).alias("bucket")]
    return rows.groupBy(*keys).agg(F.bitmap_construct_agg(F.bitmap_bit_position(col)).alias("members"))


def distinct_in_years(members: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """The number of distinct members of ``yearly_members`` from year ``first`` to ``last``, as one row ``n``."""
    rows = members.where(F.lit(True) if first is None else F.col("year") >= first).where(F.lit(True) if last is None else F.col("year") <= last)
    buckets = rows.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))
    return buckets.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))


def first_listings(members: DataFrame) -> DataFrame:
    """Per year of ``yearly_members``: its distinct members, those never seen before, and all seen so far."""
    so_far = Window.partitionBy("bucket").orderBy("year")
    seen = members.withColumn("seen", F.bitmap_count(F.bitmap_or_agg("members").over(so_far.rowsBetween(Window.unboundedPreceding, 0))))
    new = seen.withColumn("new", F.col("seen") - F.coalesce(F.lag("seen").over(so_far), F.lit(0)))
    years = new.groupBy("year").agg(F.sum(F.bitmap_count("members")).alias("n_listed"), F.sum("new").alias("n_new"))
    # One row per calendar year from here on.
    return years.withColumn("n_ever", F.sum("n_new").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)))


def approx_distinct_per_year(rows: DataFrame, col: str, date: str, rsd: float = 0.01) -> DataFrame:
    return rows.groupBy(F.year(date).cast("int").alias("year")).agg(F.approx_count_distinct(col, rsd).alias("n"))


def coverage(panel: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of securities with book equity per exchange and year (last panel row of each year)."""
    last = Window.partitionBy("permno", F.year("date")).orderBy(F.col("date").desc())
    rows = panel.withColumn("year", F.year("date").cast("int")).withColumn("__rn", F.row_number().over(last)).where("__rn = 1")
    linked = rows.where(F.col("gvkey").isNotNull()).join(accounts.select("gvkey", "year", "be"), ["gvkey", "year"], "left")
    # Securities without a company stay out of the join, where they would share one key.
    unlinked = rows.where(F.col("gvkey").isNull()).withColumn("be", F.lit(None).cast("double"))
    rows = linked.unionByName(unlinked)
    return rows.groupBy("exchange", "year").agg(
        F.try_divide(
            F.count_distinct(F.when(F.col("be").isNotNull(), F.col("permno"))).cast("double"),
            F.count_distinct("permno").cast("double"),
        ).alias("share")
    )


def calendar_of(panel: DataFrame) -> DataFrame:
    dates = panel.select("date").distinct()
    return dates.select(
        "date", sorting_date("date").alias("sorting_date"),
        formation_year("date").cast("int").alias("ffyear"), formation_month("date").cast("int").alias("ffmonth"),
    )


def market_returns(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Daily value-weighted return, weighted by each security's previous month-end cap."""
    caps = monthly.select("permno", F.col("date").alias("__month"), "mktcap_lag")
    rows = daily.where(F.col("ret_excess").isNotNull()).withColumn("__month", month_start("date"))
    rows = rows.join(caps, ["permno", "__month"])
    return weighted_returns(rows, ["date"], "ret_excess", "mktcap_lag")


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table, ordered by name: rows, columns, column list, rows x columns x 8 bytes."""
    parts = []
    for name in sorted(tables):
        df = tables[name]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("num_rows")).select(
                F.lit(name).alias("table"),
                "num_rows",
                F.lit(len(df.columns)).cast("int").alias("num_columns"),
                F.lit(", ".join(df.columns)).alias("column_names"),
                (F.col("num_rows") * F.lit(len(df.columns)) * F.lit(8)).cast("long").alias("estimated_size_bytes"),
            )
        )
    return stack(*parts).orderBy("table")


def compare(panels: Mapping[str, DataFrame], start, end, date_cols: Mapping[str, str]) -> DataFrame:
    """Distinct securities per named panel inside [start, end] on each panel's own month column; 0 for an empty panel."""
    return stack(*[
        date_range(df, date_cols[name], start, end).agg(F.count_distinct("permno").alias("n_securities")).select(F.lit(name).alias("name"), "n_securities")
        for name, df in panels.items()
    ])


def overlap(panels: Mapping[str, DataFrame], start, end, date_cols: Mapping[str, str], log_entries: int = 14) -> DataFrame:
    """How many securities and security-months each pair of named panels shares, estimated by theta sketches.

    One aggregate over all panels keeps a sketch of 2 ** ``log_entries`` hashes per panel and unit, so memory does
    not grow with the panels. Counts are off by about 1% of the pair's union (exact below the sketch's size).
    """
    rows = stack(*[
        date_range(df, date_cols[name], start, end).select(F.lit(name).alias("name"), "permno", F.trunc(date_cols[name], "month").alias("month"))
        for name, df in panels.items()
    ])
    units = {"security": F.col("permno"), "security_month": F.concat_ws(" ", "permno", "month")}
    sketches = rows.agg(*[
        F.theta_sketch_agg(F.when(F.col("name") == name, value), log_entries).alias(f"{name} {unit}")
        for name in panels for unit, value in units.items()
    ])
    counts = []
    for left, right in combinations(panels, 2):
        for unit in units:
            a, b = F.col(f"{left} {unit}"), F.col(f"{right} {unit}")
            found = {"n_left": a, "n_right": b, "n_both": F.theta_intersection(a, b), "n_left_only": F.theta_difference(a, b), "n_right_only": F.theta_difference(b, a)}
            named = [F.lit(left).alias("left_name"), F.lit(right).alias("right_name"), F.lit(unit).alias("unit")]
            counts.append(F.struct(*named, *[F.theta_sketch_estimate(sketch).cast("long").alias(k) for k, sketch in found.items()]))
    return sketches.select(F.inline(F.array(*counts)))


# -- replication evaluation ------------------------------------------------
def round4(x):
    """Round to 4 decimals, half to even on the scaled binary value (rint(x * 1e4) / 1e4)."""
    return F.rint(x * F.lit(1e4)) / F.lit(1e4)


def replication_pairs(replicated: Mapping[str, DataFrame], published: Mapping[str, DataFrame], factors: Mapping[str, list[str]]) -> DataFrame:
    """Long (model, factor, date, x = replicated, y = published), both rounded to 4 places."""
    parts = []
    for model, ours in replicated.items():
        theirs = published[model]
        joined = ours.join(F.broadcast(theirs), "date")
        for f in factors[model]:
            parts.append(
                joined.select(
                    F.lit(model).alias("model"), F.lit(f).alias("factor"), "date",
                    round4(F.col(f"{f}_replicated")).alias("x"), round4(F.col(f)).alias("y"),
                )
            )
    return stack(*parts)


def regression_table(pairs: DataFrame) -> DataFrame:
    stats = ols_statistics("y", "x")
    return pairs.groupBy("model", "factor").agg(*[v.alias(k) for k, v in stats.items()])


def regression_tests(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("model", "factor").agg(*[v.alias(k) for k, v in ols_tests("y", "x").items()])


def correlation_table(pairs: DataFrame, start=None, end=None) -> DataFrame:
    rows = date_range(pairs, "date", start, end)
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    return rows.groupBy("model", "factor").agg(
        F.count(F.when(both, F.lit(1))).alias("n"), pearson("x", "y").alias("r")
    )


# -- jobs over a data folder ---------------------------------------------
def securities_per_exchange(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return counts_by(prepared_panel(spark, root, store), "exchange")


def securities_per_industry(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return counts_by(prepared_panel(spark, root, store), "industry")


def market_cap_by_exchange(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return market_cap_by(prepared_panel(spark, root, store), "exchange")


def real_market_cap(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Panel market cap per month by exchange and by industry, in prices of the index's last month."""
    return deflated_market_cap(prepared_panel(spark, root, store), cpi_monthly(spark, root))


def distinct_securities(spark: SparkSession, root: str, start=None, end=None, store: TableStore | None = None) -> DataFrame:
    return distinct_count(prepared_panel(spark, root, store), start=start, end=end)


def approx_distinct_securities_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_per_year(RawTables(spark, root).dsf_v2, "permno", "dlycaldt")


def book_equity_coverage(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return coverage(prepared_panel(spark, root, store), prepared_accounts(spark, root, store))


def formation_calendar(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return calendar_of(prepared_panel(spark, root, store))


def daily_market_excess_returns(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return market_returns(prepared_days(spark, root, store), prepared_panel(spark, root, store))


def universe_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    parts = {
        "monthly": universe_months(raw.msf_v2, raw.stksecurityinfohist, "mthcaldt"),
        "daily": security_months(spark, root),
    }
    return stack(*[
        df.agg(F.count_distinct("permno").alias("n_securities"), F.count(F.lit(1)).alias("n_security_months"))
        .select(F.lit(name).alias("source"), "n_securities", "n_security_months")
        for name, df in parts.items()
    ])


def first_listings_per_year(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Securities of the monthly panel per year: listed, new, and ever listed until then."""
    return first_listings(yearly_members(prepared_panel(spark, root, store)))


def sample_panels(spark: SparkSession, root: str, store: TableStore | None = None) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """The new panel, the legacy stock file before and after consolidation, and the month column of each."""
    raw = RawTables(spark, root)
    names = legacy_common_stocks(raw.msenames).select("permno", "namedt", "nameendt")
    legacy_raw = interval_join(raw.msf.select("permno", "date"), names, "permno", "date", "namedt", "nameendt")
    panels = {
        "new": prepared_panel(spark, root, store),
        "legacy_raw": legacy_raw.withColumn("jdate", month_end("date")),
        "legacy": legacy_panel(raw.msf, raw.msenames, raw.msedelist),
    }
    return panels, {"new": "date", "legacy_raw": "jdate", "legacy": "jdate"}


def compare_samples(spark: SparkSession, root: str, start="1960-01-01", end="2023-12-31", store: TableStore | None = None) -> DataFrame:
    panels, months = sample_panels(spark, root, store)
    return compare(panels, start, end, months)


def sample_overlap(spark: SparkSession, root: str, start="1960-01-01", end="2023-12-31", store: TableStore | None = None) -> DataFrame:
    panels, months = sample_panels(spark, root, store)
    return overlap(panels, start, end, months)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return profile({name: raw.table(name) for name in SCHEMAS})


def replication_inputs(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Rounded pairs of both models, from the tables of ``store`` or, without one, from the raw tables."""
    if store is None:
        published = {"ff3": factors_ff3_monthly(spark, root), "ff5": factors_ff5_monthly(spark, root)}
    else:
        published = {"ff3": store.read("factors_ff3_monthly"), "ff5": store.read("factors_ff5_monthly")}
    # One panel and one set of sort inputs serve both models.
    panel, inputs = sort_panel_and_inputs(spark, root, store)
    replicated = {
        "ff3": ff3_from_cells(ff3_cell_returns(panel, ff3_assignments(inputs))),
        "ff5": ff5_from_cells(ff5_cell_returns(panel, ff5_assignments(inputs, dependent=True))),
    }
    return replication_pairs(replicated, published, {"ff3": ["smb", "hml"], "ff5": ["smb", "hml", "rmw", "cma"]})


def replicated_factor_series(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Replicated next to published factor returns, month by month, from prepared tables.

    Without a ``store`` the four tables it needs are prepared first, in the
    default store; a given store is taken as it is.
    """
    if store is None:
        store = default_store(spark)
        for name in ("crsp_monthly", "compustat", "factors_ff3_monthly", "factors_ff5_monthly"):
            build_table(spark, root, name, store)
    pairs = replication_inputs(spark, root, store)
    return pairs.select("model", "factor", "date", F.col("x").alias("replicated"), F.col("y").alias("published"))


def replication_regression(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return regression_table(replication_inputs(spark, root, store))


def replication_regression_summary(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Intercept test and overall F test of each replication regression."""
    return regression_tests(replication_inputs(spark, root, store))


def replication_correlation(spark: SparkSession, root: str, start=None, end=None, store: TableStore | None = None) -> DataFrame:
    return correlation_table(replication_inputs(spark, root, store), start, end)


def replicated_factor_series_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Legacy WSMB and WHML next to published SMB and HML, for each month end that both have."""
    raw = RawTables(spark, root)
    published = monthly_factors(raw.ff_monthly_raw, start=None, end=None).select(
        month_end("date").alias("date"), "smb", "hml"
    )
    ours = ff3_factors_legacy(spark, root).select("date", "WSMB", "WHML")
    pairs = [F.struct(F.lit(f).alias("factor"), F.col(f"W{f.upper()}").alias("replicated"), F.col(f).alias("published")) for f in ("smb", "hml")]
    return ours.join(F.broadcast(published), "date").select("date", F.inline(F.array(*pairs))).select("factor", "date", "replicated", "published")


def replication_check_legacy(spark: SparkSession, root: str, start="1970-01-01") -> DataFrame:
    """Correlation of the legacy replicated factors with the published ones from ``start``."""
    pairs = date_range(replicated_factor_series_legacy(spark, root), "date", start, None)
    pairs = pairs.select("factor", F.col("replicated").alias("x"), F.col("published").alias("y"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = pairs.groupBy("factor").agg(F.count(F.when(both, F.lit(1))).alias("n"), pearson("x", "y").alias("r"))
    return stats.select("factor", "n", F.when(F.col("n") > 2, F.col("r")).alias("r"), correlation_p_value(F.col("r"), F.col("n")).alias("p"))


# -- reference SQL (DuckDB) ------------------------------------------------
# Independent statements over the raw tables registered as views under their
# own names; the tests compare the Spark jobs with them.

PANEL_WITH = "WITH " + MONTHLY_PANEL_CTES

FORMATION_CALENDAR_SQL = PANEL_WITH + """
SELECT DISTINCT date, make_date(year(date - INTERVAL 6 MONTH), 7, 1) AS sorting_date,
       CAST(year(date - INTERVAL 6 MONTH) AS INTEGER) AS ffyear, CAST(month(date - INTERVAL 6 MONTH) AS INTEGER) AS ffmonth
FROM panel"""

DAILY_MARKET_EXCESS_RETURNS_SQL = PANEL_WITH + ",\n" + DAILY_ROWS_CTES + """
SELECT d.date, sum(d.ret_excess * p.mktcap_lag) / nullif(sum(p.mktcap_lag), 0) AS ret, count(*) AS n
FROM daily d JOIN panel p ON p.permno = d.permno AND p.date = CAST(date_trunc('month', d.date) AS DATE)
WHERE d.ret_excess IS NOT NULL AND p.mktcap_lag IS NOT NULL
GROUP BY d.date"""

SECURITIES_PER_EXCHANGE_SQL = PANEL_WITH + "\nSELECT date, exchange, count(*) AS n FROM panel GROUP BY date, exchange"
SECURITIES_PER_INDUSTRY_SQL = PANEL_WITH + "\nSELECT date, industry, count(*) AS n FROM panel GROUP BY date, industry"
MARKET_CAP_BY_EXCHANGE_SQL = PANEL_WITH + "\nSELECT date, exchange, sum(mktcap) AS mktcap FROM panel GROUP BY date, exchange"
DISTINCT_SECURITIES_SQL = PANEL_WITH + "\nSELECT count(DISTINCT permno) AS n FROM panel"

BOOK_EQUITY_COVERAGE_SQL = PANEL_WITH + ",\n" + ANNUAL_ACCOUNTS_CTES + """,
year_end AS (
  SELECT permno, gvkey, exchange, CAST(year(date) AS INTEGER) AS year,
         row_number() OVER (PARTITION BY permno, year(date) ORDER BY date DESC) AS rn
  FROM panel
)
SELECT y.exchange, y.year,
       count(DISTINCT CASE WHEN a.be IS NOT NULL THEN y.permno END) / count(DISTINCT y.permno) AS share
FROM year_end y LEFT JOIN accounts a ON a.gvkey = y.gvkey AND a.year = y.year
WHERE y.rn = 1 GROUP BY y.exchange, y.year"""


def _universe_rows_sql(table: str, date: str) -> str:
    return f"""
  SELECT DISTINCT s.permno, last_day(s.{date}) AS date FROM {table} s
  WHERE s.{date} BETWEEN DATE '2014-01-01' AND DATE '2024-06-30'
    AND EXISTS (SELECT 1 FROM screened h WHERE h.permno = s.permno AND s.{date} BETWEEN h.secinfostartdt AND h.secinfoenddt)"""


UNIVERSE_COUNTS_SQL = "WITH " + SCREENED_HISTORY_SQL + f""",
monthly AS ({_universe_rows_sql("msf_v2", "mthcaldt")}),
daily_months AS ({_universe_rows_sql("dsf_v2", "dlycaldt")})
SELECT 'monthly' AS source, count(DISTINCT permno) AS n_securities, count(*) AS n_security_months FROM monthly
UNION ALL
SELECT 'daily', count(DISTINCT permno), count(*) FROM daily_months"""

FIRST_LISTINGS_PER_YEAR_SQL = PANEL_WITH + """,
listed AS (SELECT year(date) AS year, count(DISTINCT permno) AS n_listed FROM panel GROUP BY 1),
entries AS (SELECT permno, min(year(date)) AS year FROM panel GROUP BY permno)
SELECT year, n_listed, (SELECT count(*) FROM entries e WHERE e.year = l.year) AS n_new,
       (SELECT count(*) FROM entries e WHERE e.year <= l.year) AS n_ever
FROM listed l"""

SAMPLE_OVERLAP_SQL = PANEL_WITH + ",\n" + LEGACY_PANEL_CTES + """,
months AS (
  SELECT 'new' AS name, permno, date AS day FROM panel
  UNION ALL
  SELECT 'legacy_raw', s.permno, last_day(s.date) FROM msf s JOIN lnames n ON n.permno = s.permno AND s.date BETWEEN n.namedt AND n.nameendt
  UNION ALL
  SELECT 'legacy', permno, jdate FROM lpanel
),
units AS (
  SELECT DISTINCT name, unit, CASE unit WHEN 'security' THEN CAST(permno AS VARCHAR) ELSE permno || ' ' || date_trunc('month', day) END AS member
  FROM months CROSS JOIN (VALUES ('security'), ('security_month')) AS u(unit)
  WHERE day BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'
),
pairs AS (
  SELECT * FROM (VALUES ('new', 'legacy_raw'), ('new', 'legacy'), ('legacy_raw', 'legacy')) AS p(left_name, right_name)
  CROSS JOIN (VALUES ('security'), ('security_month')) AS u(unit)
),
sides AS (
  SELECT p.left_name, p.right_name, p.unit, m.member, bool_or(m.name = p.left_name) AS l, bool_or(m.name = p.right_name) AS r
  FROM pairs p LEFT JOIN units m ON m.unit = p.unit AND m.name IN (p.left_name, p.right_name) GROUP BY ALL
)
SELECT left_name, right_name, unit, count(*) FILTER (l) AS n_left, count(*) FILTER (r) AS n_right, count(*) FILTER (l AND r) AS n_both,
       count(*) FILTER (l AND NOT r) AS n_left_only, count(*) FILTER (r AND NOT l) AS n_right_only
FROM sides GROUP BY ALL"""

REPLICATED_FACTOR_SERIES_LEGACY_SQL = "WITH legacy AS (" + FF3_FACTORS_LEGACY_SQL + """),
published AS (SELECT last_day(CAST(strptime(period, '%Y-%m') AS DATE)) AS date, smb / 100 AS smb, hml / 100 AS hml FROM ff_monthly_raw)
SELECT 'smb' AS factor, date, l."WSMB" AS replicated, p.smb AS published FROM legacy l JOIN published p USING (date)
UNION ALL
SELECT 'hml', date, l."WHML", p.hml FROM legacy l JOIN published p USING (date)"""

COMPARE_SAMPLES_SQL = PANEL_WITH + ",\n" + LEGACY_PANEL_CTES + """
SELECT 'new' AS name, count(DISTINCT permno) AS n_securities FROM panel
WHERE date BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'
UNION ALL
SELECT 'legacy_raw', count(DISTINCT s.permno) FROM msf s
JOIN lnames n ON n.permno = s.permno AND s.date BETWEEN n.namedt AND n.nameendt
WHERE last_day(s.date) BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'
UNION ALL
SELECT 'legacy', count(DISTINCT permno) FROM lpanel WHERE jdate BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'"""


def _profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS "table", (SELECT count(*) FROM {table}) AS num_rows,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = '{table}') AS INTEGER) AS num_columns,
       (SELECT string_agg(column_name, ', ' ORDER BY column_index) FROM duckdb_columns() WHERE table_name = '{table}')
         AS column_names,
       (SELECT count(*) FROM {table}) * (SELECT count(*) FROM duckdb_columns() WHERE table_name = '{table}') * 8
         AS estimated_size_bytes"""


TABLE_PROFILE_SQL = "\nUNION ALL".join(_profile_sql(t) for t in sorted(SCHEMAS))

# Rounded published/replicated pairs of both models, then Pearson r per factor.
REPLICATION_PAIRS_CTES = FF5_WITH_SQL + """,
ff3f AS (
  SELECT date,
         avg(ret) FILTER (WHERE portfolio_size = 1) - avg(ret) FILTER (WHERE portfolio_size = 2) AS smb,
         avg(ret) FILTER (WHERE portfolio_bm = 3) - avg(ret) FILTER (WHERE portfolio_bm = 1) AS hml
  FROM ff3_cells GROUP BY date
),
pub AS (
  SELECT CAST(strptime(period, '%Y-%m') AS DATE) AS date, smb / 100.0 AS smb, hml / 100.0 AS hml,
         rmw / 100.0 AS rmw, cma / 100.0 AS cma
  FROM ff_monthly_raw
  WHERE CAST(strptime(period, '%Y-%m') AS DATE) BETWEEN DATE '1960-01-01' AND DATE '2023-12-31'
),
raw_pairs AS (
  SELECT 'ff3' AS model, 'smb' AS factor, f.date, f.smb AS x, p.smb AS y FROM ff3f f JOIN pub p USING (date)
  UNION ALL SELECT 'ff3', 'hml', f.date, f.hml, p.hml FROM ff3f f JOIN pub p USING (date)
  UNION ALL SELECT 'ff5', 'smb', f.date, f.smb_replicated, p.smb FROM factors5 f JOIN pub p USING (date)
  UNION ALL SELECT 'ff5', 'hml', f.date, f.hml_replicated, p.hml FROM factors5 f JOIN pub p USING (date)
  UNION ALL SELECT 'ff5', 'rmw', f.date, f.rmw_replicated, p.rmw FROM factors5 f JOIN pub p USING (date)
  UNION ALL SELECT 'ff5', 'cma', f.date, f.cma_replicated, p.cma FROM factors5 f JOIN pub p USING (date)
),
pairs AS (
  SELECT model, factor, date, round_even(x * 10000, 0) / 10000 AS x, round_even(y * 10000, 0) / 10000 AS y
  FROM raw_pairs
)"""

REPLICATION_CORRELATION_SQL = REPLICATION_PAIRS_CTES + """
SELECT model, factor, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM pairs GROUP BY model, factor"""

REPLICATED_FACTOR_SERIES_SQL = REPLICATION_PAIRS_CTES + """
SELECT model, factor, date, x AS replicated, y AS published FROM pairs"""
