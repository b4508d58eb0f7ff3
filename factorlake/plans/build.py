"""Prepared-table builds: each job computes a table from the raw tables and
replaces the stored version in one commit.

A stored table is replaced as a whole (see ``TableStore``): a rerun after a
stop, or after success, leaves exactly one current version and never
appends twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession

from factorlake.plans import fundamentals, panels, series
from factorlake.sources.store import TableStore, default_store

# Prepared tables in build order: the panels read the factor tables' source
# series, so the series are written first.
PREPARED_TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "factors_ff3_monthly": series.factors_ff3_monthly,
    "factors_ff5_monthly": series.factors_ff5_monthly,
    "factors_ff3_daily": series.factors_ff3_daily,
    "factors_q_monthly": series.factors_q_monthly,
    "macro_predictors": series.macro_predictors_job,
    "crsp_monthly": panels.crsp_monthly_panel,
    "crsp_daily": panels.crsp_daily_panel,
    "compustat": fundamentals.compustat_annual,
}

# The panels are stored in buckets of a security, sorted by date, so that jobs on a
# security's history read them without a shuffle.
BY_SECURITY = {"crsp_monthly": ("permno", "date"), "crsp_daily": ("permno", "date")}


def build_table(spark: SparkSession, root: str, name: str, store: TableStore | None = None, counted: Observation | None = None) -> DataFrame:
    """Compute prepared table ``name`` from the raw tables under ``root`` and store it; ``counted`` gets its ``num_rows``."""
    store = store or default_store(spark)
    return store.write(name, PREPARED_TABLES[name](spark, root), by_key=BY_SECURITY.get(name, ()), counted=counted)


def write_factors_ff3_monthly(spark: SparkSession, root: str) -> DataFrame:
    return build_table(spark, root, "factors_ff3_monthly")


def write_factors_ff5_monthly(spark: SparkSession, root: str) -> DataFrame:
    return build_table(spark, root, "factors_ff5_monthly")


def write_factors_ff3_daily(spark: SparkSession, root: str) -> DataFrame:
    return build_table(spark, root, "factors_ff3_daily")


def write_factors_q_monthly(spark: SparkSession, root: str) -> DataFrame:
    return build_table(spark, root, "factors_q_monthly")


def write_macro_predictors(spark: SparkSession, root: str) -> DataFrame:
    return build_table(spark, root, "macro_predictors")


def write_crsp_monthly(spark: SparkSession, root: str) -> DataFrame:
    return build_table(spark, root, "crsp_monthly")


def write_crsp_daily(spark: SparkSession, root: str) -> DataFrame:
    return build_table(spark, root, "crsp_daily")


def write_compustat(spark: SparkSession, root: str) -> DataFrame:
    return build_table(spark, root, "compustat")


def research_database_build(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild every prepared table from the raw tables under ``root``; report what was written.

    Tables are written one after another in ``PREPARED_TABLES`` order, each
    from the raw tables alone, so a stop between two writes leaves finished
    tables that a rerun simply replaces. Rows are counted while they are written;
    the report has one row per table: table, num_rows, num_columns, column_names.
    """
    store = store or default_store(spark)
    report = []
    for name in PREPARED_TABLES:
        counted = Observation(name)
        columns = build_table(spark, root, name, store, counted).columns
        report.append((name, counted.get["num_rows"], len(columns), ", ".join(columns)))
    return spark.createDataFrame(report, "table string, num_rows long, num_columns int, column_names string")
