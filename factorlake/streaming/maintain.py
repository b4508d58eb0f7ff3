"""Upserts into the prepared tables as raw rows arrive.

Each maintainer is a Structured Streaming query over a raw-table folder; its
``foreachBatch`` handler brings the named table up to date, so that it always holds
one row per key and equals the batch job over all rows that have arrived:

* the daily panel: a daily row depends on nothing but itself, the static history
  and the risk-free series, so a batch is cleaned on its own and its keys are replaced;
* the monthly panel and the annual accounts: a row also changes the next month's
  lagged cap or the next year's asset growth. Arrived rows are kept, and the securities
  or firms of a batch are computed anew for the years it can change. What no longer
  holds disappears, such as a month whose latest row has no price.

A batch rewrites the years it touches and no others. Handling a batch again after a
stop gives the same table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorlake.plans.fundamentals import ANNUAL_END, ANNUAL_START, annual_accounts
from factorlake.plans.panels import PANEL_END, PANEL_START, daily_panel, monthly_panel
from factorlake.sources.raw import stream_raw
from factorlake.sources.store import KEY_SLICE, YEAR, TableStore


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _touched_years(batch: DataFrame, column: str, months_ahead: int) -> list[int]:
    """Years of the batch's dates and of the dates so many months later: a handful, bounded by the calendar."""
    years = F.explode(F.array(F.year(column), F.year(F.add_months(column, months_ahead))))
    return sorted(r[0] for r in batch.where(F.col(column).isNotNull()).select(years).distinct().collect())


def _upsert(store: TableStore, table: str, changed: DataFrame, replaced: DataFrame, date: str, years: list[int]) -> None:
    """Put ``changed`` in the place of the rows that share the columns of ``replaced``, within ``years``."""
    if not years:
        return
    if store.exists(table):
        others = store.read(table, years).where(F.year(date).isin(years)).join(replaced, replaced.columns, "left_anti")
        changed = others.select(changed.columns).unionByName(changed)
    store.replace_years(table, changed, date, years)


# -- daily panel ---------------------------------------------------------------
def merge_daily_batch(store: TableStore, batch: DataFrame, history: DataFrame, rf: DataFrame,
                      table: str = "crsp_daily", start=PANEL_START, end=PANEL_END) -> None:
    """Clean one batch of daily stock rows and upsert it into ``table`` by (permno, date).

    The first batch becomes the table as it is. A merge must know first which years a batch
    touches, so the cleaned rows stay on disk until it is done: no batch is read twice.
    """
    rows = daily_panel(batch, history, rf, start, end)
    if not store.exists(table):
        store.write(table, rows, by_year="date")
        return
    fresh = rows.withColumn("fresh", F.lit(True)).persist(StorageLevel.DISK_ONLY)
    try:
        years = _touched_years(fresh, "date", 0)
        if years:
            old = store.read(table, years).where(F.year("date").isin(years)).withColumn("fresh", F.lit(False))
            merged = store.by_years(fresh.unionByName(old), "date", "permno", years)
            merged = merged.groupBy(YEAR, KEY_SLICE, "permno", "date").agg(F.max_by("ret_excess", "fresh").alias("ret_excess"))
            store.replace_years(table, merged.drop(KEY_SLICE), "date", years)
    finally:
        fresh.unpersist()


def maintain_daily_panel(spark: SparkSession, source: str, history: DataFrame, rf: DataFrame,
                         store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, table: str = "crsp_daily") -> StreamingQuery:
    """Start the stream that keeps ``table`` equal to the daily panel of every arrived row."""
    stream = stream_raw(spark, source, "dsf_v2", max_files_per_trigger)
    return _run(stream, lambda batch, _: merge_daily_batch(store, batch, history, rf, table), checkpoint, available_now)


# -- monthly panel -------------------------------------------------------------
def merge_monthly_batch(store: TableStore, batch: DataFrame, history: DataFrame, rf: DataFrame, links: DataFrame,
                        table: str = "crsp_monthly", arrived: str = "msf_v2_arrived", start=PANEL_START, end=PANEL_END) -> None:
    """Keep one batch of monthly stock rows and compute its securities anew in the years it can change.

    The year before supplies the lagged cap of January.
    """
    years = _touched_years(batch, "mthcaldt", 1)
    store.append(arrived, batch, by_year="mthcaldt")
    securities = batch.select("permno").distinct()
    rows = store.read(arrived, {y - back for y in years for back in (0, 1)}).join(securities, "permno", "left_semi")
    rebuilt = monthly_panel(rows, history, rf, links, start, end).where(F.year("date").isin(years))
    _upsert(store, table, rebuilt, securities, "date", years)


def maintain_monthly_panel(spark: SparkSession, source: str, history: DataFrame, rf: DataFrame,
                           links: DataFrame, store: TableStore, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           table: str = "crsp_monthly") -> StreamingQuery:
    """Start the stream that keeps ``table`` equal to the monthly panel of every arrived row."""
    stream = stream_raw(spark, source, "msf_v2", max_files_per_trigger)
    return _run(stream, lambda batch, _: merge_monthly_batch(store, batch, history, rf, links, table), checkpoint, available_now)


# -- annual fundamentals ---------------------------------------------------------
def merge_fundamentals_batch(store: TableStore, batch: DataFrame, table: str = "compustat",
                             arrived: str = "funda_arrived", start=ANNUAL_START, end=ANNUAL_END) -> None:
    """Keep one batch of report rows and compute its firms anew in the years it can change.

    The year before supplies the lagged total assets.
    """
    years = _touched_years(batch, "datadate", 12)
    store.append(arrived, batch, by_year="datadate")
    firms = batch.select("gvkey").distinct()
    rows = store.read(arrived, {y - back for y in years for back in (0, 1)}).join(firms, "gvkey", "left_semi")
    rebuilt = annual_accounts(rows, start, end).where(F.col("year").isin(years))
    _upsert(store, table, rebuilt, firms, "datadate", years)


def maintain_fundamentals(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          table: str = "compustat") -> StreamingQuery:
    """Start the stream that upserts arriving report rows into ``table`` by (gvkey, year)."""
    stream = stream_raw(spark, source, "funda", max_files_per_trigger)
    return _run(stream, lambda batch, _: merge_fundamentals_batch(store, batch, table), checkpoint, available_now)
