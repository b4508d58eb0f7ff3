"""Batch merges of the stream maintainers: overlapping, out-of-order batches and a replayed batch
end in the same table as the batch job over all rows."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from factorlake.plans.fundamentals import annual_accounts
from factorlake.plans.links import primary_links
from factorlake.plans.panels import daily_panel, monthly_panel
from factorlake.plans.series import daily_factors, monthly_factors
from factorlake.sources.raw import RawTables
from factorlake.sources.store import TableStore
from factorlake.streaming.maintain import (
    maintain_monthly_panel,
    merge_daily_batch,
    merge_fundamentals_batch,
    merge_monthly_batch,
)


def halves(df):
    """Two batches by a hash of the whole row; about one row in five is in both (a repeated row)."""
    h = F.abs(F.xxhash64(*df.columns)) % 10
    return df.where(h >= 4), df.where(h < 6)


def rows(df):
    return sorted(tuple((v is None, "" if v is None else str(v)) for v in r) for r in df.collect())


def test_daily_merges_equal_the_batch_panel(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    history, rf = raw.stksecurityinfohist, daily_factors(raw.ff_daily_raw, start=None, end=None)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    later, earlier = halves(raw.dsf_v2)
    merge_daily_batch(store, later, history, rf)
    merge_daily_batch(store, earlier, history, rf)
    merge_daily_batch(store, earlier, history, rf)  # a replay after a restart changes nothing
    assert rows(store.read("crsp_daily")) == rows(daily_panel(raw.dsf_v2, history, rf))


def test_daily_merges_read_each_batch_once(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    history, rf = raw.stksecurityinfohist, daily_factors(raw.ff_daily_raw, start=None, end=None)
    store, read = TableStore(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp")), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    batches = halves(raw.dsf_v2)
    for batch in batches:
        merge_daily_batch(store, batch.mapInArrow(counted, batch.schema), history, rf)
    assert read.value == sum(batch.count() for batch in batches)


def test_a_daily_merge_takes_corrections_and_ignores_rows_without_date_or_return(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    history, rf = raw.stksecurityinfohist, daily_factors(raw.ff_daily_raw, start=None, end=None)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    merge_daily_batch(store, raw.dsf_v2, history, rf)
    before = rows(store.read("crsp_daily"))
    for column in ("dlycaldt", "dlyret"):
        merge_daily_batch(store, raw.dsf_v2.withColumn(column, F.lit(None).cast(raw.dsf_v2.schema[column].dataType)), history, rf)
    assert rows(store.read("crsp_daily")) == before
    # Made up: the returns of one year arrive again, corrected and twice.
    corrected = raw.dsf_v2.withColumn("dlyret", F.when(F.year("dlycaldt") == 1995, F.col("dlyret") + 0.01).otherwise(F.col("dlyret")))
    late = corrected.where(F.year("dlycaldt") == 1995)
    merge_daily_batch(store, late.unionByName(late), history, rf)
    after = rows(store.read("crsp_daily"))
    assert after == rows(daily_panel(corrected, history, rf)) != before


def test_late_reports_replace_and_update_growth(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    later, earlier = halves(raw.funda)
    merge_fundamentals_batch(store, later)
    merge_fundamentals_batch(store, earlier)
    merge_fundamentals_batch(store, earlier)
    cols = ["gvkey", "year", "datadate", "be", "op", "at_lag", "inv"]
    assert rows(store.read("compustat").select(*cols)) == rows(annual_accounts(raw.funda).select(*cols))


def test_resumed_monthly_stream_equals_the_batch_panel(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, f"{run}/tables")
    rf, links = monthly_factors(raw.ff_monthly_raw, start=None, end=None), primary_links(raw.ccmxpf_linktable, "A")
    for i, part in enumerate(halves(raw.msf_v2)):  # the second run resumes from the first one's checkpoint
        part.write.parquet(f"{run}/input/b{i}")
        maintain_monthly_panel(
            spark, f"{run}/input/*/*.parquet", raw.stksecurityinfohist, rf, links, store, f"{run}/checkpoint"
        ).awaitTermination()
    expected = monthly_panel(raw.msf_v2, raw.stksecurityinfohist, rf, links)
    assert rows(store.read("crsp_monthly").select(*expected.columns)) == rows(expected)


def folders(root: str, table: str) -> set[tuple[str, str]]:
    return {(path.parent.parent.name, path.parent.name) for path in Path(root, table).glob("*/in_year=*/*.parquet")}


def test_a_late_row_can_remove_a_month_and_rewrites_its_years_only(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, root)
    rf, links = monthly_factors(raw.ff_monthly_raw, start=None, end=None), primary_links(raw.ccmxpf_linktable, "A")
    merge_monthly_batch(store, raw.msf_v2, raw.stksecurityinfohist, rf, links)
    before, first = {tuple(r) for r in store.read("crsp_monthly").collect()}, folders(root, "crsp_monthly")
    early = raw.msf_v2.where("mthcaldt < last_day(mthcaldt) AND month(mthcaldt) BETWEEN 3 AND 9").withColumn("date", F.trunc("mthcaldt", "month"))
    row = early.join(store.read("crsp_monthly").select("permno", "date"), ["permno", "date"]).orderBy("permno", "date").first()
    # Made up: a later trading day of the month without a price, so the month and the next one's lagged cap no longer hold.
    late = early.where((F.col("permno") == row["permno"]) & (F.col("date") == F.lit(row["date"]))).limit(1).drop("date")
    late = late.withColumn("mthcaldt", F.last_day("mthcaldt")).withColumn("mthprc", F.lit(None).cast("double"))
    everything = raw.msf_v2.unionByName(late)
    merge_monthly_batch(store, late, raw.stksecurityinfohist, rf, links)
    after = store.read("crsp_monthly")
    assert rows(after) == rows(monthly_panel(everything, raw.stksecurityinfohist, rf, links))
    assert after.count() == after.select("permno", "date").distinct().count()
    assert after.where((F.col("permno") == row["permno"]) & (F.col("date") == F.lit(row["date"]))).count() == 0
    assert {tuple(r) for r in after.collect()} < before
    assert {year for _, year in folders(root, "crsp_monthly") - first} == {f"in_year={row['date'].year}"}
