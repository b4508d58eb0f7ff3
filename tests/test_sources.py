"""Readers, sinks and the table store: round trips in fresh folders."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from factorlake.plans import build, series
from factorlake.plans.deliveries import import_stock_file
from factorlake.sources.csv import read_csv
from factorlake.sources.database import read_database, read_database_partitioned
from factorlake.sources.schemas import SCHEMAS
from factorlake.sources.store import TableStore, export_csv


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def test_csv_with_thousands_separators(spark):
    folder = fresh("csv")
    path = os.path.join(folder, "macro.csv")
    with open(path, "w") as fh:
        fh.write('yyyymm,index_level\n197001,"1,234.5"\n197002,n/a\n197003,92.06\n')
    got = read_csv(spark, path, ["yyyymm", "index_level"], numeric=["index_level"]).orderBy("yyyymm").collect()
    assert [r["index_level"] for r in got] == [1234.5, None, 92.06]


def test_unreadable_csv_lines_are_kept_with_their_reason(spark):
    folder = fresh("csv")
    # Made-up lines, some of them deliberately broken.
    lines = ["permno,permco,date,ret,retx,shrout,prc", "1,2,2020-01-31,0.5,,1e3,-7.25", "1,2,2020-01-31,0.5,,1e3,-7.25", "1,2,2020-01-31,0.5", "1,2,2020-01-31,0.5,,1,2,3", "x,2,2020-01-31,,,,", "1,2,2020-01-32,,,,", "1,2,2020-01-31,n/a,,,NaN", ",,,,,,"]
    with open(os.path.join(folder, "msf.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    store = TableStore(spark, fresh("store"))
    got = import_stock_file(spark, folder, store).collect()
    sound = [r for r in got if r["reason"] is None]
    day = datetime.date(2020, 1, 31)
    assert sorted(map(str, (tuple(r) for r in sound))) == sorted(map(str, [(1, 2, day, 0.5, None, 1000.0, -7.25, None, None)] * 2 + [(None,) * 9]))
    assert {(r["reason"], r["line"]) for r in got if r["reason"]} == {("fields", lines[3]), ("fields", lines[4]), ("number", lines[5]), ("date", lines[6]), ("number", lines[7])}
    assert all(r["permno"] is None and r["prc"] is None for r in got if r["reason"])
    assert store.read("msf_delivered").count() == 3 and store.read("msf_quarantine").count() == 5


def test_series_import_loses_nothing_on_the_way_through_text(spark, sf):
    folder, store = fresh("landed"), TableStore(spark, fresh("store"))
    for name in ("ff_monthly_raw", "q_factors_raw", "macro_raw", "industries_raw", "cpi_raw"):
        raw = spark.read.parquet(f"{sf}/{name}.parquet")
        raw.select(*reversed(raw.columns)).write.option("header", True).csv(f"{folder}/{name}.csv")
    values = series.import_published_series(spark, folder, store)
    direct = {
        "factors_ff5_monthly": series.factors_ff5_monthly, "factors_q_monthly": series.factors_q_monthly,
        "macro_predictors": series.macro_predictors_job, "cpi_monthly": series.cpi_monthly,
    }
    for name, job in direct.items():
        assert sorted(map(_key, store.read(name).collect())) == sorted(map(_key, job(spark, sf).collect())), name
    industries = series.industries_ff_monthly(spark, sf)
    assert values.where("source = 'industries'").count() == industries.count() * (len(industries.columns) - 1) > 0


def test_export_csv_round_trip(spark):
    df = spark.createDataFrame([(1, "2020-01-31"), (2, "2020-02-29")], "permno long, date string")
    target = os.path.join(fresh("export"), "pairs")
    assert export_csv(df.limit(1), target) != export_csv(df, target)  # the second takes the place of the first
    back = spark.read.option("header", True).csv(f"{target}/{max(os.listdir(target))}")
    assert back.columns == ["permno", "date"]
    assert sorted(tuple(r) for r in back.collect()) == [("1", "2020-01-31"), ("2", "2020-02-29")]


def test_table_store_replaces_and_appends(spark):
    store = TableStore(spark, fresh("store"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    store.write("t", first)
    store.write("t", first)  # a second replace leaves the same rows, never twice
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
    store.append("t", spark.createDataFrame([(2, "b")], "k long, v string"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b"), (2, "b")]
    assert store.tables() == ["t"] and not store.exists("u")


def test_replaced_years_leave_other_years_alone(spark):
    root = fresh("store")
    store = TableStore(spark, root)

    def days(*rows):
        return spark.createDataFrame(rows, "k long, day string").withColumn("day", F.to_date("day"))

    def stored():
        return sorted((r["k"], str(r["day"])) for r in store.read("t").collect())

    store.write("t", days((1, "2019-05-01"), (2, "2020-05-01"), (3, "2021-05-01")), by_key=["k", "day"])
    store.replace_years("t", days((4, "2020-06-01")), "day", [2020])  # splits the table into years
    assert stored() == [(1, "2019-05-01"), (3, "2021-05-01"), (4, "2020-06-01")]
    store.replace_years("t", days((5, "2022-01-01")), "day", [2021, 2022])  # 2021 has no rows left
    store.replace_years("t", days((6, "2019-01-01"), (6, "2019-02-01")), "day", [2019])
    assert stored() == [(4, "2020-06-01"), (5, "2022-01-01"), (6, "2019-01-01"), (6, "2019-02-01")]
    assert store.read("t", [2019, 2021]).count() == 2 and store.read("t").columns == ["k", "day"]
    store.write("t", days((7, "2018-01-01")))
    assert stored() == [(7, "2018-01-01")]


def test_unfinished_write_is_not_read(spark):
    root = fresh("store")
    store = TableStore(spark, root)
    store.write("t", spark.createDataFrame([(1,)], "k long"))
    spark.createDataFrame([(2,)], "k long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/t/version=9999")
    assert [r["k"] for r in store.read("t").collect()] == [1]


def test_yearly_table_reads_only_the_years_asked_for(spark):
    store = TableStore(spark, fresh("store"))
    days = spark.sql("SELECT explode(sequence(DATE'2019-12-30', DATE'2021-01-02')) AS date")
    assert store.write("t", days, by_year="date").columns == ["date"]
    last = store.read("t", [2021])
    assert last.count() == 2 and store.read("t").count() == days.count()
    assert "PartitionFilters: [isnotnull(in_year" in last._jdf.queryExecution().executedPlan().toString()
    empty = store.write("none", days.where("date IS NULL"), by_year="date")
    assert empty.columns == ["date"] and empty.count() == 0


def test_jdbc_readers_on_embedded_derby(spark):
    url = "jdbc:derby:memory:factorlake_test;create=true"
    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = [(i, f"{i:06d}", float(i) / 10) for i in range(1, 41)]
    spark.createDataFrame(rows, "PERMNO long, GVKEY string, RET double").write.mode("overwrite").options(**driver).jdbc(url, "SECURITIES")
    whole = read_database(spark, url, "SECURITIES", options=driver)
    assert whole.count() == 40
    query = read_database(spark, url, "SELECT PERMNO, GVKEY FROM SECURITIES WHERE PERMNO <= 5", options=driver)
    assert sorted(r["GVKEY"] for r in query.collect()) == [f"{i:06d}" for i in range(1, 6)]
    sliced = read_database_partitioned(spark, url, "SECURITIES", "PERMNO", 5, 30, 4, options=driver)
    assert sliced.rdd.getNumPartitions() == 4
    assert sorted(r["PERMNO"] for r in sliced.collect()) == list(range(1, 41))


def test_typed_read_coerces_names_and_types(spark):
    from factorlake.sources.database import coerce

    df = spark.createDataFrame([("7", "2020-01-31", "0.5")], "PERMNO string, DLSTDT string, DLRET string")
    got = coerce(df.withColumn("DLSTDT", F.to_date("DLSTDT")), SCHEMAS["msedelist"])
    assert got.schema == SCHEMAS["msedelist"] or [f.name for f in got.schema] == SCHEMAS["msedelist"].names
    row = got.first()
    assert row["permno"] == 7 and row["dlret"] == 0.5


def test_database_build_rerun_leaves_the_same_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, fresh("build"))
    first = {r["table"]: r for r in build.research_database_build(spark, root, store).collect()}
    again = {r["table"]: r for r in build.research_database_build(spark, root, store).collect()}
    assert set(first) == set(build.PREPARED_TABLES) and first == again
    for name, job in build.PREPARED_TABLES.items():
        stored = store.read(name)
        expected = job(spark, root)
        assert stored.columns == expected.columns, name
        assert first[name]["num_rows"] == expected.count(), name
        assert first[name]["column_names"] == ", ".join(expected.columns)
        assert sorted(map(_key, stored.collect())) == sorted(map(_key, expected.collect())), name


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)
