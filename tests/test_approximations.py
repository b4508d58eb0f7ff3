"""Approximate aggregates within their stated error, and the price-index summaries."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlake.operators.portfolios import breakpoints, large_breakpoints
from factorlake.plans import annual_sorts as A
from factorlake.plans import reports as R
from factorlake.plans import series as S
from factorlake.plans.panels import crsp_monthly_panel
from tests.oracle import duckdb_frame


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_approx_breakpoints_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    inputs = A.annual_sort_variables(spark, root).where("exchange = 'NYSE'").toPandas()
    approx = {r["sorting_date"]: r for r in A.approx_nyse_breakpoints(spark, root).collect()}
    assert set(approx) == set(inputs["sorting_date"])
    for date, grp in inputs.groupby("sorting_date"):
        for col, name, p in [("size", "size_p50", 0.5), ("bm", "bm_p30", 0.3), ("bm", "bm_p70", 0.7)]:
            values = np.sort(grp[col].dropna().to_numpy())
            n = len(values)
            edge = approx[date][name]
            assert edge in values
            ranks = np.flatnonzero(values == edge) + 1
            assert np.min(np.abs(ranks - p * n)) <= max(1.0, 0.01 * n), (date, name)


def test_approx_distinct_within_five_percent(spark, sf):
    exact = duckdb_frame(
        "SELECT CAST(year(dlycaldt) AS INTEGER) AS year, count(DISTINCT permno) AS n FROM dsf_v2 GROUP BY 1", sf
    )
    got = {r["year"]: r["n"] for r in R.approx_distinct_securities_daily(spark, sf).collect()}
    assert set(got) == set(exact["year"])
    for year, n in zip(exact["year"], exact["n"]):
        assert abs(got[year] - n) <= 0.05 * n, year


def test_cpi_is_rebased_to_its_last_month(spark, sf):
    cpi = S.cpi_monthly(spark, sf).orderBy("date").toPandas()
    assert cpi["cpi"].iloc[-1] == pytest.approx(1.0)
    assert cpi["date"].is_unique and (cpi["cpi"] > 0).all()
    raw = spark.read.parquet(f"{sf}/cpi_raw.parquet").where("date BETWEEN '1960-01-01' AND '2023-12-31'")
    level = raw.orderBy("date").toPandas()["cpi"]
    assert cpi["cpi"].to_numpy() == pytest.approx(level.to_numpy() / level.iloc[-1], rel=1e-12)


def test_every_published_industry_is_normalised(spark, sf):
    raw = spark.read.parquet(f"{sf}/industries_raw.parquet").where("period BETWEEN '1960-01' AND '2023-12'").orderBy("period").toPandas()
    got = S.industries_ff_monthly(spark, sf).orderBy("date").toPandas()
    assert list(got.columns) == ["date", *(c.lower() for c in raw.columns[1:])]
    assert [str(d)[:7] for d in got["date"]] == raw["period"].tolist()
    for name in raw.columns[1:]:
        assert got[name.lower()].to_numpy() == pytest.approx(raw[name].to_numpy() / 100, rel=1e-12, nan_ok=True), name


def test_real_market_cap_deflates_the_nominal_sum(spark, sf):
    real = R.real_market_cap(spark, sf).where("dimension = 'exchange'")
    nominal = R.market_cap_by_exchange(spark, sf)
    cpi = S.cpi_monthly(spark, sf)
    want = nominal.join(cpi, "date", "left").select(
        "date", F.col("exchange").alias("group"), F.col("mktcap").alias("want"), (F.col("mktcap") / F.col("cpi")).alias("want_real")
    )
    rows = real.join(want, ["date", "group"], "full").collect()
    assert rows
    for r in rows:
        assert r["mktcap"] == pytest.approx(r["want"])
        assert (r["mktcap_real"] is None and r["want_real"] is None) or r["mktcap_real"] == pytest.approx(r["want_real"])
    industries = R.real_market_cap(spark, sf).where("dimension = 'industry'").agg(F.sum("mktcap")).first()[0]
    assert industries == pytest.approx(crsp_monthly_panel(spark, sf).agg(F.sum("mktcap")).first()[0])


@pytest.mark.parametrize("accuracy", [20, 1000])
def test_breakpoints_in_two_passes_equal_sorted_ones(spark, accuracy):
    sizes = {"one": 1, "two": 2, "three": 3, "ten": 10, "large": 20_000}
    rows = spark.createDataFrame(list(sizes.items()), "group string, n int").select("group", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    rows = rows.select("group", (F.xxhash64("i") / 1e15).alias("x"), F.when(F.col("i") % 3 > 0, F.col("i") % 7).cast("double").alias("tied"))
    rows = rows.unionByName(spark.createDataFrame([(None, 1.5, None), (None, 2.5, None), ("empty", None, None)], rows.schema))
    specs = {"a": ("x", [0.0, 0.3, 0.5, 0.7, 1.0]), "b": ("tied", [0.2, 0.5])}
    expected = sorted(breakpoints(rows, ["group"], specs).collect(), key=str)
    assert sorted(large_breakpoints(rows, ["group"], specs, accuracy=accuracy).collect(), key=str) == expected


def test_bitmaps_count_any_years_exactly(spark, sf):
    panel = crsp_monthly_panel(spark, sf)
    members = R.yearly_members(panel).cache()
    for first, last in [(None, None), (1995, 1999), (2010, None), (1800, 1801)]:
        years = panel.where(F.year("date").between(first or 0, last or 9999))
        assert R.distinct_in_years(members, first, last).first()["n"] == years.select("permno").distinct().count()


def test_overlap_of_large_panels_within_five_percent(spark):
    # Made-up panels with more members than a sketch holds.
    month = F.lit("2000-01-15").cast("date").alias("date")
    panels = {"a": spark.range(0, 60_000), "b": spark.range(45_000, 200_000), "c": spark.range(0)}
    panels = {name: df.select(F.col("id").alias("permno"), month) for name, df in panels.items()}
    rows = R.overlap(panels, None, None, dict.fromkeys(panels, "date")).collect()
    assert len(rows) == 6
    for r in rows:
        left, right = (set(panels[r[side]].toPandas()["permno"]) for side in ("left_name", "right_name"))
        exact = [len(left), len(right), len(left & right), len(left - right), len(right - left)]
        assert np.allclose(list(r)[3:], exact, rtol=0, atol=0.05 * len(left | right)), r
