"""Operators and expressions on small hand-built rows with hand-worked answers, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake.functions.dates import formation_month, formation_year, sorting_date
from factorlake.functions.measures import book_equity, book_equity_legacy, excess_return, industry_name, operating_profitability
from factorlake.operators.aggregates import long_short, weighted_returns
from factorlake.operators.portfolios import breakpoints, drop_outer, assign_from_edges, independent_sort, quantile_probabilities
from factorlake.operators.windows import monthly_lag, rebase_to_latest, row_lag
from factorlake.plans.fundamentals import annual_accounts, latest_report_year, link_legacy_reports
from factorlake.plans.legacy import buy_and_hold, consolidate_share_classes, delisting_returns, legacy_factor_table
from factorlake.plans.panels import attach_firm_id

D = dt.date


def test_formation_calendar(spark):
    df = spark.createDataFrame([(D(2020, 6, 1),), (D(2020, 7, 1),)], "date date")
    got = df.select(sorting_date("date"), formation_year("date"), formation_month("date")).collect()
    assert [tuple(r) for r in got] == [(D(2019, 7, 1), 2019, 12), (D(2020, 7, 1), 2020, 1)]


def test_excess_return_floor_keeps_null(spark):
    df = spark.createDataFrame([(0.05, 0.01), (-1.0, 0.01), (0.05, None)], "ret double, rf double")
    got = [r[0] for r in df.select(excess_return("ret", "rf")).collect()]
    assert got[0] == pytest.approx(0.04) and got[1] == -1.0 and got[2] is None


def test_industry_edges(spark):
    codes = [999, 1000, 1800, 4899, 4900, 6800, 0, None]
    df = spark.createDataFrame([(c,) for c in codes], "siccd int")
    got = [r[0] for r in df.select(industry_name("siccd")).collect()]
    assert got == ["Agriculture", "Mining", "Missing", "Transportation", "Utilities", "Missing", "Missing", "Missing"]


BE_COLS = "seq double, ceq double, pstk double, at double, lt double, txditc double, txdb double, itcb double, pstkrv double, pstkl double"


def _be_row(**kw):
    return tuple(kw.get(c) for c in ["seq", "ceq", "pstk", "at", "lt", "txditc", "txdb", "itcb", "pstkrv", "pstkl"])


def test_book_equity_fallbacks(spark):
    rows = [
        _be_row(seq=100.0, txditc=5.0, pstkrv=10.0),
        _be_row(ceq=80.0, pstk=20.0, txdb=3.0, itcb=2.0),
        _be_row(ceq=80.0, at=200.0, lt=150.0, txdb=3.0),
        _be_row(seq=10.0, pstkl=10.0),
    ]
    got = spark.createDataFrame(rows, BE_COLS).select(book_equity().alias("a"), book_equity_legacy().alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(95.0, 95.0), (85.0, None), (50.0, None), (None, None)]


def test_operating_profitability(spark):
    df = spark.createDataFrame([(100.0, 40.0, None, 10.0, 100.0), (None, 1.0, 1.0, 1.0, 100.0)],
                               "sale double, cogs double, xsga double, xint double, be double")
    got = [r[0] for r in df.select(operating_profitability()).collect()]
    assert got == [0.5, None]


def test_link_applies_on_month_start(spark):
    panel = spark.createDataFrame([(1, D(2020, m, 1)) for m in (1, 2, 3, 4)], "permno long, date date")
    links = spark.createDataFrame([("001", 1, D(2020, 1, 15), D(2020, 3, 10))], "gvkey string, permno long, linkdt date, linkenddt date")
    got = {r["date"].month: r["gvkey"] for r in attach_firm_id(panel, links).collect()}
    assert got == {1: None, 2: "001", 3: "001", 4: None}


def test_delisting_compounding(spark):
    msf = spark.createDataFrame([(1, D(2020, 1, 31), 0.1), (2, D(2020, 1, 31), None), (3, D(2020, 1, 31), None)],
                                "permno long, date date, ret double")
    dl = spark.createDataFrame([(1, D(2020, 1, 15), -0.5), (2, D(2020, 1, 20), -0.3), (3, D(2020, 1, 20), None)],
                               "permno long, dlstdt date, dlret double")
    got = {r["permno"]: r["retadj"] for r in delisting_returns(msf, dl).collect()}
    assert got[1] == pytest.approx(-0.45) and got[2] == pytest.approx(-0.3) and got[3] == 0.0


def test_calendar_and_row_lags(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1), 10.0), (1, D(2020, 2, 1), 11.0), (1, D(2020, 4, 1), 13.0)],
                               "permno long, date date, x double")
    out = row_lag(monthly_lag(df, "permno", "date", "x", 1, "cal"), "permno", "date", "x", "row").orderBy("date").collect()
    assert [r["cal"] for r in out] == [None, 10.0, None]
    assert [r["row"] for r in out] == [None, 10.0, 11.0]


def test_asset_growth_needs_the_previous_year(spark):
    rows = [("001", D(y, 12, 31), a) for y, a in [(2000, 100.0), (2001, 120.0), (2003, 150.0)]]
    funda = spark.createDataFrame(rows, "gvkey string, datadate date, at double")
    for c, v in [("indfmt", "INDL"), ("datafmt", "STD"), ("consol", "C"), ("curcd", "USD"), ("popsrc", "D")]:
        funda = funda.withColumn(c, F.lit(v))
    for c in ["seq", "ceq", "lt", "txditc", "txdb", "itcb", "pstkrv", "pstkl", "pstk", "capx", "oancf", "sale", "cogs", "xint", "xsga"]:
        funda = funda.withColumn(c, F.lit(None).cast("double"))
    got = {r["year"]: r["inv"] for r in annual_accounts(funda).collect()}
    assert got[2000] is None and got[2001] == pytest.approx(0.2) and got[2003] is None


def _weights(spark, retx):
    rows = [(1, D(2020, 6, 30), D(2020, 6, 30), 100.0, 0.0)]
    for i, r in enumerate(retx, start=7):
        rows.append((1, D(2020, i, 28), D(2020, i, 28), 1.0, r))
    df = spark.createDataFrame(rows, "permno long, date date, jdate date, me double, retx double")
    return [r["wt"] for r in buy_and_hold(df).orderBy("date").collect()][1:]


def test_buy_and_hold_weights(spark):
    july, august, september = _weights(spark, [0.1, -0.5, 0.0])
    assert (july, august, september) == pytest.approx((100.0, 110.0, 55.0))
    w = _weights(spark, [0.1, None, 0.2, 0.0])
    assert w[1] == pytest.approx(110.0) and w[2] is None and w[3] == pytest.approx(132.0)


def test_rebase_to_latest(spark):
    df = spark.createDataFrame([(D(2020, m, 1), v) for m, v in [(1, 100.0), (2, 110.0), (3, 125.0)]], "date date, cpi double")
    got = [r["cpi"] for r in rebase_to_latest(df, "date", "cpi").orderBy("date").collect()]
    assert got == pytest.approx([0.8, 0.88, 1.0])


def test_share_class_consolidation(spark):
    rows = [(1, 10, 60.0), (2, 10, 40.0), (3, 20, 50.0), (4, 20, 50.0), (5, 30, None), (6, 30, None)]
    df = spark.createDataFrame([(p, c, D(2020, 1, 31), m) for p, c, m in rows], "permno long, permco long, jdate date, me double")
    got = sorted((r["permno"], r["me"]) for r in consolidate_share_classes(df).collect())
    assert got == [(1, 100.0), (3, 100.0), (4, 100.0), (5, 0.0), (6, 0.0)]


def test_interpolated_breakpoints(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 10)], "g int, x double")
    edges = breakpoints(df, ["g"], {"e": ("x", [0.3, 0.5, 0.7])}).first()["e"]
    assert edges == pytest.approx([1.9, 2.5, 3.7])


def test_median_split_ties_and_missing_universe(spark):
    rows = [(1, "NYSE", 10.0), (1, "NYSE", 20.0), (1, "NYSE", 30.0), (1, "NASDAQ", 5.0), (1, "NASDAQ", 99.0),
            (2, "NASDAQ", 7.0), (1, "NYSE", None)]
    df = spark.createDataFrame(rows, "d int, exchange string, x double")
    nyse = F.col("exchange") == "NYSE"
    up = independent_sort(df, ["d"], {"p": ("x", [0.5])}, universe=nyse)
    down = independent_sort(df, ["d"], {"p": ("x", [0.5])}, universe=nyse, upper_ties=False)
    def key(r):
        return (r["d"], r["x"] is None, r["x"])

    # In value order 5, 10, 20, 30, 99 (median 20), then the NULL value, then the group with no NYSE row.
    assert [r["p"] for r in sorted(up.collect(), key=key)] == [1, 1, 2, 2, 2, None, None]
    assert [r["p"] for r in sorted(down.collect(), key=key)] == [1, 1, 1, 2, 2, None, None]


def test_quantile_ties_give_fewer_buckets(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 1, 1, 2, 3)], "d int, x double")
    bps = breakpoints(df, ["d"], {"e": ("x", quantile_probabilities(4))})
    labelled = df.join(bps, "d").select("x", assign_from_edges(F.col("x"), drop_outer(F.col("e"))).alias("p"))
    assert [r["p"] for r in labelled.orderBy("x").collect()] == [1, 1, 1, 2, 2]


def test_weighted_return_and_spreads(spark):
    df = spark.createDataFrame([(1, 0.1, 100.0), (1, -0.02, 300.0)], "g int, r double, w double")
    assert weighted_returns(df, ["g"], "r", "w").first()["ret"] == pytest.approx(0.01)
    cells = {"SL": 0.01, "SM": 0.02, "SH": 0.06, "BL": 0.0, "BM": 0.01, "BH": 0.02}
    for drop, smb, hml in [(None, 0.02, 0.035), ("BH", 0.025, 0.055)]:
        rows = [(1, c[0], c[1], v) for c, v in cells.items() if c != drop]
        df = spark.createDataFrame(rows, "d int, s string, b string, ret double")
        got = df.groupBy("d").agg(
            long_short("ret", F.col("s") == "S", F.col("s") == "B").alias("smb"),
            long_short("ret", F.col("b") == "H", F.col("b") == "L").alias("hml"),
        ).first()
        assert (got["smb"], got["hml"]) == pytest.approx((smb, hml))
        held = spark.createDataFrame([(D(2020, 1, 31), c, v, 1.0) for c, v in cells.items() if c != drop],
                                     "jdate date, cell string, retadj double, wt double")
        legacy = legacy_factor_table(held).first()
        if drop is None:
            assert (legacy["WSMB"], legacy["WHML"]) == pytest.approx((smb, hml))
        else:
            assert legacy["WSMB"] is None and legacy["WHML"] is None


def test_book_to_market_is_carried_at_most_a_year(spark):
    from factorlake.plans.monthly_sorts import monthly_sort_inputs

    months = [D(2019 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(12, 12 + 19)]  # 2019-12 .. 2021-06
    panel = spark.createDataFrame(
        [(1, "001", d, "NYSE", 0.01, 10.0, 10.0) for d in months],
        "permno long, gvkey string, date date, exchange string, ret_excess double, mktcap double, mktcap_lag double",
    )
    accounts = spark.createDataFrame([("001", D(2019, 12, 31), 5.0)], "gvkey string, datadate date, be double")
    used = sorted(r["date"] for r in monthly_sort_inputs(panel, accounts).collect())
    assert used[0] == D(2020, 6, 1) and used[-1] == D(2021, 5, 1) and len(used) == 12


def test_legacy_links_reach_the_latest_report_whatever_the_clock_says(spark):
    # Made-up companies with reports far in the future.
    reports = spark.createDataFrame([("1", "2090-12-31", 5.0, 1), ("2", "2089-12-31", 6.0, 1)], "gvkey string, datadate string, be double, count int")
    links = spark.createDataFrame([("1", 10, "2000-01-01", None), ("2", 20, "2000-01-01", "2090-06-29")], "gvkey string, permno long, linkdt string, linkenddt string")
    reports = reports.withColumn("datadate", F.to_date("datadate"))
    links = links.withColumns({c: F.to_date(c) for c in ("linkdt", "linkenddt")})
    found = link_legacy_reports(reports, links, latest_report_year(reports)).collect()
    assert [(r["permno"], str(r["jdate"])) for r in found] == [(10, "2091-06-30")]
