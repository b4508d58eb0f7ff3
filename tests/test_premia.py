"""Regressions on several factors, premia, forecasts and return peers against NumPy."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorlake.operators.regressions import least_squares, moments
from factorlake.plans import forecasts, monthly_sorts, peers, premia, series
from factorlake.plans.panels import crsp_daily_panel, crsp_monthly_panel
from factorlake.plans.risk import rolling_market_betas


def fit(y, xs):
    """Coefficients, intercept's standard error and r2 of a least-squares fit with intercept."""
    design = np.column_stack([np.ones(len(y)), xs])
    b = np.linalg.lstsq(design, y, rcond=None)[0]
    rss = ((y - design @ b) ** 2).sum()
    se = math.sqrt(rss / (len(y) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0])
    return b, se, 1 - rss / ((y - y.mean()) ** 2).sum()


def close(got, want, rel=1e-6):
    return got == pytest.approx(want, rel=rel, abs=1e-9)


def test_fits_without_a_single_solution_are_null(spark):
    rows = [("twice", float(i), 2.0 * i, float(i % 3)) for i in range(9)] + [("few", 1.0, 2.0, 3.0), ("few", 2.0, 5.0, 1.0)]
    rows += [("gaps", None, 1.0, 2.0), ("good", 1.0, 0.0, 1.0), ("good", 0.0, 1.0, 2.0), ("good", 0.0, 0.0, 0.5)]
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    got = {r["g"]: r for r in least_squares(moments(df, ["g"], "y", ["a", "b"]), ["g"], "y", ["a", "b"]).collect()}
    assert {g: r["n"] for g, r in got.items()} == {"twice": 9, "few": 2, "gaps": 0, "good": 3}
    assert all(got[g]["intercept"] is None and got[g]["a"] is None for g in ("twice", "few", "gaps"))
    assert close([got["good"][c] for c in ("intercept", "a", "b", "r2")], [0.5, 0.5, 1.5, 1.0]) and got["good"]["intercept_se"] is None


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_model_alphas(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = premia.factor_model_alphas(spark, root).toPandas()
    cells = monthly_sorts.value_premium_cells_independent(spark, root).toPandas()
    factors = series.factors_ff5_monthly(spark, root).toPandas().merge(series.factors_q_monthly(spark, root).toPandas().drop_duplicates("date"), on="date", how="left")
    rows = cells.merge(factors, on="date", how="left")
    keys = ["portfolio_bm", "portfolio_me"]
    assert len(got) == 4 * len(cells[keys].drop_duplicates()) > 0 and not got.duplicated(["model", *keys]).any()
    for r in got.to_dict("records"):
        names = list(premia.MODELS[r["model"]])
        own = rows[(rows[keys] == [r[k] for k in keys]).all(axis=1)].dropna(subset=["ret", *names])
        assert r["n"] == len(own)
        if len(own) <= len(names) + 1:
            assert math.isnan(r["alpha"]) and math.isnan(r["alpha_t"]) and math.isnan(r["r2"])
            continue
        b, se, r2 = fit(own["ret"].to_numpy(), own[names].to_numpy())
        assert close([r["alpha"], r["alpha_t"], r["r2"]], [b[0], b[0] / se, r2], 1e-5), r


def characteristics(spark, root):
    betas = rolling_market_betas(spark, root).toPandas()
    betas["date"] = (pd.to_datetime(betas["date"]) + pd.DateOffset(months=1)).dt.date
    return monthly_sorts.monthly_sort_variables(spark, root).toPandas(), betas[["permno", "date", "beta"]]


def test_risk_premia(spark, sf):
    least = 6  # the small table has no month with more complete rows
    inputs, betas = characteristics(spark, sf)
    rows = inputs[inputs["me"] > 0].merge(betas, on=["permno", "date"]).dropna(subset=["beta"])
    fits = [fit(g["ret_excess"].to_numpy(), np.column_stack([g["beta"], np.log(g["me"]), g["bm"]]))[0] for _, g in rows.groupby("date") if len(g) >= least]
    c = np.array(fits).reshape(-1, 4)
    got = {r["regressor"]: r for r in premia.characteristic_risk_premia(spark, sf, least).collect()}
    assert list(got) and set(got) == {"intercept", "beta", "size", "bm"} and len(c) > 20
    for name, own in zip(("intercept", "beta", "size", "bm"), c.T):
        off = own - own.mean()
        g = [(off[lag:] * off[: len(off) - lag]).mean() * (len(off) - lag) / len(off) for lag in range(7)]
        se = math.sqrt((g[0] + 2 * sum((1 - lag / 7) * g[lag] for lag in range(1, 7))) / len(off))
        assert got[name]["months"] == len(own) and close([got[name][k] for k in ("premium", "se", "t")], [own.mean(), se, own.mean() / se])


def test_premia_without_any_month(spark):
    none = spark.createDataFrame([], "date date, ret_excess double, beta double, size double, bm double")
    assert sorted(tuple(r) for r in premia.risk_premia(none).collect()) == [(n, 0, None, None, None) for n in ("beta", "bm", "intercept", "size")]


@pytest.mark.parametrize("least", [24, 240])
def test_market_forecasts(spark, sf, least):
    macro, market = (s(spark, sf).toPandas() for s in (series.macro_predictors_job, series.factors_ff3_monthly))
    market["date"] = (pd.to_datetime(market["date"]) - pd.DateOffset(months=1)).dt.date
    pairs = macro.merge(market[["date", "mkt_excess"]], on="date").sort_values("date")
    y = pairs["mkt_excess"].to_numpy()
    got = {r["predictor"]: r for r in forecasts.market_premium_forecasts(spark, sf, least).collect()}
    assert set(got) == set(series.MACRO_COLUMNS) and len(y) > 240
    for name, r in got.items():
        x = pairs[name].to_numpy()
        slope = np.polyfit(x, y, 1)[0]
        r2 = np.corrcoef(x, y)[0, 1] ** 2
        t = math.copysign(math.sqrt(r2 * (len(y) - 2) / (1 - r2)), slope)
        lines = np.array([np.polyval(np.polyfit(x[:i], y[:i], 1), x[i]) for i in range(least, len(y))])
        means = np.array([y[:i].mean() for i in range(least, len(y))])
        out = 1 - ((y[least:] - lines) ** 2).sum() / ((y[least:] - means) ** 2).sum()
        assert (r["n"], r["n_os"]) == (len(y), len(y) - least)
        assert close([r[k] for k in ("slope", "slope_t", "r2", "r2_os")], [slope, t, r2, out], 1e-5), name


def test_ranks_of_a_month(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 7.0), (1, 7.0), (1, None), (2, 3.0)], "date int, v double")
    got = df.select("date", "v", forecasts.balanced_rank("v").alias("x")).collect()
    assert sorted((r["date"], r["v"] or 0, r["x"]) for r in got) == [(1, 0, 0.0), (1, 5.0, -1.0), (1, 7.0, 0.5), (1, 7.0, 0.5), (2, 3.0, 0.0)]


def test_return_forecasts(spark, sf):
    panel = crsp_monthly_panel(spark, sf).toPandas()
    inputs, betas = characteristics(spark, sf)
    got = forecasts.return_forecasts(spark, sf).toPandas()
    panel["month"] = pd.to_datetime(panel["date"])
    months = {y: panel.loc[panel["month"].dt.year < y, "date"].nunique() for y in panel["month"].dt.year.unique()}
    expected = panel[panel["month"].dt.year.map(months) >= 60]
    assert len(got) == len(expected) > 0 and not got.duplicated(["permno", "date"]).any()

    from factorlake.plans.annual_sorts import annual_sort_variables

    yearly = annual_sort_variables(spark, sf).toPandas()[["permno", "sorting_date", "op", "inv"]]
    panel["sorting_date"] = [datetime.date(d.year - (d.month < 7), 7, 1) for d in panel["month"]]
    n = panel["month"].dt.year * 12 + panel["month"].dt.month
    past = {p: dict(zip(n[g.index], g["ret"])) for p, g in panel.groupby("permno")}
    spans = [[past[p][m - k] for k in range(2, 13) if m - k in past[p]] for p, m in zip(panel["permno"], n)]
    panel["momentum"] = [np.prod([1 + r for r in s]) - 1 if len(s) >= 8 else np.nan for s in spans]
    rows = panel.merge(betas, on=["permno", "date"], how="left").merge(inputs[["permno", "date", "bm"]], on=["permno", "date"], how="left")
    rows = rows.merge(yearly, on=["permno", "sorting_date"], how="left").rename(columns={"mktcap_lag": "size"})
    names = ["size", "momentum", "beta", "bm", "op", "inv"]
    by_month = rows.groupby("date")[names]
    rank, known = by_month.rank(), by_month.transform("count")
    x = ((2 * rank - known - 1) / (known - 1).where(known > 1)).fillna(0.0).to_numpy(dtype=float)
    year, y = rows["month"].dt.year.to_numpy(), rows["ret_excess"].to_numpy()
    want = {}
    for when in sorted(y_ for y_, m in months.items() if m >= 60):
        a, b = x[year < when], y[year < when]
        off = a - a.mean(axis=0)
        w = np.linalg.solve(off.T @ off / len(a) + 0.01 * np.eye(6), off.T @ (b - b.mean()) / len(a))
        for i in np.flatnonzero(year == when):
            want[rows["permno"][i], rows["date"][i]] = b.mean() + (x[i] - a.mean(axis=0)) @ w
    assert all(close(r.forecast, want[r.permno, r.date]) for r in got.itertuples())


@pytest.mark.parametrize("tile", [4, 500])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_return_peers(spark, folder, tile, request):
    days = crsp_daily_panel(spark, request.getfixturevalue(folder)).where(F.year("date") < 1994)
    got = {}
    for r in peers.yearly_peers(days, k=3, tile=tile).orderBy("permno", "year", "rank").collect():
        got.setdefault((r["permno"], r["year"]), []).append((r["rank"], r["peer"], r["corr"], r["n"]))
    frame = days.dropna().toPandas()
    frame["year"] = pd.to_datetime(frame["date"]).dt.year
    seen = 0
    for year, own in frame.groupby("year"):
        wide = own.pivot(index="date", columns="permno", values="ret_excess")
        common = wide.notna().astype(int).T @ wide.notna().astype(int)
        corr = wide.corr(min_periods=120).round(10)
        for p in wide.columns:
            order = sorted((-corr[p][q], q) for q in wide.columns if q != p and not math.isnan(corr[p][q]))[:3]
            found = got.get((p, year), [])
            assert [f[:2] for f in found] == [(i + 1, q) for i, (_, q) in enumerate(order)]
            assert close([f[2] for f in found], [-c for c, _ in order]) and [f[3] for f in found] == [common[p][q] for _, q in order]
            seen += len(found)
    assert seen == sum(map(len, got.values())) > 0


def test_peers_that_never_move_or_move_alike(spark):
    moves = [0.01 * math.sin(i * i) for i in range(130)]
    made = {1: moves, 2: [2 * m for m in moves], 3: moves, 4: [0.003] * 130, 5: moves[:100]}
    rows = [(p, datetime.date(2020, 1, 1) + datetime.timedelta(i), r) for p, rs in made.items() for i, r in enumerate(rs)]
    got = peers.yearly_peers(spark.createDataFrame(rows, "permno long, date date, ret_excess double")).collect()
    assert sorted((r["permno"], r["rank"], r["peer"], r["corr"], r["n"]) for r in got) == [
        (p, k + 1, q, 1.0, 130) for p in (1, 2, 3) for k, q in enumerate(sorted({1, 2, 3} - {p}))]


def test_repeated_days_count_once(spark):
    moves = [0.01 * math.sin(i * i) for i in range(125)]
    rows = [(p, datetime.date(2020, 1, 1) + datetime.timedelta(i), p * r) for p in (1, 2) for i, r in enumerate(moves)]
    few = [(3, date, r) for p, date, r in rows[:119]]
    # Made up: rows that come again, days of one security with a second, higher return, and rows without return, date or security.
    odd = rows[::2] + few + [(1, date, r + 1.0) for _, date, r in rows[:9]] + [(3, date, r + 1.0) for _, date, r in few[:9]]
    odd += [(1, rows[0][1], None), (1, None, 0.1), (None, rows[0][1], 0.1)]
    schema = "permno long, date date, ret_excess double"
    once, again = (sorted(map(tuple, peers.yearly_peers(spark.createDataFrame(r, schema).repartition(4)).collect())) for r in (rows + few, rows + few + odd))
    assert once == again == [(1, 2020, 1, 2, 1.0, 125), (2, 2020, 1, 1, 1.0, 125)]


def test_strips_and_tiles_do_not_change_the_peers(spark, sf):
    days = crsp_daily_panel(spark, sf).where(F.year("date") < 1992)
    whole, *others = (sorted(map(tuple, peers.yearly_peers(days, tile=tile, strip=strip).collect())) for tile, strip in ((500, 500), (500, 7), (20, 6)))
    assert whole and all(other == whole for other in others)


def test_a_year_in_one_tile_travels_once(spark):
    # Securities are compared within one task up to this number; smaller tiles would each travel to all others.
    assert peers.TILE_SECURITIES >= 20_000
