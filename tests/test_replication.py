"""Replication statistics on the test tables against NumPy over independently built pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from factorlake.plans import legacy as L
from factorlake.plans import reports as R
from tests.oracle import duckdb_frame
from tests.test_statistics import ols, t_two_sided_p


def test_replication_regression(spark, sf):
    pairs = duckdb_frame(R.REPLICATION_PAIRS_CTES + "\nSELECT * FROM pairs", sf)
    got = {(r["model"], r["factor"]): r for r in R.replication_regression(spark, sf).collect()}
    assert set(got) == set(zip(pairs["model"], pairs["factor"]))
    for (model, factor), grp in pairs.groupby(["model", "factor"]):
        grp = grp.dropna(subset=["x", "y"])
        row = got[(model, factor)]
        assert row["n"] == len(grp)
        if len(grp) <= 2 or grp["x"].nunique() < 2:
            assert row["slope"] is None
            continue
        for k, v in ols(grp["x"], grp["y"]).items():
            assert row[k] == pytest.approx(v, rel=1e-6, abs=1e-9), (model, factor, k)


LEGACY_PAIRS_SQL = "WITH " + L.LEGACY_SORT_CTES + """,
ours AS (SELECT date, (SL + SM + SH) / 3 - (BL + BM + BH) / 3 AS wsmb, (SH + BH) / 2 - (SL + BL) / 2 AS whml FROM lwide),
pub AS (SELECT last_day(CAST(strptime(period, '%Y-%m') AS DATE)) AS date, smb / 100.0 AS smb, hml / 100.0 AS hml FROM ff_monthly_raw)
SELECT o.date, o.wsmb, o.whml, p.smb, p.hml FROM ours o JOIN pub p USING (date) WHERE o.date >= DATE '1970-01-01'"""


def test_replication_check_legacy(spark, sf):
    pairs = duckdb_frame(LEGACY_PAIRS_SQL, sf)
    got = {r["factor"]: r for r in R.replication_check_legacy(spark, sf).collect()}
    for factor, x, y in [("smb", "wsmb", "smb"), ("hml", "whml", "hml")]:
        grp = pairs[[x, y]].dropna()
        row = got[factor]
        assert row["n"] == len(grp)
        if len(grp) <= 2 or grp[x].nunique() < 2:
            assert row["r"] is None
            continue
        r = float(np.corrcoef(grp[x], grp[y])[0, 1])
        assert row["r"] == pytest.approx(r, rel=1e-9)
        t = r * math.sqrt((len(grp) - 2) / (1 - r * r))
        assert row["p"] == pytest.approx(t_two_sided_p(t, len(grp) - 2), abs=1e-7)
