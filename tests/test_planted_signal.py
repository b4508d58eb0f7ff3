"""A panel with planted size and value premia: the yearly sort recovers them exactly.

The rows are built by the test: forty NYSE stocks whose June cap and December book-to-market are
known, with monthly excess returns that depend only on their portfolio labels.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from factorlake.plans.annual_sorts import annual_sort_inputs, ff3_assignments, ff3_cell_returns, ff3_from_cells

SMALL_PREMIUM, VALUE_PREMIUM, GROWTH_DISCOUNT, BASE = 0.004, 0.006, 0.002, 0.01
N = 40


def expected_labels():
    size = np.arange(1, N + 1, dtype=float)
    bm = (((np.arange(1, N + 1) * 7) % N) + 1) / 10.0
    p50 = np.percentile(size, 50)
    p30, p70 = np.percentile(bm, [30, 70])
    size_label = np.where(size >= p50, 2, 1)
    bm_label = 1 + (bm >= p30).astype(int) + (bm >= p70).astype(int)
    return size, bm, size_label, bm_label


def test_planted_premia_are_recovered(spark):
    size, bm, size_label, bm_label = expected_labels()
    panel_rows, account_rows = [], []
    holding = [dt.date(2000 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(7, 19)]  # July 2000 .. June 2001
    for i in range(N):
        permno, gvkey = i + 1, f"{i + 1:06d}"
        panel_rows.append((permno, gvkey, dt.date(1999, 12, 1), "NYSE", 10.0, 0.0, 1.0))
        panel_rows.append((permno, gvkey, dt.date(2000, 6, 1), "NYSE", float(size[i]), 0.0, 1.0))
        ret = BASE + SMALL_PREMIUM * (size_label[i] == 1) + VALUE_PREMIUM * (bm_label[i] == 3) - GROWTH_DISCOUNT * (bm_label[i] == 1)
        for d in holding:
            panel_rows.append((permno, gvkey, d, "NYSE", 1.0, float(ret), 1.0 + i))
        account_rows.append((gvkey, dt.date(1999, 12, 31), float(bm[i] * 10.0), 0.1, 0.05))
    panel = spark.createDataFrame(
        panel_rows, "permno long, gvkey string, date date, exchange string, mktcap double, ret_excess double, mktcap_lag double"
    )
    accounts = spark.createDataFrame(account_rows, "gvkey string, datadate date, be double, op double, inv double")

    inputs = annual_sort_inputs(panel, accounts)
    labels = {r["permno"]: (r["portfolio_size"], r["portfolio_bm"]) for r in ff3_assignments(inputs).collect()}
    assert labels == {i + 1: (int(size_label[i]), int(bm_label[i])) for i in range(N)}

    factors = ff3_from_cells(ff3_cell_returns(panel, ff3_assignments(inputs))).orderBy("date").collect()
    assert [r["date"] for r in factors] == holding
    for r in factors:
        assert r["smb_replicated"] == pytest.approx(SMALL_PREMIUM)
        assert r["hml_replicated"] == pytest.approx(VALUE_PREMIUM + GROWTH_DISCOUNT)
