"""The legacy (buy-and-hold) method against independent DuckDB statements."""

from __future__ import annotations

import pytest

from factorlake.plans import legacy as L
from tests.oracle import assert_matches

CASES = [
    ("crsp_monthly_legacy", L.crsp_monthly_legacy, L.CRSP_MONTHLY_LEGACY_SQL),
    ("buy_and_hold_weights", L.buy_and_hold_weights, L.BUY_AND_HOLD_WEIGHTS_SQL),
    ("delisting_adjusted_returns", L.delisting_adjusted_returns, L.DELISTING_ADJUSTED_RETURNS_SQL),
    ("company_market_equity", L.company_market_equity, L.COMPANY_MARKET_EQUITY_SQL),
    ("legacy_june_sort_variables", L.legacy_june_sort_variables, L.LEGACY_JUNE_SORT_VARIABLES_SQL),
    ("legacy_portfolio_assignments", L.legacy_portfolio_assignments, L.LEGACY_PORTFOLIO_ASSIGNMENTS_SQL),
    ("ff3_factors_legacy", L.ff3_factors_legacy, L.FF3_FACTORS_LEGACY_SQL),
    ("legacy_firm_counts", L.legacy_firm_counts, L.LEGACY_FIRM_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf, name, job, sql):
    assert assert_matches(job(spark, sf), sql, sf) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_against_sql(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), sql, odd)
