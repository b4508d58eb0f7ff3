"""Fundamentals, annual sorts and factors against independent DuckDB statements."""

from __future__ import annotations

import pytest

from factorlake.plans import annual_sorts as A
from factorlake.plans import fundamentals as FU
from tests.oracle import assert_matches

CASES = [
    ("compustat_annual", FU.compustat_annual, FU.COMPUSTAT_ANNUAL_SQL),
    ("asset_growth", FU.asset_growth, FU.ASSET_GROWTH_SQL),
    ("book_equity", FU.book_equity_job, FU.BOOK_EQUITY_SQL),
    ("compustat_annual_legacy", FU.compustat_annual_legacy, FU.COMPUSTAT_ANNUAL_LEGACY_SQL),
    ("linked_reports_legacy", FU.linked_reports_legacy, FU.LINKED_REPORTS_LEGACY_SQL),
    ("annual_sort_variables", A.annual_sort_variables, A.ANNUAL_SORT_VARIABLES_SQL),
    ("nyse_breakpoints_annual", A.nyse_breakpoints_annual, A.NYSE_BREAKPOINTS_ANNUAL_SQL),
    ("ff3_portfolio_assignments", A.ff3_portfolio_assignments, A.FF3_PORTFOLIO_ASSIGNMENTS_SQL),
    ("ff3_portfolio_returns", A.ff3_portfolio_returns, A.FF3_PORTFOLIO_RETURNS_SQL),
    ("ff3_factors", A.ff3_factors, A.FF3_FACTORS_SQL),
    ("hml_long_short_legs", A.hml_long_short_legs, A.HML_LONG_SHORT_LEGS_SQL),
    ("ff5_portfolio_returns", A.ff5_portfolio_returns, A.FF5_PORTFOLIO_RETURNS_SQL),
    ("ff5_factors", A.ff5_factors, A.FF5_FACTORS_SQL),
    ("ff5_factors_independent", A.ff5_factors_independent, A.FF5_FACTORS_INDEPENDENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf, name, job, sql):
    assert assert_matches(job(spark, sf), sql, sf) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_against_sql(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), sql, odd)
