"""Monthly sorts (5x5, deciles, quintiles, industries) against independent DuckDB statements."""

from __future__ import annotations

import pytest

from factorlake.plans import momentum
from factorlake.plans import monthly_sorts as M
from tests.oracle import assert_matches

CASES = [
    ("monthly_sort_variables", M.monthly_sort_variables, M.MONTHLY_SORT_VARIABLES_SQL),
    ("monthly_quintile_breakpoints", M.monthly_quintile_breakpoints, M.MONTHLY_QUINTILE_BREAKPOINTS_SQL),
    ("value_premium_cells_independent", M.value_premium_cells_independent, M.VALUE_PREMIUM_CELLS_INDEPENDENT_SQL),
    ("value_premium_cells_dependent", M.value_premium_cells_dependent, M.VALUE_PREMIUM_CELLS_DEPENDENT_SQL),
    ("value_premium_independent", M.value_premium_independent, M.VALUE_PREMIUM_INDEPENDENT_SQL),
    ("value_premium_dependent", M.value_premium_dependent, M.VALUE_PREMIUM_DEPENDENT_SQL),
    ("size_bm_characteristics", M.size_bm_characteristics, M.SIZE_BM_CHARACTERISTICS_SQL),
    ("bm_quintile_returns", M.bm_quintile_returns, M.BM_QUINTILE_RETURNS_SQL),
    ("size_decile_returns", M.size_decile_returns, M.SIZE_DECILE_RETURNS_SQL),
    ("momentum_factor", momentum.momentum_factor, momentum.MOMENTUM_FACTOR_SQL),
    ("industry_portfolio_returns", M.industry_portfolio_returns, M.INDUSTRY_PORTFOLIO_RETURNS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf, name, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_against_sql(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), sql, odd)
