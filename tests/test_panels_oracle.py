"""The panels and screens against independent DuckDB statements."""

from __future__ import annotations

import pytest

from factorlake.plans import links, panels
from tests.oracle import assert_matches

CASES = [
    ("crsp_monthly_panel", panels.crsp_monthly_panel, panels.CRSP_MONTHLY_PANEL_SQL),
    ("crsp_daily_panel", panels.crsp_daily_panel, panels.CRSP_DAILY_PANEL_SQL),
    ("common_stock_history", panels.common_stock_history, panels.COMMON_STOCK_HISTORY_SQL),
    ("security_months", panels.security_months, panels.SECURITY_MONTHS_SQL),
    ("primary_links", links.primary_links_job, links.PRIMARY_LINKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf, name, job, sql):
    assert assert_matches(job(spark, sf), sql, sf) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_against_sql(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), sql, odd)
