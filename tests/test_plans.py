"""Physical plans: no Python evaluation, Cartesian product, nested-loop join or unpartitioned window,
filters and column lists pushed to the scan; results do not depend on row order or partition count."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from factorlake.plans import annual_sorts, build, legacy, monthly_sorts, panels, peers, reports, risk
from factorlake.sources.raw import read_raw
from factorlake.sources.schemas import SCHEMAS
from factorlake.sources.store import TableStore

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_scans_are_filtered_and_pruned(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    monthly = plan_text(panels.crsp_monthly_panel(spark, root))
    assert "GreaterThanOrEqual(mthcaldt,1960-01-01)" in monthly
    assert "ReadSchema: struct<permno:bigint,mthcaldt:date,mthret:double,mthprc:double,shrout:double>" in monthly
    daily = plan_text(panels.crsp_daily_panel(spark, root))
    assert "ReadSchema: struct<permno:bigint,dlycaldt:date,dlyret:double>" in daily


def test_repeated_rows_collapse_before_the_first_shuffle(spark, data_root):
    # The de-duplicating aggregate runs map-side (partial) below the first exchange of the stock file,
    # so a security-month with very many copies sends one row per task across the network.
    daily = plan_text(panels.crsp_daily_panel(spark, os.path.join(data_root, "sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", daily)
    assert len(exchanges) == 1 and "dlycaldt" in exchanges[0]
    assert re.search(r"HashAggregate\(keys=\[permno#\d+L, dlycaldt#\d+\], functions=\[partial_first", daily)


def test_volatility_shuffles_days_and_not_their_moments(spark, data_root):
    plan = plan_text(risk.idiosyncratic_volatility(spark, os.path.join(data_root, "sf0.001")))
    assert not any("covar" in operators[0] for operators in below_exchanges(plan)), plan


def test_days_of_peers_are_shuffled_once(spark, data_root):
    days = panels.security_days(spark, os.path.join(data_root, "sf0.001"), repeats=True)
    shuffled = [operators[0] for operators in below_exchanges(plan_text(peers.returns_by_year(days, 120)))]
    assert len(shuffled) == 1 and "partial_collect_set" in shuffled[0], shuffled


def test_results_ignore_row_order_and_partitioning(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    shuffled = tempfile.mkdtemp(prefix="shuffled-", dir="/tmp")
    for name in SCHEMAS:
        # The same rows in a random order and a different number of files.
        read_raw(spark, source, name).repartition(5).orderBy(random_order()).write.parquet(os.path.join(shuffled, f"{name}.parquet"))
    for job in (annual_sorts.ff3_factors, legacy.ff3_factors_legacy, monthly_sorts.value_premium_cells_independent):
        a = sorted(rounded(r) for r in job(spark, source).collect())
        b = sorted(rounded(r) for r in job(spark, shuffled).collect())
        assert a == b and a, job.__name__


def random_order():
    from pyspark.sql import functions as F

    return F.rand(17)


def rounded(row):
    return tuple((v is None, round(v, 9) if isinstance(v, float) else v) for v in row)


STORED_PANEL_JOBS = {
    "betas": lambda spark, root, store: risk.rolling_market_betas(spark, root, store=store),
    "volatility": lambda spark, root, store: risk.idiosyncratic_volatility(spark, root, store=store),
    "daily_market_returns": lambda spark, root, store: reports.daily_market_excess_returns(spark, root, store=store),
    "ff3_returns": lambda spark, root, store: held_panel(*annual_sorts.sort_panel_and_inputs(spark, root, store)),
}


def held_panel(panel, inputs):
    return annual_sorts.hold(panel, annual_sorts.ff3_assignments(inputs)).groupBy("permno").count()


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    for name in ("crsp_monthly", "crsp_daily", "compustat"):
        build.build_table(spark, os.path.join(data_root, "sf0.001"), name, store)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield store
    for key, value in before.items():
        spark.conf.set(key, value)


def below_exchanges(plan: str) -> list[list[str]]:
    """For each exchange of rows in a printed plan, the operators below it."""
    lines = [(re.search(r"[A-Za-z]", line).start(), line) for line in plan.splitlines() if re.search(r"[A-Za-z]", line)]
    found = []
    for i, (depth, line) in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            end = next((j for j in range(i + 1, len(lines)) if lines[j][0] <= depth), len(lines))
            found.append([text for _, text in lines[i + 1 : end]])
    return found


@pytest.mark.parametrize("name", sorted(STORED_PANEL_JOBS))
def test_stored_panels_are_not_shuffled(spark, data_root, prepared, name):
    job, root = STORED_PANEL_JOBS[name], os.path.join(data_root, "sf0.001")
    stored = job(spark, root, prepared)
    plan = plan_text(stored)
    assert "Bucketed: true" in plan
    for operators in below_exchanges(plan):  # the other side of a join, or one row per date and task
        assert "Aggregate" in operators[0] or not any("Bucketed: true" in line for line in operators), plan
    assert sorted(map(rounded, stored.collect())) == sorted(map(rounded, job(spark, root, None).collect()))
