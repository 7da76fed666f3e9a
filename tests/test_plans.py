"""Physical plans: no cartesian products, no row-at-a-time Python, top-k
without a full sort, filters and column pruning reaching the scan."""

from __future__ import annotations

import pytest

from quarry.__main__ import analyses
from quarry.plans import population as P
from tests.conftest import scale_dir

ALL = analyses()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ALL))
def test_no_cartesian_or_python_rows(spark, name):
    plan = _plan(ALL[name](spark, scale_dir("sf0.001")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, (name, banned)


@pytest.mark.parametrize("name", ["least_populated_state", "top_renters"])
def test_top_k_is_take_ordered(spark, name):
    assert "TakeOrderedAndProject" in _plan(ALL[name](spark, scale_dir("sf0.001")))


def test_filters_and_columns_reach_the_scan(spark):
    df = P.cities_from_zips_in_range_job(spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(state), IsNotNull(pop), EqualTo(state,MA)" in plan
    assert "ReadSchema: struct<city:string,pop:bigint,state:string>" in plan
