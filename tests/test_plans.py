"""Physical plans: one scan per report, filters pushed into the scan, no Python in report paths."""

from __future__ import annotations

import re

import pytest

from builders import golden_facts
from retentio.operators import facets, kpis, pages, pivots
from retentio.plans import loads, reports
from retentio.sources.published import replace_table
from retentio.sources.tables import call_facts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return len(re.findall(r"Scan parquet", plan))


@pytest.mark.parametrize("build", [
    lambda f: kpis.monthly_kpis_with_total(f, reports.FLAGSHIP_FILTER),
    lambda f: facets.facet_options(f, reports.PANEL_FILTER),
    lambda f: kpis.distributor_monthly_kpis(f),
    lambda f: pivots.status_month_pivot(f),
    lambda f: pivots.insurer_month_pivot(f),
    lambda f: pivots.desk_trend_pivot(f),
], ids=["monthly_with_total", "facets", "distributor_monthly", "status_pivot", "family_pivot", "trend"])
def test_reports_scan_the_facts_once_without_python(spark, small_tables, build):
    plan = _plan(build(call_facts(spark, small_tables)))
    assert _scans(plan) <= 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, small_tables):
    df = kpis.monthly_kpis(call_facts(spark, small_tables), reports.FLAGSHIP_FILTER)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "distributor_key" in pushed
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "reason" not in read and "contract" not in read


def test_reading_one_part_prunes_the_others(spark):
    table = loads.new_table(spark, "test-plan")
    replace_table(table, golden_facts(spark))
    df = table.read({"GDO"})
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert re.search(r"PartitionFilters: \[.*part", plan)
    assert df.count() == 3


def test_page_blocks_read_materialized_cells(spark, small_tables):
    page = pages.dashboard_view(call_facts(spark, small_tables), reports.PANEL_FILTER)
    assert _scans(_plan(page)) == 0  # every block reads the checkpointed cells
