"""Page views: each block holds what its standalone report returns, and filters reach the scan."""

from __future__ import annotations

import json

import pytest

from retentio.operators import breakdowns, kpis, pages, pivots
from retentio.operators.filters import FilterSpec
from retentio.sources.tables import call_facts

SPECS = [FilterSpec(), FilterSpec(distributors=("GDO",)), FilterSpec(months=("ENERO", "MARZO"), desks=("INBOUND",))]


def _payloads(page, name):
    return [json.loads(r.payload) for r in page.filter(page.block == name).orderBy("position").collect()]


def _rows(df):
    return sorted(df.toJSON().collect())


@pytest.mark.parametrize("spec", SPECS, ids=["all", "distributor", "months_and_desk"])
def test_blocks_equal_the_standalone_reports(spark, small_tables, spec):
    facts = call_facts(spark, small_tables)
    detail, trends = pages.detail_view(facts, spec), pages.trends_view(facts, spec)
    for page, name, report in [
        (detail, "monthly_kpis_with_total", kpis.monthly_kpis_with_total(facts, spec)),
        (detail, "insurer_month_pivot", pivots.insurer_month_pivot(facts, spec)),
        (trends, "retained_by_period_desk", breakdowns.retained_by_period_desk(facts, spec)),
        (trends, "retention_mix", kpis.retention_mix(facts, spec)),
    ]:
        got = sorted(json.dumps(r, sort_keys=True) for r in _payloads(page, name))
        assert got == sorted(json.dumps(json.loads(r), sort_keys=True) for r in _rows(report)), name


def test_a_page_of_one_distributor_filters_in_the_scan(spark, small_tables, monkeypatch):
    monkeypatch.setattr(pages, "materialize", lambda df: df)  # else the plan starts at the written cells
    page = pages.detail_view(call_facts(spark, small_tables), FilterSpec(distributors=("GDO",)))
    assert "distributor_key,GDO" in page._jdf.queryExecution().executedPlan().toString()
