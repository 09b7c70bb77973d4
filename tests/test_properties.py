"""Laws the reports must keep, on the test tables and on random filters."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retentio.functions.text import norm_key
from retentio.operators import breakdowns, facets, filters, kpis, pivots
from retentio.operators.filters import FilterSpec
from retentio.plans.reports import PANEL_FILTER
from retentio.rules import MONTH_NAMES
from retentio.sources.tables import base_sheet_rows, call_facts


@pytest.fixture(scope="module")
def facts(spark, tables):
    return call_facts(spark, tables)


def test_totals_add_up(facts):
    monthly = kpis.monthly_kpis(facts).collect()
    period = kpis.period_kpis(facts).first()
    for r in monthly:
        assert r.total == r.eligible + r.ineligible and r.inbound + r.outbound <= r.total
    for c in kpis.COUNT_COLUMNS:
        assert sum(getattr(r, c) for r in monthly) == getattr(period, c)
    by_period = sum(r.retained for r in breakdowns.retained_by_period(facts).collect())
    assert by_period == kpis.retention_mix(facts).first().total == period.retained


def test_pivot_margins_add_up(facts):
    rows = pivots.status_month_pivot(facts).collect()
    months = [m.lower() for m in MONTH_NAMES] + ["other"]
    for side in ("eligible", "ineligible"):
        body = [r for r in rows if r.side == side and r.status != "TOTAL"]
        total = [r for r in rows if r.side == side and r.status == "TOTAL"][0]
        for c in months + ["total"]:
            assert sum(getattr(r, c) for r in body) == getattr(total, c)
        for r in body + [total]:
            assert sum(getattr(r, c) for c in months) == r.total
        assert total.position == len(body) + 1
    fam = pivots.insurer_month_pivot(facts).collect()
    grand = [r for r in fam if r.month == "TOTAL"][0]
    assert grand.total == facts.count()


def test_keys_are_fixed_points(spark, tables):
    rows = base_sheet_rows(spark, tables)
    once = rows.select(norm_key("status").alias("k"))
    assert once.filter(~norm_key("k").eqNullSafe(F.col("k"))).count() == 0


def test_facet_ignores_its_own_filter(facts):
    with_list = facets.facet_options(facts, PANEL_FILTER).filter("dimension = 'distributor'").collect()
    without = facets.facet_options(facts, PANEL_FILTER.without("distributor")).filter(
        "dimension = 'distributor'").collect()
    assert sorted(tuple(r) for r in with_list) == sorted(tuple(r) for r in without)


def test_partitioning_changes_nothing(facts):
    a = sorted(tuple(r) for r in kpis.monthly_kpis_with_total(facts, PANEL_FILTER).collect())
    b = sorted(tuple(r) for r in kpis.monthly_kpis_with_total(facts.repartition(13, "contract"), PANEL_FILTER)
               .collect())
    assert a == b


# ---------------------------------------------------------------- random filters against a brute force

MONTHS = ["ENERO", " febrero", "SIN MES", "SETIEMBRE", "junio "]
DISTRIBUTORS = ["GDO", "ceo", "SURTIGAS ", "EFIGÁS", "NORGAS ANDINA"]
DESKS = ["INBOUND", "outbound", "BACKOFFICE"]
SEARCHES = [None, "", "vida", "0_", "%a%", "ñ", "1000"]


def _passes(row, spec: FilterSpec) -> bool:
    s = spec.normalized()
    if s.months:
        month = row.month_key or (MONTH_NAMES[row.executed_on.month - 1] if row.executed_on else "SIN MES")
        if month not in s.months:
            return False
    else:
        if s.date_from and row.executed_on and row.executed_on < s.date_from:
            return False
        if s.date_to and row.executed_on and row.executed_on > s.date_to:
            return False
    if s.distributors and row.distributor_key not in s.distributors:
        return False
    if s.desks and row.desk_key not in s.desks:
        return False
    if s.search:
        pattern = "^.*" + "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
                                   for ch in s.search.lower()) + ".*$"
        values = [row.contract, row.seller, row.product, row.reason]
        if not any(v is not None and re.match(pattern, v.lower(), re.S) for v in values):
            return False
    return True


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(months=st.lists(st.sampled_from(MONTHS), max_size=2), dists=st.lists(st.sampled_from(DISTRIBUTORS), max_size=2),
       desks=st.lists(st.sampled_from(DESKS), max_size=2), search=st.sampled_from(SEARCHES),
       start=st.sampled_from([None, dt.date(2025, 3, 1), dt.date(2026, 1, 1)]),
       end=st.sampled_from([None, dt.date(2026, 6, 30)]))
def test_filter_matches_brute_force(spark, small_tables, months, dists, desks, search, start, end):
    f = call_facts(spark, small_tables)
    spec = FilterSpec(date_from=start, date_to=end, months=tuple(months), distributors=tuple(dists),
                      desks=tuple(desks), search=search)
    got = sorted(r.call_id for r in filters.apply_filters(f, spec).select("call_id").collect())
    cols = ["call_id", "month_key", "executed_on", "distributor_key", "desk_key", "contract", "seller", "product",
            "reason"]
    want = sorted(r.call_id for r in f.select(*cols).collect() if _passes(r, spec))
    assert got == want


def test_load_dates_do_not_depend_on_the_session_time_zone(spark, small_tables):
    from oracle import assert_matches
    from retentio.plans import analyses

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/Bogota"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_matches(analyses.late_load_lag(spark, small_tables), analyses.LATE_LOAD_LAG_SQL, small_tables)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
