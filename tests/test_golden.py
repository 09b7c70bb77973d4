"""Worked examples on the twelve-call golden table."""

from __future__ import annotations

import datetime as dt

from builders import golden_facts
from retentio.operators import breakdowns, facets, filters, kpis, pivots, rankings
from retentio.operators.filters import FilterSpec
from retentio.functions.outcomes import insurer_family


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_monthly_kpis_and_total(spark):
    out = _by(kpis.monthly_kpis_with_total(golden_facts(spark)).collect(), "month")
    expect = {  # month: total, inbound, outbound, retained, eligible, ineligible, rate
        "ENERO": (6, 3, 2, 4, 6, 0, 66.7), "FEBRERO": (4, 2, 2, 2, 3, 1, 66.7), "MARZO": (1, 1, 0, 0, 0, 1, 0.0),
        "SIN MES": (1, 0, 1, 0, 0, 1, 0.0), "TOTAL": (12, 6, 5, 6, 9, 3, 66.7),
    }
    assert set(out) == set(expect)
    for month, values in expect.items():
        r = out[month]
        assert (r.total, r.inbound, r.outbound, r.retained, r.eligible, r.ineligible, r.rate) == values, month
    assert out["TOTAL"].month_no == 100 and out["SIN MES"].month_no == 99 and out["MARZO"].month_no == 3


def test_override_under_a_single_distributor_filter(spark):
    spec = FilterSpec(distributors=(" ceo",))
    out = _by(kpis.monthly_kpis_with_total(golden_facts(spark), spec).collect(), "month")
    assert {m: (r.total, r.inbound, r.outbound, r.retained, r.eligible, r.ineligible, r.rate)
            for m, r in out.items()} == {
        "ENERO": (3, 2, 1, 2, 1, 2, 200.0), "FEBRERO": (1, 0, 1, 0, 1, 0, 0.0), "TOTAL": (4, 2, 2, 2, 2, 2, 100.0)}
    # Two distributors: no override.
    both = kpis.period_kpis(golden_facts(spark), FilterSpec(distributors=("CEO", "GDO"))).first()
    assert (both.eligible, both.ineligible) == (7, 0)


def test_insurer_families(spark):
    fams = [r.family for r in golden_facts(spark).select(insurer_family().alias("family")).collect()]
    counts = {f: fams.count(f) for f in set(fams)}
    assert counts == {"ALFA": 2, "HDI": 2, "SURA": 1, "GNP": 2, "PROEXEQUIAL": 1, "IKE": 1, "OTRAS": 1, "SIN DATO": 2}


def _rows(df):
    return sorted(r.call_id for r in df.select("call_id").collect())


def test_date_range_keeps_rows_without_a_date(spark):
    f = golden_facts(spark)
    assert _rows(filters.filter_date_range(f, "2026-02-01", "2026-02-28")) == [3, 5, 7, 8, 9, 11]


def test_month_list_switches_the_date_range_off(spark):
    f = golden_facts(spark)
    spec = FilterSpec(date_from="2026-02-01", date_to="2026-02-28", months=("enero",))
    assert _rows(filters.apply_filters(f, spec)) == [1, 2, 4, 5, 6, 10]
    months = [r.month for r in facets.month_facet(f, spec).orderBy("position").collect()]
    assert months == ["ENERO", "FEBRERO", "SIN MES"]


def test_facets_ignore_their_own_filter(spark):
    f = golden_facts(spark)
    out = facets.facet_options(f, FilterSpec(distributors=("SURTIGAS",))).collect()
    dists = sorted(r.value for r in out if r.dimension == "distributor")
    insurers = sorted(r.value for r in out if r.dimension == "insurer")
    assert dists == ["CARIBE", "CEO", "EFIGAS", "GDO", "SURTIGAS"]
    assert insurers == ["RECORDAR"]


def test_retained_by_period_labels(spark):
    out = {(r.period, r.retained) for r in breakdowns.retained_by_period(golden_facts(spark)).collect()}
    assert out == {("Ene 2025", 1), ("Ene 2026", 2), ("Feb 2026", 2), ("Ene", 1)}


def test_trend_and_peak(spark):
    f = golden_facts(spark)
    trend = {r.period: (r.inbound, r.outbound) for r in pivots.desk_trend_pivot(f).collect()}
    assert trend == {"Ene": (2, 1), "Feb": (2, 0), "TOTAL": (4, 1)}
    peak = pivots.peak_period(f).first()
    assert (peak.period, peak.retained) == ("Ene", 2)
    assert tuple(pivots.peak_period(f.filter("false")).first()) == ("-", 0)


def test_retention_mix(spark):
    r = kpis.retention_mix(golden_facts(spark)).first()
    assert (r.retenido, r.cancel_sale, r.total) == (4, 2, 6)


def test_status_pivots_ineligible_side(spark):
    f = golden_facts(spark)
    p2 = {(r.side, r.status): r.total for r in pivots.status_month_pivot(f).collect()}
    p3 = {(r.side, r.status): r.total for r in pivots.status_share_pivot(f).collect()}
    assert p2[("ineligible", "TOTAL")] == 3 and p3[("ineligible", "TOTAL")] == 2
    assert ("ineligible", "SIN DATO") in p2


def test_product_ranking_and_top_reasons(spark):
    f = golden_facts(spark)
    prod = [(r.name, r.calls, r.position, r.total) for r in rankings.product_ranking(f).orderBy("position").collect()]
    assert prod == [("Vida", 5, 1, 11), ("Hogar", 3, 2, 11), ("Exequial", 2, 3, 11), ("vida", 1, 4, 11)]
    top = rankings.top_k_with_share(f, k=2).orderBy("position").collect()
    assert [(r.name, r.calls, r.share) for r in top] == [("Precio", 5, 50.0), ("Mudanza", 3, 30.0)]
    assert {(r.topk_total, r.full_total, r.leader_calls) for r in top} == {(8, 10, 5)}


def test_empty_table_keeps_total_rows(spark):
    f = golden_facts(spark).filter("false")
    total = kpis.monthly_kpis_with_total(f).collect()
    assert [(r.month, r.total, r.rate) for r in total] == [("TOTAL", 0, 0.0)]
    assert kpis.period_kpis(f).count() == 1
    assert [r.desk for r in kpis.desk_breakdown(f).collect()] == ["INBOUND", "OUTBOUND", "TOTAL"]
    assert {r.side for r in pivots.status_month_pivot(f).collect()} == {"eligible", "ineligible"}
    assert [r.month for r in pivots.insurer_month_pivot(f).collect()] == ["TOTAL"]
    prof = facets.table_profile(f).first()
    assert (prof.first_date, prof.last_date) == (dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    cov = facets.period_coverage(f).first()
    assert (cov.first_month, cov.last_month) == ("ENERO", "DICIEMBRE")
