"""Saved requests, call histories and change reports on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from builders import facts
from oracle import normalized
from retentio import schema as S
from retentio.operators import kpis, requests
from retentio.operators.filters import FilterSpec

D = dt.date


def _calls(spark):
    return facts(spark, [
        dict(month_key="ENERO", executed_on=D(2026, 1, 5), distributor_key="CEO", insurer_key="GNP", status_key="RETENIDO", desk_key="INBOUND"),
        dict(month_key="ENERO", executed_on=D(2026, 1, 6), distributor_key="GDO", insurer_key="SURA", status_key="CANCELADO", reason="Muy CARO 100%"),
        dict(executed_on=D(2026, 2, 1), distributor_key="CEO", status_key="CANCELADO", desk_key="OUTBOUND", classification_key="APTO"),
        dict(distributor_key=None, seller="ana caro")])


def test_every_saved_request_gives_its_own_report(spark):
    empty = [None] * 10
    saved = [(1, *empty), (2, D(2026, 1, 6), D(2026, 1, 31), [], *[None] * 7),
             (3, D(2030, 1, 1), None, [" enero "], [" ceo", ""], *[None] * 6), (4, None, None, [None, " "], ["CEO", "ceo "], *[None] * 6),
             (5, *[None] * 9, " caro "), (6, None, None, None, ["nobody"], *[None] * 6), (7, *[None] * 8, ["other"], "100\\%"),
             (8, *[None] * 8, ["apto"], None), (9, None, D(2026, 1, 5), *[None] * 8)]
    table = spark.createDataFrame(saved, S.REPORT_REQUESTS)
    calls = _calls(spark)
    got = requests.saved_report_kpis(calls, table)
    want = []
    for r in saved:
        spec = FilterSpec(r[1], r[2], *[tuple(v or ()) for v in r[3:10]], search=r[10])
        want += [(r[0], *row) for row in kpis.monthly_kpis(calls, spec).collect()]
    assert normalized(tuple(r) for r in got.collect()) == normalized(want)
    assert {r[0] for r in want} == {1, 2, 3, 4, 5, 8, 9}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("LogicalRDD") + plan.count("LocalRelation") == 1
    assert requests.saved_report_kpis(calls, table.limit(0)).count() == 0


@pytest.fixture()
def many_partitions(spark):
    """Sixteen partitions, however small, as a large table has them."""
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)
