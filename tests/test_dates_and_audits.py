"""Date repair, year bounds, cell cleaning and audit rules on hand-built sheet rows."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import sheet_rows
from retentio.operators import conform, quality

NBSP, BOM = "\u00a0", "\ufeff"

# (M cell, M numeric, N cell, N numeric, expected date, expected issue, expected suggestion)
M_CASES = [
    ("46035", True, None, False, "2026-01-13", None, None),
    ("46035.75", True, None, False, "2026-01-13", None, None),
    ("20001", True, None, False, "1954-10-04", "implausible_year", None),
    ("60000", True, None, False, None, "unreadable", None),
    ("46035", False, None, False, None, "unreadable", None),
    ("13/012026", False, None, False, "2026-01-13", None, None),
    ("3/4/2026", False, None, False, "2026-04-03", None, None),
    ("1/13/2026", False, None, False, "2026-01-13", None, None),
    ("13-01-26", False, None, False, "2026-01-13", None, None),
    ("13/01/206", False, None, False, "2026-01-13", None, None),
    ("13/01/95", False, None, False, "2095-01-13", "implausible_year", None),
    ("2026-01-13 08:30", False, None, False, "2026-01-13", None, None),
    (f"{NBSP}2026-01-13{BOM}", False, None, False, "2026-01-13", None, None),
    ("13/14/2026", False, None, False, None, "month_first", "14/13/2026"),
    ("45/01/206", False, None, False, None, "short_year", "45/01/2006"),
    ("45/01/2026", False, None, False, None, "bad_day_month", None),
    ("2026-13-45", False, None, False, None, "unreadable", None),
    ("31/02/2026", False, None, False, None, "bad_day_month", None),
    ("N/A", False, None, False, None, "unreadable", None),
    (None, False, "46035", True, None, "missing_recoverable", "13/01/2026"),
    ("   ", False, "pendiente", False, None, "missing_base_unreadable", None),
    (None, False, None, False, None, "missing_both", None),
]


@pytest.fixture(scope="module")
def m_rows(spark):
    rows = [dict(distributor="GDO", executed_raw=m, executed_is_number=mn, base_raw=n, base_is_number=nn)
            for m, mn, n, nn, *_ in M_CASES]
    return sheet_rows(spark, rows)


def test_execution_dates_repair(m_rows):
    got = {r.source_row: r.executed_on for r in conform.repair_dates(m_rows).collect()}
    for i, case in enumerate(M_CASES, start=2):
        want = None if case[4] is None else dt.date.fromisoformat(case[4])
        assert got[i] == want, case


def test_execution_date_issues(m_rows):
    got = {r.source_row: r for r in quality.audit_execution_dates(m_rows).collect()}
    for i, case in enumerate(M_CASES, start=2):
        if case[5] is None:
            assert i not in got, case
            continue
        r = got[i]
        assert (r.column, r.issue, r.suggestion) == ("M", case[5], case[6]), case
        if case[5] == "implausible_year":
            assert r.bad_year == int(case[4][:4])
        if case[5].startswith("missing"):
            assert r.value == "(vacia)"


def test_sale_date_issues(spark):
    rows = sheet_rows(spark, [
        dict(distributor="GDO", sold_on_raw="pendiente"),
        dict(distributor="GDO", sold_on_raw="N/A"),
        dict(distributor="GDO", sold_on_raw="45/01/2026"),
        dict(distributor="GDO", sold_on_raw="03/09/206"),
        dict(distributor="GDO", sold_on_raw="01/01/1980"),
        dict(distributor="GDO", sold_on_raw="pendiente", sold_is_number=True),
        dict(distributor="GDO", sold_on_raw="12 / 5"),
    ])
    got = {r.source_row: (r.issue, r.suggestion, r.bad_year) for r in quality.audit_sale_dates(rows).collect()}
    assert got == {4: ("unreadable", None, None), 6: ("implausible_year", None, 1980),
                   7: ("unreadable", None, None), 8: ("unreadable", None, None)}


def test_audit_skips_rows_blank_in_a_m_n_o(spark):
    rows = sheet_rows(spark, [dict(contract="C-1", month_label="ENERO"), dict(distributor=" ")])
    assert quality.audit_dates(rows).count() == 0


def test_bound_years(spark):
    cells = ["2026", " 2026.9 ", "206", "abc", "-2026", "2035.99", "2036", "1900", "1e3", "", None]
    want = [2026, 2026, None, None, None, 2035, None, 1900, None, None, None]
    rows = sheet_rows(spark, [dict(year_raw=c) for c in cells])
    got = [r.report_year for r in conform.bound_years(rows).orderBy("source_row").collect()]
    assert got == want


def test_clean_text_and_keys(spark):
    rows = sheet_rows(spark, [
        dict(distributor=f"{NBSP} efigás{BOM}", status="cancelada  +\tventa", month_label="  "),
        dict(distributor="\t", insurer="Seguros  Alfa "),
    ])
    clean = conform.clean_text(rows).orderBy("source_row").collect()
    assert clean[0].distributor == "efigás" and clean[0].month_label is None and clean[1].distributor is None
    assert clean[0].status == "cancelada  +\tventa"
    keys = conform.normalize_keys(rows).orderBy("source_row").collect()
    assert keys[0].distributor_key == "EFIGÁS" and keys[0].status_key == "CANCELADA + VENTA"
    assert keys[0].month_key is None and keys[1].insurer_key == "SEGUROS ALFA"
    # Keys are fixed points of the rule, and cleaning twice changes nothing.
    again = conform.clean_text(conform.clean_text(rows)).orderBy("source_row").collect()
    assert again == clean


def test_drop_blank_rows_keeps_repeats(spark):
    rows = sheet_rows(spark, [dict(), dict(distributor=f"{NBSP}{BOM} "), dict(contract="1"), dict(contract="1")])
    kept = conform.drop_blank_rows(rows)
    assert kept.count() == 2
    assert conform.drop_blank_rows(kept).count() == 2


def test_conform_feed_fallbacks(spark):
    rows = sheet_rows(spark, [
        dict(distributor="GDO", executed_raw="13/01/2026", base_raw=None, month_label=None, sold_on_raw="  "),
        dict(distributor="GDO", executed_raw=" 46035", executed_is_number=True, base_raw="x", month_label="enero"),
    ])
    out = conform.conform_feed(rows).orderBy("source_row").collect()
    assert out[0].base_raw == "13/01/2026" and out[0].month_key == "ENERO" and out[0].sold_on_raw == ""
    assert out[1].base_raw == "x" and out[1].executed_on == dt.date(2026, 1, 13)
