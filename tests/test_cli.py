"""Reports from the command line, with the selection that the options ask for."""

from __future__ import annotations

import pytest

from oracle import normalized
from retentio import cli
from retentio.operators import kpis
from retentio.operators.filters import FilterSpec
from retentio.sources.tables import call_facts


def test_options_filter_a_report(spark, small_tables, tmp_path):
    out = str(tmp_path / "kpis")
    cli.main(["filtered_monthly_kpis", small_tables, "--output", out, "--format", "parquet", "--distributor", "ceo", "GDO",
              "--from", "2026-01-01", "--search", "a"])
    spec = FilterSpec("2026-01-01", distributors=("CEO", "GDO"), search="a")
    want = kpis.monthly_kpis(call_facts(spark, small_tables), spec)
    got = spark.read.parquet(out)
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect())) and got.count() > 0


def test_reports_without_a_selection_refuse_options(small_tables):
    with pytest.raises(SystemExit):
        cli.main(["audit_headers", small_tables, "--month", "ENERO"])
