"""Load jobs: publication is atomic, slices and files are replaced exactly, reruns are stable."""

from __future__ import annotations

import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from builders import facts, golden_facts, sheet_rows
from testdata_paths import data_root
from oracle import duckdb_rows, normalized
from retentio import schema as S
from retentio.operators import conform, quality
from retentio.plans import loads
from retentio.session import scratch_path
from retentio.sources.published import FILE_PARTS, OPEN_FILES, file_part, one_part, replace_table
from retentio.sources.tables import base_sheet_rows

CONTENT = [c for c in S.FACT_COLUMNS if c not in ("call_id", "loaded_at")]


def _content(df):
    return normalized(tuple(r) for r in df.select(*CONTENT).collect())


@pytest.fixture()
def table(spark):
    return loads.new_table(spark, "test-facts")


@pytest.fixture()
def backup(spark):
    return loads.new_table(spark, "test-backup", one_part())


def _files(table):
    """The files that a table's rows lie in."""
    return set(table.read().inputFiles())


def test_refresh_publishes_the_conformed_feed(spark, table, small_tables):
    out = loads.refresh(spark, base_sheet_rows(spark, small_tables), table)
    got = normalized(tuple(r) for r in out.select(*CONTENT).collect())
    want = normalized(duckdb_rows(loads.CONFORMED_FEED_SQL, small_tables)[1])
    assert got == want
    assert out.select("call_id").distinct().count() == out.count()


def test_a_write_keeps_a_file_open_for_every_part(spark, table):
    # Tasks that may open fewer files than there are parts sort all their rows first, and spill them.
    @F.udf("string")
    def open_files():
        return TaskContext.get().getLocalProperty(OPEN_FILES)

    before = spark.conf.get(OPEN_FILES)
    rows = replace_table(table, golden_facts(spark).withColumn("agent", open_files()))
    assert {int(r.agent or 0) > FILE_PARTS + 1 for r in rows.select("agent").collect()} == {True}
    assert spark.conf.get(OPEN_FILES) == before


def test_failed_load_keeps_the_previous_table(spark, table):
    first = sheet_rows(spark, [dict(distributor="GDO", executed_raw="01/02/2026")])
    loads.refresh(spark, first, table)
    before = _content(table.read())
    broken = first.withColumn("distributor", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        loads.refresh(spark, broken, table)
    assert _content(table.read()) == before
    assert loads.refresh(spark, first.limit(0), table).count() == 0


def test_a_lost_row_stops_the_load(spark, table, monkeypatch):
    rows = sheet_rows(spark, [dict(contract="1"), dict(contract="2"), dict()])
    loads.refresh(spark, rows, table)
    whole = conform.conform_feed
    monkeypatch.setattr(conform, "conform_feed", lambda rows, *a, **k: whole(rows, *a, **k).filter("contract = '1'"))
    with pytest.raises(loads.ReconcileError, match="2 non-blank rows, 1"):
        loads.refresh(spark, rows, table)
    assert table.read().count() == 2


def test_reconcile_flags_a_mismatch(spark):
    rows = sheet_rows(spark, [dict(contract="1"), dict(), dict(contract="2")])
    r = quality.reconcile_load(rows, golden_facts(spark)).first()
    assert (r.source_rows, r.loaded_rows, r.matched) == (2, 12, False)
    with pytest.raises(quality.LoadMismatchError, match="2 non-blank rows.*12"):
        quality.reconcile_or_fail(rows, golden_facts(spark))


def test_restoring_a_slice(spark, table, backup):
    rows = [dict(call_id=9, distributor_key="GDO", source_file="a"), dict(call_id=8, distributor_key="GDO", source_file="a"),
            dict(call_id=1, distributor_key="CEO", source_file="a"), dict(call_id=2, source_file="b")]
    replace_table(table, facts(spark, rows))
    with pytest.raises(loads.NoBackupError):
        loads.restore_slice(spark, table, backup)
    assert table.read().count() == 4
    loads.snapshot(table.read(), backup)
    # Since then the distributor lost its rows, and another got one whose id was theirs.
    replace_table(table, facts(spark, [*rows[2:], dict(call_id=9, source_file="c", contract="later")]))
    restored = [(r.call_id, r.contract) for r in loads.restore_slice(spark, table, backup).collect()]
    assert sorted(restored)[:4] == [(1, None), (2, None), (8, None), (9, None)]
    assert len(restored) == 5 and restored.count((9, None)) == 1 and max(restored)[1] == "later"
    assert sorted((r.call_id, r.contract) for r in loads.restore_slice(spark, table, backup).collect()) == sorted(restored)
    loads.snapshot(table.read().limit(0), backup)
    assert loads.restore_slice(spark, table, backup).filter("distributor_key = 'GDO'").count() == 0  # an empty backup is one


def test_merge_files_writes_only_the_parts_of_delivered_files(spark, table):
    old = [dict(source_file="a.xlsx", contract="old-a1"), dict(source_file="a.xlsx", contract="old-a2", distributor_key="GDO")]
    old += [dict(source_file=f"{k}.xlsx", contract=f"keep-{k}") for k in range(40)]
    replace_table(table, facts(spark, old))
    files = _files(table)
    delivery = sheet_rows(spark, [dict(contract="new-a1"), dict()], source_file="a.xlsx")
    out = loads.merge_files(spark, table, delivery)
    want = sorted([("a.xlsx", "new-a1")] + [(f"{k}.xlsx", f"keep-{k}") for k in range(40)])
    assert sorted((r.source_file, r.contract) for r in out.collect()) == want
    gone = files - _files(table)
    assert {f.split("part=")[1].split("/")[0] for f in gone} == {"GDO", *(r[0] for r in delivery.select(file_part()).distinct().collect())}
    again = loads.merge_files(spark, table, delivery)
    assert sorted((r.source_file, r.contract) for r in again.collect()) == want
    # A file that now holds only blank rows disappears.
    emptied = loads.merge_files(spark, table, sheet_rows(spark, [dict()], source_file="a.xlsx"))
    assert sorted(r.source_file for r in emptied.collect()) == sorted(f"{k}.xlsx" for k in range(40))


def test_merge_files_does_not_shuffle_the_other_rows(spark, table, monkeypatch):
    replace_table(table, facts(spark, [dict(source_file="a.xlsx", contract="1"), dict(source_file="b.xlsx", contract="2")]))
    plans, write = [], type(table).write
    monkeypatch.setattr(type(table), "write", lambda self, rows: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or write(self, rows))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the delivery were large
    try:
        out = loads.merge_files(spark, table, sheet_rows(spark, [dict(source_file="a.xlsx", contract="3")]))
        assert sorted(r.contract for r in out.collect()) == ["2", "3"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_csv_files_load_without_their_bad_records(spark, table, tmp_path):
    cells = ["GDO", "", 'say "hi", twice\nplease', " C-1 "] + [""] * 8 + ["46035", "01/02/2026"] + [""] * 6
    quoted = ['"' + c.replace('"', '""') + '"' for c in cells]
    folder = tmp_path / "año 1+2"  # spaces, signs and accents stay in the names
    folder.mkdir()
    (folder / "a b.csv").write_text("\n".join([",".join(S.MAIN_FEED_CELLS), ",".join(quoted), "too,short", "," * 19,
                                               ",".join(quoted + ["x"]), ",".join(["CEO"] + [""] * 19)]) + "\n")
    (folder / "empty.csv").write_text(",".join(S.MAIN_FEED_CELLS) + "\n")
    rejects = str(tmp_path / "rejects")
    rows = {r.source_row: r for r in loads.load_csv_files(spark, str(tmp_path), table, rejects).collect()}
    assert set(rows) == {2, 6} and {r.source_file for r in rows.values()} == {"año 1+2/a b.csv"}
    assert (rows[2].intake_medium, rows[2].contract, rows[2].executed_on) == ('say "hi", twice\nplease', "C-1", None)
    bad = {r.source_row: r.text for r in spark.read.parquet(rejects).collect()}
    assert set(bad) == {3, 5} and bad[3] == "too,short" and bad[5] == ",".join(quoted + ["x"])


def test_snapshot_replaces_the_previous_backup(spark, backup):
    f = golden_facts(spark)
    loads.snapshot(f, backup, "CEO")
    rows, count = loads.snapshot(f, backup, " gdo ")
    assert count == 3 and sorted(r.call_id for r in rows.collect()) == [1, 2, 3]


def test_conform_feed_has_fact_columns(spark):
    rows = sheet_rows(spark, [dict(distributor="x")])
    assert tuple(conform.conform_feed(rows).columns) == S.CONFORMED_COLUMNS


def test_data_root_is_configured():
    assert os.path.isdir(os.path.join(data_root(), "sf0.001"))


def test_corrections_csv_round_trip(spark, small_tables):
    from retentio import schema as S
    from retentio.plans import audits
    from retentio.sources.tables import sheet_headers

    out = scratch_path(spark, "test-audit")
    run = audits.run_audit(base_sheet_rows(spark, small_tables), sheet_headers(spark, small_tables), out)
    back = spark.read.schema(S.AUDIT_ISSUE).option("header", True).csv(f"{out}/corrections")
    assert back.count() == run.issues.count()
    first = back.orderBy("source_file", "source_row", "column").select("source_file", "source_row").first()
    assert tuple(first) == tuple(run.issues.orderBy("source_file", "source_row", "column")
                                 .select("source_file", "source_row").first())
