"""Loading jobs and the conform reports that preview them.

Every job writes new files first and checks them there; only then does the table move to them (see
:mod:`retentio.sources.published`), so a job that fails leaves the table as it was.

* ``refresh`` replaces the whole fact table with the conformed main feed; ``load_workbooks`` and ``load_csv_files`` do so
  straight from delivered files;
* ``replace_slice`` backs up one distributor's rows, then swaps them for the mapped correction sheets;
  ``correct_from_workbooks`` reads those sheets from delivered workbooks, and ``restore_slice`` undoes a correction;
* ``merge_files`` replaces the rows of re-delivered workbooks file by file.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retentio import schema as S
from retentio.operators import conform, quality, replacements
from retentio.operators.conform import all_cells_blank
from retentio.operators.shared import materialize
from retentio.plans.sql import (
    MAIN_CELLS, blank, clean, coerce, key, repair, strip, year_cell,
)
from retentio.rules import DEFAULT_RULES, Rules
from retentio.session import scratch_path
from retentio.sources import deliveries, workbooks
from retentio.sources.published import PublishedTable, file_part, one_part, replace_table
from retentio.sources.tables import base_sheet_rows, call_facts, inbound_sheet_rows, outbound_sheet_rows

log = logging.getLogger(__name__)


class ReconcileError(RuntimeError):
    """Written rows differ from the rows the source says should be there."""


class NoBackupError(RuntimeError):
    """There is no backup to restore."""


# ---------------------------------------------------------------- building blocks

def _load_time(spark: SparkSession) -> Column:
    """One load timestamp for a whole job, fixed when the job starts."""
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def with_new_ids(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Give rows call ids above every existing id (unique, not dense)."""
    top = existing.select(F.coalesce(F.max("call_id"), F.lit(0)).cast("long")).scalar()
    return rows.withColumn("call_id", top + F.lit(1) + F.monotonically_increasing_id())


def refresh(spark: SparkSession, sheet_rows: DataFrame, table: PublishedTable, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the fact table with the conformed main feed; fail (keeping the old table) on a count mismatch.

    Non-blank source rows, written rows and date anomalies are counted while the rows are written, so the source is read
    once. Anomalies only warn.
    """
    source, loaded = Observation(), Observation()
    counted = sheet_rows.observe(source, F.count_if(~all_cells_blank()).alias("rows"))
    conformed = conform.conform_feed(counted, rules, loaded_at=_load_time(spark))
    anomalies = quality.date_anomalies(rules)
    draft = table.write(conformed.withColumn("call_id", F.monotonically_increasing_id() + 1).observe(loaded, *anomalies))
    log.info("load reconciliation: %d non-blank source rows, %d written", source.get["rows"], draft.rows)
    if source.get["rows"] != draft.rows:
        raise ReconcileError(f"source has {source.get['rows']} non-blank rows, {draft.rows} were written")
    if any(loaded.get.values()):
        log.warning("date anomalies after load: %s", loaded.get)
    table.publish(draft)
    return table.read()


def load_workbooks(spark: SparkSession, folder: str, table: PublishedTable, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the fact table with the main sheets of all workbooks in ``folder``.

    A workbook without that sheet stops the load, and the old table stays.
    """
    scanned = workbooks.scan_workbooks(spark, folder, {rules.main_sheet: ()})
    return refresh(spark, workbooks.main_feed_rows(scanned, rules), table, rules)


def load_csv_files(spark: SparkSession, folder: str, table: PublishedTable, rejects: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the fact table with the main-feed CSV files in ``folder``.

    Records with more or fewer than twenty cells are written to ``rejects`` with their file, place and text; all others are
    loaded.
    """
    records = materialize(deliveries.csv_records(spark, folder))
    bad = deliveries.bad_records(records)
    bad.write.parquet(rejects)
    log.info("records set aside: %d, in %s", spark.read.schema(bad.schema).parquet(rejects).count(), rejects)
    return refresh(spark, deliveries.good_rows(records), table, rules)


def snapshot(facts: DataFrame, backup: PublishedTable, distributor: str = "GDO") -> tuple[DataFrame, int]:
    """Replace the backup table with one distributor's rows; returns (rows, count)."""
    d = distributor.strip().upper()
    draft = backup.write(facts.filter(F.col("distributor_key") == F.lit(d)))
    backup.publish(draft)
    return backup.read(), draft.rows


def replace_slice(spark: SparkSession, table: PublishedTable, backup: PublishedTable, inbound: DataFrame, outbound: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Back up the correction distributor's rows, then replace them with the mapped correction sheets.

    That distributor's rows are a part of their own, so nothing else is written.
    """
    d = rules.replacement_distributor
    current = table.read()
    sheets = Observation()
    mapped = replacements.map_replacement_feeds(inbound, outbound, rules).withColumn("loaded_at", _load_time(spark))
    draft = table.write(with_new_ids(mapped.observe(sheets, F.count(F.lit(1)).alias("rows")), current))
    if draft.rows != sheets.get["rows"] or draft.parts - {d}:
        raise ReconcileError(f"slice {d}: the sheets have {sheets.get['rows']} rows, {draft.rows} were written")
    snapshot(table.read({d}), backup, d)
    table.publish(draft, {d})
    for row in quality.validate_slice(table.read(), d).toLocalIterator():
        log.info("slice %s after the change: %s %s: %d", d, row.measure, row.value, row.calls)
    return table.read()


def correct_from_workbooks(spark: SparkSession, folder: str, table: PublishedTable, backup: PublishedTable,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the correction distributor's rows with the correction workbooks in ``folder``.

    A workbook that lacks one of the two sheets, or a header that the mapping needs, stops the job before anything is
    written.
    """
    needed = {rules.inbound_sheet: tuple(replacements.INBOUND_MAP.values()),
              rules.outbound_sheet: tuple(replacements.OUTBOUND_MAP.values())}
    scanned = materialize(workbooks.scan_workbooks(spark, folder, needed).filter(F.col("sheet_name").isin(list(needed))))
    inbound, outbound = (workbooks.named_rows(scanned, sheet, columns) for sheet, columns in (
        (rules.inbound_sheet, S.INBOUND_CELLS), (rules.outbound_sheet, S.OUTBOUND_CELLS)))
    return replace_slice(spark, table, backup, inbound, outbound, rules)


def restore_slice(spark: SparkSession, table: PublishedTable, backup: PublishedTable, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Put the backed-up rows of the correction distributor back in place of its present ones.

    They keep their ids. Another row that meanwhile got one of these ids gets a new one; only then are parts besides the
    distributor's written. The backup stays, so a second restore changes nothing.
    """
    d = rules.replacement_distributor
    saved = backup.read()
    if not backup.is_published():
        raise NoBackupError(f"there is no backup of {d}")
    others = table.read(table.parts() - {d})
    taken = others.join(saved.select("call_id"), "call_id", "left_semi")
    moved = {r[0] for r in taken.select(table.part).distinct().collect()}  # at most as many as the table has parts
    draft = saved
    if moved:
        kept = table.read(moved)
        free = with_new_ids(kept.join(saved.select("call_id"), "call_id", "left_semi"), table.read().unionByName(saved))
        draft = saved.unionByName(kept.join(saved.select("call_id"), "call_id", "left_anti")).unionByName(free)
    draft = table.write(draft)
    restored = table.read_draft(draft).filter(F.col("distributor_key") == d).count()
    if restored != saved.count():
        raise ReconcileError(f"slice {d}: the backup has {saved.count()} rows, {restored} were written")
    table.publish(draft, moved | {d})
    return table.read()


def merge_files(spark: SparkSession, table: PublishedTable, sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace, per delivered workbook, every earlier row of that file with its conformed rows.

    Only the parts of the delivered files are written again, and the corrected distributor's if it has or gets rows of
    them. The list of these parts is bounded by their number in the table. The names of the delivered files go to every task,
    so that the other rows of these parts are not shuffled.
    """
    d = rules.replacement_distributor
    current = table.read()
    expected = materialize(sheet_rows.groupBy("source_file").agg(F.count_if(~all_cells_blank()).alias("want")))
    delivered = F.broadcast(expected.select("source_file"))
    conformed = conform.conform_feed(sheet_rows, rules, loaded_at=_load_time(spark))
    touched = {r[0] for r in delivered.select(file_part()).distinct().collect()}
    if not (table.read({d}).join(delivered, "source_file", "left_semi").isEmpty()
            and conformed.filter(F.col("distributor_key") == d).isEmpty()):
        touched.add(d)
    rest = table.read(touched).join(delivered, "source_file", "left_anti")
    draft = table.write(rest.unionByName(with_new_ids(conformed, current)))
    got = table.read_draft(draft).groupBy("source_file").agg(F.count(F.lit(1)).alias("got"))
    bad = (expected.join(got, "source_file", "left").filter(F.col("want") != F.coalesce("got", F.lit(0))).limit(5).collect())
    if bad:
        raise ReconcileError(f"per-file counts differ, e.g. {[r.asDict() for r in bad]}")
    table.publish(draft, touched)
    return table.read()


# ---------------------------------------------------------------- conform reports

def drop_blank_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Main-feed sheet rows without the all-blank ones."""
    return conform.drop_blank_rows(base_sheet_rows(spark, tables))


_SHEET_COLS = "source_file, source_row, " + ", ".join(MAIN_CELLS) + ", executed_is_number, base_is_number, sold_is_number"
ALL_BLANK_SQL = " AND ".join(blank(c) for c in MAIN_CELLS)
DROP_BLANK_ROWS_SQL = f"SELECT {_SHEET_COLS} FROM base_sheet_rows WHERE NOT ({ALL_BLANK_SQL})"


def clean_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main-feed sheet rows with every cell trimmed and blanks as NULL."""
    return conform.clean_text(base_sheet_rows(spark, tables))


CLEAN_TEXT_SQL = ("SELECT source_file, source_row, " + ", ".join(f"{clean(c)} AS {c}" for c in MAIN_CELLS)
                  + ", executed_is_number, base_is_number, sold_is_number FROM base_sheet_rows")


def normalize_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The seven grouping keys of every main-feed sheet row."""
    return conform.normalize_keys(base_sheet_rows(spark, tables))


_KEY_SOURCES = (("distributor_key", "distributor"), ("insurer_key", "insurer"), ("channel_key", "channel"),
                ("desk_key", "desk"), ("status_key", "status"), ("month_key", "month_label"),
                ("classification_key", "classification"))
NORMALIZE_KEYS_SQL = ("SELECT source_file, source_row, " + ", ".join(f"{key(s)} AS {k}" for k, s in _KEY_SOURCES)
                      + " FROM base_sheet_rows")


def repair_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Execution and sale dates of every main-feed sheet row by the repair cascade."""
    return conform.repair_dates(base_sheet_rows(spark, tables))


REPAIR_DATES_SQL = (f"SELECT source_file, source_row, {repair('executed_raw', 'executed_is_number')} AS executed_on, "
                    f"{repair('sold_on_raw', 'sold_is_number')} AS sold_on FROM base_sheet_rows")


def bound_years(spark: SparkSession, tables: str) -> DataFrame:
    """Typed year of every main-feed sheet row, kept inside 1900-2035."""
    return conform.bound_years(base_sheet_rows(spark, tables))


BOUND_YEARS_SQL = f"SELECT source_file, source_row, {year_cell('year_raw')} AS report_year FROM base_sheet_rows"


def coerce_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Execution and sale dates of both correction sheets, ISO text only."""
    return replacements.coerce_dates(inbound_sheet_rows(spark, tables), outbound_sheet_rows(spark, tables))


COERCE_DATES_SQL = f"""SELECT source_file, source_row, 'INBOUND' AS desk, {coerce('fecha_de_llamada')} AS executed_on,
       {coerce('fecha_venta')} AS sold_on FROM inbound_sheet_rows
UNION ALL
SELECT source_file, source_row, 'OUTBOUND', {coerce('fecha_ejecucion')}, {coerce('fecha_de_venta')}
FROM outbound_sheet_rows"""


def canonical_status(spark: SparkSession, tables: str) -> DataFrame:
    """Canonical outcome of every correction-sheet row."""
    return replacements.canonical_status(inbound_sheet_rows(spark, tables), outbound_sheet_rows(spark, tables))


def _canon(cell: str) -> str:
    k = key(cell)
    return f"""CASE {k}
  WHEN 'RETENIDA' THEN 'RETENIDO' WHEN 'RETENIDO' THEN 'RETENIDO'
  WHEN 'CANCELADA' THEN 'CANCELADO' WHEN 'CANCELADO' THEN 'CANCELADO'
  WHEN 'CANCELADA+VENTA' THEN 'CANCELADO + VENTA' WHEN 'CANCELADO+VENTA' THEN 'CANCELADO + VENTA'
  WHEN 'CANCELADO + VENTA' THEN 'CANCELADO + VENTA'
  WHEN 'CANCELADA+REINTEGRO' THEN 'CANCELADO + REINTEGRO' WHEN 'CANCELADO+REINTEGRO' THEN 'CANCELADO + REINTEGRO'
  WHEN 'CANCELADO + REINTEGRO' THEN 'CANCELADO + REINTEGRO'
  WHEN 'NO HUBO CONTACTO' THEN 'NO CONTACTO' WHEN 'NO CONTACTO' THEN 'NO CONTACTO'
  ELSE {k} END"""


CANONICAL_STATUS_SQL = f"""SELECT source_file, source_row, 'INBOUND' AS desk, {_canon('resultado_final')} AS status
FROM inbound_sheet_rows
UNION ALL
SELECT source_file, source_row, 'OUTBOUND', {_canon('estado')} FROM outbound_sheet_rows"""


def map_replacement_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Both correction sheets mapped onto fact columns and stacked."""
    return replacements.map_replacement_feeds(inbound_sheet_rows(spark, tables), outbound_sheet_rows(spark, tables))


def _mapped_sql(table: str, m: dict, desk: str) -> str:
    status = _canon(m["status"])
    month = key(m["month_label"])
    classification = key(m["classification"])
    return f"""SELECT source_file, source_row, 'GDO' AS distributor, {m['insurer']} AS insurer,
  {m['intake_medium']} AS intake_medium, {m['contract']} AS contract, {m['locality']} AS locality,
  {m['agent']} AS agent, {m['channel']} AS channel, {m['product']} AS product, {m['contact_type']} AS contact_type,
  {status} AS status, {m['sub_type']} AS sub_type, {m['reason']} AS reason, {coerce(m['executed'])} AS executed_on,
  {m['executed']} AS base_raw, {coerce(m['sold'])} AS sold_on, {m['sold']} AS sold_on_raw, {m['seller']} AS seller,
  {month} AS month_label, '{desk}' AS desk, 2026 AS report_year, {classification} AS classification,
  'GDO' AS distributor_key, {key(m['insurer'])} AS insurer_key, {key(m['channel'])} AS channel_key,
  '{desk}' AS desk_key, {key(status)} AS status_key, {key(month)} AS month_key,
  {key(classification)} AS classification_key
FROM {table}"""


MAP_REPLACEMENT_FEEDS_SQL = (_mapped_sql("inbound_sheet_rows", replacements.INBOUND_MAP, "INBOUND")
                             + "\nUNION ALL\n"
                             + _mapped_sql("outbound_sheet_rows", replacements.OUTBOUND_MAP, "OUTBOUND"))

# The conformed fact rows of the main feed, without call id and load time.
CONFORMED_FEED_SQL = f"""SELECT source_file, source_row,
  {', '.join(f'{clean(c)} AS {c}' for c in MAIN_CELLS[:12])},
  {repair('executed_raw', 'executed_is_number')} AS executed_on,
  coalesce({clean('base_raw')}, executed_raw) AS base_raw,
  {repair('sold_on_raw', 'sold_is_number')} AS sold_on, {strip('sold_on_raw')} AS sold_on_raw,
  {clean('seller')} AS seller, {clean('month_label')} AS month_label, {clean('desk')} AS desk,
  {year_cell('year_raw')} AS report_year, {clean('classification')} AS classification,
  {key('distributor')} AS distributor_key, {key('insurer')} AS insurer_key, {key('channel')} AS channel_key,
  {key('desk')} AS desk_key, {key('status')} AS status_key,
  coalesce({key('month_label')}, ['ENERO','FEBRERO','MARZO','ABRIL','MAYO','JUNIO','JULIO','AGOSTO','SEPTIEMBRE',
           'OCTUBRE','NOVIEMBRE','DICIEMBRE'][month({repair('executed_raw', 'executed_is_number')})]) AS month_key,
  {key('classification')} AS classification_key
FROM base_sheet_rows WHERE NOT ({ALL_BLANK_SQL})"""


# ---------------------------------------------------------------- job runs over a tables folder

def new_table(spark: SparkSession, purpose: str, part: Column | None = None) -> PublishedTable:
    """A fresh, empty table of facts."""
    folder = scratch_path(spark, purpose)
    return PublishedTable(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder, part=part)


def loaded_facts(spark: SparkSession, folder: str) -> PublishedTable:
    """The fact table of a tables folder, published under a fresh name so that a job can change it."""
    table = new_table(spark, "facts")
    replace_table(table, call_facts(spark, folder))
    return table


def refresh_main_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full refresh of a new fact table from the main feed; returns the published table."""
    out = refresh(spark, base_sheet_rows(spark, tables), new_table(spark, "facts"))
    return out.select(*S.CONFORMED_COLUMNS)


def snapshot_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Back up distributor GDO's fact rows to a fresh backup table; returns the backup."""
    rows, count = snapshot(call_facts(spark, tables), new_table(spark, "backup", one_part()), "GDO")
    log.info("backed up %d rows", count)
    return rows


SNAPSHOT_SLICE_SQL = "SELECT * FROM call_facts WHERE distributor_key = 'GDO'"


def replace_distributor_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Replace GDO's rows of the fact table with the correction sheets; returns the new table."""
    return replace_slice(spark, loaded_facts(spark, tables), new_table(spark, "backup", one_part()),
                         inbound_sheet_rows(spark, tables), outbound_sheet_rows(spark, tables))


def replace_source_files(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the delivered main-feed workbooks into the fact table, file by file; returns the new table."""
    return merge_files(spark, loaded_facts(spark, tables), base_sheet_rows(spark, tables))
