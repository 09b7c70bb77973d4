"""Audit and profiling reports over delivered sheets and the loaded fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import quality
from retentio.operators.shared import materialize
from retentio.rules import DEFAULT_RULES, Rules
from retentio.session import scratch_path
from retentio.plans.sql import ALL_BLANK, blank, repair, strip
from retentio.sources.tables import base_sheet_rows, call_facts, sheet_headers

# The twenty expected main-feed headers as a SQL VALUES list (position, header).
_EXPECTED = ", ".join(
    f"({i + 1}, '{h}')" for i, h in enumerate((
        "DISTRIBUIDORA", "ASEGURADORA", "MEDIO DE RECEPCION", "CONTRATO", "LOCALIDAD", "OPERADOR", "CANAL",
        "PRODUCTO", "TIPO DE CONTACTO", "ESTADO", "SUBTIPIFICACION", "MOTIVO", "FECHA DE EJECUCION", "BASE",
        "fecha de venta", "asesor de venta", "Mes", "Cabina", "AÑO", "CLASIFICACION")))


def audit_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Each main-feed workbook's twenty headers against the expected ones."""
    return quality.audit_headers(sheet_headers(spark, tables))


AUDIT_HEADERS_SQL = f"""WITH files AS (
  SELECT source_file, bool_or(sheet_name = 'Base') AS sheet_present FROM sheet_headers GROUP BY source_file
  HAVING NOT bool_or(sheet_name IN ('GESTIÓN INBOUND', 'OUT'))),
expected(position, expected) AS (VALUES {_EXPECTED}),
found AS (SELECT DISTINCT source_file, position, nullif({strip('header')}, '') AS found FROM sheet_headers
          WHERE sheet_name = 'Base')
SELECT f.source_file, CAST(e.position AS INTEGER) AS position, e.expected, h.found,
       coalesce(upper(h.found) = upper(e.expected), false) AS matches, f.sheet_present
FROM files f CROSS JOIN expected e LEFT JOIN found h ON h.source_file = f.source_file AND h.position = e.position"""

_AUDITED = f"NOT ({blank('distributor')} AND {blank('executed_raw')} AND {blank('base_raw')} AND {blank('sold_on_raw')})"
_M = strip("executed_raw")
_O = strip("sold_on_raw")
_SLASHED = r"'^(\d{1,2})/(\d{1,2})/(\d{4})$'"
_SHORT = r"'^(\d{1,2})[/-](\d{1,2})[/-](\d{3})$'"
_LIKE_DATE = r"'\d{1,4}[\t\n\x{0B}\f\r\x{85}\p{Z}\x{FEFF}]*[/-][\t\n\x{0B}\f\r\x{85}\p{Z}\x{FEFF}]*\d{1,2}'"


def _short_fix(s: str) -> str:
    a, b, y = (f"regexp_extract({s}, {_SHORT}, {k})" for k in (1, 2, 3))
    return (f"CASE WHEN regexp_matches({s}, {_SHORT}) THEN lpad({a}, 2, '0') || '/' || lpad({b}, 2, '0') || '/' "
            f"|| substr({y}, 1, 1) || '0' || substr({y}, 2, 2) END")


def audit_execution_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Every unreadable, missing or implausible execution date of the main feed."""
    return quality.audit_execution_dates(base_sheet_rows(spark, tables))


_MB = f"regexp_extract({_M}, {_SLASHED}, 2)"
_MA = f"regexp_extract({_M}, {_SLASHED}, 1)"
_MY = f"regexp_extract({_M}, {_SLASHED}, 3)"
AUDIT_EXECUTION_DATES_SQL = f"""WITH r AS (
  SELECT *, {repair('executed_raw', 'executed_is_number')} AS m_date, {repair('base_raw', 'base_is_number')} AS n_date,
         {_M} AS m, {blank('executed_raw')} AS m_blank, {blank('base_raw')} AS n_blank
  FROM base_sheet_rows WHERE {_AUDITED}),
i AS (
  SELECT *,
    CASE WHEN m_blank AND n_date IS NOT NULL THEN 'missing_recoverable'
         WHEN m_blank AND NOT n_blank THEN 'missing_base_unreadable'
         WHEN m_blank THEN 'missing_both'
         WHEN m_date IS NULL AND regexp_matches(m, {_SLASHED}) AND TRY_CAST({_MB} AS INTEGER) > 12 THEN 'month_first'
         WHEN m_date IS NULL AND regexp_matches(m, {_SHORT}) THEN 'short_year'
         WHEN m_date IS NULL AND regexp_matches(m, {_SLASHED}) THEN 'bad_day_month'
         WHEN m_date IS NULL THEN 'unreadable'
         WHEN year(m_date) < 1990 OR year(m_date) > 2030 THEN 'implausible_year' END AS issue
  FROM r)
SELECT source_file, source_row, 'M' AS "column", distributor, contract, month_label, issue,
  CAST(CASE WHEN issue = 'implausible_year' THEN year(m_date) END AS INTEGER) AS bad_year,
  CASE WHEN m_blank THEN '(vacia)' ELSE m END AS value,
  CASE WHEN issue = 'missing_recoverable' THEN strftime(n_date, '%d/%m/%Y')
       WHEN issue = 'month_first' THEN lpad({_MB}, 2, '0') || '/' || lpad({_MA}, 2, '0') || '/' || {_MY}
       WHEN issue = 'short_year' THEN {_short_fix('m')} END AS suggestion,
  CASE WHEN NOT n_blank THEN 'BASE=' || {strip('base_raw')} END AS note
FROM i WHERE issue IS NOT NULL"""


def audit_sale_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Sale dates that look like dates but do not read, or read with an implausible year."""
    return quality.audit_sale_dates(base_sheet_rows(spark, tables))


AUDIT_SALE_DATES_SQL = f"""WITH r AS (
  SELECT *, {repair('sold_on_raw', 'sold_is_number')} AS o_date, {_O} AS o, {blank('sold_on_raw')} AS o_blank
  FROM base_sheet_rows WHERE {_AUDITED}),
i AS (
  SELECT *,
    CASE WHEN NOT o_blank AND o_date IS NULL
              AND (coalesce(sold_is_number, false) OR coalesce(regexp_matches(o, {_LIKE_DATE}), false))
           THEN 'unreadable'
         WHEN o_date IS NOT NULL AND (year(o_date) < 1990 OR year(o_date) > 2030) THEN 'implausible_year' END AS issue
  FROM r)
SELECT source_file, source_row, 'O' AS "column", distributor, contract, month_label, issue,
  CAST(CASE WHEN issue = 'implausible_year' THEN year(o_date) END AS INTEGER) AS bad_year, o AS value,
  CASE WHEN issue = 'unreadable' THEN {_short_fix('o')} END AS suggestion, CAST(NULL AS VARCHAR) AS note
FROM i WHERE issue IS NOT NULL"""


def audit_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Issue counts by column, issue type and bad year."""
    return quality.audit_summary(quality.audit_dates(base_sheet_rows(spark, tables)))


AUDIT_SUMMARY_SQL = f"""SELECT "column", issue, bad_year, CAST(count(*) AS BIGINT) AS issues FROM (
  SELECT * FROM ({AUDIT_EXECUTION_DATES_SQL})
  UNION ALL
  SELECT * FROM ({AUDIT_SALE_DATES_SQL})) GROUP BY ALL"""


log = logging.getLogger(__name__)


@dataclass
class AuditRun:
    """Outputs of one audit run: issues, header comparison, issue counts, files with missing sheets or other headers."""

    issues: DataFrame
    headers: DataFrame
    summary: DataFrame
    faulty_files: DataFrame


def _write_csv(df: DataFrame, path: str) -> None:
    (df.write.mode("errorifexists").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def export_corrections(issues: DataFrame, path: str) -> None:
    """Write audit issues as CSV with a header line, ordered by file, row and column (cells kept as read)."""
    _write_csv(issues.orderBy("source_file", "source_row", "column"), path)


def run_audit(rows: DataFrame, headers: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES) -> AuditRun:
    """Audit delivered workbooks and write three CSV tables under ``out_dir``: ``corrections`` (ordered by file, row,
    column), ``issue_counts``, and ``faulty_files``, which lists the files without the main sheet or with unexpected headers.
    A header mismatch never stops the audit."""
    # Issues are written once to the checkpoint folder: the CSV, the counts and the caller read them there.
    issues = materialize(quality.audit_dates(rows, rules))
    header_check = materialize(quality.audit_headers(headers, rules))
    summary = quality.audit_summary(issues)
    faulty = materialize(
        header_check.groupBy("source_file")
                    .agg(F.bool_and("sheet_present").alias("sheet_present"),
                         F.count_if(F.col("sheet_present") & ~F.col("matches")).alias("headers_differing"))
                    .filter(~F.col("sheet_present") | (F.col("headers_differing") > 0)))
    lacking, differing = faulty.agg(F.count_if(~F.col("sheet_present")), F.count_if("sheet_present")).first()
    if lacking or differing:
        log.warning("%d workbooks have no sheet named %s and give no rows to audit; %d have unexpected headers (see %s)",
                    lacking, rules.main_sheet, differing, f"{out_dir}/faulty_files")
    _write_csv(faulty.orderBy("source_file"), f"{out_dir}/faulty_files")
    export_corrections(issues, f"{out_dir}/corrections")
    _write_csv(summary.orderBy("column", "issue", "bad_year"), f"{out_dir}/issue_counts")
    return AuditRun(issues, header_check, summary, faulty)


def audit_main_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Run the workbook audit into a fresh output folder; returns every issue found."""
    out = scratch_path(spark, "audit")
    run = run_audit(base_sheet_rows(spark, tables), sheet_headers(spark, tables), out)
    return run.issues


AUDIT_MAIN_FEED_SQL = f"""SELECT * FROM ({AUDIT_EXECUTION_DATES_SQL})
UNION ALL
SELECT * FROM ({AUDIT_SALE_DATES_SQL})"""


def workbook_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per main-feed workbook: rows, blank rows, date issues, header match, main sheet."""
    return quality.workbook_quality_report(base_sheet_rows(spark, tables), sheet_headers(spark, tables))


WORKBOOK_QUALITY_REPORT_SQL = f"""WITH skip AS (SELECT DISTINCT source_file FROM sheet_headers
                WHERE sheet_name IN ('GESTIÓN INBOUND','OUT')),
rows AS (SELECT source_file, CAST(count(*) AS BIGINT) AS sheet_rows,
                CAST(count_if({ALL_BLANK}) AS BIGINT) AS blank_rows
         FROM base_sheet_rows WHERE source_file NOT IN (SELECT source_file FROM skip) GROUP BY 1),
iss AS (SELECT source_file, CAST(count_if("column" = 'M') AS BIGINT) AS execution_issues,
               CAST(count_if("column" = 'O') AS BIGINT) AS sale_issues
        FROM ({AUDIT_MAIN_FEED_SQL}) WHERE source_file NOT IN (SELECT source_file FROM skip) GROUP BY 1),
hd AS (SELECT source_file, bool_and(matches) AS headers_ok, bool_or(sheet_present) AS has_base
       FROM ({AUDIT_HEADERS_SQL}) GROUP BY 1),
files AS (SELECT source_file FROM rows UNION SELECT source_file FROM hd)
SELECT f.source_file, coalesce(sheet_rows, 0) AS sheet_rows, coalesce(blank_rows, 0) AS blank_rows,
       coalesce(execution_issues, 0) AS execution_issues, coalesce(sale_issues, 0) AS sale_issues,
       coalesce(headers_ok, false) AS headers_ok, coalesce(has_base, false) AS has_base
FROM files f LEFT JOIN rows USING (source_file) LEFT JOIN iss USING (source_file) LEFT JOIN hd USING (source_file)"""


def load_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, missing and implausible dates and date range of the fact table."""
    return quality.load_profile(call_facts(spark, tables))


LOAD_PROFILE_SQL = """SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(executed_on IS NULL) AS BIGINT) AS missing_executed,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count_if(executed_on IS NULL) AS DOUBLE) / count(*) * 100.0 END
    AS missing_share,
  CAST(count_if(year(executed_on) < 1990 OR year(executed_on) > 2030) AS BIGINT) AS implausible_executed,
  CAST(count_if(year(sold_on) < 1990 OR year(sold_on) > 2030) AS BIGINT) AS implausible_sold,
  min(executed_on) AS first_executed, max(executed_on) AS last_executed
FROM call_facts"""


def reconcile_load(spark: SparkSession, tables: str) -> DataFrame:
    """Non-blank main-feed rows against loaded fact rows."""
    return quality.reconcile_load(base_sheet_rows(spark, tables), call_facts(spark, tables))


RECONCILE_LOAD_SQL = f"""WITH s AS (SELECT CAST(count_if(NOT ({ALL_BLANK})) AS BIGINT) AS source_rows FROM base_sheet_rows),
l AS (SELECT CAST(count(*) AS BIGINT) AS loaded_rows FROM call_facts)
SELECT source_rows, loaded_rows, source_rows = loaded_rows AS matched FROM s, l"""


def validate_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of distributor GDO's rows by desk, stored month and status, with totals."""
    return quality.validate_slice(call_facts(spark, tables), "GDO")


VALIDATE_SLICE_SQL = """WITH s AS (SELECT * FROM call_facts WHERE distributor_key = 'GDO')
SELECT 'slice_total' AS measure, CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS calls FROM s
UNION ALL SELECT 'desk', desk_key, CAST(count(*) AS BIGINT) FROM s GROUP BY desk_key
UNION ALL SELECT 'month', month_key, CAST(count(*) AS BIGINT) FROM s GROUP BY month_key
UNION ALL SELECT 'status', status_key, CAST(count(*) AS BIGINT) FROM s GROUP BY status_key
UNION ALL SELECT 'table_total', NULL, CAST(count(*) AS BIGINT) FROM call_facts"""


def duplicate_call_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows repeating another row's content under a different id or source."""
    return quality.duplicate_call_rows(call_facts(spark, tables))


_CONTENT = ("distributor, insurer, intake_medium, contract, locality, agent, channel, product, contact_type, status, "
            "sub_type, reason, executed_on, base_raw, sold_on, sold_on_raw, seller, month_label, desk, report_year, "
            "classification, distributor_key, insurer_key, channel_key, desk_key, status_key, month_key, "
            "classification_key")
DUPLICATE_CALL_ROWS_SQL = f"""WITH g AS (
  SELECT call_id, min(call_id) OVER (PARTITION BY {_CONTENT}) AS original_id,
         CAST(count(*) OVER (PARTITION BY {_CONTENT}) AS BIGINT) AS copies FROM call_facts)
SELECT call_id, original_id, copies FROM g WHERE copies > 1 AND call_id <> original_id"""
