"""Data-quality audits of delivered workbooks and of the loaded fact table.

Audits are row-local: each sheet row yields at most one issue per date
column from a ``when`` chain over native expressions, so an audit is a
single narrow pass over the sheet rows. Header checks expand each file's
row into its twenty expected positions with ``inline`` (a generator, not a
join against a position table).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio import schema as S
from retentio.functions.dates import DATE_LIKE, SHORT_YEAR, SLASHED_FULL_YEAR, short_year_fix, with_repaired_dates
from retentio.functions.text import is_blank, strip_ws
from retentio.operators.conform import all_cells_blank
from retentio.operators.shared import materialize, pad_and_regroup
from retentio.rules import DEFAULT_RULES, Rules

log = logging.getLogger(__name__)

ISSUE_MISSING_RECOVERABLE = "missing_recoverable"
ISSUE_MISSING_BASE_UNREADABLE = "missing_base_unreadable"
ISSUE_MISSING_BOTH = "missing_both"
ISSUE_MONTH_FIRST = "month_first"
ISSUE_SHORT_YEAR = "short_year"
ISSUE_BAD_DAY_MONTH = "bad_day_month"
ISSUE_UNREADABLE = "unreadable"
ISSUE_IMPLAUSIBLE_YEAR = "implausible_year"
EMPTY_VALUE = "(vacia)"


def audit_headers(headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each main-feed file's twenty headers against the expected ones, by position.

    One aggregation per file collects the main sheet's first twenty headers
    (a bounded map) and the sheet flags; ``inline`` then expands the twenty
    expected positions, so there is no join.
    """
    n = len(rules.expected_headers)
    on_main = (F.col("sheet_name") == rules.main_sheet) & (F.col("position") <= n)
    files = (headers.groupBy("source_file").agg(
                 F.max(F.col("sheet_name").isin(rules.inbound_sheet, rules.outbound_sheet)).alias("_correction"),
                 F.max(F.col("sheet_name") == F.lit(rules.main_sheet)).alias("sheet_present"),
                 F.map_from_entries(F.collect_set(F.when(on_main, F.struct(
                     "position", F.nullif(strip_ws("header"), F.lit("")).alias("found"))))).alias("_found"))
             .filter(~F.col("_correction")))
    expected = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(h).alias("expected"))
                         for i, h in enumerate(rules.expected_headers)])
    slots = files.select("source_file", "sheet_present", "_found", F.inline(expected))
    found = F.try_element_at("_found", F.col("position"))
    return slots.select(
        "source_file", F.col("position").cast("int").alias("position"), "expected", found.alias("found"),
        F.coalesce(F.upper(found) == F.upper(F.col("expected")), F.lit(False)).alias("matches"),
        "sheet_present")


def _audited_rows(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows the date audit looks at (not all of A, M, N and O blank), with their dates read once.

    Reading each date in its own projection keeps the issue rules small: the
    rules reference the read dates instead of repeating the repair cascade.
    """
    kept = rows.filter(~all_cells_blank(("distributor", "executed_raw", "base_raw", "sold_on_raw")))
    return _dated(kept, rules)


def _dated(rows: DataFrame, rules: Rules) -> DataFrame:
    """The three date cells trimmed and read once, with the columns the issue rules use."""
    dated = with_repaired_dates(rows, {"_m_date": ("executed_raw", "executed_is_number"),
                                       "_n_date": ("base_raw", "base_is_number"),
                                       "_o_date": ("sold_on_raw", "sold_is_number")}, rules, keep_trimmed=True)
    context = [c for c in ("source_file", "source_row", "distributor", "contract", "month_label", "_blank",
                           "_audited") if c in rows.columns]
    return dated.select(
        *context, "sold_is_number",
        F.col("_t_executed_raw").alias("_m"), is_blank("_t_executed_raw").alias("_m_blank"), "_m_date",
        F.col("_t_base_raw").alias("_n"), is_blank("_t_base_raw").alias("_n_blank"), "_n_date",
        F.col("_t_sold_on_raw").alias("_o"), is_blank("_t_sold_on_raw").alias("_o_blank"), "_o_date",
    )


def _year_outside(date: Column, rules: Rules) -> Column:
    low, high = rules.plausible_years
    return (F.year(date) < low) | (F.year(date) > high)


def _with_execution_issue(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the column-M issue as flat columns ``_m_*`` (issue NULL when the date is fine).

    The rule is evaluated in small successive projections so each generated
    method stays well inside the JVM's size limits.
    """
    m, m_blank, parsed = F.col("_m"), F.col("_m_blank"), F.col("_m_date")
    df = df.withColumns({
        "_m_slashed": F.coalesce(m.rlike(SLASHED_FULL_YEAR), F.lit(False)),
        "_m_short": F.coalesce(m.rlike(SHORT_YEAR), F.lit(False)),
        "_m_a": F.regexp_extract(m, SLASHED_FULL_YEAR, 1),
        "_m_b": F.regexp_extract(m, SLASHED_FULL_YEAR, 2),
        "_m_y": F.regexp_extract(m, SLASHED_FULL_YEAR, 3),
    })
    month_first = F.col("_m_slashed") & (F.col("_m_b").try_cast("int") > 12)
    issue = (F.when(m_blank & F.col("_n_date").isNotNull(), F.lit(ISSUE_MISSING_RECOVERABLE))
              .when(m_blank & ~F.col("_n_blank"), F.lit(ISSUE_MISSING_BASE_UNREADABLE))
              .when(m_blank, F.lit(ISSUE_MISSING_BOTH))
              .when(parsed.isNull() & month_first, F.lit(ISSUE_MONTH_FIRST))
              .when(parsed.isNull() & F.col("_m_short"), F.lit(ISSUE_SHORT_YEAR))
              .when(parsed.isNull() & F.col("_m_slashed"), F.lit(ISSUE_BAD_DAY_MONTH))
              .when(parsed.isNull(), F.lit(ISSUE_UNREADABLE))
              .when(_year_outside(parsed, rules), F.lit(ISSUE_IMPLAUSIBLE_YEAR)))
    df = df.withColumn("_m_issue", issue)
    code = F.col("_m_issue")
    month_first_fix = F.concat(F.lpad("_m_b", 2, "0"), F.lit("/"), F.lpad("_m_a", 2, "0"), F.lit("/"), F.col("_m_y"))
    return df.withColumns({
        "_m_value": F.when(m_blank, F.lit(EMPTY_VALUE)).otherwise(m),
        "_m_suggestion": (F.when(code == ISSUE_MISSING_RECOVERABLE, F.date_format("_n_date", "dd/MM/yyyy"))
                           .when(code == ISSUE_MONTH_FIRST, month_first_fix)
                           .when(code == ISSUE_SHORT_YEAR, short_year_fix(m))),
        "_m_bad_year": F.when(code == ISSUE_IMPLAUSIBLE_YEAR, F.year(parsed)).cast("int"),
        "_m_note": F.when(~F.col("_n_blank"), F.concat(F.lit("BASE="), F.col("_n"))),
    })


def _with_sale_issue(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the column-O issue as flat columns ``_o_*`` (issue NULL when the date is fine)."""
    o, parsed = F.col("_o"), F.col("_o_date")
    looks_like_date = F.coalesce(F.col("sold_is_number"), F.lit(False)) | F.coalesce(o.rlike(DATE_LIKE), F.lit(False))
    df = df.withColumn("_o_issue", F.when(~F.col("_o_blank") & parsed.isNull() & looks_like_date,
                                          F.lit(ISSUE_UNREADABLE))
                                    .when(parsed.isNotNull() & _year_outside(parsed, rules),
                                          F.lit(ISSUE_IMPLAUSIBLE_YEAR)))
    code = F.col("_o_issue")
    return df.withColumns({
        "_o_value": o,
        "_o_suggestion": F.when(code == ISSUE_UNREADABLE, short_year_fix(o)),
        "_o_bad_year": F.when(code == ISSUE_IMPLAUSIBLE_YEAR, F.year(parsed)).cast("int"),
        "_o_note": F.lit(None).cast("string"),
    })


def _issue_struct(column: str, prefix: str) -> Column:
    p = prefix
    return F.when(F.col(f"{p}_issue").isNotNull(), F.struct(
        F.lit(column).alias("column"), F.col(f"{p}_issue").alias("issue"), F.col(f"{p}_bad_year").alias("bad_year"),
        F.col(f"{p}_value").alias("value"), F.col(f"{p}_suggestion").alias("suggestion"),
        F.col(f"{p}_note").alias("note")))


_CONTEXT = ("source_file", "source_row", "distributor", "contract", "month_label")


def _explode_issues(df: DataFrame, parts: list[Column]) -> DataFrame:
    """One output row per non-NULL issue struct of a row.

    A generator rather than ``filter(issue IS NOT NULL)``: a filter would be
    pushed below the projections with every date rule inlined into it.
    """
    out = df.select(*_CONTEXT, F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("_issue"))
    return out.select(
        "source_file", "source_row", F.col("_issue.column").alias("column"), "distributor", "contract",
        "month_label", "_issue.issue", "_issue.bad_year", "_issue.value", "_issue.suggestion", "_issue.note")


def audit_execution_dates(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every unreadable, missing or implausible execution date, with row context and a suggested fix."""
    df = _with_execution_issue(_audited_rows(rows, rules), rules)
    return _explode_issues(df, [_issue_struct("M", "_m")])


def audit_sale_dates(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale dates that look like dates but do not read, or read with an implausible year."""
    df = _with_sale_issue(_audited_rows(rows, rules), rules)
    return _explode_issues(df, [_issue_struct("O", "_o")])


def audit_dates(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both date audits in one pass: each row yields up to two issues, one per column."""
    df = _with_sale_issue(_with_execution_issue(_audited_rows(rows, rules), rules), rules)
    return _explode_issues(df, [_issue_struct("M", "_m"), _issue_struct("O", "_o")])


def audit_summary(issues: DataFrame) -> DataFrame:
    """Issue counts by column, issue type and bad year."""
    return issues.groupBy("column", "issue", "bad_year").agg(F.count(F.lit(1)).cast("long").alias("issues"))


def _file_header_flags(headers: DataFrame, rules: Rules) -> DataFrame:
    """Per delivered file, in one aggregation: correction workbook or not, main sheet present, headers match."""
    n = len(rules.expected_headers)
    on_main = (F.col("sheet_name") == rules.main_sheet) & (F.col("position") <= n)
    files = headers.groupBy("source_file").agg(
        F.max(F.col("sheet_name").isin(rules.inbound_sheet, rules.outbound_sheet)).alias("correction"),
        F.max(F.col("sheet_name") == F.lit(rules.main_sheet)).alias("has_base"),
        F.map_from_entries(F.collect_set(F.when(on_main, F.struct(
            "position", F.nullif(strip_ws("header"), F.lit("")).alias("found"))))).alias("_found"))
    expected = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(h).alias("expected"))
                         for i, h in enumerate(rules.expected_headers)])
    ok = F.forall(expected, lambda e: F.coalesce(
        F.upper(F.try_element_at("_found", e["position"])) == F.upper(e["expected"]), F.lit(False)))
    return files.select("source_file", "correction", "has_base", ok.alias("headers_ok"))


def workbook_quality_report(rows: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per delivered main-feed workbook: rows, blank rows, date issues, header match and main sheet.

    The sheet rows are read once (row counts and both date audits in one
    aggregation) and the header rows once; the two per-file results are
    joined on the file name.
    """
    audited = ~all_cells_blank(("distributor", "executed_raw", "base_raw", "sold_on_raw"))
    flagged = rows.select("source_file", "executed_raw", "executed_is_number", "base_raw", "base_is_number",
                          "sold_on_raw", "sold_is_number", "distributor",
                          all_cells_blank().alias("_blank"), audited.alias("_audited"))
    dated = _with_sale_issue(_with_execution_issue(_dated(flagged, rules), rules), rules)
    stats = dated.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("sheet_rows"),
        F.count_if("_blank").cast("long").alias("blank_rows"),
        F.count_if(F.col("_audited") & F.col("_m_issue").isNotNull()).cast("long").alias("execution_issues"),
        F.count_if(F.col("_audited") & F.col("_o_issue").isNotNull()).cast("long").alias("sale_issues"))
    files = _file_header_flags(headers, rules)
    out = stats.join(files, "source_file", "full").filter(~F.coalesce(F.col("correction"), F.lit(False)))
    zero = F.lit(0).cast("long")
    return out.select(
        "source_file",
        F.coalesce("sheet_rows", zero).alias("sheet_rows"), F.coalesce("blank_rows", zero).alias("blank_rows"),
        F.coalesce("execution_issues", zero).alias("execution_issues"),
        F.coalesce("sale_issues", zero).alias("sale_issues"),
        F.coalesce("headers_ok", F.lit(False)).alias("headers_ok"),
        F.coalesce("has_base", F.lit(False)).alias("has_base"))


def date_anomalies(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Aggregates that count missing and implausible dates of fact rows."""
    return [F.count_if(F.col("executed_on").isNull()).cast("long").alias("missing_executed"),
            F.count_if(_year_outside(F.col("executed_on"), rules)).cast("long").alias("implausible_executed"),
            F.count_if(_year_outside(F.col("sold_on"), rules)).cast("long").alias("implausible_sold")]


def load_profile(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows, missing and implausible dates and the execution-date range, in one pass."""
    k = facts.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *date_anomalies(rules),
        F.min("executed_on").alias("first_executed"), F.max("executed_on").alias("last_executed"))
    share = F.coalesce(F.try_divide(F.col("missing_executed").cast("double"), F.col("rows").cast("double")) * 100.0,
                       F.lit(0.0))
    return k.select("rows", "missing_executed", share.alias("missing_share"), "implausible_executed",
                    "implausible_sold", "first_executed", "last_executed")


def reconcile_load(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Non-blank source rows against loaded rows, one row; ``matched`` tells whether they agree."""
    loaded = facts.select(F.count(F.lit(1)).cast("long")).scalar()
    src = rows.agg(F.count_if(~all_cells_blank()).cast("long").alias("source_rows"))
    both = src.select("source_rows", loaded.alias("loaded_rows"))
    return both.withColumn("matched", F.col("source_rows") == F.col("loaded_rows"))


class LoadMismatchError(RuntimeError):
    """The fact table does not hold one row per non-blank source row."""


def reconcile_or_fail(rows: DataFrame, facts: DataFrame) -> dict:
    """Report the reconciliation, then raise when the counts differ (date anomalies are only warnings)."""
    result = reconcile_load(rows, facts).first().asDict()
    log.info("load reconciliation: %s", result)
    if not result["matched"]:
        raise LoadMismatchError(f"source has {result['source_rows']} non-blank rows, "
                                f"the table holds {result['loaded_rows']}")
    return result


def validate_slice(facts: DataFrame, distributor: str = "GDO") -> DataFrame:
    """Long counts of one distributor's rows by desk, stored month and status, with slice and table totals.

    One scan: a ``groupingSets`` aggregate over the slice flag and the three
    keys yields every measure; literal zero rows guarantee both totals.
    """
    d = distributor.strip().upper()
    df = facts.select(F.coalesce(F.col("distributor_key") == F.lit(d), F.lit(False)).alias("in_slice"),
                      "desk_key", "month_key", "status_key")
    sets = [["in_slice"], ["in_slice", "desk_key"], ["in_slice", "month_key"], ["in_slice", "status_key"], []]
    agg = (df.groupingSets(sets, "in_slice", "desk_key", "month_key", "status_key")
             .agg(F.count(F.lit(1)).alias("calls"), F.grouping_id().alias("_g")))
    keys = ["in_slice", "desk_key", "month_key", "status_key", "_g"]
    slice_only, table_only = 0b0111, 0b1111  # grouping ids: bits for in_slice, desk, month, status
    padded = pad_and_regroup(agg, [{"in_slice": True, "_g": slice_only}, {"_g": table_only}], keys, ["calls"])
    g = F.col("_g")
    measure = (F.when(g == table_only, F.lit("table_total"))
                .when(g == slice_only, F.lit("slice_total"))
                .when(g == 0b0011, F.lit("desk"))
                .when(g == 0b0101, F.lit("month"))
                .when(g == 0b0110, F.lit("status")))
    value = (F.when(g == 0b0011, F.col("desk_key")).when(g == 0b0101, F.col("month_key"))
              .when(g == 0b0110, F.col("status_key")))
    return (padded.filter((g == table_only) | F.col("in_slice"))
                  .select(measure.alias("measure"), value.alias("value"), F.col("calls").cast("long").alias("calls")))


def duplicate_call_rows(facts: DataFrame) -> DataFrame:
    """Rows repeating another row's content under a different id or source.

    Content equality is tested on a SHA-256 digest of a canonical JSON
    encoding of the content columns (NULLs encoded, text exact), so the
    shuffles move 32-byte digests instead of multi-kilobyte notes. Groups are
    counted with partial aggregation, so a group holding a large share of all
    rows costs one row per task in the shuffle; the join back is keyed by the
    digest and AQE splits a skewed key's partition.
    """
    content = F.to_json(F.struct(*[F.col(c) for c in S.CONTENT_COLUMNS]), {"ignoreNullFields": "false"})
    # Written once (40 bytes a row), so the grouping and the join back read it instead of the facts.
    keyed = materialize(facts.select("call_id", F.unhex(F.sha2(content, 256)).alias("digest")))
    groups = (keyed.groupBy("digest")
                   .agg(F.min("call_id").alias("original_id"), F.count(F.lit(1)).cast("long").alias("copies"))
                   .filter(F.col("copies") > 1))
    return (keyed.join(groups, "digest")
                 .filter(F.col("call_id") != F.col("original_id"))
                 .select("call_id", "original_id", "copies"))
