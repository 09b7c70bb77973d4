"""Filter-panel metadata: table profile, dropdown options, month list, coverage.

The panel needs six option lists, each under every filter except its own.
Instead of six scans, one scan emits a ``(dimension, value, keep)`` struct
per dimension with ``inline`` and de-duplicates them in one partially
aggregated shuffle; each ``keep`` flag is that dimension's own predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month, month_number
from retentio.operators.filters import FilterSpec
from retentio.operators.ordering import with_group_position
from retentio.rules import DEFAULT_RULES, Rules

# Dropdown dimension -> fact key column.
FACET_DIMENSIONS = (
    ("distributor", "distributor_key"),
    ("insurer", "insurer_key"),
    ("channel", "channel_key"),
    ("desk", "desk_key"),
    ("status", "status_key"),
    ("classification", "classification_key"),
)


def table_profile(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Total rows, execution-date range (with defaults) and rows passing the filter, in one scan."""
    spec = spec or FilterSpec()
    first, last = rules.default_date_range
    return facts.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.coalesce(F.min("executed_on"), F.lit(first).cast("date")).alias("first_date"),
        F.coalesce(F.max("executed_on"), F.lit(last).cast("date")).alias("last_date"),
        F.count_if(F.coalesce(spec.predicate(rules), F.lit(False))).cast("long").alias("filtered_rows"),
    )


def facet_options(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct non-NULL key values of six dimensions, each under the filter without its own list."""
    # Free-text keys (insurer spellings) can be many: positions come from a distributed sort.
    return with_group_position(_options(facts, spec, rules), "dimension", [F.col("value").asc()])


def find_filter_options(facts: DataFrame, term: str, spec: FilterSpec | None = None,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Those facet options that contain the trimmed ``term`` in any case, numbered anew; all of them for a blank one."""
    found = _options(facts, spec, rules).filter(F.contains(F.lower("value"), F.lower(F.lit(term.strip()))))
    return with_group_position(found, "dimension", [F.col("value").asc()])


def _options(facts: DataFrame, spec: FilterSpec | None, rules: Rules) -> DataFrame:
    spec = spec or FilterSpec()
    entries = []
    for dim, col in FACET_DIMENSIONS:
        keep = F.coalesce(spec.without(dim).predicate(rules), F.lit(False)) & F.col(col).isNotNull()
        if dim == "insurer":
            keep = keep & ~F.col(col).isin(list(rules.insurer_facet_hidden))
        entries.append(F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("value"), keep.alias("keep")))
    return facts.select(F.inline(F.array(*entries))).filter("keep").select("dimension", "value").distinct()


def month_facet(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Effective months present without the month list (so date bounds apply again), in calendar order."""
    spec = (spec or FilterSpec()).without("month")
    months = (facts.filter(spec.predicate(rules))
                   .select(effective_month(rules=rules).alias("month")).distinct()
                   .withColumn("month_no", month_number("month", rules)))
    # One row per distinct month label: a small, bounded window.
    w = Window.orderBy("month_no", "month")
    return months.withColumn("position", F.row_number().over(w).cast("int"))


def period_coverage(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First and last calendar month under the filter; ENERO and DICIEMBRE when none."""
    months = month_facet(facts, spec, rules).filter(F.col("month_no") <= 12)
    return months.agg(
        F.coalesce(F.min_by("month", "month_no"), F.lit(rules.month_names[0])).alias("first_month"),
        F.coalesce(F.max_by("month", "month_no"), F.lit(rules.month_names[-1])).alias("last_month"),
    )
