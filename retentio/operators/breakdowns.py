"""Breakdowns of calls by month, insurer family, status, year and desk.

Each breakdown is a ``groupBy`` over low-cardinality keys with map-side
partial aggregation. Orderings that span the whole result (period
positions) run on the aggregate, whose size is bounded by the number of
month labels times years times desks, never by the number of calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month, month_number, short_month
from retentio.functions.outcomes import eligible_under, insurer_family, is_retained
from retentio.operators.filters import FilterSpec, apply_filters
from retentio.rules import DEFAULT_RULES, Rules


def insurer_monthly(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calls per (effective month, insurer family)."""
    df = apply_filters(facts, spec, rules)
    return (df.groupBy(effective_month(rules=rules).alias("month"), insurer_family(rules=rules).alias("family"))
              .agg(F.count(F.lit(1)).alias("calls"))
              .select("month", month_number("month", rules).alias("month_no"), "family", "calls"))


def _side(spec: FilterSpec | None, rules: Rules):
    scope = spec.override_in_scope(rules) if spec is not None else False
    return F.when(eligible_under(scope, rules=rules), F.lit("eligible")).otherwise(F.lit("ineligible"))


def status_monthly(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES,
                   label_missing: bool = False) -> DataFrame:
    """Calls per (eligibility side, status, effective month); NULL status kept or labelled."""
    df = apply_filters(facts, spec, rules)
    status = F.coalesce(F.col("status_key"), F.lit(rules.no_data)) if label_missing else F.col("status_key")
    return (df.groupBy(_side(spec, rules).alias("side"), status.alias("status"),
                       effective_month(rules=rules).alias("month"))
              .agg(F.count(F.lit(1)).alias("calls"))
              .select("side", "status", "month", month_number("month", rules).alias("month_no"), "calls"))


def status_monthly_labelled(facts: DataFrame, spec: FilterSpec | None = None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``status_monthly`` with NULL status shown as ``SIN DATO``."""
    return status_monthly(facts, spec, rules, label_missing=True)


def period_labels(agg: DataFrame, order_cols: list, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``period`` (short month, plus the year when several years occur) and ``position``."""
    # The aggregate has one row per month label, year and desk, so windows over all of it are small;
    # the distinct-year test is a window too, so the aggregate is read once.
    years = F.size(F.collect_set("year").over(Window.partitionBy()))
    short = short_month("month", rules)
    period = F.when((years > 1) & F.col("year").isNotNull(),
                    F.concat(short, F.lit(" "), F.col("year").cast("string"))).otherwise(short)
    pos = F.row_number().over(Window.orderBy(*order_cols)).cast("int")
    return agg.withColumn("period", period).withColumn("position", pos)


def retained_by_period(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Retained calls per (effective month, year of the call date), with period labels."""
    df = apply_filters(facts, spec, rules).filter(is_retained(rules=rules))
    agg = (df.groupBy(effective_month(rules=rules).alias("month"), F.year("executed_on").alias("year"))
             .agg(F.count(F.lit(1)).alias("retained"))
             .withColumn("month_no", month_number("month", rules)))
    out = period_labels(agg, [F.col("year").asc_nulls_last(), "month_no", "month"], rules)
    return out.select("period", "month", "month_no", "year", "retained", "position")


def retained_by_period_desk(facts: DataFrame, spec: FilterSpec | None = None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Retained calls per (effective month, year, desk), inbound and outbound only."""
    df = (apply_filters(facts, spec, rules)
          .filter(is_retained(rules=rules) & F.col("desk_key").isin(rules.inbound, rules.outbound)))
    agg = (df.groupBy(effective_month(rules=rules).alias("month"), F.year("executed_on").alias("year"),
                      F.col("desk_key").alias("desk"))
             .agg(F.count(F.lit(1)).alias("retained"))
             .withColumn("month_no", month_number("month", rules)))
    out = period_labels(agg, [F.col("year").asc_nulls_last(), "month_no", "month", "desk"], rules)
    return out.select("period", "month", "month_no", "year", "desk", "retained", "position")
