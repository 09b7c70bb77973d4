"""Retention KPIs: monthly tables, period totals, funnel, desks and mix.

All measures are counts, so every report is one scan feeding a partial
(map-side) hash aggregate: each task ships one small row per group to the
shuffle, however many rows or however skewed the months are. Totals are
derived from the monthly aggregate, so a report with a TOTAL row still
scans the table once (the shared aggregate exchange is reused).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month, month_number
from retentio.functions.outcomes import eligible_under, is_eligible, is_retained, percent, retention_rate
from retentio.operators.filters import FilterSpec, apply_filters
from retentio.operators.shared import pad_and_regroup
from retentio.rules import DEFAULT_RULES, Rules

COUNT_COLUMNS = (
    "total", "inbound", "outbound", "retained", "eligible", "ineligible",
    "inbound_retained", "inbound_eligible", "inbound_ineligible",
    "outbound_retained", "outbound_eligible", "outbound_ineligible",
)


def _desk(rules: Rules, which: str) -> Column:
    return F.coalesce(F.col("desk_key") == F.lit(which), F.lit(False))


def counter(weight: str | None = None):
    """``count(cond)`` over rows, or the sum of a weight column over pre-aggregated rows."""
    def count(cond: Column | None = None) -> Column:
        if weight is None:
            return F.count(F.lit(1)) if cond is None else F.count_if(cond)
        w = F.col(weight)
        return F.coalesce(F.sum(w if cond is None else F.when(cond, w)), F.lit(0))
    return count


def kpi_measures(eligible: Column | None = None, rules: Rules = DEFAULT_RULES, weight: str | None = None) -> list[Column]:
    """The twelve KPI counts as aggregate expressions; ``eligible`` may carry the override.

    With ``weight`` the input rows are pre-aggregated cells and each count
    sums that column.
    """
    ret = is_retained(rules=rules)
    elig = is_eligible(rules=rules) if eligible is None else eligible
    inb, outb = _desk(rules, rules.inbound), _desk(rules, rules.outbound)
    n = counter(weight)
    exprs = {
        "total": n(),
        "inbound": n(inb),
        "outbound": n(outb),
        "retained": n(ret),
        "eligible": n(elig),
        "ineligible": n(~elig),
        "inbound_retained": n(inb & ret),
        "inbound_eligible": n(inb & elig),
        "inbound_ineligible": n(inb & ~elig),
        "outbound_retained": n(outb & ret),
        "outbound_eligible": n(outb & elig),
        "outbound_ineligible": n(outb & ~elig),
    }
    return [exprs[k].cast("long").alias(k) for k in COUNT_COLUMNS]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", retention_rate(F.col("retained"), F.col("eligible")))


def _selection(facts: DataFrame, spec: FilterSpec | None, rules: Rules):
    df = apply_filters(facts, spec, rules)
    scope = spec.override_in_scope(rules) if spec is not None else False
    return df, eligible_under(scope, rules=rules)


def monthly_kpis(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per effective month: twelve counts and the retention rate.

    With a filter spec the rows are filtered first and the single-distributor
    insurer override decides eligibility.
    """
    df, elig = _selection(facts, spec, rules)
    month = effective_month(rules=rules)
    out = (df.groupBy(month.alias("month"))
             .agg(*kpi_measures(elig, rules))
             .withColumn("month_no", month_number("month", rules)))
    return with_rate(out).select("month", "month_no", *COUNT_COLUMNS, "rate")


def period_kpis(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The KPI counts of the whole selection in one row; the rate comes from summed counts."""
    df, elig = _selection(facts, spec, rules)
    return with_rate(df.agg(*kpi_measures(elig, rules)))


def totals_of(monthly: DataFrame, label: str, number: int) -> DataFrame:
    """One total row summed from a monthly KPI frame; present (zeros) even when it is empty."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS]
    out = monthly.agg(*sums).select(F.lit(label).alias("month"), F.lit(number).cast("int").alias("month_no"),
                                    *COUNT_COLUMNS)
    return with_rate(out)


def monthly_kpis_with_total(facts: DataFrame, spec: FilterSpec | None = None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly KPI rows plus a ``TOTAL`` row (month_no 100) with its own rate.

    One ``groupingSets`` aggregate yields the months and the total from a
    single scan; a literal zero row guarantees the total on empty input.
    """
    df, elig = _selection(facts, spec, rules)
    df = df.withColumn("month", effective_month(rules=rules))
    agg = df.groupingSets([["month"], []], "month").agg(*kpi_measures(elig, rules), F.grouping_id().alias("_g"))
    padded = pad_and_regroup(agg, [{"_g": 1}], ["month", "_g"], list(COUNT_COLUMNS))
    total = F.col("_g") == 1
    out = padded.select(
        F.when(total, F.lit("TOTAL")).otherwise(F.col("month")).alias("month"),
        F.when(total, F.lit(rules.total_month_no)).otherwise(month_number("month", rules)).cast("int").alias("month_no"),
        *COUNT_COLUMNS)
    return with_rate(out)


def distributor_monthly_kpis(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly KPIs per roster distributor in one scan; the override always applies to its distributor."""
    df = facts.filter(F.col("distributor_key").isin(list(rules.roster)))
    elig = eligible_under(F.col("distributor_key") == F.lit(rules.override_distributor), rules=rules)
    out = (df.groupBy(F.col("distributor_key").alias("distributor"), effective_month(rules=rules).alias("month"))
             .agg(*kpi_measures(elig, rules))
             .withColumn("month_no", month_number("month", rules)))
    return with_rate(out).select("distributor", "month", "month_no", *COUNT_COLUMNS, "rate")


def roster_frame(spark, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The distributor roster with its display position (a fixed, tiny lookup)."""
    return spark.createDataFrame([(d, i + 1) for i, d in enumerate(rules.roster)], "distributor string, position int")


def distributor_summary_from(monthly: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calls, retained, eligible and rate per roster distributor, zeros when absent."""
    per = monthly.groupBy("distributor").agg(
        F.sum("total").alias("calls"), F.sum("retained").alias("retained"), F.sum("eligible").alias("eligible"))
    roster = roster_frame(monthly.sparkSession, rules)
    # The aggregate holds at most one row per roster entry, so broadcasting it is bounded.
    out = roster.join(F.broadcast(per), "distributor", "left").select(
        "distributor", "position",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("calls", "retained", "eligible")])
    return out.withColumn("rate", retention_rate(F.col("retained"), F.col("eligible")))


def distributor_summary(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calls, retained, eligible and rate for each roster distributor (override on its distributor)."""
    df = facts.filter(F.col("distributor_key").isin(list(rules.roster)))
    elig = eligible_under(F.col("distributor_key") == F.lit(rules.override_distributor), rules=rules)
    per = df.groupBy(F.col("distributor_key").alias("distributor")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_retained(rules=rules)).alias("retained"),
        F.count_if(elig).alias("eligible"))
    return distributor_summary_from(per, rules)


def retention_funnel(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Total, eligible, ineligible, retained, lost (eligible not retained) and seven shares."""
    k = period_kpis(facts, spec, rules)
    lost = F.greatest(F.col("eligible") - F.col("retained"), F.lit(0)).cast("long")
    return k.select(
        "total", "eligible", "ineligible", "retained", lost.alias("lost"), "inbound", "outbound",
        percent(F.col("eligible"), F.col("total")).alias("eligible_share"),
        percent(F.col("ineligible"), F.col("total")).alias("ineligible_share"),
        percent(F.col("retained"), F.col("total")).alias("retained_share"),
        percent(F.col("inbound"), F.col("total")).alias("inbound_share"),
        percent(F.col("outbound"), F.col("total")).alias("outbound_share"),
        percent(F.col("retained"), F.col("eligible")).alias("retained_of_eligible"),
        percent(lost, F.col("eligible")).alias("lost_of_eligible"),
    )


def desk_breakdown(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exactly three rows, INBOUND, OUTBOUND and TOTAL, of calls, eligibility and retention."""
    k = period_kpis(facts, spec, rules)

    def row(label, calls, elig, inel, ret):
        return F.struct(F.lit(label).alias("desk"), F.col(calls).alias("calls"), F.col(elig).alias("eligible"),
                        F.col(inel).alias("ineligible"), F.col(ret).alias("retained"))

    rows = k.select(F.inline(F.array(
        row(rules.inbound, "inbound", "inbound_eligible", "inbound_ineligible", "inbound_retained"),
        row(rules.outbound, "outbound", "outbound_eligible", "outbound_ineligible", "outbound_retained"),
        row("TOTAL", "total", "eligible", "ineligible", "retained"),
    )))
    return rows.select(
        "desk", "calls", "eligible", "ineligible", "retained",
        percent(F.col("retained"), F.col("eligible")).alias("retained_of_eligible"),
        percent(F.col("retained"), F.col("calls")).alias("retained_of_calls"),
    )


def retention_mix(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Plain RETENIDO against cancel-plus-sale, their total and shares."""
    df = apply_filters(facts, spec, rules)
    s = F.col("status_key")
    k = df.agg(
        F.count_if(F.coalesce(s == F.lit(rules.plain_retained_status), F.lit(False))).cast("long").alias("retenido"),
        F.count_if(F.coalesce(s.isin(list(rules.cancel_sale_statuses)), F.lit(False))).cast("long").alias("cancel_sale"),
    )
    total = (F.col("retenido") + F.col("cancel_sale")).cast("long")
    return k.select("retenido", "cancel_sale", total.alias("total"),
                    percent(F.col("retenido"), total).alias("retenido_share"),
                    percent(F.col("cancel_sale"), total).alias("cancel_sale_share"))
