"""Analyses beyond the page reports: KPI cube, distinct contracts, policy age, repeats, month checks.

All are aggregations with map-side partial aggregation. Where a key can be
very hot (the placeholder contract ``0`` holds a tenth of all calls), the
measures are decomposable (counts, min, max, count of distinct desks), so
the hot key costs one partial row per task, never a whole group in memory.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month, month_name_of, month_number, utc_date
from retentio.functions.outcomes import insurer_family, is_eligible, is_retained, percent, retention_rate
from retentio.operators.shared import pad_and_regroup
from retentio.rules import DEFAULT_RULES, Rules

CUBE_DIMENSIONS = ("distributor", "desk", "family", "month")


def kpi_cube(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Retention KPIs for every subset of (distributor, desk, family, month), subtotals included.

    The facts are first reduced to one row per finest cell; the sixteen
    grouping sets then run over that small aggregate instead of expanding
    every call sixteen times. The all-dimensions-ungrouped row comes from a
    global aggregate so it exists even for an empty table.
    """
    fine = (facts.groupBy(F.col("distributor_key").alias("distributor"), F.col("desk_key").alias("desk"),
                          insurer_family(rules=rules).alias("family"), effective_month(rules=rules).alias("month"))
                 .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_retained(rules=rules)).alias("retained"),
                      F.count_if(is_eligible(rules=rules)).alias("eligible")))
    sets = [list(c) for n in range(len(CUBE_DIMENSIONS), -1, -1) for c in combinations(CUBE_DIMENSIONS, n)]
    sums = [F.sum(c).alias(c) for c in ("total", "retained", "eligible")]
    grouped = fine.groupingSets(sets, *CUBE_DIMENSIONS).agg(*sums, F.grouping_id().alias("_g"))
    everything = (1 << len(CUBE_DIMENSIONS)) - 1  # grouping id of the row grouping nothing
    padded = pad_and_regroup(grouped, [{"_g": everything}], [*CUBE_DIMENSIONS, "_g"], ["total", "retained", "eligible"])
    bits = {d: 1 << (len(CUBE_DIMENSIONS) - 1 - i) for i, d in enumerate(CUBE_DIMENSIONS)}
    out = padded.select(*CUBE_DIMENSIONS, "total", "retained", "eligible",
                        *[(F.col("_g").bitwiseAND(F.lit(bits[d])) == 0).alias(f"by_{d}") for d in CUBE_DIMENSIONS])
    return out.select(
        "distributor", "desk", "family", "month",
        F.when(F.col("by_month"), month_number("month", rules)).cast("int").alias("month_no"),
        *[f"by_{d}" for d in CUBE_DIMENSIONS],
        F.col("total").cast("long").alias("total"), F.col("retained").cast("long").alias("retained"),
        F.col("eligible").cast("long").alias("eligible"),
        (F.col("total") - F.col("eligible")).cast("long").alias("ineligible"),
        retention_rate(F.col("retained"), F.col("eligible")).alias("rate"))


def approx_distinct_contracts(facts: DataFrame, relative_error: float = 0.01, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimated distinct contracts per (distributor, effective month), with the exact call count.

    HyperLogLog++ sketches merge across tasks, so memory per group is fixed
    (a few kilobytes at 1% standard error) whatever the group's size.
    """
    return (facts.groupBy(F.col("distributor_key").alias("distributor"), effective_month(rules=rules).alias("month"))
                 .agg(F.approx_count_distinct("contract", relative_error).cast("double").alias("contracts"),
                      F.count(F.lit(1)).cast("long").alias("calls"))
                 .select("distributor", "month", month_number("month", rules).alias("month_no"), "contracts", "calls"))


def policy_age_days(facts: DataFrame) -> DataFrame:
    """Calls with a policy age: days from sale to call, both dates known and the age not negative."""
    age = F.datediff("executed_on", "sold_on")
    return facts.select(F.col("distributor_key").alias("distributor"), age.alias("age")).filter(F.col("age") >= 0)


def tenure_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of policy age per distributor.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most 1/accuracy of the group's count.
    """
    ages = policy_age_days(facts)
    q = F.percentile_approx("age", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = ages.groupBy("distributor").agg(F.count(F.lit(1)).cast("long").alias("calls"), q.alias("q"))
    return out.select("distributor", "calls", *[F.col("q")[i].cast("int").alias(n)
                                                 for i, n in enumerate(("p25", "p50", "p75", "p90"))])


def repeat_contacts(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contracts with two or more calls: calls, first and last call date, distinct desks, retained calls."""
    df = facts.filter(F.col("contract").isNotNull())
    out = df.groupBy("contract").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.min("executed_on").alias("first_call"), F.max("executed_on").alias("last_call"),
        F.count_distinct("desk_key").cast("long").alias("desks"),
        F.count_if(is_retained(rules=rules)).cast("long").alias("retained"))
    return out.filter(F.col("calls") >= 2)


def month_date_mismatch(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per distributor: calls whose typed calendar month disagrees with the month of the call date."""
    checked = F.col("month_key").isin(list(rules.month_names)) & F.col("executed_on").isNotNull()
    mismatched = checked & (F.col("month_key") != month_name_of("executed_on", rules))
    out = facts.groupBy(F.col("distributor_key").alias("distributor")).agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_if(F.coalesce(checked, F.lit(False))).cast("long").alias("checked"),
        F.count_if(F.coalesce(mismatched, F.lit(False))).cast("long").alias("mismatched"))
    return out.withColumn("share", percent(F.col("mismatched"), F.col("checked")))


def late_load_lag(facts: DataFrame, late_after_days: int = 30, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How late calls reach the fact table, per distributor and effective month.

    The lag is the number of days from the call date to the load time. Per
    group: calls, calls with a call date, calls loaded more than
    ``late_after_days`` after the call, the mean and the largest lag.
    """
    lag = F.datediff(utc_date("loaded_at"), F.col("executed_on"))
    return (facts.groupBy(F.col("distributor_key").alias("distributor"), effective_month(rules=rules).alias("month"))
                 .agg(F.count(F.lit(1)).cast("long").alias("calls"),
                      F.count(lag).cast("long").alias("dated_calls"),
                      F.count_if(lag > late_after_days).cast("long").alias("late_calls"),
                      F.avg(lag).alias("mean_lag_days"),
                      F.max(lag).cast("int").alias("max_lag_days"))
                 .select("distributor", "month", month_number("month", rules).alias("month_no"), "calls",
                         "dated_calls", "late_calls", "mean_lag_days", "max_lag_days"))
