"""Rankings of free-text values: products, cancellation reasons and agents.

Values are compared exactly as stored. Their number grows with the data
(reasons are free-text notes), so positions come from a distributed sort
(``with_global_position``) and the top-k report uses Spark's
``TakeOrderedAndProject`` (each task keeps k rows, the driver merges k per
task). Grand totals are scalar subqueries, not joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month, month_number
from retentio.functions.outcomes import is_eligible, is_retained, retention_rate
from retentio.functions.text import is_blank
from retentio.operators.filters import FilterSpec, apply_filters
from retentio.operators.ordering import with_global_position
from retentio.rules import DEFAULT_RULES, Rules


def value_counts(facts: DataFrame, column: str, spec: FilterSpec | None = None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calls per non-blank value of ``column``, exactly as stored."""
    df = apply_filters(facts, spec, rules).filter(~is_blank(column))
    return df.groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("calls"))


def ranking(facts: DataFrame, column: str, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whole ranking: name, calls, position (calls desc, then name), and the grand total."""
    counts = value_counts(facts, column, spec, rules)
    ranked = with_global_position(counts, [F.col("calls").desc(), F.col("name").asc()])
    # The ranked rows are read back from the checkpoint, so the total does not rescan the facts.
    total = ranked.select(F.coalesce(F.sum("calls"), F.lit(0)).cast("long")).scalar()
    return ranked.select("name", F.col("calls").cast("long"), "position", total.alias("total"))


def product_ranking(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ranking(facts, "product", spec, rules)


def reason_ranking(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ranking(facts, "reason", spec, rules)


def top_k_with_share(facts: DataFrame, k: int = 10, column: str = "reason", spec: FilterSpec | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First k ranked values with share of the uncut total and ratio to the leader.

    One ``groupingSets`` aggregate gives the per-value counts and the grand
    total; the total row sorts first, so a single top-(k + 1) selection
    carries both, and the windows after it see at most k + 1 rows.
    """
    df = apply_filters(facts, spec, rules).filter(~is_blank(column)).withColumn("name", F.col(column))
    counts = df.groupingSets([["name"], []], "name").agg(F.count(F.lit(1)).alias("calls"),
                                                         F.grouping_id().alias("_g"))
    top = counts.orderBy(F.col("_g").desc(), F.col("calls").desc(), F.col("name").asc()).limit(k + 1)
    whole = Window.partitionBy()
    full_total = F.coalesce(F.max(F.when(F.col("_g") == 1, F.col("calls"))).over(whole), F.lit(0))
    ranked = top.select("name", "calls", "_g", full_total.alias("full_total")).filter(F.col("_g") == 0)
    order = Window.orderBy(F.col("calls").desc(), F.col("name").asc())
    out = (ranked.withColumn("position", F.row_number().over(order).cast("int"))
                 .withColumn("leader_calls", F.max("calls").over(whole).cast("long"))
                 .withColumn("topk_total", F.sum("calls").over(whole).cast("long")))
    return out.select(
        "name", F.col("calls").cast("long"), "position", "leader_calls",
        (F.col("calls") / F.col("full_total") * 100.0).alias("share"),
        (F.col("calls") / F.col("leader_calls") * 100.0).alias("to_leader"),
        "topk_total", F.col("full_total").cast("long").alias("full_total"))


def agent_retention_ranking(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Agents by retention rate among eligible calls (rate, eligible, name)."""
    df = apply_filters(facts, spec, rules).filter(F.col("agent").isNotNull())
    agg = df.groupBy("agent").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_if(is_eligible(rules=rules)).cast("long").alias("eligible"),
        F.count_if(is_retained(rules=rules)).cast("long").alias("retained"),
    ).withColumn("rate", retention_rate(F.col("retained"), F.col("eligible")))
    ranked = with_global_position(agg, [F.col("rate").desc(), F.col("eligible").desc(), F.col("agent").asc()])
    return ranked.select("agent", "calls", "eligible", "retained", "rate", "position")


def agent_monthly_retention(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calls, eligible and retained calls and the retention rate of each agent by year of the call date and month."""
    month = effective_month(rules=rules)
    return (facts.filter(F.col("agent").isNotNull())
                 .groupBy("agent", F.year("executed_on").alias("year"), month.alias("month"))
                 .agg(F.count(F.lit(1)).cast("long").alias("calls"),
                      F.count_if(is_eligible(rules=rules)).cast("long").alias("eligible"),
                      F.count_if(is_retained(rules=rules)).cast("long").alias("retained"))
                 .select("agent", "year", "month", month_number("month", rules).alias("month_no"), "calls", "eligible", "retained",
                         retention_rate(F.col("retained"), F.col("eligible")).alias("rate")))
