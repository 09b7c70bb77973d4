"""Pivots with margins: month-by-family and status-by-month matrices.

Each pivot first reduces the facts to a small long aggregate (one row per
key and month), then spreads it with conditional sums. Margins and TOTAL
rows come from the same aggregate, and always exist: a global aggregate
returns one row even on empty input, where ``rollup`` would return none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month, month_number
from retentio.functions.outcomes import eligible_under, insurer_family, percent
from retentio.operators.breakdowns import retained_by_period_desk
from retentio.operators.filters import FilterSpec, apply_filters, normalized_values
from retentio.operators.shared import pad_and_regroup
from retentio.rules import DEFAULT_RULES, Rules

SIDES = ("eligible", "ineligible")


def family_column(family: str) -> str:
    return family.lower().replace(" ", "_")


def month_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    return [m.lower() for m in rules.month_names]


def insurer_month_pivot(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calendar month by insurer family, zero-filled, with a TOTAL row over every month."""
    df = apply_filters(facts, spec, rules)
    long = (df.groupBy(effective_month(rules=rules).alias("month"), insurer_family(rules=rules).alias("family"))
              .agg(F.count(F.lit(1)).alias("calls"))
              .withColumn("month_no", month_number("month", rules)))
    return insurer_month_pivot_from(long, rules)


def insurer_month_pivot_from(long: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The month-by-family matrix from a long (month, month_no, family, calls) aggregate.

    Month rows and the TOTAL row come from one ``groupingSets`` aggregate.
    """
    fams = [(f, family_column(f)) for f in rules.families]
    spread = [F.coalesce(F.sum(F.when(F.col("family") == f, F.col("calls"))), F.lit(0)).alias(c) for f, c in fams]
    agg = (long.groupingSets([["month", "month_no"], []], "month", "month_no")
               .agg(*spread, F.grouping_id().alias("_g")))
    padded = pad_and_regroup(agg, [{"_g": 3}], ["month", "month_no", "_g"], [c for _, c in fams])
    total = F.col("_g") == 3
    out = padded.filter(total | (F.col("month_no") <= 12)).select(
        F.when(total, F.lit("TOTAL")).otherwise(F.col("month")).alias("month"),
        F.when(total, F.lit(rules.total_month_no)).otherwise(F.col("month_no")).cast("int").alias("month_no"),
        *[c for _, c in fams])
    return out.withColumn("total", sum((F.col(c) for _, c in fams), F.lit(0)).cast("long"))


def _side_status_long(facts: DataFrame, spec: FilterSpec | None, rules: Rules, drop_null_status: bool) -> DataFrame:
    df = apply_filters(facts, spec, rules)
    scope = spec.override_in_scope(rules) if spec is not None else False
    side = F.when(eligible_under(scope, rules=rules), F.lit("eligible")).otherwise(F.lit("ineligible"))
    if drop_null_status:
        df = df.filter(F.col("status_key").isNotNull())
        status = F.col("status_key")
    else:
        status = F.coalesce(F.col("status_key"), F.lit(rules.no_data))
    return (df.groupBy(side.alias("side"), status.alias("status"), effective_month(rules=rules).alias("month"))
              .agg(F.count(F.lit(1)).alias("calls"))
              .withColumn("month_no", month_number("month", rules)))


def _month_spread(rules: Rules) -> list[Column]:
    cols = [F.coalesce(F.sum(F.when(F.col("month_no") == i + 1, F.col("calls"))), F.lit(0)).alias(c)
            for i, c in enumerate(month_columns(rules))]
    cols.append(F.coalesce(F.sum(F.when(F.col("month_no") > 12, F.col("calls"))), F.lit(0)).alias("other"))
    cols.append(F.coalesce(F.sum("calls"), F.lit(0)).alias("total"))
    return cols


def _status_rows_and_totals(long: DataFrame, rules: Rules) -> DataFrame:
    """Status rows and per-side TOTAL rows from one aggregate; both sides' totals always present."""
    value_cols = month_columns(rules) + ["other", "total"]
    agg = (long.groupingSets([["side", "status"], ["side"]], "side", "status")
               .agg(*_month_spread(rules), F.grouping_id().alias("_g")))
    padded = pad_and_regroup(agg, [{"side": side, "_g": 1} for side in SIDES], ["side", "status", "_g"], value_cols)
    return padded.select("side", F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("status")).alias("status"),
                         (F.col("_g") == 1).alias("_is_total"), *value_cols)


def status_month_pivot(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Status by month per side, NULL as SIN DATO, totals, largest row first, TOTAL last."""
    return status_month_pivot_from(_side_status_long(facts, spec, rules, drop_null_status=False), rules)


def status_month_pivot_from(long: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The status matrix from a long (side, status, month, month_no, calls) aggregate."""
    value_cols = month_columns(rules) + ["other", "total"]
    rows = _status_rows_and_totals(long, rules)
    # Statuses per side are a vocabulary, not calls, so a per-side window is small.
    w = Window.partitionBy("side").orderBy("_is_total", F.col("total").desc(), F.col("status").asc())
    return rows.select("side", "status", F.row_number().over(w).cast("int").alias("position"), *value_cols)


def status_share_pivot(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Status by month per side with each status's share of its side; NULL statuses dropped."""
    return status_share_pivot_from(_side_status_long(facts, spec, rules, drop_null_status=True), rules)


def status_share_pivot_from(long: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The share matrix from a long (side, status, month, month_no, calls) aggregate without NULL statuses."""
    value_cols = month_columns(rules) + ["other", "total"]
    rows = _status_rows_and_totals(long, rules)
    side_total = F.max(F.when(F.col("_is_total"), F.col("total"))).over(Window.partitionBy("side"))
    return rows.select("side", "status", *value_cols, percent(F.col("total"), side_total).alias("share"))


def desk_trend_pivot(facts: DataFrame, spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Retained calls per period label with inbound and outbound columns, plus a TOTAL row."""
    return desk_trend_from(retained_by_period_desk(facts, spec, rules), rules)


def desk_trend_from(base: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The trend table from retained-by-period-and-desk rows; label rows and TOTAL from one aggregate."""

    def desk_sum(desk: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("desk") == desk, F.col("retained"))), F.lit(0))

    agg = base.groupingSets([["period"], []], "period").agg(
        desk_sum(rules.inbound).alias("inbound"), desk_sum(rules.outbound).alias("outbound"),
        F.min("position").alias("first_position"), F.grouping_id().alias("_g"))
    padded = (agg.unionByName(agg.sparkSession.createDataFrame(
                  [(None, 0, 0, None, 1)], agg.select("period", "inbound", "outbound", "first_position", "_g").schema))
                 .groupBy("period", "_g").agg(F.sum("inbound").cast("long").alias("inbound"),
                                              F.sum("outbound").cast("long").alias("outbound"),
                                              F.min("first_position").alias("first_position")))
    # One row per period label (bounded by month labels times years) plus TOTAL, which sorts last.
    w = Window.orderBy("_g", "first_position")
    return padded.select(F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("period")).alias("period"),
                         F.row_number().over(w).cast("int").alias("position"), "inbound", "outbound")


def peak_period(facts: DataFrame, desks=(), spec: FilterSpec | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Period with most retentions; earliest wins ties; ``-`` and 0 when there is none.

    A period's value is inbound + outbound when exactly one desk is selected,
    else the larger of the two.
    """
    return peak_from(desk_trend_pivot(facts, spec, rules), desks)


def peak_from(trend: DataFrame, desks=()) -> DataFrame:
    """The peak period of a trend table (see ``peak_period``)."""
    trend = trend.filter(F.col("period") != "TOTAL")
    one_desk = len(normalized_values(desks)) == 1
    value = (F.col("inbound") + F.col("outbound")) if one_desk else F.greatest("inbound", "outbound")
    best = trend.select("period", value.cast("long").alias("value"), "position").agg(
        F.max_by(F.struct("period", "value"), F.struct("value", -F.col("position"))).alias("best"))
    return best.select(F.coalesce(F.col("best.period"), F.lit("-")).alias("period"),
                       F.coalesce(F.col("best.value"), F.lit(0)).cast("long").alias("retained"))
