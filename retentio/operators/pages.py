"""Report pages computed together from one scan of the fact table.

A page shows several blocks (monthly KPIs, totals, dropdown options, pivots)
under one filter. Each block could be its own query, but that would scan
the fact table once per block. Here the facts are reduced once to *panel
cells*: one row per combination of effective month, the six dropdown keys,
the call year and whether the row passes the date range and the search.
Every block is then an aggregate over the cells, whose size is bounded by
those vocabularies, not by the number of calls. Pages without dropdown
options apply the whole filter before that, so it reaches the scan. Blocks that are derived from
the same cells share the scan through exchange reuse.

A page is returned as long rows ``(block, position, payload)``: the block
name, the row's order inside the block and the row itself as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month, month_number
from retentio.functions.outcomes import eligible_under, insurer_family, is_retained, percent
from retentio.operators import breakdowns, kpis, pivots
from retentio.operators.facets import FACET_DIMENSIONS
from retentio.operators.filters import (DIMENSION_COLUMNS, FilterSpec, apply_filters, date_range_conditions,
                                        text_condition)
from retentio.operators.ordering import with_global_position, with_group_position
from retentio.operators.shared import materialize
from retentio.functions.text import is_blank
from retentio.rules import DEFAULT_RULES, Rules

CELL_KEYS = ("distributor_key", "insurer_key", "channel_key", "desk_key", "status_key", "classification_key")
_LIST_FIELDS = {"distributor": "distributors", "insurer": "insurers", "channel": "channels", "desk": "desks",
                "status": "statuses", "classification": "classifications"}


def panel_cells(facts: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The facts reduced to counted cells carrying everything the page filters and groups on."""
    s = spec.normalized(rules)
    dates = date_range_conditions(s.date_from, s.date_to)
    date_ok = dates[0] if len(dates) == 1 else (dates[0] & dates[1]) if dates else F.lit(True)
    search_ok = text_condition(s.search) if s.search else F.lit(True)
    cells = (facts.groupBy(effective_month(rules=rules).alias("month"), *CELL_KEYS,
                           F.year("executed_on").alias("year"), date_ok.alias("date_ok"),
                           search_ok.alias("search_ok"))
                  .agg(F.count(F.lit(1)).alias("calls"), F.min("executed_on").alias("first_date"),
                       F.max("executed_on").alias("last_date"))
                  .withColumn("month_no", month_number("month", rules)))
    # Every block of the page reads the cells; writing them once keeps the page at one fact scan.
    return materialize(cells)


def cell_predicate(spec: FilterSpec, rules: Rules = DEFAULT_RULES, without: str | None = None) -> Column:
    """The report filter evaluated on panel cells, optionally without one dimension's list."""
    s = spec.normalized(rules)
    if without is not None:
        s = s.without(without)
    parts: list[Column] = []
    if not s.months and (s.date_from is not None or s.date_to is not None):
        parts.append(F.col("date_ok"))
    if s.months:
        parts.append(F.col("month").isin(list(s.months)))
    for dim, col in DIMENSION_COLUMNS.items():
        if col is None:
            continue
        values = getattr(s, _LIST_FIELDS[dim])
        if values:
            parts.append(F.col(col).isin(list(values)))
    if s.search:
        parts.append(F.col("search_ok"))
    out = F.lit(True)
    for p in parts:
        out = out & p
    return F.coalesce(out, F.lit(False))


def block(df: DataFrame, name: str, order: list) -> DataFrame:
    """Rows of one page block as (block, position, payload JSON); such a block is a small aggregate."""
    return numbered_block(df.withColumn("_row", F.row_number().over(Window.orderBy(*(order or [F.lit(1)])))), name)


def numbered_block(df: DataFrame, name: str) -> DataFrame:
    """The same for rows of any number that already carry their position in the block as ``_row``."""
    return df.select(F.lit(name).alias("block"), F.col("_row").cast("int").alias("position"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "_row"])).alias("payload"))


def union_blocks(blocks: list[DataFrame]) -> DataFrame:
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


# ---------------------------------------------------------------- blocks over cells

def monthly_from_cells(cells: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    sel = cells.filter(cell_predicate(spec, rules))
    elig = eligible_under(spec.override_in_scope(rules), rules=rules)
    out = (sel.groupBy("month", "month_no").agg(*kpis.kpi_measures(elig, rules, weight="calls")))
    return kpis.with_rate(out).select("month", "month_no", *kpis.COUNT_COLUMNS, "rate")


def profile_from_cells(cells: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    first, last = rules.default_date_range
    return cells.agg(
        F.coalesce(F.sum("calls"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.min("first_date"), F.lit(first).cast("date")).alias("first_date"),
        F.coalesce(F.max("last_date"), F.lit(last).cast("date")).alias("last_date"),
        F.coalesce(F.sum(F.when(cell_predicate(spec, rules), F.col("calls"))), F.lit(0)).cast("long")
         .alias("filtered_rows"))


def facets_from_cells(cells: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    entries = []
    for dim, col in FACET_DIMENSIONS:
        keep = cell_predicate(spec, rules, without=dim) & F.col(col).isNotNull()
        if dim == "insurer":
            keep = keep & ~F.col(col).isin(list(rules.insurer_facet_hidden))
        entries.append(F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("value"), keep.alias("keep")))
    opts = cells.select(F.inline(F.array(*entries))).filter("keep").select("dimension", "value").distinct()
    return with_group_position(opts, "dimension", [F.col("value").asc()], overall="_row")


def months_from_cells(cells: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    m = cells.filter(cell_predicate(spec, rules, without="month")).select("month", "month_no").distinct()
    return m.withColumn("position", F.row_number().over(Window.orderBy("month_no", "month")).cast("int"))


def coverage_from_months(months: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    cal = months.filter(F.col("month_no") <= 12)
    return cal.agg(F.coalesce(F.min_by("month", "month_no"), F.lit(rules.month_names[0])).alias("first_month"),
                   F.coalesce(F.max_by("month", "month_no"), F.lit(rules.month_names[-1])).alias("last_month"))


def _side_long(cells: DataFrame, spec: FilterSpec, rules: Rules, drop_null_status: bool) -> DataFrame:
    sel = cells.filter(cell_predicate(spec, rules))
    side = F.when(eligible_under(spec.override_in_scope(rules), rules=rules), F.lit("eligible")).otherwise(
        F.lit("ineligible"))
    if drop_null_status:
        sel = sel.filter(F.col("status_key").isNotNull())
        status = F.col("status_key")
    else:
        status = F.coalesce(F.col("status_key"), F.lit(rules.no_data))
    return (sel.groupBy(side.alias("side"), status.alias("status"), "month", "month_no")
               .agg(F.sum("calls").alias("calls")))


def _retained_period_desk(cells: DataFrame, spec: FilterSpec, rules: Rules) -> DataFrame:
    sel = cells.filter(cell_predicate(spec, rules) & is_retained(rules=rules)
                       & F.col("desk_key").isin(rules.inbound, rules.outbound))
    agg = sel.groupBy("month", "month_no", "year", F.col("desk_key").alias("desk")).agg(
        F.sum("calls").cast("long").alias("retained"))
    out = breakdowns.period_labels(agg, [F.col("year").asc_nulls_last(), "month_no", "month", "desk"], rules)
    return out.select("period", "month", "month_no", "year", "desk", "retained", "position")


# ---------------------------------------------------------------- pages

def dashboard_view(facts: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly KPIs, period totals, profile, dropdown options, month list and coverage."""
    cells = panel_cells(facts, spec, rules)
    monthly = monthly_from_cells(cells, spec, rules)
    months = months_from_cells(cells, spec, rules)
    return union_blocks([
        block(monthly, "monthly_kpis", ["month_no", "month"]),
        block(kpis.totals_of(monthly, "TOTAL", rules.total_month_no).drop("month", "month_no"), "period_kpis", []),
        block(profile_from_cells(cells, spec, rules), "table_profile", []),
        numbered_block(facets_from_cells(cells, spec, rules), "facet_options"),
        block(months, "month_facet", ["position"]),
        block(coverage_from_months(months, rules), "period_coverage", []),
    ])


def detail_view(facts: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly KPIs with a TOTAL row, insurer-by-month matrix, and both status matrices."""
    cells = panel_cells(apply_filters(facts, spec, rules), spec, rules)
    monthly = monthly_from_cells(cells, spec, rules)
    with_total = monthly.unionByName(kpis.totals_of(monthly, "TOTAL", rules.total_month_no))
    fam_long = (cells.filter(cell_predicate(spec, rules))
                     .groupBy("month", "month_no", insurer_family(rules=rules).alias("family"))
                     .agg(F.sum("calls").alias("calls")))
    status = pivots.status_month_pivot_from(_side_long(cells, spec, rules, drop_null_status=False), rules)
    return union_blocks([
        block(with_total, "monthly_kpis_with_total", ["month_no", "month"]),
        block(pivots.insurer_month_pivot_from(fam_long, rules), "insurer_month_pivot", ["month_no", "month"]),
        block(status, "status_month_pivot", ["side", "position"]),
    ])


def results_view(facts: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly KPIs and status-by-month shares for eligible and ineligible calls."""
    cells = panel_cells(apply_filters(facts, spec, rules), spec, rules)
    shares = pivots.status_share_pivot_from(_side_long(cells, spec, rules, drop_null_status=True), rules)
    return union_blocks([
        block(monthly_from_cells(cells, spec, rules), "monthly_kpis", ["month_no", "month"]),
        block(shares, "status_share_pivot", ["side", F.col("status") == "TOTAL", F.col("total").desc(), "status"]),
    ])


def trends_view(facts: DataFrame, spec: FilterSpec, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Retained per period and desk, the trend table, the peak period and the retention mix."""
    cells = panel_cells(apply_filters(facts, spec, rules), spec, rules)
    per_desk = _retained_period_desk(cells, spec, rules)
    trend = pivots.desk_trend_from(per_desk, rules)
    sel = cells.filter(cell_predicate(spec, rules))
    s = F.col("status_key")
    mix = sel.agg(
        F.coalesce(F.sum(F.when(s == rules.plain_retained_status, F.col("calls"))), F.lit(0)).cast("long")
         .alias("retenido"),
        F.coalesce(F.sum(F.when(s.isin(list(rules.cancel_sale_statuses)), F.col("calls"))), F.lit(0)).cast("long")
         .alias("cancel_sale"))
    total = F.col("retenido") + F.col("cancel_sale")
    mix = mix.select("retenido", "cancel_sale", total.alias("total"),
                     percent(F.col("retenido"), total).alias("retenido_share"),
                     percent(F.col("cancel_sale"), total).alias("cancel_sale_share"))
    return union_blocks([
        block(per_desk, "retained_by_period_desk", ["position"]),
        block(trend, "desk_trend_pivot", ["position"]),
        block(pivots.peak_from(trend, spec.desks), "peak_period", []),
        block(mix, "retention_mix", []),
    ])


def requests_analysis_view(facts: DataFrame, spec: FilterSpec, k: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Full product ranking and the top k cancellation reasons with shares, from one scan.

    Products and reasons are counted in the same aggregation: each row emits
    up to two ``(kind, name)`` entries with ``inline``.
    """
    df = apply_filters(facts, spec, rules)
    entries = F.array(
        F.struct(F.lit("product").alias("kind"), F.col("product").alias("name"), (~is_blank("product")).alias("keep")),
        F.struct(F.lit("reason").alias("kind"), F.col("reason").alias("name"), (~is_blank("reason")).alias("keep")))
    counts = materialize(df.select(F.inline(entries)).filter("keep")
                           .groupBy("kind", "name").agg(F.count(F.lit(1)).cast("long").alias("calls")))
    products = counts.filter(F.col("kind") == "product").drop("kind")
    reasons = counts.filter(F.col("kind") == "reason").drop("kind")
    product_total = products.select(F.coalesce(F.sum("calls"), F.lit(0)).cast("long")).scalar()
    ranked = with_global_position(products, [F.col("calls").desc(), F.col("name").asc()])
    ranking = ranked.select("name", "calls", "position", product_total.alias("total"))
    full_total = reasons.select(F.coalesce(F.sum("calls"), F.lit(0)).cast("long")).scalar()
    top = reasons.orderBy(F.col("calls").desc(), F.col("name").asc()).limit(k)
    whole = Window.partitionBy()
    top = (top.withColumn("position", F.row_number().over(
                Window.orderBy(F.col("calls").desc(), F.col("name").asc())).cast("int"))
              .withColumn("leader_calls", F.max("calls").over(whole))
              .withColumn("topk_total", F.sum("calls").over(whole).cast("long"))
              .select("name", "calls", "position", "leader_calls",
                      (F.col("calls") / full_total * 100.0).alias("share"),
                      (F.col("calls") / F.col("leader_calls") * 100.0).alias("to_leader"),
                      "topk_total", full_total.alias("full_total")))
    product_block = ranking.select(F.lit("product_ranking").alias("block"), "position",
                                   F.to_json(F.struct("name", "calls", "position", "total")).alias("payload"))
    return union_blocks([product_block, block(top, "top_reasons", ["position"])])


def distributor_view(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly KPIs and the summary of every roster distributor from one scan, override on its distributor."""
    monthly = materialize(kpis.distributor_monthly_kpis(facts, rules))
    summary = kpis.distributor_summary_from(monthly, rules)
    return union_blocks([
        block(monthly, "distributor_monthly_kpis", ["distributor", "month_no", "month"]),
        block(summary, "distributor_summary", ["position"]),
    ])
