"""Report jobs over the stored fact table, one function per report.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame. Reports that take a filter run with the example selection
named beside them; the operators in ``retentio.operators`` take any
``FilterSpec``. Each report's checking SQL (DuckDB, over the same tables)
sits next to it and is what the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.functions import calendar, outcomes
from retentio.functions.outcomes import eligible_under, is_eligible, is_retained
from retentio.operators import breakdowns, facets, filters, kpis, pivots, rankings
from retentio.operators.filters import FilterSpec
from retentio.plans.sql import (
    COUNT_LIST, EFFECTIVE_MONTH, ELIGIBLE, FACTS_CTE, FAMILY, MONTHS, OVERRIDDEN, RETAINED, SHORTS, blank,
    kpi_counts, month_no, pct, rate,
)
from retentio.rules import DEFAULT_RULES
from retentio.sources.tables import call_facts

# Example selections used by the filtered reports.
# The flagship report: one distributor (so the insurer override applies) and a date range.
FLAGSHIP_FILTER = FilterSpec(date_from="2025-01-01", date_to="2026-06-30", distributors=(" ceo ",))
# A filter-panel selection touching every kind of part.
PANEL_FILTER = FilterSpec(
    date_from="2025-04-01", date_to="2026-09-30", distributors=("gdo", "CEO "), desks=("INBOUND",),
    statuses=("retenido", "cancelado", "CANCELADO + REINTEGRO"), classifications=("apto", "otro"), search=" vida ",
)
# A month list switches the date range off; search with a one-character wildcard.
MONTH_FILTER = FilterSpec(
    date_from="2026-03-01", date_to="2026-03-31", months=(" enero", "FEBRERO", "sin mes"),
    channels=("telefonico", "digital"), search="1000_",
)
DIMENSION_LISTS = dict(months=("ENERO", " marzo "), distributors=("GDO", "surtigas"), insurers=("GNP", "ikE"),
                       desks=("INBOUND", "OUTBOUND"), classifications=("APTO", "pendiente"))
DATE_BOUNDS = ("2025-06-01", "2026-02-28")
SEARCH_TEXT = "  vi_a "
OVERRIDE_DISTRIBUTORS = (" ceo",)


def _facts(spark: SparkSession, tables: str) -> DataFrame:
    return call_facts(spark, tables)


# ---------------------------------------------------------------- KPIs

def monthly_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Per effective month: calls, desks, retained, eligible, ineligible and the rate (whole table)."""
    return kpis.monthly_kpis(_facts(spark, tables))


MONTHLY_KPIS_SQL = f"""WITH {FACTS_CTE}
SELECT eff_month AS month, {month_no('eff_month')} AS month_no, {COUNT_LIST}, {rate('retained', 'eligible')} AS rate
FROM (SELECT eff_month, {kpi_counts()} FROM facts GROUP BY eff_month)"""


def filtered_monthly_kpis(spark: SparkSession, tables: str, spec: FilterSpec = FLAGSHIP_FILTER) -> DataFrame:
    """The flagship report: monthly KPIs under the example filter, override applied."""
    return kpis.monthly_kpis(_facts(spark, tables), spec)


_FLAGSHIP_WHERE = ("distributor_key IN ('CEO') AND (executed_on IS NULL OR executed_on >= DATE '2025-01-01') "
                   "AND (executed_on IS NULL OR executed_on <= DATE '2026-06-30')")
FILTERED_MONTHLY_KPIS_SQL = f"""WITH {FACTS_CTE}, sel AS (
  SELECT *, elig AND NOT {OVERRIDDEN} AS elig_o FROM facts WHERE {_FLAGSHIP_WHERE})
SELECT eff_month AS month, {month_no('eff_month')} AS month_no, {COUNT_LIST}, {rate('retained', 'eligible')} AS rate
FROM (SELECT eff_month, {kpi_counts('elig_o')} FROM sel GROUP BY eff_month)"""


def period_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """The KPI counts of the whole table in one row."""
    return kpis.period_kpis(_facts(spark, tables))


PERIOD_KPIS_SQL = f"""WITH {FACTS_CTE}
SELECT {COUNT_LIST}, {rate('retained', 'eligible')} AS rate FROM (SELECT {kpi_counts()} FROM facts)"""


def monthly_kpis_with_total(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly KPIs plus a TOTAL row."""
    return kpis.monthly_kpis_with_total(_facts(spark, tables))


MONTHLY_KPIS_WITH_TOTAL_SQL = f"""{MONTHLY_KPIS_SQL}
UNION ALL
SELECT 'TOTAL', 100, {COUNT_LIST}, {rate('retained', 'eligible')} FROM (WITH {FACTS_CTE} SELECT {kpi_counts()} FROM facts)"""


def distributor_monthly_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly KPIs per roster distributor, override applied to CEO."""
    return kpis.distributor_monthly_kpis(_facts(spark, tables))


DISTRIBUTOR_MONTHLY_KPIS_SQL = f"""WITH {FACTS_CTE}, sel AS (
  SELECT *, elig AND NOT (distributor_key = 'CEO' AND {OVERRIDDEN}) AS elig_o FROM facts
  WHERE distributor_key IN ('GDO','SURTIGAS','CEO','CARIBE','EFIGAS'))
SELECT distributor, eff_month AS month, {month_no('eff_month')} AS month_no, {COUNT_LIST},
       {rate('retained', 'eligible')} AS rate
FROM (SELECT distributor_key AS distributor, eff_month, {kpi_counts('elig_o')} FROM sel GROUP BY ALL)"""


def distributor_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Calls, retained and rate per roster distributor, zeros when absent."""
    return kpis.distributor_summary(_facts(spark, tables))


DISTRIBUTOR_SUMMARY_SQL = f"""WITH {FACTS_CTE},
roster(distributor, position) AS (VALUES ('GDO',1),('SURTIGAS',2),('CEO',3),('CARIBE',4),('EFIGAS',5)),
agg AS (SELECT distributor_key AS distributor, count(*) AS calls, count_if(ret) AS retained,
               count_if(elig AND NOT (distributor_key = 'CEO' AND {OVERRIDDEN})) AS eligible
        FROM facts GROUP BY 1)
SELECT r.distributor, CAST(r.position AS INTEGER) AS position, CAST(coalesce(calls,0) AS BIGINT) AS calls,
       CAST(coalesce(retained,0) AS BIGINT) AS retained, CAST(coalesce(eligible,0) AS BIGINT) AS eligible,
       {rate('coalesce(retained,0)', 'coalesce(eligible,0)')} AS rate
FROM roster r LEFT JOIN agg USING (distributor)"""


def retention_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel of the whole table: totals, lost, and seven shares."""
    return kpis.retention_funnel(_facts(spark, tables))


RETENTION_FUNNEL_SQL = f"""WITH {FACTS_CTE}, k AS (SELECT {kpi_counts()} FROM facts),
l AS (SELECT *, CAST(greatest(eligible - retained, 0) AS BIGINT) AS lost FROM k)
SELECT total, eligible, ineligible, retained, lost, inbound, outbound,
  {pct('eligible', 'total')} AS eligible_share, {pct('ineligible', 'total')} AS ineligible_share,
  {pct('retained', 'total')} AS retained_share, {pct('inbound', 'total')} AS inbound_share,
  {pct('outbound', 'total')} AS outbound_share, {pct('retained', 'eligible')} AS retained_of_eligible,
  {pct('lost', 'eligible')} AS lost_of_eligible
FROM l"""


def desk_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Inbound, outbound and total rows of eligibility and retention."""
    return kpis.desk_breakdown(_facts(spark, tables))


DESK_BREAKDOWN_SQL = f"""WITH {FACTS_CTE}, k AS (SELECT {kpi_counts()} FROM facts),
r AS (
  SELECT 'INBOUND' AS desk, inbound AS calls, inbound_eligible AS eligible, inbound_ineligible AS ineligible,
         inbound_retained AS retained FROM k
  UNION ALL SELECT 'OUTBOUND', outbound, outbound_eligible, outbound_ineligible, outbound_retained FROM k
  UNION ALL SELECT 'TOTAL', total, eligible, ineligible, retained FROM k)
SELECT desk, calls, eligible, ineligible, retained, {pct('retained', 'eligible')} AS retained_of_eligible,
       {pct('retained', 'calls')} AS retained_of_calls FROM r"""


def retention_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Plain RETENIDO against cancel-plus-sale."""
    return kpis.retention_mix(_facts(spark, tables))


RETENTION_MIX_SQL = f"""WITH k AS (
  SELECT CAST(count_if(status_key = 'RETENIDO') AS BIGINT) AS retenido,
         CAST(count_if(status_key IN ('CANCELADO + VENTA','CANCELADA + VENTA')) AS BIGINT) AS cancel_sale
  FROM call_facts)
SELECT retenido, cancel_sale, retenido + cancel_sale AS total, {pct('retenido', 'retenido + cancel_sale')} AS retenido_share,
       {pct('cancel_sale', 'retenido + cancel_sale')} AS cancel_sale_share FROM k"""


# ---------------------------------------------------------------- outcome columns

def classify_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Retained, eligible and ineligible flags of every fact row."""
    f = _facts(spark, tables)
    return f.select("call_id", is_retained().alias("retained"), is_eligible().alias("eligible"),
                    (~is_eligible()).alias("ineligible"))


CLASSIFY_OUTCOMES_SQL = f"""SELECT call_id, {RETAINED} AS retained, {ELIGIBLE} AS eligible, NOT {ELIGIBLE} AS ineligible
FROM call_facts"""


def override_eligibility(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome flags under the example distributor list (exactly CEO, so the override applies)."""
    f = _facts(spark, tables)
    scope = FilterSpec(distributors=OVERRIDE_DISTRIBUTORS).override_in_scope()
    elig = eligible_under(scope)
    return f.select("call_id", is_retained().alias("retained"), elig.alias("eligible"), (~elig).alias("ineligible"))


OVERRIDE_ELIGIBILITY_SQL = f"""SELECT call_id, {RETAINED} AS retained, {ELIGIBLE} AND NOT {OVERRIDDEN} AS eligible,
       NOT ({ELIGIBLE} AND NOT {OVERRIDDEN}) AS ineligible FROM call_facts"""


def insurer_family(spark: SparkSession, tables: str) -> DataFrame:
    """Insurer family of every fact row."""
    return _facts(spark, tables).select("call_id", outcomes.insurer_family().alias("family"))


INSURER_FAMILY_SQL = f"SELECT call_id, {FAMILY} AS family FROM call_facts"


def effective_month(spark: SparkSession, tables: str) -> DataFrame:
    """Effective month and ordinal of every fact row."""
    f = _facts(spark, tables)
    return f.select("call_id", calendar.effective_month().alias("month")).withColumn(
        "month_no", calendar.month_number("month"))


EFFECTIVE_MONTH_SQL = f"""SELECT call_id, {EFFECTIVE_MONTH} AS month, {month_no(EFFECTIVE_MONTH)} AS month_no
FROM call_facts"""


# ---------------------------------------------------------------- filters

def apply_filters(spark: SparkSession, tables: str, spec: FilterSpec = MONTH_FILTER) -> DataFrame:
    """Fact rows passing the example month-list filter (its date bounds are switched off)."""
    return filters.apply_filters(_facts(spark, tables), spec)


APPLY_FILTERS_SQL = f"""SELECT * FROM call_facts
WHERE {EFFECTIVE_MONTH} IN ('ENERO','FEBRERO','SIN MES') AND channel_key IN ('TELEFONICO','DIGITAL')
  AND (contract ILIKE '%1000_%' OR seller ILIKE '%1000_%' OR product ILIKE '%1000_%' OR reason ILIKE '%1000_%')"""


def filter_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows matching the example dimension lists."""
    return filters.filter_dimensions(_facts(spark, tables), **DIMENSION_LISTS)


FILTER_DIMENSIONS_SQL = f"""SELECT * FROM call_facts
WHERE {EFFECTIVE_MONTH} IN ('ENERO','MARZO') AND distributor_key IN ('GDO','SURTIGAS')
  AND insurer_key IN ('GNP','IKE') AND desk_key IN ('INBOUND','OUTBOUND')
  AND classification_key IN ('APTO','PENDIENTE')"""


def filter_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows inside the example execution-date bounds, or without a date."""
    return filters.filter_date_range(_facts(spark, tables), *DATE_BOUNDS)


FILTER_DATE_RANGE_SQL = """SELECT * FROM call_facts
WHERE (executed_on IS NULL OR executed_on >= DATE '2025-06-01')
  AND (executed_on IS NULL OR executed_on <= DATE '2026-02-28')"""


def filter_text(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows whose contract, seller, product or reason matches the example search."""
    return filters.filter_text(_facts(spark, tables), SEARCH_TEXT)


FILTER_TEXT_SQL = """SELECT * FROM call_facts
WHERE lower(contract) LIKE '%vi_a%' OR lower(seller) LIKE '%vi_a%' OR lower(product) LIKE '%vi_a%'
   OR lower(reason) LIKE '%vi_a%'"""


# ---------------------------------------------------------------- facets

_PANEL_PARTS = {
    "dates": "(executed_on IS NULL OR executed_on >= DATE '2025-04-01') AND "
             "(executed_on IS NULL OR executed_on <= DATE '2026-09-30')",
    "distributor": "distributor_key IN ('GDO','CEO')",
    "desk": "desk_key IN ('INBOUND')",
    "status": "status_key IN ('RETENIDO','CANCELADO','CANCELADO + REINTEGRO')",
    "classification": "classification_key IN ('APTO')",
    "search": "(contract ILIKE '%vida%' OR seller ILIKE '%vida%' OR product ILIKE '%vida%' OR reason ILIKE '%vida%')",
}


def _panel_where(without: str | None = None) -> str:
    return " AND ".join(v for k, v in _PANEL_PARTS.items() if k != without)


def table_profile(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """Rows, date range and rows passing the example panel filter."""
    return facets.table_profile(_facts(spark, tables), spec)


TABLE_PROFILE_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_rows,
  coalesce(min(executed_on), DATE '2026-01-01') AS first_date, coalesce(max(executed_on), DATE '2026-12-31') AS last_date,
  CAST(count_if({_panel_where()}) AS BIGINT) AS filtered_rows FROM call_facts"""


def facet_options(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """Options of six dropdowns under the example panel filter."""
    return facets.facet_options(_facts(spark, tables), spec)


def _facet_sql() -> str:
    parts = []
    for dim, col in (("distributor", "distributor_key"), ("insurer", "insurer_key"), ("channel", "channel_key"),
                     ("desk", "desk_key"), ("status", "status_key"), ("classification", "classification_key")):
        extra = " AND insurer_key NOT IN ('NO APLICA','NO APTO')" if dim == "insurer" else ""
        parts.append(f"SELECT DISTINCT '{dim}' AS dimension, {col} AS value FROM call_facts "
                     f"WHERE {col} IS NOT NULL AND {_panel_where(dim)}{extra}")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) "
            f"AS position FROM (\n{body})")


FACET_OPTIONS_SQL = _facet_sql()


def month_facet(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """Effective months under the example panel filter without its month list."""
    return facets.month_facet(_facts(spark, tables), spec)


MONTH_FACET_SQL = f"""WITH m AS (SELECT DISTINCT {EFFECTIVE_MONTH} AS month FROM call_facts WHERE {_panel_where()})
SELECT month, {month_no('month')} AS month_no,
       CAST(row_number() OVER (ORDER BY {month_no('month')}, month) AS INTEGER) AS position FROM m"""


def period_coverage(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """First and last calendar month under the example panel filter."""
    return facets.period_coverage(_facts(spark, tables), spec)


PERIOD_COVERAGE_SQL = f"""WITH m AS (SELECT DISTINCT {EFFECTIVE_MONTH} AS month FROM call_facts WHERE {_panel_where()}),
c AS (SELECT month, {month_no('month')} AS n FROM m WHERE {month_no('month')} <= 12)
SELECT coalesce(arg_min(month, n), 'ENERO') AS first_month, coalesce(arg_max(month, n), 'DICIEMBRE') AS last_month
FROM c"""


# ---------------------------------------------------------------- breakdowns

def insurer_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Calls by effective month and insurer family."""
    return breakdowns.insurer_monthly(_facts(spark, tables))


INSURER_MONTHLY_SQL = f"""WITH f AS (SELECT {EFFECTIVE_MONTH} AS month, {FAMILY} AS family FROM call_facts)
SELECT month, {month_no('month')} AS month_no, family, CAST(count(*) AS BIGINT) AS calls FROM f GROUP BY month, family"""


def status_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Calls by eligibility side, status and effective month."""
    return breakdowns.status_monthly(_facts(spark, tables))


_SIDE = f"CASE WHEN {ELIGIBLE} THEN 'eligible' ELSE 'ineligible' END"
STATUS_MONTHLY_SQL = f"""WITH f AS (SELECT {_SIDE} AS side, status_key AS status, {EFFECTIVE_MONTH} AS month FROM call_facts)
SELECT side, status, month, {month_no('month')} AS month_no, CAST(count(*) AS BIGINT) AS calls
FROM f GROUP BY side, status, month"""


def status_monthly_labelled(spark: SparkSession, tables: str) -> DataFrame:
    """Calls by side, status (NULL as SIN DATO) and effective month."""
    return breakdowns.status_monthly_labelled(_facts(spark, tables))


STATUS_MONTHLY_LABELLED_SQL = f"""WITH f AS (
  SELECT {_SIDE} AS side, coalesce(status_key, 'SIN DATO') AS status, {EFFECTIVE_MONTH} AS month FROM call_facts)
SELECT side, status, month, {month_no('month')} AS month_no, CAST(count(*) AS BIGINT) AS calls
FROM f GROUP BY side, status, month"""


def retained_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Retained calls by year and effective month with period labels."""
    return breakdowns.retained_by_period(_facts(spark, tables))


def _short(m: str) -> str:
    return (f"CASE WHEN list_position({MONTHS}, {m}) IS NOT NULL THEN {SHORTS}[list_position({MONTHS}, {m})] "
            f"WHEN {m} = 'SIN MES' THEN 'Sin mes' ELSE {m} END")


RETAINED_BY_PERIOD_SQL = f"""WITH a AS (
  SELECT {EFFECTIVE_MONTH} AS month, CAST(year(executed_on) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS retained
  FROM call_facts WHERE {RETAINED} GROUP BY 1, 2),
y AS (SELECT count(DISTINCT year) AS n FROM a)
SELECT CASE WHEN y.n > 1 AND year IS NOT NULL THEN {_short('month')} || ' ' || CAST(year AS VARCHAR)
            ELSE {_short('month')} END AS period,
       month, {month_no('month')} AS month_no, year, retained,
       CAST(row_number() OVER (ORDER BY year NULLS LAST, {month_no('month')}, month) AS INTEGER) AS position
FROM a, y"""


def retained_by_period_desk(spark: SparkSession, tables: str) -> DataFrame:
    """Retained calls by year, effective month and desk (inbound, outbound)."""
    return breakdowns.retained_by_period_desk(_facts(spark, tables))


RETAINED_BY_PERIOD_DESK_SQL = f"""WITH a AS (
  SELECT {EFFECTIVE_MONTH} AS month, CAST(year(executed_on) AS INTEGER) AS year, desk_key AS desk,
         CAST(count(*) AS BIGINT) AS retained
  FROM call_facts WHERE {RETAINED} AND desk_key IN ('INBOUND','OUTBOUND') GROUP BY 1, 2, 3),
y AS (SELECT count(DISTINCT year) AS n FROM a)
SELECT CASE WHEN y.n > 1 AND year IS NOT NULL THEN {_short('month')} || ' ' || CAST(year AS VARCHAR)
            ELSE {_short('month')} END AS period,
       month, {month_no('month')} AS month_no, year, desk, retained,
       CAST(row_number() OVER (ORDER BY year NULLS LAST, {month_no('month')}, month, desk) AS INTEGER) AS position
FROM a, y"""


# ---------------------------------------------------------------- pivots

def insurer_month_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar month by insurer family with a TOTAL row."""
    return pivots.insurer_month_pivot(_facts(spark, tables))


def _family_sums() -> str:
    fams = ["ALFA", "HDI", "SURA", "GNP", "PROEXEQUIAL", "IKE", "OTRAS", "SIN DATO"]
    return ", ".join(f"CAST(count_if(family = '{f}') AS BIGINT) AS {f.lower().replace(' ', '_')}" for f in fams)


INSURER_MONTH_PIVOT_SQL = f"""WITH f AS (SELECT {EFFECTIVE_MONTH} AS month, {FAMILY} AS family FROM call_facts),
p AS (SELECT month, {month_no('month')} AS month_no, {_family_sums()} FROM f WHERE {month_no('month')} <= 12 GROUP BY month
      UNION ALL SELECT 'TOTAL', 100, {_family_sums()} FROM f)
SELECT *, alfa + hdi + sura + gnp + proexequial + ike + otras + sin_dato AS total FROM p"""


def status_month_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Status by month per side with totals, largest first."""
    return pivots.status_month_pivot(_facts(spark, tables))


def _month_sums() -> str:
    names = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre",
             "noviembre", "diciembre"]
    cols = [f"CAST(count_if(month_no = {i + 1}) AS BIGINT) AS {n}" for i, n in enumerate(names)]
    cols.append("CAST(count_if(month_no > 12) AS BIGINT) AS other")
    cols.append("CAST(count(*) AS BIGINT) AS total")
    return ", ".join(cols)


_MONTH_COLS = ("enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre, noviembre, "
               "diciembre, other, total")
STATUS_MONTH_PIVOT_SQL = f"""WITH f AS (
  SELECT {_SIDE} AS side, coalesce(status_key, 'SIN DATO') AS status, {month_no(EFFECTIVE_MONTH)} AS month_no
  FROM call_facts),
s AS (SELECT side, status, {_month_sums()} FROM f GROUP BY side, status),
sides(side) AS (VALUES ('eligible'), ('ineligible')),
t AS (SELECT sides.side, 'TOTAL' AS status, {_month_sums()} FROM sides LEFT JOIN f ON f.side = sides.side
      GROUP BY sides.side)
SELECT side, status, CAST(row_number() OVER (PARTITION BY side ORDER BY total DESC, status) AS INTEGER) AS position,
       {_MONTH_COLS} FROM s
UNION ALL
SELECT t.side, 'TOTAL', CAST((SELECT count(*) FROM s WHERE s.side = t.side) + 1 AS INTEGER),
       t.enero, t.febrero, t.marzo, t.abril, t.mayo, t.junio, t.julio, t.agosto, t.septiembre, t.octubre,
       t.noviembre, t.diciembre, t.other,
       t.enero + t.febrero + t.marzo + t.abril + t.mayo + t.junio + t.julio + t.agosto + t.septiembre + t.octubre
       + t.noviembre + t.diciembre + t.other
FROM t"""


def status_share_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Status by month per side with shares of the side total; NULL statuses dropped."""
    return pivots.status_share_pivot(_facts(spark, tables))


STATUS_SHARE_PIVOT_SQL = f"""WITH f AS (
  SELECT {_SIDE} AS side, status_key AS status, {month_no(EFFECTIVE_MONTH)} AS month_no
  FROM call_facts WHERE status_key IS NOT NULL),
s AS (SELECT side, status, {_month_sums()} FROM f GROUP BY side, status),
sides(side) AS (VALUES ('eligible'), ('ineligible')),
t0 AS (SELECT sides.side, {_month_sums().replace('count(*)', 'count(f.side)')} FROM sides LEFT JOIN f ON f.side = sides.side
       GROUP BY sides.side),
u AS (SELECT * FROM s UNION ALL SELECT side, 'TOTAL', {_MONTH_COLS} FROM t0)
SELECT u.side, u.status, u.enero, u.febrero, u.marzo, u.abril, u.mayo, u.junio, u.julio, u.agosto, u.septiembre,
       u.octubre, u.noviembre, u.diciembre, u.other, u.total, {pct('u.total', 't0.total')} AS share
FROM u JOIN t0 ON u.side = t0.side"""


def desk_trend_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Retained calls per period label with inbound and outbound columns."""
    return pivots.desk_trend_pivot(_facts(spark, tables))


DESK_TREND_PIVOT_SQL = f"""WITH r AS ({RETAINED_BY_PERIOD_DESK_SQL}),
g AS (SELECT period, CAST(coalesce(sum(retained) FILTER (WHERE desk = 'INBOUND'), 0) AS BIGINT) AS inbound,
             CAST(coalesce(sum(retained) FILTER (WHERE desk = 'OUTBOUND'), 0) AS BIGINT) AS outbound,
             min(position) AS first_position FROM r GROUP BY period)
SELECT period, CAST(row_number() OVER (ORDER BY first_position) AS INTEGER) AS position, inbound, outbound FROM g
UNION ALL
SELECT 'TOTAL', CAST((SELECT count(*) FROM g) + 1 AS INTEGER),
       CAST(coalesce((SELECT sum(inbound) FROM g), 0) AS BIGINT), CAST(coalesce((SELECT sum(outbound) FROM g), 0) AS BIGINT)"""


def peak_period(spark: SparkSession, tables: str) -> DataFrame:
    """The period with most retentions (no desk selected: the larger desk counts)."""
    return pivots.peak_period(_facts(spark, tables))


PEAK_PERIOD_SQL = f"""WITH t AS ({DESK_TREND_PIVOT_SQL}),
v AS (SELECT period, position, greatest(inbound, outbound) AS value FROM t WHERE period <> 'TOTAL'),
b AS (SELECT period, value FROM v ORDER BY value DESC, position LIMIT 1)
SELECT coalesce((SELECT period FROM b), '-') AS period, CAST(coalesce((SELECT value FROM b), 0) AS BIGINT) AS retained"""


# ---------------------------------------------------------------- rankings

def product_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Calls per product as stored, most first, with the grand total."""
    return rankings.product_ranking(_facts(spark, tables))


def _ranking_sql(col: str) -> str:
    return f"""WITH c AS (SELECT {col} AS name, CAST(count(*) AS BIGINT) AS calls FROM call_facts
  WHERE NOT {blank(col)} GROUP BY 1)
SELECT name, calls, CAST(row_number() OVER (ORDER BY calls DESC, name) AS INTEGER) AS position,
       CAST(sum(calls) OVER () AS BIGINT) AS total FROM c"""


PRODUCT_RANKING_SQL = _ranking_sql("product")


def reason_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Calls per cancellation reason as stored, most first, with the grand total."""
    return rankings.reason_ranking(_facts(spark, tables))


REASON_RANKING_SQL = _ranking_sql("reason")


def top_k_with_share(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten reasons with share of all reasons and ratio to the leader."""
    return rankings.top_k_with_share(_facts(spark, tables), k=10)


TOP_K_WITH_SHARE_SQL = f"""WITH r AS ({REASON_RANKING_SQL}), t AS (SELECT * FROM r WHERE position <= 10)
SELECT name, calls, position, CAST(max(calls) OVER () AS BIGINT) AS leader_calls,
       CAST(calls AS DOUBLE) / total * 100.0 AS share, CAST(calls AS DOUBLE) / max(calls) OVER () * 100.0 AS to_leader,
       CAST(sum(calls) OVER () AS BIGINT) AS topk_total, total AS full_total FROM t"""


def agent_retention_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Agents ranked by retention rate among eligible calls."""
    return rankings.agent_retention_ranking(_facts(spark, tables))


AGENT_RETENTION_RANKING_SQL = f"""WITH a AS (
  SELECT agent, CAST(count(*) AS BIGINT) AS calls, CAST(count_if({ELIGIBLE}) AS BIGINT) AS eligible,
         CAST(count_if({RETAINED}) AS BIGINT) AS retained FROM call_facts WHERE agent IS NOT NULL GROUP BY agent),
b AS (SELECT *, {rate('retained', 'eligible')} AS rate FROM a)
SELECT agent, calls, eligible, retained, rate,
       CAST(row_number() OVER (ORDER BY rate DESC, eligible DESC, agent) AS INTEGER) AS position FROM b"""


def agent_monthly_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Retention rate per agent, year and effective month."""
    return rankings.agent_monthly_retention(call_facts(spark, tables))


AGENT_MONTHLY_RETENTION_SQL = f"""SELECT agent, CAST(year(executed_on) AS INTEGER) AS year, {EFFECTIVE_MONTH} AS month,
  {month_no(EFFECTIVE_MONTH)} AS month_no, CAST(count(*) AS BIGINT) AS calls, CAST(count_if({ELIGIBLE}) AS BIGINT) AS eligible,
  CAST(count_if({RETAINED}) AS BIGINT) AS retained, {rate(f'count_if({RETAINED})', f'count_if({ELIGIBLE})')} AS rate
FROM call_facts WHERE agent IS NOT NULL GROUP BY 1, 2, 3"""


def find_filter_options(spark: SparkSession, tables: str) -> DataFrame:
    """Filter options that contain the letters "se"."""
    return facets.find_filter_options(call_facts(spark, tables), "se")


FIND_FILTER_OPTIONS_SQL = """SELECT dimension, value,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM (""" + " UNION ".join(
    f"SELECT '{name}' AS dimension, {column} AS value FROM call_facts" for name, column in facets.FACET_DIMENSIONS) + f""")
WHERE contains(lower(value), 'se')
  AND NOT (dimension = 'insurer' AND value IN ({", ".join(f"'{v}'" for v in DEFAULT_RULES.insurer_facet_hidden)}))"""
