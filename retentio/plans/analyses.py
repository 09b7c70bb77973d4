"""Analysis jobs over the fact table: cube, sketches, repeats, checks, clusters, model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import analytics
from retentio.plans.sql import EFFECTIVE_MONTH, ELIGIBLE, FAMILY, MONTHS, RETAINED, month_no, pct, rate
from retentio.sources.tables import call_facts


def kpi_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Retention KPIs for every combination of distributor, desk, family and month, with subtotals."""
    return analytics.kpi_cube(call_facts(spark, tables))


KPI_CUBE_SQL = f"""WITH f AS (
  SELECT distributor_key AS distributor, desk_key AS desk, {FAMILY} AS family, {EFFECTIVE_MONTH} AS month,
         {RETAINED} AS ret, {ELIGIBLE} AS elig FROM call_facts),
c AS (
  SELECT distributor, desk, family, month, grouping(distributor) = 0 AS by_distributor, grouping(desk) = 0 AS by_desk,
         grouping(family) = 0 AS by_family, grouping(month) = 0 AS by_month,
         CAST(count(*) AS BIGINT) AS total, CAST(count_if(ret) AS BIGINT) AS retained,
         CAST(count_if(elig) AS BIGINT) AS eligible
  FROM f GROUP BY CUBE (distributor, desk, family, month))
SELECT distributor, desk, family, month, CASE WHEN by_month THEN {month_no('month')} END AS month_no,
       by_distributor, by_desk, by_family, by_month, total, retained, eligible, total - eligible AS ineligible,
       {rate('retained', 'eligible')} AS rate
FROM c"""


def approx_distinct_contracts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct contracts per distributor and effective month (1% standard error)."""
    return analytics.approx_distinct_contracts(call_facts(spark, tables))


# Exact counterpart of the estimate, for accuracy checks (the estimate may differ within its error).
EXACT_DISTINCT_CONTRACTS_SQL = f"""SELECT distributor_key AS distributor, {EFFECTIVE_MONTH} AS month,
  {month_no(EFFECTIVE_MONTH)} AS month_no, CAST(count(DISTINCT contract) AS DOUBLE) AS contracts,
  CAST(count(*) AS BIGINT) AS calls
FROM call_facts GROUP BY 1, 2"""


def tenure_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of policy age at the call, per distributor."""
    return analytics.tenure_quantiles(call_facts(spark, tables))


# Policy ages per distributor, for rank checks of the approximate quantiles.
POLICY_AGES_SQL = """SELECT distributor_key AS distributor, date_diff('day', sold_on, executed_on) AS age
FROM call_facts WHERE sold_on IS NOT NULL AND executed_on IS NOT NULL AND date_diff('day', sold_on, executed_on) >= 0"""


def repeat_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Contracts contacted more than once."""
    return analytics.repeat_contacts(call_facts(spark, tables))


REPEAT_CONTACTS_SQL = f"""SELECT contract, CAST(count(*) AS BIGINT) AS calls, min(executed_on) AS first_call,
  max(executed_on) AS last_call, CAST(count(DISTINCT desk_key) AS BIGINT) AS desks,
  CAST(count_if({RETAINED}) AS BIGINT) AS retained
FROM call_facts WHERE contract IS NOT NULL GROUP BY contract HAVING count(*) >= 2"""


def month_date_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Calls whose typed month disagrees with the call date's month, per distributor."""
    return analytics.month_date_mismatch(call_facts(spark, tables))


MONTH_DATE_MISMATCH_SQL = f"""WITH f AS (
  SELECT distributor_key AS distributor,
         coalesce(list_contains({MONTHS}, month_key) AND executed_on IS NOT NULL, false) AS checked,
         coalesce(list_contains({MONTHS}, month_key) AND executed_on IS NOT NULL
                  AND month_key <> {MONTHS}[month(executed_on)], false) AS mismatched
  FROM call_facts),
a AS (SELECT distributor, CAST(count(*) AS BIGINT) AS calls, CAST(count_if(checked) AS BIGINT) AS checked,
             CAST(count_if(mismatched) AS BIGINT) AS mismatched FROM f GROUP BY distributor)
SELECT distributor, calls, checked, mismatched, {pct('mismatched', 'checked')} AS share FROM a"""


def insurer_name_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Insurer spellings grouped into clusters of the same insurer."""
    from retentio.operators.clusters import insurer_name_clusters as clusters_of

    return clusters_of(call_facts(spark, tables))


def retention_outcome_model(spark: SparkSession, tables: str) -> DataFrame:
    """Retention probability of eligible calls from July 2026, learnt from earlier eligible calls."""
    from retentio.operators.model import retention_outcome_model as model_of

    return model_of(call_facts(spark, tables), cutoff="2026-07-01")


def late_load_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Days from call to load per distributor and month, with the calls loaded over 30 days late."""
    return analytics.late_load_lag(call_facts(spark, tables))


LATE_LOAD_LAG_SQL = f"""WITH f AS (
  SELECT distributor_key AS distributor, {EFFECTIVE_MONTH} AS month,
         date_diff('day', executed_on, CAST(loaded_at AS DATE)) AS lag FROM call_facts)
SELECT distributor, month, {month_no('month')} AS month_no, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(lag) AS BIGINT) AS dated_calls, CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_calls,
       avg(lag) AS mean_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM f GROUP BY distributor, month"""
