"""Report pages: every block of one page computed together under one filter.

Each page returns long rows ``(block, position, payload)``; ``payload`` is
the block row as JSON. The filtered pages take the user's selection,
by default the example of ``retentio.plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import pages
from retentio.operators.filters import FilterSpec
from retentio.plans.reports import PANEL_FILTER
from retentio.sources.tables import call_facts


def dashboard_view(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """Dashboard: monthly KPIs, period totals, profile, dropdown options, month list and coverage."""
    return pages.dashboard_view(call_facts(spark, tables), spec)


def detail_view(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """Detail page: monthly KPIs with total, insurer-by-month matrix, status matrices."""
    return pages.detail_view(call_facts(spark, tables), spec)


def results_view(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """Results page: monthly KPIs and status-by-month shares for both eligibility sides."""
    return pages.results_view(call_facts(spark, tables), spec)


def trends_view(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """Retention trend page: retained per period and desk, trend table, peak period, mix."""
    return pages.trends_view(call_facts(spark, tables), spec)


def requests_analysis_view(spark: SparkSession, tables: str, spec: FilterSpec = PANEL_FILTER) -> DataFrame:
    """Requests analysis page: full product ranking and top ten cancellation reasons."""
    return pages.requests_analysis_view(call_facts(spark, tables), spec)


def distributor_view(spark: SparkSession, tables: str) -> DataFrame:
    """Distributor page: monthly KPIs and summary of every roster distributor."""
    return pages.distributor_view(call_facts(spark, tables))
