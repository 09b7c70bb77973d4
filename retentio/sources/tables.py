"""Readers for the engine's tables, always with a declared schema.

A table lives in ``<folder>/<name>.parquet`` (one file or a folder of part
files). Declaring the schema skips inference, keeps types stable across
deliveries and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from a folder with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(folder, name))


def call_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_facts")


def base_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "base_sheet_rows")


def inbound_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbound_sheet_rows")


def outbound_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outbound_sheet_rows")


def sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_headers")


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_requests")
