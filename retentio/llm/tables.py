"""Readers for the corpus tables, always with a declared schema.

``documents`` holds one text per ``doc_id``; ``labels`` marks some documents as good or toxic; ``benchmark``
holds the evaluation items that training text must not contain; ``pages`` holds crawled web pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retentio.sources.tables import table_path

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])
LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])
BENCHMARK = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("text", T.StringType()),
])
EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])
PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(folder, "documents"))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(table_path(folder, "labels"))


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BENCHMARK).parquet(table_path(folder, "benchmark"))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(table_path(folder, "pages"))


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS).parquet(table_path(folder, "embeddings"))
