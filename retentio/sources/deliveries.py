"""Main-feed deliveries as CSV files: UTF-8, a header line, then records of twenty cells in sheet order.

Cells may be quoted and hold line breaks, so a file is read by one task and files in parallel. A record with more or fewer
cells is bad: it is kept apart with its whole text and changes no other.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio import schema as S
from retentio.operators.shared import materialize

BAD = "bad_record"


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below the header: file (relative to ``folder``), place in the file (the header is 1), cells, bad text."""
    cells = T.StructType([T.StructField(c, T.StringType()) for c in (*S.MAIN_FEED_CELLS, BAD)])
    read = (spark.read.schema(cells).option("columnNameOfCorruptRecord", BAD).option("multiLine", True).option("lineSep", "\n")
                 .option("escape", '"').option("columnPruning", False).option("recursiveFileLookup", True).csv(folder))
    # A file is read from start to end within one partition, so these numbers count its records without a gap.
    placed = materialize(read.select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"), "*"))
    starts = placed.groupBy("path").agg(F.min("at").alias("start"))
    root = re.sub(r"^[a-z]+:/*", "/", folder).rstrip("/") + "/"
    name = F.url_decode(F.replace(F.substring_index("path", root, -1), F.lit("+"), F.lit("%2B")))  # paths are URIs
    return placed.join(starts, "path").filter("at > start").select(
        name.alias("source_file"), (F.col("at") - F.col("start") + 1).alias("source_row"),
        *[F.nullif(c, F.lit("")).alias(c) for c in S.MAIN_FEED_CELLS], BAD)


def bad_records(records: DataFrame) -> DataFrame:
    """File, place and text of the records that do not have twenty cells."""
    return records.filter(F.col(BAD).isNotNull()).select("source_file", "source_row", F.col(BAD).alias("text"))


def good_rows(records: DataFrame) -> DataFrame:
    """The other records as sheet rows; text files have no numeric cells."""
    return records.filter(F.col(BAD).isNull()).drop(BAD).withColumns({c: F.lit(False) for c in S.MAIN_FEED_FLAGS})
