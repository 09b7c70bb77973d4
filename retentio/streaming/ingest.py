"""Continuous loading of main-feed sheet rows into the fact table.

Sheet rows land as Parquet files in a folder; a Structured Streaming query
reads them with the declared sheet-row schema, conforms each micro-batch
with the same stateless transforms as the batch refresh (drop blank rows,
clean, key, repair dates) and appends to a Parquet fact table. The file
sink's commit log and the query's checkpoint make the load exactly-once: a
stop or crash at any point, mid-batch included, is resumed from the
checkpoint, and a batch that was written but not committed is ignored by
readers and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio import schema as S
from retentio.operators.conform import conform_feed
from retentio.rules import DEFAULT_RULES, Rules


def conformed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The landing folder as a stream of conformed fact rows (load time = processing time)."""
    reader = spark.readStream.schema(S.SHEET_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(landing)
    return conform_feed(rows, rules, loaded_at=F.current_timestamp())


def start_feed_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Start appending conformed rows from ``landing`` to the fact table at ``table``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    out = (conformed_stream(spark, landing, max_files_per_trigger, rules).writeStream
           .format("parquet").outputMode("append")
           .option("checkpointLocation", checkpoint)
           .partitionBy("distributor_key"))
    out = out.trigger(availableNow=True) if available_now else out.trigger(processingTime="30 seconds")
    return out.start(table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of a streamed fact table, columns in fact order."""
    schema = S.CALL_FACTS
    fields = [f for f in schema.fields if f.name != "call_id"]
    df = spark.read.schema(type(schema)(fields)).parquet(table)
    return df.select(*S.CONFORMED_COLUMNS)
