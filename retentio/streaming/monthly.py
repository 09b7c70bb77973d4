"""A monthly KPI table kept current while fact rows arrive as a stream.

The stream groups arriving fact rows by effective month and keeps the
running counts in Spark's state store, one small state row per month.
There is no watermark: a call loaded months late still updates its month,
and months are never evicted (their number is bounded by the month
vocabulary). Each micro-batch publishes the complete monthly table, whose
files are a few kilobytes; progress and state live in the
checkpoint, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retentio import schema as S
from retentio.functions.calendar import effective_month, month_number
from retentio.operators.kpis import COUNT_COLUMNS, kpi_measures, with_rate
from retentio.rules import DEFAULT_RULES, Rules
from retentio.sources.published import PublishedTable, one_part, replace_table

MONTHLY_KPIS = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("month_no", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [T.StructField("rate", T.DoubleType())]
)


def monthly_state_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Streaming aggregate: running KPI counts per effective month."""
    reader = spark.readStream.schema(S.CALL_FACTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    facts = reader.parquet(landing)
    return facts.groupBy(effective_month(rules=rules).alias("month")).agg(*kpi_measures(rules=rules))


def monthly_table(spark: SparkSession, name: str, folder: str) -> PublishedTable:
    """The published monthly KPI table ``name``, with its files under ``folder``."""
    return PublishedTable(spark, name, folder, MONTHLY_KPIS, one_part())


def start_monthly_kpis(spark: SparkSession, landing: str, table: PublishedTable, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Start the stream; every micro-batch publishes the full monthly table."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        replace_table(table, with_rate(batch.withColumn("month_no", month_number("month", rules))))

    out = (monthly_state_stream(spark, landing, max_files_per_trigger, rules).writeStream
           .outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint))
    out = out.trigger(availableNow=True) if available_now else out.trigger(processingTime="30 seconds")
    return out.start()
