"""Tables that jobs publish: Parquet files behind a catalog table, which moves to new files once they are checked.

A table is divided into parts. A job writes the new contents of the parts it changes to a fresh folder, checks them there,
and then points those parts at it with ``ALTER TABLE ... SET LOCATION``. So a job that fails before leaves the table as it
was, parts without changes are not written again, and queries that are under way keep reading the files they started with.
Each part moves by itself: a job stopped between two of them is completed by running it again. Files that no part uses any
more stay until somebody removes them.

Fact tables keep the rows of the distributor that gets corrections in a part of their own, so a correction writes only
that; all other rows lie in parts chosen by their source file, so a delivery writes only the parts of its files. Small
tables have a single part (``one_part``) and thus change in one step.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio import schema as S
from retentio.rules import DEFAULT_RULES, Rules

PART = "part"
FILE_PARTS = 16
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def file_part(source_file: str = "source_file", parts: int = FILE_PARTS) -> Column:
    """The part that holds a file's rows."""
    return F.concat(F.lit("file-"), F.pmod(F.xxhash64(source_file), F.lit(parts)).cast("string"))


def fact_part(parts: int = FILE_PARTS, rules: Rules = DEFAULT_RULES) -> Column:
    """The part of a fact row: that of the corrected distributor, else that of its file."""
    corrected = F.lit(rules.replacement_distributor)
    return F.when(F.col("distributor_key") == corrected, corrected).otherwise(file_part(parts=parts))


def one_part() -> Column:
    return F.lit("all")


@dataclass(frozen=True)
class Draft:
    """Rows written but not yet published: their folder, the parts they fill, and their number."""

    folder: str
    parts: frozenset[str]
    rows: int


class PublishedTable:
    """A table ``name`` of the session's catalog, with its files under ``folder`` on shared storage."""

    def __init__(self, spark: SparkSession, name: str, folder: str, schema: T.StructType = S.CALL_FACTS,
                 part: Column | None = None):
        self.spark, self.name, self.folder, self.schema = spark, name, folder.rstrip("/"), schema
        self.part = fact_part() if part is None else part
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {PART} string) USING parquet "
                  f"PARTITIONED BY ({PART}) LOCATION '{self.folder}/start'")

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The rows published last, of some parts or of all."""
        rows = self.spark.table(self.name)
        return (rows if parts is None else rows.filter(F.col(PART).isin(list(parts)))).select(*self.schema.fieldNames())

    def parts(self) -> set[str]:
        return {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def is_published(self) -> bool:
        """Whether anything was published yet, be it no rows."""
        return bool(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").filter("key = 'published'").count())

    def write(self, rows: DataFrame) -> Draft:
        """Write rows to a fresh folder, counting them on the way.

        Each task keeps a file open for every part it meets. Otherwise it would first sort all its rows by part, and spill them.
        """
        folder, counts = f"{self.folder}/{uuid.uuid4().hex}", Observation()
        ordered = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], self.part.alias(PART))
        counted = ordered.observe(counts, F.count(F.lit(1)).alias("rows"), F.collect_set(PART).alias("parts"))
        before = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, FILE_PARTS + 2)  # sorting starts when this number is reached
        try:
            counted.write.partitionBy(PART).parquet(folder)
        finally:
            self.spark.conf.set(OPEN_FILES, before)
        return Draft(folder, frozenset(counts.get["parts"]), counts.get["rows"])

    def read_draft(self, draft: Draft) -> DataFrame:
        """Written rows, for checks before they are published."""
        if not draft.parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(draft.folder).select(*self.schema.fieldNames())

    def publish(self, draft: Draft, replaced: set[str] | None = None) -> None:
        """Let the draft take the place of some parts, or of the whole table; those it does not fill become empty."""
        before = self.parts()
        for part in sorted(draft.parts):
            place = f"PARTITION ({PART}='{part}')"
            change = f"{place} SET" if part in before else f"ADD {place}"
            self.spark.sql(f"ALTER TABLE {self.name} {change} LOCATION '{draft.folder}/{PART}={part}'")
        for part in sorted((before if replaced is None else before & replaced) - draft.parts):
            self.spark.sql(f"ALTER TABLE {self.name} DROP PARTITION ({PART}='{part}')")  # its files stay
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('published' = '{draft.folder}')")
        self.spark.catalog.refreshTable(self.name)


def replace_table(table: PublishedTable, rows: DataFrame) -> DataFrame:
    """Write and publish a whole table without further checks; returns its rows."""
    table.publish(table.write(rows))
    return table.read()
