"""Helpers that keep multi-part reports at one scan of the facts.

A report with margins (a TOTAL row, per-side totals) is computed as one
``groupingSets`` aggregate: the detail rows and the margins come out of the
same shuffle. Margins that must exist even when nothing matches are padded
with literal zero rows and re-grouped; that second grouping sees only the
small aggregate.

When several outputs must read one intermediate (a page's blocks, a ranking
and its total), the intermediate is written once to the checkpoint folder
with ``materialize``, so later reads never go back to the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.session import work_root


def materialize(df: DataFrame) -> DataFrame:
    """Write a (small) intermediate once to the shared checkpoint folder and read it from there."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pad_and_regroup(agg: DataFrame, zeros: list[dict], keys: list[str], sums: list[str]) -> DataFrame:
    """Add literal zero rows, then re-group, so every listed key combination exists exactly once."""
    spark = agg.sparkSession
    schema = agg.select(*keys, *sums).schema
    pad = spark.createDataFrame([tuple(z.get(f.name, 0 if f.name in sums else None) for f in schema.fields)
                                 for z in zeros], schema)
    both = agg.select(*keys, *sums).unionByName(pad)
    return both.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in sums])
