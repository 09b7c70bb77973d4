"""Global positions over large, totally ordered frames without a single-task window.

``Window.orderBy`` with no partition moves every row into one task, which
does not survive a ranking of millions of free-text values. Here the frame
is range-partitioned and sorted by Spark (distributed), checkpointed to the
shared checkpoint folder so partition contents are fixed, and each row's
position is its partition's offset plus its index inside the partition. The
offsets frame has one row per partition, a bound known in advance, so it
is broadcast safely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.session import work_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """Sort across partitions and fix the result; adds each row's partition and its place there, from 0."""
    work_root(df.sparkSession)
    mid = F.monotonically_increasing_id()
    return (df.orderBy(*order).checkpoint(eager=True).withColumn("_mid", mid)
              .withColumn("_part", F.shiftright("_mid", _INDEX_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))).drop("_mid"))


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order``, which must be a total order."""
    tagged = _in_order(df, order)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("int"))
                  .drop("_part", "_idx", "_offset"))


def with_running_number(df: DataFrame, group: str, order: list[Column], totals: dict[str, tuple[Column, Callable]],
                        name: str = "number") -> DataFrame:
    """Number each group's rows from 1 in ``order``, and add totals of the group, however large one group is.

    The rows are sorted by group and order, so a large group spans several partitions. Each partition counts its part of a
    group; these few counts, summed from part to part, give the number at which the part begins. Rows meet them by group
    and partition, so no task gets more of a group than a partition of the sort holds. ``totals`` maps a column to an
    aggregate over rows and the one that joins the parts' results.
    """
    tagged = _in_order(df, [F.col(group), *order])
    parts = tagged.groupBy(group, "_part").agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"), *[rows.alias(c) for c, (rows, _) in totals.items()])
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         *[join(c).over(whole).alias(c) for c, (_, join) in totals.items()])
    return (tagged.join(parts, [group, "_part"])
                  .withColumn(name, F.col("_before") + F.col("_idx") - F.col("_first") + 1)
                  .drop("_part", "_idx", "_first", "_before"))


def with_group_position(df: DataFrame, group: str, order: list[Column], name: str = "position",
                        overall: str | None = None) -> DataFrame:
    """1-based position inside each ``group`` value following ``order`` (a total order within the group).

    The global position over (group, order) comes from ``with_global_position``;
    subtracting each group's first global position needs one small aggregate
    (one row per group value), so no group is ever sorted in a single task.
    ``group`` names one of a few fixed kinds, such as the filter dimensions, so that aggregate is broadcast.
    ``overall`` names a column to keep the global position in.
    """
    ranked = with_global_position(df, [F.col(group).asc(), *order], "_global")
    if overall:
        ranked = ranked.withColumn(overall, F.col("_global"))
    starts = ranked.groupBy(group).agg(F.min("_global").alias("_start"))
    return (ranked.join(F.broadcast(starts), group)
                  .withColumn(name, (F.col("_global") - F.col("_start") + 1).cast("int"))
                  .drop("_global", "_start"))
