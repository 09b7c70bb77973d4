"""Joins that stay safe when one key holds a large share of all rows or the small side grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 20_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialized frame of short rows for broadcast if it has at most ``rows`` of them.

    A larger one is left to a shuffled join, where adaptive execution splits hot keys.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
