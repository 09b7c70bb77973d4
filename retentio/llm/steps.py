"""Steps of long jobs, each written to the checkpoint folder before the next begins."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from retentio.operators import shared


def materialize(df: DataFrame) -> DataFrame:
    """Write a step's result, after having Spark delete the shuffle files of the steps before it.

    Spark deletes them once the driver's memory no longer holds the plans that made them. A driver with memory to spare may
    collect those long after the disks have filled, so it is told to do so here.
    """
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return shared.materialize(df)
