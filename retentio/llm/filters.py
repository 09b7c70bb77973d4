"""A filter of fixed size that finds the rows of a large table whose key occurs in another.

It saves shuffling a table of whole texts to join it with a list of ids that may be long. Each key sets one of 2^23 bits, so
the filter never takes more than 1 MB, however many keys there are. It lets some other rows through: an exact join follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23


class KeyFilter:
    """Bits set for the keys of a long column; made on the driver from at most 2^17 rows of 64 bits each."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyFilter:
        place = F.pmod(F.col(key), F.lit(1 << BITS))
        words = df.filter(F.col(key).isNotNull()).groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({key}, 64) as int))")).alias("bits")).toPandas()
        bits = np.zeros(1 << (BITS - 6), np.int64)
        bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
        return cls(np.packbits(np.unpackbits(bits.view(np.uint8), bitorder="little")))

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be among those of the filter."""
        places = keys % (1 << BITS)
        return self.bits[places >> 3] >> (7 - (places & 7)) & 1 == 1

    def keep(self, batch: pa.RecordBatch, column: int) -> pa.RecordBatch:
        """The rows whose key may be among those of the filter; rows without a key are not."""
        keys = batch.column(column)
        found = self.has(keys.fill_null(0).to_numpy(zero_copy_only=False))
        return batch.filter(pa.array(found & keys.is_valid().to_numpy(zero_copy_only=False)))
