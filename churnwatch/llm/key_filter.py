"""A small table that tells tasks which keys can't matter, so that most rows needn't travel."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At 16 MB a table stops growing.  Beyond 17 million keys it lets more and more others pass, which costs time but no result.
MOST_BITS = 1 << 27


class KeyFilter:
    """Says of 64-bit keys whether they may be among those of a column; those that are always may.

    It takes ``bits`` for each key, so one in so many others passes at most while the table still grows.
    """

    def __init__(self, rows: DataFrame, column: str, bits: int = 8) -> None:
        self.size = min(MOST_BITS, 1 << max(16, (bits * rows.count()).bit_length()))
        place = F.pmod(column, F.lit(self.size))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
        found = rows.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
        table = np.zeros(self.size // 64, "<i8")
        table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
        self.table = table.view(np.uint8)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        place = keys & (self.size - 1)
        return (self.table[place >> 3] >> (place & 7)) & 1 == 1
