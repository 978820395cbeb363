"""A filter of fixed size for 64-bit hashes: no false negatives, whatever is put in.

It thins out rows before an exact join. With more hashes it lets more rows through, so a
larger input costs time, never results, and its broadcast size stays one megabyte.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 17


def build(hashes: DataFrame, column: str) -> np.ndarray:
    """Bits of all values of a long column, combined by the executors."""
    value = F.col(column)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, 17).bitwiseAND(F.lit(63)).cast("int"))
    rows = (
        hashes.where(value.isNotNull())
        .groupBy(value.bitwiseAND(F.lit(WORDS - 1)).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .toPandas()
    )
    table = np.zeros(WORDS, dtype=np.int64)
    table[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that were never put in."""
    hashes = hashes.view(np.uint64)
    words = table[(hashes & np.uint64(WORDS - 1)).astype(np.int64)]
    return ((words >> ((hashes >> np.uint64(17)) & np.uint64(63))) & np.uint64(1)).astype(bool)
