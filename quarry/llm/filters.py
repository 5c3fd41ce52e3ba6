"""Bit filters of fixed size, to leave out early what a later exact join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_filter(keys: DataFrame, bits: int) -> np.ndarray:
    """``2**bits`` truth values, true at every number in the only column of ``keys``.

    The numbers must be below ``2**bits``. However many rows there are, the driver gets ``2**(bits - 6)`` at most.
    """
    (name,) = keys.columns
    key = F.col(name)
    words = keys.where(key.isNotNull()).groupBy(F.shiftright(key, 6).alias("word"))
    words = words.agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{name}` & 63 as int))")).alias("bits"))
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    for word, value in words.collect():
        table[word] = value
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)
