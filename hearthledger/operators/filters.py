"""Fixed-size filters that tell which rows may have one of many ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter has this many bits (8 MB) whatever the data's size; ids that share a bit only let more rows through.
FILTER_BITS = 1 << 26


def id_filter(df: DataFrame, column: str) -> np.ndarray:
    """The ids (long) of a column as a bitmap of ``FILTER_BITS`` bits; no id is missed."""
    slot = F.pmod(F.col(column), F.lit(FILTER_BITS))
    rows = (
        df.where(F.col(column).isNotNull())
        .select(F.bitmap_bucket_number(slot).alias("b"), F.bitmap_bit_position(slot).alias("p"))
        .groupBy("b")
        .agg(F.bitmap_construct_agg("p").alias("bits"))
        .collect()
    )
    out = np.zeros(FILTER_BITS // 8 + 8192, np.uint8)
    for b, bits in rows:
        # Each bucket covers 32,768 positions.
        out[b * 4096 : (b + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return out


def in_filter(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be in the filter."""
    slot = ids.astype(np.int64) % FILTER_BITS
    bucket, place = _slots(slot)
    return (bits[bucket * 4096 + (place >> 3)] >> (place & 7).astype(np.uint8)) & 1 == 1


def _slots(slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spark's bitmap bucket and bit position of each non-negative value."""
    return np.where(slot > 0, 1 + (slot - 1) // 32768, 0), np.where(slot > 0, (slot - 1) % 32768, 0)


def may_hold(bits: np.ndarray, column: Column) -> Column:
    """Condition on a long column: its value may be in the filter; false for null."""

    @F.pandas_udf("boolean")
    def test(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        return pd.Series(known.to_numpy() & in_filter(bits, ids.fillna(0).to_numpy()))

    return test(column)
