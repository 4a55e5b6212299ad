"""A blocked Bloom filter stored as a DataFrame, built and probed in Spark SQL.

Each key hashes to one block of eight 64-bit words and sets one bit per word (Putze, Sanders and
Singler, 2007). A probe therefore reads a single row, so it can run as an ordinary broadcast join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 64 MB. Beyond that, extra keys only raise the false positive rate.
MAX_BLOCKS = 1 << 20

_WORD_INDICES = range(8)


class BloomFilter(NamedTuple):
    """A Bloom filter with one row per non-empty block: ``block`` and ``bits_0`` to ``bits_7``."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, bits_per_key: float = 16) -> BloomFilter:
        """Build a filter on the ``key`` column. 16 bits per key give about 0.1% false positives."""
        n_blocks = math.ceil(keys.count() * bits_per_key / (64 * len(_WORD_INDICES)))
        n_blocks = min(max(n_blocks, 1), MAX_BLOCKS)
        word_aggs = [
            F.expr(f"bit_or({_bit_mask_sql(i)}) AS bits_{i}") for i in _WORD_INDICES
        ]
        return cls(
            _with_hash_columns(keys, n_blocks).groupBy("block").agg(*word_aggs),
            n_blocks,
        )

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``key`` is in the filter, plus false positives, without a shuffle."""
        probed = _with_hash_columns(df, self.n_blocks).join(
            F.broadcast(self.blocks), "block"
        )
        all_bits_set = " AND ".join(
            f"(bits_{i} & {_bit_mask_sql(i)}) != 0" for i in _WORD_INDICES
        )
        return probed.where(all_bits_set).select(df.columns)


def _with_hash_columns(df: DataFrame, n_blocks: int) -> DataFrame:
    block_expr = f"pmod(xxhash64(key), {n_blocks}) AS block"
    return df.selectExpr("*", block_expr, "xxhash64(1, key) AS lot")


def _bit_mask_sql(word_idx: int) -> str:
    return f"shiftleft(1L, int(shiftright(lot, {6 * word_idx}) & 63))"
