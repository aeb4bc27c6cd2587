"""A blocked Bloom filter in DataFrame form.

The filter is a table of one row per block with eight 64-bit words.  A key belongs to one
block and sets one bit in each of its words, so a probe reads a single row.  The number of
blocks is fixed: however many keys go in, the table stays small enough to broadcast.  When
it fills up, more keys pass that were never added, and the exact join that follows a probe
has more to remove; no added key is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
#: 16,384 blocks of 64 bytes, at most 1.5 MB as rows; about 1 % false hits at a million keys.
BLOCKS = 16_384


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bit(key: Column, word: int) -> Column:
    """The bit, 0 to 63, that a key sets in one word of its block."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 6 * word).bitwiseAND(F.lit(63)).cast("int")


def bloom_filter(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """The filter of a column's values, at most ``blocks`` rows; nulls are left out."""
    column = F.col(key)
    bits = keys.where(column.isNotNull()).select(
        _block(column, blocks).alias("_block"), *[_bit(column, w).alias(f"_b{w}") for w in range(WORDS)])
    return bits.groupBy("_block").agg(
        *[F.bit_or(F.expr(f"shiftleft(1L, _b{w})")).alias(f"_w{w}") for w in range(WORDS)])


def probe(rows: DataFrame, key: str, table: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Add ``_maybe``: false if the row's key was certainly not added.  Null keys give false."""
    column, words = F.col(key), [f"_w{w}" for w in range(WORDS)]
    probed = (rows.withColumn("_block", F.when(column.isNotNull(), _block(column, blocks)))
              .join(F.broadcast(table), "_block", "left"))
    hit = F.lit(True)
    for w, word in enumerate(words):
        hit = hit & (F.getbit(F.col(word), _bit(column, w)) == 1)
    return probed.withColumn("_maybe", F.coalesce(hit, F.lit(False))).drop("_block", *words)
