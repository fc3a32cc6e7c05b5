"""Blocked Bloom filters built entirely from DataFrame operations, used to prune rows before a shuffle.

Each key sets four bits in one 64-bit block: bit ``j`` of one of the block's sixteen nibbles, for ``j`` from 0 to 3. A
filter is stored as a table of at most ``max_blocks`` non-empty blocks and is probed with a broadcast join. Exceeding
its capacity (about eight keys per block) raises the false positive rate but never causes false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_sum,
    when,
    xxhash64,
)

from windrow.llm.columns import unique_column_name
from windrow.workspace import materialize

MAX_BLOCKS = 1 << 22
KEYS_PER_BLOCK = 4
PROBES = range(4)
NIBBLE_ONES = 0x1111111111111111
NIBBLE_MAX = 15


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``n_blocks`` blocks, stored as ``(block, bits)`` rows."""

    blocks: DataFrame
    n_blocks: int

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is not, without shuffling it."""
        block_col = unique_column_name(df, "block")
        bits_col = unique_column_name(df, "bits")
        blocks_df = broadcast(self.blocks.toDF(block_col, bits_col))
        joined_df = df.join(
            blocks_df, _block(key_col, self.n_blocks) == col(block_col), "left"
        )
        is_match = coalesce(col(bits_col), lit(0)).bitwiseAND(
            _key_bitmask(key_col)
        ) == _key_bitmask(key_col)
        return joined_df.where(is_match).drop(block_col, bits_col), joined_df.where(
            ~is_match
        ).drop(block_col, bits_col)


def build_from_keys(
    df: DataFrame, key_col: str, n_rows: int, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a Bloom filter of all keys in ``df``, sized for about ``n_rows`` rows."""
    n_blocks = min(_required_blocks(n_rows), max_blocks)
    blocks_df = df.groupBy(_block(key_col, n_blocks).alias("block")).agg(
        bit_or(_key_bitmask(key_col)).alias("bits")
    )
    return BloomFilter(blocks_df, n_blocks)


def build_from_duplicate_keys(
    df: DataFrame, key_col: str, n_rows: int, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a Bloom filter of the keys that occur more than once in ``df``, sized for about ``n_rows`` rows.

    Keys are first added to a distributed counting Bloom filter that scales with the input. Each block's counters are
    packed into the nibbles of four sums, so duplicates are combined map-side. Counters of two or more are then folded
    into a filter small enough to broadcast. If a block's counters may have overflowed, all of its bits are set.
    """
    n_blocks = min(_required_blocks(n_rows), max_blocks)
    n_counting_blocks = -(-_required_blocks(n_rows) // n_blocks) * n_blocks
    masks_df = df.select(
        _block(key_col, n_counting_blocks).alias("block"),
        _key_bitmask(key_col).alias("mask"),
    )
    counters = [
        try_sum(shiftrightunsigned("mask", probe).bitwiseAND(NIBBLE_ONES))
        for probe in PROBES
    ]
    dup_flags = [
        _bitwise_or_all([shiftright(nibbles, n) for n in (1, 2, 3)]).bitwiseAND(
            NIBBLE_ONES
        )
        for nibbles in counters
    ]
    bits = when(
        count("*") <= NIBBLE_MAX,
        _bitwise_or_all([shiftleft(dup_flags[probe], probe) for probe in PROBES]),
    )
    blocks_df = masks_df.groupBy("block").agg(coalesce(bits, lit(-1)).alias("bits"))
    for probe in PROBES:
        blocks_df = blocks_df.where(
            shiftrightunsigned("bits", probe).bitwiseAND(NIBBLE_ONES) != 0
        )
    folded_df = blocks_df.groupBy((col("block") % n_blocks).alias("block")).agg(
        bit_or("bits").alias("bits")
    )
    return BloomFilter(materialize(folded_df), n_blocks)


def _required_blocks(n_keys: int) -> int:
    return n_keys // KEYS_PER_BLOCK + 1


def _block(key_col: str, n_blocks: int) -> Column:
    return shiftrightunsigned(xxhash64(key_col), 4 * len(PROBES)) % n_blocks


def _key_bitmask(key_col: str) -> Column:
    nibbles = [
        shiftright(xxhash64(key_col), 4 * probe).bitwiseAND(NIBBLE_MAX).cast("int")
        for probe in PROBES
    ]
    one = lit(1).cast("long")
    return _bitwise_or_all(
        [
            call_function("shiftleft", one, nibbles[probe] * 4 + probe)
            for probe in PROBES
        ]
    )


def _bitwise_or_all(masks: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
