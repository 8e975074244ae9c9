"""Prefilter a large table before a join, using a Bloom filter of the other side's join keys.

The filter is a table of eight-word blocks. Each key hashes to one block and sets one bit per word,
so building the filter is an aggregation and probing it is one broadcast lookup per row.
See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits the broadcast size to about 100 MB.
MAX_BLOCKS = 1 << 20

_WORDS = [f"bloom_word_{index}" for index in range(8)]
# These loads give false positive rates of about 0.1% and 30%, respectively.
_KEYS_PER_BLOCK = 32
_KEYS_PER_FULL_BLOCK = 128


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys occur in ``build_side``, plus some false positives."""
    return split_by_bloom_filter(rows, build_side, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches and definite non-matches, without shuffling them.

    ``build_side`` is counted eagerly to size the filter. If it would saturate even the largest
    filter, all rows are returned as possible matches.
    """
    row_count = build_side.count()
    if row_count > MAX_BLOCKS * _KEYS_PER_FULL_BLOCK:
        return rows, rows.limit(0)
    num_blocks = min(MAX_BLOCKS, max(1, math.ceil(row_count / _KEYS_PER_BLOCK)))
    # Cast both sides to the same key types: equal numbers of different types hash differently.
    schema = rows.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    block = F.pmod(F.xxhash64(key_hash), F.lit(num_blocks))
    masks = {word: _bit_mask(key_hash, index) for index, word in enumerate(_WORDS)}
    bloom = build_side.groupBy(block.alias("bloom_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    conditions = [block == F.col("bloom_block")]
    conditions += [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    return tuple(
        rows.join(F.broadcast(bloom), conditions, how)
        for how in ("left_semi", "left_anti")
    )


def _bit_mask(key_hash: Column, word: int) -> Column:
    """Return the single-bit mask for a word, using six bits of the hash as the bit position."""
    bit_position = F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
