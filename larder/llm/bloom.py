"""A blocked Bloom filter, built and probed with Spark built-in functions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A block is one cache line of eight 64-bit words. Each key sets one bit per word.
_WORDS_PER_BLOCK = 8
# Caps the broadcast bitset at 64 MiB. Additional keys only raise the false positive rate.
MAX_BLOCKS = 2**20


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    bits_per_key: float = 16,
) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``keys`` may be in ``build_df``.

    There are no false negatives, and the default false positive rate is about 0.1%.
    ``probe_df`` is not shuffled. The key columns must have the same types in both DataFrames.
    """
    num_blocks = min(
        max(math.ceil(build_df.count() * bits_per_key / (64 * _WORDS_PER_BLOCK)), 1),
        MAX_BLOCKS,
    )
    block_id = pmod(xxhash64(*keys), lit(num_blocks))

    def bit_mask(word: int) -> Column:
        bit_index = shiftright(xxhash64(lit("bits"), *keys), 6 * word).bitwiseAND(63)
        return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))

    words = (
        bit_or(bit_mask(word)).alias(f"_word_{word}")
        for word in range(_WORDS_PER_BLOCK)
    )
    bloom_df = build_df.groupBy(block_id.alias("_block")).agg(*words)
    all_bits_set = reduce(
        and_,
        (
            col(f"_word_{w}").bitwiseAND(bit_mask(w)) != 0
            for w in range(_WORDS_PER_BLOCK)
        ),
    )
    return probe_df.join(
        broadcast(bloom_df), (block_id == col("_block")) & all_bits_set, "left_semi"
    )
