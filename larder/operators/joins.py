"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from larder.operators.skew import SLICE, HotGroups
from larder.settings import MAX_BROADCAST_BYTES

# Per-row overhead of a broadcast table, excluding the values.
_ROW_OVERHEAD_BYTES = 48
# Above this size ratio, an extra pass over the smaller table is relatively cheap.
_PREFILTER_SIZE_RATIO = 50
# Broadcast size of one Bloom filter word, and the target number of keys per word.
_FILTER_WORD_BYTES, _HASHES_PER_WORD = 32, 3

_WORD = "_word"
_BITS = "_bits"
_POSSIBLE = "_possible"


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys_df``."""
    on = [
        col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in keys_df.columns
    ]
    return df.alias("rows").join(keys_df.alias("keys"), on, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    *,
    spread_like: DataFrame | None = None,
    group_size: str | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with few rows per key.

    If ``lookup`` is too large to broadcast, hot keys are salted across many tasks. Adaptive query
    execution is not enough: it measures compressed bytes, so it misses skew from highly repetitive
    rows. ``spread_like`` is a cheaper table to sample that has the same keys as ``df``. Sampling is
    skipped if ``group_size`` names a ``lookup`` column holding each key's row count in ``df``.
    """
    keys = list(keys)
    if df.isStreaming or estimated_bytes(lookup) <= _spark_broadcast_limit(
        df.sparkSession
    ):
        return df.join(lookup, keys, how)
    # Hot keys are identified by a type-dependent hash, so the join key types must match.
    dtypes = dict(df.dtypes)
    cast_lookup = lookup.withColumns({key: col(key).cast(dtypes[key]) for key in keys})
    if group_size:
        hot = HotGroups.of_sizes(cast_lookup, keys, group_size)
    else:
        hot = HotGroups.find(df if spread_like is None else spread_like, keys, lit(0))
    if not hot:
        return df.join(lookup, keys, how)
    return (
        hot.scatter(df)
        .join(hot.replicate(cast_lookup), [*keys, SLICE], how)
        .drop(SLICE)
    )


def flag_bloom_matches(
    df: DataFrame, row_hash: Column, hashes: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose hash is in the single-column ``hashes``. False positives are possible.

    The hashes are broadcast as a Bloom filter of bounded size, so ``df`` is not shuffled.
    """
    max_words = MAX_BROADCAST_BYTES.value(df.sparkSession) // _FILTER_WORD_BYTES
    n_words = max(1, min(hashes.count() // _HASHES_PER_WORD, max_words))

    def get_index_and_mask(value: Column) -> tuple[Column, Column]:
        shifts = (
            shiftright(value, offset).bitwiseAND(63).cast("int")
            for offset in (46, 52, 58)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
        )
        return pmod(value, lit(n_words)), reduce(lambda a, b: a.bitwiseOR(b), bits)

    word_index, mask = get_index_and_mask(col(hashes.columns[0]))
    bloom_filter = hashes.groupBy(word_index.alias(_WORD)).agg(
        bit_or(mask).alias(_BITS)
    )
    word_index, mask = get_index_and_mask(row_hash)
    joined = df.join(broadcast(bloom_filter), word_index == col(_WORD), "left")
    all_bits_set = mask.eqNullSafe(mask.bitwiseAND(col(_BITS)))
    return joined.withColumn(flag_col, all_bits_set).drop(_WORD, _BITS)


def prefilter_by_keys(
    right_df: DataFrame, left_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``right_df`` to the keys in ``left_df`` if that avoids shuffling a far larger table.

    A left join cannot broadcast its left side, however small, but its keys can be broadcast.
    """
    right_bytes = estimated_bytes(right_df)
    if left_df.isStreaming or right_bytes <= MAX_BROADCAST_BYTES.value(
        left_df.sparkSession
    ):
        return right_df
    if right_bytes <= _PREFILTER_SIZE_RATIO * estimated_bytes(left_df):
        return right_df
    left_keys = KeySet.of(left_df, keys)
    return left_keys.matching(right_df) if left_keys.fits_broadcast() else right_df


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to pick a join strategy, as in ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _spark_broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@dataclass(frozen=True, eq=False)
class KeySet:
    """The distinct keys of a DataFrame and their size in bytes. Falsy when empty."""

    keys: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeySet:
        """Select the distinct ``keys`` of ``df`` and measure their size."""
        keys_df = df.select(*keys).distinct()
        row_bytes = octet_length(concat_ws("", *keys)) + _ROW_OVERHEAD_BYTES
        return cls(keys_df, keys_df.agg(F.sum(row_bytes)).first()[0] or 0)

    def __bool__(self) -> bool:
        return self.size_bytes > 0

    def fits_broadcast(self) -> bool:
        """Check whether the keys are small enough to broadcast."""
        return self.size_bytes <= MAX_BROADCAST_BYTES.value(self.keys.sparkSession)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this set."""
        return self._join(df, "left_semi")

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        if self.fits_broadcast():
            return self.matching(df), self._join(df, "left_anti")
        key_hash = xxhash64(*self.keys.columns)
        flagged_df = flag_bloom_matches(
            df, key_hash, self.keys.select(key_hash.alias("hash")), _POSSIBLE
        )
        is_hit = col(_POSSIBLE)
        return flagged_df.filter(is_hit).drop(_POSSIBLE), flagged_df.filter(
            ~is_hit
        ).drop(_POSSIBLE)

    def aggregate(
        self, df: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply the per-key aggregation ``agg_func`` to ``df`` for these keys only.

        A small set is broadcast to filter the scan. A large set uses a Bloom filter on the scan and
        an exact filter on the result, so raw rows are never shuffled by a potentially hot key.
        """
        if self.fits_broadcast():
            return agg_func(self.matching(df))
        candidates, _ = self.divide(df)
        return self.matching(agg_func(candidates))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast(self.keys) if self.fits_broadcast() else self.keys
        return filter_by_keys(df, keys_df, how)
