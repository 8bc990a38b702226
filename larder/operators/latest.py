"""Top-N per group and deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from larder.operators.joins import flag_bloom_matches
from larder.session import truncate_lineage

_RANK = "_rank"
_HEAT = "_heat"
_IS_LATEST = "_is_latest"
_KEY_HASH, _STANDING = "_key_hash", "_standing"


def newest_first(order_by: Sequence[str]) -> list[Column]:
    """Return descending sort expressions for the given columns, with nulls last."""
    return [desc_nulls_last(name) for name in order_by]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a task emits at most ``limit`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Nulls are not filled from other rows."""
    return top_per_group(df, keys, newest_first(order_by), 1, _RANK).drop(_RANK)


def filter_latest_candidates(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Keep all rows at each key's latest timestamp, plus any Bloom filter false positives.

    Intended for long histories: it costs an extra scan, but only keys and timestamps are shuffled.
    """
    row_hash = xxhash64(*keys, time_col)
    hashes = (
        df.groupBy(*keys)
        .agg(F.max(time_col).alias(time_col))
        .select(row_hash.alias(_KEY_HASH))
    )
    flagged_df = flag_bloom_matches(df, row_hash, truncate_lineage(hashes), _IS_LATEST)
    return flagged_df.filter(_IS_LATEST).drop(_IS_LATEST)


def mark_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag exactly one latest row per key in ``flag_col``, keeping all rows.

    Rows are ranked within each input partition first, and only the top rows are ranked globally,
    so no task processes more rows of a hot key than one input partition held.
    """
    is_first = (
        row_number().over(
            Window.partitionBy(*keys, _HEAT).orderBy(*newest_first(order_by))
        )
        == 1
    )
    return (
        df.withColumn(_HEAT, spark_partition_id())
        .withColumn(_HEAT, when(~is_first, col(_HEAT)))
        .withColumn(flag_col, is_first & col(_HEAT).isNull())
        .drop(_HEAT)
    )


def _find_duplicate_hashes(df: DataFrame, key_hash: Column) -> DataFrame:
    counts = df.groupBy(key_hash.alias(_KEY_HASH)).count()
    return truncate_lineage(counts.filter("count > 1").select(_KEY_HASH))


def drop_superseded(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, optimized for mostly unique keys.

    The input is scanned three times and never materialized. Only candidate duplicates, identified
    by key hash, are shuffled and compared.
    """
    key_hash = xxhash64(*keys)
    is_candidate = col(_STANDING)
    flagged_df = flag_bloom_matches(
        df, key_hash, _find_duplicate_hashes(df, key_hash), _STANDING
    )
    candidates, unique_df = (
        flagged_df.filter(cond).drop(_STANDING)
        for cond in (is_candidate, ~is_candidate)
    )
    return unique_df.unionByName(latest_per_key(candidates, keys, order_by))


def split_superseded(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_eligible: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the latest eligible row per key by ``order_by`` and all other rows.

    Optimized for mostly unique keys. One scan counts key hashes and a second materializes the rows
    by status. Only candidate duplicates are shuffled and compared.
    """
    key_hash = xxhash64(*keys)
    duplicate_hashes = _find_duplicate_hashes(df.filter(is_eligible), key_hash)
    status = when(~is_eligible, "out").when(col(_STANDING), "rival").otherwise("single")
    flagged_df = flag_bloom_matches(
        df, key_hash, duplicate_hashes, _STANDING
    ).withColumn(_STANDING, status)
    materialized = truncate_lineage(flagged_df, apart_by=[_STANDING])
    subsets = (
        materialized.filter(col(_STANDING) == name)
        for name in ("out", "rival", "single")
    )
    ineligible_df, candidates, unique_df = (
        subset.drop(_STANDING) for subset in subsets
    )
    ranked = truncate_lineage(mark_latest(candidates, keys, order_by, _IS_LATEST))
    is_latest = col(_IS_LATEST)
    latest_df, superseded_df = (
        ranked.filter(cond).drop(_IS_LATEST) for cond in (is_latest, ~is_latest)
    )
    return unique_df.unionByName(latest_df), ineligible_df.unionByName(superseded_df)
