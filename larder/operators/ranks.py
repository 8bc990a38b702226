"""Exact ranks and quantiles within groups of any size, including an entire table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from larder.functions.moments import Moments
from larder.functions.numbers import fill_null
from larder.functions.times import floor_div
from larder.operators.joins import salted_join
from larder.operators.skew import LAST_SLICE, SLICE, HotGroups
from larder.session import truncate_lineage

WEIGHT_BELOW = "_below"
TOTAL_WEIGHT = "_total"

_TIES = "_ties"
_WEIGHT = "_weight"
_OFFSET = "_offset"


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    weight: Column | None = None,
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Add each row's ``WEIGHT_BELOW`` and its group's ``TOTAL_WEIGHT``.

    ``WEIGHT_BELOW`` is the cumulative weight of the preceding rows in the group. The weight
    defaults to 1 per row. Ties on ``sort_key`` are broken arbitrarily.
    """
    hot_groups = (
        HotGroups.find(df, keys, sort_key) if hot_groups is None else hot_groups
    )
    sliced_df = hot_groups.slice(df, sort_key).withColumn(
        _WEIGHT, lit(1) if weight is None else weight
    )

    def add_cumulative_weights(
        weighted_df: DataFrame, partition_cols: Sequence[str], order_by: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order_by)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return weighted_df.withColumns(
            {
                WEIGHT_BELOW: fill_null(F.sum(_WEIGHT).over(preceding_frame)),
                TOTAL_WEIGHT: F.sum(_WEIGHT).over(full_frame),
            }
        )

    slice_ranks_df = add_cumulative_weights(sliced_df, [*keys, SLICE], sort_key)
    if not hot_groups:
        return slice_ranks_df.select(*df.columns, WEIGHT_BELOW, TOTAL_WEIGHT)

    # Safe to broadcast: one row per slice of a hot group, and the number of slices is bounded.
    slice_weights_df = (
        sliced_df.filter(col(LAST_SLICE) > 0)
        .groupBy(*keys, LAST_SLICE, SLICE)
        .agg(F.sum(_WEIGHT).alias(_WEIGHT))
    )
    offsets_df = add_cumulative_weights(
        slice_weights_df, [*keys, LAST_SLICE], SLICE
    ).select(struct("*").alias(_OFFSET))
    offset = col(_OFFSET)
    join_condition = [col(name).eqNullSafe(offset[name]) for name in (*keys, SLICE)]
    return slice_ranks_df.join(broadcast(offsets_df), join_condition, "left").select(
        *df.columns,
        (col(WEIGHT_BELOW) + fill_null(offset[WEIGHT_BELOW])).alias(WEIGHT_BELOW),
        coalesce(offset[TOTAL_WEIGHT], col(TOTAL_WEIGHT)).alias(TOTAL_WEIGHT),
    )


def _ranked_values(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Return the count and rank of each distinct value per group. Nulls have zero weight."""
    value = col(column)
    counts_df = df.groupBy(*keys, column).agg(count(lit(1)).alias(_TIES))
    weight = when(value.isNotNull(), col(_TIES)).otherwise(0)
    hot_groups = HotGroups.find(df if spread_like is None else spread_like, keys, value)
    return with_ranks(counts_df, keys, value, weight, hot_groups)


def with_percentile_rank(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add each value's average rank among the non-null values, divided by the non-null count.

    For example, 10, 20, 20, 30 yield 0.25, 0.625, 0.625, 1. This differs from both
    ``percent_rank`` and ``cume_dist``.
    """
    mean_rank = col(WEIGHT_BELOW) + (col(_TIES) + 1) / 2
    percentiles_df = _ranked_values(df, [], column).select(
        column, try_divide(mean_rank, col(TOTAL_WEIGHT)).alias(output_col)
    )
    return salted_join(df, percentiles_df, [column]).select(*df.columns, output_col)


def index_distinct_values(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return a column's distinct values with a zero-based index assigned in ascending order."""
    distinct_df = truncate_lineage(df.select(column).distinct())
    return with_ranks(distinct_df, [], col(column)).select(
        column, col(WEIGHT_BELOW).alias(output_col)
    )


def exact_distribution(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int] = (95, 99),
    *,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Compute exact summary statistics of a numeric column per group.

    Returns ``value_count``, ``null_count``, ``mean_value``, ``std_value``, ``min_value``,
    ``max_value``, the interpolated ``median`` and a nearest-rank ``p<n>`` for each percentile.
    Unlike Spark's built-in exact percentiles, this does not need a group to fit in one task's
    memory. ``spread_like`` is a cheaper DataFrame with a similar distribution, sampled instead of
    ``df`` to detect skew.
    """
    value = col(column)
    tie_count = col(_TIES)
    total = col(TOTAL_WEIGHT)

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col(WEIGHT_BELOW) < rank, value))

    moments = (
        Moments(tie_count, value * tie_count, value, value, lit(0.0))
        .only(value.isNotNull())
        .merged()
    )
    lower = get_value_at_rank(floor_div(total + 1, 2))
    upper = get_value_at_rank(floor_div(total, 2) + 1)
    return (
        _ranked_values(df, keys, column, spread_like)
        .groupBy(*keys)
        .agg(
            moments.count.alias("value_count"),
            fill_null(F.sum(when(value.isNull(), tie_count))).alias("null_count"),
            moments.mean.alias("mean_value"),
            moments.std.alias("std_value"),
            moments.min.alias("min_value"),
            moments.max.alias("max_value"),
            ((lower + upper) / 2).alias("median"),
            *(
                get_value_at_rank(floor_div(total * p + 99, 100)).alias(f"p{p:02d}")
                for p in percentiles
            ),
        )
    )


def approx_distribution(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute ``value_count`` and an approximate ``p<n>`` for each percentile, per group.

    Uses mergeable sketches of bounded size. Each percentile is an actual value from its group,
    with a rank error of up to ``relative_error`` times the group size.
    """
    quantiles = percentile_approx(
        column, [p / 100 for p in percentiles], int(1 / relative_error)
    )
    return df.groupBy(*keys).agg(
        count(column).alias("value_count"),
        *(quantiles[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)),
    )
