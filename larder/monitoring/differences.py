"""Comparisons between two histories of a feature source, or its online and offline rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    inline,
    lit,
    struct,
    when,
)

from larder.definitions import FeatureSource
from larder.functions.numbers import fill_null
from larder.functions.times import epoch_day, utc_date
from larder.operators.joins import union_all


def compare_histories(
    current_df: DataFrame,
    proposed_df: DataFrame,
    source: FeatureSource,
    features: Sequence[str],
    start_date: date,
    end_date: date,
    tolerance: float,
) -> DataFrame:
    """Count the rows ``proposed_df`` would add, remove and change, per date and numeric feature.

    Both inputs must be unique by entity and event time. A value has changed if it differs by more
    than ``tolerance`` or is null on only one side. Every date from ``start_date`` through
    ``end_date`` is reported, even if it has no rows.
    """
    join_keys = [*source.keys, source.event_time]
    old, new = col("old"), col("new")
    joined_df = current_df.select(*join_keys, struct(*features).alias("old")).join(
        proposed_df.select(*join_keys, struct(*features).alias("new")),
        join_keys,
        "full",
    )
    days_df = current_df.sparkSession.range(
        epoch_day(start_date), epoch_day(end_date) + 1, numPartitions=1
    )
    calendar_df = days_df.select(
        date_from_unix_date(col("id").cast("int")).alias("snapshot_date")
    )
    dated_df = joined_df.select(
        utc_date(source.event_time).alias("snapshot_date"), old, new
    )

    def build_diff_metrics(feature: str) -> Column:
        in_both = old.isNotNull() & new.isNotNull()
        abs_diff = F.abs(new[feature] - old[feature])
        null_mismatch = old[feature].isNull() != new[feature].isNull()
        is_changed = in_both & (null_mismatch | (abs_diff > tolerance))
        return struct(
            lit(feature).alias("feature_name"),
            count_if(old.isNull() & new.isNotNull()).alias("added_count"),
            count_if(old.isNotNull() & new.isNull()).alias("removed_count"),
            count_if(in_both).alias("compared_count"),
            count_if(is_changed).alias("changed_count"),
            fill_null(F.max(when(is_changed, abs_diff)))
            .cast("double")
            .alias("max_change"),
        )

    report_rows = array(*map(build_diff_metrics, features)).alias("lines")
    daily_df = (
        union_all([dated_df, calendar_df]).groupBy("snapshot_date").agg(report_rows)
    )
    return daily_df.select("snapshot_date", inline("lines"))


def check_sync_status(
    online_df: DataFrame,
    offline_df: DataFrame,
    entities_df: DataFrame,
    source: FeatureSource,
) -> DataFrame:
    """Return the sync status (``finding``) of every key found in any of the three inputs.

    Each input must have one row per key. Relative to the offline row, the online row is 'missing',
    'stale', 'in_sync' or 'ahead'. An online row with no offline match is also 'ahead'. A key found
    only in ``entities_df`` is a 'new_entity'.
    """
    online_version = col("served")
    offline_version = col("stored")
    # Structs compare field by field with nulls first, which matches the source's row ordering.
    version = struct(*source.order)
    sync_status = (
        when(online_version.isNull() & offline_version.isNull(), "new_entity")
        .when(online_version.isNull(), "missing")
        .when(online_version < offline_version, "stale")
        .when(offline_version.isNull() | (online_version > offline_version), "ahead")
        .otherwise("in_sync")
    )
    input_dfs = [
        online_df.select(*source.keys, version.alias("served")),
        offline_df.select(*source.keys, version.alias("stored")),
        entities_df.select(*source.keys),
    ]
    version_aggs = (F.max(name).alias(name) for name in ("served", "stored"))
    versions_df = union_all(input_dfs).groupBy(*source.keys).agg(*version_aggs)
    return versions_df.select(*source.keys, sync_status.alias("finding"))
