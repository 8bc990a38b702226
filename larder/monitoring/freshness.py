"""Freshness and time coverage checks for feature tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lead,
    lit,
    timestamp_micros,
    when,
)

from larder.definitions import FeatureSource, FeatureView
from larder.errors import SchemaError
from larder.functions.numbers import fill_null, percent, round_half_even
from larder.functions.times import (
    HOUR,
    age_hours,
    ceil_time,
    epoch_micros,
    as_timestamp,
    not_expired,
    period_number,
    shift_time,
    within,
)
from larder.operators.joins import all_not_null, union_all
from larder.operators.reshape import (
    aggregate_report,
    inline_rows,
    with_global_aggregate,
)
from larder.session import run_concurrently

logger = logging.getLogger(__name__)


def summarize_table(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return one row with the row count, distinct entity count, and first and last event time."""
    return df.agg(
        count(lit(1)).alias("row_count"),
        count_distinct(key).alias("entity_count"),
        F.min(time_col).alias("first_event"),
        F.max(time_col).alias("last_event"),
    )


def check_freshness(
    spark: SparkSession,
    readers: Mapping[FeatureView, Callable[[], DataFrame]],
    now: datetime,
    max_age: timedelta = 2 * HOUR,
) -> DataFrame:
    """Report the age of each view's latest source row and whether it is FRESH or STALE.

    An unreadable source is marked ERROR and does not fail the report. The overall status is
    HEALTHY only if every view is fresh.
    """

    def collect_view_stats(view: FeatureView) -> DataFrame:
        max_event_time = F.max(view.source.event_time)
        try:
            # Evaluate eagerly so that a corrupt file fails here, not in the caller's action.
            stats = (
                readers[view]().agg(count(lit(1)), epoch_micros(max_event_time)).first()
            )
        except (PySparkException, Py4JJavaError, SchemaError) as error:
            logger.warning("cannot read the source of %s: %s", view.name, error)
            stats = None, None
        row_count, latest_micros = (lit(value).cast("long") for value in stats)
        return spark.range(1, numPartitions=1).select(
            lit(view.name).alias("feature_view"),
            row_count.alias("row_count"),
            timestamp_micros(latest_micros).alias("latest_timestamp"),
        )

    status = (
        when(col("row_count").isNull(), "ERROR")
        .when(not_expired("latest_timestamp", now, max_age), "FRESH")
        .otherwise("STALE")
    )
    stats_df = union_all(
        run_concurrently(
            spark, *(partial(collect_view_stats, view) for view in readers)
        )
    )
    report_df = stats_df.withColumns(
        {
            "age_hours": round_half_even(age_hours("latest_timestamp", now), 2),
            "view_status": status,
        }
    )
    overall_status = when(bool_and(col("view_status") == "FRESH"), "HEALTHY").otherwise(
        "DEGRADED"
    )
    return with_global_aggregate(report_df, "overall_status", overall_status)


def range_overlap(
    spine_df: DataFrame,
    views: Sequence[FeatureView],
    histories: Mapping[FeatureSource, DataFrame],
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Compare each view's time range with the spine's and count labels too early or late for it."""
    spine_start = F.min(time_col)
    spine_end = F.max(time_col)
    report_rows = []
    for view in views:
        history_df, event_time_col = histories[view.source], view.source.event_time
        start, end = (
            history_df.agg(agg_fn(event_time_col)).scalar() for agg_fn in (F.min, F.max)
        )
        report_rows.append(
            {
                "feature_view": view.name,
                "spine_start": spine_start,
                "spine_end": spine_end,
                "feature_start": start,
                "feature_end": end,
                "ranges_overlap": fill_null(
                    (spine_start <= end) & (start <= spine_end), False
                ),
                "labels_too_early": count_if(col(time_col) < start),
                "labels_too_late": count_if(~not_expired(end, time_col, view.ttl)),
            }
        )
    return aggregate_report(spine_df, report_rows)


def find_expiry_gaps(
    history_df: DataFrame, views: Sequence[FeatureView], as_of: datetime
) -> DataFrame:
    """Find the intervals up to ``as_of`` during which an entity's features were expired.

    All ``views`` must have a TTL and share the source of ``history_df``.
    """
    source = views[0].source
    # No gap fits inside a time bucket as long as the shortest TTL, so only each bucket's first and
    # last timestamps are needed. This also limits each window partition to one row per bucket.
    time_bucket = period_number(source.event_time, min(view.ttl for view in views))
    next_event_time = lead("first").over(
        Window.partitionBy(*source.keys).orderBy("first")
    )
    gap_starts = inline_rows(
        {"feature_view": v.name, "gap_start": shift_time("last", v.ttl)} for v in views
    )
    return (
        history_df.filter(within(source.event_time, None, as_of))
        .groupBy(*source.keys, time_bucket.alias("period"))
        .agg(
            F.min(source.event_time).alias("first"),
            F.max(source.event_time).alias("last"),
        )
        .withColumn("successor", next_event_time)
        .select(
            *source.keys,
            gap_starts,
            coalesce("successor", as_timestamp(as_of)).alias("gap_end"),
            isnull("successor").alias("still_open"),
        )
        .filter(col("gap_start") < col("gap_end"))
    )


def count_missed_late_events(
    events_df: DataFrame,
    key: str,
    event_time_col: str,
    arrival_time_col: str,
    buffer_hours: Sequence[int],
    refresh_interval: timedelta = HOUR,
) -> DataFrame:
    """Count the late events that a scheduled incremental refresh would miss, per buffer size."""
    checkpoint = shift_time(
        ceil_time(arrival_time_col, refresh_interval), -refresh_interval
    )
    miss_conditions = {
        f"missed_{hours}": col(event_time_col)
        <= shift_time("checkpoint", -hours * HOUR)
        for hours in buffer_hours
    }
    entity_counts_df = (
        events_df.filter(all_not_null([event_time_col, arrival_time_col]))
        .withColumn("checkpoint", checkpoint)
        .groupBy(key)
        .agg(
            count(lit(1)).alias("rows"),
            *(count_if(c).alias(n) for n, c in miss_conditions.items()),
        )
    )
    report_rows = (
        {
            "buffer_hours": hours,
            "row_count": fill_null(F.sum("rows")),
            "missed_rows": fill_null(F.sum(name)),
            "missed_entities": count_if(col(key).isNotNull() & (col(name) > 0)),
            "missed_percent": percent(F.sum(name), F.sum("rows")),
        }
        for hours, name in zip(buffer_hours, miss_conditions)
    )
    return aggregate_report(entity_counts_df, report_rows)
