"""Counters and histograms for a serving fleet, computed from its access log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnan,
    lit,
    when,
    window,
)

from larder.functions.times import HOUR, floor_time

# Latency SLO: at least 95% of requests complete in under 15 milliseconds.
TARGET_LATENCY_SECONDS = 0.015
TARGET_PERCENTILE = 95
MIN_ERROR_STATUS = 500


def is_valid_duration(duration_col: str = "duration_seconds") -> Column:
    """Check that a duration is not null, NaN or negative."""
    return (col(duration_col) >= 0) & ~isnan(duration_col)


def deduplicate_requests(log_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` once per request, dropping duplicate deliveries of a log line."""
    return log_df.select("log_id", *columns).distinct().drop("log_id")


def hourly_counter(
    events: DataFrame, labels: Sequence[str], time_col: str
) -> DataFrame:
    """Compute the event ``count`` and its ``running_total`` per label set and ``hour_start``."""
    running_window = Window.partitionBy(*labels).orderBy("hour_start")
    hourly_df = events.groupBy(
        *labels, floor_time(time_col, HOUR).alias("hour_start")
    ).count()
    return hourly_df.withColumn("running_total", F.sum("count").over(running_window))


def cumulative_histogram(
    observations: DataFrame,
    labels: Sequence[str],
    value_col: str,
    bounds: Sequence[float],
) -> DataFrame:
    """Compute each label set's ``sum`` and its ``count`` at or below each ``upper_bound``."""
    counts = {str(float(bound)): count_if(col(value_col) <= bound) for bound in bounds}
    counts["+Inf"] = count(value_col)
    buckets = create_map(
        *(item for bound, n in counts.items() for item in (lit(bound), n))
    )
    return (
        observations.groupBy(*labels)
        .agg(buckets.alias("buckets"), F.sum(value_col).alias("sum"))
        .select(*labels, explode("buckets").alias("upper_bound", "count"), "sum")
    )


def service_levels(requests: DataFrame, period: timedelta) -> DataFrame:
    """Compute traffic, error and latency SLO metrics per endpoint and period (batch or stream)."""
    duration = when(is_valid_duration(), col("duration_seconds"))
    n_timed = col("timed_count")
    n_slow = col("slow_count")
    meets_target = when(
        n_timed > 0, n_slow * 100 <= n_timed * (100 - TARGET_PERCENTILE)
    )
    return (
        requests.groupBy(
            window("logged_at", f"{period.total_seconds():.0f} seconds"), "endpoint"
        )
        .agg(
            count(lit(1)).alias("request_count"),
            count_if(col("status_code") >= MIN_ERROR_STATUS).alias("error_count"),
            count(duration).alias("timed_count"),
            count_if(duration >= TARGET_LATENCY_SECONDS).alias("slow_count"),
            avg(duration).alias("mean_seconds"),
        )
        .select(col("window.start").alias("window_start"), "*")
        .withColumn("meets_target", meets_target)
        .drop("window")
    )
