"""Request count, error and latency metrics. Redelivered log entries are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, inline, lit, when

from larder.functions.numbers import fill_null
from larder.functions.times import HOUR, floor_time
from larder.monitoring.traffic import (
    cumulative_histogram,
    hourly_counter,
    is_valid_duration,
    deduplicate_requests,
)
from larder.operators.joins import all_not_null
from larder.operators.ranks import approx_distribution, exact_distribution
from larder.shop.tables import SERVER_LOG

# Histogram bucket upper bounds in seconds, for whole requests and for individual store fetches.
REQUEST_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)
FETCH_BOUNDS = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1)
# An hour whose p95 latency exceeds this threshold is flagged as an incident.
INCIDENT_THRESHOLD_MS = 50


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served requests by method, endpoint and status.

    Requests with a null status form their own group, so the counts sum to the total.
    """
    labels = "http_method", "endpoint", "status_code"
    requests = deduplicate_requests(SERVER_LOG.read(spark, data_dir), *labels)
    return requests.groupBy(*labels).agg(count(lit(1)).alias("request_count"))


def online_store_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online store errors by type and hour, with a running total per type.

    An error type has no row for hours in which it did not occur.
    """
    error_logs = SERVER_LOG.read(spark, data_dir).filter(col("error_type").isNotNull())
    errors = deduplicate_requests(error_logs, "error_type", "logged_at")
    counts = hourly_counter(errors, ["error_type"], "logged_at")
    return counts.withColumnsRenamed(
        {"count": "error_count", "running_total": "errors_total"}
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of request durations per method and endpoint.

    Each bucket counts the requests at or below its bound in seconds, and '+Inf' counts all of them,
    which is the format dashboards expect. Missing and negative durations are excluded.
    """
    labels = "http_method", "endpoint"
    requests = deduplicate_requests(
        _read_request_latencies(spark, data_dir), *labels, "duration_seconds"
    )
    histogram = cumulative_histogram(
        requests, labels, "duration_seconds", REQUEST_BOUNDS
    )
    return histogram.withColumnsRenamed(
        {"count": "request_count", "sum": "total_seconds"}
    )


def fetch_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of online store fetch latency per feature view.

    A lookup reads each of its views separately, so this shows which view is the bottleneck.
    """
    lookups = SERVER_LOG.read(spark, data_dir).filter(array_size("fetches") > 0)
    fetches = deduplicate_requests(lookups, "fetches").select(inline("fetches"))
    valid_fetches = fetches.filter(
        col("feature_view").isNotNull() & is_valid_duration()
    )
    histogram = cumulative_histogram(
        valid_fetches, ["feature_view"], "duration_seconds", FETCH_BOUNDS
    )
    return histogram.withColumnsRenamed(
        {"count": "fetch_count", "sum": "total_seconds"}
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median, p95 and p99 latency per endpoint.

    Latencies are in milliseconds. The median is interpolated; p95 and p99 are the nearest
    observed value by rank. Missing and negative durations are excluded.
    """
    logs = _read_request_latencies(spark, data_dir)
    requests = deduplicate_requests(logs, "endpoint", "ms")
    return exact_distribution(requests, ["endpoint"], "ms", spread_like=logs).select(
        "endpoint",
        col("value_count").alias("request_count"),
        col("mean_value").alias("mean_ms"),
        col("median").alias("p50_ms"),
        col("p95").alias("p95_ms"),
        col("p99").alias("p99_ms"),
    )


def on_demand_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median latency of successful lookups with and without on-demand features.

    For each batch size, the difference between the medians is the overhead of computing features at
    request time. It is null if only one kind of lookup was observed for that batch size.
    """
    group_cols = ["num_entities", "includes_on_demand"]
    logs = _read_request_latencies(spark, data_dir).filter(
        (col("status_code") == 200) & all_not_null(group_cols)
    )
    medians = exact_distribution(
        deduplicate_requests(logs, *group_cols, "ms"),
        group_cols,
        "ms",
        spread_like=logs,
    )
    agg_exprs = []
    for name, condition in (
        ("stored", ~col(group_cols[1])),
        ("on_demand", col(group_cols[1])),
    ):
        agg_exprs.append(
            fill_null(F.max(when(condition, col("value_count")))).alias(f"{name}_count")
        )
        agg_exprs.append(F.max(when(condition, col("median"))).alias(f"{name}_p50_ms"))
    overhead = col("on_demand_p50_ms") - col("stored_p50_ms")
    return (
        medians.groupBy("num_entities")
        .agg(*agg_exprs)
        .withColumn("overhead_ms", overhead)
    )


def approx_hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per endpoint and hour to detect incidents in a large log.

    An hour is flagged as an ``incident`` if its p95 latency exceeds 50 milliseconds.
    """
    hour = floor_time("logged_at", HOUR).alias("hour_start")
    requests = deduplicate_requests(
        _read_request_latencies(spark, data_dir), "endpoint", hour, "ms"
    )
    return (
        approx_distribution(requests, ["endpoint", "hour_start"], "ms", (50, 95, 99))
        .toDF("endpoint", "hour_start", "request_count", "p50_ms", "p95_ms", "p99_ms")
        .withColumn("incident", col("p95_ms") > INCIDENT_THRESHOLD_MS)
    )


def _read_request_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = SERVER_LOG.read(spark, data_dir).filter(is_valid_duration())
    return logs.withColumn("ms", col("duration_seconds") * 1000)
