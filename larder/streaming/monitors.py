"""Streaming monitors for data quality, feature drift and service levels.

Late rows are never dropped. The two reports that need deduplication store their rows in a
date-partitioned table instead of operator state, and recompute the periods each batch affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from larder.functions.times import DAY, HOUR, floor_time, on_date, utc_date
from larder.monitoring.traffic import service_levels
from larder.quality.drift import baseline_profile, bin_counts, proportion_drift
from larder.quality.validation import breaks_any
from larder.shop import DRIFT_BASELINE
from larder.shop.rules import TRANSACTION_FAULTS
from larder.shop.tables import PUSHES, SERVER_LOG, TRANSACTIONS, read_history
from larder.shop.views import CUSTOMER_HISTORY, REGISTRY
from larder.sources.dated import DatePartitionedTable
from larder.sources.folders import Folder
from larder.store import FeatureStore
from larder.streaming.sinks import ResultTable, run_available_now, foreach_batch_writer

# Maps each validation rule to its violation count column in the quality report.
VIOLATION_COUNTERS = {
    "null_id": "null_ids",
    "null_customer": "null_customers",
    "null_amount": "null_amounts",
    "amount_range": "bad_amounts",
    "customer_pattern": "bad_customers",
    "unknown_category": "bad_categories",
}
MONITORED_FEATURES = (
    "total_spend_30d",
    "avg_transaction_amount_30d",
    "total_transactions_30d",
)
METRICS_PERIOD = timedelta(minutes=15)


def run_report(report: DataFrame, keys: Sequence[str], folder: Folder) -> DataFrame:
    """Run a streaming aggregation on the available input and return the full result."""
    results = ResultTable(folder / "results", report.schema, keys)
    run_available_now(foreach_batch_writer(report, folder, results.update))
    return results.read()


def run_deduplicated_report(
    stream_df: DataFrame,
    identity: str,
    time: str,
    period: timedelta,
    report: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    folder: Folder,
) -> DataFrame:
    """Update and return ``report`` per ``period``, deduplicating on ``identity`` and ``time``."""
    dedup_table = DatePartitionedTable(
        folder / "seen", stream_df.schema, time, "seen_date"
    )
    results = ResultTable(folder / "results", report(stream_df).schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_table.append_new(batch_df, [identity, time])
        results.update(report(dedup_table.in_periods_of(batch_df, period)), batch_id)

    run_available_now(
        foreach_batch_writer(stream_df.dropna(subset=time), folder, process_batch)
    )
    return results.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Count data quality violations in incoming transactions per arrival hour.

    An hour is a ``success`` if none of its rows violates a rule. Rows without an arrival time are
    counted under a null hour.
    """
    rules = TRANSACTION_FAULTS.items()
    failed_count = count_if(breaks_any(rule for _, rule in rules))
    report = (
        TRANSACTIONS.stream(spark, data_dir)
        .groupBy(floor_time("created_timestamp", HOUR).alias("arrival_hour"))
        .agg(
            count(lit(1)).alias("row_count"),
            *(
                count_if(rule.broken()).alias(VIOLATION_COUNTERS[name])
                for name, rule in rules
            ),
            failed_count.alias("failed_rows"),
            (failed_count == 0).alias("success"),
        )
    )
    folder = FeatureStore(spark, REGISTRY, store_dir).stream_folder("quality_monitor")
    return run_report(report, ["arrival_hour"], folder)


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    baseline: date = DRIFT_BASELINE,
) -> DataFrame:
    """Track the daily PSI of pushed features against a stored baseline.

    Pushes are deduplicated and grouped by event date. The baseline bins are saved on the first
    run and reused on later runs.
    """
    store = FeatureStore(spark, REGISTRY, store_dir)
    # The stored counts depend on these bins, so a restart must not recompute the baseline.
    baseline_table = store.report(f"drift_baseline_{baseline}")
    if not baseline_table.exists():
        history = read_history(spark, data_dir, CUSTOMER_HISTORY)
        snapshot = history.filter(on_date("event_timestamp", baseline))
        baseline_table.replace(baseline_profile(snapshot, MONITORED_FEATURES))
    profile = baseline_table.read()

    def compute_histograms(pushes: DataFrame) -> DataFrame:
        dated_df = pushes.withColumn("event_date", utc_date("event_timestamp"))
        return bin_counts(dated_df, MONITORED_FEATURES, profile, ["event_date"])

    counts = run_deduplicated_report(
        PUSHES.stream(spark, data_dir).select(
            "push_id", "event_timestamp", *MONITORED_FEATURES
        ),
        identity="push_id",
        time="event_timestamp",
        period=DAY,
        report=compute_histograms,
        keys=["event_date", "feature_name"],
        folder=store.stream_folder(f"drift_monitor_{baseline}"),
    )
    return proportion_drift(counts, profile)


def stream_serving_metrics(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Track each endpoint's traffic, errors and latency SLO in 15-minute windows.

    Status codes of 500 and above are errors. A window meets the SLO if at most 5% of its
    requests took 15 milliseconds or more. Redelivered log records are deduplicated.
    """
    columns = "log_id", "logged_at", "endpoint", "status_code", "duration_seconds"
    return run_deduplicated_report(
        SERVER_LOG.stream(spark, data_dir).select(*columns),
        identity="log_id",
        time="logged_at",
        period=METRICS_PERIOD,
        report=lambda requests: service_levels(requests, METRICS_PERIOD),
        keys=["window_start", "endpoint"],
        folder=FeatureStore(spark, REGISTRY, store_dir).stream_folder(
            "serving_metrics"
        ),
    )
