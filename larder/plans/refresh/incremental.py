"""Incremental jobs that process only the changes since the previous run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from larder.functions.numbers import fill_null, round_half_even
from larder.functions.times import (
    DAY,
    HOUR,
    in_trailing_window,
    as_timestamp,
    since,
    utc,
    within,
)
from larder.operators.incremental import refresh_changed_entities
from larder.operators.trailing import summarize
from larder.quality.validation import split_faulty
from larder.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from larder.shop import AS_OF
from larder.shop.features import PURCHASE_AGGREGATION, customer_snapshot
from larder.shop.rules import TRANSACTION_CONSTRAINTS
from larder.shop.tables import CUSTOMERS, HISTORIES, TRANSACTIONS
from larder.shop.views import CUSTOMER_HISTORY, REGISTRY
from larder.sources.dated import DatePartitionedTable
from larder.sources.tables import KeyedTable
from larder.store import FeatureStore

DAILY_RUNS = (AS_OF - 2 * DAY, AS_OF - DAY, AS_OF)
HOURLY_RUNS = (AS_OF - 3 * HOUR, AS_OF - 2 * HOUR, AS_OF - HOUR, AS_OF)

HOURLY_SCHEMA = schema(
    customer_id=STRING,
    event_timestamp=TIMESTAMP,
    new_rows=LONG,
    buffered_rows=LONG,
    total_transactions_30d=LONG,
    total_spend_30d=DOUBLE,
)

# The latest arrival takes precedence. The remaining columns are deterministic tie-breakers.
CORRECTION_ORDER = (
    "created_timestamp",
    "amount",
    "event_timestamp",
    "customer_id",
    "product_id",
    "merchant_category",
)


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_times: Sequence[datetime] = DAILY_RUNS,
) -> DataFrame:
    """At each run time, recompute features for customers with purchases since the previous run.

    Other customers' rows are left unchanged. Their window aggregates go stale, so a periodic full
    snapshot is still required. Returns the rows written by the runs.
    """
    store = FeatureStore(spark, REGISTRY, store_dir)
    history = store.offline(CUSTOMER_HISTORY)
    cursor = store.cursor("incremental_refresh")
    runs_table = DatePartitionedTable(
        store.root / "runs" / "incremental", history.schema
    )
    transactions = TRANSACTIONS.read(spark, data_dir)
    customers = CUSTOMERS.read(spark, data_dir)

    def recompute(
        df: DataFrame, checkpoint: datetime | None, run_at: datetime
    ) -> DataFrame:
        return customer_snapshot(df, customers, run_at)

    def publish(snapshot: DataFrame, run_at: datetime) -> None:
        runs_table.replace_snapshot(snapshot, run_at)
        history.replace_snapshot(runs_table.read(run_at, run_at), run_at, own_keys=True)

    for run_at in run_times:
        refresh_changed_entities(
            transactions, PURCHASE_AGGREGATION, recompute, publish, cursor, run_at
        )
    return runs_table.read().select(
        "customer_id",
        "event_timestamp",
        "total_transactions_30d",
        "total_spend_30d",
        "total_orders",
        "lifetime_value",
        "customer_segment",
    )


def late_buffer_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_times: Sequence[datetime] = HOURLY_RUNS,
    buffer: timedelta = HOUR,
) -> DataFrame:
    """Refresh spending totals hourly, with a lookback buffer for late-arriving transactions.

    Each run reads only the rows that had arrived by its run time. For a new store, the checkpoint
    starts one hour before the first run.
    """
    store = FeatureStore(spark, REGISTRY, store_dir)
    table = DatePartitionedTable(
        store.root / "offline" / "hourly_spending", HOURLY_SCHEMA
    )
    cursor = store.cursor("hourly_spending")
    if run_times and cursor.read() is None:
        cursor.advance(run_times[0] - HOUR)
    transactions = TRANSACTIONS.read(spark, data_dir)
    for run_at in run_times:
        arrived_df = transactions.filter(
            fill_null(within("created_timestamp", None, run_at), True)
        )
        compute_totals = partial(_hourly_totals, buffer=buffer)
        refresh_changed_entities(
            arrived_df,
            PURCHASE_AGGREGATION,
            compute_totals,
            table.replace_snapshot,
            cursor,
            run_at,
            buffer,
        )
    return table.read().select(HOURLY_SCHEMA.names)


def _hourly_totals(
    transactions: DataFrame, checkpoint: datetime, run_at: datetime, buffer: timedelta
) -> DataFrame:
    time_col = PURCHASE_AGGREGATION.time
    in_window = in_trailing_window(time_col, run_at, PURCHASE_AGGREGATION.window)
    is_new = since(time_col, checkpoint, buffer)
    summaries = summarize(
        transactions.filter(in_window | is_new),
        replace(PURCHASE_AGGREGATION, category=None),
        window=in_window,
        new=is_new,
        buffered=is_new & ~since(time_col, checkpoint),
    )
    return summaries.select(
        "customer_id",
        as_timestamp(run_at).alias("event_timestamp"),
        col("new_events").alias("new_rows"),
        col("buffered_events").alias("buffered_rows"),
        col("window_count").alias("total_transactions_30d"),
        round_half_even(fill_null("window_sum"), 4).alias("total_spend_30d"),
    )


def split_by_arrival_time(
    df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into batches at arrival time cutoffs. Null arrival times go in the last batch."""
    batches = []
    for cutoff in sorted(cutoffs):
        before_cutoff = fill_null(
            col("created_timestamp") < as_timestamp(cutoff), False
        )
        batches.append(df.filter(before_cutoff))
        df = df.filter(~before_cutoff)
    return [*batches, df]


def transactions_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = (utc(2025, 6, 1),),
) -> DataFrame:
    """Upsert batches into a table with one row per transaction, applying corrections.

    Rows that violate the table's constraints are quarantined with the rejection reason.
    """
    store = FeatureStore(spark, REGISTRY, store_dir)
    table = KeyedTable(
        store.root / "transactions",
        TRANSACTIONS.schema,
        ["transaction_id"],
        CORRECTION_ORDER,
    )
    accepted, rejected = split_faulty(
        TRANSACTIONS.read(spark, data_dir), TRANSACTION_CONSTRAINTS
    )
    store.quarantine("transaction_constraints").record(rejected, data_dir)
    for batch in split_by_arrival_time(accepted, cutoffs):
        table.merge_small(batch)
    return table.read()


def offline_history_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = (utc(2025, 6, 12),),
) -> DataFrame:
    """Upsert customer history so restated rows replace the originals, and summarize each date.

    Each batch rewrites only the date partitions that it has rows for.
    """
    store = FeatureStore(spark, REGISTRY, store_dir)
    table = store.offline(CUSTOMER_HISTORY)
    for batch in split_by_arrival_time(
        HISTORIES[CUSTOMER_HISTORY].read(spark, data_dir), cutoffs
    ):
        table.upsert(batch, ["customer_id", "event_timestamp"], ["created_timestamp"])
    store.imported(CUSTOMER_HISTORY).touch()
    return (
        table.read()
        .groupBy("snapshot_date")
        .agg(
            count(lit(1)).alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.max("created_timestamp").alias("newest_created"),
            round_half_even(fill_null(F.sum("total_spend_30d")), 4).alias(
                "total_spend"
            ),
        )
    )
