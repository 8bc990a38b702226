"""Incrementally update trailing-window features from a stream of out-of-order events.

Exact min, max and distinct counts require all events in each entity's window. Per-key operator
state would put all events for a hot key in one task, so they are stored in a table instead, and
each micro-batch aggregates the affected windows like a batch job. The table is sorted by entity
hash bucket and uses small Parquet pages, so a batch reads only the pages for its own buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from larder.functions.numbers import round_doubles
from larder.functions.ranges import any_of, coalesce_ranges
from larder.functions.times import epoch_micros, in_trailing_window, micros, within
from larder.operators.joins import KeySet, salted_join, union_all
from larder.operators.trailing import AggregationSpec, summarize
from larder.schemas import STRING, TIMESTAMP, schema
from larder.session import truncate_lineage
from larder.shop import AS_OF
from larder.shop.features import PURCHASE_AGGREGATION, spending_features
from larder.shop.tables import TRANSACTIONS, open_store
from larder.shop.views import CUSTOMER_HISTORY, PUSH_REGISTRY, PUSHED_HISTORY, SPENDING
from larder.sources.folders import Folder
from larder.sources.tables import VersionedTable
from larder.store import FeatureStore
from larder.streaming.sinks import ResultTable, run_available_now, foreach_batch_writer

FEATURE_ROW_SCHEMA = StructType(
    [*schema(customer_id=STRING, event_timestamp=TIMESTAMP), *SPENDING.schema]
)

# Callback that takes a micro-batch DataFrame and its batch ID.
Sink = Callable[[DataFrame, int], None]

_END, _BUCKET = "_window_end", "_bucket"
# Caps the number of bucket IDs collected to the driver per batch.
_NUM_BUCKETS = 2**14
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


def trailing_stream(
    events: DataFrame, spec: AggregationSpec, folder: Folder, sink: Sink
) -> DataStreamWriter:
    """Send ``sink`` the window aggregates for each batch's entities, as of their latest event.

    Each batch only appends its events. Events that have fallen outside their entity's window are
    dropped during compaction.
    """
    bucket = pmod(xxhash64(*spec.keys), lit(_NUM_BUCKETS)).cast("int").alias(_BUCKET)
    valid_events = spec.usable(events).select(
        *spec.grain, spec.time, spec.value, bucket
    )
    event_table = VersionedTable(
        folder / "events", valid_events.schema, _SMALL_PAGE_OPTIONS
    )
    span_filters = {
        span: in_trailing_window(spec.time, _END, duration)
        for span, duration in spec.spans.items()
    }

    def compact(dfs: Sequence[DataFrame]) -> DataFrame:
        df = _filter_latest_window(union_all(dfs), spec) if len(dfs) > 1 else dfs[0]
        return df.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)

    def aggregate_latest_windows(df: DataFrame) -> DataFrame:
        return summarize(
            _filter_latest_window(truncate_lineage(df), spec), spec, **span_filters
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_table.append(batch_df, batch_id, compact)
        bucket_ranges = coalesce_ranges(
            (b, b) for (b,) in batch_df.select(_BUCKET).distinct().collect()
        )
        bucket_events = event_table.read().filter(
            any_of([col(_BUCKET).between(*bounds) for bounds in bucket_ranges])
        )
        sink(
            KeySet.of(batch_df, spec.keys).aggregate(
                bucket_events, aggregate_latest_windows
            ),
            batch_id,
        )

    return foreach_batch_writer(valid_events, folder, process_batch)


def _filter_latest_window(events: DataFrame, spec: AggregationSpec) -> DataFrame:
    """Filter events to the window ending at each entity's latest event."""
    window_ends = events.groupBy(*spec.keys).agg(F.max(spec.time).alias(_END))
    joined_df = salted_join(events, window_ends, spec.keys, "inner")
    return joined_df.filter(in_trailing_window(spec.time, _END, spec.window))


def stream_trailing_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    push: bool = False,
) -> DataFrame:
    """Update each customer's spending features and, if ``push`` is set, write them online.

    Transactions dated after ``as_of`` are ignored, so clock skew cannot empty a window.
    """
    store = FeatureStore(spark, PUSH_REGISTRY, store_dir)
    folder = store.stream_folder("trailing_features")
    results = ResultTable(
        folder / "results", FEATURE_ROW_SCHEMA, PURCHASE_AGGREGATION.keys
    )
    online_sink = _online_sink(store, as_of) if push else None

    def write_features(df: DataFrame, batch_id: int) -> None:
        if online_sink:
            df = truncate_lineage(df)
            online_sink(df, batch_id)
        results.update(df, batch_id)

    run_available_now(
        _spending_stream(
            TRANSACTIONS.stream(spark, data_dir), as_of, folder, write_features
        )
    )
    return results.read()


def stream_feature_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Materialize the history, then update online spending features from the transaction stream.

    Each batch pushes its customers' features as of their latest transaction up to ``as_of``. They
    are served unless the historical row is newer. Profile features and the offline history are
    unchanged. Returns every customer's online row, including expired ones, with its ``origin``.
    """
    store = open_store(spark, data_dir, store_dir, PUSH_REGISTRY)
    store.materialize(CUSTOMER_HISTORY, None, as_of, gated=True)
    folder = store.stream_folder("feature_serving")
    online_sink = _online_sink(store, as_of)
    run_available_now(
        _spending_stream(
            TRANSACTIONS.stream(spark, data_dir), as_of, folder, online_sink
        )
    )

    spending = store.served(PUSHED_HISTORY, as_of).select(
        "customer_id",
        when(isnull("push_id"), "history").otherwise("stream").alias("origin"),
        "event_timestamp",
        "total_transactions_30d",
        "total_spend_30d",
        "avg_transaction_amount_30d",
        "max_transaction_amount_30d",
        "std_transaction_amount_30d",
    )
    segments = store.served(CUSTOMER_HISTORY, as_of).select(
        "customer_id", "customer_segment"
    )
    return spending.join(segments, "customer_id", "left")


def _spending_stream(
    transactions: DataFrame, as_of: datetime, folder: Folder, sink: Sink
) -> DataStreamWriter:
    """Send ``sink`` the spending features for each batch's customers."""
    columns = {"event_timestamp": col("last_event"), **spending_features("last_event")}

    def emit_features(agg_df: DataFrame, batch_id: int) -> None:
        sink(
            round_doubles(agg_df.withColumns(columns).select(FEATURE_ROW_SCHEMA.names)),
            batch_id,
        )

    filtered_df = transactions.filter(within(PURCHASE_AGGREGATION.time, None, as_of))
    return trailing_stream(filtered_df, PURCHASE_AGGREGATION, folder, emit_features)


def _online_sink(store: FeatureStore, as_of: datetime) -> Sink:
    """Return a sink that upserts spending rows, replacing online rows with the same event time.

    ``created_timestamp`` is set to ``as_of``, or just after the most recently created online row
    if that is later. The batch ID is used as ``push_id``, which breaks ties within a run.
    """
    online_df = union_all(
        [store.online(s).read() for s in (CUSTOMER_HISTORY, PUSHED_HISTORY)]
    )
    created_micros = greatest(
        F.max(epoch_micros("created_timestamp")) + 1, lit(micros(as_of))
    )
    created_timestamp = timestamp_micros(lit(online_df.agg(created_micros).first()[0]))

    def push_batch(df: DataFrame, batch_id: int) -> None:
        metadata_cols = {
            "created_timestamp": created_timestamp,
            "push_id": lit(batch_id),
        }
        store.push(PUSHED_HISTORY, df.withColumns(metadata_cols))

    return push_batch
