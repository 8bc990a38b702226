"""Ingest precomputed feature rows with at-least-once, out-of-order delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from larder.definitions import FeatureSource
from larder.operators.joins import union_all
from larder.shop.tables import PUSHES, is_offline_push, history_as_pushes
from larder.shop.views import PUSH_REGISTRY, PUSHED_HISTORY, SPENDING
from larder.store import MATERIALIZED_AT, FeatureStore
from larder.streaming.sinks import run_available_now, foreach_batch_writer


def push_stream(
    pushes: DataFrame,
    store: FeatureStore,
    source: FeatureSource,
    offline_filter: Column | None = None,
    name: str = "push",
) -> DataStreamWriter:
    """Upsert pushes into the online table, and append those matching ``offline_filter`` offline.

    The stream is stateless and needs no watermark because the target tables handle deduplication.
    Streams reading different rows of one input each need a unique ``name`` for their checkpoint.
    """
    folder = store.stream_folder(
        f"{name}_{source.name}_{'online' if offline_filter is None else 'both'}"
    )
    return foreach_batch_writer(
        pushes, folder, lambda df, _: store.push(source, df, offline_filter)
    )


def stream_push_online(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert pushes into the online table; late or duplicate pushes never overwrite newer values.

    The first run also seeds the table from the batch history. The offline store is never written,
    regardless of push mode. Returns the online table.
    """
    store = FeatureStore(spark, PUSH_REGISTRY, store_dir)
    online_table = store.online(PUSHED_HISTORY)
    seed_marker = store.mark(f"seeded_{PUSHED_HISTORY.name}")
    if not seed_marker.exists():
        store.materialize(
            PUSHED_HISTORY, None, None, history_as_pushes(spark, data_dir)
        )
        seed_marker.touch()
    run_available_now(
        push_stream(PUSHES.stream(spark, data_dir), store, PUSHED_HISTORY)
    )
    return online_table.read().drop(MATERIALIZED_AT)


def stream_push_both(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write pushes online and, depending on push mode, offline; return the rows of both stores.

    Storing a push offline lets later training sets see what was served. Both writes are
    idempotent, so a failure between them causes no data loss or duplicates.
    """
    store = FeatureStore(spark, PUSH_REGISTRY, store_dir)
    run_available_now(
        push_stream(
            PUSHES.stream(spark, data_dir), store, PUSHED_HISTORY, is_offline_push()
        )
    )
    tables = {
        "offline": store.offline(PUSHED_HISTORY),
        "online": store.online(PUSHED_HISTORY),
    }
    columns = "push_id", "customer_id", "event_timestamp", "created_timestamp"
    return union_all(
        [
            table.read().select(
                lit(name).alias("store_name"), *columns, *SPENDING.schema.names
            )
            for name, table in tables.items()
        ]
    )
