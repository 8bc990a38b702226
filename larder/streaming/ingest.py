"""Streaming ingestion of raw transaction files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nanvl
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.numbers import fill_null, round_half_even
from larder.functions.times import HOUR, not_expired, utc_date
from larder.schemas import DATE, extend
from larder.session import run_concurrently
from larder.shop.tables import TRANSACTIONS
from larder.shop.views import REGISTRY
from larder.sources.dated import DatePartitionedTable
from larder.sources.folders import Folder
from larder.sources.tables import VersionedTable
from larder.store import FeatureStore
from larder.streaming.sinks import (
    checkpointed_writer,
    run_available_now,
    foreach_batch_writer,
)


def ingest_by_date(
    events: DataFrame, time_col: str, folder: Folder
) -> DataStreamWriter:
    """Append every row exactly once to ``folder / "table"``, partitioned by ``event_date``.

    No shuffle is used: each input file spans few dates, and one date may make up a whole batch.
    """
    dated_df = events.withColumn("event_date", utc_date(time_col))
    writer = (
        checkpointed_writer(dated_df, folder)
        .format("parquet")
        .partitionBy("event_date")
    )
    return writer.option("path", (folder / "table").path)


def stream_transaction_ingest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Ingest new transaction files unchanged and return summary statistics per stored date.

    Every row is written exactly once to its event date partition, however late it arrives.
    Duplicates in the input are preserved, and a run with no new files is a no-op.
    """
    folder = FeatureStore(spark, REGISTRY, store_dir).stream_folder("transactions")
    transactions = TRANSACTIONS.stream(spark, data_dir, keep_nan=True)
    run_available_now(ingest_by_date(transactions, "event_timestamp", folder))

    reader = spark.read.schema(extend(TRANSACTIONS.schema, event_date=DATE))
    ingested_df = reader.parquet((folder / "table").path)
    total_amount = F.sum(nanvl("amount", lit(None)))
    return ingested_df.groupBy("event_date").agg(
        count(lit(1)).alias("row_count"),
        count_distinct("transaction_id").alias("transaction_count"),
        count_distinct("customer_id").alias("customer_count"),
        round_half_even(fill_null(total_amount), 4).alias("total_amount"),
    )


def split_by_lateness(
    transactions: DataFrame,
    on_time_table: DatePartitionedTable,
    late_table: VersionedTable,
    folder: Folder,
    allowed_lateness: timedelta,
) -> DataStreamWriter:
    """Write deduplicated on-time rows to ``on_time_table`` and all other rows to ``late_table``.

    Lateness is computed from each row's event and created timestamps. A watermark would make it
    depend on read order, and a single future-dated row could cause all later rows to be dropped.
    """
    within_limit = not_expired("event_timestamp", "created_timestamp", allowed_lateness)
    is_on_time = fill_null(col("transaction_id").isNotNull() & within_limit, False)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: late_table.append(batch_df.filter(~is_on_time), batch_id),
            lambda: on_time_table.append_new(
                batch_df.filter(is_on_time), on_time_table.schema.names
            ),
        )

    return foreach_batch_writer(transactions, folder, process_batch)


def stream_late_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    limit: timedelta = HOUR,
) -> DataFrame:
    """Route late transactions to a separate table and return the rest, deduplicated.

    A row is late if it arrived more than ``limit`` after its event time, or if its ID or either
    timestamp is null. A correction differs from the original in some column, so both are kept.
    """
    folder = FeatureStore(spark, REGISTRY, store_dir).stream_folder("lateness")
    transactions = TRANSACTIONS.stream(spark, data_dir)
    payload_schema = transactions.drop("created_timestamp").schema
    on_time_table = DatePartitionedTable(
        folder / "on_time", payload_schema, date_column="event_date"
    )
    late_table = VersionedTable(folder / "late", TRANSACTIONS.schema)
    run_available_now(
        split_by_lateness(transactions, on_time_table, late_table, folder, limit)
    )
    return on_time_table.read().drop("event_date")
