"""Streaming sinks that remain correct when a micro-batch is replayed after a failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from larder.schemas import LONG, extend
from larder.session import scratch_space
from larder.sources.folders import Folder
from larder.sources.tables import KeyedTable

BATCH_ID = "batch_id"


def checkpointed_writer(stream_df: DataFrame, folder: Folder) -> DataStreamWriter:
    """Return a stream writer with its checkpoint location under ``folder``."""
    return stream_df.writeStream.option(
        "checkpointLocation", (folder / "checkpoint").path
    )


def foreach_batch_writer(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each batch's new or updated rows.

    Delivery is at least once. Intermediate results are cleaned up after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        checkpointed_writer(stream_df, folder)
        .outputMode("update")
        .foreachBatch(process_with_cleanup)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class ResultTable:
    """Stores the latest row per key, ordered by batch ID. Suited to frequently updated keys."""

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]) -> None:
        self._table = KeyedTable(
            folder, extend(schema, **{BATCH_ID: LONG}), keys, [BATCH_ID]
        )

    def update(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by a batch."""
        self._table.merge_small(df.withColumn(BATCH_ID, lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read().drop(BATCH_ID)
