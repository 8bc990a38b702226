"""Library-specific Spark settings. They tune how work is distributed and never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the session config under ``key``."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with fewer rows than this are never split into slices.
MIN_SLICE_ROWS = Setting("spark.larder.minSliceRows", 10_000)
# Entities with more events per window than this are hot keys, too costly for a plain sliding frame.
MAX_FRAME_ROWS = Setting("spark.larder.maxFrameRows", 500)
# Maximum measured size of a key set that may be broadcast.
MAX_BROADCAST_BYTES = Setting("spark.larder.maxBroadcastBytes", 64 * 2**20)
# A date-partitioned table is written without a shuffle if its files would have at least this many rows.
MIN_FILE_ROWS = Setting("spark.larder.minFileRows", 10_000)
# Approximate maximum rows per task, for jobs whose snapshot row count is known.
MAX_TASK_ROWS = Setting("spark.larder.maxTaskRows", 250_000)
# Streams split a file backlog larger than this into several micro-batches, each with its own checkpoint.
MAX_BATCH_BYTES = Setting("spark.larder.maxBatchBytes", 2**40)
