"""Run Arrow code inside Spark tasks, in batches small enough to keep memory usage bounded."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from larder.llm.arrays import run_start_mask, slices_by_weight

# Intermediate arrays take roughly 20 times the memory of the input text.
MAX_BATCH_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64

Batches = Iterator[pa.RecordBatch]


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def make_batched_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that limits batches by the size of their first column."""
    _ship_package_to_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices_by_weight(
                _estimate_row_bytes(columns[0]), MAX_BATCH_BYTES
            ):
                yield func(*(column[row_slice] for column in columns)).cast(arrow_type)
                _release_memory()

    # Marked nondeterministic only so the optimizer won't re-evaluate it for a filter on its result.
    return arrow_udf(process_batches, spark_type).asNondeterministic()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its results as dicts of columns."""
    _ship_package_to_workers(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map ``func`` over batches of rows, limited by the size of their ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, split_text_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Shuffle by non-null ``keys`` and apply ``func`` to batches of complete groups, sorted by key.

    Unlike ``applyInArrow``, one call handles many small groups. Callers must bound the group size.
    """

    def process_batches(batches: Batches) -> Iterator[dict]:
        for batch in _rebatch_by_group(batches, keys):
            yield from func(batch)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_batches, schema
    )


def split_text_batches(batches: Batches, max_bytes: int = MAX_BATCH_BYTES) -> Batches:
    """Split batches so that each has at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        for row_slice in slices_by_weight(
            _estimate_row_bytes(batch["text"]), max_bytes
        ):
            yield batch[row_slice]


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _rebatch_by_group(batches: Batches, keys: list[str]) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(run_start_mask(*numbers(batch, *keys)))[-1]
        if last_group_start or (
            buffer and any(buffer[-1][k][-1] != batch[k][0] for k in keys)
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return (
        length_func(column).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def _release_memory() -> None:
    """Release freed memory that the Arrow and NumPy allocators would accumulate in a worker."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Add the repo root to the workers' ``PYTHONPATH`` so an uninstalled checkout is importable."""
    environment = spark.sparkContext.environment
    repo_root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
