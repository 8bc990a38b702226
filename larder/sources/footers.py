"""Detect missing columns in Parquet files by reading only their footers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from larder.sources.folders import Folder

# Up to this many files, reading footers serially on the driver is faster than launching tasks.
FEW_FILES = 64
# File systems that Python workers can open without Hadoop.
_EXECUTOR_READABLE_SCHEMES = "file:", "s3:", "gs:"


def find_missing_columns(
    spark: SparkSession, files: Sequence[str], names: Sequence[str]
) -> set[str]:
    """Return the columns in ``names`` missing from at least one of ``files`` (given as URIs)."""
    expected_cols = set(names)
    if len(files) <= FEW_FILES or not files[0].startswith(_EXECUTOR_READABLE_SCHEMES):
        cols_per_file = (Folder.at_uri(spark, file).parquet_columns() for file in files)
        return expected_cols - expected_cols.intersection(*cols_per_file)

    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing_cols = set()
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(uri)
            missing_cols |= expected_cols.difference(
                pq.read_schema(path, filesystem=filesystem).names
            )
        yield pa.record_batch({"name": pa.array(missing_cols, pa.string())})

    files_df = spark.createDataFrame(pa.table({"file": files}))
    return {
        name for (name,) in files_df.mapInArrow(check_footers, "name string").collect()
    }
