"""Batch and streaming readers for Parquet inputs with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from larder.schemas import TIMESTAMP, conform_to_schema, schema
from larder.settings import MAX_BATCH_BYTES
from larder.sources.folders import Folder
from larder.sources.footers import find_missing_columns

# Typical size of a Parquet row group, which a scan cannot split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True, eq=False)
class InputTable:
    """An input stored as a ``<name>.parquet`` file or folder in a data directory.

    If a file is missing a declared column, these readers fail rather than fill it with nulls as
    Spark does.

    For rows that are expensive to process, set ``spread_by`` to a unique column. Tables too small
    for the scan to use all cores are then repartitioned by that column.
    """

    name: str
    schema: StructType
    spread_by: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return Folder(spark, self.path(data_dir)).exists()

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        keep_nan: bool = False,
        allow_missing: bool = False,
    ) -> DataFrame:
        """Read the declared columns, converting NaN to null unless ``keep_nan`` is set.

        With ``allow_missing``, missing columns are omitted so that validation can report them.
        """
        source_schema = self._found(spark, data_dir)
        available_schema = StructType(
            [field for field in self.schema if field.name in source_schema.names]
        )
        df = spark.read.schema(source_schema).parquet(self.path(data_dir))
        target_schema = available_schema if allow_missing else self.schema
        df = conform_to_schema(df, target_schema, self.name, keep_nan=keep_nan)
        if self.spread_by in target_schema.names:
            parallelism = spark.sparkContext.defaultParallelism
            if (
                Folder(spark, self.path(data_dir)).size_bytes()
                < parallelism * _ROW_GROUP_BYTES
            ):
                return df.repartition(parallelism, self.spread_by)
        return df

    def stream(
        self, spark: SparkSession, data_dir: str, *, keep_nan: bool = False
    ) -> DataFrame:
        """Read the table as a stream that also picks up newly arriving files."""
        location = Folder(spark, self.path(data_dir))
        is_file = location.is_file()
        has_data = is_file or location.find("[^_.]*")
        reader = spark.readStream.schema(
            self._found(spark, data_dir) if has_data else self.schema
        )
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES.value(spark))
        # File streams require a directory or glob, so express a single file as a glob.
        path = (
            f"{location.path[:-1]}[{location.path[-1]}]" if is_file else location.path
        )
        return conform_to_schema(
            reader.parquet(path), self.schema, self.name, keep_nan=keep_nan
        )

    def _found(self, spark: SparkSession, data_dir: str) -> StructType:
        """Infer the schema common to all files, reading TIMESTAMP_NTZ columns as UTC instants."""
        df = spark.read.parquet(self.path(data_dir))
        files = df.inputFiles()
        missing_cols = set()
        if len(files) > 1:
            # Partition columns are encoded in the paths rather than stored in the files.
            data_cols = [
                name for name in self.schema.names if f"/{name}=" not in files[0]
            ]
            missing_cols = find_missing_columns(spark, files, data_cols)
        dtypes = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in missing_cols
        }
        ntz_cols = [
            name
            for name, dtype in dtypes.items()
            if isinstance(dtype, TimestampNTZType)
        ]
        return schema(**dtypes | dict.fromkeys(ntz_cols, TIMESTAMP))
