"""Parquet tables with atomic overwrite, append and merge operations."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from larder.operators.joins import KeySet, union_all
from larder.operators.latest import latest_per_key
from larder.schemas import conform_to_schema, empty_table
from larder.sources.folders import Folder
from larder.sources.versions import VersionLog, fold_from, folders_since_version

_PRIORITY = "_priority"

# Compacts the DataFrames of several writes, ordered oldest first, into one.
CompactionFn = Callable[[Sequence[DataFrame]], DataFrame]


class VersionedTable:
    """A table with atomic writes, so a failed write leaves it unchanged.

    Streaming writers pass a ``batch_id`` with each write to make batch replays idempotent.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | None = None,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.versions = VersionLog(folder)
        self._write_options = write_options or {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.finished())

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is isolated from later writes."""
        return self._scan(*self.versions.current())

    def read_each_write(self) -> list[DataFrame]:
        """Read the current snapshot as one DataFrame per version, oldest first."""
        return [self._scan(folder) for folder in self.versions.current()]

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self._write(df, batch_id, since=0)
        return self._scan(*self.versions.current(), known_schema=df.schema)

    def append(
        self, df: DataFrame, batch_id: int | None = None, fold: CompactionFn = union_all
    ) -> None:
        """Append ``df``, passing it through the compaction function ``fold``.

        Accumulated small writes are compacted in the same commit, which keeps the folder count
        low regardless of the number of batches.
        """
        current_folders = self.versions.current()
        since = fold_from(current_folders)
        to_compact = (
            [] if since is None else folders_since_version(current_folders, since)
        )
        self._write(
            fold([*map(self._scan, to_compact), self.conformed(df)]),
            batch_id,
            since=since,
        )

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema, if one is declared."""
        return (
            conform_to_schema(df, self.schema, self.folder.path, keep_nan=True)
            if self.schema
            else df
        )

    def _scan(
        self, *folders: Folder, known_schema: StructType | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        schema = self.schema or known_schema
        if folders:
            reader = spark.read.schema(schema) if schema else spark.read
            return reader.parquet(*(folder.path for folder in folders))
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return empty_table(spark, schema)

    def _write(self, df: DataFrame, batch_id: int | None, *, since: int | None) -> None:
        if batch_id is not None and self.versions.has_batch(batch_id):
            return
        writer = self.conformed(df).write.options(**self._write_options)
        with self.versions.new(since=since, batch_id=batch_id) as version:
            writer.parquet(version.within(self.folder).path)


class KeyedTable:
    """A table that keeps the latest row per key by ``order``, preferring the first written on ties.

    Merges are therefore idempotent and, apart from ties, order-independent.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> None:
        self.stored = VersionedTable(folder, schema)
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return self.stored.exists()

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is isolated from later merges."""
        return self._updated(*self.stored.read_each_write() or [self.stored.read()])

    def merge(
        self,
        df: DataFrame,
        *,
        replace_ties: bool = False,
        keep: Callable[[DataFrame], DataFrame] = lambda existing_df: existing_df,
    ) -> None:
        """Upsert ``df`` by rewriting the table (copy-on-write), so later reads are a plain scan.

        With ``replace_ties``, incoming rows also replace existing rows that tie on ``order``.
        Existing rows filtered out by ``keep`` are deleted in the same commit.
        """
        existing_dfs = map(keep, self.stored.read_each_write())
        incoming_df = self.stored.conformed(df)
        self.stored.replace(
            self._newest(
                [incoming_df, *existing_dfs]
                if replace_ties
                else [*existing_dfs, incoming_df]
            )
        )

    def merge_small(self, df: DataFrame) -> None:
        """Upsert ``df`` as a delta (merge-on-read), which suits micro-batches on a large table."""

        def compact(dfs: Sequence[DataFrame]) -> DataFrame:
            return self._updated(*dfs) if len(dfs) > 1 else self._newest(dfs)

        self.stored.append(df, fold=compact)

    def _updated(self, base_df: DataFrame, *delta_dfs: DataFrame) -> DataFrame:
        """Apply deltas to a base with one row per key, shuffling only rows with affected keys."""
        if not delta_dfs:
            return base_df
        affected_df, unaffected_df = KeySet.of(union_all(delta_dfs), self.keys).divide(
            base_df
        )
        return unaffected_df.unionByName(self._newest([affected_df, *delta_dfs]))

    def _newest(self, dfs_by_priority: Sequence[DataFrame]) -> DataFrame:
        ranked_dfs = [
            df.withColumn(_PRIORITY, lit(-i)) for i, df in enumerate(dfs_by_priority)
        ]
        order_by = [*self.order, _PRIORITY]
        return latest_per_key(union_all(ranked_dfs), self.keys, order_by).drop(
            _PRIORITY
        )


class Quarantine:
    """Storage for rejected rows, partitioned by source directory."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.versions = VersionLog(folder)

    def record(self, rejected_df: DataFrame, source_dir: str) -> None:
        """Overwrite the rejected rows for ``source_dir``, preserving those of other sources."""
        source_uri = Folder(self.folder.spark, str(source_dir)).address()
        partition = (
            self.folder
            / f"delivery={hashlib.sha256(source_uri.encode()).hexdigest()[:16]}"
        )
        with self.versions.new() as version:
            rejected_df.write.parquet(version.within(partition).path)

    def read(self) -> DataFrame:
        """Read the rejected rows from all source directories."""
        folders = self.versions.current("delivery=*")
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.folder.spark.read.parquet(*(folder.path for folder in folders))
