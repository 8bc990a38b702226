"""A date-partitioned Parquet table with idempotent writes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from larder.functions.ranges import any_of, coalesce_ranges
from larder.functions.times import (
    DAY,
    as_utc,
    epoch_micros,
    from_micros,
    as_timestamp,
    is_midnight,
    micros,
    utc_date,
    within,
)
from larder.operators.joins import filter_by_keys
from larder.operators.latest import latest_per_key
from larder.schemas import DATE, conform_to_schema, empty_table, extend
from larder.settings import MIN_FILE_ROWS
from larder.sources.folders import Folder
from larder.sources.versions import (
    VERSION,
    VersionLog,
    fold_from,
    folders_since_version,
)

# Spark's partition value for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Ranges up to this length are read by enumerating their dates, to avoid listing other partitions.
_MAX_ENUMERATED_RANGE = 366 * DAY


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [start_date + i * DAY for i in range((end_date - start_date).days + 1)]


@dataclass(frozen=True, eq=False)
class DatePartitionedTable:
    """A table partitioned by the UTC date of its ``time`` column.

    Each write touches only the affected partitions and commits them atomically. If a write omits
    ``optional`` columns, they are filled from existing rows with the same ``keys`` and timestamp.
    Callers may pass a ``rows_per_date`` estimate; if it is large enough, the write skips the
    shuffle and uses zstd for higher compression.
    """

    folder: Folder
    schema: StructType
    time: str = "event_timestamp"
    date_column: str = "snapshot_date"
    keys: Sequence[str] = ()
    optional: Sequence[str] = ()

    @cached_property
    def versions(self) -> VersionLog:
        """The table's version log."""
        return VersionLog(self.folder)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.finished())

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows between ``start`` and ``end``, inclusive, along with the date column.

        Only partitions in the range are scanned. The result is isolated from later writes.
        """
        start_date, end_date = (
            None if ts is None else as_utc(ts).date() for ts in (start, end)
        )
        if start_date and end_date and end_date - start_date <= _MAX_ENUMERATED_RANGE:
            df = self.on(_date_range(start_date, end_date))
        else:
            df = self._scan(self.versions.current(f"{self.date_column}=*"))
            df = df.filter(col(self.date_column) >= utc_date(start)) if start else df
            df = df.filter(col(self.date_column) <= utc_date(end)) if end else df
        return df.filter(within(self.time, start, end))

    def on(self, days: Collection[date | None]) -> DataFrame:
        """Read the given dates, which need not be contiguous. None selects the null partition."""
        return self._scan(self.versions.current(self._glob_of(days)))

    def in_periods_of(self, df: DataFrame, period: timedelta) -> DataFrame:
        """Read rows in the time range ``df`` covers on each date, expanded to period boundaries.

        ``period`` must divide a day evenly.
        """
        bounds = self._spans_of(df)
        period_us = micros(period)
        aligned_ranges = [
            (min_us // period_us * period_us, (max_us // period_us + 1) * period_us - 1)
            for day, (min_us, max_us) in bounds.items()
            if day
        ]
        return self.on(bounds).filter(self._in_any(aligned_ranges))

    def replace_snapshot(
        self, df: DataFrame, as_of: datetime, *, own_keys: bool = False
    ) -> None:
        """Overwrite the snapshot at ``as_of``, limited to the keys in ``df`` if ``own_keys``.

        Other snapshots are preserved, including those on the same date.
        """
        day = as_utc(as_of).date()
        if not self._partition(day).exists() or self.read(as_of, as_of).isEmpty():
            self._add(df, [day], only_day=day)
            return
        if own_keys:
            retained_df = filter_by_keys(
                self.on([day]), df.select(*self.keys, self.time), "left_anti"
            )
        else:
            retained_df = self.on([day]).filter(col(self.time) != as_timestamp(as_of))
        self.replace_range(
            self._conformed(df).union(self._conformed(retained_df)), day, day
        )

    def replace_range(
        self, df: DataFrame, start_date: date, end_date: date, rows_per_date: int = 0
    ) -> None:
        """Overwrite an inclusive date range with ``df``, emptying dates that have no new rows."""
        self._write(
            df,
            since=0,
            days=_date_range(start_date, end_date),
            rows_per_date=rows_per_date,
        )

    def replace_all(self, df: DataFrame, rows_per_date: int = 0) -> None:
        """Overwrite the entire table, including the null partition, with ``df``."""
        existing_dates = (
            name.partition("=")[2] for name in self.folder.find(f"{self.date_column}=*")
        )
        days = [
            None if day == _NULL_PARTITION else date.fromisoformat(day)
            for day in existing_dates
        ]
        self._write(df, since=0, days=days, rows_per_date=rows_per_date)

    def replace_midnights(
        self, df: DataFrame, start_date: date, end_date: date, rows_per_date: int = 0
    ) -> None:
        """Overwrite the midnight snapshots in a date range, preserving intraday snapshots."""
        days = _date_range(start_date, end_date)
        intraday_df = self.on(days).filter(~is_midnight(self.time))
        self._write(
            df, since=0, days=days, rows_per_date=rows_per_date, kept=intraday_df
        )

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        self._write(df, since=0)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Keep the latest row by ``order_by`` per ``key_cols``, which must include ``time``."""
        combined_df = self._conformed(df).union(
            self._conformed(self.on(self._spans_of(df)))
        )
        self.replace_dates(latest_per_key(combined_df, key_cols, order_by))

    def append_new(
        self, df: DataFrame, key_cols: Sequence[str], *, once: bool = True
    ) -> None:
        """Append rows whose key is not yet in the table, deduplicated by key if ``once``.

        Rows with the same key must have the same timestamp. Keys are checked against the table
        itself, so redeliveries and replays are no-ops no matter how late they arrive.
        """
        bounds = self._spans_of(df)
        time_ranges = [time_range for day, time_range in bounds.items() if day]
        existing_df = self.on(bounds).filter(
            self._in_any(time_ranges) | isnull(self.time)
        )
        incoming_df = self._conformed(df).dropDuplicates(list(key_cols)) if once else df
        self._add(
            filter_by_keys(incoming_df, existing_df.select(*key_cols), "left_anti"),
            bounds,
        )

    def _partition(self, day: date | None) -> Folder:
        return self.folder / f"{self.date_column}={day or _NULL_PARTITION}"

    def _glob_of(self, days: Collection[date | None]) -> str:
        return f"{self.date_column}={{{','.join(str(day or _NULL_PARTITION) for day in days)}}}"

    def _in_any(self, ranges: Sequence[tuple[int, int]]) -> Column:
        return any_of(
            [
                within(self.time, *map(from_micros, bounds))
                for bounds in coalesce_ranges(ranges)
            ]
        )

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        read_schema = extend(self.schema, **{self.date_column: DATE})
        if not folders:
            return empty_table(spark, read_schema)
        reader = spark.read.schema(read_schema).option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in folders)).drop(VERSION)

    def _conformed(self, df: DataFrame) -> DataFrame:
        if missing_cols := [name for name in self.optional if name not in df.columns]:
            join_keys = [*self.keys, self.time]
            agg_exprs = (F.max(name).alias(name) for name in missing_cols)
            existing_df = self.on(self._spans_of(df)).groupBy(join_keys).agg(*agg_exprs)
            df = df.join(existing_df, join_keys, "left")
        return conform_to_schema(df, self.schema, self.folder.path, keep_nan=True)

    def _spans_of(
        self, df: DataFrame
    ) -> dict[date | None, tuple[int | None, int | None]]:
        """Return the min and max epoch microseconds per date in ``df``, if the table exists.

        Only one row per date is collected. As literals, the bounds prune scans of existing rows.
        """
        if not self.exists():
            return {}
        epoch_us = epoch_micros(self.time)
        bounds_df = df.groupBy(utc_date(self.time)).agg(
            F.min(epoch_us), F.max(epoch_us)
        )
        return {day: (min_us, max_us) for day, min_us, max_us in bounds_df.collect()}

    def _add(
        self, df: DataFrame, days: Collection[date | None], only_day: date | None = None
    ) -> None:
        """Append ``df`` to the ``days`` partitions, compacting their accumulated small writes."""
        partitions = self.versions.current_by_partition(self._glob_of(days))
        since = min(filter(None, map(fold_from, partitions)), default=None)
        if since:
            to_compact = [
                folder
                for folders in partitions
                for folder in folders_since_version(folders, since)
            ]
            df = self._conformed(df).union(self._conformed(self._scan(to_compact)))
        self._write(df, since=since, days=[only_day] if only_day else [])

    def _write(
        self,
        df: DataFrame,
        *,
        since: int | None,
        days: Collection[date | None] = (),
        rows_per_date: int = 0,
        kept: DataFrame | None = None,
    ) -> None:
        """Write a new version of the partitions in ``df``, and of ``days`` even if empty.

        ``kept`` holds existing rows to carry over into the new version.
        """
        spark, df = self.folder.spark, self._conformed(df)
        # No shuffle by date is needed if every core can fill a file in every partition.
        num_writers = rows_per_date // MIN_FILE_ROWS.value(spark)
        skip_shuffle = num_writers >= spark.sparkContext.defaultParallelism
        if skip_shuffle:
            df = df.coalesce(num_writers)
        if kept is not None:
            df = df.union(self._conformed(kept))
        output_df = df.withColumn(self.date_column, utc_date(self.time))
        if len(days) != 1 and not skip_shuffle:
            # Rebalance so small partitions get few files while large ones span many tasks.
            output_df = output_df.hint("rebalance", self.date_column)
        with self.versions.new(since=since) as version:
            writer = output_df.withColumn(VERSION, lit(version.name)).write.mode(
                "append"
            )
            partitioned_writer = writer.partitionBy(self.date_column, VERSION)
            partitioned_writer.parquet(
                self.folder.path, compression="zstd" if skip_shuffle else None
            )
            for day in days:
                version.within(self._partition(day)).make()
