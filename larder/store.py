"""Directory-backed feature store: offline history, online tables and job metadata."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from operator import methodcaller
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit
from pyspark.sql.types import DataType

from larder.definitions import FeatureSource, FeatureView, Registry, longest_ttl
from larder.functions.numbers import fill_null
from larder.functions.times import as_utc, as_timestamp, utc_date, within
from larder.operators.joins import all_not_null, filter_by_keys, union_all
from larder.operators.latest import latest_per_key, filter_latest_candidates
from larder.operators.retrieval import (
    Provenance,
    lookup_features,
    get_latest_rows,
    point_in_time_features,
)
from larder.schemas import TIMESTAMP, conform_to_schema, empty_table, extend
from larder.session import new_work_folder
from larder.sources.cursor import Cursor
from larder.sources.dated import DatePartitionedTable
from larder.sources.folders import Folder
from larder.sources.tables import KeyedTable, Quarantine, VersionedTable
from larder.sources.versions import COMMIT_MARKER, VersionLog

MATERIALIZED_AT = "materialized_at"


class FeatureStore:
    """Manages a registry's tables. Without a ``root``, starts empty in a new work directory.

    ``inherited`` returns a source's legacy history from another system, if any. Until that history
    is imported, it is read alongside the offline table.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: Registry,
        root: str | None = None,
        inherited: Callable[[FeatureSource], DataFrame | None] = lambda source: None,
    ) -> None:
        self.spark = spark
        self.registry = registry
        self.root = Folder(spark, str(root) if root else new_work_folder(spark))
        self._inherited = inherited
        self._added: dict[str, DataType] = {}
        self._offline_tables: dict[FeatureSource, DatePartitionedTable] = {}
        self._online_tables: dict[FeatureSource, KeyedTable] = {}
        for marker_path in (self.root / "added_features").find("*/*/*") if root else ():
            view_name, name, type_ddl = map(unquote, marker_path.split("/"))
            if view_name in registry.views:
                self._widen(view_name, name, DataType.fromDDL(type_ddl))

    def add_feature(self, view_name: str, name: str, data_type: DataType) -> None:
        """Add a feature to a view and persist the change for all jobs that later open this store.

        Jobs that do not compute the feature preserve its stored values and write null in new rows.
        """
        self._widen(view_name, name, data_type)
        marker_path = "/".join(
            quote(part, safe="") for part in (view_name, name, data_type.simpleString())
        )
        (self.root / "added_features" / marker_path).touch()

    def offline(self, source: FeatureSource) -> DatePartitionedTable:
        """Return the source's offline table, partitioned by snapshot date."""
        if source not in self._offline_tables:
            schema = source.schema_with(self.registry.views_of(source))
            self._offline_tables[source] = DatePartitionedTable(
                self.root / "offline" / source.name,
                schema,
                source.event_time,
                keys=source.keys,
                optional=[name for name in schema.names if name in self._added],
            )
        return self._offline_tables[source]

    def staging(self, source: FeatureSource, name: str) -> DatePartitionedTable:
        """Return a staging table with the offline table's layout, unused by training or serving."""
        return replace(self.offline(source), folder=self.root / "staging" / name)

    def online(self, source: FeatureSource) -> KeyedTable:
        """Return the online table: the latest row per entity, with the online views' features."""
        if source not in self._online_tables:
            serving_schema = source.schema_with(self._online_views(source))
            schema = extend(serving_schema, **{MATERIALIZED_AT: TIMESTAMP})
            folder = self.root / "online" / source.name
            self._online_tables[source] = KeyedTable(
                folder, schema, source.keys, source.order
            )
        return self._online_tables[source]

    def training_set(self, name: str) -> VersionedTable:
        """Return the table for the named training set."""
        return VersionedTable(self.root / "training_sets" / name)

    def quarantine(self, name: str) -> Quarantine:
        """Return the quarantine table holding a job's rejected rows and rejection reasons."""
        return Quarantine(self.root / "quarantine" / name)

    def report(self, name: str) -> VersionedTable:
        """Return the table for the named report."""
        return VersionedTable(self.root / "reports" / name)

    def cursor(self, name: str) -> Cursor:
        """Return the checkpoint of a recurring batch job."""
        return Cursor(self.root / "cursors" / name)

    def mark(self, name: str) -> Folder:
        """Return the marker file to ``touch`` when a one-time step completes."""
        return self.root / "marks" / name

    def stream_folder(self, name: str) -> Folder:
        """Return the directory for a streaming job's checkpoint and output."""
        return self.root / "streams" / name

    def model_folder(self, name: str) -> Folder:
        """Return the directory for a trained model's versions."""
        return self.root / "models" / name

    def superseded(self) -> list[str]:
        """List the directories of replaced and abandoned writes, for a retention job to delete."""
        markers = [
            marker
            for depth in (1, 2, 3)
            for marker in self.root.find("*/" * depth + COMMIT_MARKER)
        ]
        logs = (
            VersionLog(self.root / marker.removesuffix(COMMIT_MARKER))
            for marker in markers
        )
        return sorted(path for log in logs for path in log.superseded())

    def history(
        self,
        source: FeatureSource,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return the union of a source's offline, legacy and batch source rows in a time range.

        An offline row takes precedence over legacy rows with the same entity key and event time.
        """
        table, dfs = self.offline(source), []
        if table.exists():
            dfs.append(
                conform_to_schema(table.read(start, end), table.schema, source.name)
            )
        if (legacy_df := self._not_yet_imported(source)) is not None:
            legacy_df = self._with_added(source, legacy_df)
            legacy_df = legacy_df.filter(within(source.event_time, start, end))
            for offline_df in dfs:
                existing_keys = offline_df.select(*source.keys, source.event_time)
                legacy_df = filter_by_keys(legacy_df, existing_keys, "left_anti")
            dfs.append(legacy_df)
        if not dfs:
            dfs.append(empty_table(self.spark, table.schema))
        if source.batch_source is None:
            return union_all(dfs)
        batch_df = self.history(source.batch_source, start, end)
        return union_all([*dfs, batch_df]).select(table.schema.names)

    def servable_history(self, source: FeatureSource, as_of: datetime) -> DataFrame:
        """Return history up to ``as_of``, excluding null keys and batch rows from failed dates."""
        df = self.history(source, None, as_of).filter(all_not_null(source.keys))
        return self._without_failed_dates(source, df)

    def import_history(self, source: FeatureSource) -> None:
        """Append the legacy history to the offline table, unless it is already imported."""
        if (legacy_df := self._not_yet_imported(source)) is not None:
            dedup_keys = [*source.keys, source.event_time]
            self.offline(source).append_new(legacy_df, dedup_keys, once=False)
            self.imported(source).touch()

    def imported(self, source: FeatureSource) -> Folder:
        """Return the marker file indicating that the legacy history is fully imported."""
        return self.mark(f"imported_{source.name}")

    def failed_dates(self, source: FeatureSource) -> VersionedTable:
        """Return the report of snapshot dates that the quality gate blocked from serving."""
        return self.report(f"failed_{source.name}")

    def materialize(
        self,
        source: FeatureSource,
        start: datetime | None,
        end: datetime | None,
        history: DataFrame | None = None,
        *,
        gated: bool = False,
    ) -> None:
        """Upsert each entity's latest row in ``[start, end]`` into the online table.

        An older row never replaces a newer one, and entities with no rows in the range are left
        unchanged. The incoming row wins timestamp ties, so a recomputed snapshot gets served.
        ``history`` defaults to the store's history. If ``gated``, rows from dates that failed the
        quality gate are skipped, and removed from the online table if already present.
        """
        df = self.history(source, start, end) if history is None else history
        self._merge_range(source, df, start, end, replace_ties=True, gated=gated)

    def rematerialize(
        self,
        source: FeatureSource,
        start: datetime,
        end: datetime,
        replace_where: Column,
    ) -> None:
        """Rematerialize ``[start, end]`` after its rows matching ``replace_where`` were rewritten.

        Stale online rows are removed in the same write, so an entity whose latest row was deleted
        falls back to its previous one. Copies in push sources' online tables are removed too.
        """
        is_unaffected = ~(within(source.event_time, start, end) & replace_where)
        ttl = longest_ttl(self._online_views(source))
        history = self.history(source, None if ttl is None else start - ttl, end)
        serving_df = self._served_rows(
            source, self._without_failed_dates(source, history), end
        )
        candidates_df = filter_latest_candidates(
            serving_df, source.keys, source.event_time
        )
        self.online(source).merge(
            candidates_df, keep=methodcaller("where", is_unaffected)
        )
        for push_source in self.registry.sources:
            if (
                push_source.batch_source == source
                and push_source.sequence
                and self.online(push_source).exists()
            ):
                table = self.online(push_source)
                is_retained = is_unaffected | isnotnull(push_source.sequence)
                empty_df = empty_table(self.spark, table.schema)
                table.merge(empty_df, keep=methodcaller("where", is_retained))

    def materialize_incremental(
        self, source: FeatureSource, end: datetime, history: DataFrame | None = None
    ) -> None:
        """Materialize from the last checkpoint to ``end``, ignoring rows created after ``end``."""
        cursor = self.cursor(f"materialize_{source.name}")
        start = cursor.read()
        if start is not None and start >= as_utc(end):
            return
        history = self.history(source, start, end) if history is None else history
        created_by_end = fill_null(within(source.created_time, None, end), True)
        self._merge_range(
            source, history.filter(created_by_end), start, end, replace_ties=False
        )
        cursor.advance(end)

    def push(
        self, source: FeatureSource, df: DataFrame, offline_filter: Column | None = None
    ) -> None:
        """Upsert precomputed rows online, and append those matching ``offline_filter`` offline.

        Rows with a null key or event time are skipped. Both writes are idempotent.
        """
        df = df.filter(all_not_null([*source.keys, source.event_time]))
        if offline_filter is not None:
            dedup_keys = (
                [source.sequence] if source.sequence else [*source.keys, *source.order]
            )
            self.offline(source).append_new(df.filter(offline_filter), dedup_keys)
        self.online(source).merge_small(self._served_rows(source, df, None))

    def historical_features(
        self,
        spine: DataFrame,
        features: str | Sequence[str],
        *,
        provenance: Provenance | None = None,
    ) -> DataFrame:
        """Add a service's features, or ``view:feature`` names, as of each ``event_timestamp``."""
        selection = self.registry.select(features)
        history_readers = {
            source: partial(self.history, source) for source in selection.by_source
        }
        return point_in_time_features(
            spine, selection, history_readers, provenance=provenance
        )

    def online_features(
        self,
        entities: DataFrame,
        features: str | Sequence[str],
        as_of: datetime,
        *,
        provenance: Provenance | None = None,
    ) -> DataFrame:
        """Add a service's features, or ``view:feature`` names, as served at ``as_of``."""
        selection = self.registry.select(features)
        tables = {source: self.served(source, as_of) for source in selection.by_source}
        return lookup_features(
            entities, selection, tables, as_of, provenance=provenance
        )

    def served(self, source: FeatureSource, as_of: datetime) -> DataFrame:
        """Return the row served for each entity at ``as_of``, from the push or batch source.

        If an entity's online row is later than ``as_of``, fall back to its historical row.
        """
        dfs = []
        for src in filter(None, (source, source.batch_source)):
            online_df = self.online(src).read()
            if src.batch_source and src.sequence:
                online_df = self._without_failed_dates(src, online_df)
            dfs.append(online_df.filter(within(src.event_time, None, as_of)))
            future_keys = online_df.filter(
                col(src.event_time) > as_timestamp(as_of)
            ).select(*src.keys)
            if not future_keys.isEmpty():
                ttl = longest_ttl(self._online_views(src))
                history = self.history(src, None if ttl is None else as_of - ttl, as_of)
                df = self._served_rows(
                    src, self._without_failed_dates(src, history), None
                )
                dfs.append(
                    get_latest_rows(df, src, as_of).join(
                        future_keys, src.keys, "left_semi"
                    )
                )
        if source.batch_source is None:
            return union_all(dfs)
        return latest_per_key(
            union_all(dfs), source.keys, [*source.order, MATERIALIZED_AT]
        )

    def _widen(self, view_name: str, name: str, data_type: DataType) -> None:
        view = self.registry.views[view_name]
        if name not in view.schema.names:
            extended_view = replace(
                view, schema=extend(view.schema, **{name: data_type})
            )
            self.registry = self.registry.with_view(extended_view)
            self._added[name] = data_type
            self._offline_tables, self._online_tables = {}, {}

    def _with_added(self, source: FeatureSource, df: DataFrame) -> DataFrame:
        """Return ``df`` with a null column for each added feature it is missing."""
        missing_cols = [
            name for name in self.offline(source).optional if name not in df.columns
        ]
        null_cols = {name: lit(None).cast(self._added[name]) for name in missing_cols}
        return df.withColumns(null_cols) if null_cols else df

    def _not_yet_imported(self, source: FeatureSource) -> DataFrame | None:
        return None if self.imported(source).exists() else self._inherited(source)

    def _without_failed_dates(self, source: FeatureSource, df: DataFrame) -> DataFrame:
        failure_report = self.failed_dates(source.batch_source or source)
        if not failure_report.exists():
            return df
        # Small enough to broadcast: at most one row per calendar date and rule.
        dates = broadcast(
            failure_report.read().select(col("snapshot_date").alias("_failed"))
        )
        is_excluded = utc_date(source.event_time) == col("_failed")
        if source.batch_source and source.sequence:
            # The quality gate only applies to batch rows, which have no sequence number.
            is_excluded &= isnull(source.sequence)
        return df.join(dates, is_excluded, "left_anti")

    def _online_views(self, source: FeatureSource) -> list[FeatureView]:
        return [view for view in self.registry.views_of(source) if view.online]

    def _merge_range(
        self,
        source: FeatureSource,
        history: DataFrame,
        start: datetime | None,
        end: datetime | None,
        *,
        replace_ties: bool,
        gated: bool = False,
    ) -> None:
        def apply_quality_gate(df: DataFrame) -> DataFrame:
            return self._without_failed_dates(source, df) if gated else df

        if self._online_views(source):
            serving_df = self._served_rows(source, history, end)
            updates_df = apply_quality_gate(
                serving_df.filter(within(source.event_time, start, end))
            )
            self.online(source).merge(
                updates_df, replace_ties=replace_ties, keep=apply_quality_gate
            )

    def _served_rows(
        self, source: FeatureSource, df: DataFrame, materialized_at: datetime | None
    ) -> DataFrame:
        timestamp = (
            lit(None).cast(TIMESTAMP)
            if materialized_at is None
            else as_timestamp(materialized_at)
        )
        serving_schema = source.schema_with(self._online_views(source))
        return (
            conform_to_schema(self._with_added(source, df), serving_schema, source.name)
            .filter(all_not_null([*source.keys, source.event_time]))
            .withColumn(MATERIALIZED_AT, timestamp)
        )
