"""Tests for input files, stored tables and the shared working directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from larder.errors import SchemaError
from larder.functions.times import DAY, HOUR
from larder.plans.quality.suites import raw_transaction_suite
from larder.schemas import LONG, STRING, TIMESTAMP, schema
from larder.session import (
    truncate_lineage,
    scratch_space,
    shared_folder,
    run_concurrently,
)
from larder.settings import MAX_BROADCAST_BYTES
from larder.shop.tables import CUSTOMERS, HISTORIES, TRANSACTIONS
from larder.sources import footers, versions
from larder.sources.cursor import Cursor
from larder.sources.dated import DatePartitionedTable
from larder.sources.folders import Folder
from larder.sources.tables import KeyedTable, VersionedTable
from larder.sources.versions import MAX_PENDING_CHANGES
from tests.support import (
    at,
    append_input_file,
    get_physical_plan,
    get_sample_table,
    table,
    collect_sorted_tuples,
)

ROW_SCHEMA = schema(key=STRING, event_timestamp=TIMESTAMP, value=LONG)
MONDAY = at("2024-01-01")
TUESDAY = MONDAY + DAY
WEDNESDAY = MONDAY + 2 * DAY


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


def test_missing_input_column_raises_schema_error(spark, tmp_path):
    append_input_file(
        tmp_path, CUSTOMERS, get_sample_table(CUSTOMERS).drop_columns("segment")
    )
    for read in (CUSTOMERS.read, CUSTOMERS.stream):
        with pytest.raises(SchemaError, match="raw_customers lacks.*segment"):
            read(spark, str(tmp_path))


@pytest.mark.parametrize("few_files", [0, 64])
def test_detects_column_missing_from_single_file(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(footers, "FEW_FILES", few_files)
    sample = get_sample_table(TRANSACTIONS)
    landing_dir = tmp_path / "two words"
    for batch in (sample, sample.drop_columns("amount"), sample):
        append_input_file(landing_dir, TRANSACTIONS, batch)
    for read in (TRANSACTIONS.read, TRANSACTIONS.stream):
        with pytest.raises(SchemaError, match=r"lacks the column\(s\) amount$"):
            read(spark, str(landing_dir))
    report_df = raw_transaction_suite(spark, str(landing_dir)).filter(
        "column_name = 'amount'"
    )
    assert set(collect_sorted_tuples(report_df, "success")) == {(False,)}


def test_replace_snapshot_preserves_other_snapshots(spark, folder):
    partitioned_table = DatePartitionedTable(folder, ROW_SCHEMA)
    noon = MONDAY + 12 * HOUR
    for key, time in (
        ("old", MONDAY),
        ("noon", noon),
        ("next", TUESDAY),
        ("new", MONDAY),
    ):
        partitioned_table.replace_snapshot(
            table(spark, ROW_SCHEMA, [(key, time, 0)]), time
        )
    assert collect_sorted_tuples(partitioned_table.read(), "key") == [
        ("new",),
        ("next",),
        ("noon",),
    ]
    partitioned_table.replace_snapshot(table(spark, ROW_SCHEMA, []), TUESDAY)
    assert collect_sorted_tuples(partitioned_table.read(), "key") == [
        ("new",),
        ("noon",),
    ]


def test_replace_range_clears_partitions_without_new_rows(spark, folder):
    partitioned_table = DatePartitionedTable(folder, ROW_SCHEMA)
    partitioned_table.replace_dates(
        table(
            spark, ROW_SCHEMA, [("a", day, 1) for day in (MONDAY, TUESDAY, WEDNESDAY)]
        )
    )
    partitioned_table.replace_range(
        table(spark, ROW_SCHEMA, [("a", MONDAY, 2)]), date(2024, 1, 1), date(2024, 1, 2)
    )
    assert collect_sorted_tuples(
        partitioned_table.read(), "event_timestamp", "value"
    ) == [(MONDAY, 2), (WEDNESDAY, 1)]


def test_range_read_prunes_partitions(spark, folder):
    partitioned_table = DatePartitionedTable(folder, ROW_SCHEMA)
    partitioned_table.replace_dates(
        table(
            spark, ROW_SCHEMA, [("a", day, 1) for day in (MONDAY, TUESDAY, WEDNESDAY)]
        )
    )
    bounded_df = partitioned_table.read(MONDAY + HOUR, TUESDAY)
    open_ended_df = partitioned_table.read(WEDNESDAY)
    assert collect_sorted_tuples(bounded_df, "event_timestamp") == [(TUESDAY,)]
    assert not any("2024-01-03" in path for path in bounded_df.inputFiles())
    assert collect_sorted_tuples(open_ended_df, "event_timestamp") == [(WEDNESDAY,)]
    assert "PartitionFilters: [isnotnull(snapshot_date" in get_physical_plan(
        open_ended_df
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, folder):
    partitioned_table = DatePartitionedTable(folder, ROW_SCHEMA)
    partitioned_table.replace_dates(
        table(
            spark, ROW_SCHEMA, [("a", MONDAY, 1), ("b", MONDAY, 5), ("a", TUESDAY, 1)]
        )
    )
    original_files = folder.find("snapshot_date=2024-01-02/*/*.parquet")
    updates_df = table(spark, ROW_SCHEMA, [("a", MONDAY, 2), ("b", MONDAY, 4)])
    partitioned_table.upsert(updates_df, ["key", "event_timestamp"], ["value"])
    assert collect_sorted_tuples(partitioned_table.read(), "key", "value") == [
        ("a", 1),
        ("a", 2),
        ("b", 5),
    ]
    assert (
        original_files
        and folder.find("snapshot_date=2024-01-02/*/*.parquet") == original_files
    )


def test_append_new_deduplicates_rows_including_null_keys(spark, folder):
    partitioned_table = DatePartitionedTable(folder, ROW_SCHEMA)
    rows = [(None, None, None), (None, MONDAY, 1), ("a", MONDAY, 1)]
    for batch in (rows[:2], rows * 2):
        partitioned_table.append_new(table(spark, ROW_SCHEMA, batch), ROW_SCHEMA.names)
    assert collect_sorted_tuples(partitioned_table.read(), *ROW_SCHEMA.names) == rows


def test_failed_write_leaves_previous_version_readable(spark, folder):
    keyed_table = KeyedTable(folder, ROW_SCHEMA, ["key"], ["event_timestamp"])
    keyed_table.merge(table(spark, ROW_SCHEMA, [("a", MONDAY, 1)]))
    updates_df = table(spark, ROW_SCHEMA, [("a", TUESDAY, 2)])
    failing_df = updates_df.repartition(2).withColumn(
        "value", raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        keyed_table.merge(failing_df)
    assert collect_sorted_tuples(keyed_table.read()) == [("a", MONDAY, 1)]
    keyed_table.merge(updates_df)
    assert collect_sorted_tuples(keyed_table.read()) == [("a", TUESDAY, 2)]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_small_merges_are_visible_immediately_and_compacted_later(
    spark, settings, folder, broadcast_limit
):
    keyed_table = KeyedTable(folder, ROW_SCHEMA, ["key"], ["event_timestamp"])
    keyed_table.merge_small(
        table(spark, ROW_SCHEMA, [("still", MONDAY, -1), ("tied", MONDAY, -1)])
    )
    with settings({MAX_BROADCAST_BYTES.key: broadcast_limit}):
        for i in range(MAX_PENDING_CHANGES + 2):
            keyed_table.merge_small(
                table(
                    spark,
                    ROW_SCHEMA,
                    [(None, MONDAY + i * DAY, i), ("tied", MONDAY, i)],
                )
            )
        assert collect_sorted_tuples(keyed_table.read(), "key", "value") == [
            (None, i),
            ("still", -1),
            ("tied", -1),
        ]
    assert len(keyed_table.stored.versions.current()) == 2


def test_compaction_merges_small_versions_and_skips_large_version(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PENDING_CHANGES", 2)
    versioned_table = VersionedTable(folder / "log", ROW_SCHEMA)
    partitioned_table = DatePartitionedTable(folder / "dated", ROW_SCHEMA)
    batches = [[(f"k{i}", MONDAY, i) for i in range(20_000)]]
    batches += [
        [("small", day, i) for day in (MONDAY, TUESDAY)[: 1 + i % 2]] for i in range(6)
    ]
    for batch in batches:
        versioned_table.append(table(spark, ROW_SCHEMA, batch).coalesce(1))
        partitioned_table.append_new(table(spark, ROW_SCHEMA, batch), ROW_SCHEMA.names)
    for stored_table, partitions in (versioned_table, None), (
        partitioned_table,
        "snapshot_date=2024-01-01",
    ):
        current_versions = parse_version_numbers(
            version.path for version in stored_table.versions.current(partitions)
        )
        assert current_versions[0] == 1 and len(current_versions) <= 3
        assert collect_sorted_tuples(stored_table.read(), *ROW_SCHEMA.names) == sorted(
            row for rows in batches for row in rows
        )


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark):
    retained_df = truncate_lineage(spark.range(1))
    with scratch_space(spark):
        (scratch_df,) = run_concurrently(
            spark, lambda: truncate_lineage(spark.range(1))
        )
        path = scratch_df.inputFiles()[0]
    assert not Folder(spark, path).exists() and retained_df.count() == 1


def parse_version_numbers(paths):
    return [int(Path(path).name.removeprefix("version=")[:10]) for path in paths]


def test_run_deletes_only_its_own_superseded_versions(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "GRACE_SECONDS", 0)
    df = table(spark, ROW_SCHEMA, [("a", MONDAY, 1)])
    VersionedTable(folder).replace(df)
    second_run_table = VersionedTable(folder)
    for _ in range(3):
        second_run_table.replace(df)
    assert parse_version_numbers(folder.find("version=*")) == [1, 4]
    assert parse_version_numbers(folder.find("_finished/[0-9]*")) == [1, 4]
    assert parse_version_numbers(second_run_table.versions.superseded()) == [1]


def test_append_is_idempotent_for_replayed_batches(spark, folder):
    for batch_id in (0, 0, 1, 1):
        VersionedTable(folder, ROW_SCHEMA).append(
            table(spark, ROW_SCHEMA, [("a", None, batch_id)]), batch_id
        )
    assert collect_sorted_tuples(VersionedTable(folder).read()) == [
        ("a", None, 0),
        ("a", None, 1),
    ]


def test_replace_dates_is_atomic(spark, folder, monkeypatch):
    def fail_commit(marker):
        raise InterruptedError

    def create_df(value):
        return table(spark, ROW_SCHEMA, [("a", MONDAY, value), ("a", TUESDAY, value)])

    partitioned_table = DatePartitionedTable(folder, ROW_SCHEMA)
    partitioned_table.replace_dates(create_df(1))
    first_version_df = partitioned_table.read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "touch", fail_commit)
        partitioned_table.replace_dates(create_df(2))
    assert collect_sorted_tuples(partitioned_table.read(), "value") == [(1,), (1,)]
    # An uncommitted write may still be in progress, so it is not eligible for deletion.
    assert partitioned_table.versions.superseded() == []

    partitioned_table.replace_dates(create_df(3))
    assert collect_sorted_tuples(partitioned_table.read(), "value") == [(3,), (3,)]
    assert collect_sorted_tuples(first_version_df, "value") == [(1,), (1,)]
    assert parse_version_numbers(partitioned_table.versions.superseded()) == [
        1,
        2,
        1,
        2,
    ]


def test_cursor_advances_monotonically(folder):
    cursor = Cursor(folder)
    latest_position = at("2024-01-02 03:04:05.000006")
    assert cursor.read() is None
    for position in (latest_position, MONDAY, latest_position):
        cursor.advance(position)
    assert cursor.read() == latest_position


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def create_mock_session(master, conf):
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    assert (
        shared_folder(
            create_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    assert Path(shared_folder(create_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_mock_session("yarn", {}))
