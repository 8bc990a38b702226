"""Test rollouts, releases, repairs and shared runs on populated stores, including failure recovery."""

import pytest
from pyspark.sql.functions import col, lit, max_by, spark_partition_id

from larder.functions.times import DAY, HOUR
from larder.plans.operations import releases, repairs
from larder.session import shuffle_partitions
from larder.settings import MAX_TASK_ROWS, MIN_FILE_ROWS
from larder.shop import AS_OF
from larder.shop.tables import HISTORIES, PUSHES, TRANSACTIONS
from larder.shop.views import CUSTOMER_HISTORY, PUSH_REGISTRY, PUSHED_HISTORY, SPENDING
from larder.store import FeatureStore
from tests.support import (
    assert_matches_sql,
    append_input_file,
    make_feature_row,
    make_transaction,
    push,
    collect_sorted_tuples,
)

HISTORY_TABLE = HISTORIES[CUSTOMER_HISTORY]
SPEND_COLUMNS = "customer_id", "total_spend_30d"


@pytest.fixture
def store(spark, shop):
    return FeatureStore(spark, PUSH_REGISTRY, shop)


def stop(*args, **options):
    raise RuntimeError("stopped")


def lookups(df, *columns):
    return collect_sorted_tuples(df.filter("label_id IS NULL"), "customer_id", *columns)


def test_rollout_handles_restatements_and_reruns_and_is_visible_downstream(shop, run):
    append_input_file(
        shop, HISTORY_TABLE, [make_feature_row("C3", AS_OF - HOUR, 31.0, written=AS_OF)]
    )
    append_input_file(shop, HISTORY_TABLE, [make_feature_row("C2", AS_OF, 5.0)])
    append_input_file(
        shop, TRANSACTIONS, [make_transaction(3, "C3", 7.0, AS_OF - 2 * DAY)]
    )
    expected = [("C1", None, None), ("C2", 5, 20), ("C3", 31, 7), ("C4", None, None)]
    for _ in range(2):
        rollout_df = run("added_feature_rollout")
        assert lookups(rollout_df, "total_spend_30d", "total_spend_7d") == expected
    served = run(
        "online_lookup", features=SPENDING.refs("total_spend_30d", "total_spend_7d")
    )
    assert collect_sorted_tuples(served) == expected


def test_interrupted_release_completes_on_retry_and_stops_serving_deleted_rows(
    shop, run, store, monkeypatch
):
    append_input_file(
        shop, TRANSACTIONS, [make_transaction(1, "C1", 10.0, AS_OF - 9 * DAY)]
    )
    append_input_file(
        shop, TRANSACTIONS, [make_transaction(3, "C4", -5.0, AS_OF - HOUR)]
    )
    run("customer_features", as_of=AS_OF - 2 * HOUR)
    report = collect_sorted_tuples(
        run("corrected_backfill_release", days_back=1, dry_run=True)
    )
    assert (AS_OF.date(), "total_spend_30d", 1, 2, 1, 10.0) in report
    store.materialize(PUSHED_HISTORY, None, None)
    served_before = collect_sorted_tuples(
        store.served(PUSHED_HISTORY, AS_OF), *SPEND_COLUMNS
    )
    assert served_before == [("C1", 20), ("C2", 20), ("C4", -5)]

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(FeatureStore, "rematerialize", stop)
        run("corrected_backfill_release", days_back=1)
    assert (
        collect_sorted_tuples(run("corrected_backfill_release", days_back=1)) == report
    )
    assert collect_sorted_tuples(
        store.served(PUSHED_HISTORY, AS_OF), *SPEND_COLUMNS
    ) == [("C1", 10), ("C2", 20)]
    assert collect_sorted_tuples(
        store.offline(CUSTOMER_HISTORY).read(), "event_timestamp", *SPEND_COLUMNS
    ) == [
        (AS_OF - DAY, "C1", 10),
        (AS_OF - 2 * HOUR, "C1", 20),
        (AS_OF, "C1", 10),
        (AS_OF, "C2", 20),
    ]


def test_large_release_is_written_in_place_and_serves_latest_rows(
    spark, settings, rough_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with settings({MIN_FILE_ROWS.key: "5"}):
        report = releases.corrected_backfill_release(
            spark, rough_dir, store_dir=str(tmp_path)
        )
    assert_matches_sql(report, "corrected_backfill_release", rough_dir)

    store = FeatureStore(spark, PUSH_REGISTRY, tmp_path)
    end_date = AS_OF.date()
    release = releases.Release(
        store, CUSTOMER_HISTORY, end_date - releases.BACKFILL_DAYS * DAY, end_date
    )
    released = release.in_production()
    staged = release.staging.read()
    assert all(".zstd." in path for path in released.inputFiles() + staged.inputFiles())
    assert collect_sorted_tuples(released) == collect_sorted_tuples(staged)
    latest_df = staged.groupBy("customer_id").agg(
        max_by("total_spend_30d", "event_timestamp")
    )
    assert collect_sorted_tuples(
        store.online(CUSTOMER_HISTORY).read(), *SPEND_COLUMNS
    ) == collect_sorted_tuples(latest_df)


def test_release_scales_task_count_with_snapshot_rows(
    spark, settings, shop, run, monkeypatch
):
    original_stage = releases.Release.stage
    rows_per_task = []
    original_partitions = shuffle_partitions(spark)

    def stage_spy(release, snapshots, *args):
        tasks = snapshots.select(spark_partition_id().alias("task"))
        rows_per_task.extend(
            count for _, count in tasks.groupBy("task").count().collect()
        )
        original_stage(release, snapshots, *args)

    monkeypatch.setattr(releases.Release, "stage", stage_spy)
    append_input_file(
        shop,
        TRANSACTIONS,
        [make_transaction(i, f"C{i}", 1.0, AS_OF - DAY) for i in range(3, 1_003)],
    )
    with settings({MAX_TASK_ROWS.key: "100"}):
        run("corrected_backfill_release", days_back=1, dry_run=True)
    assert sum(rows_per_task) == 2_003 and max(rows_per_task) < 150
    assert shuffle_partitions(spark) == original_partitions


def test_corrected_transactions_does_not_materialize_full_input(
    spark, shop, monkeypatch
):
    append_input_file(
        shop,
        TRANSACTIONS,
        [make_transaction(1, "C1", amount, AS_OF) for amount in (11.0, 11.0, -1.0)],
    )
    monkeypatch.setattr(
        "larder.session.shared_folder", lambda spark: str(shop / "scratch")
    )
    corrected = releases.corrected_transactions(TRANSACTIONS.read(spark, str(shop)))
    assert collect_sorted_tuples(corrected, "customer_id", "amount") == [
        ("C1", 11),
        ("C2", 20),
    ]
    scratch_files = map(str, (shop / "scratch").rglob("*.parquet"))
    assert spark.read.parquet(*scratch_files).count() == 1


def test_release_is_blocked_when_staging_fails_quality_gate(run, store, monkeypatch):
    def negate_amounts(df):
        return df.withColumn("amount", -col("amount"))

    monkeypatch.setattr(releases, "corrected_transactions", negate_amounts)
    run("corrected_backfill_release", days_back=0)
    for table in store.offline(CUSTOMER_HISTORY), store.online(CUSTOMER_HISTORY):
        assert collect_sorted_tuples(table.read(), *SPEND_COLUMNS) == [
            ("C1", 10),
            ("C2", 20),
        ]

    release = releases.Release(store, CUSTOMER_HISTORY, AS_OF.date(), AS_OF.date())
    valid_df = release.in_production()
    quality_gate = releases.GATES[CUSTOMER_HISTORY]
    release.stage(valid_df.withColumn("event_timestamp", lit(None).cast("timestamp")))
    assert not release.passes(quality_gate)
    release.stage(valid_df)
    assert release.passes(quality_gate)


@pytest.mark.parametrize(
    "writers",
    [("history", "batch", "push"), ("push", "batch", "history", "push", "history")],
)
def test_writers_are_order_independent_and_idempotent(shop, run, writers):
    append_input_file(
        shop,
        HISTORY_TABLE,
        [make_feature_row(c, AS_OF, 1.0, AS_OF + HOUR) for c in ("C1", "C4")],
    )
    append_input_file(shop, PUSHES, [push(1, "C2", AS_OF + HOUR, 1.0, "ONLINE")])
    append_input_file(shop, PUSHES, [push(2, "C2", AS_OF + DAY, 1.0)])
    assert lookups(
        run("shared_store_run", writers=writers), "writer", "total_orders"
    ) == [
        ("C1", "batch", 1),
        ("C2", "push", 1),
        ("C3", "history", None),
        ("C4", None, None),
    ]


def test_streamed_features_win_ties_include_late_rows_and_recover_from_failure(
    shop, run, monkeypatch
):
    written_later = make_feature_row(
        "C2", AS_OF - HOUR, 99.0, AS_OF + DAY, customer_segment="budget"
    )
    append_input_file(
        shop, HISTORY_TABLE, [written_later, make_feature_row("C1", AS_OF, 1.0)]
    )
    columns = *SPEND_COLUMNS, "origin", "customer_segment"
    assert ("C2", 20, "stream", "budget") in collect_sorted_tuples(
        run("stream_feature_serving"), *columns
    )

    append_input_file(shop, TRANSACTIONS, [make_transaction(3, "C2", 5.0, AS_OF - DAY)])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(FeatureStore, "push", stop)
        run("stream_feature_serving")
    assert collect_sorted_tuples(run("stream_feature_serving"), *columns) == [
        ("C1", 1, "history", None),
        ("C2", 25, "stream", "budget"),
        ("C3", 30, "history", None),
    ]
