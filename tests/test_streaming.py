"""Tests that final stream state is independent of arrival order, batching, restarts and failures."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from larder.cli import find_jobs
from larder.functions.times import DAY, HOUR, as_timestamp
from larder.settings import MAX_BATCH_BYTES, MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from larder.shop import AS_OF
from larder.shop.tables import (
    CUSTOMERS,
    HISTORIES,
    PUSHES,
    REQUESTS,
    SERVER_LOG,
    TRANSACTIONS,
)
from larder.shop.views import CUSTOMER_HISTORY, PUSH_REGISTRY, SPENDING
from larder.sources import tables, versions
from larder.sources.folders import Folder
from larder.sources.versions import VersionLog
from larder.store import FeatureStore
from tests.support import (
    ALL_TABLES,
    REFERENCE_QUERIES,
    assert_matches_sql,
    append_input_file,
    run_duckdb_query,
    collect_sorted_tuples,
)

JOBS = find_jobs()
STREAMED_TABLES = TRANSACTIONS, PUSHES, REQUESTS, SERVER_LOG


def simulate_file_arrivals(source_dir: str, landing_dir: Path, parts: int):
    """Copy a data directory, yielding after each random batch of the streamed tables."""
    rng = np.random.default_rng(2)
    rows_by_table = {
        table: pq.read_table(table.path(source_dir)) for table in ALL_TABLES
    }
    part_assignments = {
        table: rng.integers(parts, size=len(rows_by_table[table]))
        for table in STREAMED_TABLES
    }
    for part in range(parts):
        for table, rows in rows_by_table.items():
            if table in STREAMED_TABLES:
                append_input_file(
                    landing_dir, table, rows.filter(part_assignments[table] == part)
                )
            elif part == 0:
                append_input_file(landing_dir, table, rows)
        yield part


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **options):
        return JOBS[name](
            spark, str(tmp_path), store_dir=str(tmp_path / "store"), **options
        )

    return run_job


@pytest.fixture
def crash(run, monkeypatch):
    """Return a job runner that fails after writing a micro-batch but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(writer, handler):
        def process_batch_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise InterruptedError("the job died")

        return original_foreach_batch(writer, process_batch_then_fail)

    def run_failing_job(name):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", register_failing_handler)
            run(name)

    return run_failing_job


@pytest.mark.parametrize(
    "name", sorted(name for name in REFERENCE_QUERIES if name.startswith("stream_"))
)
def test_matches_reference_query_with_out_of_order_input_and_replay(
    run, crash, rough_dir, tmp_path, name
):
    for part in simulate_file_arrivals(rough_dir, tmp_path, parts=2):
        if part == 1:
            crash(name)
        result_df = run(name)
    assert_matches_sql(result_df, name, rough_dir)


def test_push_recovers_from_failure_between_offline_and_online_writes(
    run, rough_dir, tmp_path, monkeypatch
):
    def fail_merge(table, df):
        raise InterruptedError("the job died")

    next(simulate_file_arrivals(rough_dir, tmp_path, parts=1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        patch.setattr(tables.KeyedTable, "merge_small", fail_merge)
        run("stream_push_both")
    assert_matches_sql(run("stream_push_both"), "stream_push_both", rough_dir)


def test_ingest_is_exactly_once_and_rerun_is_noop(run, rough_dir, tmp_path):
    for _ in simulate_file_arrivals(rough_dir, tmp_path, parts=2):
        run("stream_transaction_ingest")
    sql = "SELECT event_timestamp::DATE, count(*) FROM raw_transactions GROUP BY 1"
    expected = {
        tuple(row.values()) for row in run_duckdb_query(sql, rough_dir).to_pylist()
    }
    assert (
        set(
            collect_sorted_tuples(
                run("stream_transaction_ingest"), "event_date", "row_count"
            )
        )
        == expected
    )


def test_routes_only_late_rows_to_side_output_despite_clock_skew(spark, run, tmp_path):
    def create_transaction(transaction_id, event_time, arrival_time):
        return {
            "transaction_id": transaction_id,
            "event_timestamp": event_time,
            "created_timestamp": arrival_time,
        }

    append_input_file(
        tmp_path, TRANSACTIONS, [create_transaction("future", AS_OF + 400 * DAY, AS_OF)]
    )
    run("stream_late_transactions")
    lateness_cutoff = AS_OF + HOUR
    late_row = create_transaction(
        "late", AS_OF, lateness_cutoff + timedelta(microseconds=1)
    )
    append_input_file(
        tmp_path,
        TRANSACTIONS,
        [create_transaction("in time", AS_OF, lateness_cutoff), late_row],
    )
    assert collect_sorted_tuples(run("stream_late_transactions"), "transaction_id") == [
        ("future",),
        ("in time",),
    ]
    side_output_folder = Folder(spark, str(tmp_path / "store/streams/lateness/late"))
    assert collect_sorted_tuples(
        tables.VersionedTable(side_output_folder).read(), "transaction_id"
    ) == [("late",)]


def test_events_outside_window_are_evicted_from_state(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PENDING_CHANGES", 0)
    for customer_id, days_ago in (
        ("active", 31),
        ("idle", 90),
        ("active", 0),
        ("active", 30),
    ):
        row = {
            "customer_id": customer_id,
            "amount": 1.0,
            "event_timestamp": AS_OF - days_ago * DAY,
        }
        append_input_file(tmp_path, TRANSACTIONS, [row])
        features_df = run("stream_trailing_features")
    assert collect_sorted_tuples(features_df, "customer_id", "total_spend_30d") == [
        ("active", 2),
        ("idle", 1),
    ]
    events_folder = Folder(
        spark, str(tmp_path / "store/streams/trailing_features/events")
    )
    assert tables.VersionedTable(events_folder).read().count() == 3


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, run, settings, rough_dir, tmp_path
):
    expected_batch_ids = list(simulate_file_arrivals(rough_dir, tmp_path, parts=3))
    with settings({MAX_BATCH_BYTES.key: "1", MAX_BROADCAST_BYTES.key: "0"}):
        assert_matches_sql(
            run("stream_trailing_features"), "stream_trailing_features", rough_dir
        )
    events_folder = Folder(
        spark, str(tmp_path / "store/streams/trailing_features/events")
    )
    assert [
        version.batch_id for version in VersionLog(events_folder).finished()
    ] == expected_batch_ids


def test_serving_and_training_use_latest_of_pushed_and_batch_rows(spark, run, tmp_path):
    def create_row(customer_id, hours_ago, spend, **extra_fields):
        timestamps = dict.fromkeys(CUSTOMER_HISTORY.order, AS_OF - hours_ago * HOUR)
        return {
            "customer_id": customer_id,
            "total_spend_30d": spend,
            **timestamps,
            **extra_fields,
        }

    batch_rows = [
        create_row(customer_id, 2, 1.0, customer_segment="budget")
        for customer_id in ("C1", "C2")
    ]
    pushed_rows = [
        create_row("C1", 1, 2.0, push_id=1),
        create_row("C2", 3, 2.0, push_id=2),
    ]
    append_input_file(
        tmp_path, CUSTOMERS, [{"customer_id": "C1"}, {"customer_id": "C2"}]
    )
    append_input_file(tmp_path, HISTORIES[CUSTOMER_HISTORY], batch_rows)
    append_input_file(
        tmp_path,
        PUSHES,
        [{**row, "push_mode": "ONLINE_AND_OFFLINE"} for row in pushed_rows],
    )
    run("stream_push_both")
    online_rows = collect_sorted_tuples(
        run("online_lookup"), "customer_id", "total_spend_30d", "customer_segment"
    )
    assert online_rows == [("C1", 2, "budget"), ("C2", 1, "budget")]

    run("offline_history_restatement", cutoffs=[])
    store = FeatureStore(spark, PUSH_REGISTRY, tmp_path / "store")
    spine_df = CUSTOMERS.read(spark, tmp_path).withColumn(
        "event_timestamp", as_timestamp(AS_OF)
    )
    historical_df = store.historical_features(
        spine_df, SPENDING.refs("total_spend_30d")
    )
    assert collect_sorted_tuples(historical_df, "customer_id", "total_spend_30d") == [
        ("C1", 2),
        ("C2", 1),
    ]


def test_serving_metrics_include_future_dated_and_late_log_records(run, tmp_path):
    timestamps = AS_OF + 400 * DAY, AS_OF + HOUR / 10, AS_OF, AS_OF - 400 * DAY
    log_records = [(i, time, "GET", "/health") for i, time in enumerate(timestamps)]
    for batch in (log_records[:2], log_records[2:] * 2 + log_records[:1]):
        append_input_file(tmp_path, SERVER_LOG, batch)
        metrics_df = run("stream_serving_metrics")
    counts = collect_sorted_tuples(metrics_df, "window_start", "request_count")
    assert counts == [(timestamps[3], 1), (AS_OF, 2), (timestamps[0], 1)]


def test_streaming_scores_match_saved_model_after_replay(
    run, crash, settings, rough_dir, tmp_path
):
    large_input_conf = {
        MIN_SLICE_ROWS.key: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for part in simulate_file_arrivals(rough_dir, tmp_path, parts=2):
        if part == 0:
            batch_scores = collect_sorted_tuples(
                run("fraud_customer_scoring"), "customer_id", "fraud_probability"
            )
        else:
            crash("stream_fraud_scoring")
        with settings(large_input_conf if part == 0 else {}):
            stream_scores = collect_sorted_tuples(
                run("stream_fraud_scoring"), "customer_id", "fraud_probability"
            )
    assert len(stream_scores) == len(pq.read_table(TRANSACTIONS.path(rough_dir)))
    assert all(0 <= probability <= 1 for _, probability in stream_scores)
    expected_scores = dict(stream_scores) | dict(batch_scores)
    assert all(
        expected_scores[customer_id] == probability
        for customer_id, probability in stream_scores
    )
