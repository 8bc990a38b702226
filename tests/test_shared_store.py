"""Test that jobs sharing a feature store preserve and can read each other's data."""

import pytest

from larder.functions.times import DAY, HOUR
from larder.shop import AS_OF
from larder.shop.tables import HISTORIES, PUSHES, TRANSACTIONS
from larder.shop.views import CUSTOMER_HISTORY, REGISTRY, SPENDING
from larder.store import FeatureStore
from tests.support import (
    append_input_file,
    make_feature_row,
    make_transaction,
    push,
    collect_sorted_tuples,
)

SPEND_COLUMNS = "customer_id", "total_spend_30d"


@pytest.mark.parametrize("direction", [1, -1])
def test_jobs_do_not_overwrite_or_shadow_each_others_data(spark, shop, run, direction):
    append_input_file(shop, PUSHES, [push(1, "C4", AS_OF, 40.0)])
    steps = [
        ("customer_features", {"as_of": AS_OF - DAY}),
        ("staged_feature_run", {"stage": "compute"}),
        ("incremental_feature_refresh", {"run_times": [AS_OF - 2 * DAY, AS_OF]}),
        ("stream_push_both", {}),
        ("stream_push_online", {}),
    ]
    results = {name: run(name, **options) for name, options in steps[::direction]}
    stored = FeatureStore(spark, REGISTRY, shop).offline(CUSTOMER_HISTORY).read()
    assert collect_sorted_tuples(stored, "customer_id", "event_timestamp") == [
        *(("C1", AS_OF - days * DAY) for days in (2, 1, 0)),
        ("C2", AS_OF),
        ("C3", AS_OF - HOUR),
    ]
    assert collect_sorted_tuples(
        results["incremental_feature_refresh"], *SPEND_COLUMNS
    ) == [("C1", 10), ("C2", 20)]
    existing_rows = [("C1", 10), ("C2", 20)] if direction == 1 else []
    assert collect_sorted_tuples(results["stream_push_online"], *SPEND_COLUMNS) == [
        *existing_rows,
        ("C3", 30),
        ("C4", 40),
    ]
    training_rows = collect_sorted_tuples(run("labelled_training_set"), *SPEND_COLUMNS)
    assert training_rows == [("C1", 10), ("C2", 20), ("C3", 30), ("C4", 40)]
    assert collect_sorted_tuples(run("online_lookup"), *SPEND_COLUMNS) == training_rows


def test_stored_snapshot_overrides_only_matching_source_rows(shop, run):
    append_input_file(
        shop,
        HISTORIES[CUSTOMER_HISTORY],
        [make_feature_row("C1", AS_OF, -1.0, AS_OF + HOUR)],
    )
    run("customer_features")
    training_rows = collect_sorted_tuples(run("labelled_training_set"), *SPEND_COLUMNS)
    assert training_rows == [("C1", 10), ("C2", 20), ("C3", 30), ("C4", None)]


def test_training_reports_include_pushes_persisted_offline(shop, run):
    late_push = {**push(1, "C4", AS_OF, 40.0), "created_timestamp": AS_OF + HOUR}
    append_input_file(shop, PUSHES, [late_push, push(2, "C1", AS_OF, 10.0, "ONLINE")])
    run("stream_push_both")
    assert collect_sorted_tuples(
        run("leakage_audit").filter("leaks"), "label_id", "joined_spend"
    ) == [(4, 40)]
    unmatched_counts = dict(
        collect_sorted_tuples(
            run("training_null_counts"), "feature_name", "unmatched_count"
        )
    )
    assert (unmatched_counts["total_spend_30d"], unmatched_counts["total_orders"]) == (
        2,
        3,
    )
    covered_counts = collect_sorted_tuples(
        run("ttl_coverage_sweep", ttl_hours=[1]), "feature_table", "covered_count"
    )
    assert covered_counts == [("customer", 2), ("product", 0)]
    end_times = dict(
        collect_sorted_tuples(run("time_range_overlap"), "feature_view", "feature_end")
    )
    assert end_times[SPENDING.name] == AS_OF


def test_streamed_features_are_served_and_updated_by_late_transaction(shop, run):
    run("stream_trailing_features", push=True)
    append_input_file(
        shop, TRANSACTIONS, [make_transaction(3, "C2", 5.0, AS_OF - 3 * DAY)]
    )
    run("stream_trailing_features", push=True)
    assert collect_sorted_tuples(
        run("online_lookup").dropna(subset=SPEND_COLUMNS), *SPEND_COLUMNS
    ) == [("C2", 25), ("C3", 30)]


def test_quarantine_retains_rejected_rows_from_each_input_directory(spark, shop, run):
    for name in "first", "second":
        append_input_file(shop / name, TRANSACTIONS, [{"transaction_id": name}])
    for name in "first", "second", "second/../first":
        run("transactions_upsert", data_dir=shop / name, cutoffs=[])
    rejected = (
        FeatureStore(spark, REGISTRY, shop).quarantine("transaction_constraints").read()
    )
    assert collect_sorted_tuples(rejected, "transaction_id") == [
        ("first",),
        ("second",),
    ]
