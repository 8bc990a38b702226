"""Test the store's state after refresh jobs, including interrupted runs and reruns."""

import pytest

from larder.functions.times import DAY, HOUR
from larder.plans.features.snapshots import customer_features, feature_backfill
from larder.plans.health.stores import (
    freshness_report,
    null_cause_report,
    online_coverage,
)
from larder.plans.refresh.incremental import (
    incremental_feature_refresh,
    late_buffer_refresh,
    transactions_upsert,
)
from larder.plans.refresh.staged import STAGES, staged_feature_run
from larder.plans.serving.lookups import online_lookup, product_lookup
from larder.plans.training.sets import backfilled_training_set, training_set
from larder.settings import MAX_BROADCAST_BYTES
from larder.shop import AS_OF
from larder.shop.tables import (
    CUSTOMERS,
    HISTORIES,
    LABELS,
    PRODUCTS,
    REQUESTS,
    TRANSACTIONS,
)
from larder.shop.views import CUSTOMER_HISTORY, REGISTRY
from larder.sources.cursor import Cursor
from larder.store import FeatureStore
from tests.support import (
    assert_matches_sql,
    data_dir,
    append_input_file,
    collect_sorted_tuples,
)


def make_transaction(number, customer_id, amount, event_time, arrival=None):
    return (
        f"T{number}",
        customer_id,
        "P00001",
        amount,
        "food",
        event_time,
        arrival or event_time,
    )


@pytest.fixture
def shop(tmp_path):
    """Create a data directory with two customers, one product and one transaction per customer."""
    folder = tmp_path / "data"
    append_input_file(
        folder,
        CUSTOMERS,
        [("C00001", AS_OF - 9 * DAY, "budget"), ("C00002", None, None)],
    )
    append_input_file(
        folder,
        PRODUCTS,
        [{"product_id": "P00001", "base_price": 5.0, "avg_rating": 4.0}],
    )
    transactions = make_transaction(
        1, "C00001", 10.0, AS_OF - 3 * DAY
    ), make_transaction(2, "C00002", 20.0, AS_OF)
    append_input_file(folder, TRANSACTIONS, transactions)
    return folder


@pytest.fixture
def store(spark, tmp_path):
    return FeatureStore(spark, REGISTRY, tmp_path / "store")


def run(job, store, folder, **options):
    return job(store.spark, str(folder), store_dir=store.root.path, **options)


def test_individual_and_repeated_stages_match_full_run(store):
    for stage in (*STAGES, "compute", "materialize"):
        summary = run(staged_feature_run, store, data_dir("sf0.001"), stage=stage)
    assert_matches_sql(summary, "staged_feature_run", data_dir("sf0.001"))


def test_initial_run_succeeds_without_feature_history(store, shop):
    row_counts = dict(
        collect_sorted_tuples(
            run(staged_feature_run, store, shop), "table_name", "row_count"
        )
    )
    assert (
        row_counts["online_customers"],
        row_counts["online_products"],
        row_counts["training_set"],
    ) == (2, 1, 2)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_retry_after_failure_before_checkpoint_is_idempotent(
    store, shop, settings, monkeypatch, broadcast_limit
):
    def fail_advance(cursor, position):
        raise InterruptedError

    run_times = [AS_OF - 2 * DAY, AS_OF - DAY, AS_OF, AS_OF + DAY]
    with settings({MAX_BROADCAST_BYTES.key: broadcast_limit}):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Cursor, "advance", fail_advance)
            run(incremental_feature_refresh, store, shop, run_times=run_times)
        stored = run(incremental_feature_refresh, store, shop, run_times=run_times * 2)
    assert collect_sorted_tuples(stored, "customer_id", "event_timestamp") == [
        ("C00001", run_times[0]),
        ("C00002", AS_OF),
    ]
    assert store.cursor("incremental_refresh").read() == AS_OF


def test_late_buffer_includes_late_row_without_double_counting(store, shop):
    late_transaction = make_transaction(
        3, "C00001", 5.0, AS_OF - HOUR / 2, arrival=AS_OF + HOUR / 2
    )
    append_input_file(shop, TRANSACTIONS, [late_transaction])
    stored = run(late_buffer_refresh, store, shop, run_times=[AS_OF, AS_OF + HOUR])
    assert collect_sorted_tuples(stored) == [
        ("C00001", AS_OF + HOUR, 1, 1, 2, 15),
        ("C00002", AS_OF, 1, 0, 1, 20),
        ("C00002", AS_OF + HOUR, 1, 1, 1, 20),
    ]


def test_transactions_upsert_is_idempotent(store, shop):
    correction = make_transaction(1, "C00001", 11.0, AS_OF)
    invalid_row = make_transaction(5, "C" * 11, 1.0, AS_OF)
    append_input_file(shop, TRANSACTIONS, [correction, invalid_row])
    for _ in range(2):
        stored = run(transactions_upsert, store, shop, cutoffs=[AS_OF])
        assert collect_sorted_tuples(stored, "transaction_id", "amount") == [
            ("T1", 11),
            ("T2", 20),
        ]
    rejected = store.quarantine("transaction_constraints").read()
    assert collect_sorted_tuples(rejected, "transaction_id", "reason") == [
        ("T5", "long_customer")
    ]


def test_backfill_is_idempotent_and_preserves_other_dates(store, shop):
    run(customer_features, store, shop, as_of=AS_OF - 3 * DAY)
    for _ in range(2):
        run(feature_backfill, store, shop, days_back=1)
    assert collect_sorted_tuples(
        store.offline(CUSTOMER_HISTORY).read(), "customer_id", "event_timestamp"
    ) == [
        ("C00001", AS_OF - 3 * DAY),
        ("C00001", AS_OF - DAY),
        ("C00001", AS_OF),
        ("C00002", AS_OF),
    ]
    assert (
        collect_sorted_tuples(store.online(CUSTOMER_HISTORY).read(), "event_timestamp")
        == [(AS_OF,)] * 2
    )


def test_backfilled_training_set_is_point_in_time_correct(store, shop):
    label_events = [
        ("C00001", AS_OF - 4 * DAY),
        ("C00001", AS_OF - HOUR),
        ("C00002", AS_OF - HOUR),
    ]
    labels = [
        (i, customer_id, None, event_time, 30.0, None, 0)
        for i, (customer_id, event_time) in enumerate(label_events)
    ]
    append_input_file(shop, LABELS, [*labels, {"label_id": 3}])
    training_df = run(backfilled_training_set, store, shop, days_back=5)
    actual = collect_sorted_tuples(
        training_df, "label_id", "total_spend_30d", "amount_to_avg_ratio"
    )
    assert actual == [(0, None, None), (1, 10, 3), (2, None, None), (3, None, None)]


def test_backfill_serves_latest_snapshot_for_inactive_customers(store, shop):
    last_purchase_times = (
        AS_OF - 35 * DAY,
        AS_OF - 35 * DAY + HOUR,
        AS_OF - 35 * DAY - HOUR,
    )
    append_input_file(
        shop,
        TRANSACTIONS,
        [
            make_transaction(i, f"L{i}", 1.0, event_time)
            for i, event_time in enumerate(last_purchase_times)
        ],
    )
    run(feature_backfill, store, shop, days_back=8)
    served = collect_sorted_tuples(
        store.online(CUSTOMER_HISTORY).read(), "customer_id", "event_timestamp"
    )
    assert [(AS_OF - event_time).days for _, event_time in served] == [0, 0, 5, 5, 6]
