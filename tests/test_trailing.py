"""Tests for snapshot, daily and event-time trailing windows against plain Python results."""

import random
import statistics
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest

from larder.functions.moments import Moments
from larder.functions.times import DAY, HOUR, midnight
from larder.operators.daily import (
    approx_active_entities,
    trailing_daily,
    trailing_on_event_days,
)
from larder.operators.event_time import trailing_at_times
from larder.operators.trailing import AggregationSpec
from larder.shop.features import customer_snapshot, daily_customer_snapshots
from larder.shop.tables import CUSTOMERS, TRANSACTIONS
from tests.support import assert_same_rows, at, table, collect_sorted_tuples

EVENT_SCHEMA = "key string, time timestamp, value double, kind string"
ACTIVITY = AggregationSpec(
    ("key",), "time", "value", "kind", window=5 * DAY, recent=2 * DAY
)
START = at("2024-01-01")


@pytest.fixture(scope="module")
def events():
    """Generate events on a 6-hour grid to cover ties and window boundaries, plus one burst."""
    rng = random.Random(11)

    def create_event(key, time):
        value = rng.choice([None, 100_000.01, -3.0, round(rng.uniform(0, 50), 2)])
        return (
            key,
            time,
            value,
            rng.choices(["a", "b", "rare", "", None], [9, 9, 1, 1, 2])[0],
        )

    timestamps = [START + 6 * HOUR * i for i in range(160)]
    keys = ["hot"] * 12 + ["steady"] * 4 + ["sparse", None]
    burst_events = [
        create_event("hot", START + 9 * DAY + timedelta(minutes=3 * i))
        for i in range(60)
    ]
    return [
        create_event(rng.choice(keys), rng.choice([*timestamps, None]))
        for _ in range(260)
    ] + burst_events


def filter_events_by_key_and_time(events, key, start, end):
    return [e for e in events if e[0] == key and e[1] and start <= e[1] <= end]


def compute_expected_windows(events, spec, key_time_pairs):
    expected = []
    for key, as_of in sorted(key_time_pairs):
        window_events = filter_events_by_key_and_time(
            events, key, as_of - spec.window, as_of
        )
        values = [value for _, _, value, _ in window_events if value is not None]
        recent_values = [
            e[2]
            for e in window_events
            if e[1] >= as_of - spec.recent and e[2] is not None
        ]
        stddev = statistics.stdev(values) if len(values) > 1 else None
        category_count = len({category for *_, category in window_events} - {None})
        min_max = min(values, default=None), max(values, default=None)
        metrics = (
            len(values),
            sum(values),
            *min_max,
            stddev,
            category_count,
            len(recent_values),
            sum(recent_values),
        )
        expected.append(
            (key, as_of, *(pytest.approx(metric, abs=1e-7) for metric in metrics))
        )
    return expected


def collect_actual_windows(df):
    window_moments = Moments.read("window")
    filled_df = df.fillna(0, ["window_sum", "recent_sum"]).withColumn(
        "deviation", window_moments.std
    )
    columns = "window_count window_sum window_min window_max deviation window_categories".split()
    return collect_sorted_tuples(
        filled_df, "key", "time", *columns, "recent_count", "recent_sum"
    )


@pytest.mark.parametrize("window, recent", [(5 * DAY, 2 * DAY), (30 * HOUR, HOUR / 2)])
def test_aggregates_at_each_event_time(spark, any_slicing, events, window, recent):
    spec = replace(ACTIVITY, window=window, recent=recent)
    key_time_pairs = {(key, time) for key, time, *_ in events if key and time}
    result_df = trailing_at_times(table(spark, EVENT_SCHEMA, events), spec)
    assert collect_actual_windows(result_df) == compute_expected_windows(
        events, spec, key_time_pairs
    )


def test_aggregates_at_requested_times_including_empty_windows(
    spark, any_slicing, events
):
    keys = "hot", "sparse", "absent"
    key_time_pairs = [
        (key, START + 7 * DAY + 15 * HOUR * i) for key in keys for i in range(70)
    ]
    spine_df = table(
        spark,
        "key string, time timestamp",
        [*key_time_pairs, *key_time_pairs, (None, START)],
    )
    result_df = trailing_at_times(
        table(spark, EVENT_SCHEMA, events), ACTIVITY, spine_df
    )
    assert collect_actual_windows(result_df) == compute_expected_windows(
        events, ACTIVITY, key_time_pairs
    )


def test_aggregates_at_each_midnight_in_date_range(spark, events):
    start_date = date(2024, 1, 12)
    end_date = date(2024, 2, 20)
    midnights = [
        midnight(start_date) + i * DAY for i in range((end_date - start_date).days + 1)
    ]
    key_time_pairs = [
        (key, as_of) for key in ("hot", "sparse", "steady") for as_of in midnights
    ]
    active_pairs = [
        (key, as_of)
        for key, as_of in key_time_pairs
        if filter_events_by_key_and_time(events, key, as_of - 5 * DAY, as_of)
    ]
    result_df = trailing_daily(
        table(spark, EVENT_SCHEMA, events), ACTIVITY, start_date, end_date
    )
    assert collect_actual_windows(result_df) == compute_expected_windows(
        events, ACTIVITY, active_pairs
    )

    def compute_lifetime_stats(key, as_of):
        past_events = filter_events_by_key_and_time(events, key, START, as_of)
        category_counts = Counter(
            category for *_, category in past_events if category is not None
        )
        top_category = min(
            category_counts,
            key=lambda category: (-category_counts[category], category),
            default=None,
        )
        return (
            key,
            as_of,
            sum(e[2] is not None for e in past_events),
            top_category,
            max(e[1] for e in past_events),
        )

    actual = collect_sorted_tuples(
        result_df,
        "key",
        "time",
        "lifetime_count",
        "lifetime_top_category",
        "last_event",
    )
    assert actual == [compute_lifetime_stats(*pair) for pair in active_pairs]


def test_aggregates_at_start_of_each_event_day(spark, events):
    key_time_pairs = {
        (key, midnight(time.date())) for key, time, *_ in events if key and time
    }
    active_pairs = [
        (key, as_of)
        for key, as_of in key_time_pairs
        if filter_events_by_key_and_time(events, key, as_of - 5 * DAY, as_of)
    ]
    result_df = trailing_on_event_days(table(spark, EVENT_SCHEMA, events), ACTIVITY)
    assert collect_actual_windows(result_df) == compute_expected_windows(
        events, ACTIVITY, active_pairs
    )


def test_daily_snapshots_reject_partial_day_windows(spark):
    with pytest.raises(ValueError, match="whole days"):
        trailing_on_event_days(
            table(spark, EVENT_SCHEMA, []), replace(ACTIVITY, recent=HOUR)
        )


def test_active_entities_are_estimated_within_five_percent(spark):
    rng = random.Random(5)
    keys = ["", None, *map(str, range(9_000))]
    timestamps = [START + 12 * HOUR * i for i in range(20)]
    events = [
        (rng.choice(keys), rng.choice(timestamps), None, None) for _ in range(20_000)
    ]
    end_date = date(2024, 1, 18)
    counts_df = approx_active_entities(
        table(spark, EVENT_SCHEMA, events), ACTIVITY, START.date(), end_date
    )
    actual = collect_sorted_tuples(counts_df)
    assert [day for day, *_ in actual] == [START.date() + i * DAY for i in range(18)]
    for day, event_count, entity_count in actual:
        as_of = midnight(day)
        keys_in_window = [
            e[0]
            for e in events
            if e[0] is not None and as_of - 5 * DAY <= e[1] <= as_of
        ]
        assert event_count == len(keys_in_window)
        assert entity_count == pytest.approx(len(set(keys_in_window)), rel=0.05)


def test_customer_features_match_manually_computed_values(spark):
    purchases = [
        ("C00001", 110.0, "2024-01-30 23:59:59", "books"),
        ("C00001", 10.0, "2024-01-31", "food"),
        ("C00001", 20.0, "2024-02-23", "books"),
        ("C00001", 60.0, "2024-02-29 23:00", "food"),
        ("C00001", 999.0, "2024-03-01 00:00:01", "food"),
        ("C00002", 5.0, "2024-02-10 12:00", "home"),
        ("C00003", 7.0, "2024-01-01", "home"),
    ]
    rows = [
        (None, customer_id, None, amount, category, at(event_time), None)
        for customer_id, amount, event_time, category in purchases
    ]
    transactions_df = table(spark, TRANSACTIONS.schema, rows)
    customers_df = table(
        spark, CUSTOMERS.schema, [("C00001", at("2024-02-20 01:00"), "budget")]
    )
    as_of = at("2024-03-01")
    snapshot_df = customer_snapshot(transactions_df, customers_df, as_of)
    first_row, second_row = collect_sorted_tuples(
        snapshot_df.drop("event_timestamp", "created_timestamp")
    )
    assert first_row[:11] == (
        "C00001",
        3,
        90,
        30,
        60,
        10,
        26.4575,
        2,
        0,
        0.2857,
        0.8889,
    )
    assert first_row[11:] == (9, "budget", 200, 4, "books", 50, 80)
    assert second_row == (
        "C00002",
        1,
        5,
        5,
        5,
        5,
        0,
        1,
        19,
        0,
        0,
        None,
        None,
        5,
        1,
        "home",
        5,
        0,
    )

    backfilled_df = daily_customer_snapshots(
        transactions_df, customers_df, as_of.date(), as_of.date(), as_of
    )
    assert_same_rows(backfilled_df.toArrow(), snapshot_df.toArrow())
