"""Test column expressions against hand-computed values."""

import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col

from larder.functions import times
from larder.functions.keys import format_entity_id, normalize_entity_id
from larder.functions.moments import Moments
from larder.functions.numbers import round_half_even
from larder.shop.risk import risk_signals
from tests.support import at, collect_dicts, table


def evaluate_column_function(spark, data_type, values, column_fn):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [
        row["y"] for row in collect_dicts(df.select(column_fn(col("x")).alias("y")))
    ]


def test_elapsed_days_counts_whole_periods_and_rounds_down(spark):
    start_times = [
        "2024-02-29 23:00",
        "2024-02-29",
        "2024-02-10 12:00",
        "2024-03-01 00:00:01",
    ]
    now = at("2024-03-01")
    days = evaluate_column_function(
        spark, "timestamp", map(at, start_times), lambda x: times.elapsed_days(x, now)
    )
    assert days == [0, 1, 19, -1]


def test_days_are_24_hours_across_dst_transition(spark):
    shifted = evaluate_column_function(
        spark,
        "timestamp",
        [at("2025-03-05")],
        lambda x: times.shift_time(x, times.WEEK),
    )
    assert shifted == [at("2025-03-12")]


def test_calendar_functions_use_utc_and_work_before_epoch(spark):
    timestamps = [at("2025-06-02 00:30"), at("1969-12-31 23:00"), None]
    dates = evaluate_column_function(spark, "timestamp", timestamps, times.utc_date)
    week_starts = evaluate_column_function(
        spark, "timestamp", timestamps, times.week_start
    )
    hours = evaluate_column_function(
        spark, "timestamp", timestamps, lambda x: times.ceil_time(x, times.HOUR)
    )
    assert dates == [date(2025, 6, 2), date(1969, 12, 31), None]
    assert week_starts == [date(2025, 6, 2), date(1969, 12, 29), None]
    assert hours == [at("2025-06-02 01:00"), at("1969-12-31 23:00"), None]


def test_checkpoint_is_exclusive_and_buffer_extends_lookback(spark):
    checkpoint = at("2025-01-01 12:00")
    timestamps = [at("2025-01-01 11:00"), at("2025-01-01 11:01"), checkpoint]
    unbuffered = evaluate_column_function(
        spark, "timestamp", timestamps, lambda x: times.since(x, checkpoint)
    )
    buffered = evaluate_column_function(
        spark, "timestamp", timestamps, lambda x: times.since(x, checkpoint, times.HOUR)
    )
    assert (unbuffered, buffered) == ([False] * 3, [False, True, True])


def test_ties_are_rounded_to_even(spark):
    rounded = evaluate_column_function(
        spark, "double", [0.03125, 0.09375, None], lambda x: round_half_even(x, 4)
    )
    assert rounded == [0.0312, 0.0938, None]


def test_entity_ids_are_padded_but_never_truncated(spark):
    ids = evaluate_column_function(
        spark, "long", [0, 7, 1234567, None], lambda x: format_entity_id(x, "C", 5)
    )
    assert ids == ["C00000", "C00007", "C1234567", None]


def test_dirty_keys_are_normalized_or_set_to_null(spark):
    cases = {
        " c7 ": "C00007",
        "0000042": "C00042",
        "C00007": "C00007",
        "9" * 30: "C" + "9" * 30,
    }
    cases |= dict.fromkeys(
        ["", "C", "CC1", "P00001", "C 1", "C1\n", "C٣", "guest", None]
    )
    keys = evaluate_column_function(
        spark, "string", cases, lambda x: normalize_entity_id(x, "C", 5)
    )
    assert keys == list(cases.values())


@pytest.mark.parametrize(
    "inputs, expected",
    [
        ((500.0, 45.5, 30.2, 250.0), (15.05, 1, 10.99, 1)),
        ((12.0, 10.0, 0.0, 12.0), (2.0, 0, 1.2, 0)),
        ((5.0, 0.0, 0.0, 0.0), (5.0, 1, 500.0, 1)),
        ((-5.0, 10.0, -3.0, 20.0), (-15.0, 0, -0.5, 0)),
        ((5.0, None, None, None), (None, 0, None, 0)),
        ((50.0, 10.0, None, 20.0), (None, 0, 5.0, 1)),
    ],
)
def test_risk_signals(spark, inputs, expected):
    columns = [
        "transaction_amount",
        *(f"{stat}_transaction_amount_30d" for stat in ("avg", "std", "max")),
    ]
    df = table(spark, ", ".join(f"{name} double" for name in columns), [inputs])
    signals = df.select(
        *risk_signals({name: col(name) for name in columns}).values()
    ).first()
    assert tuple(signals) == pytest.approx(expected, abs=0.005)


def test_merged_stddev_is_numerically_stable(spark):
    values = [1e9 + cents / 100 for cents in (1, 2, 2, 3, 5, 8, 13)]
    df = table(
        spark, "part int, x double", [*zip([0, 0, 0, 0, 1, 2, 2], values), (3, None)]
    )
    partial_moments_df = df.groupBy("part").agg(*Moments.of(col("x")).named("x"))
    merged_moments = Moments.read("x").merged()
    count, stddev = partial_moments_df.agg(
        merged_moments.count, merged_moments.std
    ).first()
    assert (count, stddev) == (7, pytest.approx(statistics.stdev(values), abs=1e-6))
