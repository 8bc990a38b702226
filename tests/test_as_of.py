"""Test the as-of join against hand-computed cases and a brute-force reference."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import current_timestamp

from larder.errors import SchemaError
from larder.functions.times import DAY, HOUR
from larder.operators.as_of import History, as_of_join
from tests.support import at, table, collect_sorted_tuples

SPINE_SCHEMA = "id int, key string, event_timestamp timestamp"
HISTORY_SCHEMA = (
    "key string, event_timestamp timestamp, created_timestamp timestamp, value int"
)
START = at("2024-01-01")


def get_as_of_values(spark, spine, history, **options):
    spine_df = table(spark, SPINE_SCHEMA, [(i, *row) for i, row in enumerate(spine)])
    history_df = table(spark, HISTORY_SCHEMA, history).repartition(3, "value")
    joined_df = as_of_join(
        spine_df.repartition(5, "id"), History(history_df, ["key"], "match", **options)
    )
    return [value for _, value in collect_sorted_tuples(joined_df, "id", "match.value")]


def test_row_is_valid_from_event_time_through_ttl(spark, any_slicing):
    history = [
        ("a", at(day), at(day), v)
        for day, v in [("2024-01-15", 25), ("2024-02-01", 30)]
    ]
    lookup_times = [
        "2024-02-01",
        "2024-02-02",
        "2024-02-02 00:00:00.000001",
        "2023-12-31",
    ]
    spine = [("a", at(time)) for time in lookup_times]
    assert get_as_of_values(spark, spine, history, max_age=DAY) == [30, 30, None, None]


def test_latest_version_takes_precedence_even_when_null(spark, any_slicing):
    history = [
        ("a", START, START, 1),
        ("a", START, START + DAY, None),
        ("a", START, None, 3),
    ]
    assert get_as_of_values(spark, [("a", START)], history) == [None]
    assert get_as_of_values(
        spark, [("a", START)], history, known_from="created_timestamp"
    ) == [1]


def test_null_keys_and_timestamps_never_match(spark, any_slicing):
    history = [(None, START, START, 1), ("a", None, START, 2), ("a", START, START, 3)]
    spine = [(None, START), ("a", None), ("A", START), ("a ", START), ("a", START)]
    assert get_as_of_values(spark, spine, history) == [None, None, None, None, 3]


@pytest.mark.parametrize("max_age", [None, 3 * HOUR])
@pytest.mark.parametrize("known_from", [None, "created_timestamp"])
def test_matches_brute_force_with_skewed_keys(spark, any_slicing, max_age, known_from):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["b", "c", None]
    times = [START + i * HOUR for i in range(120)]
    versions = [
        (rng.choice(keys), rng.choice(times[:80]), rng.choice(times)) for _ in times
    ]
    versions += [
        ("hot", times[40], times[0] + timedelta(minutes=50 * i)) for i in range(80)
    ]
    history = [
        (*version, value) for value, version in enumerate(dict.fromkeys(versions))
    ]
    spine = [(rng.choice(keys), rng.choice(times)) for _ in range(300)]
    spine += [("hot", times[40])] * 150

    def find_expected_value(key, lookup_ts):
        candidates = [
            (event_ts, created_ts, value)
            for history_key, event_ts, created_ts, value in history
            if key is not None and history_key == key and event_ts <= lookup_ts
            if (max_age is None or lookup_ts - event_ts <= max_age)
            and (not known_from or created_ts <= lookup_ts)
        ]
        return max(candidates)[2] if candidates else None

    actual = get_as_of_values(
        spark, spine, history * 2, max_age=max_age, known_from=known_from
    )
    assert actual == [find_expected_value(*row) for row in spine]


def test_spine_missing_join_key_raises_schema_error(spark):
    spine_df = spark.range(1).select(current_timestamp().alias("event_timestamp"))
    with pytest.raises(SchemaError, match="the spine lacks.*key"):
        as_of_join(
            spine_df, History(table(spark, HISTORY_SCHEMA, []), ["key"], "match")
        )
