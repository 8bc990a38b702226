"""Test that query plans and partitioning scale to large and skewed inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from larder.operators.as_of import History, as_of_join
from larder.operators.event_time import trailing_at_times
from larder.operators.joins import salted_join
from larder.operators.latest import latest_per_key
from larder.operators.skew import SLICE, HotGroups
from larder.operators.trailing import AggregationSpec
from larder.plans.features.aggregates import product_window_features
from larder.plans.quality.suites import customer_feature_suite
from larder.plans.training.sets import fraud_service_training_set
from larder.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_sorted_tuples,
)

NUM_ROWS = 90_000


def skewed_df(spark):
    """Return a DataFrame where a third of the rows share one hot key and all other keys are unique."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=60).withColumn("key", key)


@pytest.mark.parametrize(
    "key, position",
    [("key", "id"), ("key", "7"), ("key", "pow(id, 9)"), ("nullif(key, -1)", "id")],
)
def test_hot_key_slices_have_bounded_size(spark, settings, key, position):
    df = skewed_df(spark).withColumn("key", expr(key))
    position = expr(position)
    with settings({MIN_SLICE_ROWS.key: "100"}):
        hot_groups = HotGroups.find(df, ["key"], position)
    slice_sizes = (
        hot_groups.slice(df, position, spread_ties=True).groupBy("key", SLICE).count()
    )
    total_rows, max_slice_rows = slice_sizes.agg(F.sum("count"), F.max("count")).first()
    assert total_rows == NUM_ROWS
    assert max_slice_rows < NUM_ROWS / 12


def test_as_of_join_is_correct_with_thousands_of_slices_per_key(spark, settings):
    events = spark.range(40_000).select(lit("hot").alias("key"), "id")
    spine = events.withColumn("event_timestamp", timestamp_seconds("id"))
    history = History(
        spine.where("id % 1000 = 0"), ["key"], "match", ["event_timestamp"]
    )
    with settings({MIN_SLICE_ROWS.key: "1", "spark.sql.shuffle.partitions": "5000"}):
        joined = as_of_join(spine, history)
        assert joined.where("match.id = id - id % 1000").count() == 40_000


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins, and disable AQE so partitions are not split or coalesced."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
        MIN_SLICE_ROWS.key: "100",
    }
    with settings(overrides):
        yield


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("key", ["key", "nullif(key, -1)"])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, key
):
    df = skewed_df(spark).select(expr(key).alias("key"))
    lookup = spark.range(-1, NUM_ROWS, 2).select(
        col("id").cast("int").alias("key"), "id"
    )
    joined = salted_join(df, lookup, ["key"])
    assert get_max_partition_rows(joined) < NUM_ROWS / 12
    assert_same_rows(joined.toArrow(), df.join(lookup, "key", "left").toArrow())


def test_trailing_windows_distribute_hot_key_across_partitions(spark, as_if_large):
    event_time = timestamp_seconds(col("id") * 60)
    events = (
        skewed_df(spark)
        .coalesce(12)
        .withColumns({"time": event_time, "value": lit(1.0)})
    )
    windows = trailing_at_times(
        events, AggregationSpec(("key",), "time", "value", recent=None)
    )
    hot_key_pdf = (
        windows.withColumn("task", spark_partition_id()).where("key = -1").toPandas()
    )
    assert hot_key_pdf["task"].value_counts().max() < NUM_ROWS / 12
    # The hot key has an event every three minutes, and both window bounds are inclusive.
    full_window_count = 30 * 24 * 20 + 1
    assert sorted(hot_key_pdf["window_count"]) == [
        min(i + 1, full_window_count) for i in range(NUM_ROWS // 3)
    ]


def test_small_spine_filters_history_before_shuffle(spark, settings):
    history_df = skewed_df(spark).withColumn("event_timestamp", timestamp_seconds("id"))
    spine = spark.range(1, 4).select(
        col("id").alias("key"), timestamp_seconds(lit(NUM_ROWS))
    )
    with settings({MAX_BROADCAST_BYTES.key: "1000"}):
        history = History(history_df, ["key"], "match", ["event_timestamp"])
        joined = as_of_join(spine.toDF("key", "event_timestamp"), history)
    assert collect_sorted_tuples(joined, "key", "match.id") == [
        (1, 1),
        (2, 2),
        (3, None),
    ]
    assert "LeftSemi, BuildRight" in get_physical_plan(joined)


def test_latest_per_key_applies_partial_limit_before_shuffle(spark):
    assert "1, Partial" in get_physical_plan(
        latest_per_key(skewed_df(spark), ["key"], ["id"])
    )


def test_two_feature_views_and_derived_features_use_one_shuffle(spark):
    plan = get_physical_plan(fraud_service_training_set(spark, data_dir("sf0.001")))
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 2)


def test_suite_with_row_and_aggregate_rules_uses_one_scan(spark):
    assert (
        get_physical_plan(customer_feature_suite(spark, data_dir("sf0.001"))).count(
            "FileScan"
        )
        == 1
    )


def test_window_filter_is_pushed_down_and_unused_columns_are_pruned(spark, settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        scan = get_physical_plan(
            product_window_features(spark, data_dir("sf0.001"))
        ).split("FileScan")[1]
    assert "GreaterThanOrEqual(event_timestamp" in scan
    assert "customer_id" not in scan
