"""Test ranking, quantiles, sampling and train/test splits."""

import bisect
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from larder.operators.latest import mark_latest
from larder.operators.ranks import (
    approx_distribution,
    exact_distribution,
    index_distinct_values,
    with_percentile_rank,
)
from larder.operators.sampling import exact_sample, stratified_split
from tests.support import table, collect_sorted_tuples


def test_tied_values_get_average_rank(spark, any_slicing):
    prices = table(spark, "price double", [(10.0,), (20.0,), (20.0,), (30.0,), (None,)])
    ranked = collect_sorted_tuples(with_percentile_rank(prices, "price", "percentile"))
    assert [percentile for _, percentile in ranked] == [None, 0.25, 0.625, 0.625, 1.0]


def test_distinct_values_are_indexed_in_code_point_order(spark, any_slicing):
    words = ["b", "", "B", "é", "b ", "😀", "～"]
    indexed_df = index_distinct_values(
        table(spark, "word string", [(w,) for w in words * 3]), "word", "n"
    )
    assert collect_sorted_tuples(indexed_df) == [
        (word, i) for i, word in enumerate(sorted(words))
    ]


def test_exact_distribution_matches_python_reference(spark, any_slicing):
    rng = random.Random(2)
    groups = {
        "counting": [float(n) for n in range(1, 101)],
        "tied": [0.0] * 300 + [rng.gauss(0, 1) for _ in range(301)],
        "pair": [4.0, -2.0],
        None: [rng.random() for _ in range(200)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    rows = table(spark, "g string, x double", [*rows, ("nothing", None)])
    actual = {
        group: stats
        for group, *stats in collect_sorted_tuples(exact_distribution(rows, ["g"], "x"))
    }
    assert actual.pop("nothing") == [0, 1] + [None] * 7
    assert actual["counting"][-3:] == [50.5, 95, 99]
    for group, values in groups.items():
        percentiles = [
            sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in (95, 99)
        ]
        summary_stats = (
            statistics.mean(values),
            statistics.stdev(values),
            min(values),
            max(values),
        )
        expected = [
            len(values),
            1,
            *summary_stats,
            statistics.median(values),
            *percentiles,
        ]
        assert actual[group] == pytest.approx(expected)


def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(4)
    values = sorted(round(rng.lognormvariate(0, 2), 2) for _ in range(30_000))
    df = table(spark, "x double", [(None,), *zip(values)]).repartition(7)
    count, *quantiles = approx_distribution(df, [], "x", (1, 50, 99)).first()
    assert count == len(values)
    for percentile, value in zip((1, 50, 99), quantiles):
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - 0.002 * count
            <= count * percentile / 100
            <= max_rank + 0.002 * count
        )


def test_mark_latest_flags_exactly_one_row_among_duplicates(spark):
    rows = [("hot", version % 7) for version in range(200)] + [
        ("a", None),
        ("a", 1),
        (None, 2),
    ]
    repartitioned_df = table(spark, "key string, version int", rows).repartition(6)
    marked = collect_sorted_tuples(
        mark_latest(repartitioned_df, ["key"], ["version"], "latest")
    )
    assert Counter(row[:2] for row in marked) == Counter(rows)
    assert [row[:2] for row in marked if row[2]] == [(None, 2), ("a", 1), ("hot", 6)]


def test_sample_is_exact_deterministic_and_unbiased_for_duplicates(spark):
    population = [(n, "single") for n in range(6_000)] + [(None, "copied")] * 3_000
    df = table(spark, "n int, kind string", population)
    sample = collect_sorted_tuples(exact_sample(df, 1_500, seed=1))
    assert len(sample) == 1_500
    assert not Counter(sample) - Counter(population)
    assert sample.count((None, "copied")) == pytest.approx(500, abs=60)
    assert (
        collect_sorted_tuples(exact_sample(df.repartition(5), 1_500, seed=1)) == sample
    )
    assert collect_sorted_tuples(exact_sample(df, 1_500, seed=2)) != sample


def test_sample_larger_than_input_returns_all_rows(spark):
    df = table(spark, "a int, b int", [(1, None), (None, 1), (None, 1), (None, None)])
    assert collect_sorted_tuples(exact_sample(df, 10, seed=1)) == collect_sorted_tuples(
        df
    )


def test_stratified_split_preserves_class_ratios_and_ignores_partitioning(
    spark, any_slicing
):
    df = spark.range(6_003).withColumn("label", (col("id") % 19 == 0).cast("int"))
    split_rows = collect_sorted_tuples(
        stratified_split(df, "label", ["id"], 0.2, seed=42)
    )
    for label in (0, 1):
        splits = [split for _, row_label, split in split_rows if row_label == label]
        assert abs(splits.count("test") - 0.2 * len(splits)) <= 0.5
    for start in range(0, 4_001, 500):
        assert (
            280
            <= sum(split == "test" for *_, split in split_rows[start : start + 2_000])
            <= 520
        )
    assert (
        collect_sorted_tuples(
            stratified_split(df.repartition(3), "label", ["id"], 0.2, seed=42)
        )
        == split_rows
    )
