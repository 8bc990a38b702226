"""Test that approximate and sampling jobs stay within their stated error bounds."""

from collections import Counter

import pytest

from larder.plans.features.snapshots import approx_active_customers
from larder.plans.quality.distributions import (
    NUMERIC_FEATURES,
    approx_feature_quantiles,
)
from larder.plans.traffic.access_log import approx_hourly_latency
from larder.plans.training.spines import spine_sample, stratified_split
from tests.support import run_duckdb_query, collect_sorted_tuples


def query_exact_results(sql, input_dir):
    return [tuple(row.values()) for row in run_duckdb_query(sql, input_dir).to_pylist()]


def assert_quantiles_within_rank_error(values, count, estimates, probabilities):
    assert count == len(values)
    for estimate, probability in zip(estimates, probabilities):
        ranks = [
            rank for rank, value in enumerate(sorted(values), 1) if value == estimate
        ]
        assert (
            min(abs(rank - probability * count) for rank in ranks) <= 0.005 * count + 1
        )


def test_daily_feature_quantiles(spark, rough_dir):
    queries = (
        f"SELECT event_timestamp::DATE, '{name}', list({name}::DOUBLE) "
        f"FROM customer_feature_history WHERE NOT isnan({name}) GROUP BY 1"
        for name in NUMERIC_FEATURES
    )
    groups = sorted(query_exact_results(" UNION ALL ".join(queries), rough_dir))
    actual = collect_sorted_tuples(approx_feature_quantiles(spark, rough_dir))
    assert [row[:2] for row in actual] == [group[:2] for group in groups]
    for (_, _, count, *estimates), (_, _, values) in zip(actual, groups):
        assert_quantiles_within_rank_error(
            values, count, estimates, (0.01, 0.5, 0.95, 0.99)
        )


def test_hourly_latency(spark, rough_dir):
    sql = """
        SELECT endpoint, date_trunc('hour', logged_at), list(duration_seconds * 1000)
        FROM (SELECT DISTINCT * FROM server_log)
        WHERE duration_seconds >= 0 AND NOT isnan(duration_seconds)
        GROUP BY ALL
    """
    actual = collect_sorted_tuples(approx_hourly_latency(spark, rough_dir))
    groups = sorted(query_exact_results(sql, rough_dir))
    assert [(row[0], row[1].replace(tzinfo=None)) for row in actual] == [
        g[:2] for g in groups
    ]
    for (_, _, count, *estimates, is_incident), (_, _, values) in zip(actual, groups):
        assert_quantiles_within_rank_error(values, count, estimates, (0.5, 0.95, 0.99))
        assert is_incident == (estimates[1] > 50)


def test_active_customers(spark, rough_dir):
    sql = """
        SELECT day::DATE, count(customer_id), count(DISTINCT customer_id)
        FROM generate_series(DATE '2025-04-02', DATE '2025-07-01', INTERVAL 1 DAY) days (day)
        LEFT JOIN raw_transactions ON event_timestamp BETWEEN day - INTERVAL 30 DAY AND day
        GROUP BY ALL ORDER BY ALL
    """
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.05, abs=2))
        for row in query_exact_results(sql, rough_dir)
    ]
    assert collect_sorted_tuples(approx_active_customers(spark, rough_dir)) == expected


def test_sampled_spine(spark, rough_dir):
    population = query_exact_results(
        "SELECT transaction_id, customer_id FROM raw_transactions", rough_dir
    )
    sample = collect_sorted_tuples(
        spine_sample(spark, rough_dir, count=900), "transaction_id", "customer_id"
    )
    assert len(sample) == 900
    assert not Counter(sample) - Counter(population)
    proportions = [
        sum(row[1] == "C00007" for row in rows) / len(rows)
        for rows in (sample, population)
    ]
    assert proportions[0] == pytest.approx(proportions[1], abs=0.05)


def test_stratified_split(spark, rough_dir):
    labels = query_exact_results(
        "SELECT label_id, is_fraud FROM label_events WHERE is_fraud NOT NULL", rough_dir
    )
    split = collect_sorted_tuples(stratified_split(spark, rough_dir))
    assert [row[:2] for row in split] == sorted(labels)
    for label, class_size in Counter(label for _, label in labels).items():
        assert (
            abs(sum(row[1:] == (label, "test") for row in split) - 0.2 * class_size) < 1
        )
