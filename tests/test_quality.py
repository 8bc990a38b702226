"""Test edge cases in data quality rules, drift detection and health reports."""

from datetime import timedelta

import numpy as np
import pytest

from larder.functions.times import HOUR
from larder.monitoring.coverage import coverage
from larder.plans.health.stores import freshness_report
from larder.plans.quality.suites import feature_smoke_check, raw_transaction_suite
from larder.quality import drift
from larder.shop import AS_OF
from larder.shop.tables import CUSTOMERS, HISTORIES, TRANSACTIONS
from larder.shop.views import CUSTOMER_HISTORY, PRODUCT_HISTORY
from tests.support import (
    append_input_file,
    get_sample_table,
    table,
    collect_sorted_tuples,
)

ROWS = [("a", 1.0, 1.0), ("a", 5.0, 6.0), ("b\n", float("nan"), 0.0), (None, None, 0.0)]


def test_missing_input_column_fails_rules_without_raising(spark, tmp_path):
    append_input_file(
        tmp_path, TRANSACTIONS, get_sample_table(TRANSACTIONS).drop_columns("amount")
    )
    report = raw_transaction_suite(spark, str(tmp_path)).filter(
        "column_name = 'amount'"
    )
    assert collect_sorted_tuples(report, "success") == [(False,)] * 3


@pytest.mark.parametrize(
    "amounts, passes", [([3.0], True), ([-3.0], False), ([], False)]
)
def test_smoke_check_requires_rows_and_non_negative_spend(
    spark, tmp_path, amounts, passes
):
    rows = [
        {"customer_id": "C1", "amount": amount, "event_timestamp": AS_OF}
        for amount in amounts
    ]
    append_input_file(tmp_path, TRANSACTIONS, rows)
    append_input_file(tmp_path, CUSTOMERS, [])
    assert collect_sorted_tuples(
        feature_smoke_check(spark, str(tmp_path)), "suite_success"
    ) == [(passes,)]


def compute_psi_by_both_methods(spark, baseline, current):
    baseline_df, current_df = (
        table(spark, "x double", list(zip(values))) for values in (baseline, current)
    )
    profile = drift.baseline_profile(baseline_df, ["x"])
    by_proportion = drift.proportion_drift(
        drift.bin_counts(current_df, ["x"], profile), profile
    )
    by_density = drift.density_drift(baseline_df, current_df, ["x"])
    return [
        collect_sorted_tuples(report, "psi", "drift_status")[0]
        for report in (by_density, by_proportion)
    ]


def test_proportion_psi_detects_drift_missed_by_density_psi(spark):
    assert compute_psi_by_both_methods(
        spark, [0, 0, 100, 100], [0, 100, 100, 100, None]
    ) == [
        (pytest.approx(0.0275, abs=5e-5), "OK"),
        (pytest.approx(0.2747, abs=5e-5), "ALERT"),
    ]


def test_psi_with_constant_baseline_and_out_of_range_values(spark):
    assert compute_psi_by_both_methods(spark, [7, 7], [7]) == [(0, "OK"), (0, "OK")]
    by_density, by_proportion = compute_psi_by_both_methods(spark, [7, 7], [9])
    assert by_density == (None, "ALERT")
    assert by_proportion[0] > 20


def test_density_bins_match_numpy_histogram(spark):
    rng = np.random.default_rng(1)
    baseline = rng.integers(0, 31, 500) / 10
    current = rng.integers(5, 40, 400) / 10
    edges = np.histogram_bin_edges(baseline, drift.NUM_BINS)
    densities = np.array(
        [np.histogram(v, edges, density=True)[0] for v in (baseline, current)]
    )
    clipped = np.maximum(densities, drift.PSI_EPSILON)
    expected = np.diff(clipped, axis=0)[0] @ np.diff(np.log(clipped), axis=0)[0]
    assert compute_psi_by_both_methods(spark, baseline, current)[0][0] == pytest.approx(
        expected
    )


def test_95_percent_coverage_is_degraded(spark):
    lookup_df = table(spark, "probe int", [(1,)] * 19 + [(None,)])
    assert collect_sorted_tuples(coverage(lookup_df, "probe")) == [
        (20, 19, 95.0, "DEGRADED")
    ]


@pytest.mark.parametrize("beyond, status", [(0, "FRESH"), (1, "STALE")])
def test_freshness_uses_exact_age_and_handles_unreadable_source(
    spark, tmp_path, beyond, status
):
    append_input_file(tmp_path, HISTORIES[CUSTOMER_HISTORY], [("C1", AS_OF, AS_OF)])
    if beyond:
        # Write a deliberately corrupt file. The other case covers a missing source.
        (tmp_path / f"{PRODUCT_HISTORY.name}.parquet").write_text("not a Parquet file")
    now = AS_OF + 2 * HOUR + timedelta(microseconds=beyond)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            freshness_report(spark, str(tmp_path), as_of=now)
        )
    ] == [
        (1, AS_OF, 2.0, status, "DEGRADED"),
        (None, None, None, "ERROR", "DEGRADED"),
    ]
