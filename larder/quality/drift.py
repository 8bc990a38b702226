"""Feature drift detection using the population stability index (PSI) over ten equal-width baseline bins.

All features are binned in one scan and only the bin counts are shuffled. A baseline *profile*
has one row per feature, so it is safe to broadcast and cheap to store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    log,
    struct,
    try_divide,
    when,
    zip_with,
)

from larder.functions.numbers import clip_lower, fill_null
from larder.operators.reshape import inline_rows, unpivot_features

NUM_BINS = 10
# Lower bound on a bin's proportion or density, which keeps the logarithm finite.
PSI_EPSILON = 1e-6
# Conventional PSI thresholds for the drift status, and a separate threshold for raising an alert.
PSI_MONITOR_LEVEL = 0.1
PSI_ALERT_LEVEL = 0.25
ALERT_THRESHOLD = 0.3


def baseline_profile(baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's range (``low``, ``high``) and ``baseline_bins``; null if it has no values."""
    bounds_exprs = [
        struct(F.min(name).alias("min"), F.max(name).alias("max")) for name in features
    ]
    feature_bounds = inline_rows(
        {"feature_name": name, "ends": col(name).cast("struct<min:double,max:double>")}
        for name in features
    )
    min_value = col("ends.min")
    max_value = col("ends.max")
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = (
        baseline.agg(*(expr.alias(name) for expr, name in zip(bounds_exprs, features)))
        .select(feature_bounds)
        .select(
            "feature_name",
            (min_value - margin).alias("low"),
            (max_value + margin).alias("high"),
        )
    )
    counts = bin_counts(baseline, features, ranges).withColumnRenamed(
        "bins", "baseline_bins"
    )
    return ranges.join(broadcast(counts), "feature_name", "left")


def bin_counts(
    df: DataFrame,
    features: Sequence[str],
    profile: DataFrame,
    group_cols: Sequence[str] = (),
    *,
    in_range_only: bool = False,
) -> DataFrame:
    """Compute a histogram (``bins``) per group for each feature that has a baseline.

    A value on a bin edge goes to the upper bin. Values outside the baseline range go to the
    outermost bins, or are dropped if ``in_range_only`` is set. ``df`` may be a streaming DataFrame.
    """
    ranges = profile.select("feature_name", "low", "high").dropna()
    values = unpivot_features(df, features, group_cols).join(
        broadcast(ranges), "feature_name"
    )
    edge_checks = (
        f"int(value >= low + {i} * ((high - low) / {NUM_BINS}))"
        for i in range(1, NUM_BINS)
    )
    count_exprs = (f"count_if(bin = {i})" for i in range(NUM_BINS))
    return (
        values.filter(
            "value BETWEEN low AND high" if in_range_only else "value IS NOT NULL"
        )
        .withColumn("bin", F.expr(" + ".join(edge_checks)))
        .groupBy(*group_cols, "feature_name")
        .agg(F.expr(f"array({', '.join(count_exprs)}) AS bins"))
    )


def _total(bins_col: str) -> Column:
    return aggregate(bins_col, lit(0).cast("long"), lambda acc, x: acc + x)


def _psi(bin_width: Column) -> Column:
    def normalize_count(count: Column, total_col: str) -> Column:
        return clip_lower(try_divide(count, col(total_col) * bin_width), PSI_EPSILON)

    def compute_term(baseline: Column, current: Column) -> Column:
        expected = normalize_count(baseline, "baseline_count")
        actual = normalize_count(current, "current_count")
        return (actual - expected) * log(actual / expected)

    terms = zip_with("baseline_bins", "bins", compute_term)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _with_psi(histograms: DataFrame, bin_width: Column) -> DataFrame:
    psi = col("psi")
    status = (
        when(psi < PSI_MONITOR_LEVEL, "OK")
        .when(psi < PSI_ALERT_LEVEL, "MONITOR")
        .otherwise("ALERT")
    )
    return (
        histograms.withColumn("baseline_count", fill_null(_total("baseline_bins")))
        .withColumn("current_count", fill_null(_total("bins")))
        .withColumn("psi", _psi(bin_width))
        .withColumn("drift_status", status)
        .drop("low", "high", "baseline_bins", "bins")
    )


def proportion_drift(counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute the PSI of each histogram from ``bin_counts`` using bin proportions.

    This is the standard PSI that the conventional thresholds apply to: it is unitless, and values
    outside the baseline range increase it.
    """
    group_cols = [name for name in counts.columns if name != "bins"]
    psi_df = _with_psi(counts.join(broadcast(profile), "feature_name"), lit(1.0))
    return psi_df.select(*group_cols, "current_count", "psi", "drift_status")


def density_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute each feature's PSI using bin densities, dropping values outside the baseline range.

    The score shrinks as a feature's scale grows, so prefer ``proportion_drift`` unless existing
    thresholds were tuned for this variant. A feature with no baseline values or no current values
    has a null PSI and triggers the alert.
    """
    profile = baseline_profile(baseline, features)
    counts = bin_counts(current, features, profile, in_range_only=True)
    histograms = profile.join(broadcast(counts), "feature_name", "left")
    psi_df = _with_psi(histograms, (col("high") - col("low")) / NUM_BINS)
    return psi_df.withColumn(
        "drift_alert", fill_null(col("psi") > alert_threshold, True)
    )
