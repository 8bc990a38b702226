"""Distribution statistics and drift reports for numeric customer features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.numbers import round_half_even
from larder.functions.times import on_date, utc_date, week_start
from larder.operators.ranks import approx_distribution, exact_distribution
from larder.operators.reshape import unpivot_features
from larder.quality.drift import (
    baseline_profile,
    bin_counts,
    density_drift,
    proportion_drift,
)
from larder.schemas import STRING
from larder.session import truncate_lineage
from larder.shop import DRIFT_BASELINE
from larder.shop.tables import read_history
from larder.shop.views import CUSTOMER_HISTORY, PROFILE, SPENDING

NUMERIC_FEATURES = [
    f.name for f in (*SPENDING.schema, *PROFILE.schema) if f.dataType != STRING
]


def psi_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: date = DRIFT_BASELINE,
    current: date = date(2025, 6, 29),
) -> DataFrame:
    """Measure spending feature drift from ``baseline`` to ``current`` as PSI over bin densities.

    The population stability index (PSI) is OK below 0.1, MONITOR below 0.25 and ALERT otherwise.
    Density-based PSI shrinks as a feature's scale grows; ``daily_drift_series`` has no such bias.
    """
    history = read_history(spark, data_dir, CUSTOMER_HISTORY)
    baseline_df, current_df = (
        history.filter(on_date("event_timestamp", day)) for day in (baseline, current)
    )
    report = density_drift(baseline_df, current_df, SPENDING.schema.names)
    return report.withColumn("psi", round_half_even(col("psi"), 4))


def daily_drift_series(
    spark: SparkSession, data_dir: str, *, baseline: date = DRIFT_BASELINE
) -> DataFrame:
    """Compute the daily PSI of each numeric customer feature against a baseline date.

    The series shows when drift began. PSI is computed over bin proportions, so it is unitless and
    comparable across features. Values outside the baseline range fall into the outermost bins.
    """
    history = read_history(spark, data_dir, CUSTOMER_HISTORY)
    baseline_df = history.filter(on_date("event_timestamp", baseline))
    profile = truncate_lineage(baseline_profile(baseline_df, NUMERIC_FEATURES))
    history_with_date = history.withColumn("event_date", utc_date("event_timestamp"))
    counts = bin_counts(history_with_date, NUMERIC_FEATURES, profile, ["event_date"])
    return proportion_drift(counts, profile)


def weekly_feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weekly moments, min, max and quantiles for each numeric customer feature.

    Weeks start on Monday. All stored rows are included, even restated ones, and missing values are
    counted separately.
    """
    history = read_history(spark, data_dir, CUSTOMER_HISTORY)
    history_with_week = history.withColumn("week_start", week_start("event_timestamp"))
    values = unpivot_features(history_with_week, NUMERIC_FEATURES, ["week_start"])
    stats = exact_distribution(values, ["week_start", "feature_name"], "value")
    return stats.withColumnRenamed("median", "p50")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles for each numeric customer feature using sketches.

    Intended for histories too large to sort. Each quantile is an observed value, with a rank error
    of at most 0.1% of that day's value count.
    """
    history = read_history(spark, data_dir, CUSTOMER_HISTORY)
    history_with_date = history.withColumn("event_date", utc_date("event_timestamp"))
    values = unpivot_features(
        history_with_date, NUMERIC_FEATURES, ["event_date"]
    ).dropna(subset="value")
    return approx_distribution(
        values, ["event_date", "feature_name"], "value", (1, 50, 95, 99)
    )
