"""Training set diagnostics: null counts, data leakage and feature coverage by TTL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, when

from larder.definitions import Feature, FeatureSource, FeatureView
from larder.functions.numbers import fill_null
from larder.functions.times import HOUR, age_hours, not_expired
from larder.operators.as_of import History, as_of_join
from larder.operators.reshape import aggregate_report


def count_nulls_per_column(df: DataFrame) -> DataFrame:
    """Return the row count and null count for each column."""
    row_count = count(lit(1))
    report_rows = (
        {
            "column_name": name,
            "row_count": row_count,
            "null_count": row_count - count(name),
        }
        for name in df.columns
    )
    return aggregate_report(df, report_rows)


def null_counts_by_cause(
    spine: DataFrame,
    history_df: DataFrame,
    views: Sequence[FeatureView],
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Count a training set's nulls by feature and cause. All ``views`` must share a source."""
    source = views[0].source
    # Join on not-null flags to avoid shuffling the feature values.
    not_null_flags = [
        isnotnull(name).alias(name) for view in views for name in view.schema.names
    ]
    flags_df = history_df.select(*source.keys, *source.order, *not_null_flags)
    joined = as_of_join(
        spine, History(flags_df, source.keys, "match", source.order), time=time_col
    )
    match = col("match")
    n_rows = count(lit(1))
    n_matched = count("match")
    report_rows = []
    for view in views:
        is_valid = match.isNotNull() & not_expired(
            match[source.event_time], time_col, view.ttl
        )
        n_valid = count_if(is_valid)
        for name in view.schema.names:
            n_non_null = count_if(is_valid & match[name])
            report_rows.append(
                {
                    "feature_name": name,
                    "row_count": n_rows,
                    "null_count": n_rows - n_non_null,
                    "unmatched_count": n_rows - n_matched,
                    "expired_count": n_matched - n_valid,
                    "stored_null_count": n_valid - n_non_null,
                }
            )
    return aggregate_report(joined, report_rows)


def detect_leakage(
    spine: DataFrame,
    history_df: DataFrame,
    feature: Feature,
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Compare the value a training set joins with the value available at the spine timestamp.

    Adds ``joined_timestamp``, ``joined_value``, ``known_timestamp``, ``known_value`` and ``leaks``.
    """
    source = feature.view.source
    versions = history_df.select(*source.keys, *source.order, feature.name)
    event_history = History(
        versions, source.keys, "joined", source.order, feature.view.ttl
    )
    known_history = replace(event_history, into="known", known_from=source.created_time)
    result_df = as_of_join(spine, event_history, known_history, time=time_col)
    joined, known = col("joined"), col("known")
    return result_df.select(
        *spine.columns,
        joined[source.event_time].alias("joined_timestamp"),
        joined[feature.name].alias("joined_value"),
        known[source.event_time].alias("known_timestamp"),
        known[feature.name].alias("known_value"),
        fill_null(joined[source.created_time] > col(time_col), False).alias("leaks"),
    )


def coverage_by_ttl(
    spine: DataFrame,
    history_df: DataFrame,
    source: FeatureSource,
    ttl_hours: Sequence[int],
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Report the number of spine rows covered and the mean feature age for each candidate TTL."""
    times_df = history_df.select(*source.keys, source.event_time)
    max_ttl = max(ttl_hours) * HOUR
    history = History(times_df, source.keys, "match", [source.event_time], max_ttl)
    joined = as_of_join(spine, history, time=time_col)
    match_ts = col("match")[source.event_time]
    report_rows = []
    for hours in ttl_hours:
        age = when(
            not_expired(match_ts, time_col, hours * HOUR), age_hours(match_ts, time_col)
        )
        report_rows.append(
            {
                "ttl_hours": hours,
                "label_count": count(lit(1)),
                "covered_count": count(age),
                "mean_age_hours": avg(age),
            }
        )
    return aggregate_report(joined, report_rows)
