"""Entity coverage of the online store and diagnostics for missing feature values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from larder.definitions import Feature, FeatureSelection
from larder.functions.keys import normalize_entity_id
from larder.functions.numbers import fill_null, percent
from larder.functions.times import not_expired
from larder.operators.reshape import aggregate_report

HEALTHY_COVERAGE_PERCENT = 95


def coverage(lookups_df: DataFrame, feature_name: str) -> DataFrame:
    """Return one row with the percentage of lookups in which ``feature_name`` is non-null."""
    total_count = count(lit(1))
    non_null_count = count(feature_name)
    is_healthy = non_null_count * 100 > total_count * HEALTHY_COVERAGE_PERCENT
    return lookups_df.agg(
        total_count.alias("entities_checked"),
        non_null_count.alias("entities_with_data"),
        (rint(try_divide(non_null_count * 1000, total_count)) / 10).alias(
            "coverage_pct"
        ),
        when(is_healthy, "HEALTHY").otherwise("DEGRADED").alias("coverage_status"),
    )


def null_rate(lookups_df: DataFrame, selection: FeatureSelection) -> DataFrame:
    """Report the count and percentage of null values in ``lookups_df`` per feature view."""
    lookup_count, report_rows = count(lit(1)), []
    for view in dict.fromkeys(feature.view for feature in selection.features):
        feature_names = [
            name for feature_view, name in selection.features if feature_view is view
        ]
        value_count = lookup_count * len(feature_names)
        null_count = value_count - sum(map(count, feature_names))
        report_rows.append(
            {
                "feature_view": view.name,
                "lookup_count": lookup_count,
                "value_count": value_count,
                "null_count": null_count,
                "null_percent": percent(null_count, value_count),
            }
        )
    return aggregate_report(lookups_df, report_rows)


def diagnose_nulls(
    entities_df: DataFrame,
    offline_df: DataFrame,
    online_df: DataFrame,
    feature: Feature,
    as_of: datetime,
) -> DataFrame:
    """Return the entities whose online lookup of ``feature`` is null, with the cause for each.

    ``offline_df`` and ``online_df`` must contain the latest row per key from each store.
    """
    source = feature.view.source
    ttl = feature.view.ttl
    version = struct(*source.order)
    joined_df = entities_df.select(*source.keys).join(
        offline_df.select(*source.keys, version.alias("offline")), source.keys, "left"
    )
    joined_df = joined_df.join(
        online_df.select(*source.keys, version.alias("online"), feature.name),
        source.keys,
        "left",
    )
    offline_time, online_time = (
        col(store)[source.event_time] for store in ("offline", "online")
    )
    is_served = col(feature.name).isNotNull() & not_expired(online_time, as_of, ttl)
    cause = (
        when(offline_time.isNull(), "new_entity")
        .when(~not_expired(offline_time, as_of, ttl), "ttl_expired")
        .when(~col("offline").eqNullSafe(col("online")), "not_materialized")
        .otherwise("stored_null")
    )
    return joined_df.filter(~is_served).select(
        *source.keys,
        cause.alias("null_cause"),
        offline_time.alias("offline_timestamp"),
        online_time.alias("online_timestamp"),
    )


def count_feature_mismatches(
    entities_df: DataFrame,
    offline_df: DataFrame,
    online_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Count the keys in ``entities_df`` whose offline and online values differ, per feature.

    ``offline_df`` and ``online_df`` must each have at most one row per key.
    """
    join_keys = entities_df.columns
    joined_df = entities_df
    for store, df in (("offline", offline_df), ("online", online_df)):
        joined_df = joined_df.join(
            df.select(*join_keys, struct(*features).alias(store)), join_keys, "left"
        )
    report_rows = []
    for name in features:
        offline_value = col("offline")[name]
        online_value = col("online")[name]
        report_rows.append(
            {
                "feature_name": name,
                "entity_count": count(lit(1)),
                "mismatch_count": count_if(~offline_value.eqNullSafe(online_value)),
                "only_offline": count_if(
                    offline_value.isNotNull() & online_value.isNull()
                ),
                "only_online": count_if(
                    offline_value.isNull() & online_value.isNotNull()
                ),
                "different_values": count_if(offline_value != online_value),
            }
        )
    return aggregate_report(joined_df, report_rows)


def find_orphan_keys(
    fact_df: DataFrame, dim_df: DataFrame, key: str, prefix: str, digits: int
) -> DataFrame:
    """Find fact keys missing from the dimension table and flag those that match once normalized."""
    dim_keys_df = dim_df.select(
        col(key).alias("formatted_key"), lit(True).alias("repairable")
    )
    return (
        fact_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count(lit(1)).alias("row_count"))
        .join(dim_df.select(key), key, "left_anti")
        .withColumn("formatted_key", normalize_entity_id(col(key), prefix, digits))
        .join(dim_keys_df, "formatted_key", "left")
        .select(
            col(key).alias("raw_key"),
            "row_count",
            "formatted_key",
            fill_null("repairable", False).alias("repairable"),
        )
    )
