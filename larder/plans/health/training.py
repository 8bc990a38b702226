"""Null and data leakage diagnostics for training sets built from reviewed payments.

The reports use the same sources as training sets, including persisted pushes and added features.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.definitions import FeatureSource, FeatureView
from larder.monitoring.freshness import range_overlap
from larder.monitoring.training_sets import (
    coverage_by_ttl,
    detect_leakage,
    null_counts_by_cause,
    count_nulls_per_column,
)
from larder.operators.joins import union_all
from larder.plans.training.sets import fraud_service_training_set
from larder.session import run_concurrently
from larder.shop.tables import LABELS, open_store
from larder.shop.views import CATALOG, PROFILE, SPENDING
from larder.store import FeatureStore


def time_range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the time range of the labels with that of each feature view.

    Check this first when features are all null. Counts labels that fall before a view's first row
    or after its last row expires, since neither can match any features regardless of join key.
    """
    store = open_store(spark, data_dir, data_dir)
    views = _resolve_stored_views(store, SPENDING, PROFILE, CATALOG)
    histories = {view.source: store.history(view.source) for view in views}
    return range_overlap(LABELS.read(spark, data_dir), views, histories)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the fraud service's training set, including keys and signals.

    See ``training_null_counts`` for the causes of nulls in stored features.
    """
    return count_nulls_per_column(fraud_service_training_set(spark, data_dir))


def training_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training set nulls per customer feature by cause: unmatched, expired or stored as null.

    Unmatched labels need a backfill or a join key check, expired features need a longer TTL, and
    stored nulls need a pipeline fix.
    """
    store = open_store(spark, data_dir, data_dir)
    labels = LABELS.read(spark, data_dir)
    sources = dict.fromkeys(
        view.source for view in _resolve_stored_views(store, SPENDING, PROFILE)
    )

    def count_source_nulls(source: FeatureSource) -> DataFrame:
        views = [
            view for view in store.registry.views_of(source) if view.source == source
        ]
        return null_counts_by_cause(labels, store.history(source), views)

    return union_all([count_source_nulls(source) for source in sources])


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels joined to features written after the label time, and the values available then.

    Training sets join on event time, so they include late-arriving and restated rows that were
    unavailable at serving time. Training on many such rows inflates offline model metrics.
    """
    spine = LABELS.read(spark, data_dir).select(
        "label_id", "customer_id", "event_timestamp"
    )
    store = open_store(spark, data_dir, data_dir)
    [probe_feature] = store.registry.select(SPENDING.refs("total_spend_30d")).features
    return (
        detect_leakage(spine, store.history(probe_feature.view.source), probe_feature)
        .withColumnsRenamed(
            {"joined_value": "joined_spend", "known_value": "known_spend"}
        )
        .drop("customer_id", "event_timestamp")
    )


def ttl_coverage_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_hours: Sequence[int] = (1, 6, 24, 48, 168),
) -> DataFrame:
    """Report label coverage and feature age for each candidate TTL.

    A longer TTL improves coverage but serves staler values. All values in ``ttl_hours`` are
    evaluated with a single join per feature source.
    """
    store = open_store(spark, data_dir, data_dir)
    labels = LABELS.read(spark, data_dir)

    def compute_ttl_coverage(source: FeatureSource) -> DataFrame:
        report = coverage_by_ttl(labels, store.history(source), source, ttl_hours)
        return report.select(lit(source.entities[0].name).alias("feature_table"), "*")

    sources = [view.source for view in _resolve_stored_views(store, SPENDING, CATALOG)]
    return union_all(
        run_concurrently(
            spark, *(partial(compute_ttl_coverage, source) for source in sources)
        )
    )


def _resolve_stored_views(
    store: FeatureStore, *views: FeatureView
) -> list[FeatureView]:
    """Return the given views with the sources and features registered in this store."""
    return [store.registry.views[view.name] for view in views]
