"""Health reports for the offline and online stores and their upstream data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.definitions import Feature, FeatureSource
from larder.functions.times import HOUR, within
from larder.monitoring.coverage import (
    coverage,
    count_feature_mismatches,
    diagnose_nulls,
    null_rate,
    find_orphan_keys,
)
from larder.monitoring.freshness import (
    find_expiry_gaps,
    check_freshness,
    count_missed_late_events,
    summarize_table,
)
from larder.operators.joins import union_all
from larder.operators.requests import explode_entities, parse_requests
from larder.operators.retrieval import (
    lookup_features,
    get_latest_rows,
    point_in_time_features,
)
from larder.session import truncate_lineage, run_concurrently
from larder.shop import AS_OF, CHECKED_AT
from larder.shop.endpoints import CUSTOMER_ENDPOINT, PRODUCT_ENDPOINT, Endpoint
from larder.shop.rules import KEY_DIGITS
from larder.shop.tables import (
    CUSTOMERS,
    LABELS,
    PRODUCTS,
    PUSHES,
    REQUESTS,
    TRANSACTIONS,
    is_offline_push,
    history_as_pushes,
    open_store,
    read_histories,
    read_history,
)
from larder.shop.views import (
    CATALOG,
    CUSTOMER,
    CUSTOMER_HISTORY,
    PRODUCT,
    PRODUCT_HISTORY,
    PUSHED_HISTORY,
    REGISTRY,
    SPENDING,
)
from larder.store import FeatureStore

# A customer counts as served if this feature is non-null.
PROBE_FEATURE = Feature(SPENDING, "total_spend_30d")


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, distinct entity count and time range for the raw, label and feature tables.

    Profiles the input data without cleaning it, so clock errors show up as implausible first or
    last event timestamps.
    """
    tables = [
        (table.name, table.read(spark, data_dir), "customer_id")
        for table in (TRANSACTIONS, LABELS, PUSHES)
    ]
    for source in (CUSTOMER_HISTORY, PRODUCT_HISTORY):
        tables.append(
            (source.name, read_history(spark, data_dir, source), source.keys[0])
        )
    summaries = [
        summarize_table(df, key, "event_timestamp").select(
            lit(name).alias("table_name"), "*"
        )
        for name, df, key in tables
    ]
    return union_all(summaries)


def freshness_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = CHECKED_AT,
    max_age: timedelta = 2 * HOUR,
) -> DataFrame:
    """Report the age of each feature source's latest row and the overall store status.

    A source is STALE if it is empty or its latest row is older than ``max_age``, and ERROR if it
    cannot be read. Either status marks the store as DEGRADED.
    """
    views = SPENDING, CATALOG
    readers = {
        view: partial(read_history, spark, data_dir, view.source) for view in views
    }
    return check_freshness(spark, readers, as_of, max_age)


def feature_expiry_gaps(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the intervals that need a backfill because an entity's features had expired."""
    gaps = []
    for source in (CUSTOMER_HISTORY, PRODUCT_HISTORY):
        history = read_history(spark, data_dir, source)
        source_gaps = find_expiry_gaps(history, REGISTRY.views_of(source), as_of)
        gaps.append(source_gaps.withColumnRenamed(source.keys[0], "entity_id"))
    return union_all(gaps).select(
        "feature_view", "entity_id", "gap_start", "gap_end", "still_open"
    )


def _open_spending_store(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureStore, FeatureSource, bool]:
    """Return the store at ``data_dir``, its spending source and whether the online table exists."""
    store = open_store(spark, data_dir, data_dir)
    source = store.registry.views[SPENDING.name].source
    return store, source, store.online(source).exists()


def online_coverage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the share of all customers that the online store can serve a value for.

    A customer is covered if their 30-day spend is non-null and unexpired at ``as_of``. The store is
    HEALTHY only if coverage exceeds 95%. If ``data_dir`` has no online table, an up-to-date one is
    simulated from the offline history.
    """
    store, source, has_online_table = _open_spending_store(spark, data_dir)
    if has_online_table:
        online_rows = store.served(source, as_of)
    else:
        online_rows = get_latest_rows(
            store.history(source), source, as_of, SPENDING.ttl
        )
    selection = store.registry.select(SPENDING.refs(PROBE_FEATURE.name))
    lookup_results = lookup_features(
        CUSTOMERS.read(spark, data_dir), selection, {source: online_rows}, as_of
    )
    return coverage(lookup_results, PROBE_FEATURE.name)


def null_cause_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    materialization_lag: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Classify each null customer lookup as new, expired, not materialized or stored as null.

    These call for a default value, a pipeline run, a materialization or an upstream fix,
    respectively. If ``data_dir`` has no online table, one is simulated from the rows written up to
    ``as_of - materialization_lag``.
    """
    store, source, has_online_table = _open_spending_store(spark, data_dir)
    history = store.history(source)
    if has_online_table:
        online_rows = store.served(source, as_of)
    else:
        materialized_at = as_of - materialization_lag
        available_rows = history.filter(
            within(source.created_time, None, materialized_at)
        )
        online_rows = get_latest_rows(available_rows, source, materialized_at)
    offline_rows = get_latest_rows(history, source, as_of)
    return diagnose_nulls(
        CUSTOMERS.read(spark, data_dir), offline_rows, online_rows, PROBE_FEATURE, as_of
    )


def training_serving_skew(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the customers whose serving and training values differ, per feature.

    Skew occurs when the online table lags the offline store or receives online-only pushes. If
    ``data_dir`` has no online table, both stores are simulated by replaying all input pushes.
    """
    store, source, has_online_table = _open_spending_store(spark, data_dir)
    if has_online_table:
        store_dfs = store.history(source), store.served(source, as_of)
    else:
        source, pushes = PUSHED_HISTORY, PUSHES.read(spark, data_dir)
        offline_pushes = pushes.filter(is_offline_push())
        store_dfs = history_as_pushes(
            spark, data_dir, offline_pushes
        ), history_as_pushes(spark, data_dir, pushes)
    offline_rows, online_rows = (
        get_latest_rows(df, source, as_of, SPENDING.ttl) for df in store_dfs
    )
    customers = CUSTOMERS.read(spark, data_dir).select("customer_id")
    report = count_feature_mismatches(
        customers, offline_rows, online_rows, SPENDING.schema.names
    )
    return report.withColumnRenamed("entity_count", "customer_count")


def feature_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null rate per feature view for logged lookups, as of their request time.

    Replays customer and product requests against the rows written by the time of each request.
    Unlike coverage, this metric weights each entity by its request frequency.
    """
    requests = REQUESTS.read(spark, data_dir)

    def compute_null_rates(endpoint: Endpoint) -> DataFrame:
        selection = REGISTRY.select(endpoint.features)
        parsed_requests = parse_requests(
            requests.drop("request_id"), endpoint.path, endpoint.payload
        )
        lookup_results = point_in_time_features(
            truncate_lineage(explode_entities(parsed_requests)),
            selection,
            read_histories(spark, data_dir, selection.by_source),
            time="requested_at",
            known_only=True,
        )
        return null_rate(lookup_results, selection)

    endpoints = CUSTOMER_ENDPOINT, PRODUCT_ENDPOINT
    return union_all(
        run_concurrently(
            spark, *(partial(compute_null_rates, endpoint) for endpoint in endpoints)
        )
    )


def entity_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction keys with no dimension match and check whether normalization fixes them.

    Join keys must match exactly, so ' c42' silently misses the features of 'C00042'. Returns one
    row per orphan key, with the number of affected transactions.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    audits = []
    for entity, dimension, prefix in (
        (CUSTOMER, CUSTOMERS, "C"),
        (PRODUCT, PRODUCTS, "P"),
    ):
        dimension_df = dimension.read(spark, data_dir)
        orphan_keys = find_orphan_keys(
            transactions, dimension_df, entity.join_keys[0], prefix, KEY_DIGITS
        )
        audits.append(orphan_keys.select(lit(entity.name).alias("entity"), "*"))
    return union_all(audits)


def late_arrival_report(
    spark: SparkSession,
    data_dir: str,
    *,
    buffer_hours: Sequence[int] = (0, 1, 6, 24, 168),
) -> DataFrame:
    """Count the transactions an hourly incremental refresh would miss for each buffer size.

    Refreshes filter on event time, so they skip late-arriving rows that are older than the
    checkpoint minus the buffer. Use this report to size the buffer for ``late_buffer_refresh``.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    report = count_missed_late_events(
        transactions,
        "customer_id",
        "event_timestamp",
        "created_timestamp",
        buffer_hours,
    )
    return report.withColumnRenamed("missed_entities", "missed_customers")
