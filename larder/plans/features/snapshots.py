"""Jobs that compute feature snapshots and write them to the offline store."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.numbers import fill_null, round_half_even
from larder.functions.times import DAY, WEEK, as_utc, midnight
from larder.operators.daily import approx_active_entities
from larder.operators.event_time import trailing_at_times
from larder.operators.latest import latest_per_key
from larder.schemas import DOUBLE
from larder.shop import AS_OF
from larder.shop.features import (
    PURCHASE_AGGREGATION,
    WEEKLY_SPEND,
    customer_snapshot,
    daily_customer_snapshots,
    product_snapshot,
)
from larder.shop.tables import CUSTOMERS, HISTORIES, PRODUCTS, TRANSACTIONS, open_store
from larder.shop.views import CUSTOMER_HISTORY, PRODUCT_HISTORY, REGISTRY, SPENDING
from larder.store import FeatureStore

BACKFILL_DAYS = 90


def customer_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute, store and return spending and profile features for active customers.

    A customer is active if they made a purchase in the 30 days up to ``as_of``. The snapshot is
    written to the offline store at ``as_of``, overwriting any snapshot with the same timestamp.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    customers = CUSTOMERS.read(spark, data_dir)
    history = FeatureStore(spark, REGISTRY, store_dir).offline(CUSTOMER_HISTORY)
    history.replace_snapshot(customer_snapshot(transactions, customers, as_of), as_of)
    return history.read(as_of, as_of).select(HISTORIES[CUSTOMER_HISTORY].schema.names)


def product_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute, store and return catalog features for all products, including price percentile.

    Tied prices get their average rank, and null prices are treated as 0. The snapshot is written to
    the offline store at ``as_of``, overwriting any snapshot with the same timestamp.
    """
    history = FeatureStore(spark, REGISTRY, store_dir).offline(PRODUCT_HISTORY)
    history.replace_snapshot(
        product_snapshot(PRODUCTS.read(spark, data_dir), as_of), as_of
    )
    return history.read(as_of, as_of).select(history.schema.names)


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill daily midnight customer snapshots and materialize them to the online store.

    Each snapshot excludes transactions after its timestamp. Dates outside the range are preserved.
    """
    end_date = as_utc(as_of).date()
    start_date = end_date - days_back * DAY
    transactions = TRANSACTIONS.read(spark, data_dir)
    customers = CUSTOMERS.read(spark, data_dir)
    snapshots = daily_customer_snapshots(
        transactions, customers, start_date, end_date, created_at=as_of
    )

    store = FeatureStore(spark, REGISTRY, store_dir)
    history = store.offline(CUSTOMER_HISTORY)
    history.replace_range(snapshots, start_date, end_date)
    stored = history.read(midnight(start_date), midnight(end_date))
    # A customer's latest snapshot is on the end date or the last date their window is non-empty.
    is_last_active_day = (
        col("days_since_last_transaction") >= PURCHASE_AGGREGATION.window.days - 1
    )
    candidates = stored.filter(
        (col(history.date_column) == end_date) | is_last_active_day
    )
    store.materialize(
        CUSTOMER_HISTORY, midnight(start_date), midnight(end_date), candidates
    )
    return stored.drop("created_timestamp", history.date_column)


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Estimate the number of customers in each snapshot before running a backfill.

    For each date's window, the transaction count is exact and the customer count is accurate to
    about 1%. Requires a single scan and minimal shuffling.
    """
    end_date = as_utc(as_of).date()
    transactions = TRANSACTIONS.read(spark, data_dir)
    daily_counts = approx_active_entities(
        transactions, PURCHASE_AGGREGATION, end_date - days_back * DAY, end_date
    )
    return daily_counts.toDF("snapshot_date", "transaction_count", "active_customers")


def new_feature_backfill(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Add ``total_spend_7d`` to the spending view and backfill it for all historical rows.

    Existing feature values are preserved, and restated rows are deduplicated to the latest version.
    The store persists the feature definition, so it is included in new snapshots and is available
    for training, materialization and serving.
    """
    store = open_store(spark, data_dir, store_dir)
    add_weekly_spend(store, TRANSACTIONS.read(spark, data_dir))
    store.imported(CUSTOMER_HISTORY).touch()
    stored = store.offline(CUSTOMER_HISTORY).read()
    return stored.select(
        "customer_id", "event_timestamp", "total_spend_30d", WEEKLY_SPEND
    )


def add_weekly_spend(store: FeatureStore, transactions: DataFrame) -> None:
    """Register ``total_spend_7d`` on the spending view and backfill its full history."""
    key_columns = [*CUSTOMER_HISTORY.keys, CUSTOMER_HISTORY.event_time]
    history = store.history(CUSTOMER_HISTORY).drop(WEEKLY_SPEND)
    weekly_agg = replace(PURCHASE_AGGREGATION, category=None, window=WEEK, recent=None)
    weekly_spend = trailing_at_times(transactions, weekly_agg, history).select(
        *key_columns, round_half_even(fill_null("window_sum"), 4).alias(WEEKLY_SPEND)
    )
    backfilled = latest_per_key(history, key_columns, ["created_timestamp"]).join(
        weekly_spend, key_columns
    )

    store.add_feature(SPENDING.name, WEEKLY_SPEND, DOUBLE)
    store.offline(CUSTOMER_HISTORY).replace_dates(backfilled)
