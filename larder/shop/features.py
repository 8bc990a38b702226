"""Transformations that compute the shop's stored features.

Snapshots, backfills, incremental runs and streaming jobs all share these definitions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from larder.functions.moments import Moments
from larder.functions.numbers import (
    clip_lower,
    fill_null,
    round_doubles,
    round_half_even,
)
from larder.functions.times import DAY, Time, elapsed_days, as_timestamp
from larder.operators.daily import trailing_daily
from larder.operators.ranks import with_percentile_rank
from larder.operators.trailing import AggregationSpec, trailing_at
from larder.shop.views import (
    CATALOG,
    CUSTOMER_HISTORY,
    PRODUCT_HISTORY,
    PROFILE,
    SPENDING,
)

PURCHASE_AGGREGATION = AggregationSpec(
    ("customer_id",), "event_timestamp", "amount", "merchant_category"
)

# Sentinel recency for customers with no purchase in the window.
NO_RECENT_PURCHASE_DAYS = 999
# Lower bound on monthly spend in the denominator of the weekly trend.
MIN_SPEND = 0.01
# Computed in every snapshot, but only persisted once the feature has been added to the store.
WEEKLY_SPEND = "total_spend_7d"


def window_features() -> dict[str, Column]:
    """Return non-null expressions for the spending features that depend only on trailing windows."""
    month_stats = Moments.read("window")
    week_stats = Moments.read("recent")
    total_spend = fill_null(month_stats.sum)
    return {
        "total_transactions_30d": fill_null(month_stats.count),
        "total_spend_30d": total_spend,
        "avg_transaction_amount_30d": fill_null(month_stats.mean),
        "max_transaction_amount_30d": fill_null(month_stats.max),
        "min_transaction_amount_30d": fill_null(month_stats.min),
        "std_transaction_amount_30d": fill_null(month_stats.std),
        "unique_merchants_30d": fill_null("window_categories"),
        "transaction_frequency_7d": fill_null(week_stats.count)
        / (PURCHASE_AGGREGATION.recent / DAY),
        "spend_trend_7d_vs_30d": fill_null(week_stats.sum)
        / clip_lower(total_spend, MIN_SPEND),
    }


def spending_features(as_of: Time) -> dict[str, Column]:
    """Return expressions for all ten spending features."""
    recency = fill_null(elapsed_days("last_event", as_of), NO_RECENT_PURCHASE_DAYS)
    return {**window_features(), "days_since_last_transaction": recency}


def profile_features(as_of: Time) -> dict[str, Column]:
    """Return expressions for the six profile features, from lifetime aggregates and the customer record."""
    lifetime_stats = Moments.read("lifetime")
    return {
        "account_age_days": elapsed_days("signup_date", as_of),
        "customer_segment": col("segment"),
        "lifetime_value": fill_null(lifetime_stats.sum),
        "total_orders": lifetime_stats.count,
        "preferred_category": col("lifetime_top_category"),
        "avg_order_value": lifetime_stats.mean,
    }


def customer_snapshot(
    transactions: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute all features at ``as_of`` for customers with a purchase in the preceding 30 days."""
    window_aggs = trailing_at(transactions, PURCHASE_AGGREGATION, as_of, lifetime=True)
    return _customer_rows(
        window_aggs.withColumn("event_timestamp", as_timestamp(as_of)), customers, as_of
    )


def daily_customer_snapshots(
    transactions: DataFrame,
    customers: DataFrame,
    start_date: date,
    end_date: date,
    created_at: datetime,
) -> DataFrame:
    """Compute the equivalent of ``customer_snapshot`` at each midnight from ``start_date`` to ``end_date``."""
    window_aggs = trailing_daily(
        transactions, PURCHASE_AGGREGATION, start_date, end_date
    )
    return _customer_rows(window_aggs, customers, created_at)


def _customer_rows(
    window_aggs: DataFrame, customers: DataFrame, created_at: datetime
) -> DataFrame:
    features = spending_features("event_timestamp") | profile_features(
        "event_timestamp"
    )
    features[WEEKLY_SPEND] = fill_null(Moments.read("recent").sum)
    features_df = window_aggs.join(customers, "customer_id", "left").withColumns(
        {**features, "created_timestamp": as_timestamp(created_at)}
    )
    history_schema = CUSTOMER_HISTORY.schema_with([SPENDING, PROFILE])
    return round_doubles(features_df.select(*history_schema.names, WEEKLY_SPEND))


def product_snapshot(products: DataFrame, as_of: datetime) -> DataFrame:
    """Compute catalog features for every product at ``as_of``, filling missing numeric inputs with 0."""
    filled_df = products.withColumnRenamed("base_price", "price").fillna(
        0, ["price", "avg_rating", "total_reviews", "stock_level"]
    )
    features_df = with_percentile_rank(
        filled_df, "price", "price_percentile"
    ).withColumns(
        {
            "event_timestamp": as_timestamp(as_of),
            "created_timestamp": as_timestamp(as_of),
            "days_since_launch": elapsed_days("launch_date", as_of),
            "price_percentile": round_half_even(col("price_percentile"), 4),
        }
    )
    return features_df.select(PRODUCT_HISTORY.schema_with([CATALOG]).names)
