"""Feature sets that are computed on demand and not persisted."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from larder.functions.moments import Moments
from larder.functions.numbers import fill_null, round_doubles, round_half_even
from larder.functions.times import elapsed_days
from larder.operators import trailing
from larder.operators.event_time import trailing_at_times
from larder.operators.trailing import summarize, trailing_at
from larder.shop import AS_OF
from larder.shop.features import (
    PURCHASE_AGGREGATION,
    spending_features,
    window_features,
)
from larder.shop.tables import CUSTOMERS, PRODUCTS, TRANSACTIONS
from larder.shop.views import SPENDING

SALES_AGGREGATION = replace(PURCHASE_AGGREGATION, keys=("product_id",), recent=None)


def customer_features_with_inactive(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute spending features for all known customers, using defaults for inactive ones.

    Intended for consumers that cannot handle missing rows or nulls. Customers with no purchases in
    the last 30 days default to 999 days since their last purchase and 0 for all other features.
    """
    window_aggs = trailing_at(
        TRANSACTIONS.read(spark, data_dir), PURCHASE_AGGREGATION, as_of
    )
    all_customers = CUSTOMERS.read(spark, data_dir).join(
        window_aggs, "customer_id", "left"
    )
    features = all_customers.withColumns(spending_features(as_of))
    return round_doubles(features.select("customer_id", *SPENDING.schema.names))


def event_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact 30-day and 7-day features at every purchase timestamp.

    This avoids the staleness of a nightly snapshot. Returns one row per customer and timestamp,
    with windows that include all purchases at that timestamp.
    """
    features = window_features()
    window_aggs = trailing_at_times(
        TRANSACTIONS.read(spark, data_dir), PURCHASE_AGGREGATION
    )
    return window_aggs.withColumns(features).select(
        "customer_id", "event_timestamp", *features
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime sales and purchase counts for all catalog products, including unsold ones.

    Refunds are negative amounts and reduce the total. Purchases with a null amount are not counted.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    sales = summarize(
        transactions, replace(SALES_AGGREGATION, category=None), lifetime=lit(True)
    )
    return (
        PRODUCTS.read(spark, data_dir)
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            round_half_even(fill_null("lifetime_sum"), 4).alias("total_sales"),
            fill_null("lifetime_count").alias("num_purchases"),
        )
    )


def product_window_features(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute basic 30-day features for each product with sales in the window.

    Reuses the customer feature aggregation, grouped by product. There is no join to the catalog, so
    products missing from it are included.
    """
    stats_30d = Moments.read("window")
    return trailing_at(
        TRANSACTIONS.read(spark, data_dir), SALES_AGGREGATION, as_of
    ).select(
        "product_id",
        stats_30d.count.alias("txn_count_30d"),
        stats_30d.mean.alias("avg_amount_30d"),
        stats_30d.max.alias("max_amount_30d"),
        col("window_categories").alias("unique_categories"),
    )


def customer_product_features(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute 30-day and lifetime features per customer-product pair for user-item models.

    Only pairs with a purchase in the last 30 days are included.
    """
    pair_agg = replace(
        SALES_AGGREGATION, keys=("customer_id", "product_id"), category=None
    )
    stats_30d = Moments.read("window")
    lifetime_stats = Moments.read("lifetime")
    return trailing_at(
        TRANSACTIONS.read(spark, data_dir), pair_agg, as_of, lifetime=True
    ).select(
        *pair_agg.keys,
        stats_30d.count.alias("txn_count_30d"),
        round_half_even(fill_null(stats_30d.sum), 4).alias("spend_30d"),
        stats_30d.max.alias("max_amount_30d"),
        lifetime_stats.count.alias("total_orders"),
        round_half_even(fill_null(lifetime_stats.sum), 4).alias("lifetime_value"),
        elapsed_days("last_event", as_of).alias("days_since_last_transaction"),
    )


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime purchase count, mean and max amount, and category count per known customer.

    Includes all purchases regardless of timestamp, even if it is null. Customers with no purchases
    are returned with counts of 0.
    """
    lifetime_stats = Moments.read("lifetime")
    summaries = summarize(
        TRANSACTIONS.read(spark, data_dir), PURCHASE_AGGREGATION, lifetime=lit(True)
    )
    return (
        CUSTOMERS.read(spark, data_dir)
        .join(summaries, "customer_id", "left")
        .select(
            "customer_id",
            fill_null(lifetime_stats.count).alias("txn_count"),
            lifetime_stats.mean.alias("avg_amount"),
            lifetime_stats.max.alias("max_amount"),
            fill_null("lifetime_categories").alias("unique_categories"),
        )
    )


def top_categories(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, count: int = 3
) -> DataFrame:
    """Return each customer's most frequent categories, with the preferred category ranked first.

    Counts purchases up to ``as_of``, including those with a null amount. Ties are broken by
    category name in code point order.
    """
    ranked = trailing.top_categories(
        TRANSACTIONS.read(spark, data_dir), PURCHASE_AGGREGATION, as_of, count
    )
    purchase_count = col("event_count").alias("purchase_count")
    return ranked.select(
        "customer_id", "category_rank", "merchant_category", purchase_count
    )
