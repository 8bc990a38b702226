"""Training sets built by point-in-time joins between spines and feature histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    transform,
)

from larder.definitions import OnDemandView, Registry
from larder.functions.times import DAY, WEEK, age_hours, floor_time, micros, utc
from larder.operators.daily import trailing_on_event_days
from larder.operators.joins import salted_join
from larder.operators.retrieval import Provenance, point_in_time_features
from larder.plans.features.snapshots import BACKFILL_DAYS, feature_backfill
from larder.plans.training.spines import transaction_spine
from larder.schemas import DOUBLE, TIMESTAMP, schema
from larder.shop import AS_OF
from larder.shop.features import PURCHASE_AGGREGATION, window_features
from larder.shop.risk import risk_signals
from larder.shop.tables import (
    CUSTOMERS,
    LABELS,
    PUSHES,
    TRANSACTIONS,
    is_offline_push,
    history_as_pushes,
    open_store,
)
from larder.shop.views import (
    AFFINITY,
    CATALOG,
    CHURN_SERVICE,
    FRAUD_SERVICE,
    PAIR_HISTORY,
    PROFILE,
    PUSH_REGISTRY,
    PUSHED_HISTORY,
    RECOMMENDATION_SERVICE,
    REGISTRY,
    SPENDING,
)
from larder.store import FeatureStore

TRANSACTION_FEATURES = (
    *SPENDING.refs(
        "total_transactions_30d", "total_spend_30d", "avg_transaction_amount_30d"
    ),
    *PROFILE.refs("customer_segment", "lifetime_value"),
)

FRAUD_MODEL_FEATURES = (
    *SPENDING.refs(
        "total_transactions_30d",
        "total_spend_30d",
        "avg_transaction_amount_30d",
        "max_transaction_amount_30d",
        "std_transaction_amount_30d",
        "unique_merchants_30d",
    ),
    *PROFILE.refs("customer_segment", "lifetime_value", "account_age_days"),
)


def _purchase_context(inputs: Mapping[str, Column]) -> dict[str, Column]:
    return {
        "price_difference": inputs["transaction_amount"] - inputs["price"],
        "hours_since_last_view": age_hours(
            inputs["last_viewed_at"], inputs["event_timestamp"]
        ),
    }


PURCHASE_CONTEXT = OnDemandView(
    "purchase_context",
    inputs=[*CATALOG.refs("price"), *AFFINITY.refs("last_viewed_at")],
    request=schema(transaction_amount=DOUBLE, event_timestamp=TIMESTAMP),
    schema=schema(price_difference=DOUBLE, hours_since_last_view=DOUBLE),
    transform=_purchase_context,
    description="How a payment relates to the list price and to the last look at the product.",
)


def with_historical_features(
    spine: DataFrame,
    data_dir: str,
    features: str | Sequence[str],
    *,
    registry: Registry = REGISTRY,
    provenance: Provenance | None = None,
) -> DataFrame:
    """Join a service, or ``view:feature`` names, from the histories in ``data_dir`` to a spine.

    If that folder is also a store, its snapshots, kept pushes and added features count too.
    """
    store = open_store(spine.sparkSession, data_dir, data_dir, registry)
    return store.historical_features(spine, features, provenance=provenance)


def training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    features: Sequence[str] = TRANSACTION_FEATURES,
) -> DataFrame:
    """Join point-in-time features to every transaction, then save and return the result.

    Transactions without a valid feature row are kept with null features. The previously saved
    training set is overwritten.
    """
    df = with_historical_features(
        transaction_spine(TRANSACTIONS.read(spark, data_dir)), data_dir, features
    )
    return (
        FeatureStore(spark, REGISTRY, store_dir)
        .training_set("transactions")
        .replace(df)
    )


def labelled_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    features: Sequence[str] = FRAUD_MODEL_FEATURES,
) -> DataFrame:
    """Join the fraud model's features to the labelled payments and save the result.

    Features are retrieved as of each payment's event time, with a TTL of one day for spending
    features and one week for profile features. The previously saved training set is overwritten.
    """
    labels = LABELS.read(spark, data_dir)
    spine = labels.select("label_id", "customer_id", "event_timestamp", "is_fraud")
    df = with_historical_features(spine, data_dir, features)
    return FeatureStore(spark, REGISTRY, store_dir).training_set("labels").replace(df)


def fraud_service_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all fraud service features, including on-demand risk signals, to the labelled payments.

    The signals are computed from each payment's amount by the same code as online serving, which
    avoids training-serving skew.
    """
    spine = LABELS.read(spark, data_dir).drop("product_id")
    return with_historical_features(spine, data_dir, FRAUD_SERVICE.name).drop(
        "merchant_category"
    )


def backfilled_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill history from raw data, then join fraud service features to the labelled payments.

    Use this to build the first training set for a store that has no feature history.
    """
    store = FeatureStore(spark, REGISTRY, store_dir)
    feature_backfill(
        spark, data_dir, store_dir=store.root.path, as_of=as_of, days_back=days_back
    )
    spine = LABELS.read(spark, data_dir).drop("product_id")
    return store.historical_features(spine, FRAUD_SERVICE.name).drop(
        "merchant_category"
    )


def recommendation_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer profile and product catalog features to every purchase.

    Each view is joined on its own key as of the purchase time, so a missing match in one does not
    affect the other.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    spine = transactions.select(
        "transaction_id", "customer_id", "product_id", "event_timestamp"
    )
    return with_historical_features(spine, data_dir, RECOMMENDATION_SERVICE.name)


def churn_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    first_week: datetime = utc(2025, 6, 2),
    last_week: datetime = utc(2025, 6, 30),
) -> DataFrame:
    """Return every customer's spending and profile features as of the start of each week.

    The churn service reuses the fraud model's views. Every known customer gets one row per week,
    with nulls where no valid feature value existed at that time.
    """
    start_micros = sequence(
        *(lit(micros(value)) for value in (first_week, last_week, WEEK))
    )
    week_start = explode(transform(start_micros, lambda start: timestamp_micros(start)))
    spine = CUSTOMERS.read(spark, data_dir).select(
        "customer_id", week_start.alias("event_timestamp")
    )
    return with_historical_features(spine, data_dir, CHURN_SERVICE.name)


def composite_key_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer-product affinity features to the labelled payments.

    Both join keys must match. The view has no TTL, so ``feature_timestamp`` is included to show
    the age of each match.
    """
    spine = LABELS.read(spark, data_dir).select(
        "label_id", *PAIR_HISTORY.keys, "event_timestamp"
    )
    provenance = {"feature_timestamp": (PAIR_HISTORY, PAIR_HISTORY.event_time)}
    df = with_historical_features(
        spine, data_dir, AFFINITY.refs(), provenance=provenance
    )
    return df.drop(*PAIR_HISTORY.keys, "event_timestamp")


def pushed_history_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join spending features from both batch rows and offline pushes to the labelled payments.

    The latest row is used, and pushes take precedence on ties. ``push_id`` identifies the source
    push and is null for batch rows. Online-only pushes are excluded.
    """
    history = history_as_pushes(
        spark, data_dir, PUSHES.read(spark, data_dir).filter(is_offline_push())
    )
    df = point_in_time_features(
        LABELS.read(spark, data_dir).select(
            "label_id", "customer_id", "event_timestamp"
        ),
        PUSH_REGISTRY.select(SPENDING.refs()),
        {PUSHED_HISTORY: history},
        provenance={
            "feature_timestamp": (PUSHED_HISTORY, PUSHED_HISTORY.event_time),
            "push_id": (PUSHED_HISTORY, "push_id"),
        },
    )
    return df.drop("customer_id", "event_timestamp")


def on_demand_view(
    spark: SparkSession, data_dir: str, *, view: OnDemandView = PURCHASE_CONTEXT
) -> DataFrame:
    """Evaluate an on-demand view on the labelled payments, without returning its stored inputs.

    Pass a custom ``view`` to preview its output before adding it to a service. The job fails if
    the transform does not produce the view's declared columns.
    """
    labels = LABELS.read(spark, data_dir)
    df = with_historical_features(
        labels, data_dir, view.refs(), registry=REGISTRY.with_view(view)
    )
    return df.select("label_id", *view.schema.names)


def transaction_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk signals for every historical transaction using only raw data.

    Each transaction is compared with its customer's spending as of the preceding midnight.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    feature_exprs = window_features()
    feature_names = [
        "total_transactions_30d",
        "avg_transaction_amount_30d",
        "std_transaction_amount_30d",
        "max_transaction_amount_30d",
    ]
    snapshots = trailing_on_event_days(
        transactions, replace(PURCHASE_AGGREGATION, category=None)
    ).select(
        "customer_id",
        col("event_timestamp").alias("midnight"),
        *(feature_exprs[name].alias(name) for name in feature_names),
    )
    spine = transactions.withColumn("midnight", floor_time("event_timestamp", DAY))
    signals = risk_signals(
        {"transaction_amount": col("amount"), **{n: col(n) for n in feature_names}}
    )
    return (
        salted_join(spine, snapshots, ["customer_id", "midnight"])
        .select(
            "transaction_id", "customer_id", "event_timestamp", "amount", *feature_names
        )
        .withColumns(signals)
    )
