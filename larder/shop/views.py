"""The shop's entities, feature views and services."""

from __future__ import annotations

from dataclasses import replace

from larder.definitions import (
    Entity,
    FeatureService,
    FeatureSource,
    FeatureView,
    OnDemandView,
    Registry,
)
from larder.functions.times import DAY, WEEK
from larder.schemas import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    DOUBLES,
    FLOAT,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from larder.shop.risk import risk_signals

CUSTOMER = Entity("customer", ("customer_id",))
PRODUCT = Entity("product", ("product_id",))

CUSTOMER_HISTORY = FeatureSource("customer_feature_history", (CUSTOMER,))
PRODUCT_HISTORY = FeatureSource("product_feature_history", (PRODUCT,))
PAIR_HISTORY = FeatureSource("pair_feature_history", (CUSTOMER, PRODUCT))
PUSHED_HISTORY = FeatureSource(
    "pushed_feature_history",
    (CUSTOMER,),
    sequence="push_id",
    batch_source=CUSTOMER_HISTORY,
)

# Tags record each view's maintaining team, data owner and criticality tier.
SPENDING = FeatureView(
    "customer_transaction_features",
    CUSTOMER_HISTORY,
    schema(
        total_transactions_30d=LONG,
        total_spend_30d=DOUBLE,
        avg_transaction_amount_30d=DOUBLE,
        max_transaction_amount_30d=DOUBLE,
        min_transaction_amount_30d=DOUBLE,
        std_transaction_amount_30d=DOUBLE,
        unique_merchants_30d=LONG,
        days_since_last_transaction=LONG,
        transaction_frequency_7d=DOUBLE,
        spend_trend_7d_vs_30d=DOUBLE,
    ),
    ttl=DAY,
    tags={"team": "payment-risk", "owner": "checkout", "tier": "blocks-payments"},
    description="What a customer bought in the last month and week.",
)

PROFILE = FeatureView(
    "customer_profile_features",
    CUSTOMER_HISTORY,
    schema(
        account_age_days=LONG,
        customer_segment=STRING,
        lifetime_value=DOUBLE,
        total_orders=LONG,
        preferred_category=STRING,
        avg_order_value=DOUBLE,
    ),
    ttl=WEEK,
    tags={"team": "loyalty", "owner": "accounts", "tier": "best-effort"},
    description="Who a customer is and what they have bought since they signed up.",
)

CATALOG = FeatureView(
    "product_catalog_features",
    PRODUCT_HISTORY,
    schema(
        product_name=STRING,
        category=STRING,
        price=DOUBLE,
        avg_rating=DOUBLE,
        total_reviews=LONG,
        days_since_launch=LONG,
        stock_level=LONG,
        price_percentile=DOUBLE,
    ),
    ttl=DAY,
    tags={"team": "discovery", "owner": "merchandising", "tier": "best-effort"},
    description="A product's listing, and how its price compares with the rest of the catalog.",
)

AFFINITY = FeatureView(
    "customer_product_affinity",
    PAIR_HISTORY,
    schema(
        affinity_score=FLOAT,
        is_wishlisted=BOOLEAN,
        last_viewed_at=TIMESTAMP,
        embedding=DOUBLES,
        packed_state=BINARY,
    ),
    description="One customer's interest in one product. It holds until it is replaced.",
)

RISK = OnDemandView(
    "transaction_risk_features",
    inputs=SPENDING.refs(
        "avg_transaction_amount_30d",
        "std_transaction_amount_30d",
        "max_transaction_amount_30d",
    ),
    request=schema(transaction_amount=DOUBLE, merchant_category=STRING),
    schema=schema(
        transaction_amount_zscore=DOUBLE,
        is_high_value_transaction=LONG,
        amount_to_avg_ratio=DOUBLE,
        is_above_spend_pattern=LONG,
    ),
    transform=risk_signals,
    description="How unusual a payment is for its customer.",
)

FRAUD_SERVICE = FeatureService(
    "fraud_detection", (SPENDING.name, PROFILE.name, RISK.name)
)
RECOMMENDATION_SERVICE = FeatureService(
    "recommendation_engine", (PROFILE.name, CATALOG.name)
)
CHURN_SERVICE = FeatureService("churn_prediction", (SPENDING.name, PROFILE.name))

REGISTRY = Registry(
    [SPENDING, PROFILE, CATALOG, AFFINITY, RISK],
    [FRAUD_SERVICE, RECOMMENDATION_SERVICE, CHURN_SERVICE],
)

# Registry variant for stores that also ingest spending features from a push source.
PUSH_REGISTRY = REGISTRY.with_view(replace(SPENDING, source=PUSHED_HISTORY))
