"""Feature serving endpoints: the payload format each accepts and the features it returns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from larder.operators.requests import IdList, Payload, Record, ServiceBatch
from larder.shop.views import (
    CATALOG,
    FRAUD_SERVICE,
    PROFILE,
    RECOMMENDATION_SERVICE,
    REGISTRY,
    RISK,
    SPENDING,
)


@dataclass(frozen=True)
class Endpoint:
    """A request path, its payload, and a service's name or a list of ``view:feature`` names."""

    name: str
    path: str
    payload: Payload
    features: str | Sequence[str]


CUSTOMER_ENDPOINT = Endpoint(
    "customer",
    "/features/customer",
    IdList("customer_ids", "customer_id"),
    SPENDING.refs(
        "total_transactions_30d",
        "total_spend_30d",
        "avg_transaction_amount_30d",
        "unique_merchants_30d",
        "days_since_last_transaction",
    )
    + PROFILE.refs("customer_segment", "lifetime_value", "total_orders"),
)

PRODUCT_ENDPOINT = Endpoint(
    "product",
    "/features/product",
    IdList("product_ids", "product_id"),
    CATALOG.refs(
        *(name for name in CATALOG.schema.names if name != "days_since_launch")
    ),
)

FRAUD_ENDPOINT = Endpoint(
    "fraud",
    "/features/fraud",
    Record(REGISTRY.select(RISK.refs()).request_schema),
    SPENDING.refs(
        "total_transactions_30d",
        "avg_transaction_amount_30d",
        "std_transaction_amount_30d",
        "max_transaction_amount_30d",
    )
    + PROFILE.refs("customer_segment")
    + RISK.refs(),
)

BATCH_PATH = "/features/batch"
BATCH_SERVICES = (FRAUD_SERVICE.name, RECOMMENDATION_SERVICE.name)

_FIXED_ENDPOINTS = CUSTOMER_ENDPOINT, PRODUCT_ENDPOINT, FRAUD_ENDPOINT

PAYLOADS = {
    **{endpoint.path: endpoint.payload for endpoint in _FIXED_ENDPOINTS},
    BATCH_PATH: ServiceBatch(BATCH_SERVICES),
}


def batch_endpoint(service: str) -> Endpoint:
    """Build the batch endpoint definition for a single feature service."""
    payload = ServiceBatch(
        BATCH_SERVICES, service, REGISTRY.select(service).request_schema
    )
    return Endpoint(service, BATCH_PATH, payload, service)


ENDPOINTS = (*_FIXED_ENDPOINTS, *map(batch_endpoint, BATCH_SERVICES))
