"""Serve logged lookup requests from the online store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.definitions import FeatureSource, longest_ttl
from larder.operators.requests import (
    validate_requests,
    explode_entities,
    filter_invalid_requests,
    parse_requests,
    build_responses,
)
from larder.session import run_concurrently
from larder.shop import AS_OF
from larder.shop.endpoints import (
    CUSTOMER_ENDPOINT,
    FRAUD_ENDPOINT,
    PAYLOADS,
    PRODUCT_ENDPOINT,
    Endpoint,
    batch_endpoint,
)
from larder.shop.tables import CUSTOMERS, REQUESTS, open_store
from larder.shop.views import (
    CATALOG,
    CHURN_SERVICE,
    FRAUD_SERVICE,
    RECOMMENDATION_SERVICE,
    REGISTRY,
)
from larder.store import FeatureStore


def ensure_online(
    store: FeatureStore, features: str | Sequence[str], as_of: datetime
) -> None:
    """Materialize the online tables required by ``features`` with the values valid at ``as_of``.

    Tables created by a refresh job are left untouched. Tables created by a lookup are updated once
    per distinct ``as_of``, excluding dates that failed their quality gate.
    """

    def materialize_source(source: FeatureSource) -> None:
        name = f"lookups_fill_{source.name}"
        ownership_marker = store.mark(name)
        cursor = store.cursor(name)
        if not store.online(source).exists():
            ownership_marker.touch()
        if ownership_marker.exists() and not cursor.has_been_at(as_of):
            ttl = longest_ttl(store.registry.views_of(source))
            store.materialize(
                source, None if ttl is None else as_of - ttl, as_of, gated=True
            )
            cursor.advance(as_of)

    sources = {s.batch_source or s for s in store.registry.select(features).by_source}
    run_concurrently(
        store.spark, *(partial(materialize_source, source) for source in sources)
    )


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    store_dir: str | None,
    as_of: datetime,
) -> DataFrame:
    """Return one feature row per entity requested from ``endpoint``; quarantine invalid requests."""
    store = open_store(spark, data_dir, store_dir)

    def parse_and_quarantine() -> DataFrame:
        parsed = parse_requests(
            REQUESTS.read(spark, data_dir), endpoint.path, endpoint.payload
        )
        store.quarantine(f"{endpoint.name}_requests").record(
            filter_invalid_requests(parsed), data_dir
        )
        return explode_entities(parsed).drop("requested_at")

    materialize = partial(ensure_online, store, endpoint.features, as_of)
    entities, _ = run_concurrently(spark, parse_and_quarantine, materialize)
    return store.online_features(entities, endpoint.features, as_of)


def online_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    features: Sequence[str] = (CHURN_SERVICE.name,),
) -> DataFrame:
    """Fetch online features for every known customer, as a batch scoring job would.

    ``features`` holds service or ``view:feature`` names. Expired and unknown values are null.
    """
    store = open_store(spark, data_dir, store_dir)
    ensure_online(store, features, as_of)
    customers = CUSTOMERS.read(spark, data_dir).select("customer_id")
    return store.online_features(customers, features, as_of)


def customer_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Serve all customer requests with five spending and three profile features.

    Returns one row per requested ID, with its index in the request. Unknown IDs and values expired
    at ``as_of`` yield nulls, and invalid requests are quarantined.
    """
    return answer_requests(spark, data_dir, CUSTOMER_ENDPOINT, store_dir, as_of)


def product_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Serve all product requests with seven catalog features.

    Returns one row per requested ID, with its index in the request. Unknown IDs and values expired
    at ``as_of`` yield nulls, and invalid requests are quarantined.
    """
    return answer_requests(spark, data_dir, PRODUCT_ENDPOINT, store_dir, as_of)


def fraud_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Serve all fraud requests with stored spending features and the payment's risk signals.

    The signals compare the requested amount with the customer's 30-day spending features. If those
    are missing, the scores are null and the flags are 0. Invalid requests are quarantined.
    """
    return answer_requests(spark, data_dir, FRAUD_ENDPOINT, store_dir, as_of).drop(
        "entity_index"
    )


def recommendation_service_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Serve batch requests for the recommendation service, zipping their ID lists by position.

    The n-th customer's profile is paired with the n-th product's catalog features, and a lookup
    miss on one does not affect the other. Invalid requests, including those with mismatched list
    lengths, are quarantined.
    """
    endpoint = batch_endpoint(RECOMMENDATION_SERVICE.name)
    return answer_requests(spark, data_dir, endpoint, store_dir, as_of)


def fraud_service_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Serve batch requests for the fraud service with all its stored and on-demand features.

    Each position in a request's parallel lists is one payment and yields one row. Invalid requests,
    including those missing a list that the service declares, are quarantined.
    """
    endpoint = batch_endpoint(FRAUD_SERVICE.name)
    return answer_requests(spark, data_dir, endpoint, store_dir, as_of).drop(
        "merchant_category"
    )


def lookup_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build one JSON response per product request, with entities in request order.

    A response contains ``features`` (one object per requested ID) and ``metadata``. Missing values
    are serialized as explicit nulls so that clients always receive the same fields.
    """
    results = product_lookup(spark, data_dir, store_dir=store_dir, as_of=as_of)
    columns = results.drop("request_id", "entity_index").columns
    return build_responses(results, columns, {"feature_view": CATALOG.name})


def request_validation(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Validate each request against its endpoint's schema and quarantine the invalid ones.

    The verdict is 'ok' or the first error found: unknown_endpoint, bad_json, bad_fields,
    uneven_lists or unknown_service. Types are not coerced, so a string amount is invalid.
    """
    validated = validate_requests(REQUESTS.read(spark, data_dir), PAYLOADS)
    store = FeatureStore(spark, REGISTRY, store_dir)
    store.quarantine("requests").record(filter_invalid_requests(validated), data_dir)
    return validated.select("request_id", "verdict", "num_entities")
