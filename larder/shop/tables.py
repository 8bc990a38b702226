"""The shop's input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from larder.definitions import FeatureSource
from larder.operators.joins import union_all
from larder.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP, extend, schema
from larder.shop.views import (
    CUSTOMER_HISTORY,
    PUSH_REGISTRY,
    PUSHED_HISTORY,
    REGISTRY,
    SPENDING,
)
from larder.sources.files import InputTable
from larder.sources.folders import Folder
from larder.store import FeatureStore

TRANSACTIONS = InputTable(
    "raw_transactions",
    schema(
        transaction_id=STRING,
        customer_id=STRING,
        product_id=STRING,
        amount=DOUBLE,
        merchant_category=STRING,
        event_timestamp=TIMESTAMP,
        created_timestamp=TIMESTAMP,
    ),
)

CUSTOMERS = InputTable(
    "raw_customers", schema(customer_id=STRING, signup_date=TIMESTAMP, segment=STRING)
)

PRODUCTS = InputTable(
    "raw_products",
    schema(
        product_id=STRING,
        product_name=STRING,
        category=STRING,
        base_price=DOUBLE,
        launch_date=TIMESTAMP,
        avg_rating=DOUBLE,
        total_reviews=LONG,
        stock_level=LONG,
    ),
)

LABELS = InputTable(
    "label_events",
    schema(
        label_id=LONG,
        customer_id=STRING,
        product_id=STRING,
        event_timestamp=TIMESTAMP,
        transaction_amount=DOUBLE,
        merchant_category=STRING,
        is_fraud=LONG,
    ),
)

PUSHES = InputTable(
    "feature_pushes", extend(PUSHED_HISTORY.schema_with([SPENDING]), push_mode=STRING)
)

REQUESTS = InputTable(
    "feature_requests",
    schema(request_id=LONG, requested_at=TIMESTAMP, endpoint=STRING, payload=STRING),
    spread_by="request_id",
)

SERVER_LOG = InputTable(
    "server_log",
    schema(
        log_id=LONG,
        logged_at=TIMESTAMP,
        http_method=STRING,
        endpoint=STRING,
        status_code=INT,
        duration_seconds=DOUBLE,
        num_entities=INT,
        includes_on_demand=BOOLEAN,
        error_type=STRING,
        fetches=ArrayType(schema(feature_view=STRING, duration_seconds=DOUBLE)),
    ),
)

HISTORIES = {
    source: InputTable(source.name, source.schema_with(REGISTRY.views_of(source)))
    for source in REGISTRY.sources
}


def open_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    registry: Registry = REGISTRY,
    *,
    needs_history: bool = True,
) -> FeatureStore:
    """Open the feature store used by training, serving and health checks.

    The store includes the feature histories in ``data_dir``, and any ingested pushes are treated as
    spending feature rows. With ``needs_history``, reading a source that has neither an input table
    nor stored rows is an error.
    """

    def load_base_history(source: FeatureSource) -> DataFrame | None:
        if source not in HISTORIES:
            return None
        is_same_dir = store.root.address() == Folder(spark, str(data_dir)).address()
        if (
            not is_same_dir
            and FeatureStore(spark, REGISTRY, data_dir).offline(source).exists()
        ):
            return read_history(spark, data_dir, source)
        if needs_history or HISTORIES[source].exists(spark, data_dir):
            return _read_input_history(store, data_dir, source)
        return None

    store = FeatureStore(spark, registry, store_dir, load_base_history)
    if store_dir and store.online(PUSHED_HISTORY).exists():
        push_registry = registry.with_view(PUSH_REGISTRY.views[SPENDING.name])
        return FeatureStore(spark, push_registry, store_dir, load_base_history)
    return store


def read_history(
    spark: SparkSession,
    data_dir: str,
    source: FeatureSource,
    *,
    allow_missing: bool = False,
) -> DataFrame:
    """Read a source's batch history: the input table, plus stored rows if ``data_dir`` is a store.

    This lets jobs that use one folder for both input data and the store read each other's output.
    """

    def load_base_history(source: FeatureSource) -> DataFrame | None:
        return _read_input_history(store, data_dir, source, allow_missing=allow_missing)

    store = FeatureStore(spark, REGISTRY, data_dir, load_base_history)
    return store.history(source)


def _read_input_history(
    store: FeatureStore,
    data_dir: str,
    source: FeatureSource,
    *,
    allow_missing: bool = False,
) -> DataFrame | None:
    """Read the input history table, or return None if it is missing but the store has offline rows."""
    table = HISTORIES[source]
    if not table.exists(store.spark, data_dir) and store.offline(source).exists():
        return None
    return table.read(store.spark, data_dir, allow_missing=allow_missing)


def read_histories(
    spark: SparkSession, data_dir: str, sources: Iterable[FeatureSource]
) -> dict[FeatureSource, DataFrame]:
    """Read the feature history of each source."""
    return {source: read_history(spark, data_dir, source) for source in sources}


def is_offline_push() -> Column:
    """Return a predicate matching pushes that should also be written to the offline history."""
    return col("push_mode") == "ONLINE_AND_OFFLINE"


def history_as_pushes(
    spark: SparkSession, data_dir: str, *pushes: DataFrame
) -> DataFrame:
    """Union the batch spending history with any ``pushes``, giving batch rows a null ``push_id``."""
    batch_df = read_history(spark, data_dir, CUSTOMER_HISTORY)
    combined_df = union_all(
        [batch_df.withColumn("push_id", lit(None).cast(LONG)), *pushes]
    )
    return combined_df.select(PUSHED_HISTORY.schema_with([SPENDING]).names)
