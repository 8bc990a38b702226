"""Feature catalog and usage reports, for finding features to reuse or safely deprecate."""

from __future__ import annotations

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, when

from larder.definitions import Feature, FeatureSelection
from larder.functions.numbers import fill_null
from larder.monitoring.catalog import describe_features, search
from larder.operators.joins import union_all
from larder.operators.requests import parse_requests
from larder.operators.reshape import aggregate_report
from larder.shop import AS_OF
from larder.shop.endpoints import ENDPOINTS
from larder.shop.tables import REQUESTS, read_histories
from larder.shop.views import REGISTRY
from larder.store import FeatureStore


def feature_catalog(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, keyword: str = ""
) -> DataFrame:
    """List or search the stored features, with their owners and entity counts.

    The counts show whether a feature is maintained well enough to depend on. ``keyword`` is matched
    against names, entities, services, tags and descriptions.
    """
    registry = FeatureStore(spark, REGISTRY, data_dir).registry
    histories = read_histories(spark, data_dir, registry.sources)
    return search(describe_features(registry, histories, as_of), keyword)


def _required_features(selection: FeatureSelection) -> set[Feature]:
    return {*selection.features, *chain(*selection.on_demand.values())}


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dependent services, requests and lookups for each registered feature.

    A stored feature's counts include its indirect use as an input to on-demand features.
    """
    requests = REQUESTS.read(spark, data_dir)
    request_sizes = [
        parse_requests(requests, endpoint.path, endpoint.payload).select(
            lit(endpoint.name).alias("reader"), array_size("entities").alias("lookups")
        )
        for endpoint in ENDPOINTS
    ]
    service_features = [
        _required_features(REGISTRY.select(name)) for name in REGISTRY.services
    ]
    endpoint_features = {
        endpoint.name: _required_features(REGISTRY.select(endpoint.features))
        for endpoint in ENDPOINTS
    }

    report_rows = []
    for view in REGISTRY.views.values():
        for feature in REGISTRY.select(view.refs()).features:
            reads_feature = col("reader").isin(
                [
                    name
                    for name in endpoint_features
                    if feature in endpoint_features[name]
                ]
            )
            lookups = when(reads_feature, col("lookups"))
            report_rows.append(
                {
                    "feature_view": view.name,
                    "feature_name": feature.name,
                    "service_count": sum(
                        feature in required for required in service_features
                    ),
                    "request_count": count(lookups),
                    "lookup_count": fill_null(F.sum(lookups)),
                }
            )
    return aggregate_report(union_all(request_sizes), report_rows)
