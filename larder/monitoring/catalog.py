"""A searchable catalog that helps teams discover and reuse existing features."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_if, isnotnull, lit, lower

from larder.definitions import Feature, FeatureSource, Registry
from larder.functions.times import HOUR, not_expired
from larder.operators.joins import union_all
from larder.operators.reshape import aggregate_report
from larder.operators.retrieval import get_latest_rows

# Tags needed to identify a view's ownership and criticality.
REQUIRED_TAGS = ("team", "owner", "tier")

_SEARCH_FIELDS = (
    "feature_view",
    "feature_name",
    "entities",
    "services",
    "description",
    *REQUIRED_TAGS,
)


def describe_features(
    registry: Registry, histories: Mapping[FeatureSource, DataFrame], as_of: datetime
) -> DataFrame:
    """Return one row per stored feature with its metadata and completeness at ``as_of``.

    ``entity_count`` is the number of entities with any row up to ``as_of``. ``valid_count`` is the
    number whose latest row has a non-null, unexpired value for the feature.
    """
    reports = []
    for source, history_df in histories.items():
        report_rows = []
        for view in registry.views_of(source):
            is_unexpired = not_expired(source.event_time, as_of, view.ttl)
            for name in view.schema.names:
                metrics = {
                    "entity_count": count(lit(1)),
                    "valid_count": count_if(is_unexpired & isnotnull(name)),
                    "last_updated": F.max(source.event_time),
                }
                report_rows.append(
                    _feature_metadata(registry, Feature(view, name)) | metrics
                )
        reports.append(
            aggregate_report(get_latest_rows(history_df, source, as_of), report_rows)
        )
    return union_all(reports)


def search(catalog_df: DataFrame, keyword: str) -> DataFrame:
    """Find features with ``keyword`` in a name, tag or view description (case-insensitive)."""
    return catalog_df.filter(
        lower(concat_ws("\n", *_SEARCH_FIELDS)).contains(keyword.lower())
    )


def _feature_metadata(registry: Registry, feature: Feature) -> dict[str, object]:
    view = feature.view
    services = (
        name
        for name, service in registry.services.items()
        if view.name in service.views
    )
    return {
        "feature_view": view.name,
        "feature_name": feature.name,
        "data_type": view.schema[feature.name].dataType.simpleString(),
        "entities": ", ".join(entity.name for entity in view.source.entities),
        "ttl_hours": lit(None if view.ttl is None else view.ttl / HOUR).cast("double"),
        "online": view.online,
        "services": ", ".join(services),
        "description": view.description,
        **{tag: lit(view.tags.get(tag)).cast("string") for tag in REQUIRED_TAGS},
        "fully_tagged": all(tag in view.tags for tag in REQUIRED_TAGS),
    }
