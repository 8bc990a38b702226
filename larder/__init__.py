"""A feature store for machine learning, built on Spark DataFrames and Structured Streaming."""

from larder.definitions import (
    Entity,
    FeatureService,
    FeatureSource,
    FeatureView,
    OnDemandView,
    Registry,
)
from larder.errors import DefinitionError, SchemaError
from larder.session import build_session
from larder.store import FeatureStore

__all__ = [
    "DefinitionError",
    "Entity",
    "FeatureService",
    "FeatureSource",
    "FeatureStore",
    "FeatureView",
    "OnDemandView",
    "Registry",
    "SchemaError",
    "build_session",
]
