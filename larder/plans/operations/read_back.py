"""Read a store through its training and serving paths to show how a change affects both."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from larder.operators.joins import union_all
from larder.operators.retrieval import Provenance
from larder.shop.tables import CUSTOMERS, LABELS
from larder.store import FeatureStore


def train_and_serve(
    store: FeatureStore,
    data_dir: str,
    training_set_name: str,
    features: Sequence[str],
    provenance: Provenance,
    as_of: datetime,
) -> DataFrame:
    """Save a training set and return its union with all customers' online lookups at ``as_of``.

    Online lookup rows have a null ``label_id``.
    """
    labels = LABELS.read(store.spark, data_dir)
    spine = labels.select("label_id", "customer_id", "event_timestamp", "is_fraud")
    examples = store.historical_features(spine, features, provenance=provenance)
    saved_examples = store.training_set(training_set_name).replace(examples)
    customers = CUSTOMERS.read(store.spark, data_dir).select("customer_id")
    lookup_results = store.online_features(
        customers, features, as_of, provenance=provenance
    )
    return union_all([saved_examples, lookup_results])
