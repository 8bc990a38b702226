"""The main pipeline: compute features, materialize them and build the training set.

Stages share data only through the store, so they can run in one process or in several, and an
interrupted run can resume from any stage.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from larder.definitions import FeatureSource
from larder.errors import DefinitionError
from larder.functions.numbers import fill_null
from larder.operators.joins import union_all
from larder.plans.refresh.materialization import LOOK_BACK
from larder.plans.training.sets import TRANSACTION_FEATURES
from larder.plans.training.spines import transaction_spine
from larder.session import run_concurrently
from larder.shop import AS_OF
from larder.shop.features import customer_snapshot, product_snapshot
from larder.shop.tables import CUSTOMERS, PRODUCTS, TRANSACTIONS, open_store
from larder.shop.views import CUSTOMER_HISTORY, PRODUCT_HISTORY
from larder.store import FeatureStore

TRAINING_SET = "transactions"

# Per source: its table name suffix in the run summary, and the probe feature to count and sum.
_SUMMARY_SPECS = {
    CUSTOMER_HISTORY: ("customers", "total_transactions_30d"),
    PRODUCT_HISTORY: ("products", "total_reviews"),
}


def compute(store: FeatureStore, data_dir: str, as_of: datetime) -> None:
    """Write the snapshots at ``as_of`` to the offline store. The first run imports any history."""
    spark = store.spark

    def build_snapshot(source: FeatureSource) -> DataFrame:
        if source == PRODUCT_HISTORY:
            return product_snapshot(PRODUCTS.read(spark, data_dir), as_of)
        transactions = TRANSACTIONS.read(spark, data_dir)
        return customer_snapshot(transactions, CUSTOMERS.read(spark, data_dir), as_of)

    def write_snapshot(source: FeatureSource) -> None:
        store.import_history(source)
        store.offline(source).replace_snapshot(build_snapshot(source), as_of)

    run_concurrently(
        spark, *(partial(write_snapshot, source) for source in _SUMMARY_SPECS)
    )


def materialize(store: FeatureStore, data_dir: str, as_of: datetime) -> None:
    """Refresh the online tables from the offline store."""
    tasks = (
        partial(store.materialize, source, as_of - LOOK_BACK, as_of)
        for source in _SUMMARY_SPECS
    )
    run_concurrently(store.spark, *tasks)


def training(store: FeatureStore, data_dir: str, as_of: datetime) -> None:
    """Save a training set of all transactions, with features from the offline store."""
    spine = transaction_spine(TRANSACTIONS.read(store.spark, data_dir))
    store.training_set(TRAINING_SET).replace(
        store.historical_features(spine, TRANSACTION_FEATURES)
    )


STAGES = {"compute": compute, "materialize": materialize, "training": training}


def staged_feature_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    stage: str = "all",
) -> DataFrame:
    """Run compute, materialize, training or all three, and summarize the stored tables."""
    if stage != "all" and stage not in STAGES:
        raise DefinitionError(
            f"unknown stage {stage!r}; there are: {', '.join(STAGES)}, all"
        )
    store = open_store(spark, data_dir, store_dir, needs_history=False)
    for name, run_stage in STAGES.items():
        if stage in (name, "all"):
            run_stage(store, data_dir, as_of)
    return _summary(store)


def _summary(store: FeatureStore) -> DataFrame:
    def summarize_table(name: str, df: DataFrame, source: FeatureSource) -> DataFrame:
        probe_col = _SUMMARY_SPECS[source][1]
        return df.agg(
            lit(name).alias("table_name"),
            count(lit(1)).alias("row_count"),
            count_distinct(*source.keys).alias("entity_count"),
            count(probe_col).alias("probe_count"),
            fill_null(F.sum(probe_col)).alias("probe_sum"),
        )

    summaries = []
    for source, (suffix, _) in _SUMMARY_SPECS.items():
        summaries.append(
            summarize_table(f"offline_{suffix}", store.offline(source).read(), source)
        )
        summaries.append(
            summarize_table(f"online_{suffix}", store.online(source).read(), source)
        )
    training_set = store.training_set(TRAINING_SET)
    if training_set.exists():
        summaries.append(
            summarize_table("training_set", training_set.read(), CUSTOMER_HISTORY)
        )
    return union_all(summaries)
