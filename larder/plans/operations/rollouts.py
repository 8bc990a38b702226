"""Roll out a new feature to a live feature store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc

from larder.operators.joins import filter_by_keys
from larder.operators.latest import top_per_group
from larder.plans.features.snapshots import add_weekly_spend
from larder.plans.operations.read_back import train_and_serve
from larder.session import truncate_lineage
from larder.shop import AS_OF
from larder.shop.features import WEEKLY_SPEND
from larder.shop.tables import HISTORIES, TRANSACTIONS
from larder.shop.views import CUSTOMER_HISTORY, REGISTRY, SPENDING
from larder.store import FeatureStore


def added_feature_rollout(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Roll out ``total_spend_7d`` for training and serving, preserving it across restatements.

    Upserts and materializes the original version of each history row, then adds the feature to the
    spending view. Restated rows are upserted last; they lack the feature, so its stored values are
    preserved. Every step is idempotent.

    Returns the 30-day and 7-day spend for each label at its event time and for each customer as
    served at ``as_of``, along with the timestamp of the source feature row.
    """
    store = FeatureStore(spark, REGISTRY, store_dir)
    source = CUSTOMER_HISTORY
    key_columns = [*source.keys, source.event_time]
    created_column = source.created_time

    def upsert_and_materialize(df: DataFrame) -> None:
        store.offline(source).upsert(df, key_columns, [created_column])
        store.materialize(source, None, as_of, gated=True)

    raw_history = HISTORIES[source].read(spark, data_dir)
    earliest_rows = top_per_group(
        raw_history, key_columns, [asc(created_column)], 1, "place"
    )
    original_rows = truncate_lineage(earliest_rows.drop("place"))
    restated_rows = filter_by_keys(
        raw_history, original_rows.select(*key_columns, created_column), "left_anti"
    )

    upsert_and_materialize(original_rows)
    add_weekly_spend(store, TRANSACTIONS.read(spark, data_dir))
    upsert_and_materialize(truncate_lineage(restated_rows))
    store.imported(source).touch()

    spend_features = "total_spend_30d", WEEKLY_SPEND
    provenance = {"feature_timestamp": (source, source.event_time)}
    results = train_and_serve(
        store, data_dir, "rollout", SPENDING.refs(*spend_features), provenance, as_of
    )
    return results.select("label_id", "customer_id", *provenance, *spend_features)
