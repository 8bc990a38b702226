"""Populate one feature store from a history import, a batch job and a stream, in any order.

The writers own disjoint sets of rows. The batch job owns the rows at its snapshot timestamps, the
import owns all other batch rows, and the stream owns the pushed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from larder.errors import DefinitionError
from larder.functions.times import HOUR, epoch_micros, micros, within
from larder.plans.operations.read_back import train_and_serve
from larder.shop import AS_OF
from larder.shop.features import customer_snapshot
from larder.shop.tables import (
    CUSTOMERS,
    HISTORIES,
    PUSHES,
    TRANSACTIONS,
    is_offline_push,
)
from larder.shop.views import (
    CUSTOMER_HISTORY,
    PROFILE,
    PUSH_REGISTRY,
    PUSHED_HISTORY,
    SPENDING,
)
from larder.store import FeatureStore
from larder.streaming.pushes import push_stream
from larder.streaming.sinks import run_available_now

_RUN_NAME = "shared_run"


@dataclass(frozen=True)
class SharedRun:
    """Writers for a run that takes a snapshot at ``as_of`` and loads other rows up to ``until``."""

    store: FeatureStore
    data_dir: str
    as_of: datetime
    until: datetime

    def import_history(self) -> None:
        """Append history rows whose customer and event time are not yet in the store."""
        history = HISTORIES[CUSTOMER_HISTORY].read(self.store.spark, self.data_dir)
        eligible_rows = history.filter(
            self._is_due() & ~self.is_snapshot("event_timestamp")
        )
        key_cols = [*CUSTOMER_HISTORY.keys, CUSTOMER_HISTORY.event_time]
        self.store.offline(CUSTOMER_HISTORY).append_new(
            eligible_rows, key_cols, once=False
        )
        if history.filter(~self._is_due()).isEmpty():
            self.store.imported(CUSTOMER_HISTORY).touch()

    def write_snapshot(self) -> None:
        """Compute the customer snapshot and overwrite all batch rows at its timestamp."""
        transactions = TRANSACTIONS.read(self.store.spark, self.data_dir)
        customers = CUSTOMERS.read(self.store.spark, self.data_dir)
        snapshot = customer_snapshot(transactions, customers, self.as_of)
        self.store.offline(CUSTOMER_HISTORY).replace_snapshot(snapshot, self.as_of)
        self.store.cursor(_RUN_NAME).advance(self.as_of)

    def take_pushes(self) -> None:
        """Stream new pushes to the online store and, depending on push mode, the offline store."""
        pushes = PUSHES.stream(self.store.spark, self.data_dir).filter(self._is_due())
        run_available_now(
            push_stream(
                pushes, self.store, PUSHED_HISTORY, is_offline_push(), _RUN_NAME
            )
        )

    def is_snapshot(self, time_col: str) -> Column:
        """Return whether ``time_col`` matches a snapshot written by this run or an earlier one."""
        return epoch_micros(time_col).isin(
            [micros(ts) for ts in self.store.cursor(_RUN_NAME).positions()]
        )

    def _is_due(self) -> Column:
        return within("event_timestamp", None, self.until)


WRITERS = {
    "history": SharedRun.import_history,
    "batch": SharedRun.write_snapshot,
    "push": SharedRun.take_pushes,
}


def shared_store_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    serve_after: timedelta = 6 * HOUR,
    writers: Sequence[str] = tuple(WRITERS),
) -> DataFrame:
    """Populate one store from history, a batch snapshot and pushes, then train and serve.

    The snapshot is taken at ``as_of`` and lookups are served ``serve_after`` later. Rows with a
    later event time are skipped, and skipped pushes are never reprocessed. Returns the purchase
    counts for every label and customer, and the ``writer`` of their spending row. The run is
    idempotent, and its result does not depend on the order of ``writers``.
    """
    if unknown := [name for name in writers if name not in WRITERS]:
        raise DefinitionError(
            f"unknown writer {unknown[0]!r}; there are: {', '.join(WRITERS)}"
        )
    store = FeatureStore(spark, PUSH_REGISTRY, store_dir)
    run = SharedRun(store, data_dir, as_of, as_of + serve_after)
    for name in writers:
        WRITERS[name](run)
    store.materialize(CUSTOMER_HISTORY, None, run.until, gated=True)

    features = [*SPENDING.refs(), *PROFILE.refs()]
    provenance = {
        "feature_timestamp": (PUSHED_HISTORY, PUSHED_HISTORY.event_time),
        "push_id": (PUSHED_HISTORY, PUSHED_HISTORY.sequence),
    }
    writer = (
        when(isnotnull("push_id"), "push")
        .when(run.is_snapshot("feature_timestamp"), "batch")
        .when(isnotnull("feature_timestamp"), "history")
    )
    return train_and_serve(
        store, data_dir, _RUN_NAME, features, provenance, run.until
    ).select(
        "label_id",
        "customer_id",
        writer.alias("writer"),
        "feature_timestamp",
        "total_transactions_30d",
        "total_orders",
    )
