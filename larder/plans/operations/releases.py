"""Rebuild feature history in staging, validate it and publish it to production."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from larder.definitions import FeatureSource
from larder.functions.times import DAY, as_utc, is_midnight, midnight
from larder.monitoring.differences import compare_histories
from larder.operators.daily import approx_snapshot_rows
from larder.operators.joins import all_not_null
from larder.operators.latest import drop_superseded
from larder.plans.features.snapshots import BACKFILL_DAYS
from larder.plans.refresh.gated import DELIVERY_ORDER
from larder.quality.rules import Rule
from larder.quality.validation import validate, with_verdict
from larder.session import scaled_shuffle_partitions, run_concurrently
from larder.shop import AS_OF
from larder.shop.features import PURCHASE_AGGREGATION, daily_customer_snapshots
from larder.shop.rules import AMOUNT_RANGE, GATES
from larder.shop.tables import CUSTOMERS, TRANSACTIONS
from larder.shop.views import CUSTOMER_HISTORY, PUSH_REGISTRY
from larder.sources.folders import Folder
from larder.store import FeatureStore

logger = logging.getLogger(__name__)

COMPARED_FEATURES = (
    "total_transactions_30d",
    "total_spend_30d",
    "total_orders",
    "lifetime_value",
)
# Values are stored to four decimal places, so differences below this may be rounding error.
TOLERANCE = 0.0005


class Release:
    """A staged replacement of a source's midnight snapshots from ``first`` to ``last``.

    State is persisted in the store, so another process can resume an interrupted release.
    """

    def __init__(
        self, store: FeatureStore, source: FeatureSource, first: date, last: date
    ) -> None:
        self.store = store
        self.source = source
        self.first = first
        self.last = last
        self.name = f"{source.name}_{first}_{last}"
        self.staging = store.staging(source, self.name)
        self.comparison = store.report(f"comparison_{self.name}")
        self.verdict = store.report(f"gate_{self.name}")

    def in_production(self) -> DataFrame:
        """Return the production rows that this release replaces."""
        history = self.store.offline(self.source).read(
            midnight(self.first), midnight(self.last)
        )
        return history.filter(is_midnight(self.source.event_time))

    def stage(self, snapshots: DataFrame, rows_per_date: int = 0) -> None:
        """Write the new snapshots to the staging table."""
        self.staging.replace_all(snapshots, rows_per_date)

    def compare(self, features: Sequence[str], tolerance: float) -> None:
        """Compare the staged snapshots with production and save the report."""
        histories = self.in_production(), self.staging.read()
        self.comparison.replace(
            compare_histories(
                *histories, self.source, features, self.first, self.last, tolerance
            )
        )

    def passes(self, rules: Sequence[Rule]) -> bool:
        """Return whether the staged rows pass validation, saving overall and per-rule results."""
        report = with_verdict(validate(self.staging.read(), rules))
        return self.verdict.replace(report).first()["suite_success"]

    def publish(self) -> None:
        """Promote the staged snapshots to production and materialize them. Idempotent."""
        self._mark("releasing").touch()
        staged = self.staging.read()
        num_days = (self.last - self.first).days + 1
        self.put_in_production(
            staged.drop(*self._not_staged()), staged.count() // max(num_days, 1)
        )
        self._mark("released").touch()

    def was_interrupted(self) -> bool:
        """Return whether ``publish`` started but did not finish for the current staged version."""
        started = self.staging.exists() and self._mark("releasing").exists()
        return started and not self._mark("released").exists()

    def put_in_production(self, snapshots: DataFrame, rows_per_date: int = 0) -> None:
        """Overwrite and rematerialize the date range's production snapshots without validation."""
        history = self.store.offline(self.source)
        history.replace_midnights(snapshots, self.first, self.last, rows_per_date)
        is_replaced = is_midnight(self.source.event_time)
        self.store.rematerialize(
            self.source, midnight(self.first), midnight(self.last), is_replaced
        )

    def _not_staged(self) -> list[str]:
        """Return the added features that are all null in staging and keep their stored values."""
        staged = self.staging.read()
        return [
            name
            for name in self.staging.optional
            if staged.filter(isnotnull(name)).isEmpty()
        ]

    def _mark(self, step: str) -> Folder:
        return self.store.mark(
            f"{step}_{self.name}_{self.staging.versions.finished()[-1].name}"
        )


def corrected_transactions(transactions: DataFrame) -> DataFrame:
    """Drop incomplete rows and out-of-range amounts, then keep the latest row per transaction."""
    is_complete = all_not_null(
        ["transaction_id", "customer_id", "amount", "event_timestamp"]
    )
    is_valid = is_complete & col("amount").between(*AMOUNT_RANGE)
    return drop_superseded(
        transactions.filter(is_valid), ["transaction_id"], DELIVERY_ORDER
    )


def corrected_backfill_release(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    days_back: int = BACKFILL_DAYS,
    features: Sequence[str] = COMPARED_FEATURES,
    tolerance: float = TOLERANCE,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill customer snapshots from corrected transactions, then compare, validate and publish.

    Returns the differences from production per date and feature. Nothing is published if the
    quality gate fails or ``dry_run`` is set. An interrupted release resumes from staging and keeps
    its original report. A store with no snapshots in the range is first seeded from the raw
    transactions, so that the report shows the effect of the correction.
    """
    end_date = as_utc(as_of).date()
    start_date = end_date - days_back * DAY
    release = Release(
        FeatureStore(spark, PUSH_REGISTRY, store_dir),
        CUSTOMER_HISTORY,
        start_date,
        end_date,
    )
    gate_passed = release.was_interrupted()
    if not gate_passed:
        rows_per_date = approx_snapshot_rows(
            TRANSACTIONS.read(spark, data_dir),
            PURCHASE_AGGREGATION,
            start_date,
            end_date,
        )
        run_comparison = partial(release.compare, features, tolerance)
        run_validation = partial(release.passes, GATES[CUSTOMER_HISTORY])
        # Snapshot rows are generated after the last shuffle, so Spark cannot size tasks for them.
        with scaled_shuffle_partitions(spark, rows_per_date * (days_back + 1)):
            _rebuild(release, data_dir, as_of, rows_per_date)
            _, gate_passed = run_concurrently(spark, run_comparison, run_validation)
    if not gate_passed:
        logger.warning("%s failed its quality gate and stays in staging", release.name)
    elif not dry_run:
        release.publish()
    return release.comparison.read().drop("added_count")


def _rebuild(
    release: Release, data_dir: str, as_of: datetime, rows_per_date: int
) -> None:
    spark = release.store.spark
    transactions = TRANSACTIONS.read(spark, data_dir)
    customers = CUSTOMERS.read(spark, data_dir)

    def build_snapshots(df: DataFrame) -> DataFrame:
        return daily_customer_snapshots(
            df, customers, release.first, release.last, as_of
        )

    steps = [
        lambda: release.stage(
            build_snapshots(corrected_transactions(transactions)), rows_per_date
        )
    ]
    if not release.comparison.exists() and release.in_production().isEmpty():
        steps.append(
            lambda: release.put_in_production(
                build_snapshots(transactions), rows_per_date
            )
        )
    run_concurrently(spark, *steps)
