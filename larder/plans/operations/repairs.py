"""Reconcile the online store with the offline store by repairing missing and stale rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from larder.monitoring.coverage import coverage
from larder.monitoring.differences import check_sync_status
from larder.operators.joins import union_all
from larder.operators.retrieval import get_latest_rows
from larder.session import truncate_lineage
from larder.shop import AS_OF
from larder.shop.tables import CUSTOMERS, open_store
from larder.shop.views import PUSH_REGISTRY, PUSHED_HISTORY, SPENDING

FINDINGS_REPORT = "repair_findings"
COVERAGE_REPORT = "repair_coverage"


def online_store_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    probe: str = "total_spend_30d",
) -> DataFrame:
    """Audit online spending features against the offline store and repair missing or stale rows.

    Use this to recover from lost online writes. Returns each customer's sync status and the online
    value of the ``probe`` feature before and after the repair. Rows marked 'ahead' are unchanged
    because they may be online-only pushes. Dates that failed their quality gate are not
    materialized. Findings are saved before the repair, and coverage of known customers after it.
    """
    store = open_store(spark, data_dir, store_dir, PUSH_REGISTRY)
    source = PUSHED_HISTORY
    customers = CUSTOMERS.read(spark, data_dir).select(*source.keys)

    def with_served_value(df: DataFrame, phase: str) -> DataFrame:
        lookup_results = store.online_features(df, SPENDING.refs(probe), as_of)
        return lookup_results.withColumnRenamed(probe, f"served_{phase}")

    expected_rows = truncate_lineage(
        get_latest_rows(store.servable_history(source, as_of), source, as_of)
    )
    sync_status = truncate_lineage(
        check_sync_status(store.served(source, as_of), expected_rows, customers, source)
    )
    findings = store.report(FINDINGS_REPORT).replace(
        with_served_value(sync_status, "before")
    )

    missing_or_stale = findings.filter(col("finding").isin("missing", "stale"))
    if not missing_or_stale.isEmpty():
        store.materialize(
            source,
            None,
            as_of,
            expected_rows.join(missing_or_stale, source.keys, "left_semi"),
        )

    repair_results = truncate_lineage(with_served_value(findings, "after"))
    known_customers = repair_results.join(customers, source.keys, "left_semi")
    coverage_reports = [
        coverage(known_customers, f"served_{phase}").withColumn("moment", lit(phase))
        for phase in ("before", "after")
    ]
    store.report(COVERAGE_REPORT).replace(union_all(coverage_reports))
    return repair_results
