"""Validation suites for raw transactions and stored customer features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.quality.rules import Rule, Unique
from larder.quality.validation import (
    report_statistics,
    snapshot_verdicts,
    validate,
    violations,
    with_verdict,
)
from larder.shop import AS_OF, CHECKED_AT
from larder.shop.features import customer_snapshot
from larder.shop.rules import (
    CUSTOMER_SMOKE_CHECK,
    CUSTOMER_WARNINGS,
    GATES,
    RAW_TRANSACTION_SUITE,
    TRANSACTION_FAULTS,
    customer_feature_rules,
)
from larder.shop.tables import CUSTOMERS, TRANSACTIONS, read_history
from larder.shop.views import CUSTOMER_HISTORY


def raw_transaction_suite(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = RAW_TRANSACTION_SUITE
) -> DataFrame:
    """Validate raw transactions against ``rules`` and report per-rule and overall results.

    The default rules cover required columns, nulls, amount range, ID uniqueness, customer ID format
    and allowed categories. A rule on a missing column fails instead of raising.
    """
    transactions = TRANSACTIONS.read(spark, data_dir, allow_missing=True)
    return with_verdict(validate(transactions, rules)).select(
        "rule_name",
        "column_name",
        "checked_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
        "suite_success",
    )


def customer_feature_suite(
    spark: SparkSession, data_dir: str, *, as_of: datetime = CHECKED_AT
) -> DataFrame:
    """Check stored customer features for range, consistency, freshness and distribution.

    Row-level rules report a violation count, and aggregate rules report the observed value. The
    latest row must be at most a day before ``as_of`` and at most an hour after it.
    """
    history = read_history(spark, data_dir, CUSTOMER_HISTORY, allow_missing=True)
    return with_verdict(validate(history, customer_feature_rules(as_of))).select(
        "rule_name",
        "column_name",
        "unexpected_count",
        "observed_value",
        "success",
        "suite_success",
    )


def raw_transaction_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw transaction and violated rule, for debugging a failed validation.

    Each row has all input columns plus the rule name. Every occurrence of a duplicate ID is listed,
    including the first.
    """
    rules = {**TRANSACTION_FAULTS, "repeated_id": Unique("transaction_id")}
    return violations(TRANSACTIONS.read(spark, data_dir), rules)


def snapshot_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign PASS, WARN or FAIL to each daily customer snapshot, including missing snapshots.

    A date fails if it has a negative count or spend, or no spend at all. It gets a warning if its
    minimum, mean and maximum are inconsistent or a standard deviation is negative.
    """
    verdicts = snapshot_verdicts(
        read_history(spark, data_dir, CUSTOMER_HISTORY),
        CUSTOMER_HISTORY.event_time,
        [*GATES[CUSTOMER_HISTORY], *CUSTOMER_WARNINGS],
        CUSTOMER_SMOKE_CHECK,
    )
    return verdicts.withColumnRenamed("smoke_value", "min_total_spend")


def feature_smoke_check(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute and validate customer features without storing them, and summarize the results.

    Fails on an empty table as well as on quality gate violations, so it suits a deployment check.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    customers = CUSTOMERS.read(spark, data_dir)
    rules = [CUSTOMER_SMOKE_CHECK, *GATES[CUSTOMER_HISTORY], *CUSTOMER_WARNINGS]
    return report_statistics(
        validate(customer_snapshot(transactions, customers, as_of), rules)
    )
