"""Spines: the entity keys and timestamps that features are joined to in a training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.operators import sampling
from larder.shop import SEED
from larder.shop.tables import LABELS, TRANSACTIONS

TEST_FRACTION = 0.2


def transaction_spine(transactions: DataFrame) -> DataFrame:
    """Select the ID, customer ID and event timestamp of every transaction."""
    return transactions.select("transaction_id", "customer_id", "event_timestamp")


def filter_decided_labels(labels: DataFrame) -> DataFrame:
    """Keep only payments labelled as fraud (1) or not fraud (0)."""
    return labels.filter(col("is_fraud").isin(0, 1))


def spine_limit(spark: SparkSession, data_dir: str, *, count: int = 5_000) -> DataFrame:
    """Return a small, deterministic spine of the first ``count`` transactions by ID.

    Useful for testing feature retrieval. Use ``spine_sample`` for a representative sample.
    """
    return sampling.first_rows(
        transaction_spine(TRANSACTIONS.read(spark, data_dir)), count
    )


def spine_sample(
    spark: SparkSession, data_dir: str, *, count: int = 2_000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of exactly ``count`` transactions as a spine.

    Every row, including each duplicate, is equally likely to be selected. The sample depends only
    on the data and the seed, not on row order or file layout.
    """
    return sampling.exact_sample(
        transaction_spine(TRANSACTIONS.read(spark, data_dir)), count, seed
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled events into train and test sets, preserving class proportions.

    Fraud is rare, so a simple random split could leave too few fraud cases in the test set. Null
    labels are dropped, and the same labels and seed always produce the same split.
    """
    labels = (
        LABELS.read(spark, data_dir)
        .select("label_id", "is_fraud")
        .dropna(subset="is_fraud")
    )
    return sampling.stratified_split(
        labels, "is_fraud", ["label_id"], test_fraction, seed
    )
