"""Test how labelled examples are partitioned and sorted for random forest scoring."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from larder.plans.models import fraud
from larder.shop import AS_OF
from larder.shop.views import REGISTRY
from larder.store import FeatureStore


@pytest.fixture
def scored(spark, monkeypatch):
    """Capture the DataFrames passed to a stub model. All test rows start in one partition."""
    captured_dfs = []

    def score(df, output_col):
        captured_dfs.append(df)
        return df.withColumn(output_col, lit(0.0))

    examples_df = spark.range(5_000, numPartitions=5).select(
        col("id").alias("label_id"),
        (col("id") % 2).alias("is_fraud"),
        when(col("id") < 1_000, "test").otherwise("train").alias("split"),
        *((col("id") % 7).alias(name) for name in fraud.INPUTS.numbers),
    )
    training_result = SimpleNamespace(score=score), examples_df
    monkeypatch.setattr(fraud, "_train_with_holdout", lambda *args: training_result)
    return captured_dfs


def test_held_out_rows_are_scored_on_all_cores(spark, scored):
    report_df = fraud.fraud_model_report(spark, "")
    assert report_df.filter("row_name = 'accuracy'").first()["support"] == 1_000
    num_partitions = scored[0].select(spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_scoring_input_is_sorted_by_features_within_partitions(spark, scored):
    assert fraud.fraud_model_training(spark, "").count() == 5_000
    rows = scored[0].select(spark_partition_id(), *fraud.INPUTS.numbers).collect()
    assert rows == sorted(rows)


def test_single_partition_customers_are_scored_on_all_cores(spark):
    model = SimpleNamespace(
        score=lambda df, output_col: df.withColumn(output_col, spark_partition_id())
    )
    customers_df = spark.range(5_000, numPartitions=1).selectExpr(
        "string(id) AS customer_id"
    )
    scored_df = fraud.score_customers(
        customers_df, FeatureStore(spark, REGISTRY), model, AS_OF
    )
    partition_sizes = [
        count for _, count in scored_df.groupBy("fraud_probability").count().collect()
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert sum(partition_sizes) == 5_000
