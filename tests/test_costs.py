"""Test that jobs avoid excess reads and shuffles, using row counts from Spark's stage metrics."""

from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    timestamp_add,
    when,
)

from larder.functions.times import DAY, as_timestamp
from larder.operators.as_of import History, as_of_join
from larder.operators.sampling import exact_sample
from larder.plans.features.aggregates import event_time_features
from larder.plans.refresh.incremental import transactions_upsert
from larder.settings import MAX_BROADCAST_BYTES
from larder.shop import AS_OF
from larder.shop.tables import HISTORIES, TRANSACTIONS
from larder.shop.views import CUSTOMER_HISTORY
from larder.streaming import lookups
from larder.streaming.features import stream_trailing_features
from tests.support import (
    append_input_file,
    make_feature_row,
    make_transaction,
    collect_sorted_tuples,
)

NUM_ROWS = 100_000
NEW_TRANSACTIONS = [
    (f"T{i}", f"C{i:05d}", "P1", 2.0, "food", AS_OF, AS_OF + DAY) for i in range(1, 11)
]


@pytest.fixture
def measured(spark, settings):
    """Return a context manager that counts rows read and shuffled, with auto-broadcast disabled."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id():
        return spark_context.dagScheduler().nextStageId()

    @contextmanager
    def capture_metrics():
        metrics = SimpleNamespace()
        first_stage_id = get_next_stage_id()
        with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
        spark_context.listenerBus().waitUntilEmpty()
        stages = [
            spark_context.statusStore().lastStageAttempt(i)
            for i in range(first_stage_id, get_next_stage_id())
        ]
        metrics.read = sum(stage.inputRecords() for stage in stages)
        metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)

    return capture_metrics


@pytest.fixture
def shop(spark, tmp_path):
    """Create a skewed data directory: one customer has 1,000 transactions, the rest 20 each."""
    row_id = col("id")
    event_time = timestamp_add("SECOND", -row_id, as_timestamp(AS_OF))
    spark.range(NUM_ROWS, numPartitions=2).select(
        format_string("T%d", row_id),
        format_string("C%05d", when(row_id % 100 == 0, 0).otherwise(row_id % 5000)),
        *map(lit, ("P1", 1.0, "food", event_time, event_time)),
    ).toDF(*TRANSACTIONS.schema.names).write.parquet(TRANSACTIONS.path(tmp_path))
    return tmp_path


def write_to_noop_sink(df):
    df.write.format("noop").mode("overwrite").save()


def test_small_batch_reads_small_fraction_of_stored_events(spark, shop, measured):
    stream_trailing_features(spark, str(shop), store_dir=str(shop))
    append_input_file(shop, TRANSACTIONS, NEW_TRANSACTIONS)
    with measured() as metrics:
        features_df = stream_trailing_features(spark, str(shop), store_dir=str(shop))
    assert features_df.filter("total_spend_30d = 22").count() == 10
    assert metrics.read < NUM_ROWS / 10


def test_upsert_above_broadcast_limit_avoids_shuffling_target_table(
    spark, shop, settings, measured
):
    transactions_upsert(spark, str(shop), store_dir=str(shop), cutoffs=[])
    append_input_file(shop / "next", TRANSACTIONS, NEW_TRANSACTIONS)
    with settings({MAX_BROADCAST_BYTES.key: "200"}), measured() as metrics:
        merged_df = transactions_upsert(
            spark, str(shop / "next"), store_dir=str(shop), cutoffs=[]
        )
        assert merged_df.agg(F.sum("amount")).first()[0] == NUM_ROWS + 10
    assert metrics.shuffled < NUM_ROWS / 20


def test_event_time_features_scan_input_twice(spark, shop, measured):
    with measured() as metrics:
        features_df = event_time_features(spark, str(shop))
    assert metrics.read < 2.1 * NUM_ROWS
    assert not any(TRANSACTIONS.name in path for path in features_df.inputFiles())


def test_as_of_join_scans_each_side_twice(spark, shop, measured):
    transactions_df = TRANSACTIONS.read(spark, str(shop))
    with measured() as metrics:
        write_to_noop_sink(
            as_of_join(
                transactions_df, History(transactions_df, ["customer_id"], "match")
            )
        )
    assert metrics.read == 4 * NUM_ROWS


def test_exact_sample_shuffles_small_multiple_of_sample_size(spark, measured):
    sample_df = exact_sample(spark.range(2_000_000, numPartitions=2), 2000, seed=1)
    with measured() as metrics:
        assert len(set(sample_df.collect())) == 2000
    assert metrics.shuffled < 10 * 2000


def test_stream_scoring_scans_batch_twice(
    spark, shop, measured, any_slicing, monkeypatch
):
    def score_by_id_length(df, output_col):
        return df.withColumn(output_col, coalesce(length("customer_id") / 10, lit(1.0)))

    def deploy_stub_model(store, *args, **kwargs):
        store.materialize(CUSTOMER_HISTORY, None, AS_OF)
        return SimpleNamespace(score=score_by_id_length)

    monkeypatch.setattr(lookups, "deploy_model", deploy_stub_model)
    append_input_file(
        shop, HISTORIES[CUSTOMER_HISTORY], [make_feature_row("C00001", AS_OF, 5.0)]
    )
    append_input_file(
        shop,
        TRANSACTIONS,
        [
            make_transaction(1, customer_id, 1.0, AS_OF)
            for customer_id in (None, None, "")
        ],
    )
    with measured() as metrics:
        scored_df = lookups.stream_fraud_scoring(spark, str(shop))
    assert metrics.read < 2.5 * NUM_ROWS
    assert collect_sorted_tuples(scored_df.groupBy("fraud_probability").count()) == [
        (0, 1),
        (0.6, NUM_ROWS),
        (1, 2),
    ]
