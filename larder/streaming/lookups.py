"""Enrich transaction and request streams with features and model scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnull, lit, sequence, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from larder.definitions import longest_ttl
from larder.functions.numbers import fill_null
from larder.functions.strict_json import last_member_wins
from larder.functions.times import period_number, shift_time, utc_date
from larder.models.forest import ForestSettings
from larder.operators.joins import all_not_null, salted_join, union_all
from larder.operators.requests import explode_entities, parse_requests
from larder.operators.retrieval import point_in_time_features
from larder.plans.models.fraud import deploy_model, score_customers
from larder.plans.serving.lookups import ensure_online
from larder.schemas import DOUBLE, LONG, STRING, schema
from larder.session import truncate_lineage, run_concurrently
from larder.shop import AS_OF
from larder.shop.endpoints import FRAUD_ENDPOINT
from larder.shop.tables import PUSHES, REQUESTS, TRANSACTIONS, open_store
from larder.shop.views import PUSH_REGISTRY, RISK
from larder.sources.dated import DatePartitionedTable
from larder.sources.folders import Folder
from larder.sources.tables import VersionedTable
from larder.store import FeatureStore
from larder.streaming.sinks import ResultTable, run_available_now, foreach_batch_writer

FRESH_LOOKUP_SCHEMA = StructType(
    [
        *schema(
            request_id=LONG, customer_id=STRING, transaction_amount=DOUBLE, push_id=LONG
        ),
        *RISK.schema,
    ]
)


def enrich_stream(
    stream_df: DataFrame, folder: Folder, enrich: Callable[[DataFrame], DataFrame]
) -> tuple[DataStreamWriter, VersionedTable]:
    """Return a writer that applies ``enrich`` to each batch, and the table it appends to.

    A stream-static join would pin the static side's files when the stream starts. Calling
    ``enrich`` per batch lets it see each refresh of the tables it reads. It is also called once
    on the streaming DataFrame, only to infer the output schema.
    """
    output_table = VersionedTable(folder / "output", enrich(stream_df).schema)
    return (
        foreach_batch_writer(
            stream_df,
            folder,
            lambda df, batch_id: output_table.append(enrich(df), batch_id),
        ),
        output_table,
    )


def stream_risk_enrichment(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Enrich each transaction with the customer's online spending features and risk signals.

    Every batch rereads the online table, so refreshes are visible immediately. Features are looked
    up at ``as_of``, regardless of the transaction's event time.
    """
    store = open_store(spark, data_dir, store_dir)
    ensure_online(store, FRAUD_ENDPOINT.features, as_of)

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        requests = batch_df.withColumn("transaction_amount", col("amount"))
        enriched_df = store.online_features(requests, FRAUD_ENDPOINT.features, as_of)
        return enriched_df.drop(*RISK.request.names)

    transactions = TRANSACTIONS.stream(spark, data_dir)
    payments = transactions.select(
        "transaction_id", "customer_id", "amount", "merchant_category"
    )
    writer, output_table = enrich_stream(
        payments, store.stream_folder("risk_enrichment"), enrich_batch
    )
    run_available_now(writer)
    return output_table.read()


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    max_depth: int = ForestSettings.max_depth,
    min_leaf_rows: int = ForestSettings.min_leaf_rows,
) -> DataFrame:
    """Score each transaction with the saved fraud model and its customer's online features.

    A model is trained only if the store has none yet, so a restart reuses the same model.
    """
    store = open_store(spark, data_dir, store_dir)
    settings = ForestSettings(max_depth=max_depth, min_leaf_rows=min_leaf_rows)
    model = deploy_model(store, data_dir, as_of, settings, retrain=False)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        if batch_df.isStreaming:
            return batch_df.withColumn("fraud_probability", lit(None).cast(DOUBLE))
        # The score depends only on the customer, so run inference once per customer.
        customer_counts = truncate_lineage(batch_df.groupBy("customer_id").count())
        scores = truncate_lineage(score_customers(customer_counts, store, model, as_of))
        # These join keys are null-safe and sort faster than a struct.
        join_keys = {
            "payer": fill_null("customer_id", ""),
            "anonymous": isnull("customer_id"),
        }
        customer_scores = scores.withColumns(join_keys).select(
            *join_keys, "count", "fraud_probability"
        )
        scored_df = salted_join(
            batch_df.withColumns(join_keys),
            customer_scores,
            list(join_keys),
            group_size="count",
        )
        return scored_df.select(*batch_df.columns, "fraud_probability")

    transactions = TRANSACTIONS.stream(spark, data_dir).select(
        "transaction_id", "customer_id"
    )
    writer, output_table = enrich_stream(
        transactions, store.stream_folder("fraud_scoring"), score_batch
    )
    run_available_now(writer)
    return output_table.read()


def join_requests_to_pushes(
    requests: DataFrame,
    pushes: DataFrame,
    store: FeatureStore,
    features: Sequence[str],
    folder: Folder,
    sink: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Join requests to pushes as of ``requested_at``, updating results when pushes arrive late.

    ``features`` must come from a single source and have a TTL. Both streams are stored in
    date-partitioned tables, and each batch reads only the partitions its rows can affect.
    """
    selection = store.registry.select(features)
    ((source, stored_features),) = selection.by_source.items()
    ttl = longest_ttl(view for view, _ in stored_features)
    push_table = DatePartitionedTable(
        folder / "pushes", store.offline(source).schema, source.event_time
    )
    request_table = DatePartitionedTable(
        folder / "requests", requests.schema, "requested_at", "request_date"
    )

    def find_affected_requests(new_pushes: DataFrame) -> DataFrame:
        valid_dates = sequence(
            utc_date(source.event_time), utc_date(shift_time(source.event_time, ttl))
        )
        days = [
            day
            for (day,) in new_pushes.select(explode(valid_dates)).distinct().collect()
        ]
        period = period_number(source.event_time, ttl)
        periods = explode(array(period, period + 1)).alias("period")
        key_periods = new_pushes.select(*source.keys, periods).distinct()
        prior_requests = request_table.on(days).select(
            *requests.columns, period_number("requested_at", ttl).alias("period")
        )
        return salted_join(
            prior_requests, key_periods, key_periods.columns, "left_semi"
        ).drop("period")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            new_requests, new_pushes = (
                batch_df.filter(col(side).isNotNull()).select(f"{side}.*")
                for side in batch_df.columns
            )
            affected_requests = find_affected_requests(new_pushes)
            run_concurrently(
                store.spark,
                lambda: push_table.append_new(
                    new_pushes, [*source.keys, *source.order]
                ),
                lambda: request_table.append_new(new_requests, requests.columns),
            )
            result_df = point_in_time_features(
                affected_requests.unionByName(new_requests),
                selection,
                {source: push_table.read},
                time="requested_at",
                provenance={source.sequence: (source, source.sequence)},
            )
            sink(result_df, batch_id)
        finally:
            batch_df.unpersist()

    valid_pushes = pushes.filter(all_not_null([*source.keys, source.event_time]))
    streams = {"request": requests, "push": valid_pushes}
    combined_df = union_all(
        [df.select(struct("*").alias(side)) for side, df in streams.items()]
    )
    return foreach_batch_writer(combined_df, folder, process_batch)


def stream_fresh_lookup(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run point-in-time lookups for streamed fraud requests against streamed pushes.

    Each request gets the risk signals from its customer's latest push in the preceding day. If
    that push arrives late, the result is updated. Returns the final result for each request.
    """
    store = FeatureStore(spark, PUSH_REGISTRY, store_dir)
    folder = store.stream_folder("fresh_lookup")
    results = ResultTable(folder / "answers", FRESH_LOOKUP_SCHEMA, ["request_id"])
    raw_requests = REQUESTS.stream(spark, data_dir)
    requests = explode_entities(
        parse_requests(raw_requests, FRAUD_ENDPOINT.path, FRAUD_ENDPOINT.payload)
    )
    pushes = PUSHES.stream(spark, data_dir)
    with last_member_wins(spark):
        run_available_now(
            join_requests_to_pushes(
                requests, pushes, store, RISK.refs(), folder, results.update
            )
        )
    return results.read()
