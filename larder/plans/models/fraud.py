"""Feature preparation, training, evaluation and scoring for the fraud classifier."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.numbers import flag, fill_null
from larder.functions.times import not_expired
from larder.models.evaluation import area_under_roc, classification_report
from larder.models.forest import ForestModel, ForestSettings
from larder.models.matrix import ModelInputs
from larder.operators.reshape import unpivot_features
from larder.operators.sampling import stratified_split
from larder.plans.serving.lookups import ensure_online
from larder.plans.training.sets import FRAUD_MODEL_FEATURES, with_historical_features
from larder.plans.training.spines import TEST_FRACTION, filter_decided_labels
from larder.session import truncate_lineage, run_concurrently
from larder.shop import AS_OF, SEED
from larder.shop.tables import CUSTOMERS, LABELS, open_store
from larder.shop.views import FRAUD_SERVICE, REGISTRY, RISK, SPENDING
from larder.sources.versions import VersionLog
from larder.store import FeatureStore

_SEGMENT = "customer_segment"
INPUTS = ModelInputs(
    numbers=tuple(
        name for name in REGISTRY.select(FRAUD_MODEL_FEATURES).names if name != _SEGMENT
    ),
    category=_SEGMENT,
)
# Payments with a fraud probability above this threshold are classified as fraud.
DECISION_THRESHOLD = 0.5


def _labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join decided labels to point-in-time features, truncating lineage to avoid recomputation."""
    spine = filter_decided_labels(LABELS.read(spark, data_dir))
    examples = with_historical_features(spine, data_dir, FRAUD_MODEL_FEATURES)
    return truncate_lineage(
        examples.select("label_id", "is_fraud", *INPUTS.numbers, INPUTS.category)
    )


def _train_with_holdout(
    spark: SparkSession, data_dir: str, max_depth: int, min_leaf_rows: int
) -> tuple[ForestModel, DataFrame]:
    """Train on the 'train' split and return the model and all examples with a ``split`` column."""
    examples = _labelled_examples(spark, data_dir)
    split_examples = truncate_lineage(
        stratified_split(examples, "is_fraud", ["label_id"], TEST_FRACTION, SEED)
    )
    training_rows = split_examples.filter(col("split") == "train")
    settings = ForestSettings(max_depth=max_depth, min_leaf_rows=min_leaf_rows)
    return (
        ForestModel.train(training_rows, INPUTS, "is_fraud", "label_id", settings),
        split_examples,
    )


def deploy_model(
    store: FeatureStore,
    data_dir: str,
    as_of: datetime,
    settings: ForestSettings,
    *,
    retrain: bool = True,
) -> ForestModel:
    """Train on all decided labels, save the model and materialize its input features.

    Returns the model reloaded from storage. If ``retrain`` is false, any existing model is reused.
    """
    model_dir = store.model_folder(FRAUD_SERVICE.name)

    def train() -> None:
        if retrain or not VersionLog(model_dir).finished():
            examples = _labelled_examples(store.spark, data_dir)
            ForestModel.train(examples, INPUTS, "is_fraud", "label_id", settings).save(
                model_dir
            )

    materialize = partial(ensure_online, store, FRAUD_MODEL_FEATURES, as_of)
    run_concurrently(store.spark, train, materialize)
    return ForestModel.load(model_dir, INPUTS)


def score_customers(
    customers: DataFrame, store: FeatureStore, model: ForestModel, as_of: datetime
) -> DataFrame:
    """Add ``has_features`` and ``fraud_probability`` columns using the current online features."""
    source = store.registry.views[SPENDING.name].source
    provenance = {"has_features": (source, source.event_time)}
    features = store.online_features(
        customers, FRAUD_MODEL_FEATURES, as_of, provenance=provenance
    )
    is_fresh = fill_null(not_expired("has_features", as_of, SPENDING.ttl), False)
    # Spark sizes partitions by bytes, so millions of narrow rows would otherwise go to a few tasks.
    num_partitions = store.spark.sparkContext.defaultParallelism
    return _score(
        model, features.withColumn("has_features", is_fresh).repartition(num_partitions)
    )


def _score(model: ForestModel, df: DataFrame) -> DataFrame:
    # Sort for CPU cache locality: similar rows follow similar paths through the trees.
    return model.score(df.sortWithinPartitions(*INPUTS.numbers), "fraud_probability")


def _predict(model: ForestModel, examples: DataFrame) -> DataFrame:
    scored = _score(model, examples)
    return scored.withColumn(
        "prediction", flag(col("fraud_probability") > DECISION_THRESHOLD)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled numeric feature matrix used by the classifier.

    Undecided labels are excluded and numeric nulls are filled with 0. Segments are ordinal-encoded
    in sorted order, with null treated as 'unknown'.
    """
    examples = _labelled_examples(spark, data_dir)
    matrix = INPUTS.matrix(examples, INPUTS.numbering(examples))
    return matrix.select("label_id", "is_fraud", *INPUTS.names)


def fraud_model_training(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = ForestSettings.max_depth,
    min_leaf_rows: int = ForestSettings.min_leaf_rows,
) -> DataFrame:
    """Train the classifier on 80% of the labelled examples and score all of them.

    Returns each decided label with its ``split``, fraud probability and 0/1 prediction. Only the
    'test' rows reflect performance on unseen payments.
    """
    return _predict(*_train_with_holdout(spark, data_dir, max_depth, min_leaf_rows))


def fraud_model_report(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = ForestSettings.max_depth,
    min_leaf_rows: int = ForestSettings.min_leaf_rows,
) -> DataFrame:
    """Train the classifier and report precision, recall and F1 on the 20% holdout set.

    Fraud is rare, so class imbalance inflates accuracy. Focus on the metrics for class 1.
    """
    model, examples = _train_with_holdout(spark, data_dir, max_depth, min_leaf_rows)
    # Repartition to avoid idle cores: the split concentrates the test rows in 20% of its files.
    num_partitions = spark.sparkContext.defaultParallelism
    test_rows = examples.filter(col("split") == "test").repartition(
        num_partitions, "label_id"
    )
    return classification_report(_predict(model, test_rows), "is_fraud", "prediction")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = ForestSettings.max_depth,
    min_leaf_rows: int = ForestSettings.min_leaf_rows,
) -> DataFrame:
    """Train the classifier and rank its features by importance.

    Importance is a feature's share of the total impurity decrease across the forest's splits.
    Features with importance near 0 can be dropped from the model.
    """
    model, _ = _train_with_holdout(spark, data_dir, max_depth, min_leaf_rows)
    return model.importances()


def fraud_customer_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    max_depth: int = ForestSettings.max_depth,
    min_leaf_rows: int = ForestSettings.min_leaf_rows,
) -> DataFrame:
    """Train and save the classifier, then score every customer using online features.

    Scoring uses the reloaded model, which verifies the saved artifact. If ``has_features`` is
    false, the spending features were missing and the score is based on defaults.
    """
    store = open_store(spark, data_dir, store_dir)
    customers = CUSTOMERS.read(spark, data_dir).select("customer_id")
    settings = ForestSettings(max_depth=max_depth, min_leaf_rows=min_leaf_rows)
    return score_customers(
        customers, store, deploy_model(store, data_dir, as_of, settings), as_of
    )


def risk_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the high-value flag as a rule-based baseline for the fraud model.

    The report has the same layout as ``fraud_model_report`` but covers all decided labels. Payments
    without features are classified as non-fraud.
    """
    rule_column = "is_high_value_transaction"
    predictions = with_historical_features(
        filter_decided_labels(LABELS.read(spark, data_dir)),
        data_dir,
        RISK.refs(rule_column),
    )
    return classification_report(predictions, "is_fraud", rule_column)


def risk_signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each risk signal as a standalone fraud predictor.

    0.5 is no better than chance and 1 is perfect. Labels with a null signal are excluded from that
    signal's AUC.
    """
    signals = with_historical_features(
        filter_decided_labels(LABELS.read(spark, data_dir)), data_dir, RISK.refs()
    )
    checkpointed = truncate_lineage(signals.select("is_fraud", *RISK.schema.names))
    unpivoted = unpivot_features(checkpointed, RISK.schema.names, ["is_fraud"])
    return area_under_roc(unpivoted, "is_fraud", "value", ["feature_name"])
