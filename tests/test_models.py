"""Test that models learn synthetic signals and perform well on held-out sample data."""

import math
import random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from larder.models.evaluation import area_under_roc, classification_report
from larder.models.forest import ForestModel, ForestSettings
from larder.models.matrix import ModelInputs
from larder.plans.models import fraud
from larder.shop.tables import LABELS
from larder.sources.folders import Folder
from tests.support import data_dir, collect_dicts, table, collect_sorted_tuples

INPUTS = ModelInputs(("signal", "noise", "constant"), "group")
EXAMPLE_SCHEMA = (
    "id long, label long, signal double, noise double, constant long, group string"
)
SMALL_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = random.Random(1), []
    for i in range(600):
        signal = rng.random()
        noise = rng.choice([None, rng.random()])
        rows.append(
            (i, int(signal > 0.7), signal, noise, 3, rng.choice(["a", "b", ""]))
        )
    return table(spark, EXAMPLE_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(examples):
    return ForestModel.train(
        examples.filter("id < 400"), INPUTS, "label", "id", SMALL_FOREST_SETTINGS
    )


def test_forest_learns_synthetic_signal(model, examples):
    holdout_df = model.score(examples.filter("id >= 400"), "p")
    assert area_under_roc(holdout_df, "label", "p").first()["roc_auc"] > 0.97
    ranked = collect_sorted_tuples(
        model.importances(), "importance_rank", "feature_name", "importance"
    )
    assert (ranked[0][1], ranked[-1][1:]) == ("signal", ("constant", 0))
    assert sum(importance for *_, importance in ranked) == pytest.approx(1)


def test_scores_are_unchanged_by_repartitioning_and_save_load(
    spark, model, examples, tmp_path
):
    repartitioned_df = examples.filter("id < 400").repartition(7)
    folder = Folder(spark, str(tmp_path))
    ForestModel.train(
        repartitioned_df, INPUTS, "label", "id", SMALL_FOREST_SETTINGS
    ).save(folder)
    loaded = ForestModel.load(folder, INPUTS)
    assert collect_sorted_tuples(loaded.score(examples, "p")) == collect_sorted_tuples(
        model.score(examples, "p")
    )


def test_forest_is_independent_of_shuffle_partition_count(settings, examples):
    replicated_df = examples.withColumn("copy", explode(sequence(lit(0), lit(14))))
    train_df = replicated_df.withColumn("id", col("id") * 15 + col("copy"))
    importances = []
    for partitions in "1", "7":
        with settings({"spark.sql.shuffle.partitions": partitions}):
            forest = ForestModel.train(
                train_df, INPUTS, "label", "id", SMALL_FOREST_SETTINGS
            )
        importances.append(collect_sorted_tuples(forest.importances()))
    assert importances[0] == importances[1]


def test_unseen_category_is_encoded_as_missing(spark, model):
    df = table(
        spark,
        EXAMPLE_SCHEMA,
        [{"group": group} for group in ("new", None, "unknown", "a")],
    )
    encoded = collect_sorted_tuples(
        INPUTS.matrix(df, model.numbering), "group_encoded", "signal"
    )
    assert encoded == [(1, 0), (3, 0), (3, 0), (3, 0)]


def test_single_class_gives_constant_model_and_empty_input_raises(examples):
    constant_model = ForestModel.train(
        examples.filter("label = 0"), INPUTS, "label", "id", SMALL_FOREST_SETTINGS
    )
    assert set(collect_sorted_tuples(constant_model.score(examples, "p"), "p")) == {
        (0,)
    }
    assert set(collect_sorted_tuples(constant_model.importances(), "importance")) == {
        (0,)
    }
    with pytest.raises(ValueError, match="no labelled rows"):
        ForestModel.train(
            examples.limit(0), INPUTS, "label", "id", SMALL_FOREST_SETTINGS
        )


def test_classification_report_matches_hand_computed_metrics(spark):
    df = table(spark, "label int, guess int", [(0, 0), (0, 0), (0, 0), (1, 0)])
    assert collect_sorted_tuples(classification_report(df, "label", "guess")) == [
        ("0", 0.75, 1, 6 / 7, 3),
        ("1", 0, 0, 0, 1),
        ("accuracy", 0.75, 0.75, 0.75, 4),
        ("macro avg", 0.375, 0.5, 3 / 7, 4),
        ("weighted avg", 0.5625, 0.75, pytest.approx(9 / 14), 4),
    ]


def test_area_under_roc_matches_pairwise_comparison(spark, any_slicing):
    rng = random.Random(8)
    scores = {
        label: [rng.randrange(20) + 4 * label for _ in range(90)] for label in (0, 1)
    }
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[1] for neg in scores[0]
    )
    rows = [(label, score) for label in scores for score in [*scores[label], None]]
    auc_df = area_under_roc(
        table(spark, "label int, score int", rows), "label", "score"
    )
    assert collect_sorted_tuples(auc_df) == [
        (90, 90, pytest.approx(u_statistic / 90**2))
    ]


def test_fraud_model_meets_auc_and_f1_thresholds_on_holdout(spark):
    predictions = fraud.fraud_model_training(spark, data_dir("sf0.01"))
    assert predictions.filter(
        "prediction != CAST(fraud_probability > 0.5 AS LONG)"
    ).isEmpty()
    holdout_df = predictions.filter("split = 'test'")
    assert (
        area_under_roc(holdout_df, "is_fraud", "fraud_probability").first()["roc_auc"]
        > 0.7
    )
    assert (
        classification_report(holdout_df, "is_fraud", "prediction").collect()[1][
            "f1_score"
        ]
        > 0.3
    )


def test_fraud_model_meets_f1_threshold_on_largest_sample(spark):
    report = fraud.fraud_model_report(spark, data_dir("sf0.1"))
    f1 = dict(collect_sorted_tuples(report, "row_name", "f1_score"))["1"]
    assert f1 >= 0.3


def test_customer_fraud_scores_meet_auc_threshold(spark):
    scores = fraud.fraud_customer_scoring(spark, data_dir("sf0.01"))
    labelled = LABELS.read(spark, data_dir("sf0.01")).join(scores, "customer_id")
    auc = area_under_roc(labelled, "is_fraud", "fraud_probability").first()["roc_auc"]
    assert auc >= 0.7


def test_segment_is_not_among_top_three_features(spark):
    ranked = fraud.feature_importance(spark, data_dir("sf0.01"))
    assert (
        dict(collect_sorted_tuples(ranked, "feature_name", "importance_rank"))[
            fraud.INPUTS.encoded
        ]
        > 3
    )


def test_fraud_report_and_importances_on_dirty_data(spark, rough_dir):
    support = dict(
        collect_sorted_tuples(
            fraud.fraud_model_report(spark, rough_dir), "row_name", "support"
        )
    )
    labelled_count = fraud.feature_matrix(spark, rough_dir).count()
    assert (
        support["accuracy"]
        == support["0"] + support["1"]
        == pytest.approx(labelled_count / 5, abs=1)
    )
    importances = collect_dicts(fraud.feature_importance(spark, rough_dir))
    assert {row["feature_name"] for row in importances} == set(fraud.INPUTS.names)
    assert [row["importance_rank"] for row in importances] == list(range(1, 10))
