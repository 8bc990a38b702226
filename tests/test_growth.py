"""Test that histogram-based forests train on every row of large tables and serve like MLlib's."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from larder.models import forest, growth
from larder.models.evaluation import area_under_roc
from larder.models.forest import ForestModel, ForestSettings
from larder.models.matrix import ModelInputs
from larder.sources.folders import Folder
from tests.support import collect_sorted_tuples

NUM_ROWS = 120_000
INPUTS = ModelInputs(("strong", "weak", "constant"), "group")
SMALL_FOREST_SETTINGS = ForestSettings(trees=30, max_depth=4, min_leaf_rows=50)


def generate_labeled_examples(spark, start_id=0, num_rows=NUM_ROWS):
    """Generate rows where P(label = 1) rises strongly with one feature and weakly with another."""
    strong, weak, noise = (
        pmod(F.hash("id", lit(salt)), 1000) / 1000 for salt in range(3)
    )
    return spark.range(start_id, start_id + num_rows, numPartitions=2).withColumns(
        {
            "label": (noise < 0.7 * strong + 0.3 * weak).cast("long"),
            "strong": strong,
            "weak": weak,
            "constant": lit(3),
            "group": (col("id") % 3).cast("string"),
        }
    )


def train(df):
    return ForestModel.train(df, INPUTS, "label", "id", SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def grown(spark):
    original_fit = RandomForestClassifier.fit

    def fit_with_row_limit(estimator, df):
        assert df.count() <= 1, "a large table must not be walked row by row"
        return original_fit(estimator, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RandomForestClassifier, "fit", fit_with_row_limit)
        return train(generate_labeled_examples(spark))


def test_each_tree_is_trained_on_bootstrap_sample_of_all_rows(spark, grown, tmp_path):
    grown.forest.save(str(tmp_path / "forest"))
    nodes_df = spark.read.parquet(str(tmp_path / "forest" / "data")).select(
        "nodeData.*"
    )
    sample_sizes = [
        count
        for (count,) in collect_sorted_tuples(nodes_df.filter("id = 0"), "rawCount")
    ]
    assert sample_sizes == pytest.approx(
        [NUM_ROWS] * SMALL_FOREST_SETTINGS.trees, rel=0.015
    )
    assert len(set(sample_sizes)) > SMALL_FOREST_SETTINGS.trees / 2
    assert (
        nodes_df.agg(F.min("rawCount")).first()[0]
        >= SMALL_FOREST_SETTINGS.min_leaf_rows
    )
    assert (
        max(tree.depth for tree in grown.forest.trees)
        == SMALL_FOREST_SETTINGS.max_depth
    )


def test_scores_are_unchanged_by_repartitioning_and_save_load(spark, grown, tmp_path):
    model_dir = Folder(spark, str(tmp_path))
    test_df = generate_labeled_examples(spark, NUM_ROWS, 500)
    train(generate_labeled_examples(spark).repartition(7)).save(model_dir)
    loaded_model = ForestModel.load(model_dir, INPUTS)
    assert collect_sorted_tuples(
        loaded_model.score(test_df, "p")
    ) == collect_sorted_tuples(grown.score(test_df, "p"))


def test_feature_importances_and_auc_match_mllib(spark, grown, monkeypatch):
    monkeypatch.setattr(forest, "_MAX_WALKED_ROWS", NUM_ROWS)
    models = (grown, train(generate_labeled_examples(spark)))
    test_df = generate_labeled_examples(spark, NUM_ROWS, 5_000)
    actual, expected = (
        dict(collect_sorted_tuples(m.importances(), "feature_name", "importance"))
        for m in models
    )
    assert actual == pytest.approx(expected, abs=0.1)
    assert actual["constant"] == 0 and sum(actual.values()) == pytest.approx(1)
    actual, expected = (
        area_under_roc(m.score(test_df, "p"), "label", "p").first() for m in models
    )
    assert actual["roc_auc"] == pytest.approx(expected["roc_auc"], abs=0.01)


def test_duplicate_rows_are_aggregated_preserving_bootstrap_counts(
    spark, monkeypatch, tmp_path
):
    original_grow = growth._grown_nodes
    input_sizes = []

    def record_input_size(template, df, bin_edges):
        input_sizes.append(df.toArrow().nbytes)
        return original_grow(template, df, bin_edges)

    monkeypatch.setattr(growth, "_grown_nodes", record_input_size)
    low_cardinality_df = generate_labeled_examples(spark).withColumns(
        {"strong": F.round("strong"), "weak": lit(0)}
    )
    train(low_cardinality_df).forest.save(str(tmp_path / "forest"))
    assert input_sizes[0] < 3 * NUM_ROWS
    roots_df = spark.read.parquet(str(tmp_path / "forest" / "data")).filter(
        "nodeData.id = 0"
    )
    sample_sizes = [
        count
        for (count,) in collect_sorted_tuples(roots_df.select("nodeData.rawCount"))
    ]
    assert sample_sizes == pytest.approx(
        [NUM_ROWS] * SMALL_FOREST_SETTINGS.trees, rel=0.015
    )
