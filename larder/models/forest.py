"""A binary random forest classifier bundled with its feature preprocessing."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.models.growth import fit_forest
from larder.models.matrix import ModelInputs
from larder.operators.reshape import inline_rows
from larder.sources.folders import Folder
from larder.sources.versions import VersionLog

_VECTOR = "_vector"
_LABEL = "_label"
_PROBABILITIES = "_probabilities"
# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Each task sends statistics for every active node of every tree, so overhead dominates small tasks.
_MIN_ROWS_PER_TASK = 4_000
# Row limit for MLlib's trainer, which scales poorly: it traverses every tree per row at each level.
_MAX_WALKED_ROWS = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. MLlib supports a maximum depth of 30.

    The defaults gave the best holdout scores of the settings tested. ``max_depth`` also bounds the
    size of the model, which is sent to every task; without it, tree size would grow with the data.
    """

    trees: int = 100
    max_depth: int = 12
    min_leaf_rows: int = 1
    seed: int = 42


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A trained random forest with its input features and category index."""

    inputs: ModelInputs
    numbering: DataFrame
    forest: RandomForestClassificationModel

    @classmethod
    def train(
        cls,
        df: DataFrame,
        inputs: ModelInputs,
        label: str,
        identity: str,
        settings: ForestSettings = ForestSettings(),
    ) -> ForestModel:
        """Train on all rows of ``df``, which is read several times and should be persisted first.

        MLlib's bootstrap sampling depends on row position. Partitioning and sorting by the unique
        column ``identity`` makes the model independent of input partitioning, session config and
        task retries. Large tables are trained with ``fit_forest``, which uses the same algorithm
        but different random samples.
        """
        row_count = df.count()
        if row_count == 0:
            raise ValueError("there are no labelled rows to train on")
        category_index_df = inputs.numbering(df, reserve_unknown=True)
        features_df = inputs.matrix(df, category_index_df).select(
            identity, label, *inputs.names
        )
        classifier = RandomForestClassifier(
            featuresCol=_VECTOR,
            labelCol=_LABEL,
            probabilityCol=_PROBABILITIES,
            rawPredictionCol="",
            predictionCol="",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            seed=settings.seed,
        )
        if row_count > _MAX_WALKED_ROWS:
            template = classifier.fit(
                _build_training_examples(features_df.limit(1), inputs, label)
            )
            forest = fit_forest(
                template, features_df, inputs.names, label, identity, row_count
            )
            return cls(inputs, category_index_df, forest)
        partitioned_df = features_df.repartition(_task_count(row_count), identity)
        train_df = _build_training_examples(
            partitioned_df.sortWithinPartitions(identity), inputs, label
        )
        try:
            return cls(inputs, category_index_df, classifier.fit(train_df.persist()))
        finally:
            train_df.unpersist()

    @classmethod
    def load(cls, folder: Folder, inputs: ModelInputs) -> ForestModel:
        """Load the latest model version from ``folder``."""
        version_folders = VersionLog(folder).current()
        if not version_folders:
            raise FileNotFoundError(f"no model has been saved in {folder.path}")
        category_index_df = folder.spark.read.parquet(
            (version_folders[0] / "numbering").path
        )
        forest = RandomForestClassificationModel.load(
            (version_folders[0] / "forest").path
        )
        return cls(inputs, category_index_df, forest)

    def save(self, folder: Folder) -> None:
        """Save the forest and its category index together as a new version."""
        with VersionLog(folder).new() as version:
            self.forest.save((version.within(folder) / "forest").path)
            self.numbering.write.parquet((version.within(folder) / "numbering").path)

    def score(self, df: DataFrame, into: str) -> DataFrame:
        """Replace the input features of ``df`` with the probability of label 1, named ``into``."""
        feature_cols = (*self.inputs.numbers, self.inputs.category)
        assembled_df = _assemble_features(
            self.inputs.matrix(df, self.numbering), self.inputs
        )
        return self.forest.transform(assembled_df).select(
            *(name for name in df.columns if name not in feature_cols),
            vector_to_array(col(_PROBABILITIES))[1].alias(into),
        )

    def importances(self) -> DataFrame:
        """Return each feature's importance (normalized impurity decrease) and rank."""
        importances = zip(
            self.inputs.names, self.forest.featureImportances.toArray().tolist()
        )
        ranked = enumerate(
            sorted(importances, key=lambda pair: (-pair[1], pair[0])), start=1
        )
        report_rows = (
            {"feature_name": name, "importance": importance, "importance_rank": rank}
            for rank, (name, importance) in ranked
        )
        return self.numbering.sparkSession.range(1, numPartitions=1).select(
            inline_rows(report_rows)
        )


def _task_count(row_count: int) -> int:
    """Scale the task count sublinearly, so both task count and size grow with ``row_count``."""
    return math.ceil((row_count / _MIN_ROWS_PER_TASK) ** (2 / 3))


def _build_training_examples(
    features_df: DataFrame, inputs: ModelInputs, label: str
) -> DataFrame:
    target = col(label).cast("double").alias(_LABEL, metadata=_BINARY_LABEL_METADATA)
    return _assemble_features(features_df, inputs).select(_VECTOR, target)


def _assemble_features(features_df: DataFrame, inputs: ModelInputs) -> DataFrame:
    return VectorAssembler(inputCols=inputs.names, outputCol=_VECTOR).transform(
        features_df
    )
