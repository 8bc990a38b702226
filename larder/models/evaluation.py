"""Evaluation metrics for classifier predictions and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from larder.functions.numbers import safe_divide
from larder.operators.ranks import WEIGHT_BELOW, with_ranks
from larder.operators.reshape import inline_rows
from larder.operators.skew import HotGroups

_METRICS = ("precision_score", "recall_score", "f1_score")


def classification_report(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    classes: Sequence[object] = (0, 1),
) -> DataFrame:
    """Compute precision, recall, F1 and support per class.

    Also includes rows for accuracy and the macro and weighted averages. A ratio with a zero
    denominator is reported as 0.
    """
    count_exprs, per_class = [], []
    for i, value in enumerate(classes):
        is_actual = col(label_col) == value
        is_predicted = col(prediction_col) == value
        conditions = {
            "actual": is_actual,
            "predicted": is_predicted,
            "hits": is_actual & is_predicted,
        }
        count_exprs += [
            count_if(cond).alias(f"{name}_{i}") for name, cond in conditions.items()
        ]
        actual, predicted, tp = (col(f"{name}_{i}") for name in conditions)
        scores = (
            safe_divide(tp, predicted),
            safe_divide(tp, actual),
            safe_divide(2 * tp, actual + predicted),
        )
        metrics = dict(zip(_METRICS, scores))
        per_class.append({"row_name": str(value), **metrics, "support": actual})

    support = sum(row["support"] for row in per_class)
    accuracy = safe_divide(sum(col(f"hits_{i}") for i in range(len(classes))), support)
    overall = {
        "accuracy": dict.fromkeys(_METRICS, accuracy),
        "macro avg": {
            m: sum(row[m] for row in per_class) / len(classes) for m in _METRICS
        },
        "weighted avg": {
            m: safe_divide(sum(row[m] * row["support"] for row in per_class), support)
            for m in _METRICS
        },
    }
    summary_rows = [
        {"row_name": name, **scores, "support": support}
        for name, scores in overall.items()
    ]
    return df.agg(*count_exprs).select(inline_rows([*per_class, *summary_rows]))


def area_under_roc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC per group.

    This is the probability that a row with label 1 scores higher than one with label 0, with ties
    counting as half. Returns ``positives``, ``negatives`` and ``roc_auc``, which is null unless
    both classes are present.
    """
    scored_df = df.filter(col(score_col).isNotNull())
    positives = col("positives")
    negatives = col("negatives")
    score_counts_df = scored_df.groupBy(*by, score_col).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )
    hot_groups = HotGroups.find(scored_df, by, col(score_col))
    u_statistic = F.sum(positives * (col(WEIGHT_BELOW) + negatives / 2))
    return (
        with_ranks(score_counts_df, by, col(score_col), negatives, hot_groups)
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
        )
    )
