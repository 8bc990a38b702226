"""Document quality filtering based on tokenizer metrics.

Low-quality text tends to need more or fewer tokens per character than prose, fall back to raw
bytes, or repeat the same few tokens. Typical values depend on language and script, so the accepted
ranges (bands) are estimated from the corpus as interquartile range (IQR) fences. Exact and near
duplicates count once in that estimate, so that heavily duplicated texts do not dominate it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    map_from_entries,
    rint,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from larder.llm.arrays import (
    unpack_list_array,
    parent_indices,
    runs,
    build_struct_array,
    segment_sums,
)
from larder.llm.copy_groups import deduplicate_by_sketch, compute_sketches
from larder.llm.rows import stored, expand_struct
from larder.llm.tasks import make_batched_udf, text_or_empty
from larder.llm.text_counts import COUNTS, count_texts, detect_dominant_scripts
from larder.llm.vocabularies import Vocabulary
from larder.operators.joins import salted_join

MEASURES = "chars_per_token", "byte_share", "entropy"
# Entropy is normalized by that of this many distinct tokens, or the text's token count if lower.
_ENTROPY_SATURATION_TOKENS = 256
# Histogram bin width. Quartiles are accurate to within one bin.
_BIN_WIDTH = 0.002


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of its words in repeated windows.

    A band extends beyond the quartiles by ``fence`` times the IQR, and by at least
    ``margin * max(upper quartile, 1)``. It is estimated from texts that pass the base checks, and
    requires ``min_documents`` of them after deduplication. ``chars_per_token`` and ``byte_share``
    are noisier in short texts, so their tolerance scales by ``sqrt(1 + steady_words / n_words)``.

    Texts without a band fall back to ``min_entropy`` and ``max_byte_share``. Scripts classified as
    "Other" use ``max_other_byte_share``, since even their prose is mostly encoded as raw bytes.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 1.0
    margin: float = 0.02
    steady_words: int = 600
    min_documents: int = 20
    min_entropy: float = 0.4
    max_byte_share: float = 0.5
    max_other_byte_share: float = 0.9


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang``, its metrics and a ``kept`` flag.

    ``base_failed`` flags texts that fail the base checks, including null and empty ones.
    ``outside`` lists the metrics that are outliers under every vocabulary: high or low
    ``chars_per_token``, high ``byte_share`` or low ``entropy``.

    Bands are looked up by ``lang`` and script. If the language is null, missing or too rare, the
    script's band is used, and if the script is also too rare, the fixed thresholds in ``rules``
    apply. Texts without letters are excluded from band estimation and checked against their
    language's band across all scripts, falling back to the corpus-wide band. Duplicates count once
    towards a band but are evaluated individually.
    """
    lang = col("lang") if "lang" in docs.columns else lit(None)
    texts = docs.select("doc_id", lang.cast("string").alias("lang"), "text")
    texts = texts.withColumn("digest", xxhash64("text", "lang"))
    sketched_df = stored(add_text_metrics(texts, vocabularies).drop("text"))
    metrics_df = sketched_df.drop("digest", "sketch")
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    metric_columns = [
        f"{name}_{metric}" for name in vocabularies for metric in MEASURES
    ]
    script, no_script = col("script"), lit("None")
    peer_keys = _peer_group_keys(script)
    joined_df = keyed_df = metrics_df.withColumns(peer_keys)
    deduplicated_df = deduplicate_by_sketch(
        sketched_df.filter(~base_failed & (script != no_script))
    )
    group_keys = [*peer_keys.values(), *_peer_group_keys(no_script).values()]
    bands = stored(_bands(deduplicated_df, group_keys, metric_columns, rules))
    for key in peer_keys:
        joined_df = salted_join(
            joined_df, bands.toDF(key, f"{key}_bands"), [key], spread_like=keyed_df
        )
    bands_by_column = coalesce(*(f"{key}_bands" for key in peer_keys))
    length_factor = sqrt(1 + try_divide(lit(rules.steady_words), "n_words"))
    max_byte_share = when(script == "Other", rules.max_other_byte_share).otherwise(
        rules.max_byte_share
    )

    def is_outlier(column: str, metric: str) -> Column:
        value = col(column)
        band = bands_by_column[column]
        tolerance = band["reach"] * (1 if metric == "entropy" else length_factor)
        too_low = value < band["lower"] - tolerance
        too_high = value > band["upper"] + tolerance
        band_checks = {
            "chars_per_token": too_low | too_high,
            "byte_share": too_high,
            "entropy": too_low,
        }
        fallback_checks = {
            "byte_share": value > max_byte_share,
            "entropy": value < rules.min_entropy,
        }
        return coalesce(band_checks[metric], fallback_checks.get(metric, lit(False)))

    def is_outlier_in_all_vocabs(metric: str) -> Column:
        return reduce(
            and_, (is_outlier(f"{name}_{metric}", metric) for name in vocabularies)
        )

    outlier_metrics = array_compact(
        array(*(when(is_outlier_in_all_vocabs(m), m) for m in MEASURES))
    )
    return joined_df.select(
        *metrics_df.columns,
        base_failed.alias("base_failed"),
        outlier_metrics.alias("outside"),
        (~base_failed & (size(outlier_metrics) == 0)).alias("kept"),
    )


def add_text_metrics(
    docs: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Add text counts, ``script``, ``sketch`` and token metrics prefixed by vocabulary name.

    Token metrics are null for texts with no tokens. Requires no shuffle.
    """
    if not vocabularies:
        raise ValueError("name at least one vocabulary")
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(dict(vocabularies))

    def compute_metrics(texts: pa.Array) -> pa.Array:
        fields = {
            **count_texts(texts),
            "script": detect_dominant_scripts(texts),
            "sketch": compute_sketches(texts),
        }
        for name, vocabulary in broadcast_vocabs.value.items():
            values = _compute_token_metrics(texts, vocabulary)
            fields |= {
                f"{name}_{metric}": value for metric, value in zip(MEASURES, values)
            }
        return build_struct_array(**fields)

    schema_fields = [f"{count} long" for count in COUNTS] + [
        "script string",
        "sketch array<long>",
    ]
    schema_fields += [
        f"{name}_{metric} double" for name in vocabularies for metric in MEASURES
    ]
    return expand_struct(
        docs,
        make_batched_udf(compute_metrics, ", ".join(schema_fields))(text_or_empty()),
    )


def _compute_token_metrics(texts: pa.Array, vocabulary: Vocabulary) -> list[pa.Array]:
    ids, offsets = unpack_list_array(vocabulary.encode(texts))
    ids, counts = ids.to_numpy(), np.diff(offsets)
    safe_counts = np.maximum(counts, 1)
    sorted_keys = np.sort(parent_indices(counts) << 32 | ids)
    starts, frequencies = runs(sorted_keys)
    rows = sorted_keys[starts] >> 32
    probs = frequencies / safe_counts[rows]
    entropy = np.bincount(rows, probs * np.log2(1 / probs), minlength=len(texts))
    metrics = (
        pc.utf8_length(texts).to_numpy() / safe_counts,
        segment_sums(vocabulary.is_byte[ids], offsets) / safe_counts,
        entropy / np.log2(np.clip(safe_counts, 2, _ENTROPY_SATURATION_TOKENS)),
    )
    return [pa.array(values, mask=counts == 0) for values in metrics]


def _peer_group_keys(script: Column) -> dict[str, Column]:
    return {"by_lang": concat(script, lit(" "), "lang"), "by_script": script}


def _bands(
    metrics_df: DataFrame,
    group_keys: list[Column],
    metric_columns: list[str],
    rules: QualityRules,
) -> DataFrame:
    """Compute a map from metric column to band for each value of the ``group_keys`` columns."""
    histogram = (
        metrics_df.select(explode(array(*group_keys)).alias("peers"), *metric_columns)
        .unpivot("peers", metric_columns, "column", "value")
        .dropna()
        .groupBy(
            "peers",
            "column",
            (rint(col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("step"),
        )
        .count()
    )
    window = Window.partitionBy("peers", "column")
    cdf = F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window)
    q1, q3 = (F.min(when(col("reached") >= q, col("step"))) for q in (0.25, 0.75))
    tolerance = greatest(rules.fence * (q3 - q1), rules.margin * q3, lit(rules.margin))
    band = struct(q1.alias("lower"), q3.alias("upper"), tolerance.alias("reach"))
    return (
        histogram.withColumn("reached", cdf)
        .groupBy("peers", "column")
        .agg(band.alias("band"), F.sum("count").alias("documents"))
        .filter(col("documents") >= rules.min_documents)
        .groupBy("peers")
        .agg(map_from_entries(collect_list(struct("column", "band"))).alias("bands"))
    )
