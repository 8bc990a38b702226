"""Language-agnostic training of a toxicity model from labelled documents."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    length,
    log,
    substring,
    xxhash64,
)

from larder.llm.arrays import run_start_mask
from larder.llm.levenshtein import MAX_TERM_LENGTH
from larder.llm.rows import stored
from larder.llm.tasks import map_texts, text_or_empty
from larder.llm.toxicity import ToxicityModel, sigmoid, normalize_terms
from larder.llm.words import Words

# Caps each learned word list, which bounds the data collected to the driver and broadcast.
MAX_LISTED_WORDS = 100_000
# Minimum fraction of the examples containing a term that must be toxic.
_MIN_PRECISION = 0.7
# Approximate number of words that may become candidates by chance. Attribution filters them out.
_EXPECTED_FALSE_POSITIVES = 20
# Minimum share of the attribution a term must receive, averaged over its toxic examples.
_MIN_ATTRIBUTION = 0.04
# Words that share a prefix of this length are treated as variants of the same word.
_STEM_LENGTH = 4
# A stem needs as many toxic examples as a single word needs to reach the minimum precision.
_MIN_STEM_EXAMPLES = math.ceil(_MIN_PRECISION / (1 - _MIN_PRECISION))
# Strength of L2 regularization toward the default coefficients, in pseudo-examples.
_PRIOR_STRENGTH = 1.0


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Fit the lexicon, the allowlist of harmless words and the score coefficients.

    ``labels`` has ``doc_id`` and ``toxic`` columns; rows where ``toxic`` is not 0 or 1 are ignored.
    Up to ``max_examples`` ids are sampled by hash. Examples are deduplicated by text and are toxic
    if any duplicate is labelled toxic. If either class has no examples, the model flags nothing.
    """
    sampled_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = stored(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").cast("long").alias("toxic"))
    )
    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel({})

    counts = stored(
        map_texts(
            examples,
            _count_forms,
            "text string, toxic long, clean long, stem_examples long",
        )
        .groupBy("text")
        .agg(*_count_aggregations())
    )
    terms = _select_terms_by_attribution(
        examples, _find_candidate_terms(counts, base_rate)
    )
    model = ToxicityModel(terms | _find_term_variants(counts, terms))
    model = replace(model, harmless=_find_harmless_words(counts, model))
    return replace(model, coefficients=_fit_coefficients(examples, model))


def _distinct_forms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalized word forms and the distinct (row, form index) pairs as two arrays."""
    words = Words.of(texts)
    forms = normalize_terms(words.vocabulary).dictionary_encode()
    pairs = np.sort(words.owners << 32 | forms.indices.to_numpy()[words.codes])
    return forms.dictionary, *np.divmod(pairs[run_start_mask(pairs)], 2**32)


def _count_forms(examples: pa.RecordBatch) -> dict:
    """Count the toxic and clean examples containing each word form.

    ``stem_examples`` counts each toxic example only once per stem, under one of its forms.
    """
    forms, rows, form_ids = _distinct_forms(examples["text"])
    is_toxic = examples["toxic"].to_numpy()[rows] == 1
    stems = (
        pc.utf8_slice_codeunits(forms, 0, _STEM_LENGTH)
        .dictionary_encode()
        .indices.to_numpy()
    )
    _, first_indices = np.unique(
        (rows << 32 | stems[form_ids])[is_toxic], return_index=True
    )
    return {
        "text": forms,
        "toxic": np.bincount(form_ids[is_toxic], minlength=len(forms)),
        "clean": np.bincount(form_ids[~is_toxic], minlength=len(forms)),
        "stem_examples": np.bincount(
            form_ids[is_toxic][first_indices], minlength=len(forms)
        ),
    }


def _count_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean", "stem_examples")]


def _stem() -> Column:
    return substring("text", 1, _STEM_LENGTH)


def _smoothed_precision() -> Column:
    """Return the toxic fraction of a word's examples, smoothed with one extra clean example."""
    return col("toxic") / (col("toxic") + col("clean") + 1)


def _find_candidate_terms(counts: DataFrame, base_rate: float) -> pa.Table:
    """Find words significantly associated with toxicity, correcting for vocabulary size.

    A term with many forms may have too few examples of each, so counts are also aggregated by stem.
    If a stem is significant, all of its majority-toxic forms become candidates.
    """
    toxic = col("toxic")
    clean = col("clean")
    precision = _smoothed_precision()
    log_likelihood_ratio = toxic * log(precision / base_rate)
    log_likelihood_ratio += clean * log((1 - precision) / (1 - base_rate))
    threshold = math.log(
        max(counts.count() / _EXPECTED_FALSE_POSITIVES, _EXPECTED_FALSE_POSITIVES)
    )
    is_significant = (precision >= _MIN_PRECISION) & (log_likelihood_ratio >= threshold)
    words = counts.filter(length("text").between(1, MAX_TERM_LENGTH))
    significant_stems = (
        words.groupBy(_stem().alias("stem"))
        .agg(*_count_aggregations())
        .filter(is_significant & (col("stem_examples") >= _MIN_STEM_EXAMPLES))
        .select("stem")
    )
    return (
        words.filter(toxic > clean)
        .join(significant_stems, _stem() == col("stem"), "left")
        .filter(is_significant | col("stem").isNotNull())
        .select(
            "text", precision.alias("precision"), (toxic / (clean + 1)).alias("odds")
        )
        .orderBy(desc("odds"), "text")
        .limit(MAX_LISTED_WORDS)
        .toArrow()
        .combine_chunks()
    )


def _select_terms_by_attribution(
    examples: DataFrame, candidates: pa.Table
) -> dict[str, float]:
    """Attribute each toxic example to its candidate terms and filter them by mean attribution.

    Rare words in a toxic text with many near-duplicates look as predictive as real terms. They
    always co-occur with many other candidates, though, so each receives very little attribution.
    """
    broadcast_candidates = examples.sparkSession.sparkContext.broadcast(candidates)

    def compute_attributions(batch: pa.RecordBatch) -> dict:
        forms, rows, form_ids = _distinct_forms(batch["text"])
        term_ids = (
            pc.index_in(forms, broadcast_candidates.value["text"])
            .fill_null(-1)
            .to_numpy()[form_ids]
        )
        rows = rows[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        odds = broadcast_candidates.value["odds"].to_numpy()[term_ids]
        return {"word": term_ids, "credit": odds / np.bincount(rows, odds)[rows]}

    selected = (
        map_texts(
            examples.filter("toxic = 1"),
            compute_attributions,
            "word int, credit double",
        )
        .groupBy("word")
        .agg(avg("credit").alias("credit"))
        .filter(F.round("credit", 9) >= _MIN_ATTRIBUTION)
        .toArrow()
    )
    terms = candidates.take(selected.sort_by("word")["word"])
    return dict(zip(terms["text"].to_pylist(), terms["precision"].to_pylist()))


def _find_term_variants(counts: DataFrame, terms: dict[str, float]) -> dict[str, float]:
    """Find words that share a stem with a term. There are few, so a toxic majority is enough."""
    stems = pa.array({term[:_STEM_LENGTH] for term in terms}, pa.string())
    known_stems = broadcast(
        counts.sparkSession.createDataFrame(pa.table({"stem": stems}))
    )
    variants = (
        counts.filter(
            (col("toxic") > col("clean")) & (length("text") <= MAX_TERM_LENGTH)
        )
        .join(known_stems, _stem() == col("stem"), "left_semi")
        .select("text", _smoothed_precision().alias("precision"))
    )
    return dict(
        variants.orderBy(desc("precision"), "text").limit(MAX_LISTED_WORDS).collect()
    )


def _find_harmless_words(counts: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Find words in clean examples that fuzzy matching would mistake for misspelled terms.

    Words seen in only one clean example are excluded. When the coefficients are fitted, they serve
    as a proxy for false positives in unseen texts.
    """
    broadcast_model = counts.sparkSession.sparkContext.broadcast(model)

    def match_lexicon(batch: pa.RecordBatch) -> dict:
        matches = batch.filter(broadcast_model.value.weights_of(batch["text"]) > 0)
        return {"text": matches["text"], "clean": matches["clean"]}

    clean_words = counts.filter("clean >= 2 AND clean >= toxic")
    false_positives = map_texts(clean_words, match_lexicon, "text string, clean long")
    most_frequent = false_positives.orderBy(desc("clean"), "text").limit(
        MAX_LISTED_WORDS
    )
    return frozenset(most_frequent.toArrow()["text"].to_pylist())


def _fit_coefficients(
    examples: DataFrame, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit a logistic regression with Newton's method, on features binned in steps of 0.05."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def bin_features(batch: pa.RecordBatch) -> dict:
        _, total, window_max = (
            np.rint(20 * broadcast_model.value.features(batch["text"])[0].T) / 20
        )
        return {"total": total, "worst": window_max, "toxic": batch["toxic"]}

    features = map_texts(
        examples, bin_features, "total double, worst double, toxic long"
    )
    bins = features.groupBy(*features.columns).count().collect()
    total, window_max, toxic, count = np.array(sorted(bins)).T
    x = np.column_stack([np.ones(len(bins)), total, window_max])
    coefficients = prior = np.array(model.coefficients)
    for _ in range(200):
        probs = sigmoid(x @ coefficients)
        gradient = x.T @ (count * (probs - toxic)) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = x.T * (count * probs * (1 - probs)) @ x + _PRIOR_STRENGTH * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / (1 + np.abs(step).max())
    return tuple(coefficients.tolist())
