"""Lexicon-based toxicity scoring with context weighting.

Each word is fuzzy-matched against the lexicon to catch misspellings. A hit is down-weighted in
quotes or reported speech, and up-weighted if it addresses the reader. The score is a logistic
function of two features, derived from the total hit weight and the maximum weight in any window.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import IntFlag
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.llm.arrays import build_struct_array
from larder.llm.levenshtein import LexiconTrie
from larder.llm.memo import MemoizedFunction
from larder.llm.rows import expand_struct
from larder.llm.tasks import make_batched_udf, text_or_empty
from larder.llm.words import Words, normalize_words

THRESHOLD = 0.7
# Context window size, in words on each side of a hit.
CONTEXT_WORDS = 12
# Hit weight multipliers: one applied per edit, and one for each context type.
PER_EDIT = 0.5
QUOTED = 0.25
REPORTED = 0.5
ADDRESSED = 2.0
# A different first letter usually indicates a different word rather than a misspelling.
INITIAL_MISMATCH_FACTOR = 0.25

# Cue words for reported speech or word mentions, and for addressing the reader, in English,
# German, French and Spanish.
REPORTING_WORDS = (
    "said says wrote writes called calls calling quoted reported word term insult slur "
    "sagte schrieb nannte wort beleidigung dit écrit traité mot insulte "
    "dijo escribió llamó palabra insulto"
).split()
ADDRESSING_WORDS = (
    "you your youre yourself dich dir dein deine euch toi vous votre tú eres usted vosotros"
).split()

_OPENS_QUOTE = r"""^[(\[]?(?:["'»][^\pL\pN]*[\pL\pN]|[“„‘«])"""
_CLOSES_QUOTE = r"""[\pL\pN][^\pL\pN]*["'“«’][^\pL\pN]*$|[”»][^\pL\pN]*$"""
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = dict(zip("013457@", "oieasta"))


class _ContextCue(IntFlag):
    OPENS_QUOTE = 1
    CLOSES_QUOTE = 2
    REPORTS = 4
    ADDRESSES = 8


def normalize_terms(words: pa.Array) -> pa.Array:
    """Decode leetspeak and normalize words for lexicon lookup."""
    for symbol, letter in _LEETSPEAK_MAP.items():
        words = pc.replace_substring(words, symbol, letter)
    return normalize_words(words)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of terms weighted from 0 to 1, with logistic regression coefficients for scoring.

    ``harmless`` is an allowlist of words that resemble a term. ``coefficients`` holds the intercept
    and the two feature weights. With the defaults, a single unquoted term flags a text.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-4.0, 4.0, 4.0)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature matrix and the hit count for each text.

        Each matrix row is ``[1, log1p(total weight), log1p(max window weight)]``.
        """
        words = Words.of(texts)
        weights, cues = (
            field.to_numpy() for field in self._describe(words.strings).flatten()
        )
        hits = np.flatnonzero(weights)
        rows = words.owners[hits]
        start = np.maximum(hits - CONTEXT_WORDS, words.offsets[rows])
        end = np.minimum(hits + CONTEXT_WORDS + 1, words.offsets[rows + 1])
        scores = weights[hits] * _context_factors(cues, hits, start, end)

        # Sum in fixed point so that results do not depend on a text's position in the batch.
        prefix_sums = (
            np.append(0, np.cumsum(np.rint(scores * 2**20).astype(np.int64))) / 2**20
        )
        max_window_sums = np.zeros(len(texts))
        window_sums = (
            prefix_sums[hits.searchsorted(end)] - prefix_sums[hits.searchsorted(start)]
        )
        np.maximum.at(max_window_sums, rows, window_sums)
        hit_offsets = hits.searchsorted(words.offsets)
        log_sums = np.log1p([np.diff(prefix_sums[hit_offsets]), max_window_sums])
        return np.column_stack([np.ones(len(texts)), *log_sums]), np.diff(hit_offsets)

    def weights_of(self, normalized_words: pa.Array) -> np.ndarray:
        """Return the weight of each normalized word, before context is applied."""
        words = normalized_words.to_pylist()
        term_indices, distances = self._trie.nearest(words)
        weights = (
            np.array([*self.terms.values(), 0.0])[term_indices] * PER_EDIT**distances
        )
        terms = list(self.terms)
        for i in np.flatnonzero(weights):
            if words[i] in self.harmless:
                weights[i] = 0
            elif words[i][0] != terms[term_indices[i]][0]:
                weights[i] *= INITIAL_MISMATCH_FACTOR
        return weights

    @cached_property
    def _trie(self) -> LexiconTrie:
        return LexiconTrie(list(self.terms))

    @cached_property
    def _describe(self) -> MemoizedFunction:
        return MemoizedFunction(self._describe_new)

    def _describe_new(self, words: pa.Array) -> pa.Array:
        normalized = normalize_terms(words)
        cue_masks = {
            _ContextCue.OPENS_QUOTE: pc.match_substring_regex(words, _OPENS_QUOTE),
            _ContextCue.CLOSES_QUOTE: pc.match_substring_regex(words, _CLOSES_QUOTE),
            _ContextCue.REPORTS: pc.is_in(normalized, pa.array(REPORTING_WORDS)),
            _ContextCue.ADDRESSES: pc.is_in(normalized, pa.array(ADDRESSING_WORDS)),
        }
        cues = sum(np.asarray(mask) * np.uint8(cue) for cue, mask in cue_masks.items())
        return build_struct_array(
            weight=self.weights_of(normalized).astype(np.float32), cues=cues
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_hits`` and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text. Null or empty text is scored as having no hits. No shuffle is
    needed, and only the model is broadcast.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        features, n_hits = broadcast_model.value.features(texts)
        log_odds = (features * broadcast_model.value.coefficients).sum(axis=1)
        return build_struct_array(score=sigmoid(log_odds), n_hits=n_hits)

    scored = expand_struct(
        docs,
        make_batched_udf(score_batch, "score double, n_hits long")(text_or_empty()),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _context_factors(
    cues: np.ndarray, hits: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return each hit's weight multiplier, based on the cues in its window ``[start, end)``."""

    def find_nearest_cues(cue: _ContextCue, side: str) -> tuple[np.ndarray, np.ndarray]:
        positions = np.concatenate(
            [[-1], np.flatnonzero(cues & np.uint8(cue)), [len(cues)]]
        )
        next_indices = positions.searchsorted(hits, side)
        return positions[next_indices - 1], positions[next_indices]

    def window_has_cue(cue: _ContextCue) -> np.ndarray:
        prev_pos, next_pos = find_nearest_cues(cue, "left")
        return (prev_pos >= start) | (next_pos < end)

    prev_open, _ = find_nearest_cues(_ContextCue.OPENS_QUOTE, "right")
    prev_close, next_close = find_nearest_cues(_ContextCue.CLOSES_QUOTE, "left")
    is_quoted = (prev_open >= start) & (prev_open > prev_close) & (next_close < end)
    factors = np.where(
        is_quoted,
        QUOTED,
        np.where(window_has_cue(_ContextCue.ADDRESSES), ADDRESSED, 1.0),
    )
    return factors * np.where(window_has_cue(_ContextCue.REPORTS), REPORTED, 1.0)
