"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from larder.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    unpack_string_array,
    build_string_array,
    segment_sums,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as flat arrays of byte spans.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` starts at byte ``text_offsets[t]`` and
    contains words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    data: np.ndarray
    in_word: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator: str | None = None) -> Words:
        """Split texts on ASCII whitespace, or on ``separator`` (one ASCII character) if given."""
        data, text_offsets = unpack_string_array(texts)
        in_word = ~is_space(data) if separator is None else data != ord(separator)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(
            data,
            in_word,
            text_offsets,
            starts,
            stops,
            starts.searchsorted(text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def strings(self) -> pa.StringArray:
        """All words as a flat string array."""
        return build_string_array(
            self.data[self.in_word], lengths_to_offsets(self.stops - self.starts)
        )

    @property
    def vocabulary(self) -> pa.StringArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return segment_sums(values, self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip everything except Unicode letters, marks and numbers."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+", "")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` values by repeatedly doubling the window size."""
    if len(hashes) < width:
        return hashes[:0]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = chained(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
