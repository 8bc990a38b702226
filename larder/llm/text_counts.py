"""Per-text word, symbol and repetition counts, and Unicode script detection."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from larder.llm.arrays import (
    run_start_mask,
    range_mask,
    parent_indices,
    unpack_string_array,
)
from larder.llm.words import Words, chained, window_hashes

COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Supported Unicode scripts. Letters of any other script count as "Other".
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Tamil Thai Georgian Hangul "
    "Hiragana Katakana Han"
).split()
_SCRIPT_NAMES = pa.array(["None", "Other", *SCRIPTS])


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` metrics for each text. Texts must not be null."""
    words = Words.of(texts)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(words.text_offsets))

    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - count_bytes(~words.in_word),
        "n_symbols": count_bytes(is_symbol[words.data]),
        "n_dup_lines": _count_duplicate_lines(Words.of(texts, "\n"), words),
        "n_repeat_words": _count_repeated_words(words),
    }


def detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return the script with the most letters in each text, or "None" if it has no letters."""
    data, _ = unpack_string_array(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    n_scripts = len(_SCRIPT_NAMES)
    bins = (
        parent_indices(pc.utf8_length(texts).to_numpy()) * n_scripts
        + _script_table()[code_points]
    )
    letter_counts = np.bincount(bins, minlength=len(texts) * n_scripts).reshape(
        -1, n_scripts
    )
    letter_counts[:, 0] = 0
    return _SCRIPT_NAMES.take(letter_counts.argmax(axis=1))


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    has_words = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.stops
    )
    sorted_keys = np.sort((lines.owners << 32 | lines.codes)[has_words])
    return np.bincount(
        sorted_keys[~run_start_mask(sorted_keys)] >> 32, minlength=len(lines.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngrams = window_hashes(words.hashes(), REPEAT_WINDOW)[starts]
    ngram_keys = chained(ngrams, words.owners[starts].astype(np.uint64))
    order = np.argsort(ngram_keys)
    is_duplicate = ~run_start_mask(ngram_keys[order])
    repeat_starts = starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    return words.per_text(
        range_mask(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW)
    )


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table from each code point to its script's index in ``_SCRIPT_NAMES``."""
    table = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, range(0x40000)))
    patterns = [r"\p{L}+", *(rf"[\p{{L}}&&\p{{{script}}}]+" for script in SCRIPTS)]
    for script_index, pattern in enumerate(patterns, 1):
        for match in regex.finditer(pattern, characters, regex.VERSION1):
            table[match.start() : match.end()] = script_index
    return table
