"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from tests.support import data_dir, table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic edge cases: nulls, whitespace, Unicode, special tokens and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces\n\n\nand lines \n",
    "it's I'LL we've 'quoted' o'clock!'s",
    "no\u00a0break \u00a0 em\u2003 space\u3000 \u0085 next\x1c \x1f.",
    "é è. ß, ñ! × . 2×3 日本語のテキスト。 Привет, мир! 👩\u200d👩\u200d👧 ▁ ▁x",
    "a<|endoftext|>b <|endoftext|> <|endoftext| \n<|endoftext|><|endoftext|>",
    "nul\x00byte \ufffd 1234567890 3.14",
    "a" * 3001 + " " + "=" * 700 + " " * 300 + "ab" * 900,
]


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return WORD_PATTERN.findall(text or "")


def documents(spark, rows, partitions: int = 3):
    """Create a repartitioned DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, "doc_id long, text string", list(rows)).repartition(partitions)


def sample(name: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
