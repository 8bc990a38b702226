"""A distributed suffix tree over passages, built as independent subtrees of bounded size.

Partitioning follows ERA (Mansour et al., 2011). A hot prefix, shared by too many suffixes, is
extended until its suffixes fit in memory, and prefixes are then packed into groups. Each group's
subtrees are built top-down: every step compares only the suffixes that still share a node, on a
longer range of words than the previous step.

The tree is truncated at the minimum repeat length. Each suffix is shuffled as one 64-bit
fingerprint per range of words, so no task needs random access to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larder.llm.arrays import run_start_mask, mix64, search_sorted_hashes
from larder.llm.rows import collect_most_frequent
from larder.llm.tasks import map_groups, map_texts, numbers
from larder.llm.words import Words, chained, window_hashes
from larder.session import shuffle_partitions

# Caps the broadcast set of hot prefixes at 32 MiB, regardless of corpus size.
MAX_HOT_PREFIXES = 2**22
# A prefix is hot if its suffixes alone would fill this fraction of a group.
_HOT_PREFIX_RATIO = 0.5
_SAMPLES_PER_HOT_PREFIX = 16


@dataclass(frozen=True)
class SuffixForest:
    """A word-level suffix tree, ``depth`` words deep, in groups of about ``group_size`` leaves."""

    depth: int
    group_size: int

    def deep_leaves(self, passages_df: DataFrame) -> DataFrame:
        """Return the ``passage`` and word ``offset`` of suffixes under full-depth internal nodes.

        ``passages_df`` must be materialized, with a unique ``passage`` id, ``text``, ``n_words``
        and a ``copied`` flag for duplicates. A suffix of a duplicate represents multiple leaves.
        """
        spark = passages_df.sparkSession
        n_suffixes = (
            passages_df.agg(F.sum(col("n_words") - self.depth + 1)).first()[0] or 0
        )
        # Groups only have to fit in memory, but smaller ones balance the load across tasks.
        n_groups = max(
            math.ceil(n_suffixes / self.group_size), 8 * shuffle_partitions(spark)
        )
        hot_threshold = max(
            _SAMPLES_PER_HOT_PREFIX, int(n_suffixes / n_groups * _HOT_PREFIX_RATIO)
        )
        hot_prefixes_bc = spark.sparkContext.broadcast(
            self._crowded_prefixes(passages_df, hot_threshold)
        )

        symbol_schema = ", ".join(f"{name} long" for name in self._symbol_names)
        suffixes_df = map_texts(
            passages_df.select("passage", "text", "copied"),
            lambda batch: self._grouped_suffixes(
                batch, hot_prefixes_bc.value, n_groups
            ),
            f"group long, passage long, offset int, repeats boolean, {symbol_schema}",
        )
        return map_groups(
            suffixes_df, ["group"], self._build, "passage long, offset int"
        )

    @cached_property
    def _ranges(self) -> list[tuple[int, int]]:
        """The word range that each tree level branches on, growing geometrically from one word."""
        bounds = [0]
        while 2 * (bound := 3 * bounds[-1] + 1) <= self.depth:
            bounds.append(bound)
        return list(pairwise([*bounds, self.depth]))

    @property
    def _symbol_names(self) -> list[str]:
        return [f"words_to_{stop}" for _, stop in self._ranges]

    def _suffixes(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the row index, word offset and symbols of suffixes of at least ``depth`` words."""
        words = Words.of(batch["text"])
        hashes = words.hashes()
        starts = words.window_starts(self.depth)
        row_indices = words.owners[starts]
        symbols = [
            window_hashes(hashes, hi - lo)[starts + lo] for lo, hi in self._ranges
        ]
        return row_indices, starts - words.offsets[row_indices], symbols

    def _crowded_prefixes(
        self, passages_df: DataFrame, hot_threshold: int
    ) -> np.ndarray:
        """Return sorted hashes of prefixes shared by roughly ``hot_threshold`` or more suffixes.

        Prefixes of any length qualify. Counts come from a uniform sample and only affect
        partitioning.
        """
        stride = np.uint64(hot_threshold // _SAMPLES_PER_HOT_PREFIX)

        def sample_prefixes(batch: pa.RecordBatch) -> dict:
            row_indices, offsets, symbols = self._suffixes(batch)
            is_sampled = (
                _hash_suffix_positions(batch, row_indices, offsets) % stride == 0
            )
            prefixes = accumulate((symbol[is_sampled] for symbol in symbols), chained)
            return {"prefix": np.concatenate(list(prefixes)).view(np.int64)}

        prefix_counts_df = (
            map_texts(
                passages_df.select("passage", "text"), sample_prefixes, "prefix long"
            )
            .groupBy("prefix")
            .count()
            .filter(col("count") >= _SAMPLES_PER_HOT_PREFIX)
        )
        most_frequent = collect_most_frequent(
            prefix_counts_df, "prefix", MAX_HOT_PREFIXES
        )
        return np.sort(most_frequent["prefix"].to_numpy().view(np.uint64))

    def _grouped_suffixes(
        self, batch: pa.RecordBatch, hot_prefixes: np.ndarray, n_groups: int
    ) -> dict:
        """Assign each suffix to a group by its shortest prefix that is not hot."""
        row_indices, offsets, symbols = self._suffixes(batch)
        prefixes = symbols[0].copy()
        hot_indices = np.flatnonzero(search_sorted_hashes(hot_prefixes, prefixes) >= 0)
        for symbol in symbols[1:]:
            prefixes[hot_indices] = chained(prefixes[hot_indices], symbol[hot_indices])
            hot_indices = hot_indices[
                search_sorted_hashes(hot_prefixes, prefixes[hot_indices]) >= 0
            ]

        # A prefix still hot at full depth is a known repeat, so its leaves need not be co-located.
        passage_ids, is_duplicate = numbers(batch, "passage", "copied")
        is_known_repeat = is_duplicate[row_indices]
        is_known_repeat[hot_indices] = True
        prefixes[hot_indices] = _hash_suffix_positions(
            batch, row_indices[hot_indices], offsets[hot_indices]
        )
        return {
            "group": (prefixes % np.uint64(n_groups)).view(np.int64),
            "passage": passage_ids[row_indices],
            "offset": offsets.astype(np.int32),
            "repeats": is_known_repeat,
            **{
                name: symbol.view(np.int64)
                for name, symbol in zip(self._symbol_names, symbols)
            },
        }

    def _build(self, suffixes: pa.RecordBatch) -> Iterator[dict]:
        """Build complete groups' subtrees by level, pruning unique suffixes as shallow leaves."""
        active = np.arange(len(suffixes))
        node_ids = np.zeros(len(suffixes), np.int64)
        for symbol in numbers(suffixes, *self._symbol_names):
            order = np.lexsort((symbol[active], node_ids))
            active = active[order]
            node_ids = np.cumsum(run_start_mask(node_ids[order], symbol[active]))
            is_internal = np.bincount(node_ids)[node_ids] > 1
            active = active[is_internal]
            node_ids = node_ids[is_internal]

        passage_ids, offsets, is_known_repeat = numbers(
            suffixes, "passage", "offset", "repeats"
        )
        is_repeat = is_known_repeat.copy()
        is_repeat[active] = True
        yield {"passage": passage_ids[is_repeat], "offset": offsets[is_repeat]}


def _hash_suffix_positions(
    batch: pa.RecordBatch, row_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash each suffix's passage id and offset, independently of its content."""
    passage_ids = batch["passage"].to_numpy().view(np.uint64)
    return chained(mix64(passage_ids)[row_indices], offsets.astype(np.uint64))
