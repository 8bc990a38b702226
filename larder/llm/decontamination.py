"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed is a mask that selects some words of a span and ignores the rest. The selected words
are hashed at every position in the documents and benchmark items, and the two are joined on the
hash. Each hit is then verified by comparing the surrounding words. The masks guarantee that, for
any placement of substitutions in a window, at least one mask avoids them, so no overlap is missed.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from larder.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    slices_by_weight,
    search_sorted_hashes,
    ranges,
    runs,
    segment_sums,
)
from larder.llm.rows import (
    KEY,
    KEY_SCHEMA,
    keyed_texts,
    stored,
    join_document_attributes,
)
from larder.llm.tasks import map_texts, text_or_empty
from larder.llm.words import Words, hash_strings, normalize_words
from larder.operators.joins import union_all

logger = logging.getLogger(__name__)

_HITS_PER_BATCH = 2**16
_OVERLAP_SCHEMA = f"{KEY_SCHEMA}, doc_id long, item_id long, start long, stop long, substitutions long"


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    Items shorter than the window must match over their full length. Those with at least
    ``short_words`` words may have one mismatch, which requires the lower-weight ``short_masks``.
    Items under ``least_words`` words are too short to indicate contamination. In a mask, ``#``
    marks a word that must match and ``-`` a wildcard.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######", "##--#-#--##")
    short_words: int = 8
    short_masks: tuple[str, ...] = ("#####", "###-###")

    def __post_init__(self) -> None:
        _validate_mask_coverage(self.masks, self.window, self.substitutions)
        _validate_mask_coverage(
            self.short_masks, self.short_words, self.short_substitutions
        )

    @property
    def short_substitutions(self) -> int:
        """Substitutions allowed in a short item: one, unless ``substitutions`` is zero."""
        return min(self.substitutions, 1)

    @property
    def least_words(self) -> int:
        """Minimum word count of a searchable item."""
        return min(self.short_words, *map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    seeds: SpacedSeeds | None = None,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per span shared by a document and a benchmark item (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, the document word offsets ``start`` and ``stop``
    (exclusive), and the number of ``substitutions`` in the span. Words are normalized to lowercase
    letters and digits, and skipped if nothing remains. Null and empty texts never match, and items
    are deduplicated. Logs a warning with the number of items too short to search for.

    Items are broadcast in blocks of about ``block_bytes``. The documents are scanned once per block
    and never shuffled.
    """
    return _compute_overlaps(docs, items, seeds or SpacedSeeds(), block_bytes).drop(
        *KEY
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    seeds: SpacedSeeds | None = None,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``longest_overlap``, matching as in ``find_overlaps``.

    All items with a null id count as a single item.
    """
    overlap_stats = (
        _compute_overlaps(docs, items, seeds or SpacedSeeds(), block_bytes)
        .groupBy(*KEY, "item_id")
        .agg(F.max(col("stop") - col("start")).alias("words"))
        .groupBy(*KEY)
        .agg(count("*").alias("items"), F.max("words").alias("words"))
    )
    return join_document_attributes(
        docs,
        stored(overlap_stats),
        lambda stats: {
            "contaminated": stats.isNotNull(),
            "n_items": coalesce(stats["items"], lit(0)),
            "longest_overlap": coalesce(stats["words"], lit(0)),
        },
    )


def _compute_overlaps(
    docs: DataFrame, items: DataFrame, seeds: SpacedSeeds, block_bytes: int
) -> DataFrame:
    items = items.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    texts = keyed_texts(docs, "doc_id").withColumn("doc_id", col("doc_id").cast("long"))
    skipped_counts = []

    def find_block_overlaps(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = _SeedIndex(block_items.distinct().toArrow(), seeds)
        skipped_counts.append(index.too_short)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        matches = stored(
            map_texts(
                texts,
                lambda batch: broadcast_index.value.overlaps(batch),
                _OVERLAP_SCHEMA,
            )
        )
        broadcast_index.unpersist()
        return matches

    overlaps = union_all(
        [find_block_overlaps(block_id) for block_id in range(num_blocks)]
    )
    if num_skipped := sum(skipped_counts):
        logger.warning(
            "%d items under %d words were not searched for",
            num_skipped,
            seeds.least_words,
        )
    return overlaps


class _HashedTexts:
    """Normalized word hashes for a batch of texts, concatenated into one flat array."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts)
        normalized = normalize_words(words.vocabulary)
        is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[words.codes]
        self.words = hash_strings(normalized)[words.codes[is_nonempty]]
        self.offsets = lengths_to_offsets(is_nonempty)[words.offsets]

    def seeds(self, mask: str) -> np.ndarray:
        """Hash the words selected by ``mask`` at each position, even across text boundaries."""
        hashes = np.zeros(max(len(self.words) - len(mask) + 1, 0), np.uint64)
        for pos in _mask_positions(mask):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += self.words[pos : pos + len(hashes)]
        return mix64(hashes)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position."""
        return self.offsets.searchsorted(positions, "right") - 1

    def around(
        self, positions: np.ndarray, shifts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of context words per position, and a mask of those within the same text."""
        context_positions = positions[:, None] + shifts
        rows = self.rows_at(positions)[:, None]
        in_bounds = (context_positions >= self.offsets[rows]) & (
            context_positions < self.offsets[rows + 1]
        )
        return self.words.take(context_positions, mode="clip"), in_bounds


class _SeedIndex:
    """Index over a block of benchmark items, with seed positions sorted by hash."""

    def __init__(self, items: pa.Table, seeds: SpacedSeeds) -> None:
        self.rule = seeds
        self.ids = items["item_id"].combine_chunks()
        self.items = _HashedTexts(items["text"].combine_chunks())
        lengths = np.diff(self.items.offsets)
        self.too_short = int(np.sum(lengths < seeds.least_words))
        is_short = (lengths >= seeds.short_words) & (lengths < seeds.window)
        self.tables = []
        for masks, is_eligible in (seeds.masks, ~is_short), (
            seeds.short_masks,
            is_short,
        ):
            for mask in masks if is_eligible.any() else ():
                hashes = self.items.seeds(mask)
                seed_counts = np.maximum(lengths - len(mask) + 1, 0) * is_eligible
                positions = ranges(self.items.offsets[:-1], seed_counts).astype(
                    np.int32
                )
                positions = positions[np.argsort(hashes[positions])]
                self.tables.append((mask, hashes[positions], positions))

    def overlaps(self, batch: pa.RecordBatch) -> dict:
        """Find overlaps between a batch of documents and the indexed items."""
        texts = _HashedTexts(batch["text"])
        windows = [self._verified(texts, *hits) for hits in self._hits(texts)]
        start, stop, shift = _unique_windows(
            np.concatenate([np.zeros((3, 0), np.int64), *windows], 1)
        )
        doc_idx, item_idx = texts.rows_at(start), self.items.rows_at(start + shift)

        # Merge overlapping or adjacent windows with the same document, item and alignment.
        span_ids = np.cumsum(start > np.roll(stop, 1))
        first, counts = runs(span_ids, shift, doc_idx, item_idx)
        start, stop, shift, doc_idx = (
            start[first],
            stop[first + counts - 1],
            shift[first],
            doc_idx[first],
        )
        lengths = stop - start
        doc_positions = ranges(start, lengths)
        item_positions = ranges(start + shift, lengths)
        mismatches = texts.words[doc_positions] != self.items.words[item_positions]
        return {
            **{name: batch[name].take(doc_idx) for name in (*KEY, "doc_id")},
            "item_id": self.ids.take(item_idx[first]),
            "start": start - texts.offsets[doc_idx],
            "stop": stop - texts.offsets[doc_idx],
            "substitutions": segment_sums(mismatches, lengths_to_offsets(lengths)),
        }

    def _hits(self, texts: _HashedTexts):
        """Yield batches of document and item positions whose seed hashes match."""
        for mask, item_hashes, item_positions in self.tables:
            doc_hashes = texts.seeds(mask)
            match_starts = search_sorted_hashes(item_hashes, doc_hashes)
            doc_positions = np.flatnonzero(match_starts >= 0)
            counts = (
                item_hashes.searchsorted(doc_hashes[doc_positions], "right")
                - match_starts[doc_positions]
            )
            for chunk in slices_by_weight(counts, _HITS_PER_BATCH):
                matches = item_positions[
                    ranges(match_starts[doc_positions[chunk]], counts[chunk])
                ]
                yield np.repeat(doc_positions[chunk], counts[chunk]), matches

    def _verified(
        self, texts: _HashedTexts, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Verify hits and return each matching window's start, stop and document-to-item shift."""
        window = self.rule.window
        shifts = np.arange(1 - window, window)
        doc_words, in_doc = texts.around(doc_positions, shifts)
        item_words, in_item = self.items.around(item_positions, shifts)
        costs = np.where(in_doc & in_item, doc_words != item_words, window)
        prefix_sums = np.pad(np.cumsum(costs, axis=1), ((0, 0), (1, 0)))

        item_lengths = np.diff(self.items.offsets)[self.items.rows_at(item_positions)]
        width = np.minimum(item_lengths, window)
        max_substitutions = np.select(
            [width == window, width >= self.rule.short_words],
            [self.rule.substitutions, self.rule.short_substitutions],
        )
        end_sums = np.take_along_axis(
            prefix_sums, np.arange(window) + width[:, None], axis=1
        )
        hit, offset = np.nonzero(
            end_sums - prefix_sums[:, :window] <= max_substitutions[:, None]
        )
        start = doc_positions[hit] + shifts[offset]
        return _unique_windows(
            np.stack([start, start + width[hit], (item_positions - doc_positions)[hit]])
        )


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


def _validate_mask_coverage(
    masks: tuple[str, ...], window: int, substitutions: int
) -> None:
    """Raise ``ValueError`` if some placement of substitutions in a window breaks every mask."""
    placements = [
        {shift + pos for pos in _mask_positions(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    for replaced in combinations(range(window), substitutions):
        if not any(placement.isdisjoint(replaced) for placement in placements):
            raise ValueError(
                f"the masks would miss a window whose words {replaced} differ"
            )


def _unique_windows(windows: np.ndarray) -> np.ndarray:
    """Sort and deduplicate windows (one per column), with the last row as the primary sort key."""
    windows = windows[:, np.lexsort(windows)]
    return windows[:, run_start_mask(*windows)]
