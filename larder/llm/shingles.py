"""Word shingle sets of documents, and the set signatures used by a prefix-filtering join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, col, lit, zip_with

from larder.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    search_sorted_hashes,
    runs,
)
from larder.llm.rows import KEY, KEY_SCHEMA, collect_most_frequent
from larder.llm.tasks import Batches, map_partitions, map_texts, split_text_batches
from larder.llm.words import Words, window_hashes

MIN_BITMAP_WORDS = 16
# Caps the broadcast table of common shingles at 16 MiB. All others are treated as equally rare.
MAX_COMMON_SHINGLES = 2**20
_COUNT_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """A Jaccard similarity threshold of ``percent`` over sets of ``shingle_words``-grams.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle becomes
    one shingle, and a text with no words matches nothing. Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent lies from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        window_size = self.shingle_words
        hashes = words.hashes()
        shingles = window_hashes(hashes, window_size)
        shingle_sets = []
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if count < window_size:
                shingle_sets.append(window_hashes(hashes[start : start + count], count))
            else:
                sorted_shingles = np.sort(
                    shingles[start : start + count - window_size + 1]
                )
                shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        return shingle_sets

    def least_overlap(self, size, other_size):
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def prefix_length(self, size: int) -> int:
        """Return the prefix length at which similar sets must overlap, under any global order."""
        return size * (100 - self.percent) // 100 + 1

    def bitmap_bits(self, size: int) -> int:
        """Return a power-of-two bitmap size that separates unrelated sets from similar ones."""
        max_distance = 2 * (size - self.least_overlap(size, size))
        return max(64 * MIN_BITMAP_WORDS, 1 << (4 * max_distance).bit_length())


def summarize_sets(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each keyed text's ``doc_id`` and set ``size``, ``prefix``, ``bitmap`` and digests.

    The prefix holds the set's rarest shingles. Each shingle flips one bit of the bitmap, so the
    Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    common_bc = df.sparkSession.sparkContext.broadcast(
        _find_common_shingles(df, config)
    )

    def summarize_batch(batch: pa.RecordBatch) -> dict:
        sets = config.sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        common_shingles, log_counts = common_bc.value
        frequencies = log_counts[
            search_sorted_hashes(common_shingles, np.concatenate(sets))
        ]
        prefixes = [
            shingles[
                np.argsort(set_frequencies, kind="stable")[: config.prefix_length(size)]
            ]
            for shingles, set_frequencies, size in zip(
                sets,
                np.split(frequencies, lengths_to_offsets(sizes)[1:-1]),
                sizes.tolist(),
            )
        ]
        return {
            **{name: batch[name] for name in (*KEY, "doc_id")},
            "size": sizes,
            "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "prefix_digest": [xxhash.xxh3_128_digest(prefix) for prefix in prefixes],
            "prefix": [prefix.view(np.int64) for prefix in prefixes],
            "bitmap": [
                _build_bitmap(shingles, config.bitmap_bits(len(shingles)))
                for shingles in sets
            ],
        }

    return map_texts(
        df.withColumn("doc_id", col("doc_id").cast("long")),
        summarize_batch,
        f"{KEY_SCHEMA}, doc_id long, size long, set_digest binary, prefix_digest binary, "
        "prefix array<long>, bitmap array<long>",
    )


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Count the bits that differ between two bitmaps. Returns null if their lengths differ."""
    bit_counts = zip_with(left, right, lambda x, y: bit_count(x.bitwiseXOR(y)))
    return aggregate(bit_counts, lit(0), lambda total, count: total + count)


def _build_bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def _find_common_shingles(
    df: DataFrame, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted common shingles and their log counts, with a trailing 0 for all others.

    All texts are scanned, but a task emits only the shingles it sees in more than one. Approximate
    counts are safe because they only order the shingles, and the join is exact in any order.
    """

    def count_duplicates(sets: list[np.ndarray]) -> dict:
        sorted_shingles = np.concatenate(sets)
        sorted_shingles.sort()
        duplicates = sorted_shingles[~run_start_mask(sorted_shingles)]
        starts, lengths = runs(duplicates)
        return {"shingle": duplicates[starts].view(np.int64), "n": lengths + 1}

    def count_shingles(batches: Batches) -> Iterator[dict]:
        buffer: list[np.ndarray] = []
        for batch in split_text_batches(batches):
            buffer.append(np.concatenate(config.sets(batch["text"].unique())))
            if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
                yield count_duplicates(buffer)
                buffer = []
        if buffer:
            yield count_duplicates(buffer)

    partial_counts_df = map_partitions(
        df.select("text"), count_shingles, "shingle long, n long"
    )
    totals_df = partial_counts_df.groupBy("shingle").agg(F.sum("n").alias("count"))
    most_frequent = collect_most_frequent(totals_df, "shingle", MAX_COMMON_SHINGLES)
    shingles = most_frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    log_counts = 4 * np.log2(most_frequent["count"].to_numpy()[order])
    return shingles[order], np.append(log_counts, 0).astype(np.uint8)
