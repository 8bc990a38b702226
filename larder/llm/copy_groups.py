"""Exact and near-duplicate removal with MinHash LSH, so that duplicates do not bias statistics.

A text's sketch has 16 band keys, each combining four MinHash values of its 3-word shingles. Two
texts with Jaccard similarity ``j`` share a key with probability ``1 - (1 - j**4)**16``: 100% for
exact duplicates, 99.98% at 0.8, and 0.16% at 0.1. No candidate pairs are generated and no text is
shuffled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from larder.llm.arrays import build_list_array, mix64, lengths_to_offsets
from larder.llm.shingles import SimilarityConfig
from larder.llm.words import chained

_KEYS, _HASHES_PER_KEY = 16, 4
_SHINGLE_CONFIG = SimilarityConfig(shingle_words=3)
# Multiplying by an odd number permutes the 64-bit hash space.
_MINHASH_MULTIPLIERS = mix64(
    np.arange(1, _KEYS * _HASHES_PER_KEY + 1, dtype=np.uint64)
) | np.uint64(1)


def compute_sketches(texts: pa.Array) -> pa.ListArray:
    """Compute the LSH band keys of non-null texts. A text with no words gets no keys."""
    shingle_sets = _SHINGLE_CONFIG.sets(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.array(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _MINHASH_MULTIPLIERS
        ]
    )
    keys = reduce(chained, np.split(minhashes, _HASHES_PER_KEY))
    return build_list_array(
        keys.T.ravel().view(np.int64), lengths_to_offsets(_KEYS * (sizes > 0))
    )


def deduplicate_by_sketch(df: DataFrame) -> DataFrame:
    """Keep the rows that share no ``sketch`` key with a row that has a smaller ``digest``.

    Rows with the same digest are deduplicated. ``df`` is read twice, so materialize it first.
    Duplicates are combined by partial aggregation, so large groups do not cause skew.
    """
    representatives = (
        df.select("digest", explode("sketch").alias("key"))
        .groupBy("key")
        .agg(F.min("digest").alias("digest"))
        .groupBy("digest")
        .count()
        .filter(col("count") == _KEYS)
    )
    return (
        df.drop("sketch")
        .dropDuplicates(["digest"])
        .join(representatives.select("digest"), "digest")
    )
