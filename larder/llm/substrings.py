"""Exact substring deduplication across a corpus, using a suffix tree.

Most suffixes would be shallow leaves, so a lossless prefilter keeps them out of the tree. Each
window's anchor is its minimizer, the n-gram with the smallest hash. Identical windows have the same
anchor, so a window with a unique anchor cannot repeat. The passages around the remaining anchors
are deduplicated and inserted into the tree, which determines which of their windows repeat.
Overlapping leaves under its full-depth nodes are then merged into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    zip_with,
)

from larder.llm.arrays import (
    range_mask,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
    runs,
    build_string_array,
    build_struct_array,
    segment_sums,
)
from larder.llm.rows import (
    KEY,
    KEY_SCHEMA,
    keyed_texts,
    stored,
    join_document_attributes,
    expand_struct,
)
from larder.llm.suffix_trees import SuffixForest
from larder.llm.tasks import make_batched_udf, map_texts
from larder.llm.words import Words, window_hashes
from larder.operators.joins import salted_join

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeats(
    docs_df: DataFrame, min_words: int = 35, group_size: int = 250_000
) -> DataFrame:
    """Remove every repeated passage of at least ``min_words`` words from ``text``.

    Words are split on ASCII whitespace and compared without normalization. Repeats are detected on
    the original input, and all occurrences are removed, even if they overlap or are in the same
    document. A duplicate row therefore loses all its words unless it is shorter than ``min_words``,
    as null and empty texts are. Whitespace in the remaining text is preserved.

    Adds ``n_words`` (the input word count), ``n_removed`` and ``repeats`` (the removed word ranges,
    sorted, each as ``[start, stop)``). ``group_size`` is the number of suffixes that a task holds
    in memory at once, and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    annotated_df = join_document_attributes(
        docs_df,
        _find_maximal_repeats(
            keyed_texts(docs_df), SuffixForest(min_words, group_size)
        ),
        lambda row: {"repeats": coalesce(row["repeats"], array().cast(_SPANS_TYPE))},
    )
    remove_spans_udf = make_batched_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    return expand_struct(
        annotated_df, remove_spans_udf(make_valid_utf8("text"), "repeats")
    )


def _find_maximal_repeats(texts: DataFrame, forest: SuffixForest) -> DataFrame:
    """Return the key and ``repeats`` of each document that contains a repeated passage."""
    candidates_df = stored(_find_candidate_passages(texts, forest.depth))
    passages_df = stored(
        candidates_df.groupBy("digest", "n_words")
        .agg(F.first("text").alias("text"), (count("*") > 1).alias("copied"))
        .withColumn("passage", monotonically_increasing_id())
    )
    spans_df = stored(
        forest.deep_leaves(passages_df)
        .groupBy("passage")
        .agg(sort_array(collect_list("offset")).alias("offsets"))
        .select("passage", _merge_windows(col("offsets"), forest.depth).alias("spans"))
        .join(passages_df.select("passage", "digest"), "passage")
    )
    joined_df = salted_join(
        candidates_df.select(*KEY, "first", "digest"), spans_df, ["digest"], "inner"
    )
    doc_offsets = [
        (col("first") + col(bound)).alias(bound) for bound in ("start", "stop")
    ]
    return stored(
        joined_df.select(*KEY, "first", inline("spans"))
        .groupBy(*KEY)
        .agg(sort_array(collect_set(struct(*doc_offsets))).alias("repeats"))
    )


def _find_candidate_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Find passages covering all windows with a non-unique anchor, with word offset ``first``."""
    anchors_df = map_texts(
        texts,
        lambda batch: _compute_anchors(batch, window_size),
        f"anchor long, {KEY_SCHEMA}, windows long",
    )
    # Querying for the unique anchors lets Spark partially aggregate hot ones before the shuffle.
    unique_windows_df = stored(
        anchors_df.groupBy("anchor")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in (*KEY, "windows")),
        )
        .filter("n = 1")
        .groupBy(*KEY)
        .agg(collect_list("windows").alias("cleared"))
    )
    return map_texts(
        texts.join(unique_windows_df, list(KEY), "left"),
        lambda batch: _extract_candidate_passages(batch, window_size),
        f"{KEY_SCHEMA}, first int, n_words int, text string",
    ).withColumn("digest", unhex(sha2("text", 256)))


def _compute_anchors(batch: pa.RecordBatch, window_size: int) -> dict:
    """Emit one row per run of windows sharing an anchor. ``windows`` packs its start and length."""
    words = Words.of(batch["text"])
    starts = words.window_starts(window_size)
    ngram_size = max(1, window_size // 3)
    ngrams = window_hashes(words.hashes(), ngram_size)

    # Pack each n-gram's position into the low 32 bits, so the minimum also gives the argmin.
    minima = ngrams >> np.uint64(32) << np.uint64(32) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    n_covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step

    anchor_positions = minima[starts].astype(np.uint32)
    run_starts, run_lengths = runs(anchor_positions)
    row_indices = words.owners[starts[run_starts]]
    return {
        "anchor": ngrams[anchor_positions[run_starts]].view(np.int64),
        **{name: batch[name].take(row_indices) for name in KEY},
        "windows": (starts[run_starts] - words.offsets[row_indices]) << 32
        | run_lengths,
    }


def _extract_candidate_passages(batch: pa.RecordBatch, window_size: int) -> dict:
    words = Words.of(batch["text"])
    unique_runs, offsets = unpack_list_array(batch["cleared"])
    unique_starts, unique_lengths = np.divmod(unique_runs.to_numpy(), 2**32)
    unique_starts += words.offsets[parent_indices(np.diff(offsets))]
    starts = words.window_starts(window_size)
    starts = starts[
        ~range_mask(len(words), unique_starts, unique_starts + unique_lengths)[starts]
    ]

    # Merge overlapping or adjacent windows into one passage.
    segment_ids = np.cumsum(np.diff(starts, prepend=0) > window_size)
    run_starts, run_lengths = runs(segment_ids, words.owners[starts])
    span_starts = starts[run_starts]
    span_stops = starts[run_starts + run_lengths - 1] + window_size
    row_indices = words.owners[span_starts]
    byte_ranges = zip(
        words.starts[span_starts].tolist(), words.stops[span_stops - 1].tolist()
    )
    return {
        **{name: batch[name].take(row_indices) for name in KEY},
        "first": (span_starts - words.offsets[row_indices]).astype(np.int32),
        "n_words": (span_stops - span_starts).astype(np.int32),
        "text": [words.data[start:stop].tobytes() for start, stop in byte_ranges],
    }


def _merge_windows(offsets: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows at the sorted ``offsets`` into maximal spans."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > window_size, lit(True))

    first_offsets = F.filter(
        offsets, lambda offset, i: has_gap(get(offsets, i - 1), offset)
    )
    last_offsets = F.filter(
        offsets, lambda offset, i: has_gap(offset, get(offsets, i + 1))
    )
    return zip_with(
        first_offsets,
        last_offsets,
        lambda first, last: struct(first, last + window_size),
    ).cast(_SPANS_TYPE)


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace, or also its leading if it ends the text."""
    words = Words.of(texts.fill_null(""))
    spans, offsets = unpack_list_array(repeats)
    row_indices = parent_indices(np.diff(offsets))
    starts, stops = (
        field.to_numpy() + words.offsets[row_indices] for field in spans.flatten()
    )
    at_start = starts == words.offsets[row_indices]
    at_end = stops == words.offsets[row_indices + 1]

    prev_word_stops = np.where(
        at_start, words.text_offsets[row_indices], words.stops[starts - 1]
    )
    byte_starts = np.where(at_end, prev_word_stops, words.starts[starts])
    byte_stops = np.where(
        at_end,
        words.text_offsets[row_indices + 1],
        words.starts.take(stops, mode="clip"),
    )
    bounds = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    cleaned_texts = build_string_array(
        words.data[keep_mask],
        words.text_offsets - lengths_to_offsets(byte_stops - byte_starts)[offsets],
    )
    return build_struct_array(
        text=pc.if_else(texts.is_null(), None, cleaned_texts),
        n_words=words.counts,
        n_removed=segment_sums(stops - starts, offsets),
    )
