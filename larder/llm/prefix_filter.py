"""Generate candidate pairs from groups of sets that share a prefix shingle.

The unit of comparison is a *cell*: the sets in one group that are known to be connected. Cells
that share a prefix shingle form a bucket, and large buckets are split into tiles of bounded size.
Each tile's task generates and filters cell pairs, returning a limited number of candidates per cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    bool_or,
    ceil,
    col,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from larder.llm.arrays import (
    run_start_mask,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    ranges,
    runs,
)
from larder.llm.bloom import apply_bloom_filter
from larder.llm.rows import stored
from larder.llm.shingles import MIN_BITMAP_WORDS, SimilarityConfig
from larder.llm.tasks import map_groups, numbers
from larder.operators.joins import salted_join

_PAIRS_PER_BATCH = 2**17


def find_shared_prefixes(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the prefix entries (``group``, ``shingle``, ``position``) that may match another set.

    ``load`` approximates the number of groups in the shingle's bucket. Near-duplicates share most
    of their prefix, so buckets with identical groups are deduplicated, keeping the earliest.
    """
    entries = groups.select(
        "group", "size", "several", posexplode("prefix").alias("position", "shingle")
    )
    # A similar pair's first shared shingle must be in the smaller set's shorter indexing prefix.
    percent, size = similarity.percent, col("size")
    in_index_prefix = (size - col("position")) * (100 + percent) >= 2 * percent * size
    buckets = stored(
        entries.groupBy("shingle")
        .agg(
            F.sum(when(col("several"), 2).otherwise(1)).alias("load"),
            bool_or(in_index_prefix).alias("early"),
            (100 * F.min(size) >= percent * F.max(size)).alias("sizes_fit"),
            F.min("position").alias("position"),
            F.min("group").alias("first_group"),
            bit_xor(xxhash64("group")).alias("all_groups"),
        )
        .filter("early AND (load > 2 OR load = 2 AND sizes_fit)")
        .groupBy("first_group", "all_groups", "load")
        .agg(min_by("shingle", "position").alias("shingle"))
        .select("shingle", "load")
    )
    prefiltered = apply_bloom_filter(
        entries.drop("size", "several"), buckets, ["shingle"]
    )
    return salted_join(prefiltered, buckets, ["shingle"], "inner", group_size="load")


def build_cells(members: DataFrame) -> DataFrame:
    """Return one row per cell with its ``leader``, the leader's ``bitmap`` and a ``slack`` bound.

    The slack is 0 for a single set, and otherwise exceeds every member's Hamming distance from the
    leader. It is derived from ``drift``, each set's distance from its group's reference bitmap.
    """
    leader = F.min(struct("drift", "node", "bitmap"))
    slack = when(F.count("*") > 1, F.min("drift") + F.max("drift") + 1).otherwise(0)
    return members.groupBy("cell", "group", "component", "size").agg(
        leader["node"].alias("leader"),
        leader["bitmap"].alias("bitmap"),
        slack.alias("slack"),
    )


def assign_sampled_tiles(
    entries: DataFrame, cells: DataFrame, tile_size: int
) -> DataFrame:
    """Hash each entry to a single tile, so it is compared with a sample of its bucket."""
    tile = pmod(xxhash64("shingle", "group"), ceil(col("load") / tile_size))
    tiled = entries.withColumns({"tile": tile, "asks": lit(True), "answers": lit(True)})
    return tiled.join(cells, "group").drop("group", "load")


def assign_exhaustive_tiles(
    entries: DataFrame, cells: DataFrame, tile_size: int
) -> DataFrame:
    """Assign entries to tiles so that every cross-component cell pair in a bucket is compared.

    Cells in a bucket's largest component are only probe targets and never probe other cells, so
    near-duplicates that are already connected are never compared, however many there are.
    """
    labeled = entries.drop("load").join(cells.select("group", "component"), "group")
    largest = F.max(struct("count", "component"))
    total = F.sum("count")
    grids = stored(
        labeled.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            largest["component"].alias("largest"),
            ceil((total - largest["count"]) / tile_size).alias("rows"),
            ceil(total / tile_size).alias("columns"),
        )
        .filter("rows > 0")
    )
    n_rows = col("rows")
    n_cols = col("columns")
    tile = col("tile")
    row, column = (
        pmod(xxhash64("group", "component"), count) for count in (n_rows, n_cols)
    )
    is_probe = col("component") != col("largest")
    column_tiles = sequence(column, n_rows * n_cols - 1, n_cols)
    row_tiles = sequence(row * n_cols, (row + 1) * n_cols - 1)
    tile_ids = when(is_probe, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tiled = (
        salted_join(labeled, grids, ["shingle"], "inner", spread_like=entries)
        .withColumn("tile", explode(tile_ids))
        .withColumn("asks", is_probe & (floor(tile / n_cols) == row))
        .withColumn("answers", tile % n_cols == column)
    )
    return tiled.join(cells, ["group", "component"]).drop(
        "group", "largest", "rows", "columns"
    )


def find_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, most: int
) -> DataFrame:
    """Return up to ``most`` ``partner`` cells per ``cell`` that pass all filters, with ``rank``."""
    candidates = map_groups(
        tiles,
        ["shingle", "tile"],
        partial(_filter_pairs, similarity, most),
        "cell long, doubtful boolean, partner long",
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("doubtful", "partner"))
    return candidates.distinct().withColumn("rank", rank).filter(col("rank") <= most)


def _filter_pairs(
    similarity: SimilarityConfig, most: int, tiles: pa.RecordBatch
) -> Iterator[dict]:
    cell, component, size, position, slack = numbers(
        tiles, "cell", "component", "size", "position", "slack"
    )
    bitmaps, offsets = unpack_list_array(tiles["bitmap"])
    bitmaps = bitmaps.to_numpy().view(np.uint64)
    remaining = size - position
    for x, y in _iter_pair_batches(tiles, np.diff(offsets) // MIN_BITMAP_WORDS):
        # Positional filter: from the first shared shingle on, both sets need min_overlap shingles.
        min_overlap = similarity.least_overlap(size[x], size[y])
        mask = (component[x] != component[y]) & (
            np.minimum(remaining[x], remaining[y]) >= min_overlap
        )
        x = x[mask]
        y = y[mask]
        min_overlap = min_overlap[mask]

        max_distance = size[x] + size[y] - 2 * min_overlap
        lower_bound = (
            _pairwise_hamming_distances(bitmaps, offsets, x, y) - slack[x] - slack[y]
        )
        mask = lower_bound <= max_distance
        candidates = np.stack([cell[x], 4 * lower_bound > 3 * max_distance, cell[y]])[
            :, mask
        ]

        candidates = candidates[:, np.lexsort(candidates[::-1])]
        candidates = candidates[:, run_start_mask(*candidates)]
        starts, lengths = runs(candidates[0])
        cells, borderline, partners = candidates[
            :, ranges(starts, np.minimum(lengths, most))
        ]
        yield {"cell": cells, "doubtful": borderline == 1, "partner": partners}


def _pairwise_hamming_distances(
    bitmaps: np.ndarray, offsets: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding the longer bitmap to the shorter length."""
    x_lengths = offsets[x + 1] - offsets[x]
    y_lengths = offsets[y + 1] - offsets[y]
    distances = np.zeros(len(x), np.int64)
    shapes = x_lengths << 32 | y_lengths
    for shape in np.unique(shapes):
        pairs, lengths = np.flatnonzero(shapes == shape), divmod(shape, 2**32)
        pair_bitmaps = [
            sliding_window_view(bitmaps, n)[offsets[rows[pairs]]]
            for rows, n in zip((x, y), lengths)
        ]
        chunks = np.concatenate(pair_bitmaps, axis=1).reshape(
            len(pairs), -1, min(lengths)
        )
        distances[pairs] = np.bitwise_count(np.bitwise_xor.reduce(chunks, axis=1)).sum(
            axis=1
        )
    return distances


def _iter_pair_batches(
    tiles: pa.RecordBatch, cost: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's probe (``asks``) and target (``answers``) row pairs in bounded batches."""
    _, lengths = runs(*numbers(tiles, "shingle", "tile"))
    tile_by_row = parent_indices(lengths)
    probes, targets = map(np.flatnonzero, numbers(tiles, "asks", "answers"))
    targets_per_tile = np.bincount(tile_by_row[targets], minlength=len(lengths))
    starts = lengths_to_offsets(targets_per_tile)[tile_by_row[probes]]
    counts = targets_per_tile[tile_by_row[probes]]
    for batch in slices_by_weight(counts * cost[probes], _PAIRS_PER_BATCH):
        yield np.repeat(probes[batch], counts[batch]), targets[
            ranges(starts[batch], counts[batch])
        ]
