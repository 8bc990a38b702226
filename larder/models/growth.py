"""Histogram-based random forest training for large tables.

Bootstrap weights are computed up front for all trees, and rows with the same label and feature
bins are merged. Each level of the forest then takes one Spark job: tasks build label histograms per
node and feature, a grouped aggregation sums them and selects each node's best split, and only the
splits are collected. The algorithm matches MLlib's trainer, but the counting is vectorized.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from larder.operators.sampling import uniform
from larder.session import new_work_folder
from larder.sources.folders import Folder

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges come from a sample of about this many rows. Histograms use all rows.
_RANGE_SAMPLE_ROWS = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
# Sized so that a block stays in the CPU cache during tree traversal.
_BLOCK_ROWS = 25_000
# Merged rows are repartitioned in small packs to balance the load across tasks.
_PACK_ROWS = 1_000
# A row's bootstrap weight is at most 12, so the total for this many rows still fits in a byte.
_MAX_MERGED_ROWS = 21
_NODES_PER_GROUP = 64
# Sentinel threshold for leaves: no bin index exceeds it, so rows stay at the node.
_NO_SPLIT = 255

_CLASSES = ["negatives", "positives"]
_PACK_SCHEMA = "pack binary"
_COUNT_SCHEMA = "first long, counts binary"
_SPLIT_SCHEMA = (
    "place long, negatives long, positives long, left_negatives long, left_positives long, "
    "candidate long, cut long, gain double"
)


def fit_forest(
    template: RandomForestClassificationModel,
    features_df: DataFrame,
    inputs: Sequence[str],
    label: str,
    identity: str,
    row_count: int,
) -> RandomForestClassificationModel:
    """Fit a random forest on all rows of ``features_df`` with the hyperparameters of ``template``.

    Bootstrap weights are derived from the seed and the unique column ``identity``, and all
    counts are integers, so the result does not depend on partitioning.
    """
    spark = features_df.sparkSession
    seed = template.getSeed()
    is_sampled = (
        uniform(seed, lit("ranges"), identity) <= _RANGE_SAMPLE_ROWS / row_count
    )
    feature_cols = [col(name).cast("double") for name in inputs]
    sample = features_df.where(is_sampled).select(feature_cols).toArrow()
    borders = np.array(
        [
            _compute_bin_edges(c.to_numpy(), template.getMaxBins())
            for c in sample.columns
        ]
    )

    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(row_count / num_cores / _MAX_ROWS_PER_TASK)
    train_df = features_df.select(
        xxhash64(lit(seed), identity).alias("_draw"), label, *feature_cols
    )
    # Colocate similar rows. The row hash acts as a salt, preventing skew when many are identical.
    partitioned_df = train_df.repartitionByRange(num_partitions, *inputs, "_draw")
    pack_partition = partial(_pack_rows, template.getOrDefault("numTrees"), borders)
    packs = (
        partitioned_df.mapInArrow(pack_partition, _PACK_SCHEMA)
        .repartition(num_partitions)
        .persist()
    )
    try:
        nodes = _grown_nodes(template, packs, borders)
    finally:
        packs.unpersist()
    return _to_mllib_model(spark, template, _prune_nodes(nodes), borders)


def _compute_bin_edges(sample: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges at midpoints between distinct values, padded with infinity."""
    values = np.unique(sample)
    lower_idx = np.arange(len(values))
    if len(values) > num_bins:
        quantiles = np.quantile(
            sample, np.arange(1, num_bins) / num_bins, method="lower"
        )
        lower_idx = np.unique(
            np.searchsorted(values, quantiles).clip(max=len(values) - 2)
        )
    lower_idx = lower_idx[lower_idx < len(values) - 1]
    midpoints = values[lower_idx] / 2 + values[lower_idx + 1] / 2
    return np.pad(midpoints, (0, num_bins - 1 - len(midpoints)), constant_values=np.inf)


def _create_leaves(
    first: int, trees: np.ndarray, depth: int, counts: np.ndarray
) -> pd.DataFrame:
    """Create leaf nodes with consecutive IDs starting at ``first``.

    A leaf's ``left`` points to itself. An internal node's right child is ``left + 1``.
    """
    ids = first + np.arange(len(trees))
    fields = {
        "tree": trees,
        "depth": depth,
        "left": ids,
        "input": 0,
        "cut": _NO_SPLIT,
        "gain": -1.0,
    }
    return pd.DataFrame(fields | dict(zip(_CLASSES, counts.T)), index=ids)


def _grown_nodes(
    template: RandomForestClassificationModel, packs: DataFrame, borders: np.ndarray
) -> pd.DataFrame:
    """Grow all trees level by level and return their nodes. A root's node ID equals its tree ID."""
    num_trees = template.getOrDefault("numTrees")
    max_depth = template.getMaxDepth()
    rng = np.random.default_rng(template.getSeed() % 2**64)
    num_candidates = math.ceil(len(borders) ** 0.5)
    shape = num_candidates, 2, template.getMaxBins()
    min_leaf_rows = template.getMinInstancesPerNode()
    nodes = _create_leaves(
        0, np.arange(num_trees), 0, np.zeros((num_trees, 2), np.int64)
    )
    active_ids = nodes.index.to_numpy()
    for depth in range(max(max_depth, 1)):
        if not len(active_ids):
            break
        candidates = rng.random((len(active_ids), len(borders))).argsort()[
            :, :num_candidates
        ]
        state = {
            name: nodes[name].to_numpy(np.int32)
            for name in ("tree", "left", "input", "cut")
        }
        state |= {
            "trees": num_trees,
            "depth": depth,
            "growing": active_ids,
            "candidates": candidates,
        }
        level = packs.sparkSession.sparkContext.broadcast(state)
        try:
            groups = packs.mapInArrow(
                partial(_count, level, borders), _COUNT_SCHEMA
            ).groupBy("first")
            splits_df = groups.applyInArrow(
                lambda group: _find_best_splits(group, shape, min_leaf_rows),
                _SPLIT_SCHEMA,
            )
            best_splits = splits_df.toArrow().to_pandas().sort_values("place")
        finally:
            level.destroy()

        nodes.loc[active_ids[best_splits["place"]], _CLASSES] = best_splits[
            _CLASSES
        ].to_numpy()
        splits = best_splits[(best_splits["gain"] > 0) & (depth < max_depth)]
        parents = active_ids[splits["place"]]
        nodes.loc[parents, "left"] = len(nodes) + 2 * np.arange(len(parents))
        nodes.loc[parents, "input"] = candidates[splits["place"], splits["candidate"]]
        for name in "cut", "gain":
            nodes.loc[parents, name] = splits[name].to_numpy()
        left_counts = splits[[f"left_{name}" for name in _CLASSES]].to_numpy()
        counts = np.hstack(
            [left_counts, splits[_CLASSES].to_numpy() - left_counts]
        ).reshape(-1, 2)
        children = _create_leaves(
            len(nodes), state["tree"][parents].repeat(2), depth + 1, counts
        )
        nodes, active_ids = (
            pd.concat([nodes, children]),
            children.index[counts.all(1)].to_numpy(),
        )
    return nodes


def _pack_rows(
    trees: int, borders: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's rows with the same label and bins, summing their bootstrap weights.

    Each pack is a serialized byte matrix with one row per feature (bin indices), one for the
    labels and one per tree (bootstrap weights).
    """
    chunks = []
    for batch in batches:
        row_hashes, labels, *values = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if not (np.isin(labels, (0, 1)).all() and np.isfinite(values).all()):
            raise ValueError("labels must be 0 or 1, and inputs finite")
        group_keys = np.array(
            [*map(np.searchsorted, borders, values), labels], np.uint8
        )
        chunks.append((row_hashes.astype(np.uint64), group_keys))
    if not chunks:
        return
    row_hashes, group_keys = map(np.hstack, zip(*chunks))
    order = np.lexsort(group_keys[::-1])
    row_hashes = row_hashes[order]
    group_keys = group_keys[:, order]
    is_group_start = np.append(True, (group_keys[:, 1:] != group_keys[:, :-1]).any(0))
    is_group_start[::_MAX_MERGED_ROWS] = True
    group_starts = np.flatnonzero(is_group_start)

    # Bootstrap weights are Poisson(1) distributed. Sample them with an inverse CDF lookup table.
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    packed = np.empty((len(group_keys) + trees, len(group_starts)), np.uint8)
    packed[: len(group_keys)] = group_keys[:, group_starts]
    for tree, merged_weights in enumerate(packed[len(group_keys) :]):
        multiplier = np.random.default_rng(tree).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        row_weights = _at(
            weight_lookup, (row_hashes * multiplier >> np.uint64(48)).view(np.int64)
        )
        np.add.reduceat(row_weights, group_starts, dtype=np.uint8, out=merged_weights)
    for pack in np.array_split(packed, len(group_starts) // _PACK_ROWS + 1, axis=1):
        yield pa.record_batch({"pack": [pack.tobytes()]})


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid. Twice as fast as a bounds-checked lookup."""
    return values.take(indices, mode="wrap")


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], inputs: int, trees: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Deserialize a partition's packs into blocks of (weights per tree, labels, bins per row)."""
    packs = (
        np.frombuffer(pack.as_buffer(), np.uint8) for b in batches for pack in b["pack"]
    )
    while block_packs := list(islice(packs, _BLOCK_ROWS // _PACK_ROWS)):
        block = np.hstack(
            [pack.reshape(inputs + 1 + trees, -1) for pack in block_packs]
        )
        yield block[inputs + 1 :], block[inputs], block[:inputs].T.copy()


def _count(
    level: Broadcast, borders: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's weighted histograms by active node, candidate feature, label and bin."""
    state = level.value
    blocks = list(_unpack_blocks(batches, len(borders), state["trees"]))
    active_ids = state["growing"]
    num_candidates = state["candidates"].shape[1]
    num_bins = borders.shape[1] + 1
    left = state["left"].astype(np.intp)
    split_features = state["input"].astype(np.intp)
    split_bins = state["cut"].astype(np.uint8)
    candidates = np.zeros((num_candidates, len(left)), np.intp)
    candidates[:, active_ids] = state["candidates"].T

    # Rows that reach a finalized leaf are counted at offset 0, which is discarded.
    offsets = np.zeros(len(left), np.intp)
    histogram_size = num_candidates * 2 * num_bins
    tree_spans = np.unique(
        state["tree"][active_ids], return_index=True, return_counts=True
    )
    for tree, first, num_nodes in zip(*tree_spans) if blocks else ():
        offsets[active_ids[first : first + num_nodes]] = histogram_size * np.arange(
            1, num_nodes + 1
        )
        counts = np.zeros(histogram_size * (num_nodes + 1), np.int32)
        for weights, labels, bins in blocks:
            row_idx = np.flatnonzero(weights[tree] > 0)
            row_offsets = row_idx * len(borders)
            node_ids = np.full(len(row_idx), tree, np.intp)
            for _ in range(state["depth"]):
                goes_right = _at(
                    bins, row_offsets + _at(split_features, node_ids)
                ) > _at(split_bins, node_ids)
                node_ids = _at(left, node_ids) + goes_right
            histogram_offsets = _at(offsets, node_ids) + _at(
                labels, row_idx
            ) * np.uint8(num_bins)
            row_weights = _at(weights[tree], row_idx).astype(np.int32)
            for i, candidate in enumerate(candidates):
                bin_idx = _at(bins, row_offsets + _at(candidate, node_ids))
                np.add.at(
                    counts[i * 2 * num_bins :], histogram_offsets + bin_idx, row_weights
                )
        histograms, group_starts = counts.reshape(-1, histogram_size)[1:], np.arange(
            0, num_nodes, _NODES_PER_GROUP
        )
        groups = [
            histograms[start : start + _NODES_PER_GROUP].tobytes()
            for start in group_starts
        ]
        yield pa.record_batch({"first": first + group_starts, "counts": groups})


def _find_best_splits(
    group: pa.Table, shape: tuple[int, int, int], min_leaf_rows: int
) -> pa.Table:
    """Sum the partial histograms of a group of nodes and find each node's highest-gain split."""
    counts = sum(
        np.frombuffer(c.as_buffer(), np.int32).astype(np.int64) for c in group["counts"]
    )
    # Axes: label, node, candidate feature, split bin.
    left_counts = np.moveaxis(counts.reshape(-1, *shape).cumsum(-1), 2, 0)
    totals = left_counts[..., -1:]
    right_counts = totals - left_counts
    left_rows = left_counts.sum(0)
    right_rows = right_counts.sum(0)
    with np.errstate(invalid="ignore"):
        # For two classes, this equals the decrease in Gini impurity.
        rate_diff = left_counts[1] / left_rows - right_counts[1] / right_rows
        gains = (
            2
            * (left_rows / totals.sum(0))
            * (right_rows / totals.sum(0))
            * rate_diff**2
        )
    gains = np.where(np.minimum(left_rows, right_rows) >= min_leaf_rows, gains, -1.0)
    node_idx = np.arange(len(gains))
    candidate, split_bin = np.divmod(gains.reshape(len(gains), -1).argmax(1), shape[-1])
    class_counts = [
        *totals[:, :, 0, 0],
        *left_counts[:, node_idx, candidate, split_bin],
    ]
    active_idx = group["first"][0].as_py() + node_idx
    columns = [
        active_idx,
        *class_counts,
        candidate,
        split_bin,
        gains[node_idx, candidate, split_bin],
    ]
    return pa.table(columns, [field.split()[0] for field in _SPLIT_SCHEMA.split(",")])


def _prune_nodes(nodes: pd.DataFrame) -> pd.DataFrame:
    """Merge sibling leaves that predict the same class and return the remaining nodes."""
    left = nodes["left"].to_numpy(copy=True)
    keep_mask = np.ones(len(nodes), bool)
    prediction = (nodes["positives"] > nodes["negatives"]).to_numpy(float)
    for depth in reversed(range(nodes["depth"].max())):
        parents = np.flatnonzero((nodes["depth"] == depth) & (left != nodes.index))
        children = left[parents] + np.array([[0], [1]])
        can_merge = (left[children] == children).all(0) & np.equal(
            *prediction[children]
        )
        left[parents[can_merge]], keep_mask[children[:, can_merge]] = (
            parents[can_merge],
            False,
        )
    return nodes.assign(left=left, prediction=prediction, is_leaf=left == nodes.index)[
        keep_mask
    ]


def _to_mllib_model(
    spark: SparkSession,
    template: RandomForestClassificationModel,
    nodes: pd.DataFrame,
    borders: np.ndarray,
) -> RandomForestClassificationModel:
    """Build an MLlib model by saving ``template``, overwriting its node data and reloading it."""
    ids = nodes.groupby("tree").cumcount()
    thresholds = borders[nodes["input"], nodes["cut"].where(~nodes["is_leaf"], 0)]
    reindexed_nodes = nodes.assign(
        id=ids, left=ids[nodes["left"]].to_numpy(), border=thresholds
    )
    nodes_df = spark.createDataFrame(pa.Table.from_pandas(reindexed_nodes)).selectExpr(
        "int(tree) AS treeID",
        """struct(
            int(id) AS id,
            prediction,
            2D * negatives * positives / pow(greatest(negatives + positives, 1), 2) AS impurity,
            array(double(negatives), double(positives)) AS impurityStats,
            negatives + positives AS rawCount,
            if(is_leaf, -1D, gain) AS gain,
            if(is_leaf, -1, int(`left`)) AS leftChild,
            if(is_leaf, -1, int(`left`) + 1) AS rightChild,
            struct(
                if(is_leaf, -1, int(input)) AS featureIndex,
                if(is_leaf, array(), array(border)) AS leftCategoriesOrThreshold,
                -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    )
    folder = Folder(spark, new_work_folder(spark))
    try:
        template.save(folder.path)
        nodes_df.write.parquet((folder / "data").path, mode="overwrite")
        return RandomForestClassificationModel.load(folder.path)
    finally:
        folder.remove()
