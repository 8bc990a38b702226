"""Connected components by randomized contraction.

Each task finds the components within its partition of the edges and labels each with the node that
ranks first in a random order. Every node takes the lowest-ranked label assigned by any task, and
the remaining edges between different labels form the next, smaller graph. Edges are partitioned
evenly rather than by node, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from larder.llm.arrays import mix64
from larder.llm.rows import stored
from larder.llm.tasks import Batches, map_partitions, numbers
from larder.operators.joins import salted_join


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``component`` of each ``node`` that appears in an edge (``a``, ``b``).

    A component is labeled with one of its nodes. ``edges`` is read twice, so materialize it first.
    """
    return _contract_graph(edges.select("a", "b"), links_per_task, level=0)


def _contract_graph(edges: DataFrame, links_per_task: int, level: int) -> DataFrame:
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    local_components = map_partitions(
        edges.repartition(num_partitions),
        partial(_union_find, level),
        "node long, component long, rank long",
    )
    if num_partitions == 1:
        return stored(local_components.drop("rank"))

    labels = stored(
        local_components.groupBy("node").agg(min_by("component", "rank").alias("name"))
    )
    relabeled = edges
    for endpoint in "a", "b":
        relabeled = salted_join(
            relabeled,
            labels.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            spread_like=edges,
        )
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    remaining_edges = stored(relabeled.select(*endpoints).filter("a != b").distinct())
    components = _contract_graph(remaining_edges, links_per_task, level + 1).toDF(
        "name", "component"
    )
    final_label = coalesce("component", "name").alias("component")
    return stored(salted_join(labels, components, ["name"]).select("node", final_label))


def _union_find(level: int, batches: Batches) -> Iterator[dict]:
    """Run vectorized union-find: attach higher-ranked roots to lower ones, then compress paths."""
    node_arrays = [
        np.column_stack(numbers(batch, "a", "b")).ravel() for batch in batches
    ]
    if not node_arrays:
        return
    nodes = np.concatenate(node_arrays)
    hashes = mix64(mix64(nodes.view(np.uint64)) + np.uint64(level)).view(np.int64)
    ranks, first_idx, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    a = endpoints[::2]
    b = endpoints[1::2]
    parents = np.arange(len(ranks))
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    yield {
        "node": nodes[first_idx],
        "component": nodes[first_idx[parents]],
        "rank": ranks[parents],
    }
