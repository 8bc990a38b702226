"""Exact n-gram Jaccard self-join with grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Documents with the same prefix and set size form one group. Groups are paired on their prefixes and
filtered. Only the remaining candidate pairs are expanded to their members and verified against the
full texts.

A thousand near-duplicates produce half a million edges, but about a thousand are enough to connect
them. The first pass therefore checks only two candidates per group. Later passes revisit groups
that had more, pairing only sets that are not yet connected. The final pass exhausts the remaining
candidates, so the connected components match those of the full similarity graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from larder.llm import prefix_filter
from larder.llm.bloom import apply_bloom_filter
from larder.llm.components import connected_components
from larder.llm.rows import KEY, key_columns, keyed_texts, stored, unused_name
from larder.llm.shingles import SimilarityConfig, hamming_distance, summarize_sets
from larder.llm.tasks import map_texts
from larder.operators.joins import salted_join, union_all

_FIRST_PARTNERS, _PARTNER_GROWTH = 2, 16
_UNLIMITED_CANDIDATES = 2**31 - 1


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per document.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``,
    which is null only if all its ids are null. Duplicate rows are connected like any other
    duplicates. A null or empty text has no shingles and forms a singleton component.
    ``tile_size`` bounds the work per task and does not affect the result.
    """
    return _assign_document_components(docs, similarity, tile_size).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("documents", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 256,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Texts without words are all
    kept, except that rows with the same id and text are always deduplicated.
    """
    is_canonical = col("first").isNull() | (col("first") == _dedup_sort_key())
    join_keys = [unused_name(docs, f"_{name}") for name in KEY]
    canonical_keys = (
        _assign_document_components(docs, similarity, tile_size)
        .filter(is_canonical)
        .select(*KEY)
        .toDF(*join_keys)
    )
    distinct_docs = docs.withColumns(
        dict(zip(join_keys, key_columns()))
    ).dropDuplicates(join_keys)
    return distinct_docs.join(canonical_keys.distinct(), join_keys, "left_semi").drop(
        *join_keys
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges and a document-to-node mapping. Cost scales with the edge count.

    Documents with identical shingle sets share a ``node``. The first DataFrame holds each pair of
    similar nodes ``a`` and ``b`` with their ``jaccard``. The second maps each ``doc_id`` to its
    node, which is null for a text without words. Node ids are not stable across calls.
    """
    summaries, sets, entries = _build_index(docs, similarity)
    edges = _SimilarityJoin(keyed_texts(docs), sets, similarity, tile_size).all_links(
        entries
    )
    nodes = sets.select("set_digest", "node")
    doc_nodes = salted_join(
        summaries.select("doc_id", "set_digest"), nodes, ["set_digest"]
    )
    return edges, doc_nodes.drop("set_digest")


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the document summaries, distinct shingle sets and shared prefix entries."""
    summaries = stored(summarize_sets(keyed_texts(docs, "doc_id"), similarity))
    non_empty = summaries.filter("size > 0")
    group_keys = ["prefix_digest", "size"]
    has_multiple_sets = F.min("set_digest") != F.max("set_digest")
    groups = stored(
        non_empty.groupBy(group_keys)
        .agg(
            first("prefix").alias("prefix"),
            has_multiple_sets.alias("several"),
            when(has_multiple_sets, first("bitmap")).alias("centre"),
        )
        .withColumn("group", monotonically_increasing_id())
    )
    distinct_sets = non_empty.groupBy("set_digest", *group_keys).agg(
        first("bitmap").alias("bitmap"),
        F.min(_dedup_sort_key()).alias("first"),
        count("*").alias("documents"),
    )
    group_lookup = groups.select(*group_keys, "group", "centre")
    sets = stored(
        salted_join(distinct_sets, group_lookup, group_keys, spread_like=non_empty)
        .withColumn("drift", coalesce(hamming_distance("centre", "bitmap"), lit(0)))
        .withColumn("node", monotonically_increasing_id())
        .drop("centre", "prefix_digest")
    )
    return (
        summaries,
        sets,
        stored(prefix_filter.find_shared_prefixes(groups, similarity)),
    )


def _assign_document_components(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return each document with its component's minimum key (``first``) and ``documents`` count."""
    summaries, sets, entries = _build_index(docs, similarity)
    node_components = _SimilarityJoin(
        keyed_texts(docs), sets, similarity, tile_size
    ).components(entries)
    members = stored(_join_components(sets, node_components).drop("bitmap"))
    component_stats = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("documents").alias("documents")
    )
    set_components = salted_join(
        members.select("set_digest", "component"), component_stats, ["component"]
    )
    doc_sets = summaries.select(*KEY, "doc_id", "size", "set_digest")
    return salted_join(doc_sets, set_components, ["set_digest"])


def _join_components(sets: DataFrame, node_components: DataFrame) -> DataFrame:
    joined = sets.join(node_components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


@dataclass(frozen=True, eq=False)
class _SimilarityJoin:
    """Materialized inputs shared by all passes. Each distinct set is a ``node`` in the graph."""

    texts: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig
    tile_size: int

    def components(self, entries: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``node`` that has at least one edge."""
        pairs, entries = self._first_sweep(entries)
        scored_pairs = self._verify(stored(_distinct_undirected_edges(pairs)))
        node_components = connected_components(scored_pairs.filter("similar"))
        max_candidates = _FIRST_PARTNERS
        while not (entries := stored(entries)).isEmpty():
            max_candidates *= _PARTNER_GROWTH
            members = _join_components(self._sets_of(entries), node_components)
            pairs, truncated_groups = self._sweep(entries, members, max_candidates)
            newly_scored = self._verify(
                stored(pairs.join(scored_pairs, ["a", "b"], "left_anti"))
            )
            scored_pairs = scored_pairs.union(newly_scored)
            if not newly_scored.filter("similar").isEmpty():
                node_components = connected_components(scored_pairs.filter("similar"))
            if truncated_groups.isEmpty():
                break
            truncated_entries = entries.join(truncated_groups, "group", "left_semi")
            pending_buckets = truncated_entries.select("shingle").distinct()
            entries = salted_join(entries, pending_buckets, ["shingle"], "left_semi")
        return node_components

    def all_links(self, entries: DataFrame) -> DataFrame:
        """Return all similar node pairs in one pass, treating each node as its own component."""
        members = self._sets_of(entries).withColumn("component", col("node"))
        pairs, _ = self._sweep(entries, members, _UNLIMITED_CANDIDATES)
        return self._verify(stored(pairs)).filter("similar").drop("similar")

    def _sweep(
        self, entries: DataFrame, members: DataFrame, max_candidates: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return cross-component candidate pairs and groups with a cell at ``max_candidates``."""
        members = stored(members.withColumn("cell", xxhash64("group", "component")))
        cells = stored(prefix_filter.build_cells(members))
        tiles = prefix_filter.assign_exhaustive_tiles(entries, cells, self.tile_size)
        candidates = stored(
            prefix_filter.find_candidate_pairs(tiles, self.similarity, max_candidates)
        )
        truncated = cells.join(
            candidates.filter(col("rank") == max_candidates), "cell", "left_semi"
        )
        return _distinct_undirected_edges(
            self._expand(candidates, members)
        ), truncated.select("group")

    def _first_sweep(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Pair each set with its group's leader, and each leader with a few candidate leaders.

        Also returns the entries that need another pass. An entry is resolved if its bucket fits in
        one tile, its group is under the candidate limit, and the group and its candidates each
        contain a single set.
        """
        group_as_cell = dict.fromkeys(("cell", "component"), col("group"))
        members = self._sets_of(entries).withColumns(group_as_cell)
        groups = stored(
            prefix_filter.build_cells(members).withColumn("cell", col("leader"))
        )
        tiles = prefix_filter.assign_sampled_tiles(entries, groups, self.tile_size)
        candidates = stored(
            prefix_filter.find_candidate_pairs(tiles, self.similarity, _FIRST_PARTNERS)
        )

        multi_set_groups = groups.filter("slack > 0").select("group", "cell")
        node_leaders = salted_join(
            self.sets.select("group", "node"), multi_set_groups, ["group"], "inner"
        )
        pairs = node_leaders.select("node", "cell").union(
            candidates.select("cell", "partner")
        )

        multi_set_candidates = candidates.join(
            multi_set_groups.toDF("group", "partner"), "partner", "left_semi"
        )
        truncated = candidates.filter(col("rank") == _FIRST_PARTNERS)
        pending_cells = union_all(
            [
                df.select("cell")
                for df in (multi_set_groups, multi_set_candidates, truncated)
            ]
        )
        pending_groups = groups.join(pending_cells, "cell", "left_semi").select("group")
        spans_tiles = col("load") > self.tile_size
        pending_entries = entries.filter(~spans_tiles).join(
            pending_groups, "group", "left_semi"
        )
        return pairs, pending_entries.unionByName(entries.filter(spans_tiles))

    def _sets_of(self, entries: DataFrame) -> DataFrame:
        return salted_join(self.sets, entries.select("group"), ["group"], "left_semi")

    def _expand(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        """Expand candidate cell pairs into node pairs, pruning by bitmap Hamming distance."""
        pairs = candidates
        for join_key, side in ("cell", "x"), ("partner", "y"):
            sets = members.select("cell", struct("node", "size", "bitmap")).toDF(
                join_key, side
            )
            pairs = salted_join(
                pairs, sets, [join_key], "inner", spread_like=candidates
            )
        x = col("x")
        y = col("y")
        percent = self.similarity.percent
        distance = coalesce(hamming_distance(x["bitmap"], y["bitmap"]), lit(0)).cast(
            "long"
        )
        within_bound = distance * (100 + percent) <= (x["size"] + y["size"]) * (
            100 - percent
        )
        return pairs.filter(within_bound).select(x["node"], y["node"])

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Add ``jaccard`` and ``similar`` to materialized pairs, shuffling only their texts."""
        if pairs.isEmpty():
            return pairs.withColumns({"jaccard": lit(0.0), "similar": lit(False)})
        nodes = pairs.select(explode(array("a", "b")).alias("node")).distinct()
        node_keys = stored(self.sets.join(nodes, "node").select("node", "first.*"))
        texts = apply_bloom_filter(self.texts, node_keys, KEY).dropDuplicates(list(KEY))
        texts = stored(texts.join(node_keys, list(KEY)).select("node", "text"))
        text_pairs = pairs
        for node_col, text_col in ("a", "text"), ("b", "other_text"):
            text_pairs = salted_join(
                text_pairs,
                texts.toDF(node_col, text_col),
                [node_col],
                "inner",
                spread_like=pairs,
            )
        similarity = self.similarity

        def score_batch(batch: pa.RecordBatch) -> dict:
            shingle_sets = (
                similarity.sets(batch[text_col]) for text_col in ("text", "other_text")
            )
            size, other_size, overlap = np.transpose(
                [
                    (len(x), len(y), len(np.intersect1d(x, y, True)))
                    for x, y in zip(*shingle_sets)
                ]
            )
            return {
                "a": batch["a"],
                "b": batch["b"],
                "jaccard": overlap / (size + other_size - overlap),
                "similar": overlap >= similarity.least_overlap(size, other_size),
            }

        return stored(
            map_texts(
                text_pairs,
                score_batch,
                "a long, b long, jaccard double, similar boolean",
            )
        )


def _distinct_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Normalize two node columns to distinct edges with ``a`` < ``b``, dropping self-loops."""
    endpoints = least("x", "y").alias("a"), greatest("x", "y").alias("b")
    return pairs.toDF("x", "y").filter("x != y").select(*endpoints).distinct()
