"""Test the grouped prefix-filter join against a brute-force comparison of all document pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from larder.llm import jaccard, jobs
from larder.llm.components import connected_components
from larder.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from larder.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    in_order,
    prose,
    sample,
    split_words,
)
from tests.support import data_dir, table, collect_sorted_tuples


def find_component_roots(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        parents[find_root(a)] = find_root(b)
    return [find_root(node) for node in range(n_nodes)]


def brute_force_clusters(rows, shingle_size, threshold_percent):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[i : i + shingle_size]) for i in starts}

    def is_similar(x, y):
        overlap = len(x & y)
        return overlap and 100 * overlap >= threshold_percent * (
            len(x) + len(y) - overlap
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    roots = find_component_roots(
        len(rows),
        ((i, j) for i, j in pairs if is_similar(shingle_sets[i], shingle_sets[j])),
    )
    component_sizes = Counter(roots)
    for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots):
        member_ids = (
            row[0]
            for row, other_root in zip(rows, roots)
            if other_root == root and row[0] is not None
        )
        yield doc_id, len(shingles), min(member_ids, default=None), component_sizes[
            root
        ]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_edge_cases_chains_and_sparse_clusters_match_brute_force(spark, width, percent):
    base_text = prose(1, 150)
    long_text = prose(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "É b",
        "é b",
        long_text,
        replace_random_words(long_text, 3, 200),
        base_text.upper(),
    ]
    texts += [
        replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(120)
    ]
    texts += [
        " ".join(prose(4, 400).split()[offset : offset + 100])
        for offset in range(0, 300, 5)
    ]
    texts += [prose(1000 + seed, 30 + seed % 9, vocabulary=2) for seed in range(60)]
    texts += [
        " ".join(prose(5, 3000).split()[:size])
        for size in (1100, 1200, 2350, 2500, 2900)
    ]
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, "only null"),
        (4, "one"),
        (4, "not one"),
    ]
    result = find_similarity_components(
        documents(spark, rows), SimilarityConfig(width, percent), tile_size=16
    )
    assert collect_sorted_tuples(result) == in_order(
        brute_force_clusters(rows, width, percent)
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    counts = []
    original_verify = jaccard._SimilarityJoin._verify

    def count_and_verify(join, pairs):
        counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_verify", count_and_verify)
    return counts


def test_clusters_near_duplicates_without_comparing_all_pairs(spark, verified):
    rows = [
        (seed, replace_random_words(prose(1, 200), seed, 1)) for seed in range(1500)
    ]
    result = find_similarity_components(documents(spark, rows), tile_size=64)
    assert set(collect_sorted_tuples(result, "component_id", "component_size")) == {
        (0, 1500)
    }
    assert sum(verified) < 4 * len(rows)


def test_long_unrelated_texts_of_equal_length_are_never_compared(spark, verified):
    rows = [(seed, prose(seed, 12_000, vocabulary=100)) for seed in range(40)]
    result = find_similarity_components(
        documents(spark, rows, partitions=40), SimilarityConfig(3, 90)
    )
    assert set(collect_sorted_tuples(result, "component_size")) == {(1,)}
    assert sum(verified) == 0


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    ten_words = "a b c d e f g h i j"
    rows = [
        (5, ten_words),
        (3, ten_words[:-4]),
        (9, ten_words[:-8]),
        (None, ten_words),
        (7, "x"),
        (7, "x"),
        (7, "y"),
    ]
    rows += [(1, None), (2, ""), (4, ""), (None, "z")]
    docs = documents(spark, rows).withColumns({"_id_hash": lit(1), "first": lit(2)})
    deduplicated_df = drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=1, percent=80)
    )
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == in_order(
        set(rows) - {(5, ten_words), (None, ten_words)}
    )


def test_returns_all_similar_pairs_with_jaccard_scores(spark):
    texts = [
        None,
        "a",
        "a",
        *(replace_random_words(prose(1, 30), seed, seed % 4) for seed in range(40)),
    ]
    texts += [prose(seed, 12, vocabulary=9) for seed in range(40)]
    edges, members = find_similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(1, 80), 8
    )
    nodes = dict(collect_sorted_tuples(members))
    word_sets = [set(split_words(text)) for text in texts]
    assert (nodes[0], nodes[1]) == (None, nodes[2])
    assert collect_sorted_tuples(edges) == sorted(
        {
            (*sorted((nodes[i], nodes[j])), len(x & y) / len(x | y))
            for (i, x), (j, y) in combinations(enumerate(word_sets), 2)
            if x != y and 100 * len(x & y) >= 80 * len(x | y)
        }
    )


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(300)] + [(400, 401 + i) for i in range(300)]
    edges += [(rng.randrange(800, 1000), rng.randrange(800, 1000)) for _ in range(110)]
    expected = find_component_roots(1000, edges)
    actual = collect_sorted_tuples(
        connected_components(table(spark, "a long, b long", edges), links_per_task=100)
    )
    assert [node for node, _ in actual] == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        {expected[n] for n, _ in actual}
    )


def test_job_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    result = jobs.jaccard_components(spark, data_dir("sf0.001"))
    assert collect_sorted_tuples(result) == list(brute_force_clusters(rows, 3, 90))
