"""Test substring deduplication against brute-force n-gram counting."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from larder.llm import jobs
from larder.llm.substrings import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    in_order,
    prose,
    sample,
    split_words,
)
from tests.support import data_dir, collect_dicts, collect_sorted_tuples


def brute_force_deduplicate(rows, width):
    word_lists = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        tuple(w[i : i + width]) for w in word_lists for i in range(len(w) - width + 1)
    )
    for (doc_id, _), words in zip(rows, word_lists):
        starts = (
            i
            for i in range(len(words))
            if ngram_counts[tuple(words[i : i + width])] > 1
        )
        removed_positions = {
            position for start in starts for position in range(start, start + width)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def normalize_result(result):
    rows = collect_sorted_tuples(result, "doc_id", "n_words", "n_removed", "text")
    return in_order((*row[:3], " ".join(split_words(row[3]))) for row in rows)


@pytest.mark.parametrize("width", [1, 9, 35])
def test_edge_cases_duplicates_and_skewed_prefixes_match_brute_force(spark, width):
    shared_text = prose(1, 60)
    base_text = prose(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        replace_random_words(base_text, 3, 5),
        "la " * 500,
        "la " * 35,
        prose(4, 20_000),
    ]
    texts += [
        f"{prose(10 + i, i % 7)} {shared_text} {prose(500 + i, 20)}" for i in range(150)
    ]
    texts += [prose(1000 + i, 300, vocabulary=2) for i in range(10)]
    texts += [
        f"a{n} {prose(n, n)} {suffix}" for n in (34, 35, 36) for suffix in ("b", "c")
    ]
    rows = [
        *enumerate(texts),
        (None, prose(5, 50)),
        (None, prose(6, 50)),
        (1, prose(7, 50)),
    ]
    rows += [(7000, prose(8, 40))] * 2
    result = remove_repeats(documents(spark, rows), width, group_size=100)
    assert normalize_result(result) == in_order(brute_force_deduplicate(rows, width))


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, " a\n\nx y z\tb  c\n"),
        (2, "d \n x  y z\n"),
        (3, "x y z e"),
        (4, None),
        (5, " f "),
    ]
    docs = documents(spark, rows).withColumns(
        {"repeats": lit(0), "id_hash": lit("mine")}
    )
    result = collect_dicts(remove_repeats(docs, 3).orderBy("doc_id"))
    assert [row["text"] for row in result] == [" a\n\nb  c\n", "d", "e", None, " f "]
    assert result[0]["repeats"] == [{"start": 1, "stop": 4}]
    assert {row["id_hash"] for row in result} == {"mine"}


def test_job_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents", "sf0.01")]
    assert collect_sorted_tuples(jobs.substring_dedup(spark, data_dir("sf0.01"))) == [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in brute_force_deduplicate(rows, 35)
    ]
