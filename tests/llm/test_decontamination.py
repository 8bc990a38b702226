"""Test spaced-seed matching against a brute-force comparison of document and benchmark n-grams."""

from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import lit

from larder.llm import jobs
from larder.llm.decontamination import SpacedSeeds, find_overlaps, flag_contaminated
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


def make_items_df(spark, rows):
    return table(spark, "item_id long, text string", list(rows))


def normalize_words(text):
    normalized = (
        regex.sub(r"[^\p{L}\p{M}\p{N}]", "", word.lower()) for word in split_words(text)
    )
    return [word for word in normalized if word]


def covered_words(text, item):
    doc_words = normalize_words(text)
    item_words = normalize_words(item)
    width, max_mismatches = (
        (13, 2)
        if len(item_words) >= 13
        else (len(item_words), int(len(item_words) >= 8))
    )
    return {
        position
        for i in range(len(doc_words) - width + 1 if width >= 6 else 0)
        for j in range(len(item_words) - width + 1)
        if sum(a != b for a, b in zip(doc_words[i : i + width], item_words[j:]))
        <= max_mismatches
        for position in range(i, i + width)
    }


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = prose(1, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            n,
            " ".join(
                "other" if i in positions else word for i, word in enumerate(item)
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    overlaps = find_overlaps(
        documents(spark, rows), make_items_df(spark, [(7, " ".join(item))])
    )
    assert collect_sorted_tuples(overlaps) == [(n, 7, 0, 13, 2) for n in range(78)]


def test_items_of_eight_to_twelve_words_tolerate_one_substitution(spark):
    items = {length: prose(length, length) for length in range(6, 13)}
    rows, expected = [], []
    for length, item in items.items():
        for positions in (
            subset for n in range(3) for subset in combinations(range(length), n)
        ):
            if len(positions) <= (length >= 8):
                expected.append((len(rows), length, 0, length, len(positions)))
            words = (
                "other" if i in positions else word
                for i, word in enumerate(item.split())
            )
            rows.append((len(rows), " ".join(words)))
    assert (
        collect_sorted_tuples(
            find_overlaps(documents(spark, rows), make_items_df(spark, items.items()))
        )
        == expected
    )


def test_logs_count_of_items_below_minimum_length(spark, caplog):
    items = make_items_df(spark, enumerate([prose(1, 5), "yes", None, prose(2, 6)]))
    overlaps = find_overlaps(
        documents(spark, [(1, prose(2, 6))]), items, block_bytes=50
    )
    assert collect_sorted_tuples(overlaps) == [(1, 3, 0, 6, 0)]
    assert "3 items under 6 words were not searched for" in caplog.messages


@pytest.mark.parametrize("block_bytes", [400, 2**20])
def test_overlaps_match_brute_force_regardless_of_block_size(spark, block_bytes):
    items = [
        prose(1, 40),
        prose(2, 8),
        prose(3, 5),
        prose(4, 30, 2),
        None,
        "",
        "la " * 20,
    ]
    items += [prose(5, 20), prose(6, 20)]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 90,
        *(prose(20 + seed, 80, 2) for seed in range(20)),
    ]
    texts += [
        f"{prose(n, n)} {replace_random_words(items[0], n, n)} {prose(50 + n, 5)}"
        for n in range(16)
    ]
    texts += [
        f"so {items[1]} so",
        replace_random_words(items[1], 1, 1),
        items[2],
        items[0][:40],
        items[0][40:],
    ]
    texts += [
        items[0].upper().replace(" ", "!! | "),
        f"{items[7][-45:]} {items[8][:45]}",
    ]
    overlaps = find_overlaps(
        documents(spark, enumerate(texts), 1),
        make_items_df(spark, enumerate(items)),
        None,
        block_bytes,
    )
    assert {
        (d, i, position)
        for d, i, start, stop, _ in collect_sorted_tuples(overlaps)
        for position in range(start, stop)
    } == {
        (d, i, position)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        for position in covered_words(text, item)
    }


def test_flags_edge_case_rows_independently(spark):
    item = prose(1, 20)
    rows = [(1, item), (1, item), (1, "clean"), (None, item), (None, None), (2, "")]
    rows.append((3, f"{prose(2, 400_000)} {item}"))
    docs = documents(spark, rows).withColumns(
        {"contaminated": lit("x"), "item_id": lit(0)}
    )
    flagged = flag_contaminated(
        docs, make_items_df(spark, [(None, item), (4, item), (4, item)])
    )
    assert collect_sorted_tuples(
        flagged, "doc_id", "contaminated", "n_items", "longest_overlap"
    ) == in_order(
        (doc_id, *((True, 2, 20) if item in (text or "") else (False, 0, 0)))
        for doc_id, text in rows
    )
    assert (
        flag_contaminated(docs, make_items_df(spark, []))
        .filter("contaminated")
        .isEmpty()
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("######",))
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(short_masks=("#####",))


def test_job_flags_exactly_the_documents_with_benchmark_overlap(spark):
    def get_ngrams(row):
        words = normalize_words(row["text"])
        return {tuple(words[i : i + 11]) for i in range(len(words) - 10)}

    benchmark_ngrams = set().union(*map(get_ngrams, sample("benchmark", "sf0.01")))
    rows = sample("documents", "sf0.01")
    expected = [
        (row["doc_id"], bool(benchmark_ngrams & get_ngrams(row))) for row in rows
    ]
    result = jobs.benchmark_contamination(spark, data_dir("sf0.01"))
    assert collect_sorted_tuples(result, "doc_id", "contaminated") == expected
    assert any(flag for _, flag in expected)
