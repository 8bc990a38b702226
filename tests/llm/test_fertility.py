"""Test quality metrics against a Python reference, and filtering against known low-quality text."""

import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import lit

from larder.llm import jobs
from larder.llm.fertility import MEASURES, evaluate_quality
from larder.llm.statements import TEXT_COUNTS
from larder.llm.text_counts import COUNTS
from larder.llm.vocabularies import PIECE_BPE, PieceVocabulary, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    in_order,
    prose,
    sample,
    split_words,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    run_duckdb_query,
    table,
    collect_sorted_tuples,
)

VOCABULARY_PATH = vocabulary_file(PIECE_BPE)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=str(VOCABULARY_PATH)
)
PIECES = [
    REFERENCE_TOKENIZER.id_to_piece(i)
    for i in range(REFERENCE_TOKENIZER.get_piece_size())
]
ENGLISH_WORDS = [piece[1:] for piece in PIECES if re.fullmatch("▁[a-z]{6}", piece)]
GREEK_LETTERS = "αβγδεζηθικλμνξοπρστυφχψω"


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_chars = sum(map(len, words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def reference_metrics(text):
    ids = REFERENCE_TOKENIZER.encode(text)
    if not ids:
        return None, None, None
    entropy = sum(n / len(ids) * math.log2(len(ids) / n) for n in Counter(ids).values())
    entropy_scale = math.log2(min(max(len(ids), 2), 256))
    return (
        len(text) / len(ids),
        sum(map(REFERENCE_TOKENIZER.is_byte, ids)) / len(ids),
        entropy / entropy_scale,
    )


def generate_random_text(seed, fragments, fragments_per_word=1):
    """Generate 150 synthetic words by concatenating randomly sampled words or characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(fragments, k=fragments_per_word)) for _ in range(150)
    )


def get_kept_flags(spark, cases):
    rows = [(n, lang, text) for n, (lang, text, _) in enumerate(cases)]
    docs = table(spark, "doc_id long, lang string, text string", rows).repartition(3)
    quality_df = evaluate_quality(docs, {"p": PieceVocabulary(VOCABULARY_PATH)})
    return [
        is_kept for _, is_kept in collect_sorted_tuples(quality_df, "doc_id", "kept")
    ]


def test_edge_case_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \n \na b\na b \n\na b",
        "<#> a a a a |",
        prose(1, 200_000, 90),
    ]
    texts += [
        prose(2, 49),
        prose(2, 50),
        f"{prose(3, 15)} {prose(3, 15)} {prose(4, 30)}",
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    docs = documents(spark, rows).withColumns({"kept": lit("x"), "n_words": lit(-1)})
    quality_df = evaluate_quality(docs, {"p": PieceVocabulary(VOCABULARY_PATH)})
    assert collect_sorted_tuples(
        quality_df, "doc_id", *COUNTS, "base_failed"
    ) == in_order((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    actual = collect_sorted_tuples(
        quality_df, "doc_id", *(f"p_{metric}" for metric in MEASURES)
    )
    for row, (_, text) in zip(actual, in_order(rows)):
        assert row[1:] == pytest.approx(reference_metrics(text or ""))
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_thresholds_are_computed_per_language_and_script(spark):
    rng = random.Random(1)
    whole_words = [
        piece[1:] for piece in PIECES if piece[0] == "▁" and piece[1:].isalpha()
    ]
    english = [word for word in whole_words if word.isascii() and len(word) == 6]
    russian = [word for word in whole_words if "а" <= word[0] <= "я" and len(word) == 3]

    def make_text(fragments, fragments_per_word=1):
        return " ".join(
            "".join(rng.choices(fragments, k=fragments_per_word)) for _ in range(150)
        )

    cases = [("en", make_text(english), []) for _ in range(90)]
    cases += [("ru", make_text(russian), []) for _ in range(30)]
    cases += [("xx", make_text("qxzjkv", 6), []) for _ in range(20)]
    cases += [
        ("en", make_text(russian), []),
        (None, make_text(english), []),
        ("el", make_text("αβγδε", 6), ["entropy"]),
        ("el", generate_random_text(1, GREEK_LETTERS, 6), []),
        ("en", make_text("qxzjkv", 6), ["chars_per_token", "entropy"]),
        (None, make_text("qxzjkv", 6), ["chars_per_token", "entropy"]),
        ("en", make_text(english[:14]), ["entropy"]),
        (
            "en",
            make_text(english) + "🜁🜂🜃🜄" * 4,
            ["chars_per_token", "byte_share", "entropy"],
        ),
    ]
    rows = [(n, lang, text) for n, (lang, text, _) in enumerate(cases)]
    quality_df = evaluate_quality(
        table(spark, "doc_id long, lang string, text string", rows),
        {"p": PieceVocabulary(VOCABULARY_PATH)},
    )
    assert collect_sorted_tuples(quality_df, "doc_id", "outside", "kept") == [
        (n, outlier_metrics, not outlier_metrics)
        for n, (*_, outlier_metrics) in enumerate(cases)
    ]


@pytest.mark.parametrize("n_edits", [0, 3])
@pytest.mark.parametrize("is_good", [False, True])
def test_duplicates_in_a_third_of_rows_do_not_bias_thresholds(spark, is_good, n_edits):
    cases = [
        ("en", generate_random_text(n, ENGLISH_WORDS[: 60 + 4 * n]), True)
        for n in range(95)
    ]
    cases += [
        ("en", generate_random_text(n, ENGLISH_WORDS[:14]), False) for n in range(5)
    ]
    original = cases[50 if is_good else -1][1]
    cases += [
        ("en", replace_random_words(original, n, n_edits), is_good) for n in range(50)
    ]
    assert get_kept_flags(spark, cases)[:100] == get_kept_flags(spark, cases[:100])


def test_duplicates_do_not_give_rare_language_its_own_thresholds(spark):
    cases = [("en", generate_random_text(n, ENGLISH_WORDS), True) for n in range(60)]
    cases += [
        (
            "xx",
            replace_random_words(generate_random_text(0, ENGLISH_WORDS[:14]), n, n % 3),
            False,
        )
        for n in range(30)
    ]
    assert get_kept_flags(spark, cases) == [is_kept for *_, is_kept in cases]


def test_rare_scripts_use_fixed_thresholds(spark):
    cases = [
        ("el", generate_random_text(1, GREEK_LETTERS, 6), True),
        ("el", generate_random_text(2, "αβγ", 9), False),
        (
            "zh",
            generate_random_text(
                3, [chr(codepoint) for codepoint in range(0x3400, 0x4D00)], 2
            ),
            False,
        ),
        (
            "am",
            generate_random_text(
                4, [chr(codepoint) for codepoint in range(0x1200, 0x1248)], 3
            ),
            True,
        ),
        (
            None,
            generate_random_text(
                5, [chr(codepoint) for codepoint in range(0xA000, 0xA480)], 8
            ),
            False,
        ),
    ]
    assert get_kept_flags(spark, cases) == [is_kept for *_, is_kept in cases]


def test_texts_without_letters_use_prose_thresholds(spark):
    cases = [("en", generate_random_text(n, ENGLISH_WORDS), True) for n in range(25)]
    cases += [
        (("en", None)[n % 2], generate_random_text(n, "0123456789", 5), False)
        for n in range(50)
    ]
    assert get_kept_flags(spark, cases) == [is_kept for *_, is_kept in cases]


def test_job_matches_reference_sql_and_flags_low_quality_text(spark):
    quality_df = jobs.quality_verdicts(spark, data_dir("sf0.01"))
    expected = run_duckdb_query(TEXT_COUNTS, data_dir("sf0.01"))
    assert_same_rows(quality_df.select(expected.column_names).toArrow(), expected)

    labels = {row["doc_id"]: row["quality"] for row in sample("labels", "sf0.01")}
    predictions = collect_sorted_tuples(
        quality_df.filter("NOT base_failed"), "doc_id", "kept"
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), is_kept) for doc_id, is_kept in predictions
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
