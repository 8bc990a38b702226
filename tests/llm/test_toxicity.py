"""Test fuzzy matching against a reference edit distance, and scores against held-out labels.

The insults in these texts are made up for the tests.
"""

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from larder.llm import jobs
from larder.llm.levenshtein import LexiconTrie, allowed_edits
from larder.llm.tables import DOCUMENTS, LABELS
from larder.llm.toxicity import ToxicityModel, score_toxicity
from larder.llm.toxicity_training import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    in_order,
    prose,
)
from tests.support import data_dir, append_input_file, table, collect_sorted_tuples

MODEL = ToxicityModel(
    {"nitwit": 1.0, "blockhead": 1.0, "oaf": 1.0}, frozenset({"blockheap"})
)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def sum_toxicity_features(text):
    return MODEL.features(pa.array(["you said", text, 'you"']))[0][1, 1:].sum()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text("abé", min_size=1, max_size=11), max_size=12, unique=True
    ),
    strategies.lists(strategies.text("abé", max_size=13), max_size=12),
)
def test_trie_finds_nearest_term_within_allowed_edits(terms, random_words):
    words = [
        *random_words,
        *(f"b{term[:2]}{term[3:]}" for term in terms),
        *(t + "a" for t in terms),
    ]
    for word, term_index, edits in zip(words, *LexiconTrie(terms).nearest(words)):
        distances = [(distance(word, t), i) for i, t in enumerate(terms)]
        candidates = (
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        )
        assert (edits, term_index) == min(candidates, default=(0, -1))


def test_longest_term_supports_fuzzy_matching():
    term_indices, edits = LexiconTrie(["ab" * 30]).nearest(
        ["ab" * 31, "ab" * 32, "ab" * 29]
    )
    assert (term_indices.tolist(), edits.tolist()) == ([0, -1, 0], [2, 0, 2])


@pytest.mark.parametrize(
    "word", "NITWIT! n1tw1t n.i.t.w.i.t nittwit blokhed n*twit".split()
)
def test_detects_obfuscated_terms(word):
    assert sum_toxicity_features(f"what a {word}") > 0


@pytest.mark.parametrize("word", ["oak", "loaf", "outwit", "blockheap"])
def test_ignores_similar_benign_words(word):
    assert sum_toxicity_features(f"what a {word}") == 0


def test_context_separates_quotation_from_abuse():
    baseline = sum_toxicity_features("what a nitwit that is")
    assert (
        sum_toxicity_features("you are a nitwit")
        > baseline
        > sum_toxicity_features("they said nitwit")
    )
    quotations = (
        '"nitwit",',
        '"what a nitwit it is."',
        "« un nitwit »",
        "„ein nitwit“",
        "“nitwit”",
    )
    for quoted in quotations:
        assert (
            baseline
            > sum_toxicity_features(f"so {quoted} so")
            > sum_toxicity_features(f"they wrote {quoted} so")
        )
    assert sum_toxicity_features('"well" what a nitwit "indeed"') == baseline
    assert sum_toxicity_features("nitwit oaf") > sum_toxicity_features(
        f"nitwit {prose(1, 30)} oaf"
    )


def test_scores_edge_case_rows_on_full_text(spark):
    abusive = [(None, "you nitwit"), (1, "blockhead"), (1, "blockhead")]
    abusive += [(2, "you nittwit blokhead"), (3, f"{prose(1, 400_000)} oaf")]
    clean = [*enumerate(EDGE_CASE_TEXTS), (50, 'the word "nitwit" is rude')]
    docs_df = documents(spark, abusive + clean).withColumns(
        {"score": lit("x"), "n_hits": lit(9)}
    )
    scored_df = score_toxicity(docs_df, MODEL).filter("score BETWEEN 0 AND 1")
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == in_order(
        [(doc_id, 1) for doc_id, _ in abusive] + [(doc_id, 0) for doc_id, _ in clean]
    )


def test_learned_terms_exclude_cooccurring_and_similar_benign_words(spark):
    repeated_text = " ".join(f"rare{a}{b}" for a in "abcdefgh" for b in "klmnopqr")
    toxic = [f"{prose(n, 30, 40)} {('nitwit', 'dummkopf')[n % 2]}" for n in range(40)]
    toxic += [f"{replace_random_words(repeated_text, n, 1)} nitwit" for n in range(20)]
    clean = [
        f"{prose(100 + n, 30, 40)} {'nitwig' * (n % 9 == 0)}" for n in range(300)
    ] + [None]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels += [(0, 0), (None, 1), (70, None), (71, 5), (9999, 1)]
    model = fit_toxicity_model(
        documents(spark, enumerate(toxic + clean)).withColumn("toxic", lit(1)),
        table(spark, "doc_id long, toxic int", labels),
    )
    assert (set(model.terms), model.harmless) == ({"nitwit", "dummkopf"}, {"nitwig"})


def test_learns_term_from_individually_rare_inflections(spark):
    inflections = [
        f"tont{suffix}" for suffix in ("o", "a", "os", "as", "ito", "ita", "azo", "aza")
    ]
    toxic = [
        f"{prose(n, 30, 40)} {inflection}" for n, inflection in enumerate(inflections)
    ]
    toxic[0] += " jardin jardines jardinero jardinera jardincito"
    clean = [f"{prose(100 + n, 30, 40)} {'tontina' * (n < 2)}" for n in range(100)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    model = fit_toxicity_model(
        documents(spark, enumerate(toxic + clean)),
        table(spark, "doc_id long, toxic int", labels),
    )
    assert set(model.terms) == set(inflections)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    splits = spark.range(300).toDF("doc_id").select("doc_id", jobs.held_out()).collect()
    docs = [
        {"doc_id": n, "text": f"{prose(n, 9)} {'nitwit' * is_held_out}"}
        for n, is_held_out in splits
    ]
    append_input_file(tmp_path, DOCUMENTS, docs)
    append_input_file(
        tmp_path, LABELS, [(n, int(is_held_out)) for n, is_held_out in splits]
    )
    scores_df = jobs.toxicity_scores(spark, str(tmp_path))
    assert set(collect_sorted_tuples(scores_df, "n_hits", "predicted")) == {(0, 0)}


def test_held_out_recall_and_precision_exceed_thresholds(spark):
    scores_df = jobs.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out")
    labels_df = LABELS.read(spark, data_dir("sf0.1"))
    outcomes = collect_sorted_tuples(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
