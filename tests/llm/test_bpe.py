"""Test the backtracking encoder and chunked vocabularies against their reference libraries."""

import hashlib
import itertools
import json
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from larder.llm import bpe, jobs
from larder.llm.vocabularies import (
    BYTE_BPE,
    PIECE_BPE,
    ByteLevelVocabulary,
    PieceVocabulary,
    vocabulary_file,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, sample
from tests.support import data_dir, get_physical_plan, table, collect_sorted_tuples

VOCABULARY_PATH = vocabulary_file(BYTE_BPE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(VOCABULARY_PATH))
REFERENCE_SENTENCEPIECE = sentencepiece.SentencePieceProcessor(
    model_file=str(vocabulary_file(PIECE_BPE))
)
BACKTRACKING = bpe.BacktrackingBpe(VOCABULARY_PATH)
CHUNKED = ByteLevelVocabulary(VOCABULARY_PATH)
PIECE_VOCABULARY = PieceVocabulary(vocabulary_file(PIECE_BPE))

FRAGMENTS = [
    *" \n\t'.,!-1aestéß×日\u00a0\u0085\u2003\x1c▁",
    "\ua7ce",
    "ll",
    "the",
    "<|endoftext|>",
]
TEXTS = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=25).map("".join)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(strategies.lists(TEXTS | strategies.text(max_size=20), max_size=5))
def test_token_ids_match_reference_tokenizers(texts):
    column = pa.array(texts, pa.string())
    ids = BACKTRACKING.encode(column)
    assert ids.to_pylist() == [library_ids(text) for text in texts]
    assert CHUNKED.encode(column).to_pylist() == ids.to_pylist()
    assert BACKTRACKING.decode(ids).to_pylist() == texts
    assert PIECE_VOCABULARY.encode(column).to_pylist() == [
        REFERENCE_SENTENCEPIECE.encode(text) for text in texts
    ]


def test_backtracking_on_concatenated_tokens_matches_reference():
    rng = random.Random(1)
    concatenated = (
        REFERENCE_TOKENIZER.decode(rng.sample(range(50_000), 6)) for _ in range(3000)
    )
    texts = [text.replace(" ", "") for text in concatenated]
    assert BACKTRACKING.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_never_emits_tokens_unreachable_by_merge_rules(tmp_path):
    definition = json.loads(VOCABULARY_PATH.read_text())
    merges = [["a", "b"], ["b", "c"], ["a", "bc"], ["a", "a"], ["aa", "a"], ["c", "ab"]]
    tokens = ["a", "b", "c", *map("".join, merges)]
    definition["model"] |= {
        "vocab": {t: i for i, t in enumerate(tokens)},
        "merges": merges,
    }
    path = tmp_path / "tiny.json"
    path.write_text(json.dumps(definition | {"added_tokens": []}))
    texts = ["".join(letters) for letters in itertools.product("abc", repeat=6)]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(str(path)).encode_batch(texts)
    ]
    assert bpe.BacktrackingBpe(path).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BacktrackingBpe(vocabulary_file("word_bpe_49k.json"))


def test_edge_cases_round_trip_and_conflicting_column_is_overwritten(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (99, "long text " * 300_000),
    ]
    docs = documents(spark, rows).withColumns({"ids": lit("taken"), "_result": lit(7)})
    vocabulary = bpe.BacktrackingBpe(VOCABULARY_PATH)
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert collect_sorted_tuples(
        result, "doc_id", "ids", "decoded", "_result"
    ) == in_order((doc_id, library_ids(text), text or "", 7) for doc_id, text in rows)


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark):
    id_lists = [[127], [165, 32, 245], [50256, 60000, 64], []]
    ids_df = table(
        spark,
        "n int, ids array<int>",
        [*enumerate(id_lists), (4, None), (5, [None, 64])],
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    result = bpe.decode(ids_df, bpe.BacktrackingBpe(VOCABULARY_PATH))
    assert collect_sorted_tuples(result, "n", "decoded") == list(enumerate(expected))


def test_job_hashes_match_reference_without_shuffle(spark):
    result = jobs.bpe_round_trip(spark, data_dir("sf0.001"))
    encoded = [(row, library_ids(row["text"])) for row in sample("documents")]
    assert collect_sorted_tuples(result) == [
        (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(row["text"]))
        for row, ids in encoded
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
