"""Test that grammar compression and token shard files round-trip losslessly."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from larder.llm import jobs
from larder.llm.grammar import Grammar
from larder.llm.token_shards import Shard, read_token_shards, write_token_shards
from larder.llm.vocabularies import BYTE_BPE, ByteLevelVocabulary, vocabulary_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose, sample
from tests.support import data_dir, collect_dicts, collect_sorted_tuples

TOKENIZER_PATH = vocabulary_file(BYTE_BPE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


def encode_with_eos(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.integers(0, 3), max_size=90), strategies.data())
def test_arbitrary_token_ranges_round_trip(pattern, data):
    ids = np.array(pattern * data.draw(strategies.integers(1, 40)), np.int32)
    start = data.draw(strategies.integers(0, len(ids)))
    stop = data.draw(strategies.integers(start, len(ids)))
    assert Grammar.of(ids).ids(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("period", [1, 7, 300])
def test_repeated_sequences_compress_to_nested_rules(period):
    ids = np.tile(np.arange(period), 60_000 // period)
    grammar = Grammar.of(ids)
    assert len(grammar.sequence) < 100
    assert grammar.lengths[grammar.sequence].sum() == len(ids)


def test_large_alphabet_uses_wider_symbols():
    ids = np.concatenate([np.arange(100_000), np.tile([99_999, 5, 70_000], 9000)])
    grammar = Grammar.of(ids)
    assert len(grammar.sequence) < 110_000
    for start, stop in (0, len(ids)), (99_990, 100_100), (51_200, 51_201):
        assert np.array_equal(grammar.ids(start, stop), ids[start:stop])


def test_writes_edge_case_rows_in_order_across_shards(spark, tmp_path, any_slicing):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (4, "other"),
        (-3, "negative"),
    ]
    rows += [(100 + i, prose(i, 200, 30)) for i in range(40)]
    docs = documents(spark, rows).withColumn("start", lit("taken"))
    manifest = write_token_shards(
        docs, str(tmp_path), ByteLevelVocabulary(TOKENIZER_PATH), 2, 2000
    )
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "part-00000000-000000-lost.repair").write_bytes(b"REPAIR01 torn")

    actual = collect_sorted_tuples(
        read_token_shards(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    expected = in_order((doc_id, encode_with_eos(text)) for doc_id, text in rows)
    assert in_order(row[1:] for row in actual) == expected
    assert [row[1] for row in actual] == [row[0] for row in expected]
    assert [row[0] for row in actual] == np.cumsum(
        [0] + [len(r[2]) for r in actual[:-1]]
    ).tolist()

    files = sorted(entry["file"] for entry in collect_dicts(manifest))
    last_shard = Shard.read(str(tmp_path), files[-1])
    assert len(files) > 15
    assert last_shard.document(len(last_shard.doc_ids) - 1).tolist() == expected[-1][1]


def test_job_reports_offset_and_checksum_per_document(spark):
    expected, offset = [], 0
    for row in sample("documents"):
        ids = encode_with_eos(row["text"])
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert (
        collect_sorted_tuples(jobs.token_shard_round_trip(spark, data_dir("sf0.001")))
        == expected
    )
