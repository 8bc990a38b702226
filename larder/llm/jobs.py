"""Jobs that run each corpus operator over its full table and return a compact result per row.

Texts and ids are returned as digests, so that two runs over a large corpus are cheap to compare.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from larder.llm import bpe
from larder.llm.decontamination import flag_contaminated
from larder.llm.fertility import evaluate_quality
from larder.llm.html_text import extract_main_text
from larder.llm.jaccard import find_similarity_components
from larder.llm.shingles import SimilarityConfig
from larder.llm.substrings import remove_repeats
from larder.llm.tables import (
    BENCHMARK,
    BLOCKED_URLS,
    DOCUMENTS,
    PAGES,
    held_out,
    load_training_labels,
)
from larder.llm.text_counts import COUNTS
from larder.llm.token_shards import read_token_shards, write_token_shards
from larder.llm.toxicity import score_toxicity
from larder.llm.toxicity_training import fit_toxicity_model
from larder.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from larder.llm.vocabularies import (
    BYTE_BPE,
    PIECE_BPE,
    ByteLevelVocabulary,
    PieceVocabulary,
    vocabulary_file,
)
from larder.llm.warc import read_archives, write_archives
from larder.session import new_work_folder

END_OF_DOCUMENT = 2
# Every WARC record requires a capture timestamp, but the pages table has none.
CAPTURED_AT = datetime(2025, 7, 1)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lexicon on two thirds of the labels and score every document for toxicity."""
    docs = DOCUMENTS.read(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, load_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "n_hits"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    vocabulary = bpe.BacktrackingBpe(vocabulary_file(BYTE_BPE, tokenizer_dir))
    return bpe.encode(
        DOCUMENTS.read(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, *, min_words: int = 35
) -> DataFrame:
    """Remove duplicate passages and return word counts and a digest of each remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE, " ")
    )
    return remove_repeats(DOCUMENTS.read(spark, data_dir), min_words).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_shard_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    shard_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token shards, read them back and summarize each document."""
    shard_dir = shard_dir or new_work_folder(spark)
    vocabulary = ByteLevelVocabulary(vocabulary_file(BYTE_BPE, tokenizer_dir))
    write_token_shards(
        DOCUMENTS.read(spark, data_dir), shard_dir, vocabulary, END_OF_DOCUMENT
    )
    return read_token_shards(spark, shard_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules and, if present, the URL blocklist."""
    # Use plain Parquet scans, since validating the footers of many files would launch Python tasks.
    pages = spark.read.parquet(PAGES.path(data_dir))
    blocklist = None
    if BLOCKED_URLS.exists(spark, data_dir):
        blocklist = spark.read.parquet(BLOCKED_URLS.path(data_dir))
    verdicts = apply_url_rules(pages, create_rule_table(spark, URL_RULES), blocklist)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and report the amount of overlap."""
    flagged = flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    captured_at: datetime = CAPTURED_AT,
) -> DataFrame:
    """Write the pages as WARC archives, read them back and summarize each page's record."""
    archive_dir = archive_dir or new_work_folder(spark)
    write_archives(PAGES.read(spark, data_dir), archive_dir, captured_at)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = PAGES.read(spark, data_dir)
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def jaccard_components(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Label every document with the smallest id in its connected component of near-duplicates."""
    return find_similarity_components(
        DOCUMENTS.read(spark, data_dir), SimilarityConfig(shingle_words, percent)
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Mark every document as kept or rejected by repetition and fertility under two tokenizers."""
    vocabularies = {
        "bytes": ByteLevelVocabulary(vocabulary_file(BYTE_BPE, tokenizer_dir)),
        "pieces": PieceVocabulary(vocabulary_file(PIECE_BPE, tokenizer_dir)),
    }
    verdicts = evaluate_quality(DOCUMENTS.read(spark, data_dir), vocabularies)
    leading_cols = "doc_id", *COUNTS, "base_failed", "kept"
    return verdicts.select(
        *leading_cols, *(name for name in verdicts.columns if name not in leading_cols)
    )
