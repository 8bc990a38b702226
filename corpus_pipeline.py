"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Every stage takes the Spark session, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from larder.llm import bpe
from larder.llm.decontamination import flag_contaminated
from larder.llm.jaccard import drop_near_duplicates
from larder.llm.rows import stored
from larder.llm.shingles import SimilarityConfig
from larder.llm.substrings import remove_repeats
from larder.llm.tables import BENCHMARK, DOCUMENTS, load_training_labels
from larder.llm.toxicity import score_toxicity
from larder.llm.toxicity_training import fit_toxicity_model
from larder.llm.vocabularies import BYTE_BPE, vocabulary_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model and drop the documents it flags. Null and empty texts are kept."""
    model = fit_toxicity_model(docs, load_training_labels(spark, sf_dir))
    scored = score_toxicity(_alias_extra_columns(docs), model)
    return _restore_columns(docs, scored.filter("predicted = 0 OR n_hits = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster.

    Null and empty texts are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words and update ``n_chars``.

    Documents with every word removed are dropped. Unchanged documents are kept, even if empty.
    """
    deduped = remove_repeats(_alias_extra_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("n_chars"))
        deduped = deduped.withColumn("n_chars", n_chars)
    return _restore_columns(docs, deduped)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    flagged = flag_contaminated(
        _alias_extra_columns(docs), BENCHMARK.read(spark, sf_dir)
    )
    return _restore_columns(docs, flagged.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` with a round-trip check. Null text has no tokens."""
    tokenizer = bpe.BacktrackingBpe(vocabulary_file(BYTE_BPE))
    return bpe.encode(docs.select("doc_id", "text"), tokenizer, round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns to placeholders so that added columns cannot overwrite them."""
    return docs.toDF(*_placeholder_column_names(docs))


def _restore_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from ``result`` and restore their original names."""
    return result.select(*_placeholder_column_names(docs)).toDF(*docs.columns)


def _placeholder_column_names(docs: DataFrame) -> list[str]:
    core_cols = "doc_id", "text", "n_chars"
    return [
        name if name in core_cols else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
