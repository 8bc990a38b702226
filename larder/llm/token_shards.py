"""Store a tokenized corpus as grammar-compressed binary shards that support random access.

A shard is the 8-byte magic ``REPAIR01`` followed by eight arrays in NumPy's ``.npy`` format: the
document ids, their null mask, the document offsets, and the five arrays of its ``Grammar``.
The directory's manifest lists each shard with its global token offset.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from larder.llm.arrays import unpack_list_array, build_list_array
from larder.llm.grammar import Grammar
from larder.llm.rows import stored
from larder.llm.task_files import create_file, manifest_path, new_file_name, open_file
from larder.llm.tasks import Batches, map_partitions, text_or_empty, split_text_batches
from larder.llm.vocabularies import Vocabulary
from larder.operators.ranks import WEIGHT_BELOW, with_ranks
from larder.session import shuffle_partitions

_MAGIC = b"REPAIR01"
_MANIFEST_SCHEMA = (
    "file string, n_documents long, n_tokens long, n_rules long, n_bytes long"
)


@dataclass(frozen=True)
class Shard:
    """Consecutive tokenized documents. Document ``i`` spans tokens ``offsets[i]:offsets[i+1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    grammar: Grammar

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of one document without decompressing the others."""
        return self.grammar.ids(self.offsets[index], self.offsets[index + 1])

    def to_bytes(self) -> bytes:
        """Serialize the shard to its binary file format."""
        doc_ids = self.doc_ids.fill_null(0)
        null_mask = self.doc_ids.is_null()
        buffer = io.BytesIO()
        buffer.write(_MAGIC)
        for array in (doc_ids, null_mask, self.offsets, *vars(self.grammar).values()):
            np.save(buffer, np.asarray(array), allow_pickle=False)
        return buffer.getvalue()

    @classmethod
    def read(cls, directory: str, file_name: str) -> Shard:
        """Load a shard file without decompressing its tokens."""
        with open_file(directory, file_name) as file:
            buffer = io.BytesIO(file.read())
        if buffer.read(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"{file_name} is not a token shard")
        doc_ids, null_mask, offsets, *grammar_arrays = (
            np.load(buffer) for _ in range(8)
        )
        return cls(pa.array(doc_ids, mask=null_mask), offsets, Grammar(*grammar_arrays))


def write_token_shards(
    docs_df: DataFrame,
    directory: str,
    vocabulary: Vocabulary,
    eos_token_id: int,
    shard_text_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize documents, write them to a new directory in id order, and return the manifest.

    Every document ends with ``eos_token_id``, which is the only token of a null or empty text. Null
    ids sort first, and rows with duplicate ids are all written, ordered by text hash. A shard holds
    whole documents totaling up to ``shard_text_bytes`` of text, or a single oversized document.
    """
    vocabulary_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def write_partition(batches: Batches) -> Iterator[dict]:
        for shard_index, batch in enumerate(
            split_text_batches(batches, shard_text_bytes)
        ):
            token_ids, offsets = unpack_list_array(
                vocabulary_bc.value.encode(batch["text"])
            )
            token_ids = np.insert(token_ids.to_numpy(), offsets[1:], eos_token_id)
            shard = Shard(
                batch["doc_id"],
                offsets + np.arange(len(offsets)),
                Grammar.of(token_ids),
            )
            file_name = new_file_name(shard_index, "repair")
            with create_file(directory, file_name) as file:
                n_bytes = file.write(shard.to_bytes())
            yield {
                "file": [file_name],
                "n_documents": [len(batch)],
                "n_tokens": [len(token_ids)],
                "n_rules": [len(shard.grammar.rules)],
                "n_bytes": [n_bytes],
            }

    sort_keys = col("doc_id"), xxhash64("text")
    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = stored(map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA))
    ranked_df = with_ranks(files_df, [], col("file"), weight=col("n_tokens"))
    ranked_df.select(*files_df.columns, col(WEIGHT_BELOW).alias("start")).write.parquet(
        manifest_path(directory)
    )
    return read_manifest(docs_df.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest: one row per shard, with its sizes and global token offset ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        manifest_path(directory)
    )


def read_token_shards(
    spark: SparkSession, directory: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    If ``packed`` is true, ``ids`` is one binary value of little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Batches) -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.read(directory, entry["file"])
            offsets = shard.offsets
            token_ids = shard.grammar.ids(0, offsets[-1])
            yield {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    _pack_ids(token_ids, offsets)
                    if packed
                    else build_list_array(token_ids.view(np.int32), offsets)
                ),
            }

    ids_type = "binary" if packed else "array<int>"
    shards_df = read_manifest(spark, directory).select("file", "start")
    # Manifest rows are tiny but expensive to process, so partitions must not be coalesced by size.
    partitioned_df = shards_df.repartition(shuffle_partitions(spark), "file")
    return map_partitions(
        partitioned_df,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def _pack_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (4 * offsets).astype(np.int32), token_ids.astype("<u4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
