"""Read and write web pages as WARC archives, with large records segmented across files.

Files are read in a single pass, which also decodes unsegmented records. Only segments are shuffled:
they are grouped by origin record, sorted, and validated against the declared total length.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    monotonically_increasing_id,
    sha1,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from larder.functions.times import as_utc
from larder.llm.rows import stored
from larder.llm.task_files import create_file, manifest_path, new_file_name, open_file
from larder.llm.tasks import MAX_BATCH_BYTES, Batches, map_groups, map_partitions
from larder.llm.warc_format import (
    parse_http_payload,
    build_http_response,
    read_records,
    serialize_record,
)
from larder.operators.joins import salted_join
from larder.schemas import BINARY, LONG, STRING, extend, schema
from larder.session import shuffle_partitions
from larder.sources.folders import Folder

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_URL = "urn:unknown"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_LONG_PATTERN = re.compile(r"-?[0-9]{1,19}")

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_PAGE_SCHEMA = schema(
    record_id=STRING,
    record_type=STRING,
    page_id=LONG,
    url=STRING,
    status=STRING,
    payload_bytes=LONG,
    payload_digest=STRING,
    payload=BINARY,
)
_RECORD_SCHEMA = extend(
    _PAGE_SCHEMA,
    original_id=STRING,
    origin_id=STRING,
    number=LONG,
    total_length=LONG,
    block=BINARY,
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds in bytes for file rollover, record segmentation and HTTP chunking."""

    file_bytes: int = 64 * 2**20
    segment_bytes: int = 32 * 2**10
    chunk_bytes: int = 8 * 2**10


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the file manifest.

    The payload is the UTF-8 encoded ``html``, or empty if that is null. Payloads are deduplicated:
    the page with the smallest ``page_id`` (nulls last) becomes the response, and the rest become
    revisits of it. Even among identical rows, exactly one is the response. Spaces and control
    characters in URLs are percent-encoded. A null URL or id round-trips as null.
    """
    payload = coalesce("html", lit("")).cast("binary")
    sort_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    # WARC records the SHA-1 digest. The second hash guards against known SHA-1 collisions.
    dedup_keys = ["sha1", "checksum"]
    hashed = pages.select(
        sha1(payload).alias("sha1"),
        xxhash64(payload).alias("checksum"),
        sort_key.alias("page"),
        payload.alias("payload"),
    )
    responses = hashed.groupBy(*dedup_keys).agg(
        F.min("page").alias("page"), first("payload").alias("payload")
    )
    indexed = stored(
        hashed.drop("payload").withColumn("row", monotonically_increasing_id())
    )
    first_rows = indexed.groupBy(*dedup_keys).agg(
        F.min(struct("page", "row"))["row"].alias("row")
    )
    revisits = indexed.join(first_rows, "row", "left_anti").drop("row")

    rows = responses.unionByName(revisits, allowMissingColumns=True)
    date = as_utc(captured_at).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest = map_partitions(
        rows.select(*dedup_keys, "page.page_id", "page.url", "payload"),
        _WarcWriter(folder, date, layout).write,
        _MANIFEST_SCHEMA,
    )
    stored(manifest).write.parquet(manifest_path(folder))
    return pages.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
        manifest_path(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response or revisit from the WARC files in a folder.

    Reads the files listed in the manifest, or all WARC files if there is no manifest.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``status``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``payload`` for responses, and ``refers_to`` (the original
    page id) for revisits. An unrecoverable record has no payload, and instead of ``ok`` its status
    is ``missing_segment``, ``conflicting_segments``, ``wrong_length``, ``broken_framing``,
    ``wrong_digest`` or ``missing_original``. Duplicate segments are ignored. A truncated or
    non-WARC file fails the job.
    """

    def read_partition(batches: Batches) -> Iterator[dict]:
        names = (name for batch in batches for name in batch["file"].to_pylist())
        return _to_columnar_batches(
            (row for name in names for row in _read_file(folder, name)), _RECORD_SCHEMA
        )

    files = _list_archive_files(spark, folder).repartition(
        shuffle_partitions(spark), "file"
    )
    records = stored(map_partitions(files, read_partition, _RECORD_SCHEMA.toDDL()))
    unsegmented = records.filter(
        "origin_id IS NULL AND record_type = 'response'"
    ).select(*_PAGE_SCHEMA.names)
    segments = records.filter("origin_id IS NOT NULL")
    reassembled = stored(
        map_groups(segments, ["origin_id"], _reassemble_records, _PAGE_SCHEMA.toDDL())
    )
    responses = unsegmented.union(reassembled)

    original = F.min(struct("payload_bytes", "payload_digest", "page_id")).alias(
        "original"
    )
    originals = responses.filter("status = 'ok'").groupBy(
        col("record_id").alias("original_id")
    )
    revisits = records.filter("record_type = 'revisit'").drop("payload", "block")
    resolved = salted_join(revisits, originals.agg(original), ["original_id"]).select(
        "record_id",
        "record_type",
        "page_id",
        "url",
        when(col("original").isNull(), "missing_original")
        .otherwise("ok")
        .alias("status"),
        "original.payload_bytes",
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        col("original.page_id").alias("refers_to"),
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    layout: ArchiveLayout
    # Response ids are derived from the payload, so revisits can reference them without a lookup.
    namespace: uuid.UUID = field(default_factory=uuid.uuid4)

    def write(self, batches: Batches) -> Iterator[dict]:
        parts = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        records = (
            r
            for part in parts
            for page in part.to_pylist()
            for r in self._records(page)
        )
        for file_index, first_record in enumerate(records):
            name = new_file_name(file_index, "warc.gz")
            n_records = 0
            n_bytes = 0
            with create_file(self.folder, name) as file:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
                    if n_bytes >= self.layout.file_bytes:
                        break
            yield {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}

    def _records(self, page: dict) -> Iterator[bytes]:
        url = _UNKNOWN_URL if page["url"] is None else page["url"]
        target_uri = _INVALID_URL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)
        response_id = uuid.uuid5(self.namespace, f"{page['sha1']} {page['checksum']}")

        def build_headers(record_type: str) -> dict:
            record_id = response_id if record_type == "response" else uuid.uuid4()
            return {
                "WARC-Type": record_type,
                "WARC-Record-ID": f"<{record_id.urn}>",
                "WARC-Date": self.date,
                "WARC-Target-URI": target_uri,
            }

        digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
        page_headers = {
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page["page_id"],
        }
        if page["payload"] is None:
            revisit_headers = {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": f"<{response_id.urn}>",
            }
            yield serialize_record(
                build_headers("revisit") | page_headers | revisit_headers, b""
            )
            return

        block = build_http_response(page["payload"], self.layout.chunk_bytes)
        size = self.layout.segment_bytes
        page_headers["Content-Type"] = "application/http; msgtype=response"
        page_headers["WARC-Segment-Number"] = 1 if len(block) > size else None
        yield serialize_record(build_headers("response") | page_headers, block[:size])
        for segment_number, offset in enumerate(range(size, len(block), size), 2):
            segment_headers = {
                "WARC-Segment-Origin-ID": f"<{response_id.urn}>",
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if offset + size >= len(block) else None
                ),
            }
            yield serialize_record(
                build_headers("continuation") | segment_headers,
                block[offset : offset + size],
            )


def _list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    if Folder(spark, manifest_path(folder)).exists():
        return (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(manifest_path(folder))
            .select("file")
        )
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select(substring_index("path", "/", -1).alias("file"))


def _read_file(folder: str, name: str) -> Iterator[dict]:
    with open_file(folder, name) as file:
        stream = (
            pa.CompressedInputStream(file, "gzip") if name.endswith(".gz") else file
        )
        try:
            for headers, block in read_records(io.BufferedReader(stream, 2**16)):
                if headers.get("warc-type") in ("response", "revisit", "continuation"):
                    yield _record_to_row(headers, block)
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read the archive {name}: {error}") from error


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    def parse_long_header(name: str) -> int | None:
        match = _LONG_PATTERN.fullmatch(headers.get(name, ""))
        return int(match[0]) if match and -(2**63) <= int(match[0]) < 2**63 else None

    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    url = headers.get("warc-target-uri")
    row = {
        "record_id": headers.get("warc-record-id", ""),
        "record_type": headers["warc-type"],
        "page_id": parse_long_header("page-id"),
        "url": None if url == _UNKNOWN_URL else url,
        "payload_digest": (
            digest.upper() if (algorithm, len(digest)) == ("sha1", 32) else None
        ),
    }
    if row["record_type"] == "revisit":
        return row | {"original_id": headers.get("warc-refers-to")}
    if row["record_type"] == "response" and "warc-segment-number" not in headers:
        return _decode_response(row, block)
    return row | {
        "origin_id": headers.get("warc-segment-origin-id", row["record_id"]),
        "number": parse_long_header("warc-segment-number") or 0,
        "total_length": parse_long_header("warc-segment-total-length"),
        "block": block,
    }


def _decode_response(row: dict, block: bytes) -> dict:
    payload = parse_http_payload(block) if block.startswith(b"HTTP/") else block
    if payload is None:
        return row | {"status": "broken_framing"}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if row["payload_digest"] not in (None, digest):
        return row | {"status": "wrong_digest"}
    payload_fields = {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
    return row | payload_fields | {"status": "ok"}


def _reassemble_records(segments: pa.RecordBatch) -> Iterator[dict]:
    groups = groupby(segments.to_pylist(), itemgetter("origin_id"))
    return _to_columnar_batches(
        (_merge_segments(list(parts)) for _, parts in groups), _PAGE_SCHEMA
    )


def _merge_segments(segments: list[dict]) -> dict:
    """Deduplicate, validate and merge the segments of one origin record into a response row."""
    deduplicated = {(part["number"], part["block"]): part for part in segments}
    parts = [deduplicated[key] for key in sorted(deduplicated)]
    segment_numbers = [part["number"] for part in parts]
    total_length = parts[-1]["total_length"]
    row = parts[0] | {"record_id": parts[0]["origin_id"], "record_type": "response"}
    if len(set(segment_numbers)) < len(segment_numbers):
        return row | {"status": "conflicting_segments"}
    if segment_numbers != list(range(1, len(parts) + 1)) or total_length is None:
        return row | {"status": "missing_segment"}
    block = b"".join(part["block"] for part in parts)
    return (
        _decode_response(row, block)
        if len(block) == total_length
        else row | {"status": "wrong_length"}
    )


def _to_columnar_batches(
    rows: Iterable[dict], output_schema: StructType
) -> Iterator[dict]:
    """Buffer rows into columnar batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("payload") or row.get("block") or b"")
        if buffered_bytes >= MAX_BATCH_BYTES:
            yield {
                name: [row.get(name) for row in buffer] for name in output_schema.names
            }
            buffer, buffered_bytes = [], 0
    yield {name: [row.get(name) for row in buffer] for name in output_schema.names}
