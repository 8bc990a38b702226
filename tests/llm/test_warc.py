"""Test WARC archives with exact round trips and deliberately corrupted records."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from larder.llm import jobs
from larder.llm.warc import ArchiveLayout, read_archives, write_archives
from larder.llm.warc_format import (
    parse_http_payload,
    build_http_response,
    read_records,
    serialize_record,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, in_order, prose, sample
from tests.support import data_dir, table, collect_sorted_tuples

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize(
    "response, payload",
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"2;x\r\nab\r\nA \r\n0\r\n\r\n56789\r\n0\r\nT: 1\r\n\r\n",
            b"ab0\r\n\r\n56789",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"1\na\n0\n\n", b"a"),
        (CHUNKED_RESPONSE_HEADERS + b"0\r\n\r\n", b""),
        (b"HTTP/1.0 200 OK\r\n\r\n2\r\nab", b"2\r\nab"),
        (CHUNKED_RESPONSE_HEADERS + b"5\r\nab", None),
        (CHUNKED_RESPONSE_HEADERS + b"1\r\nab\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"2\r\nab\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_chunk_framing(response, payload):
    assert parse_http_payload(response) == payload


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    framing_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    htmls = [*EDGE_CASE_TEXTS[2:], framing_text, prose(1, 5000)]
    rows = [(n, f"http://a.test/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (50, None, None),
        (51, "x\r\nPage-ID: 1", ""),
        (None, "", framing_text),
        (None, "é", "own"),
    ]
    rows += [(-7, "twice", "copy"), (-7, "twice", "copy"), (60, "later", "copy")]
    pages_df = table(spark, "page_id long, url string, html string", rows).repartition(
        3
    )
    layout = ArchiveLayout(file_bytes=3000, segment_bytes=500, chunk_bytes=7)
    pages_df = pages_df.withColumn("payload", lit(1))
    write_archives(pages_df, tmp_path.as_uri(), jobs.CAPTURED_AT, layout)

    records_df = read_archives(spark, tmp_path.as_uri()).filter("status = 'ok'")
    assert collect_sorted_tuples(
        records_df, "page_id", "payload_bytes", "payload_digest"
    ) == in_order(
        (page_id, len((html or "").encode()), digest((html or "").encode()))
        for page_id, _, html in rows
    )
    assert collect_sorted_tuples(
        records_df.filter("record_type = 'revisit'"), "page_id", "url", "refers_to"
    ) == [
        (None, "", htmls.index(framing_text)),
        (-7, "twice", -7),
        (51, "x%0D%0APage-ID:%201", 50),
        (60, "later", -7),
    ]
    payloads = {
        payload
        for (payload,) in collect_sorted_tuples(
            records_df.filter("record_type = 'response'"), "payload"
        )
    }
    assert payloads == {(html or "").encode() for *_, html in rows}

    continuation_file_count = 0
    for path in tmp_path.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            continuation_file_count += (
                next(read_records(archive))[0]["warc-type"] == "continuation"
            )
    assert continuation_file_count > 3


def build_segmented_records(page_id, payload=b"some payload " * 9):
    block = build_http_response(payload, 10)
    segments = [block[:90], block[90:150], block[150:]]
    origin_id = f"<urn:page:{page_id}>"
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Page-ID": page_id,
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    headers = [
        response_headers | {"WARC-Payload-Digest": f"sha1:{digest(payload)}"},
        continuation_headers,
        continuation_headers | {"WARC-Segment-Total-Length": len(block)},
    ]
    return [
        [headers[n] | {"WARC-Segment-Number": n + 1}, segments[n]] for n in range(3)
    ]


def test_reassembles_out_of_order_segments_and_reports_corruption_type(spark, tmp_path):
    pages = [build_segmented_records(page_id) for page_id in range(9)]
    pages[1].append(pages[1][1])
    del pages[2][1], pages[3][2], pages[8][0]
    pages[4][1][1] += b"!"
    pages[5][2][1] = pages[5][2][1].replace(b"some", b"same")
    pages[6][1][1] = b"?" * 60
    pages[7].append([pages[7][1][0], b"other"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "Page-ID": 9,
        "WARC-Refers-To": "<urn:page:2>",
    }
    records = [serialize_record(*segment) for page in pages for segment in page]
    records += [
        serialize_record(revisit_headers, b""),
        serialize_record({"WARC-Type": "warcinfo"}, b"skipped"),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(records[1::2])))
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path)), "page_id", "status", "payload_bytes"
    ) == [
        (None, "missing_segment", None),
        (0, "ok", 117),
        (1, "ok", 117),
        (2, "missing_segment", None),
        (3, "missing_segment", None),
        (4, "wrong_length", None),
        (5, "wrong_digest", None),
        (6, "broken_framing", None),
        (7, "conflicting_segments", None),
        (9, "missing_original", None),
    ]


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        gzip.decompress(serialize_record(*build_segmented_records(1)[0]))[:-30]
    )
    with pytest.raises(Exception, match="cannot read the archive cut.warc"):
        read_archives(spark, str(tmp_path))


def test_round_trip_job_preserves_all_pages(spark):
    payloads = [(row["page_id"], row["html"].encode()) for row in sample("pages")]
    assert collect_sorted_tuples(jobs.warc_round_trip(spark, data_dir("sf0.001"))) == [
        (page_id, len(payload), digest(payload), "response", None, "ok")
        for page_id, payload in payloads
    ]
