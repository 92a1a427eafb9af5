"""Test lossless WARC round trips and the handling of synthetic corrupt records."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from cartlens.llm import warc
from cartlens.llm.warc import read_warc, write_warc
from cartlens.llm.warc_format import encode_record, read_records
from cartlens.operators.frames import literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound")


def read(*members, max_bytes=1 << 20):
    return list(read_records(io.BytesIO(b"".join(members)), max_bytes))


def test_content_length_delimits_blocks_that_look_like_records():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        VALID_RECORD,
        random.Random(0).randbytes(200_000),
    ]
    members = [encode_record({}, block) for block in blocks]
    records = read(*members)
    assert [(record.payload, record.problem) for record in records] == [
        (b, None) for b in blocks
    ]
    assert [b"".join(members)[r.offset :][: r.length] for r in records] == members


def test_reads_third_party_record_with_base32_digest_and_folded_headers():
    block = b"HTTP/1.0 404 Not Found\r\nVary: a\r\nvary: b\r\n\r\ngone"
    digest = base64.b32encode(hashlib.sha1(b"gone").digest())
    header = b"WARC/1.0\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    header += b"WARC-Payload-Digest: sha1:%s\r\ncontent-length:%d\r\n\r\n" % (
        digest,
        len(block),
    )
    [record] = read(gzip.compress(header + block + b"\r\n\r\n"))
    assert (record.problem, record.http_status, record.payload) == (None, 404, b"gone")
    assert record.http_headers == {"vary": "a, b"}


CORRUPT_RECORDS = {
    "bad block digest": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"sound", b"bound")
    ),
    "bad payload digest": encode_record({"WARC-Payload-Digest": "sha1:00"}, b"x"),
    "unknown payload digest": encode_record({"WARC-Payload-Digest": "crc:00"}, b"x"),
    "bad content length": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"sound", b"longer")
    ),
    "not a record": gzip.compress(b"plain text"),
    "bad gzip": VALID_RECORD[:30] + bytes(9) + VALID_RECORD[39:],
    "too large": encode_record({}, bytes(2 << 20)),
}


@pytest.mark.parametrize("problem", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_continues_reading(problem):
    assert [
        r.problem for r in read(VALID_RECORD, CORRUPT_RECORDS[problem], VALID_RECORD)
    ] == [None, problem, None]


def test_detects_truncation_at_any_offset():
    for size in range(1, len(VALID_RECORD)):
        assert [
            record.problem for record in read(VALID_RECORD, VALID_RECORD[:size])
        ] == [None, "truncated"]


@pytest.mark.parametrize("streamed", [True, False])
def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(
    spark, tmp_path, monkeypatch, streamed
):
    if not streamed:
        monkeypatch.setattr(warc, "_can_stream", lambda path: False)
    large_page = "é" * 50
    small_page = "x" * 99
    long_page = "<p>\r\n\r\n🙂" * 400_000
    rows = [
        (5, "a", large_page),
        (3, "b", large_page),
        (3, "b", large_page),
        (None, "c", large_page),
        (6, None, small_page),
    ]
    rows += [(7, "d\r\nWARC-Type: forged", small_page), (8, "e", None), (9, "f", "")]
    rows += [(1, "g", long_page)]
    output_dir = str(tmp_path / "100% new archives")
    write_warc(
        add_conflicting_columns(
            literal_table(spark, rows, PAGES_SCHEMA), "payload", "digest", "first"
        ),
        output_dir,
    )

    def summarize_record(record):
        page_id, original_page_id = map(
            record.headers.get, ("page-id", "refers-to-page-id")
        )
        return page_id, record.url, record.payload.decode(), original_page_id

    records = read_warc(spark, output_dir).collect()
    assert not any(record.problem for record in records)
    assert_rows(
        map(summarize_record, records),
        [
            *[("3", "b", large_page, None), ("3", "b", large_page, None)],
            *[("5", "a", "", "3"), (None, "c", "", "3")],
            *[
                ("6", None, small_page, None),
                ("7", "d%0D%0AWARC-Type: forged", small_page, None),
            ],
            *[("8", "e", "", None), ("9", "f", "", None), ("1", "g", long_page, None)],
        ],
    )
    referenced_ids = {
        r.headers["warc-refers-to"] for r in records if r.record_type == "revisit"
    }
    assert referenced_ids == {
        r.headers["warc-record-id"] for r in records if r.url == "b"
    }


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    write_warc(literal_table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(literal_table(spark, [], PAGES_SCHEMA), str(tmp_path))
