"""Tests for reading and writing WARC files. All pages, URLs and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from strayflow.errors import StrayflowError
from strayflow.llm import queries
from strayflow.llm.warc import read_archives, write_archives
from strayflow.llm.warc_format import (
    CorruptArchiveError,
    read_records,
    sha1_label,
    write_record,
)
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
HTML_WITH_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
GZIP_MEMBER = write_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": sha1_label(b"hello")}, b"hello", 6
)


def _expected_summaries(rows, min_bytes: int = 0) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    summaries = Counter()
    for page_id, payload in payloads:
        canonical_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_bytes
            else ("response", None)
        )
        summaries[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return summaries


def test_archived_pages_query_returns_every_page(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert row_multiset(
        queries.archived_pages(spark, sample_dir)
    ) == _expected_summaries(rows)


@pytest.mark.parametrize("min_bytes", [0, len(HTML_WITH_WARC_HEADER)])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    rows = [(page_id, None, html) for page_id, html in EDGE_CASE_ROWS]
    rows += [
        (
            page_id,
            f"http://example.com/é {page_id}\r\nPage-ID: 0",
            HTML_WITH_WARC_HEADER,
        )
        for page_id in (*range(5, 45), 5, None)
    ]
    output_dir = str(tmp_path / "100% odd")
    assert write_archives(
        table(spark, rows, PAGES_SCHEMA), output_dir, min_bytes
    ) == len(rows)

    records_df = read_archives(spark, output_dir)
    assert row_multiset(records_df, *SUMMARY_COLUMNS) == _expected_summaries(
        rows, min_bytes
    )
    results = records_df.collect()
    payloads = {
        row.record_id: bytes(row.payload).decode()
        for row in results
        if row.record_type == "response"
    }
    restored = Counter(
        (row.page_id, payloads[row.refers_to_record or row.record_id])
        for row in results
    )
    assert restored == Counter((page_id, html or "") for page_id, _, html in rows)
    assert "http://example.com/é%206%0D%0APage-ID:%200" in {row.url for row in results}
    with pytest.raises(StrayflowError):
        write_archives(table(spark, rows, PAGES_SCHEMA), output_dir)


@pytest.mark.parametrize("read_bytes", [1, 7, len(GZIP_MEMBER), 10_000])
def test_reads_gzip_members_with_any_buffer_size(read_bytes):
    records = list(read_records(io.BytesIO(GZIP_MEMBER * 3), read_bytes))
    assert [(record.offset, record.payload) for record in records] == [
        (n * len(GZIP_MEMBER), b"hello") for n in range(3)
    ]


def test_reads_record_from_third_party_writer():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type: metadata\r\nNote: two\r\n\tlines\r\nWARC-Block-Digest: SHA-256:{digest}\r\n"
    (record,) = read_records(
        io.BytesIO(
            gzip.compress(f"{header}content-length:3\r\n\r\nabc\r\n\r\n".encode())
        )
    )
    assert (record.headers["note"], record.payload) == ("two lines", b"abc")


def _modify_gzip_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(GZIP_MEMBER).replace(old, new, 1))


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (GZIP_MEMBER[:-3], "ends inside"),
        (GZIP_MEMBER[:-8] + bytes(8), "data check"),
        (b"plain text", "header check"),
        (_modify_gzip_member(b"hello", b"jello"), "block does not match"),
        (
            _modify_gzip_member(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "payload does not match",
        ),
        (
            _modify_gzip_member(b"Content-Length: 5", b"Content-Length: 4"),
            "does not frame",
        ),
        (_modify_gzip_member(b"WARC/1.1", b"HTTP/1.1"), "version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_detects_corrupt_records(damaged, message):
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(GZIP_MEMBER)}: .*{message}"
    ):
        list(read_records(io.BytesIO(GZIP_MEMBER + damaged)))


def test_corrupt_file_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    (tmp_path / "torn.warc.gz").write_bytes(GZIP_MEMBER + GZIP_MEMBER[:40])
    (tmp_path / ".left-by-a-lost-task.open").write_bytes(GZIP_MEMBER)
    with pytest.raises(PythonException, match="torn.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()
    permissive_df = read_archives(spark, str(tmp_path), strict=False).selectExpr(
        "record_type", "error IS NULL"
    )
    assert row_multiset(permissive_df) == Counter([("resource", True), (None, False)])


def test_empty_table(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
