"""Write web pages to WARC archives and read archives into DataFrames.

Tasks stream the files through PyArrow, so a folder may be on a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strayflow import files
from strayflow.errors import StrayflowError
from strayflow.llm.arrays import CHUNK_BYTES, text_chunks
from strayflow.llm.corpus import text_or_empty
from strayflow.llm.warc_format import (
    CorruptArchiveError,
    Record,
    read_records,
    sha1_label,
    write_record,
)
from strayflow.operators.joins import lookup_join
from strayflow.runtime import limit_batch_bytes, materialize, scratch_scope

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The profile URI that the WARC standard defines for revisits with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_STREAM_BUFFER_BYTES = 1 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> int:
    """Write one record per ``page_id``, ``url``, ``html`` row to an empty folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response and the others as revisits of it. Rows that tie for the smallest id are all responses, and null ids sort
    last. A null ``html`` becomes an empty payload, a null ``url`` is omitted, and control characters and spaces in URLs
    are percent-encoded. Payloads may have any length, and extra columns are ignored. Page ids and a revisit's full
    payload length are stored in custom headers.

    Each non-empty partition is written to a hidden temporary file that is renamed on completion, so a task retry
    never exposes a partial archive.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise StrayflowError(f"{folder} already holds files")
    fs, path = files.hadoop_path(spark, folder)
    fs.mkdirs(path)
    output_uri = fs.makeQualified(path).toUri().toString()
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(chunk.to_pylist() for chunk in text_chunks(batches))
        members = (_page_record(page, output_uri, date, level) for page in rows)
        yield pa.record_batch(
            {
                "records": [
                    _write_archive(output_uri, TaskContext.get().partitionId(), members)
                ]
            }
        )

    limit_batch_bytes(spark)
    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("text"),
    )
    df = df.withColumn("content", F.unhex(F.sha2("text", 256)))
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first")
    candidates = df.where(F.length("text") >= min_revisit_bytes)
    groups = candidates.groupBy("content").agg(first_page, F.count("*").alias("pages"))
    originals = groups.where("pages > 1").selectExpr(
        "content", "first.page_id AS first_id", "first.url AS first_url"
    )
    with scratch_scope(spark):
        counts = lookup_join(
            df, materialize(originals), ["content"], "left"
        ).mapInArrow(write_pages, "records bigint")
        return counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``folder``, one row per record. Each file is read sequentially by one task.

    Lengths and digests are always verified. If ``payloads`` is false, the ``payload`` column is null.
    ``payload_digest`` is the declared digest without its algorithm prefix, falling back to the base-32 SHA-1. For a
    revisit, it and ``payload_bytes`` describe the full payload. A corrupt record fails the job; if ``strict`` is false,
    the reader instead emits a row with ``error`` set and skips the rest of that file.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _archive_rows(path, payloads, strict):
                rows.append(row)
                buffered_bytes += len(path) + len(row.get("payload") or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    archives = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archives.select(F.col("_metadata.file_path").alias("path")).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), unquote(urlsplit(uri).path)
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_archive(folder: str, partition_id: int, members: Iterator[bytes]) -> int:
    first_member = next(members, None)
    if first_member is None:
        return 0
    fs, path = _resolve_filesystem(folder)
    temp_path = files.join_path(path, f".{uuid.uuid4().hex}.open")
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_STREAM_BUFFER_BYTES
    ) as stream:
        for member in chain([first_member], members):
            stream.write(member)
            count += 1
    fs.move(temp_path, files.join_path(path, f"pages-{partition_id:06d}.warc.gz"))
    return count


def _record_id(
    folder: str, page_id: int | None, url: str | None, content_hash: bytes
) -> str:
    """Return a deterministic id, so a revisit can derive its original's id. Identical rows get the same id."""
    digest = hashlib.sha1(repr((folder, page_id, url, content_hash)).encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"


def _header_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _page_record(page: dict, folder: str, date: str, level: int) -> bytes:
    payload = page["text"]
    original_id = page["first_id"]
    is_revisit = original_id is not None and original_id != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            folder, page["page_id"], page["url"], page["content"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _header_uri(page["url"]),
        "WARC-Payload-Digest": sha1_label(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                folder, original_id, page["first_url"], page["content"]
            ),
            "WARC-Refers-To-Target-URI": _header_uri(page["first_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
            "Payload-Length": len(payload),
        }
    return write_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
        level,
    )


def _archive_rows(uri: str, payloads: bool, strict: bool) -> Iterator[dict]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(
        path, compression=None, buffer_size=_STREAM_BUFFER_BYTES
    ) as stream:
        try:
            for record in read_records(stream):
                yield {
                    "path": uri,
                    **_record_row(record),
                    "payload": record.payload if payloads else None,
                }
        except CorruptArchiveError as error:
            if strict:
                raise CorruptArchiveError(f"{uri}: {error}") from error
            yield {"path": uri, "error": str(error)}


def _record_row(record: Record) -> dict:
    header = record.headers.get

    def get_int_header(name: str) -> int | None:
        return (
            int(header(name))
            if re.fullmatch("-?[0-9]{1,19}", header(name, ""))
            else None
        )

    return {
        "offset": record.offset,
        "record_id": header("warc-record-id"),
        "record_type": header("warc-type"),
        "url": header("warc-target-uri"),
        "page_id": get_int_header("page-id"),
        "refers_to": get_int_header("refers-to-page-id"),
        "refers_to_record": header("warc-refers-to"),
        "payload_bytes": (
            get_int_header("payload-length")
            if header("warc-type") == "revisit"
            else len(record.payload)
        ),
        "payload_digest": (
            header("warc-payload-digest") or sha1_label(record.payload)
        ).partition(":")[2],
    }
