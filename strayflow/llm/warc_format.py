"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from strayflow.errors import StrayflowError

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 16 * 1024


class CorruptArchiveError(StrayflowError):
    """Raised when an archive is truncated, is malformed, or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A verified record. ``offset`` is the byte offset of its gzip member, and header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload: bytes


def sha1_label(content: bytes) -> str:
    """Return the digest of ``content`` in the conventional WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, adding its length and block digest. Headers set to None are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return compressor.compress(record) + compressor.flush()


def read_records(stream: BinaryIO, chunk_size: int = READ_BYTES) -> Iterator[Record]:
    """Yield an archive's records in order, holding one in memory at a time. The stream need not be seekable."""
    offset, pending = 0, b""
    while pending := pending or stream.read(chunk_size):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        compressed_size = 0
        try:
            while not decompressor.eof:
                if not (pending := pending or stream.read(chunk_size)):
                    raise ValueError("the archive ends inside it")
                parts.append(decompressor.decompress(pending))
                compressed_size += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
            headers, payload = _parse_record(b"".join(parts))
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error
        yield Record(offset, headers, payload)
        offset += compressed_size


def _parse_record(record_bytes: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = record_bytes.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("it has no WARC version line")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }

    length = headers.get("content-length", "")
    if not length.isdigit() or body[int(length) :] != _BLANK_LINE:
        raise ValueError("its Content-Length does not frame it")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block

    _verify_digest(headers.get("warc-block-digest"), block, "block")
    # Skip revisit, truncated and segmented records: their payload digest covers bytes they do not contain.
    if (
        headers.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _verify_digest(headers.get("warc-payload-digest"), payload, "payload")
    return headers, payload


def _verify_digest(digest_header: str | None, content: bytes, part_name: str) -> None:
    if digest_header is None:
        return
    algorithm, _, expected = digest_header.partition(":")
    digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
    if expected.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise ValueError(f"its {part_name} does not match its digest")
