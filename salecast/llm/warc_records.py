"""File-level WARC utilities: serialize records, recompress streams as per-record gzip members, and parse members."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, BinaryIO
from urllib.parse import quote

from pyarrow import fs

CHUNK_BYTES = 1 << 20
GZIP_WBITS = 31
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"

# Regex search is several times faster when the pattern starts with a literal character.
_BLANK_LINE_RE = re.compile(rb"\n\r?\n")
_HEADER_FIELD_RE = re.compile(r"\n([^:\n]*):(.*)")
_LINE_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_RE = re.compile("[0-9]{1,18}")
_SHA1_RE = re.compile("sha1:(?:([A-Z2-7]{32})|([0-9a-f]{40}))")
_BASE32_DIGITS = str.maketrans(
    string.ascii_uppercase + "234567", string.digits + string.ascii_lowercase[:22]
)
_UNSAFE_URL_CHAR_RE = re.compile(r"[\s\x00-\x1f\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use inside a task."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


@contextmanager
def publishing(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes partial output."""
    filesystem, path = resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def build_page_record(page: dict[str, Any], crawl_id: uuid.UUID, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with no payload if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)

    def build_record_id(page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(crawl_id, f'{page_id} {digest}')}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(page["refers_to"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _escape_header_url(page["refers_to_url"]),
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + RECORD_END


def split_into_members(
    source: str, archive: str, index: str, level: int
) -> dict[str, Any]:
    """Decompress ``source`` once, writing one gzip member per record to ``archive`` and its entry to ``index``.

    Only one compressed record is buffered at a time. Processing stops at the first corrupt record; earlier records
    are kept.
    """
    filesystem, path = resolve_filesystem(source)
    n_records, offset, error = 0, 0, None
    with filesystem.open_input_file(path) as raw, publishing(
        index
    ) as index_file, publishing(archive) as archive_file:
        is_compressed = raw.read(2) == b"\x1f\x8b"
        raw.seek(0)
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if is_compressed
            else io.BufferedReader(raw)
        )
        try:
            for fields, member in _iter_members(stream, level):
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                }
                entry |= {
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(json.dumps(entry).encode() + b"\n")
                n_records, offset = n_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source,
        "archive": archive,
        "n_records": n_records,
        "n_bytes": offset,
        "error": error,
    }


def parse_member(member: bytes) -> dict[str, Any]:
    """Parse the record in a gzip member into ``headers``, ``http_headers``, ``payload`` and ``stated_digest``."""
    header_bytes, rest = _BLANK_LINE_RE.split(
        zlib.decompress(member, GZIP_WBITS), maxsplit=1
    )
    headers = _parse_header_fields(header_bytes)
    http_headers = None
    payload = rest[: -len(RECORD_END)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header_bytes, payload = [*_BLANK_LINE_RE.split(payload, maxsplit=1), b""][
            :2
        ]
        http_headers = _parse_header_fields(http_header_bytes)
    digest_match = _SHA1_RE.fullmatch(headers.get("warc-payload-digest", ""))
    digest = digest_match and (
        digest_match[2] or f"{int(digest_match[1].translate(_BASE32_DIGITS), 32):040x}"
    )
    return {
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "stated_digest": digest,
    }


def _iter_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Records are framed by Content-Length, not by a delimiter."""
    while line := stream.readline(CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("A record does not start with a WARC version.")
        lines = [line]
        while line not in (b"\r\n", b"\n"):
            line = stream.readline(CHUNK_BYTES)
            if not line:
                raise CorruptArchiveError("The archive ends inside a header.")
            lines.append(line)
        header_bytes = b"".join(lines)
        fields = _parse_header_fields(header_bytes)
        if not _CONTENT_LENGTH_RE.fullmatch(fields.get("content-length", "")):
            raise CorruptArchiveError("A record has no valid Content-Length.")
        compressor = zlib.compressobj(level, zlib.DEFLATED, GZIP_WBITS)
        remaining = int(fields["content-length"])
        parts = [compressor.compress(header_bytes)]
        while remaining:
            chunk = stream.read(min(remaining, CHUNK_BYTES))
            if not chunk:
                raise CorruptArchiveError("The archive ends inside a record.")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def _parse_header_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, keyed by lowercase name. Duplicate fields keep the last value."""
    text = header_bytes.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _LINE_FOLD_RE.sub(" ", text)
    return {
        name.lower(): value.strip() for name, value in _HEADER_FIELD_RE.findall(text)
    }


def _escape_header_url(url: str | None) -> str:
    return _UNSAFE_URL_CHAR_RE.sub(lambda match: quote(match[0]), url or DEFAULT_URL)
