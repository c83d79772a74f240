"""Round-trip tests for WARC archives. All records are synthetic, and some files are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from salecast.errors import SetupError
from salecast.llm import warc
from salecast.llm.warc_records import parse_member, split_into_members
from tests.llm.corpus import with_conflicting_columns


def make_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nX-Note: two\r\n lines\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    b"\r\n\r\n" + make_record(99, b"inner"),
    random.Random(1).randbytes(2_500_000),
    b"last",
]
RECORDS = [make_record(record_id, block) for record_id, block in enumerate(BLOCKS)]
WARC_BYTES = b"".join(RECORDS)


def split(directory, content):
    (directory / "in").write_bytes(content)
    report = split_into_members(
        *((directory / name).as_uri() for name in ("in", "out", "index")), 1
    )
    archive = (directory / "out").read_bytes()
    index = map(json.loads, (directory / "index").read_text().splitlines())
    members = [archive[entry["offset"] :][: entry["length"]] for entry in index]
    assert b"".join(members) == archive
    return report, members


def two_streams(data):
    return gzip.compress(data[:50]) + gzip.compress(data[50:])


@pytest.mark.parametrize("pack", [gzip.compress, bytes, two_streams])
def test_each_record_round_trips_as_one_gzip_member(tmp_path, pack):
    report, members = split(tmp_path, pack(WARC_BYTES))
    assert [gzip.decompress(member) for member in members] == RECORDS
    assert [parse_member(member)["payload"] for member in members] == BLOCKS
    assert parse_member(members[0])["headers"]["x-note"] == "two lines"
    assert (report["n_records"], report["error"]) == (4, None)
    assert split(tmp_path, pack(WARC_BYTES))[1] == members


@pytest.mark.parametrize(
    ("content", "n_whole"),
    [
        (gzip.compress(WARC_BYTES)[:100_000], 2),
        (gzip.compress(WARC_BYTES[:-6]), 3),
        (gzip.compress(RECORDS[0] + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"), 1),
        (RECORDS[0] + b"WARC/1.0\r\nContent", 1),
        (b"not an archive", 0),
    ],
    ids=["cut stream", "cut record", "bad length", "cut header", "other file"],
)
def test_recovers_records_before_corruption(tmp_path, content, n_whole):
    report, members = split(tmp_path, content)
    assert [gzip.decompress(member) for member in members] == RECORDS[:n_whole]
    assert report["error"]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@pytest.mark.parametrize(
    "digest", [bytes(20), bytes(range(20)), b"\xff" * 20], ids=bytes.hex
)
def test_parses_crlf_or_lf_headers_and_base32_or_hex_digests(line_end, digest):
    for encoded_digest in (base64.b32encode(digest).decode(), digest.hex()):
        warc_lines = [
            "WARC/1.1",
            "Content-Type: application/http",
            f"WARC-Payload-Digest: sha1:{encoded_digest}",
            "",
        ]
        http_lines = [
            "HTTP/1.1 200 OK: fine",
            "no colon",
            "Link: a:b",
            "\tfolded",
            "Empty:",
            "",
            "",
        ]
        parsed = parse_member(
            gzip.compress(
                line_end.join(warc_lines + http_lines).encode() + b"\n\nbody\r\n\r\n"
            )
        )
        assert parsed["http_headers"] == {"link": "a:b folded", "empty": ""}
        assert (parsed["payload"], parsed["stated_digest"]) == (
            b"\n\nbody",
            digest.hex(),
        )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "a", large_html),
        (7, "b c\r\nX: y", large_html),
        (3, None, large_html),
        (4, "d", small_html),
        (5, "e", small_html),
    ]
    rows += [
        (6, "f", None),
        (8, "g", "\r\n\r\nWARC/1.1\r\n" * 200_000),
        (None, "h", large_html),
        (1, "a", large_html),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )
    raw_dir = str(tmp_path / "whole 100% é")
    normalized_dir = str(tmp_path / "members 100% é")
    warc.write_whole_file_archives(pages_df, raw_dir)
    assert sum(
        row.n_records
        for row in warc.normalize_archives(spark, raw_dir, normalized_dir).collect()
    ) == len(rows)

    index_df = warc.read_index(spark, normalized_dir)
    records = warc.read_records(index_df, range_bytes=600).collect()
    by_page = {row.headers.get("warc-page-id"): row for row in records}
    assert len(records) == len(rows)
    for page_id, _, html in rows:
        row, payload = by_page[page_id and str(page_id)], (html or "").encode()
        assert row.stated_digest == hashlib.sha1(payload).hexdigest()
        assert row.http_headers["content-length"] == str(len(payload))
        expected = ("revisit", b"") if page_id in (1, 3) else ("response", payload)
        assert (row.headers["warc-type"], row.payload) == expected
    assert (
        by_page["3"].headers["warc-refers-to"] == by_page["7"].headers["warc-record-id"]
    )
    assert [by_page[key].headers["warc-target-uri"] for key in "37"] == [
        "about:blank",
        "b%20c%0D%0AX:%20y",
    ]
    assert [
        row.payload for row in warc.read_records(index_df.filter("url = 'e'")).collect()
    ] == [small_html.encode()]


def test_empty_input(spark, tmp_path):
    warc.write_whole_file_archives(
        spark.createDataFrame([], "page_id long, url string, html string"),
        f"{tmp_path}/a",
    )
    assert warc.normalize_archives(spark, f"{tmp_path}/a", f"{tmp_path}/b").isEmpty()
    assert warc.read_records(warc.read_index(spark, f"{tmp_path}/b")).isEmpty()


def test_rejects_non_empty_output_directory(spark, tmp_path):
    Path(tmp_path / "kept").write_text("mine")
    with pytest.raises(SetupError, match="not empty"):
        warc.normalize_archives(spark, str(tmp_path), str(tmp_path))
