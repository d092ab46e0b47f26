"""Test WARC parsing and derivative records using synthetic pages and simulated corruption."""

import base64
import gzip
import json
import zlib
from hashlib import sha1
from pathlib import Path
from uuid import UUID

import pytest
from pyspark.sql.functions import lit

from saleyard.llm.derivatives import derive_records, write_derivatives
from saleyard.llm.files import list_files
from saleyard.llm.warc import read_warc
from saleyard.sources.tables import local_table
from tests.llm.corpus import to_multiset

PAGE = (
    '<!DOCTYPE html><title>Caf&eacute;</title><script>var a = "</p>";</script><!-- <a href=no> -->'
    "<P title=\"a > b\">One <b>bold</b>\n word<br>2 < 3 <A HREF='/x?a=1&amp;b'>grüß</a>"
)
TEXT = "Café\nOne bold word\n2 < 3 grüß"
HTML = "Content-Type: text/html"
DEFLATE = "Content-Encoding: deflate"
GZIPPED_PAGE = gzip.compress(PAGE.encode())
CHUNKED_PAGE = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
    GZIPPED_PAGE[:5],
    len(GZIPPED_PAGE) - 5,
    GZIPPED_PAGE[5:],
)

# Maps each case name to (HTTP headers, payload, expected text).
RESPONSES = {
    "plain": ([HTML, "Set-Cookie: a", "Set-Cookie: b"], PAGE.encode(), TEXT),
    "latin": ([HTML + "; charset=ISO-8859-1"], PAGE.encode("latin-1"), TEXT),
    "no-such-charset": ([HTML + "; charset=hex"], PAGE.encode(), TEXT),
    "packed": (
        [HTML, "Transfer-Encoding: chunked", "Content-Encoding: gzip"],
        CHUNKED_PAGE,
        TEXT,
    ),
    "text": (
        ["Content-Type: text/plain"],
        b"WARC/1.1\r\n\r\n<b>",
        "WARC/1.1\r\n\r\n<b>",
    ),
    "windows": ([HTML + "; charset=latin1"], "“5 €”".encode("cp1252"), "“5 €”"),
    "deflated": ([HTML, DEFLATE], zlib.compress(PAGE.encode()), TEXT),
    "bare-deflate": ([HTML, DEFLATE], zlib.compress(PAGE.encode(), wbits=-15), TEXT),
    "huge-reference": ([HTML], b"a&#%s;b" % (b"9" * 5000), "a\ufffdb"),
    "not-chunked": ([HTML, "Transfer-Encoding: chunked"], b"a" * 10**6, "a" * 10**6),
    "empty": ([HTML], b"", ""),
    "long": (
        [HTML],
        b"<p>a" * 50_000 + b"<a <!-- <script " * 50_000,
        "\n".join("a" * 50_000),
    ),
    "image": (["Content-Type: image/png"], b"\x89PNG\xff", None),
    "bad-gzip": ([HTML, "Content-Encoding: gzip"], b"not gzip", None),
}


def digest(data):
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


def build_warc_record(name, block, warc_type="response", *extra_headers):
    lines = [
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: <urn:{name}>",
        "WARC-Date: 2025-01-01T00:00:00Z",
    ]
    lines += [
        f"WARC-Target-URI: http://example.org/{name}",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join(["WARC/1.0", *lines, "\r\n"]).encode() + block + b"\r\n\r\n"


def build_http_response(headers, payload):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "\r\n"]).encode() + payload


@pytest.fixture
def records(spark, tmp_path):
    raw_records = [
        build_warc_record(
            name,
            build_http_response(headers, body),
            "response",
            f"WARC-Payload-Digest: {digest(PAGE.encode())}",
        )
        for name, (headers, body, _) in RESPONSES.items()
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "a.warc").write_bytes(
        b"".join([build_warc_record("ask", b"GET /", "request"), *raw_records[:5]])
    )
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, raw_records[5:])))
    return read_warc(list_files(spark, str(crawl_dir)))


def test_derives_linked_metadata_and_text_records_from_responses(records):
    derived = {
        (row.refers_to[5:-1], row.warc_type): row
        for row in derive_records(records).collect()
    }
    texts = {
        name: row.block.decode()
        for (name, warc_type), row in derived.items()
        if warc_type == "conversion"
    }
    assert texts == {
        name: text for name, (_, _, text) in RESPONSES.items() if text is not None
    }
    record_ids = {UUID(row.record_id[1:-1]) for row in derived.values()}
    assert len(record_ids) == len(RESPONSES) + len(texts)

    for (name, warc_type), row in derived.items():
        headers, payload, _ = RESPONSES[name]
        sibling = derived.get(
            (name, "metadata" if warc_type == "conversion" else "conversion")
        )
        assert row.headers.get("Derived-With") == (sibling and sibling.record_id)
        assert row.headers["WARC-Refers-To"] == f"<urn:{name}>"
        assert row.headers["WARC-Target-URI"] == f"http://example.org/{name}"
        assert row.headers["WARC-Block-Digest"] == digest(row.block)
        assert row.headers["Source-Block-Digest"] == digest(
            build_http_response(headers, payload)
        )
        if warc_type == "metadata":
            metadata = json.loads(row.block)
            assert metadata["warc_headers"]["warc-type"] == "response"
            assert [
                ": ".join(h.values()) for h in metadata["response"]["http_headers"]
            ] == headers
            assert metadata["payload_digest"]["computed"] == digest(payload)
            assert metadata["payload_digest"]["matches"] == (payload == PAGE.encode())
    page = json.loads(derived["plain", "metadata"].block)["response"]
    assert (page["status"], page["title"], page["links"]) == (200, "Café", ["/x?a=1&b"])


def test_derivatives_round_trip(spark, records, out_dir):
    def collect_records(df):
        return to_multiset(
            (json.dumps(r.headers, sort_keys=True), bytes(r.block))
            for r in df.collect()
        )

    output_dirs = write_derivatives(records, out_dir)
    assert collect_records(read_warc(list_files(spark, out_dir))) == collect_records(
        derive_records(records)
    )
    warc_bytes = b"".join(
        gzip.decompress(p.read_bytes())
        for p in Path(output_dirs["conversion"]).iterdir()
    )
    assert warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: conversion\r\n")
    assert warc_bytes.endswith(b"\r\n\r\n")


def test_recovers_readable_records_from_corrupt_files(spark, tmp_path):
    valid_record = build_warc_record(
        "good", b"block", "response", "Note: one", "\ttwo", "Note: three"
    )
    (tmp_path / "1").write_bytes(
        b"junk\n" + valid_record + b"WARC/1.0\r\nA: b\r\n\r\n" + valid_record[:-7]
    )
    (tmp_path / "2").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:14]
    )
    actual = (
        read_warc(list_files(spark, str(tmp_path)))
        .orderBy("file", "record_no")
        .collect()
    )
    assert [row.damage for row in actual] == [
        None,
        "no_length",
        "cut_short",
        None,
        "corrupt_gzip",
    ]
    assert actual[0].headers["Note"] == "one two, three"


def test_invalid_content_length_does_not_affect_next_record(spark, tmp_path):
    invalid_record = b"WARC/1.0\r\nContent-Length: %s\r\n\r\n" % (b"9" * 5000)
    (tmp_path / "1").write_bytes(invalid_record + build_warc_record("good", b"block"))
    actual = read_warc(list_files(spark, str(tmp_path))).orderBy("record_no").collect()
    assert [(row.damage, row.block) for row in actual] == [
        ("no_length", b""),
        (None, b"block"),
    ]


def test_handles_nulls_duplicates_and_extra_columns(spark):
    null_block_row = ([("WARC-Type", "response")], None)
    records_df = local_table(
        spark,
        [null_block_row, null_block_row, (None, b"x")],
        "headers map<string,string>, block binary",
    )
    extra_columns_df = records_df.withColumns(
        dict.fromkeys(["page", "refers_to", "warc_type"], lit(1))
    )
    first, second = derive_records(extra_columns_df).collect()
    assert (
        first == second and json.loads(first.block)["response"]["problem"] == "not_http"
    )
    assert derive_records(records_df.limit(0)).collect() == []
