"""All pages in this module, including those that imitate WARC records, are synthetic test data."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from kerbline.llm.warc import (
    build_deduplicated_records,
    read_archives,
    read_warc_files,
    resolve_revisits,
    run_warc_revisits,
    write_archives,
)
from tests.llm.odd_texts import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, collect_sorted_rows

FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40


def pages(spark, rows):
    return table(
        spark,
        "page_id bigint, url string, html string, digest string, payload string",
        rows,
    )


def test_deduplicates_large_payloads_keeping_max_page_id_as_response(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["x" * 999] * 2,
        *["é" * 500] * 3,
        *[FAKE_WARC_HEADERS] * 500,
    ]
    rows = [
        (page_id, f"https://site.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = [(html or "").encode() for html in htmls]
    response_ids = {
        payload: page_id
        for page_id, payload in enumerate(payloads)
        if len(payload) >= 1000
    }
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if response_ids.get(payload, page_id) == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(run_warc_revisits(spark, str(tmp_path))) == expected


def test_edge_case_rows_round_trip_across_archives(spark, tmp_path):
    rows = [
        (1, None, FAKE_WARC_HEADERS),
        (None, "u", FAKE_WARC_HEADERS),
        (2, "u\r\nWARC-Type: revisit", FAKE_WARC_HEADERS),
    ]
    rows += [
        (3, "u", "twice" * 200),
        (3, "u", "twice" * 200),
        (0, "u", "twice" * 200),
        (1, None, None),
    ]
    write_archives(
        build_deduplicated_records(pages(spark, rows)), str(tmp_path), archive_bytes=1
    )
    resolved = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("files/*.warc.gz"))) == len(rows)
    assert_same_rows(
        collect_sorted_rows(resolved, "page_id", "url", "payload", "refers_to"),
        [
            (1, "about:blank", FAKE_WARC_HEADERS.encode(), 2),
            (None, "u", FAKE_WARC_HEADERS.encode(), 2),
            (2, "u%0D%0AWARC-Type: revisit", FAKE_WARC_HEADERS.encode(), None),
            *[(3, "u", b"twice" * 200, None)] * 2,
            (0, "u", b"twice" * 200, 3),
            (1, "about:blank", b"", None),
        ],
    )


def test_writes_standard_warc_and_rejects_truncated_archive(spark, tmp_path):
    rows = [
        (1, "https://a.example/", "<p>same</p>"),
        (2, "https://b.example/", "<p>same</p>"),
    ]
    write_archives(
        build_deduplicated_records(pages(spark, rows), min_bytes=1),
        str(tmp_path),
        "2024-05-06T07:08:09Z",
        1,
    )
    records = {}
    for path in tmp_path.glob("files/*"):
        header, _, body = (
            gzip.decompress(path.read_bytes()).decode().partition("\r\n\r\n")
        )
        version, *lines = header.split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == "\r\n\r\n"
        )
        records[fields["WARC-Type"]] = fields, body

    (response, response_body), (revisit, revisit_body) = (
        records["response"],
        records["revisit"],
    )
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"<p>same</p>").digest()).decode()
    assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"] == digest
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "https://b.example/"
    assert revisit["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert "same" in response_body and "same" not in revisit_body

    path.write_bytes(gzip.compress(gzip.decompress(path.read_bytes())[:-9]))
    with pytest.raises(PythonException, match="damaged WARC record"):
        read_archives(spark, str(tmp_path)).collect()


def test_resolves_revisits_across_third_party_archives(spark, tmp_path):
    def make_record(warc_type: str, url: str, digest: str, block: str) -> bytes:
        fields = f"warc-type:{warc_type}\r\nWARC-Page-ID: p-1\r\nWARC-Target-URI: {url}\r\nWARC-Payload-Digest: {digest}"
        return f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    http_header = "HTTP/1.1 200 OK\r\n\r\n"
    first_crawl = make_record("warcinfo", "a", "", "a\r\n\r\nb") + make_record(
        "response", "b", "sha1:X", f"{http_header}page"
    )
    second_crawl = make_record("revisit", "c", "sha1:X", http_header) + make_record(
        "revisit", "d", "sha1:LOST", ""
    )
    (tmp_path / "first crawl.warc").write_bytes(first_crawl)
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(second_crawl))
    resolved = resolve_revisits(read_warc_files(spark, str(tmp_path)))
    assert collect_sorted_rows(resolved, "url", "payload") == [
        ("a", b"a\r\n\r\nb"),
        ("b", b"page"),
        ("c", b"page"),
        ("d", None),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert run_warc_revisits(spark, str(tmp_path)).isEmpty()
