"""Tests for WARC archives: round trips, parsing files without the index, and range read counts."""

import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from plugcast.llm.capture_index import CaptureIndex, search_file, url_key
from plugcast.llm.member_files import GzipMemberReader, MemberWriter
from plugcast.llm.warc import WarcArchive
from tests.llm.support import pages, generate_text, with_colliding_columns
from tests.support import collect_sorted_rows, table

CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)
SHARED, JUST_TOO_SMALL = "é" * 500, "x" * 999
ROWS = [
    *(
        (n, f"https://h{n % 7}.example.org/{n}", generate_text(n, 30))
        for n in range(40)
    ),
    *((n, "http://www.example.org/popular#top", SHARED) for n in range(40, 70)),
    *((n, "http://example.organic/", JUST_TOO_SMALL) for n in (70, 71)),
    (None, "http://example-shop.org/", SHARED),
    (69, "http://www.example.org/popular#top", SHARED),
    (72, None, None),
    (73, "", ""),
    (74, "no scheme\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\x00😀\r\n\r\n"),
    (75, "http://例え.jp/😀?q=\uffff", generate_text(1, 50) * 20_000),
]


@pytest.fixture
def archive(no_broadcasts, tmp_path):
    archive = WarcArchive(no_broadcasts, str(tmp_path / "crawl 1"))
    pages_df = with_colliding_columns(
        pages(no_broadcasts, ROWS), "digest", "original", "payload"
    )
    archive.write(pages_df, CAPTURED_AT, file_bytes=3000, block_lines=4)
    return archive


def parse_warc_records(content: bytes):
    while content:
        header_block, _, remaining = content.partition(b"\r\n\r\n")
        version, *lines = header_block.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert (version, remaining[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        yield headers, remaining[:size].partition(b"\r\n\r\n")[2]
        content = remaining[size + 4 :]


def test_all_pages_round_trip_through_index(archive):
    result_rows = archive.read_urls(pages(archive.spark, ROWS)).collect()
    records = Counter(
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in result_rows
    )
    assert records == Counter(
        (
            n,
            (html or "").encode(),
            *(("revisit", 69) if html == SHARED and n != 69 else ("response", None)),
        )
        for n, _, html in ROWS
    )
    urls = {row.page_id: row.url for row in result_rows}
    assert [urls[n] for n in range(72, 76)] == [
        None,
        "",
        "no%20scheme%0D%0AWARC-Type:%20forged",
        ROWS[-1][1],
    ]

    lookup_urls = [("HTTP://h3.Example.org:443/10",), ("http://example.org/absent",)]
    lookup_df = table(archive.spark, lookup_urls, "url string")
    assert collect_sorted_rows(archive.read_urls(lookup_df), "page_id") == [(10,)]
    domain_records_df = archive.read_domains(
        table(archive.spark, [("example.org",)], "domain string")
    )
    assert collect_sorted_rows(domain_records_df, "page_id") == [
        (n,) for n in [*range(70), 69]
    ]


def test_record_matching_multiple_domains_is_read_once(archive):
    domains = [
        "h3.example.org",
        "Example.org",
        "example.org",
        "a.h3.example.org",
        "example.organic",
    ]
    result_df = archive.read_domains(
        table(archive.spark, [(domain,) for domain in domains], "domain string")
    )
    assert collect_sorted_rows(result_df, "page_id") == [
        (n,) for n in sorted([*range(72), 69])
    ]


def test_files_are_standard_warc_and_never_overwritten(archive, tmp_path):
    files = list((tmp_path / "crawl 1/warc").iterdir())
    assert len(files) > 4 and all(
        re.fullmatch(r"\w+\.warc\.gz", file.name) for file in files
    )
    records = [
        record
        for file in files
        for record in parse_warc_records(gzip.decompress(file.read_bytes()))
    ]
    assert len(records) == len(ROWS)
    responses = {
        headers["WARC-Record-ID"]: body
        for headers, body in records
        if headers["WARC-Type"] == "response"
    }
    for headers, body in records:
        if headers["WARC-Type"] == "revisit":
            assert body == b"" and headers["WARC-Profile"].endswith(
                "identical-payload-digest"
            )
            body = responses[headers["WARC-Refers-To"]]
        assert (
            headers["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(body).hexdigest()}"
        )
        assert headers["WARC-Date"] == "2025-03-01T12:00:00Z"
    with pytest.raises(FileExistsError):
        archive.write(pages(archive.spark, ROWS), CAPTURED_AT)


def test_url_key_reverses_host(spark):
    expected_keys = {
        "https://user@WWW.a.example.org:443/B?c#d": "org,example,a)/B?c",
        "http://example.org:8080?q": "org,example):8080/?q",
        "http://example.org": "org,example)/",
        "some text": ")/some%20text",
        None: ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_lookup_reads_only_directory_and_matching_blocks(spark, tmp_path):
    lines_df = spark.range(5000).selectExpr(
        "format_string('key%04d %d', id div 2, id) AS line"
    )
    CaptureIndex(spark, str(tmp_path)).write(lines_df, block_lines=25)
    (index_file,) = spark.read.parquet(str(tmp_path / "files")).collect()
    reads = []

    class CountingReader(GzipMemberReader):
        def read(self, *args):
            reads.append(args)
            return super().read(*args)

    with CountingReader(str(tmp_path)) as reader:
        ranges = [{"low": "key1012", "high": "key1012!"}]
        matches = search_file(
            reader, index_file.name, index_file.offset, index_file.length, ranges
        )
        assert list(matches) == ["key1012 2024", "key1012 2025"]
    assert len(reads) == 3


def test_member_writer_cleans_up_on_failure_and_is_idempotent(tmp_path):
    with pytest.raises(OSError, match="lost"), MemberWriter(
        str(tmp_path), ".gz"
    ) as writer:
        writer.add(b"half")
        raise OSError("lost")
    for _ in range(2):
        with MemberWriter(f"file://{tmp_path}", ".gz") as writer:
            writer.add(b"whole")
    assert [gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()] == [
        b"whole"
    ]
