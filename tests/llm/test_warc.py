"""Tests for WARC archives. All pages and URLs are synthetic test data."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pursewatch.llm import capture_index, jobs, warc
from pursewatch.llm.member_files import Folder, MemberWriter
from pursewatch.llm.warc_records import Record
from pursewatch.primitives.storage import literally
from pursewatch.sources.tables import create_literal_table
from tests.builders import rows
from tests.llm.made_up import read_sample_rows

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    (None, "http://example.org/nameless", "same"),
    (1, "http://www.example.org/a?y=2&x=1#top", "same"),
    (2, "https://blog.example.org/é \r\n\u2028", WARC_LIKE_PAYLOAD),
    (3, None, None),
    (4, "", ""),
    (5, "http://example.org.uk/", "x" * 3_000_000),
    (9, "http://example.org/b", "same"),
    (9, "http://example.org/c", "same"),
    (9, "http://example.org/c", "same"),
]
HOT_KEY_PAGES = [
    (100 + n, "http://hot.example.com/", f"<p>{n % 2}</p>") for n in range(60)
]


def base32_sha1(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    session = spark.newSession()
    archive_dir = tmp_path_factory.mktemp("warc") / "a [1] 100%"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages = create_literal_table(
        session, EDGE_CASE_PAGES + HOT_KEY_PAGES, PAGE_SCHEMA
    ).coalesce(2)
    pages = pages.withColumns(
        dict.fromkeys(["payload", "response", "offset"], F.lit("mine"))
    )
    captured_at = datetime(2025, 6, 1, tzinfo=UTC)
    warc.write_archive(
        pages, str(archive_dir), captured_at, file_bytes=5000, block_lines=4
    )
    return archive_dir


def read(spark, archive, urls):
    return warc.read_pages(
        create_literal_table(spark, zip(urls, strict=True), "url string"), str(archive)
    )


def test_edge_case_pages_round_trip(spark, archive):
    actual = read(spark, archive, [url for _, url, _ in EDGE_CASE_PAGES])
    actual = rows(actual, "page_id", "url", "payload", "record_type", "refers_to")
    expected = [
        (page_id, url, (html or "").encode()) for page_id, url, html in EDGE_CASE_PAGES
    ]
    assert [row[:3] for row in actual] == expected
    assert [row[4] for row in actual] == [9, 9, None, 4, None, None, 9, None, None]
    assert all(row[3] == ("revisit" if row[4] else "response") for row in actual)


def test_hot_key_lookup_spans_blocks_and_shards(spark, archive):
    shards = spark.read.parquet(literally(f"{archive}/index/shards"))
    assert shards.filter("first_key = 'com,example,hot)/'").count() > 1
    result_df = read(
        spark, archive, ["HTTPS://hot.example.com:443", "http://absent.example.com/"]
    )
    assert rows(result_df, "page_id", "refers_to", "payload_digest") == [
        (page_id, None if page_id >= 158 else 158 + page_id % 2, base32_sha1(html))
        for page_id, _, html in HOT_KEY_PAGES
    ]


def test_domain_lookup_matches_only_domain_and_subdomains(spark, archive):
    domains = create_literal_table(spark, [("example.org",)], "domain string")
    actual = rows(warc.read_domains(domains, str(archive)), "page_id")
    assert [page_id for (page_id,) in actual] == [None, 1, 2, 9, 9, 9]


def test_overlapping_domains_do_not_duplicate_records(spark, archive):
    domain_names = ["blog.example.org", "example.org", "org", "example.org.uk"]
    domains = create_literal_table(
        spark, zip(domain_names, strict=True), "domain string"
    )
    actual = rows(warc.read_domains(domains, str(archive)), "page_id")
    assert [page_id for (page_id,) in actual] == [None, 1, 2, 5, 9, 9, 9]


def test_lookup_reads_directory_and_at_most_two_blocks(tmp_path):
    keys = [f"org,example)/{i:04}" for i in range(1000)]
    batch = pa.record_batch({"key": keys, "entry": ["{}"] * len(keys)})
    (shard_metadata,) = capture_index._write_shard(tmp_path.as_uri(), 10, [batch])
    location = [
        shard_metadata[name][0].as_py() for name in ("file", "offset", "length")
    ]
    reads = []

    class CountingFolder(Folder):
        def member(self, *args):
            reads.append(args)
            return super().member(*args)

    with CountingFolder(tmp_path.as_uri()) as folder:
        for key in (keys[0], keys[500], keys[505], keys[999]):
            reads.clear()
            assert list(
                capture_index._ShardReader(folder, *location).lines(key, key)
            ) == [f"{key} {{}}"]
            assert len(reads) <= 3


def test_output_files_are_standard_gzipped_warc(archive):
    files = list(archive.glob("records/*.warc.gz"))
    headers = []
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                lines = iter(stream.readline, b"\r\n")
                headers.append(
                    dict(line.decode("ascii").strip().split(": ", 1) for line in lines)
                )
                stream.read(int(headers[-1]["Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"
    assert len(files) > 2
    assert len(headers) == len(EDGE_CASE_PAGES + HOT_KEY_PAGES)
    assert {header["WARC-Date"] for header in headers} == {"2025-06-01T00:00:00Z"}
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {header.get("WARC-Refers-To") for header in headers} - response_ids == {None}


def test_url_key_reverses_host_and_canonicalises_url(spark):
    expected_keys = {
        "https://user@WWW.Blog.Example.com:443/A?b=2&a=1#c": "com,example,blog)/a?a=1&b=2",
        "http://example.com:8080": "com,example:8080)/",
        "example.com/a b?": "com,example)/a%20b",
        None: ")/",
    }
    urls = create_literal_table(spark, zip(expected_keys, strict=True), "url string")
    assert (
        dict(urls.select("url", capture_index.url_key(urls.url)).collect())
        == expected_keys
    )


def test_write_archive_respects_min_revisit_bytes_and_rejects_overwrite(
    spark, tmp_path
):
    pages = create_literal_table(
        spark, [(n, "u", "abc"[: 2 + n // 2]) for n in range(4)], PAGE_SCHEMA
    )
    warc.write_archive(pages, str(tmp_path), min_revisit_bytes=3)
    actual = rows(warc.read_pages(pages, str(tmp_path)), "page_id", "refers_to")
    assert actual == [(0, None), (1, None), (2, 3), (3, None)]
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, str(tmp_path))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(create_literal_table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert rows(read(spark, tmp_path, ["http://example.org/"])) == []


def test_task_retry_is_idempotent_and_failed_task_commits_no_file(tmp_path):
    writers = [MemberWriter(Folder(tmp_path.as_uri())) for _ in range(3)]
    assert len({writer.append(b"content") for writer in writers}) == 1
    file_names = {writer.finish(".gz") for writer in writers[:2]}
    assert [file.name for file in tmp_path.glob("*.gz")] == list(file_names)


def test_corrupt_record_raises_error():
    record = warc._build_record(
        {"payload": b"page", "page_id": 1, "url": "u", "response": None}, "now"
    )
    # Simulate corruption with a modified byte and a truncated record.
    corrupted = Record.parse(
        record.to_bytes().replace(b"\r\n\r\npage", b"\r\n\r\ncage")
    )
    with pytest.raises(ValueError, match="damaged"):
        warc._build_page_row("u", corrupted, corrupted)
    with pytest.raises(ValueError, match="whole"):
        Record.parse(record.to_bytes()[:-5])


def test_archived_pages_job_round_trips_all_sample_pages(spark, samples):
    pages = sorted(read_sample_rows(samples / "sf0.01", "pages"))
    max_id_by_html = {html: page_id for page_id, _, html in pages}
    assert rows(jobs.archived_pages(spark, str(samples / "sf0.01"))) == [
        (page_id, len(html.encode()), base32_sha1(html))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, _, html in pages
    ]
