import gzip
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from milepost.definitions import load_sql_definition
from milepost.llm.capture_index import CaptureIndex, url_key
from milepost.llm.jobs import archived_pages
from milepost.llm.members import MemberWriter, MemberReader
from milepost.llm.warc import parse_record, read_records, write_archives
from tests.builders import make_arrow_table, row_multiset, make_df, write_sources
from tests.compare import assert_matches_sql
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)

# Synthetic pages covering edge cases in the archive writer and reader.
LARGE_HTML = "é" * 500
EDGE_CASE_PAGES = [
    (1, "https://example.com/a", LARGE_HTML),
    (3, "https://example.com/b", LARGE_HTML),
    (2, None, LARGE_HTML),
    (4, "https://example.com/a", "x" * 999),
    (5, "https://example.com/a", "x" * 999),
    (6, "", None),
    (7, "not a url\r\nWARC-Type: forged", ""),
    (
        8,
        "http://bücher.example/" + "p" * 5000,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (9, "http://bücher.example/" + "p" * 5001, "long " * 1_000_000),
]


def make_urls_df(spark, *urls):
    return make_df(spark, {"url": "string"}, [(url,) for url in urls])


def collect_page_ids(captures_df):
    return sorted(row.page_id for row in captures_df.collect())


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "HTTPS://user@WWW.a.Example.com:443/B/?y=1&x=2#top",
            "com,example,a)/b?x=2&y=1",
        ),
        ("example.com", "com,example)/"),
        ("http://example.com:8080?q", "com,example:8080)/?q"),
        ("http://example.com/a b\né", "com,example)/a%20b%0A%C3%A9"),
        (None, ")/"),
    ],
)
def test_url_key_starts_with_reversed_host(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, tmp_path, like_a_cluster):
    rows = [
        *EDGE_CASE_PAGES,
        *EDGE_CASE_PAGES[:2],
        (None, "https://example.com/c", LARGE_HTML),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    output_dir = tmp_path / "a folder, 100%"
    captures_df = write_archives(
        pages_df, str(output_dir / "archives"), CAPTURED_AT, file_bytes=600
    )
    records_df = read_records(
        CaptureIndex.build(
            captures_df, str(output_dir / "index"), block_lines=2
        ).lookup(pages_df)
    )
    assert row_multiset(
        records_df.select("page_id", "record_type", "refers_to", "payload")
    ) == Counter(
        (
            page_id,
            *(
                ("revisit", 3)
                if html == LARGE_HTML and page_id != 3
                else ("response", None)
            ),
            (html or "").encode(),
        )
        for page_id, _, html in rows
    )

    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (output_dir / "archives").iterdir()
    )
    assert archive_bytes.count(b"\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n") == len(rows)
    assert archive_bytes.count(LARGE_HTML.encode()) == 2
    revisit = captures_df.filter("page_id = 2").first()
    with MemberReader() as reader:
        (revisit_headers, _), (original_headers, _) = (
            parse_record(reader.read(*location))
            for location in (revisit.record, revisit.original)
        )
    assert revisit_headers["WARC-Refers-To"] == original_headers["WARC-Record-ID"]


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path, like_a_cluster):
    rows = [
        (page_id, f"http://h{page_id % 30}.example.org/{page_id}", "")
        for page_id in range(600)
    ]
    rows += [(page_id, "http://hot.example.net/", "") for page_id in range(600, 900)]
    rows += [(900, "http://example.net/", ""), (901, "http://examples.net/", "")]
    captures_df = write_archives(
        make_df(spark, PAGES_SCHEMA, rows), str(tmp_path / "archives"), CAPTURED_AT
    )
    CaptureIndex.build(
        captures_df, str(tmp_path / "index"), block_lines=1, max_blocks=90
    )
    index = CaptureIndex(spark, str(tmp_path / "index"))

    blocks = index.directory().collect()
    assert 80 < len(blocks) <= 90 + len({block.file for block in blocks})
    assert len({block.file for block in blocks if "hot" in block.first_key}) > 1
    assert collect_page_ids(index.domain("example.net")) == list(range(600, 901))
    url_variants_df = make_urls_df(
        spark, "hot.example.net", "https://hot.example.net/#top"
    )
    assert collect_page_ids(index.lookup(url_variants_df)) == list(range(600, 900))

    target_url = "http://h7.example.org/37"
    for block in blocks:
        if not block.first_key.strip() <= url_key(target_url) <= block.last_key.strip():
            with Path(block.file.removeprefix("file:")).open("r+b") as file:
                file.seek(block.offset)
                file.write(bytes(block.length))
    assert collect_page_ids(
        index.lookup(
            make_urls_df(spark, target_url, "http://before.all/", "http://behind.zzz/")
        )
    ) == [37]


def test_member_writer_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(OSError), MemberWriter(
        tmp_path.as_uri(), ".gz"
    ) as failing_writer:
        failing_writer.append(b"half")
        raise OSError("executor lost")
    assert not list(tmp_path.glob("*.gz"))

    for _ in range(2):
        with MemberWriter(tmp_path.as_uri(), ".gz") as writer:
            writer.append(b"whole")
    assert [gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.gz")] == [
        b"whole"
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["awkward", "empty"])
def test_job_matches_sql_definition(spark, tmp_path, rows):
    source_dir = write_sources(tmp_path, pages=make_arrow_table(PAGES_SCHEMA, rows))
    assert_matches_sql(
        archived_pages(spark, source_dir),
        load_sql_definition("archived_pages"),
        source_dir,
    )


def test_failed_write_removes_temp_file(tmp_path):
    with pytest.raises(TypeError), MemberWriter(tmp_path.as_uri(), ".gz") as writer:
        writer.append(b"written")
        writer.append(None)
    assert not list(tmp_path.iterdir())
