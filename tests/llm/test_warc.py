"""All pages and URLs in these tests are synthetic, and some archives are intentionally corrupted."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from reelworks.llm import capture_index, queries
from reelworks.llm.capture_index import build_capture_index, merge_runs, url_key
from reelworks.llm.warc import fetch_pages, read_archives, write_archives
from reelworks.sources.scratch import materialize
from tests.llm.texts import LONG_TEXT, count_rows, with_conflicting_columns
from tests.samples import create_df

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archived_captures_query_indexes_every_page(spark, data):
    pages = queries.read_table(spark, data, "pages").collect()
    expected = Counter(
        (page.page_id, len(page.html.encode()), digest(page.html), "response", None)
        for page in pages
    )
    actual = sorted(
        queries.archived_captures(spark, data).collect(), key=lambda row: row.position
    )
    assert Counter(row[:5] for row in actual) == expected
    assert [row.url_key for row in actual] == sorted(row.url_key for row in actual)


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    rng = random.Random(6)
    payloads = [None, "", *(f"<p>{n}</p>" for n in range(60))]
    pages = [
        (n, f"http://example.org/{n % 7}", rng.choice(payloads))
        for n in rng.sample(range(1000), 150)
    ]
    create_df(PAGES_SCHEMA, *pages).write.parquet(str(tmp_path / "pages.parquet"))
    min_id_by_payload = {
        html or "": page_id for page_id, _, html in sorted(pages, reverse=True)
    }
    record_info = {
        n: ("revisit", min_id_by_payload[html or ""]) for n, _, html in pages
    }
    record_info |= dict.fromkeys(min_id_by_payload.values(), ("response", None))
    expected = Counter(
        (n, len(html or ""), digest(html), *record_info[n]) for n, _, html in pages
    )
    assert (
        Counter(
            row[:5] for row in queries.archived_captures(spark, str(tmp_path)).collect()
        )
        == expected
    )


def test_edge_case_pages_round_trip(spark, output):
    pages = [
        (7, "http://example.org/7", RECORD_LIKE_PAYLOAD),
        (3, "http://example.org/a b\r\né", RECORD_LIKE_PAYLOAD),
        (None, "http://example.org/none", RECORD_LIKE_PAYLOAD),
        (None, "http://example.org/alone", "alone"),
        (4, None, None),
        (5, "", ""),
        *[(6, "http://example.org/long", LONG_TEXT)] * 2,
    ]
    write_archives(
        with_conflicting_columns(create_df(PAGES_SCHEMA, *pages)),
        output,
        file_bytes=600,
    )
    records = read_archives(spark, output)
    assert count_rows(
        records, "page_id", "url", "record_type", "refers_to", "payload"
    ) == Counter(
        [
            (7, "http://example.org/7", "revisit", 3, None),
            (
                3,
                "http://example.org/a%20b%0D%0A%C3%A9",
                "response",
                None,
                RECORD_LIKE_PAYLOAD.encode(),
            ),
            (None, "http://example.org/none", "revisit", 3, None),
            (None, "http://example.org/alone", "response", None, b"alone"),
            (4, "about:blank", "response", None, b""),
            (5, "", "revisit", 4, None),
            *[(6, "http://example.org/long", "response", None, LONG_TEXT.encode())] * 2,
        ]
    )
    expected_metadata = Counter(
        (page_id, len((html or "").encode()), digest(html))
        for page_id, _, html in pages
    )
    assert (
        count_rows(records, "page_id", "payload_bytes", "payload_digest")
        == expected_metadata
    )
    assert len(count_rows(records, "file")) > 1


def test_records_are_readable_by_offset_and_revisit_references_response(spark, output):
    fetched_at = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    pages = [
        (page_id, f"http://example.org/{page_id}", "same", fetched_at)
        for page_id in (1, 2)
    ]
    write_archives(create_df(f"{PAGES_SCHEMA}, fetched_at timestamp", *pages), output)
    response, revisit = (
        gzip.decompress(
            Path(output, row.file).read_bytes()[row.offset :][: row.size]
        ).decode()
        for row in sorted(read_archives(spark, output).collect())
    )
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith("\r\n\r\nsame\r\n\r\n")
    assert "WARC-Date: 2024-03-10T02:30:00Z" in response
    assert (
        f"WARC-Refers-To: {re.search('WARC-Record-ID: (.*)', response)[1]}" in revisit
        and "same" not in revisit
    )


def test_fetch_pages_returns_full_payloads_and_reads_only_required_files(spark, output):
    texts = [None, LONG_TEXT, RECORD_LIKE_PAYLOAD, "", LONG_TEXT, *["popular"] * 20]
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(texts)
    ]
    pages += [
        pages[2],
        (None, "http://example.org/", "popular"),
        (None, "http://example.org/", "alone"),
    ]
    write_archives(create_df(PAGES_SCHEMA, *pages), output, file_bytes=2000)
    index = with_conflicting_columns(
        materialize(read_archives(spark, output, with_payloads=False))
    )
    expected = Counter(
        (page_id, url, (html or "").encode()) for page_id, url, html in pages
    )
    assert (
        count_rows(fetch_pages(index, index, output), "page_id", "url", "payload")
        == expected
    )

    revisit = index.filter("page_id = 4")
    response = index.filter("page_id = 1").first()
    for other_archive in set(Path(output).glob("*.warc.gz")) - {
        Path(output, response.file)
    }:
        other_archive.write_bytes(b"damaged")
    assert count_rows(fetch_pages(revisit, index, output), "page_id", "payload") == {
        (4, LONG_TEXT.encode()): 1
    }
    assert count_rows(fetch_pages(revisit, revisit, output), "page_id", "payload") == {
        (4, None): 1
    }
    assert fetch_pages(index.limit(0), index, output).count() == 0


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output):
    pages = [
        (page_id, "http://example.org/", html)
        for page_id, html in enumerate(["abc", "abc", "abé", "abé"])
    ]
    write_archives(create_df(PAGES_SCHEMA, *pages), output, min_revisit_bytes=4)
    assert count_rows(
        read_archives(spark, output).filter("record_type = 'revisit'"),
        "page_id",
        "refers_to",
    ) == {(3, 2): 1}


def test_ignores_orphan_files_and_raises_on_truncated_archive(spark, output):
    write_archives(create_df(PAGES_SCHEMA, (1, "http://example.org/", "text")), output)
    (archive,) = Path(output).glob("*.warc.gz")
    Path(output, "lost.warc.gz").write_bytes(archive.read_bytes())
    assert read_archives(spark, output).count() == 1
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(spark, output).count()


def test_handles_empty_input(spark, output):
    write_archives(create_df(PAGES_SCHEMA), output)
    assert build_capture_index(read_archives(spark, output), ["page_id"]).count() == 0


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://WWW.Example.org:443/A/b/?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://name@blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/a b?": "org,example)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            create_df("url string", *zip(expected_keys))
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 8, 37])
def test_loser_tree_merges_sorted_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [
        sorted(rng.choices(["", *"abcdefg"], k=rng.randrange(9))) for _ in range(n_runs)
    ]
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


def test_capture_numbering_continues_across_runs_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(capture_index, "BLOCK_LINES", 3)
    rng = random.Random(2)
    key_by_url = {
        None: ")/",
        "http://b.example/": "example,b)/",
        "https://www.b.example": "example,b)/",
    }
    key_by_url |= {
        f"http://{host}.example/{n}": f"example,{host})/{n}"
        for host in "abc"
        for n in range(20)
    }
    timestamps = [None, *(datetime(2024, 1, 1) + timedelta(hours=n) for n in range(50))]
    captures = [
        (
            n % 9,
            rng.choice([*key_by_url, *list(key_by_url)[1:3] * 30]),
            rng.choice(timestamps),
        )
        for n in range(3000)
    ]

    captures_df = with_conflicting_columns(
        create_df(CAPTURES_SCHEMA, *captures)
    ).repartition(3)
    actual = sorted(
        build_capture_index(captures_df, ["page_id", "fetched_at"], 170).collect(),
        key=lambda row: row.position,
    )
    expected = sorted(
        (key_by_url[url], fetched_at or datetime.min, page_id)
        for page_id, url, fetched_at in captures
    )
    assert [
        (row.url_key, row.fetched_at or datetime.min, row.page_id) for row in actual
    ] == expected
    capture_counts = Counter()
    for position, row in enumerate(actual):
        capture_counts[row.url_key] += 1
        assert (row.position, row.capture_no) == (position, capture_counts[row.url_key])
