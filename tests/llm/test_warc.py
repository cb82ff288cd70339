"""Tests for WARC round trips, identical output for any row order or partitioning, and commits."""

import base64
import gzip
import hashlib
from collections import Counter
from dataclasses import replace

import pytest

from assayer.llm import queries, warc
from tests.llm.corpora import generate_sentence
from tests.support import assert_rows_equal, make_df, read_table_rows

SCHEMA = "page_id bigint, url string, html string"
SMALL_LAYOUT = warc.Layout(shard_bytes=100_000, max_file_bytes=8000)
PAGES = [
    (n, f"http://site{n % 7}.example/{n}", generate_sentence(n % 150, 60))
    for n in range(200)
]


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected_records(rows):
    max_id_by_payload = {html or "": page_id for page_id, _, html in sorted(rows)}
    for page_id, _, html in rows:
        canonical_id = max_id_by_payload[html or ""]
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len((html or "").encode()), sha1(html), *type_and_ref


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_files_are_sorted_size_limited_and_deterministic(spark, tmp_path):
    rows = [*PAGES, *((n, "http://hot.example/", "same") for n in range(200, 500))]
    manifest = warc.write_archive(
        make_df(spark, SCHEMA, *rows), f"{tmp_path}/a", SMALL_LAYOUT
    ).collect()
    warc.write_archive(
        make_df(spark, SCHEMA, *rows[::-1]).repartition(5),
        f"file://{tmp_path}/b c",
        SMALL_LAYOUT,
    )
    warc_files = read_warc_files(tmp_path / "a")
    assert warc_files == read_warc_files(tmp_path / "b c")
    assert {(row.file, row.bytes, row.sha256) for row in manifest} == {
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in warc_files.items()
    }
    assert max(map(len, warc_files.values())) <= SMALL_LAYOUT.max_file_bytes
    assert not list(tmp_path.rglob("*.open"))

    lines = gzip.decompress(b"".join(warc_files.values())).decode().split("\r\n")
    target_uris = [
        line.split()[1] for line in lines if line.startswith("WARC-Target-URI")
    ]
    assert target_uris == sorted(url for _, url, _ in rows)
    records_df = warc.read_archive(spark, f"{tmp_path}/a")
    hot_key_shards_df = (
        records_df.filter("url = 'http://hot.example/'")
        .selectExpr("left(file, 11)")
        .distinct()
    )
    assert hot_key_shards_df.count() > 1
    digests_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_rows_equal(digests_df, expected_records(rows))


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    # The URL and payload deliberately mimic WARC headers to test for header injection.
    injection_payload = "\r\n\r\nWARC/1.1\r\nWARC-Type: é😀"
    long_page = generate_sentence(0, 50_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/ b\r\nWARC-Type: x", injection_payload),
    ]
    rows += [
        (None, "u", injection_payload),
        (4, "u", long_page),
        (5, "v", "twice"),
        (5, "v", "twice"),
    ]
    pages_df = make_df(spark, SCHEMA, *rows).selectExpr(
        "*", "1 AS page", "2 AS payload"
    )
    warc.write_archive(pages_df, str(tmp_path), SMALL_LAYOUT, min_revisit_bytes=1)
    records = warc.read_archive(spark, str(tmp_path)).collect()
    assert Counter((r.page_id, r.refers_to, r.payload) for r in records) == Counter(
        [
            (1, None, b""),
            (2, None, b""),
            (3, None, injection_payload.encode()),
            (None, 3, None),
        ]
        + [(4, None, long_page.encode()), (5, None, b"twice"), (5, 5, None)]
    )
    assert len({record.record_id for record in records}) == len(rows)


def test_revisit_deduplication_shuffles_payloads_only_once(
    spark, tmp_path, monkeypatch, either_join
):
    plans, original_map_to_rows = [], warc.map_to_rows

    def map_to_rows_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().initialPlan())
        return original_map_to_rows(df, *args)

    def count_payload_shuffles(plan):
        is_payload_shuffle = (
            plan.nodeName() == "Exchange" and "payload" in plan.schema().fieldNames()
        )
        children = plan.children()
        return is_payload_shuffle + sum(
            count_payload_shuffles(children.apply(n)) for n in range(children.size())
        )

    monkeypatch.setattr(warc, "map_to_rows", map_to_rows_spy)
    warc.write_archive(make_df(spark, SCHEMA, *PAGES), str(tmp_path), SMALL_LAYOUT)
    assert list(map(count_payload_shuffles, plans)) == [1]


def test_only_committed_and_intact_files_are_read(spark, tmp_path, monkeypatch):
    pages_df = make_df(spark, SCHEMA, *PAGES)
    archive_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warc.files, "rename", lambda *_: 1 / 0)
        warc.write_archive(pages_df, archive_dir, SMALL_LAYOUT)
    assert (
        len(read_warc_files(tmp_path)) > 1 and not (tmp_path / warc.MANIFEST).exists()
    )

    (manifest_entry,) = warc.write_archive(pages_df, archive_dir).collect()
    assert warc.read_archive(spark, archive_dir).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, archive_dir)

    path = tmp_path / manifest_entry.file
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b" the ", b" teh "))
    )
    with pytest.raises(Exception, match="damaged"):
        warc.read_archive(spark, archive_dir).collect()


def test_empty_table(spark, tmp_path):
    warc.write_archive(
        make_df(spark, SCHEMA), str(tmp_path), replace(SMALL_LAYOUT, max_shards=1)
    )
    assert warc.read_archive(spark, str(tmp_path)).count() == 0


def test_archived_pages_query_matches_reference(spark, sf_dir):
    rows = [tuple(page.values()) for page in read_table_rows(sf_dir, "pages")]
    assert_rows_equal(
        queries.archived_pages(spark, sf_dir).drop("file"), expected_records(rows)
    )
