"""Tests for writing and reading WARC files. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
from collections import defaultdict

import pytest

from gridloom.llm.warc import WarcLayout, read_warc, records, write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    make_jvm_df,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"
LAYOUT = WarcLayout(file_bytes=20_000, fewest_shards=4, seek_bytes=5_000)
PAGES = [
    (
        page_id,
        f"https://host{page_id % 7}.example/{page_id % 11}",
        random_text(page_id, 150),
    )
    for page_id in range(200)
]
PAGES += [(300 + n, "https://hot.example/", "<p>the same</p>") for n in range(100)]
PAGES += [(-n - 1, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
PAGES += [
    (2**62, "http://odd.example/ü b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n")
]


def read_archive_files(output_dir):
    return {
        file.name: file.read_bytes()
        for file in sorted((output_dir / "archives").iterdir())
    }


def parse_warc_records(content):
    """Validate each record and yield its headers, splitting on Content-Length without using the library's reader."""
    while content:
        header, rest = content.split(b"\r\n\r\n", 1)
        fields = dict(
            re.findall(r"^([\w-]+): (.*?)\r?$", header.decode(), re.MULTILINE)
        )
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        assert (
            fields["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(rest[:length]).digest()).decode()
        )
        yield fields
        content = rest[length + 4 :]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc files")
    return (
        output_dir,
        write_warc(make_jvm_df(spark, PAGES, SCHEMA), str(output_dir), LAYOUT)
        .orderBy("file")
        .collect(),
    )


def test_round_trip(spark, written):
    rows_by_id = collect_by_id(read_warc(spark, str(written[0])), "page_id")
    ids_by_payload = defaultdict(list)
    for page_id, _, html in PAGES:
        ids_by_payload[(html or "").encode()].append(page_id)
    assert len(rows_by_id) == len(PAGES)
    for payload, page_ids in ids_by_payload.items():
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = min(page_ids)
        for row in map(rows_by_id.get, page_ids):
            assert (row.payload_bytes, row.payload_digest) == (len(payload), digest)
            expected = (
                ("response", None, payload)
                if row.page_id == original_id
                else ("revisit", original_id, None)
            )
            assert (row.record_type, row.refers_to, row.payload) == expected


def test_files_are_valid_sorted_rolled_by_size_and_match_manifest(written):
    files = read_archive_files(written[0])
    manifest = written[1]
    expected_entries = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert [
        (entry.file, entry.bytes, entry.sha256) for entry in manifest
    ] == expected_entries
    assert all(
        entry.bytes <= LAYOUT.file_bytes or entry.records == 1 for entry in manifest
    )
    assert 1 < len({entry.shard for entry in manifest}) < len(manifest)

    headers_per_file = [
        list(parse_warc_records(gzip.decompress(content))) for content in files.values()
    ]
    assert [headers[0]["WARC-Filename"] for headers in headers_per_file] == list(files)
    page_headers = [fields for headers in headers_per_file for fields in headers[1:]]
    sorted_by_url = sorted((url or "", page_id) for page_id, url, _ in PAGES)
    assert [int(fields["Page-ID"]) for fields in page_headers] == [
        page_id for _, page_id in sorted_by_url
    ]
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in page_headers
        if fields["WARC-Type"] == "response"
    }
    assert all(
        fields["WARC-Refers-To"] in response_ids
        for fields in page_headers
        if fields["WARC-Type"] != "response"
    )


def test_output_is_unaffected_by_row_order_duplicates_extra_columns_and_failed_runs(
    spark, written, tmp_path
):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / written[1][0].file).write_bytes(
        b"left by a run that failed"
    )
    pages_df = make_jvm_df(
        spark, [*PAGES[::-1], *PAGES[:9], (None, None, None)], SCHEMA, partitions=7
    )
    write_warc(
        with_conflicting_columns(pages_df, ["payload", "shard", "original"]),
        str(tmp_path),
        LAYOUT,
    )
    assert read_archive_files(tmp_path) == read_archive_files(written[0])


def test_writing_to_committed_directory_raises(spark, written):
    with pytest.raises(FileExistsError):
        write_warc(make_jvm_df(spark, PAGES[:1], SCHEMA), str(written[0]))


def test_small_payloads_are_not_deduplicated_and_truncated_file_raises(spark, tmp_path):
    pages = [(1, "a", "ab"), (2, "a", "ab"), (3, "a", "abc"), (4, "a", "abc")]
    write_warc(
        make_jvm_df(spark, pages, SCHEMA),
        str(tmp_path),
        WarcLayout(fewest_shards=1, least_revisit_bytes=3),
    )
    (file,) = (tmp_path / "archives").iterdir()
    (tmp_path / "archives" / "unlisted.warc.gz").write_bytes(file.read_bytes())
    rows = read_warc(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.refers_to for row in rows] == [None, None, None, 3]
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="shorter than its manifest"):
        read_warc(spark, str(tmp_path)).collect()


def test_corrupt_record_raises():
    record = records.response_record(
        {"page_id": 1, "url": "a", "payload": b"before"}, WarcLayout().warc_date
    )
    with pytest.raises(records.CorruptArchive):
        records.parse_page(record.replace(b"before", b"after!"))


def test_empty_input(spark, tmp_path):
    assert write_warc(make_jvm_df(spark, [], SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
