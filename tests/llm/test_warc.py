"""Tests for reading and writing WARC archives. All pages, URLs and records are synthetic."""

import gzip
import hashlib
from base64 import b32encode
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.llm.builders import table
from tickloom.llm import warc
from tickloom.llm.warc_format import build_record

CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
LONG_PAGE = "<p>many words</p>" * 200_000


def round_trip(spark, base_dir, rows, **options):
    pages_df = table(spark, rows, "page_id long, url string, html string")
    archives_df = warc.write_archives(
        pages_df, str(base_dir / "whole"), CAPTURED_AT, **options
    )
    warc.normalise_archives(archives_df, str(base_dir / "seekable"))
    return warc.read_records(warc.read_index(spark, str(base_dir / "seekable")))


def normalise_and_read_index(spark, base_dir, content):
    source_path = base_dir / "crawl.warc.gz"
    source_path.write_bytes(content)
    paths_df = table(
        spark, [(str(source_path),), (str(source_path),), (None,)], "path string"
    )
    warc.normalise_archives(paths_df, str(base_dir / "seekable"))
    return warc.read_index(spark, str(base_dir / "seekable"))


def test_edge_case_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    cases = [
        (5, "same", "revisit", -3),
        (-3, "same", "response", None),
        (-3, "same", "response", None),
        (None, "same", "revisit", -3),
        (None, "nameless", "response", None),
        (1, None, "response", None),
        (2, "", "revisit", 1),
        (6, RECORD_LIKE_PAYLOAD, "response", None),
        (7, LONG_PAGE, "response", None),
        (8, LONG_PAGE, "revisit", 7),
    ]
    urls = [None, "http://a.example/é x\r\nWARC-Type: forged"] * 5
    rows = [(page_id, url, html) for (page_id, html, *_), url in zip(cases, urls)]
    records_df = round_trip(spark, tmp_path, rows, archive_bytes=900)

    def make_expected_row(page_id, html, record_type, refers_to):
        payload = (html or "").encode()
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            record_type,
            page_id,
            refers_to,
            digest,
            len(payload),
            None if record_type == "revisit" else payload,
        )

    actual = records_df.drop("record_id", "url").collect()
    assert_same_rows(actual, [make_expected_row(*case) for case in cases])
    escaped_url = "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    assert {row.url for row in records_df.select("url").collect()} == {
        "about:blank",
        escaped_url,
    }
    assert len(list(tmp_path.glob("whole/*.warc.gz"))) > 3


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, None, html) for page_id, html in enumerate(["ab", "ab", "éa", "éa"])
    ]
    records = (
        round_trip(spark, tmp_path, rows, min_revisit_bytes=3)
        .orderBy("page_id")
        .collect()
    )
    assert [row.refers_to for row in records] == [None, None, None, 2]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).isEmpty()


def test_normalise_writes_one_lossless_gzip_member_per_record_across_reruns(
    spark, tmp_path
):
    records = [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: a\r\n b\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
        build_record({"WARC-Type": "resource"}, RECORD_LIKE_PAYLOAD.encode()),
        build_record({"WARC-Type": "resource"}, LONG_PAGE.encode()),
    ]
    stream = b"".join(records)
    for content in (
        gzip.compress(stream),
        gzip.compress(stream[:99]) + gzip.compress(stream[99:]),
    ):
        index = (
            normalise_and_read_index(spark, tmp_path, content)
            .orderBy("offset")
            .collect()
        )
        archive = Path(index[0].path).read_bytes()
        members = [
            archive[entry.offset : entry.offset + entry.length] for entry in index
        ]
        assert [gzip.decompress(member) for member in members] == records
        assert b"".join(members) == archive and index[0].record_type == "warcinfo"


def test_corrupt_archive_raises_with_filename_and_is_not_indexed(spark, tmp_path):
    truncated = gzip.compress(
        build_record({"WARC-Type": "resource"}, LONG_PAGE.encode())
    )[:-100]
    with pytest.raises(Exception, match="crawl.warc.gz is damaged"):
        normalise_and_read_index(spark, tmp_path, truncated)
    assert warc.read_index(spark, str(tmp_path / "seekable")).isEmpty()
