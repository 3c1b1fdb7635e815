"""WARC archive tests. The pages, header-injection URL and corrupt archive are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest

from loadbay.errors import CheckFailedError
from loadbay.frames import create_local_df
from loadbay.llm import warc
from loadbay.llm.warc_records import parse_records
from tests.llm.support import LONG_TEXT, documents
from tests.support import assert_same_rows

WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n"
)
PAGES = [
    (5, "http://a.example/5", WARC_LIKE_PAYLOAD),
    (2, "http://a.example/2\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (None, "http://a.example/none", WARC_LIKE_PAYLOAD),
    (3, None, None),
    (4, "http://a.example/4", ""),
    (4, "http://a.example/4", ""),
    (6, "http://a.example/é", LONG_TEXT),
]


def make_warc_records(spark, pages):
    pages_df = documents(spark, pages, "page_id bigint, url string, html string")
    return warc.build_page_records(pages_df, datetime(2025, 3, 1, tzinfo=UTC))


def build_expected_records(pages, original_ids):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("revisit", original_ids[page_id])
            if page_id in original_ids
            else ("response", None)
        )
        for page_id, payload in payloads
    ]


def resolve_revisits_for_comparison(records_df):
    return warc.resolve_revisits(records_df).drop("record_id", "url")


def test_archives_deduplicate_payloads_and_merge_with_later_crawl(spark, tmp_path):
    warc.write_archives(
        warc.deduplicate(make_warc_records(spark, PAGES)),
        str(tmp_path),
        archive_bytes=1,
    )
    stored_df = warc.read_archives(spark, str(tmp_path))
    assert_same_rows(
        resolve_revisits_for_comparison(stored_df),
        build_expected_records(PAGES, {5: 2, None: 2, 4: 3}),
    )

    records = {row.page_id: row for row in stored_df.collect()}
    assert (records[2].payload, records[5].payload) == (
        WARC_LIKE_PAYLOAD.encode(),
        None,
    )
    assert records[5].refers_to_record == records[2].record_id
    assert records[5].refers_to_url == "http://a.example/2%0D%0AWARC-Type:%20revisit"
    files = [gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")]
    assert len(files) == len(PAGES)
    for header, _, block in (file.partition(b"\r\n\r\n") for file in files):
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b": %d" % (len(block) - 4)
        )

    new_pages = [(1, "http://a.example/1", WARC_LIKE_PAYLOAD)]
    merged_df = warc.deduplicate(
        stored_df.unionByName(make_warc_records(spark, new_pages))
    )
    assert_same_rows(
        resolve_revisits_for_comparison(merged_df),
        build_expected_records(PAGES + new_pages, {2: 1, 5: 1, None: 1, 4: 3}),
    )


def test_deduplicate_skips_payloads_below_min_size(spark):
    records_df = warc.deduplicate(
        make_warc_records(spark, PAGES[:-1]), min_payload_bytes=1
    )
    assert_same_rows(
        resolve_revisits_for_comparison(records_df),
        build_expected_records(PAGES[:-1], {5: 2, None: 2}),
    )


def test_reads_third_party_archive_with_dangling_revisit(spark, tmp_path):
    archive = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:abc\r\n"
        b"content-length: 0\r\n\r\n\r\n\r\n"
    )
    (path := tmp_path / "other.warc").write_bytes(archive)
    records_df = warc.read_archive_files(
        create_local_df(spark, [(path.as_uri(),)], "path string")
    )
    assert_same_rows(
        resolve_revisits_for_comparison(records_df),
        [(None, None, "ABC", "revisit", None)],
    )
    with pytest.raises(CheckFailedError, match="other.warc .* cut off"):
        list(parse_records(io.BytesIO(archive[:53]), "other.warc"))


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(warc.deduplicate(make_warc_records(spark, [])), str(tmp_path))
    assert resolve_revisits_for_comparison(
        warc.read_archives(spark, str(tmp_path))
    ).isEmpty()
