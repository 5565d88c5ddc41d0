"""Test WARC writing and capture assembly. All pages, URLs and corrupted files are synthetic."""

import gzip
import hashlib
import random

import pytest

from cohortcast.llm.captures import assemble_captures
from cohortcast.llm.warc import read_records, write_archives
from cohortcast.llm.warc_format import format_record
from tests.llm.support import collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE_HTML = "<p>é</p>" * 200
WARC_LIKE_CONTENT = "WARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\r\n\r\n"


def make_warc_record(kind, name, *concurrent_ids, block=b"", **extra_fields):
    fields = {"WARC-Type": kind, "WARC-Record-ID": name, **extra_fields}
    # Field names are case-insensitive, so two casings produce a repeated field.
    fields |= dict(zip(["WARC-Concurrent-To", "warc-concurrent-to"], concurrent_ids))
    return format_record(fields, block)


def test_pages_round_trip_as_captures_with_payloads(spark, tmp_path):
    htmls = [
        LARGE_HTML,
        LARGE_HTML,
        LARGE_HTML,
        "x" * 999,
        "x" * 999,
        "y" * 1000,
        "y" * 1000,
        None,
        WARC_LIKE_CONTENT,
        "z" * (2**24 + 5),
    ]
    rows = [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[0],
        rows[2],
        (None, None, "no id"),
        (20, "https://example.com/a b\r\nWARC-Type: x", ""),
    ]
    write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path / "warc"),
        pages_per_file=2,
    )

    captures = assemble_captures(read_records(spark, str(tmp_path / "warc"))).collect()
    by_page = {
        capture.metadata[0].fields.get("page-id"): capture for capture in captures
    }
    assert len(captures) == len(by_page) == 12 and all(
        len(capture.metadata) == 1 for capture in captures
    )
    for page_id, html in enumerate(htmls):
        capture, payload = by_page[str(page_id)], (html or "").encode()
        payload_record = capture.original or capture.response
        assert (payload_record.payload, payload_record.payload_sha1) == (
            payload,
            hashlib.sha1(payload).hexdigest(),
        )
        assert capture.response.stated_digest == f"sha1:{payload_record.payload_sha1}"
        assert (
            capture.request.http_head == f"GET /{page_id} HTTP/1.1\r\nHost: example.com"
        )
    revisits = {
        page: capture.original.target_uri[-1]
        for page, capture in by_page.items()
        if capture.original
    }
    assert revisits == {"0": "2", "1": "2", "5": "6"}
    assert (
        by_page[None].response.target_uri == "about:blank"
        and by_page["20"].response.record_type == "response"
    )

    for file in (tmp_path / "warc").glob("part-*"):
        content = gzip.decompress(file.read_bytes())
        assert file.name.endswith(".warc.gz") and content[:10] in (b"", b"WARC/1.1\r\n")


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "a-request", "a-note", block=b"body"),
        make_warc_record("metadata", "b-note", "b-request"),
        make_warc_record("revisit", "c", **{"WARC-Refers-To": "lost"}),
        make_warc_record("request", "d-request", "d"),
        make_warc_record("resource", None),
    ]
    second_records = [
        make_warc_record("request", "a-request"),
        make_warc_record("metadata", "a-note"),
        make_warc_record("metadata", "a-links", "a"),
        make_warc_record("revisit", "b", **{"WARC-Refers-To": "\r\n\ta"}),
        make_warc_record("request", "b-request", "b"),
        make_warc_record("metadata", "d-note", "d"),
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc").write_bytes(gzip.decompress(b"".join(second_records)))
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)).selectExpr(
            "*", "1 AS capture_id", "2 AS record"
        )
    )
    actual_df = captures_df.selectExpr(
        "left(capture_id, 1)",
        "response.record_type",
        "request.record_id",
        "sort_array(metadata.record_id)",
        "string(original.payload)",
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("<", "resource", None, [], None),
        ("a", "response", "a-request", ["a-links", "a-note"], None),
        ("b", "revisit", "b-request", ["b-note"], "body"),
        ("c", "revisit", None, [], None),
        ("d", None, "d-request", ["d-note"], None),
    ]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-10], lambda data: gzip.decompress(data)[:-10]]
)
def test_truncated_file_error_includes_file_name(spark, tmp_path, damage):
    (tmp_path / "cut.warc.gz").write_bytes(
        damage(make_warc_record("response", "a", block=b"x" * 100))
    )
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        b"\nWARC/",
        b"\nWAR",
        b"\r\n",
        b"\xff\x00",
        b"\x1f\x8b",
        WARC_LIKE_CONTENT.encode(),
    ]
    blocks = {
        f"id-{i}": b"".join(rng.choices(fragments, k=rng.randint(0, 300)))
        for i in range(600)
    }
    records = [
        make_warc_record("resource", record_id, block=block)
        for record_id, block in blocks.items()
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records[:300]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(records[300:598]))
    (tmp_path / "small.warc.gz").write_bytes(records[598])
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(records[599]))
    streamed = collect_sorted(
        read_records(spark, str(tmp_path), whole_file_bytes=2000), "record_id"
    )
    assert [(row.record_id, row.payload) for row in streamed] == sorted(blocks.items())
    assert streamed == collect_sorted(read_records(spark, str(tmp_path)), "record_id")


def test_truncated_streamed_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        (make_warc_record("response", "a") + make_warc_record("response", "b"))[:-30]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_records(spark, str(tmp_path), whole_file_bytes=0).collect()


def test_extra_columns_with_conflicting_names_are_ignored(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, None, LARGE_HTML), (2, None, LARGE_HTML)], PAGES_SCHEMA
    )
    conflicting_cols = (
        f"'mine' AS {name}"
        for name in ("payload", "digest", "capture", "original", "n_copies", "line")
    )
    write_archives(pages_df.selectExpr("*", *conflicting_cols), str(tmp_path / "warc"))
    captures = assemble_captures(read_records(spark, str(tmp_path / "warc"))).collect()
    assert sorted(capture.response.record_type for capture in captures) == [
        "response",
        "revisit",
    ]
    assert all(
        (capture.original or capture.response).payload == LARGE_HTML.encode()
        for capture in captures
    )
