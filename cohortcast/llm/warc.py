"""Write pages to WARC archives, and read archives into a DataFrame of records."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.llm.texts import BLOCK_BYTES, add_columns
from cohortcast.llm.warc_format import (
    format_fields,
    format_record,
    decompress_archive,
    parse_fields,
    parse_records,
    split_http,
)
from cohortcast.operators.joins import lookup_join
from cohortcast.sources.files import change_suffix

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, stated_digest string, http_head string, fields map<string, string>, "
    "payload binary, payload_bytes bigint, payload_sha1 string"
)

WHOLE_FILE_BYTES = 32 * 2**20

# Line separator for streaming files with Spark's text reader. Records are parsed by length, so payloads may contain it.
_RECORD_DELIMITER = "\nWARC/"
_EMPTY_GZIP_MEMBER = zlib.compress(b"", wbits=31)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    pages_per_file: int = 10_000,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a capture to ``.warc.gz`` files in a new directory.

    A capture is a response record plus request and metadata records linked to it by ``WARC-Concurrent-To``; the
    metadata holds the ``page-id``. Identical payloads of at least ``revisit_bytes`` are deduplicated: only the copy
    with the largest ``page_id`` is stored, and the rest become revisit records that refer to it, with its id as
    ``original-page-id`` in their metadata.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a null ``page_id`` is omitted from the
    metadata and sorts lowest. Long pages are not split. Duplicate rows produce identical records, which read back as
    one capture. Other columns are ignored, and empty input yields a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    captures = payloads.withColumn("digest", F.sha1("payload"))
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    originals = (
        captures.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "capture")).alias("original"),
            F.count("*").alias("n_copies"),
        )
    )
    captures = lookup_join(
        captures, originals.where("n_copies > 1").drop("n_copies"), ["digest"]
    )

    def serialize(*columns: pa.Array) -> list[list[bytes]]:
        return [
            [
                _strip_final_zero_byte(_format_capture(date, *row))
                for row in zip(*(column.to_pylist() for column in columns))
            ]
        ]

    inputs = map(F.col, ("page_id", "url", "payload", "digest", "capture", "original"))
    lines = add_columns(
        captures, "line binary", serialize, F.octet_length("payload"), *inputs
    )
    writer = lines.select(F.col("line").cast("string")).write.option(
        "maxRecordsPerFile", pages_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    change_suffix(pages.sparkSession, path, ".txt", ".warc.gz")


def _format_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    capture_id: str,
    original: dict | None,
) -> bytes:
    def build_record(
        record_type: str,
        role: str,
        content_type: str,
        block: bytes,
        extra_fields: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(capture_id, role),
            "WARC-Date": date,
        }
        return format_record(
            {
                **fields,
                "WARC-Target-URI": uri,
                **extra_fields,
                "Content-Type": content_type,
            },
            block,
        )

    uri = quote(url or "about:blank", safe=punctuation)
    host, _, resource = uri.partition("://")[2].partition("/")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    record_type, payload_fields = "response", {"WARC-Payload-Digest": f"sha1:{digest}"}
    metadata = {"page-id": page_id}
    if original is None or original["capture"] == capture_id:
        response += payload
    else:
        record_type = "revisit"
        payload_fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        payload_fields["WARC-Refers-To"] = _record_id(original["capture"], "response")
        metadata["original-page-id"] = original["page_id"]
    concurrent_to = {"WARC-Concurrent-To": _record_id(capture_id, "response")}
    return (
        build_record(
            record_type,
            "response",
            "application/http; msgtype=response",
            response,
            payload_fields,
        )
        + build_record(
            "request",
            "request",
            "application/http; msgtype=request",
            request,
            concurrent_to,
        )
        + build_record(
            "metadata",
            "metadata",
            "application/warc-fields",
            format_fields(metadata),
            concurrent_to,
        )
    )


def _record_id(capture_id: str, role: str) -> str:
    """Return a deterministic, content-derived record id, so that task retries write identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_id}/{role}').urn}>"


def _strip_final_zero_byte(members: bytes) -> bytes:
    """Strip the trailing zero byte from gzip members; Spark's text writer restores it as the line separator.

    Spark's writer supports any file system and discards output from failed tasks. A member ends with the high byte
    of its uncompressed size, which is zero below 16 MiB. If that byte is nonzero, an empty member is appended first.
    """
    return (members if members.endswith(b"\0") else members + _EMPTY_GZIP_MEMBER)[:-1]


def read_records(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` recursively, one ``RECORD_SCHEMA`` row per record.

    The payload is the record block without HTTP headers. Its length and SHA-1 are computed, not copied from the WARC
    header, and only these two are kept if ``payloads`` is false. A block of named fields is returned as ``fields``,
    and missing headers are null. A corrupt file fails the job, reporting its name.

    Gzipped files larger than ``whole_file_bytes`` are streamed and can be any size. All others are loaded into memory.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, chunks in groupby(
            (row for batch in batches for row in zip(*batch.columns)), itemgetter(0)
        ):
            try:
                for rows in _record_rows(
                    _reassemble_file(chunk.as_py() for _, chunk in chunks), payloads
                ):
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{file_path} is damaged: {error}") from error

    is_streamed = F.expr(
        f"_metadata.file_size > {whole_file_bytes} AND endswith(_metadata.file_name, '.gz')"
    )
    whole_files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    streamed_df = spark.read.text(
        path,
        lineSep=_RECORD_DELIMITER,
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return (
        whole_files_df.where(~is_streamed)
        .select("path", "content")
        .union(
            streamed_df.where(is_streamed).selectExpr(
                "_metadata.file_path", "binary(value)"
            )
        )
        .mapInArrow(parse_partition, schema)
    )


def _reassemble_file(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the uncompressed content of a file that was read whole or split on ``_RECORD_DELIMITER``."""
    yield from decompress_archive(next(chunks))
    yield from (_RECORD_DELIMITER.encode() + chunk for chunk in chunks)


def _record_rows(chunks: Iterator[bytes], payloads: bool) -> Iterator[list[tuple]]:
    rows, n_bytes = [], 0
    for fields, block in parse_records(chunks):
        header = dict(fields)
        http_head = None
        block_fields = None
        n_bytes += len(block) + 100 * len(fields)
        if header.get("content-type", "").startswith("application/http"):
            head_bytes, block = split_http(block)
            http_head = head_bytes.decode(errors="replace")
        elif header.get("content-type") == "application/warc-fields":
            block_fields = dict(parse_fields(block))
        rows.append(
            (
                *map(
                    header.get,
                    ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
                ),
                [value for name, value in fields if name == "warc-concurrent-to"],
                *map(header.get, ("warc-refers-to", "warc-payload-digest")),
                http_head,
                block_fields,
                block if payloads else None,
                len(block),
                hashlib.sha1(block).hexdigest(),
            )
        )
        if n_bytes >= BLOCK_BYTES:
            yield rows
            rows, n_bytes = [], 0
    if rows:
        yield rows
