"""Serialize and parse WARC 1.1 records: a version line, header fields, a blank line, a content block and two CRLFs."""

import re
import zlib
from collections.abc import Iterable, Iterator

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

# Feed compressed input in small chunks, because zlib copies all remaining input at the end of a gzip member.
_INPUT_STEP, _OUTPUT_STEP = 4096, 2**20


def format_fields(fields: dict[str, object]) -> bytes:
    """Serialize fields as header lines, skipping those whose value is None."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so that an index can reference it by offset."""
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        format_fields(fields),
        len(block),
        block,
    )
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WINDOW)


def parse_fields(header: bytes) -> list[tuple[str, str]]:
    """Parse header lines into (lowercase name, value) pairs, unfolding continuation lines that start with whitespace."""
    parts = (
        line.partition(":")
        for line in _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
            "\r\n"
        )
    )
    return [(name.lower(), value.strip()) for name, colon, value in parts if colon]


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header section and body."""
    header, _, body = block.partition(_HEADER_TERMINATOR)
    return header, body


def parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield the header fields and content block of each record from a stream of uncompressed chunks."""
    buffer = bytearray()
    fields = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                header_end = buffer.find(_HEADER_TERMINATOR)
                if header_end < 0:
                    break
                if not buffer.startswith(b"WARC/"):
                    raise ValueError(f"a record begins with {bytes(buffer[:20])!r}")
                fields = parse_fields(buffer[:header_end])
                content_length = int(
                    dict(fields).get("content-length", "missing Content-Length")
                )
                del buffer[: header_end + len(_HEADER_TERMINATOR)]
            if len(buffer) < content_length + len(_HEADER_TERMINATOR):
                break
            yield fields, bytes(buffer[:content_length])
            del buffer[: content_length + len(_HEADER_TERMINATOR)]
            fields = None
    if fields is not None or buffer.strip():
        raise ValueError("the last record is cut short")


def decompress_archive(archive: bytes) -> Iterator[bytes]:
    """Yield uncompressed chunks from a plain or gzipped archive."""
    if not archive.startswith(_GZIP_MAGIC):
        yield from (
            archive[start : start + _OUTPUT_STEP]
            for start in range(0, len(archive), _OUTPUT_STEP)
        )
        return
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    for start in range(0, len(archive), _INPUT_STEP):
        remaining = archive[start : start + _INPUT_STEP]
        while remaining:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WINDOW)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("the last gzip member is cut short")
