"""Texts stored as flat byte arrays, so tasks can use NumPy on a few megabytes at a time instead of looping by word."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.llm.ragged import lengths_to_offsets, slice_by_size, spread

# A task's working memory is a fixed multiple of this block size or of the longest text, whichever is larger.
BLOCK_BYTES = 2 * 2**20

# Lookup tables for ``bytes.translate`` that flag word bytes. Every non-ASCII byte counts as a word byte.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts in one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | bytes | None]) -> "Texts":
        """Build a batch from an Arrow array or a sequence, treating nulls as empty texts."""
        column = (
            texts.cast(pa.large_binary())
            if isinstance(texts, pa.Array)
            else pa.array(texts, pa.large_binary())
        )
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> bytes:
        return self.data[self.bounds[number] : self.bounds[number + 1]]

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def marked(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that ``lookup_table`` maps to 1."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point and starting byte offset of each character."""
        code_points = np.frombuffer(self.data.decode().encode("utf-32-le"), np.int32)
        return code_points, np.flatnonzero(self.octets & 0xC0 != 0x80)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        return Texts(
            self.octets[spread(starts, ends - starts)].tobytes(),
            lengths_to_offsets(ends - starts),
        )

    def framed(self, prefix: bytes, suffix: bytes) -> "Texts":
        """Wrap each text in ``prefix`` and ``suffix``."""
        prefix, suffix, separator = (
            pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
        )
        return Texts.of(
            pc.binary_join_element_wise(prefix, self.to_arrow(), suffix, separator)
        )

    def distinct(self) -> tuple[np.ndarray, "Texts"]:
        """Dictionary-encode the texts, returning each text's dictionary index and the distinct texts."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), Texts.of(encoded.dictionary)

    def words(self, lookup_table: bytes = ALPHANUMERIC) -> "Words":
        """Split into words, the maximal runs of bytes flagged by ``lookup_table``, and lowercase ASCII letters."""
        in_word = self.marked(lookup_table)
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        words_and_gaps = Texts(
            self.data.lower(), np.append(np.column_stack([starts, ends]), len(in_word))
        )
        lowered = Texts.of(words_and_gaps.to_arrow().take(2 * np.arange(len(starts))))
        return Words(lowered, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with their source byte ranges. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    lowered: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def add_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[..., Sequence],
    *inputs: Column,
) -> DataFrame:
    """Call ``add_columns`` with ``compute(texts, *inputs)``. Null texts become empty, and invalid UTF-8 U+FFFD."""
    valid_text = F.make_valid_utf8(F.col(text_col).cast("string"))
    return add_columns(
        df,
        schema,
        lambda texts, *args: compute(Texts.of(texts), *args),
        F.octet_length(text_col),
        valid_text,
        *inputs,
    )


def add_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    n_bytes: Column,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the Arrow arrays of each block of rows.

    Each block holds about ``BLOCK_BYTES``, as measured by ``n_bytes``. Only the inputs are sent to Python, there is
    no shuffle, and each input row yields one output row. Existing columns with the same names are overwritten.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def compute_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, *columns = batch.flatten()
            offsets, start = lengths_to_offsets(sizes.fill_null(0).to_numpy()), 0
            while start < len(batch):
                end = max(
                    start + 1,
                    np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right") - 1,
                )
                results = compute(*(column[start:end] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
                start = end

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and run it twice.
    compute_udf = F.arrow_udf(compute_in_blocks, result_type).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate((n_bytes, *inputs)))
    )
    result_col = temp_column_name()
    new_columns = {name: F.col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns(new_columns)
        .drop(result_col)
    )


def sanitize_text(text_col: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``BLOCK_BYTES`` of the ``text`` column, which must not contain nulls."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[row_slice]


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"
