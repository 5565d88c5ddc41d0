"""Store token ids in binary record files, with an offset index for random access during training.

A dataset directory contains ``records/part-*.tfrecord`` and the Parquet table ``index``. In file name order, documents
are sorted by ascending ``doc_id``, one ``record_frames`` frame each. A payload is a ``SEQUENCE_HEADER_DTYPE`` header
followed by the ids.

Tasks open files through ``pyarrow.fs``, so all executors must be able to reach the directory at the same path or URI.
Files are renamed into place only once fully written, task retries are idempotent, and Spark commits the index last.
A directory with an index is therefore complete, even if executors were lost.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.ragged import (
    lengths_to_offsets,
    slice_by_size,
    run_offsets,
    to_lists,
)
from cohortcast.llm.record_frames import (
    as_bytes,
    encode_frames,
    concat_binary,
    decode_frames,
)
from cohortcast.llm.texts import BLOCK_BYTES, Texts, text_blocks, sanitize_text
from cohortcast.llm.token_ids import IdEncoder
from cohortcast.settings import SHUFFLE_PARTITIONS
from cohortcast.sources import files

FILE_BYTES = 256 * 2**20

SEQUENCE_HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_doc_id", "?"), ("id_bytes", "u1")]
)
INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint"
)

_LOCATION_COLUMNS = ("file", "offset")


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int | None = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id`` unless it is None, and write the records to the new directory ``path``.

    Files roll over shortly after reaching ``file_bytes``. A null or empty text yields a record with only the end id.
    A long text stays one record, and its task needs about 20 times its size in memory. Rows with the same integer
    ``doc_id`` each get a record, ordered by text hash, and null ids sort first. Skewed ids are spread across
    several tasks. Other columns are ignored, and empty input yields an empty index.
    """
    if files.exists(docs.sparkSession, path):
        raise FileExistsError(f"{path} exists already")
    encoder = IdEncoder(tokenizer_path)
    records_dir = _resolve_records_dir(docs.sparkSession, path)
    if end_id is not None and not 0 <= end_id < encoder.n_ids:
        raise ValueError(f"The tokenizer has no id {end_id}")
    eos_bytes = np.array([] if end_id is None else [end_id], encoder.id_type).tobytes()
    # Workers reuse broadcast variables across tasks, which keeps the encoder's cache warm.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        framed_blocks = (
            _frame_sequences(block, broadcast_encoder.value, eos_bytes)
            for block in text_blocks(batches)
        )
        for file_number, blocks in groupby(
            _with_file_numbers(framed_blocks, file_bytes), itemgetter(0)
        ):
            file_name = (
                f"part-{TaskContext.get().partitionId():08d}-{file_number:06d}.tfrecord"
            )
            yield from _write_file(records_dir, file_name, map(itemgetter(1), blocks))

    input_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    # The extra keys let range partitioning split a skewed id by text hash, and identical texts by input partition.
    keyed_df = input_df.withColumns(
        {"digest": F.xxhash64("text"), "read_in": F.spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "digest", "read_in"
    ).sortWithinPartitions("doc_id", "digest")
    sorted_df.select(*input_df.columns).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: each record's ``doc_id`` and ``n_tokens``, and its frame's ``file``, ``offset`` and ``length``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession,
    path: str,
    *,
    where: Column | str = "true",
    seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``ids``, ``file`` and ``offset`` for the records whose index rows match ``where``.

    Records are returned in file order or, given a ``seed``, in a pseudorandom order based on a hash of ``doc_id`` (or
    of the location if it is null). Only the index is shuffled; tasks then fetch the frames by offset.
    With ``packed``, ids are returned as little-endian uint32 bytes. A length or checksum mismatch fails
    the job, reporting the file and offset.
    """
    records_dir = _resolve_records_dir(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["length"].to_numpy(), BLOCK_BYTES):
                locations = batch[row_slice]
                payloads, is_valid = decode_frames(_read_frames(records_dir, locations))
                if not is_valid.all():
                    location = locations.to_pylist()[is_valid.argmin()]
                    raise ValueError(
                        f"The record at byte {location['offset']} of {location['file']} is damaged"
                    )
                doc_ids, ids = _parse_sequences(payloads, packed)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "ids": ids,
                        **{col: locations[col] for col in _LOCATION_COLUMNS},
                    }
                )

    fallback_key = F.when(F.isnull("doc_id"), F.struct(*_LOCATION_COLUMNS))
    sort_keys = (
        _LOCATION_COLUMNS
        if seed is None
        else (F.xxhash64(F.lit(seed), "doc_id", fallback_key), *_LOCATION_COLUMNS)
    )
    index_df = read_index(spark, path).filter(where)
    # The index is tiny compared to the records, so fix the partition count to stop AQE from coalescing by size.
    sorted_df = index_df.repartitionByRange(
        SHUFFLE_PARTITIONS.of(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = f"doc_id bigint, ids {'binary' if packed else 'array<int>'}, file string, offset bigint"
    return sorted_df.mapInArrow(read_partition, schema)


def _resolve_records_dir(spark: SparkSession, path: str) -> str:
    """Qualify the records path so ``pyarrow.fs`` resolves it as Spark does, regardless of the working directory."""
    return files.qualify_path(spark, path).removeprefix("file:") + "/records"


def _frame_sequences(
    block: pa.RecordBatch, encoder: IdEncoder, eos_bytes: bytes
) -> pa.RecordBatch:
    ids = concat_binary(encoder.encode(Texts.of(block["text"])), pa.scalar(eos_bytes))
    headers = np.zeros(len(block), SEQUENCE_HEADER_DTYPE)
    headers["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
    headers["has_doc_id"] = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    headers["id_bytes"] = encoder.id_type.itemsize
    n_tokens = pc.binary_length(ids).to_numpy() // encoder.id_type.itemsize
    frames = encode_frames(concat_binary(as_bytes(headers), ids))
    return pa.record_batch(
        {"doc_id": block["doc_id"], "frame": frames, "n_tokens": n_tokens}
    )


def _parse_sequences(payloads: pa.Array, packed: bool) -> tuple[pa.Array, pa.Array]:
    headers = np.frombuffer(
        Texts.of(pc.binary_slice(payloads, 0, SEQUENCE_HEADER_DTYPE.itemsize)).data,
        SEQUENCE_HEADER_DTYPE,
    )
    id_bytes = int(headers["id_bytes"][0])
    bodies = Texts.of(
        pc.binary_replace_slice(payloads, 0, SEQUENCE_HEADER_DTYPE.itemsize, b"")
    )
    ids = np.frombuffer(bodies.data, f"<u{id_bytes}").astype("<i4")
    bounds = bodies.bounds // id_bytes
    doc_ids = pa.array(headers["doc_id"].copy(), mask=~headers["has_doc_id"])
    return doc_ids, (
        Texts(ids.tobytes(), 4 * bounds).to_arrow().cast(pa.binary())
        if packed
        else to_lists(ids, bounds)
    )


def _with_file_numbers(
    blocks: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    file_number, current_bytes = 0, 0
    for block in blocks:
        if current_bytes >= file_bytes:
            file_number, current_bytes = file_number + 1, 0
        current_bytes += pc.sum(pc.binary_length(block["frame"])).as_py()
        yield file_number, block


def _write_file(
    records_dir: str, file_name: str, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the blocks' frames to a single file and yield their index rows."""
    file_system, base_path = fs.FileSystem.from_uri(records_dir)
    file_system.create_dir(base_path)
    temp_path = f"{base_path}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            frames, start = Texts.of(block["frame"]), stream.tell()
            stream.write(frames.data)
            locations = {
                "file": [file_name] * len(block),
                "offset": start + frames.bounds[:-1],
                "length": frames.lengths,
            }
            yield pa.record_batch(
                {"doc_id": block["doc_id"], **locations, "n_tokens": block["n_tokens"]}
            )
    file_system.move(temp_path, f"{base_path}/{file_name}")


def _read_frames(records_dir: str, locations: pa.RecordBatch) -> pa.Array:
    """Return the frames at ``locations`` in input order. Each file is opened once, and adjacent reads are coalesced."""
    file_system, base_path = fs.FileSystem.from_uri(records_dir)
    order = pc.sort_indices(
        locations, [(col, "ascending") for col in _LOCATION_COLUMNS]
    ).to_numpy()
    file_names, offsets, lengths = (
        locations[col].to_numpy(zero_copy_only=False)[order]
        for col in (*_LOCATION_COLUMNS, "length")
    )
    bounds, chunks = lengths_to_offsets(lengths), []
    run_bounds = run_offsets(file_names, offsets - bounds[:-1])
    for file_name, runs in groupby(
        zip(run_bounds, run_bounds[1:]), lambda run: file_names[run[0]]
    ):
        with file_system.open_input_file(f"{base_path}/{file_name}") as file:
            for start, end in runs:
                n_bytes = bounds[end] - bounds[start]
                # Zero-pad short reads from a truncated file so that they fail checksum validation.
                chunks.append(
                    file.read_at(n_bytes, offsets[start]).ljust(n_bytes, b"\0")
                )
    return Texts(b"".join(chunks), bounds).to_arrow().take(np.argsort(order))
