"""Test token record files against the tokenizers library and a reference reader with bitwise CRC validation."""

import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortcast.llm.record_frames import crc32c
from cohortcast.llm.tables import BYTE_TOKENIZER, tokenizer_path
from cohortcast.llm.texts import BLOCK_BYTES, Texts
from cohortcast.llm.token_ids import IdEncoder
from cohortcast.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_mixed_texts,
    generate_prose,
)


def plain_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc32c(data):
    crc = plain_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def scan_records(output_dir):
    """Yield (file name, offset, length, doc ID, token IDs) for every record without using the index."""
    for file in sorted(Path(output_dir, "records").iterdir()):
        with file.open("rb") as stream:
            while length_bytes := stream.read(8):
                offset = stream.tell() - 8
                assert stream.read(4) == masked_crc32c(length_bytes)
                payload = stream.read(*struct.unpack("<Q", length_bytes))
                assert stream.read(4) == masked_crc32c(payload)
                doc_id, has_id, width = struct.unpack_from("<q?B", payload)
                ids = np.frombuffer(payload[10:], f"<u{width}").tolist()
                yield file.name, offset, stream.tell() - offset, (
                    doc_id if has_id else None
                ), ids


def reference_token_ids(texts, tokenizer_name=BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write shuffled rows with multiple tasks and return the output directory and expected token IDs per document."""
    rng = random.Random(2)
    output_dir = str(tmp_path_factory.mktemp("records") / "token ids")
    texts = [generate_prose(rng, rng.randint(0, 40)) for _ in range(300)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = session.createDataFrame(
        rng.sample(list(enumerate(texts, -5)), 300), "doc_id bigint, text string"
    )
    write_token_records(docs_df, output_dir, tokenizer_path(BYTE_TOKENIZER))
    return output_dir, [
        (doc_id, [*ids, 0]) for doc_id, ids in enumerate(reference_token_ids(texts), -5)
    ]


def test_checksums_match_reference_crc32c():
    payloads = [
        b"123456789",
        *(random.Random(n).randbytes(n) for n in [*range(140), 4096, 70_001]),
    ]
    assert crc32c(pa.array(payloads)).tolist() == [
        0xE3069283,
        *map(plain_crc32c, payloads[1:]),
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_splitting_texts_into_segments_preserves_token_ids(name):
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\u0085",
        " ",
        "'s",
        "'",
        "é",
        "à",
        "я",
        "中",
        "1",
        "ab",
        ".",
        "\x1c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_mixed_texts([*fragments, "<|endoftext|>"], 6000),
    ]
    encoder = IdEncoder(tokenizer_path(name))
    encoded = encoder.encode(Texts.of(texts)).to_pylist()
    assert [
        np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded
    ] == reference_token_ids(texts, name)


def test_resetting_full_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("cohortcast.llm.token_ids._MAX_REMEMBERED", 100)
    fragments = [
        " ",
        "\n",
        "'s",
        "'",
        "ab",
        "Z",
        "é",
        "1",
        "x" * 60,
        "<|endoftext|>",
        *".,;:!?",
    ]
    punctuated = generate_mixed_texts(fragments, 3000)
    encoder = IdEncoder(tokenizer_path(BYTE_TOKENIZER))
    for texts in (
        punctuated,
        punctuated,
        [""],
        [generate_prose(random.Random(1), 500)],
        punctuated[::-1],
    ):
        encoded = encoder.encode(Texts.of(texts)).to_pylist()
        assert [
            np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded
        ] == reference_token_ids(texts)


def test_added_token_with_punctuation_is_not_split(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.add_tokens(["e.g."])
    tokenizer.save(f"{tmp_path}/added.json")
    (ids,) = (
        IdEncoder(f"{tmp_path}/added.json")
        .encode(Texts.of(["fruit, e.g. plums"]))
        .to_pylist()
    )
    assert (
        np.frombuffer(ids, "<u2").tolist() == tokenizer.encode("fruit, e.g. plums").ids
    )


def test_records_are_sorted_by_doc_id_and_match_index(spark, written):
    output_dir, expected = written
    records = list(scan_records(output_dir))
    assert [record[3:] for record in records] == expected and len(
        {record[0] for record in records}
    ) > 1
    index_df = read_index(spark, output_dir).select(
        "file", "offset", "length", "doc_id", "n_tokens"
    )
    assert sorted(map(tuple, index_df.collect())) == [
        (*metadata, len(ids)) for *metadata, ids in records
    ]


def test_reads_records_ordered_shuffled_or_filtered(spark, written):
    output_dir, expected = written

    def read(**options):
        return [
            (row.doc_id, row.ids)
            for row in read_token_records(spark, output_dir, **options).collect()
        ]

    shuffled = read(seed=1)
    assert read() == sorted(shuffled) == expected
    assert expected != shuffled == read(seed=1) != read(seed=2)
    assert read(where="doc_id IN (3, 200)", packed=True) == [
        (doc_id, np.array(ids, "<u4").tobytes())
        for doc_id, ids in expected
        if doc_id in (3, 200)
    ]


def test_edge_case_rows_round_trip_and_files_roll_over_at_size_limit(spark, tmp_path):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        "Lorem ipsum dolor. " * (BLOCK_BYTES // 15),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(len(texts) - 2), len(texts) - 3]
    docs_df = spark.createDataFrame(
        list(zip(doc_ids, texts)), "doc_id int, text string"
    )
    conflicting_df = docs_df.selectExpr(
        "*", "1 AS ids", "2 AS file", "3 AS offset", "4 AS frame"
    )
    write_token_records(
        conflicting_df,
        f"{tmp_path}/odd",
        tokenizer_path(BYTE_TOKENIZER),
        end_id=None,
        file_bytes=1000,
    )
    records = read_token_records(spark, f"{tmp_path}/odd").collect()
    assert [(row.doc_id, row.ids) for row in records] == list(
        zip(doc_ids, reference_token_ids(texts))
    )
    assert len({row.file for row in records}) == 3


@pytest.mark.parametrize("hot_id", ["NULL", "1000"])
def test_hot_id_rows_are_written_by_multiple_tasks(spark, tmp_path, hot_id):
    session = spark.newSession()
    output_dir = f"{tmp_path}/hot"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = session.range(0, 2400, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, id, {hot_id}) AS doc_id",
        "if(id % 3 = 1, 'a copy', 'text ' || id) AS text",
    )
    write_token_records(
        docs_df, output_dir, tokenizer_path(BYTE_TOKENIZER), end_id=None
    )
    records = list(scan_records(output_dir))
    input_rows = docs_df.orderBy("doc_id").collect()
    assert max(Counter(record[0] for record in records).values()) < len(input_rows) / 4
    assert [record[3] for record in records] == [row.doc_id for row in input_rows]
    expected = zip(
        (row.doc_id for row in input_rows),
        map(tuple, reference_token_ids(row.text for row in input_rows)),
    )
    assert Counter((doc_id, tuple(ids)) for *_, doc_id, ids in records) == Counter(
        expected
    )


def test_records_with_null_doc_id_are_shuffled(spark, tmp_path):
    docs_df = spark.range(200).selectExpr(
        "bigint(NULL) AS doc_id", "'text ' || id AS text"
    )
    write_token_records(docs_df, f"{tmp_path}/ids", tokenizer_path(BYTE_TOKENIZER))
    unshuffled, first, second = (
        read_token_records(spark, f"{tmp_path}/ids", seed=seed).collect()
        for seed in (None, 1, 2)
    )
    assert unshuffled != first != second and sorted(unshuffled) == sorted(
        first
    ) == sorted(second)


def test_token_ids_above_uint16_range_round_trip(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({f"w{n}": n for n in range(70_000)}, unk_token="w0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/wide.json")
    write_token_records(
        make_documents(spark, ["w69999 w5"]),
        f"{tmp_path}/wide",
        f"{tmp_path}/wide.json",
        end_id=65536,
    )
    assert read_token_records(spark, f"{tmp_path}/wide").first().ids == [
        69999,
        5,
        65536,
    ]


def test_detects_corruption_and_rejects_existing_output_dir(spark, tmp_path):
    output_dir = f"{tmp_path}/ids"
    docs_df = make_documents(spark, ["some words"])
    write_token_records(docs_df, output_dir, tokenizer_path(BYTE_TOKENIZER))
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, output_dir, tokenizer_path(BYTE_TOKENIZER))
    (file,) = Path(output_dir, "records").iterdir()
    original = file.read_bytes()
    # Simulate a corrupted length, a corrupted token ID and a truncated file.
    for corrupted in (
        b"\xff" + original[1:],
        original[:23] + b"\xff" + original[24:],
        original[:-6],
    ):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match=f"byte 0 of {file.name} is damaged"):
            read_token_records(spark, output_dir).collect()
