"""Test SentencePiece encoding and decoding against the sentencepiece library."""

import random
from importlib import resources
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from cohortcast.llm import pieces
from cohortcast.llm.tables import PIECE_MODEL, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_mixed_texts,
)

EDGE_CASE_FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\xa0", "　", "▁", "​", "\x00", "\x01"),
    *(
        "a",
        "the",
        "aaaa",
        "12",
        "!",
        "...",
        "<s>",
        "<unk>",
        "<0x0A>",
        "=" * 70,
        "ab" * 40,
    ),
    *("é", "é", "ﬁ", "Ａ", "¨", "ｶﾞ", "中文", "😀", "\U0001e4d0", "�"),
]


def encode_proto_field(field_number: int, value: int | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    return encode_varint(8 * field_number) + encode_varint(value)


def normalizer(
    character_map: str | None = None, dummy_prefix: bool = True, squeeze: bool = False
) -> bytes:
    """Return a serialized normalizer spec that overrides a model's settings when appended to its file."""
    data_dir = resources.files("sentencepiece") / "package_data"
    precompiled_map = (data_dir / character_map).read_bytes() if character_map else b""
    return encode_proto_field(
        3,
        encode_proto_field(2, precompiled_map)
        + encode_proto_field(3, dummy_prefix)
        + encode_proto_field(4, squeeze),
    )


def build_model_without_byte_pieces() -> bytes:
    piece_types = {
        "<unk>": 2,
        "<s>": 3,
        "</s>": 3,
        **dict.fromkeys(["aa", "▁a", "ab", "▁", "a", "b"], 1),
    }
    serialized_pieces = b"".join(
        encode_proto_field(
            1, encode_proto_field(1, text.encode()) + encode_proto_field(3, piece_type)
        )
        for text, piece_type in piece_types.items()
    )
    return serialized_pieces + encode_proto_field(2, encode_proto_field(3, 2))


@pytest.fixture(
    params=["as given", "mapped", "mapped and squeezed", "no prefix", "no byte pieces"]
)
def model_path(request, tmp_path):
    base_model = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    models = {
        "as given": base_model,
        "mapped": base_model + normalizer("nmt_nfkc.bin"),
        "mapped and squeezed": base_model + normalizer("nmt_nfkc_cf.bin", squeeze=True),
        "no prefix": base_model + normalizer(dummy_prefix=False),
        "no byte pieces": build_model_without_byte_pieces() + normalizer(),
    }
    (tmp_path / "pieces.model").write_bytes(models[request.param])
    return str(tmp_path / "pieces.model")


def test_ids_spans_and_decoded_texts_match_sentencepiece(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    texts = EDGE_CASE_TEXTS + generate_mixed_texts(EDGE_CASE_FRAGMENTS, 1500)
    for row in collect_sorted(
        pieces.encode(make_documents(spark, texts), model_path, decoded=True)
    ):
        expected = processor.encode(
            (row.text or "").encode(), return_type="offset_mapping"
        )
        assert row.ids == list(expected["ids"]), row.text
        assert list(zip(row.begins, row.ends)) == list(
            map(tuple, expected["offsets"])
        ), row.text
        assert row.decoded == (processor.decode(row.ids) if row.ids else "")


def test_decoding_random_ids_matches_sentencepiece(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(2)
    id_pool = [
        *range(3),
        *range(3),
        processor.piece_to_id("▁"),
        *range(min(270, len(processor))),
    ]
    id_lists = [
        rng.choices(rng.choice([id_pool, id_pool[:8]]), k=rng.randint(1, 6))
        for _ in range(2000)
    ]
    for row in pieces.decode(
        spark.createDataFrame(zip(id_lists), "ids array<int>").coalesce(1), model_path
    ).collect():
        assert row.decoded == processor.decode(row.ids), row.ids


def test_decode_handles_null_and_out_of_range_ids(spark):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -1, 10**6])], "doc_id int, ids array<int>"
    )
    decoded = collect_sorted(pieces.decode(df, tokenizer_path(PIECE_MODEL)))
    assert [row.decoded for row in decoded] == ["", "", " ⁇ " * 3]


def test_rejects_non_bpe_model(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        build_model_without_byte_pieces()
        + encode_proto_field(2, encode_proto_field(3, 1))
    )
    with pytest.raises(ValueError, match="other than BPE"):
        pieces.encode(make_documents(spark, []), str(tmp_path / "unigram.model"))
