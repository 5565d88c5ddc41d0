"""SentencePiece encoding and decoding. Encoding tracks each piece's span in the original text.

The model file is read on the driver and serialized with the tasks. No shuffle is required.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.piece_merges import Merges
from cohortcast.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from cohortcast.llm.piece_normalizer import Normalizer
from cohortcast.llm.ragged import (
    lengths_to_offsets,
    from_lists,
    parent_indices,
    run_offsets,
    spread,
    to_lists,
)
from cohortcast.llm.texts import Texts, add_columns, add_text_columns

_ENCODED_SCHEMA = "ids array<int>, begins array<int>, ends array<int>"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_path: str, text_col: str = "text", *, decoded: bool = False
) -> DataFrame:
    """Tokenize the text, adding piece IDs as ``ids`` and their UTF-8 byte offsets as ``begins`` and ``ends``.

    No BOS or EOS IDs are added. If one source character produces several pieces, the last gets its span and the
    others get empty spans. If ``decoded`` is true, a ``decoded`` column holds the text decoded from the IDs.

    A task needs about 25 times the size of its longest text in memory.

    Null or empty text yields no pieces, and long texts are not truncated. All rows are preserved, including
    duplicates. Existing columns are kept unless an output column has the same name. Empty input yields empty output.
    """
    model = PieceModel.load(model_path)
    encoder = Encoder(model)
    if not decoded:
        return add_text_columns(docs, text_col, _ENCODED_SCHEMA, encoder.encode)
    decoder = Decoder(model)

    def round_trip(texts: Texts) -> tuple:
        ids, begins, ends = encoder.encode(texts)
        return ids, begins, ends, decoder.decode(ids)

    return add_text_columns(
        docs, text_col, f"{_ENCODED_SCHEMA}, decoded string", round_trip
    )


def decode(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode piece IDs into a ``decoded`` text column.

    A null array decodes to an empty string. Null or out-of-vocabulary IDs are treated as the unknown piece, and
    each byte piece that is not part of a valid UTF-8 sequence decodes to U+FFFD.
    """
    decoder = Decoder(PieceModel.load(model_path))
    return add_columns(
        df,
        "decoded string",
        lambda ids: [decoder.decode(ids)],
        4 * F.array_size(ids_col),
        F.col(ids_col),
    )


class Encoder:
    def __init__(self, model: PieceModel):
        self.normalizer = Normalizer(model)
        self.merges = Merges(model)
        self.widths = np.array([*map(len, model.pieces), 1], np.int32)
        self.unknown = model.kinds.index(UNKNOWN)
        self.byte_ids = None
        if model.byte_fallback:
            self.byte_ids = np.array(
                [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
            )

    def encode(self, texts: Texts) -> tuple[pa.Array, pa.Array, pa.Array]:
        aligned = self.normalizer.normalize(texts)
        ids, widths, bounds = self._pieces(aligned.codes, aligned.bounds)
        positions = lengths_to_offsets(widths)[:-1]
        if self.byte_ids is None:
            # Collapse consecutive unknown characters into one piece.
            run_starts = run_offsets(
                parent_indices(bounds), np.where(ids == self.unknown, -1, positions)
            )[:-1]
            ids = ids[run_starts]
            positions = positions[run_starts]
            bounds = np.searchsorted(run_starts, bounds)

        # Each span starts at the source offset of the piece's first character and ends where the next piece starts.
        counts = np.diff(bounds)
        begins = (
            aligned.sources[positions] - np.repeat(texts.bounds[:-1], counts)
        ).astype(np.int32)
        ends = np.roll(begins, -1)
        ends[bounds[1:][counts > 0] - 1] = (aligned.ends - texts.bounds[:-1])[
            counts > 0
        ]
        return to_lists(ids, bounds), to_lists(begins, bounds), to_lists(ends, bounds)

    def _pieces(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return piece IDs, their character counts and per-text offsets. Segments are deduplicated before merging."""
        segment_bounds = self.merges.segments(codes, bounds)
        segment_ids, distinct = Texts(
            codes.tobytes(), codes.itemsize * segment_bounds
        ).distinct()
        merged = self.merges.merge(
            np.frombuffer(distinct.data, codes.dtype), distinct.bounds // codes.itemsize
        )
        ids, widths, piece_bounds = self._spell_out_unknown(*merged)
        counts = np.diff(piece_bounds)[segment_ids]
        indices = spread(piece_bounds[segment_ids], counts)
        return (
            ids[indices],
            widths[indices],
            lengths_to_offsets(counts)[np.searchsorted(segment_bounds, bounds)],
        )

    def _spell_out_unknown(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_unknown = symbols >= self.merges.n_pieces
        widths = self.widths.take(symbols, mode="clip")
        if self.byte_ids is None:
            return np.where(is_unknown, self.unknown, symbols), widths, bounds
        unknown_chars = Texts.of(
            [
                chr(code)
                for code in (symbols[is_unknown] - self.merges.n_pieces).tolist()
            ]
        )
        counts = np.ones(len(symbols), np.int64)
        counts[is_unknown] = unknown_chars.lengths
        ids = np.repeat(symbols, counts)
        offsets = lengths_to_offsets(counts)
        ids[np.repeat(is_unknown, counts)] = self.byte_ids[unknown_chars.octets]
        expanded_widths = np.zeros(len(ids), np.int32)
        expanded_widths[offsets[1:] - 1] = widths
        return ids, expanded_widths, offsets[bounds]


class Decoder:
    def __init__(self, model: PieceModel):
        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return {CONTROL: b"", UNKNOWN: model.unknown_surface}.get(
                kind, piece.replace(SPACE_MARK, " ").encode()
            )

        pieces = list(zip(model.pieces, model.kinds))
        self.surfaces = Texts.of([decode_piece(piece, kind) for piece, kind in pieces])
        self.unknown = model.kinds.index(UNKNOWN)
        self.squeeze_spaces = model.squeeze_spaces
        lstrip = model.dummy_prefix or model.squeeze_spaces
        self.loses_space = np.array(
            [
                lstrip and kind == NORMAL and piece[0] == SPACE_MARK
                for piece, kind in pieces
            ]
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids, bounds = from_lists(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown
        ).astype(np.int32)
        surfaces = Texts.of(self.surfaces.to_arrow().take(ids))
        # Byte pieces separated by a control piece must not combine into one character.
        breaks = surfaces.bounds[:-1][surfaces.lengths == 0]
        texts = []
        for first, end in pairwise(bounds.tolist()):
            start = self._text_start(ids, surfaces.bounds, first, end)
            stop = surfaces.bounds[end]
            split_points = [
                start,
                *breaks[slice(*breaks.searchsorted([start, stop]))],
                stop,
            ]
            texts.append(
                "".join(
                    _decode_utf8(surfaces.data[left:right])
                    for left, right in pairwise(split_points)
                )
            )
        return texts

    def _text_start(
        self, ids: np.ndarray, offsets: np.ndarray, first: int, end: int
    ) -> int:
        """Return the starting byte offset of pieces ``first:end``, skipping the leading space added by encoding."""
        for i in range(first, end):
            stripped = self.loses_space[ids[i]]
            if offsets[i] + stripped < offsets[i + 1] or (
                stripped and not self.squeeze_spaces
            ):
                return offsets[i] + stripped
        return offsets[end]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
