"""Length-delimited records with masked checksums, following the public TFRecord format.

A frame consists of the 8-byte payload length, the masked CRC-32C of that length, the payload, and its masked CRC-32C.
Integers are little-endian. The standard library has no CRC-32C, so this module provides a vectorized implementation.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.ragged import lengths_to_offsets, parent_indices
from cohortcast.llm.texts import Texts

HEAD_BYTES, TAIL_BYTES = 12, 4

# The bit-reversed Castagnoli polynomial, and the masking constant that TFRecord adds to a rotated checksum.
_CRC32C_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LANE_BYTES = 64


def encode_frames(payloads: pa.Array) -> pa.Array:
    lengths = as_bytes(pc.binary_length(payloads).to_numpy().astype("<u8"))
    return concat_binary(
        lengths, masked_checksums(lengths), payloads, masked_checksums(payloads)
    )


def decode_frames(frames: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the payloads and a boolean mask of the frames whose length and both checksums are valid."""
    payloads = pc.binary_slice(frames, HEAD_BYTES, -TAIL_BYTES)
    return payloads, pc.equal(encode_frames(payloads), frames).to_numpy(
        zero_copy_only=False
    )


def masked_checksums(payloads: pa.Array) -> pa.Array:
    """Return each payload's masked CRC-32C. Masking keeps the CRC effective on payloads with embedded checksums."""
    crcs = crc32c(payloads)
    return as_bytes(((crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA)).astype("<u4"))


def crc32c(payloads: pa.Array) -> np.ndarray:
    """Compute the CRC-32C of each payload.

    The CRC is linear, and leading zeros leave a zero state unchanged. Payloads can therefore be left-padded and split
    into fixed-size lanes that are processed in parallel. Each lane's state is then advanced by the number of bytes
    that follow it, and the states of each payload are XORed together.
    """
    lengths = pc.binary_length(payloads).to_numpy().astype(np.int64)
    n_lanes = lengths // _LANE_BYTES + 1
    paddings = pa.array([bytes(n) for n in range(_LANE_BYTES + 1)]).take(
        n_lanes * _LANE_BYTES - lengths
    )
    lanes = np.frombuffer(
        Texts.of(concat_binary(paddings, payloads)).data, "<u4"
    ).reshape(-1, _LANE_BYTES // 4)
    states = np.zeros(len(lanes), np.uint32)
    for words in np.ascontiguousarray(lanes.T):
        states = _apply_linear_map(_ZERO_ADVANCE_TABLES[2], states ^ words)
    offsets = lengths_to_offsets(n_lanes)
    advanced = _advance_crc_by_zeros(
        states,
        (offsets[1:][parent_indices(offsets)] - 1 - np.arange(len(lanes)))
        * _LANE_BYTES,
    )
    initial = _advance_crc_by_zeros(
        np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths
    )
    return ~(np.bitwise_xor.reduceat(advanced, offsets[:-1]) ^ initial)


def as_bytes(values: np.ndarray) -> pa.Array:
    """Return the raw bytes of each element as an Arrow array."""
    return Texts(
        values.tobytes(), values.itemsize * np.arange(len(values) + 1)
    ).to_arrow()


def concat_binary(*parts: pa.Array | pa.Scalar) -> pa.Array:
    """Concatenate binary arrays and scalars element-wise."""
    return pc.binary_join_element_wise(
        *(part.cast(pa.large_binary()) for part in (*parts, pa.scalar(b"")))
    )


def _advance_crc_by_zeros(states: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Advance each CRC state by the corresponding number of zero bytes."""
    states = states.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        indices = np.flatnonzero(n_bytes >> power & 1)
        states[indices] = _apply_linear_map(
            _ZERO_ADVANCE_TABLES[power], states[indices]
        )
    return states


def _apply_linear_map(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Apply a linear map to CRC states, using one lookup table for each of the four state bytes."""
    low, second, third, high = table
    return (
        low[states & 255]
        ^ second[states >> 8 & 255]
        ^ third[states >> 16 & 255]
        ^ high[states >> 24]
    )


def _build_zero_advance_tables() -> list[np.ndarray]:
    """Build lookup tables that advance a CRC by 1, 2, 4, ... zero bytes, using repeated squaring."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(_CRC32C_POLYNOMIAL)
    tables = [table]
    while len(tables) < 36:
        tables.append(_apply_linear_map(tables[-1], tables[-1]))
    return tables


_ZERO_ADVANCE_TABLES = _build_zero_advance_tables()
