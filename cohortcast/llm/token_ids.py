"""Encode texts to token ids with the tokenizers library, caching common words on each worker.

With the standard byte-level regex, no token spans from a visible character into the following whitespace, or from a
letter into punctuation. Texts are split into segments at these boundaries, and the segments' ids are concatenated.
For any other tokenizer, texts are encoded without splitting.
"""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortcast.llm.ragged import lengths_to_offsets
from cohortcast.llm.texts import Texts

# Per-encoder cache limits: the approximate number of segments, and the maximum length of each.
_MAX_REMEMBERED = 2**19
_MAX_CACHED_SEGMENT_BYTES = 48

_SEGMENTS_PER_CALL = 256

# A segment can start at a space, a newline or one of these punctuation marks.
_SEGMENT_START_CHARS = " \n.,;:!?"
_IS_SEGMENT_START_BYTE = bytes(chr(byte) in _SEGMENT_START_CHARS for byte in range(256))


class IdEncoder:
    def __init__(self, tokenizer_path: str):
        """Load a ``tokenizer.json``. Ids are stored as uint16 if they all fit, and as uint32 otherwise."""
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        config = json.loads(self._definition)
        self._token_bytes = (
            _token_bytes(config, self.n_ids) if _is_plain_byte_level(config) else None
        )
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Texts) -> pa.Array:
        """Return each text's token ids as packed ``id_type`` bytes. No special tokens are added."""
        if self._token_bytes is None:
            return self._packed(*self._ask_library(texts))
        boundaries = np.sort(
            np.concatenate([texts.bounds, _find_split_points(texts)]), kind="stable"
        )
        segments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = Texts.of(
            self._encode_distinct(segments.dictionary).take(segments.indices)
        )
        return Texts(
            ids.data, ids.bounds[boundaries.searchsorted(texts.bounds)]
        ).to_arrow()

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        """Encode distinct segments via the cache. A full cache is cleared if a block's hit rate falls below 50%."""
        ids = pa.array(
            list(map(self._known.get, segments.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        misses = segments.filter(ids.is_null())
        new_ids = self._encode_new(Texts.of(misses))
        if len(self._known) >= _MAX_REMEMBERED and 2 * len(misses) > len(segments):
            self._known.clear()
        if len(self._known) < _MAX_REMEMBERED:
            is_short = pc.less_equal(
                pc.binary_length(misses), _MAX_CACHED_SEGMENT_BYTES
            )
            self._known.update(
                zip(
                    *(
                        arr.filter(is_short).to_numpy(zero_copy_only=False)
                        for arr in (misses, new_ids)
                    )
                )
            )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _encode_new(self, segments: Texts) -> pa.Array:
        """Encode uncached segments, concatenating them at valid split points to amortize per-call overhead."""
        is_call_boundary = ~np.isin(
            segments.bounds, _find_split_points(segments), kind="table"
        )
        is_call_boundary[::_SEGMENTS_PER_CALL] = True
        ids, _ = self._ask_library(
            Texts(segments.data, segments.bounds[is_call_boundary])
        )
        return self._packed(
            ids,
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(segments.bounds),
        )

    def _ask_library(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([texts[i].decode()], add_special_tokens=False)[0].ids
            for i in range(len(texts))
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), self.id_type
        ), lengths_to_offsets(list(map(len, id_lists)))

    def _packed(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return Texts(ids.tobytes(), bounds * self.id_type.itemsize).to_arrow()


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokens cover every input byte and never cross a boundary from ``_find_split_points``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    incompatibilities = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        set(ByteLevel.alphabet()) - model["vocab"].keys(),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip")
        ),
        *(
            char in token["content"]
            for token in config["added_tokens"]
            for char in _SEGMENT_START_CHARS
        ),
    ]
    return not any(incompatibilities)


def _token_bytes(config: dict, n_ids: int) -> np.ndarray:
    """Return the byte length of each token, indexed by id. The vocabulary represents each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(n_ids)], np.int32)


def _find_split_points(texts: Texts) -> np.ndarray:
    """Return the byte offsets of punctuation after a-z, and of spaces and newlines after known non-whitespace.

    Only visible ASCII and U+00C0 to U+07FF are treated as known non-whitespace.
    """
    candidates = np.flatnonzero(texts.marked(_IS_SEGMENT_START_BYTE)[2:]) + 2
    current, prev, lead = (texts.octets[candidates - lag] for lag in range(3))
    after_visible = ((prev > ord(" ")) & (prev < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    return candidates[
        np.where(
            current <= ord(" "), after_visible, (prev >= ord("a")) & (prev <= ord("z"))
        )
    ]
