"""Pre-tokenization for byte-level BPE, vectorised over a block of texts.

A pre-token is a special token, an English contraction, a run of letters, of digits or of other symbols with an
optional leading space, or a run of whitespace (excluding its last character if more text follows).
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from cohortcast.llm.ragged import spread
from cohortcast.llm.texts import Texts

_UNSEEN, _LETTER, _DIGIT, _SIGN, _WHITE = range(5)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


class PreTokens(NamedTuple):
    """Pre-token boundaries, as character positions from the start of the block.

    A prefix usually has the same boundaries as the full text. Prefixes ending at ``recut_ends`` are the exceptions:
    their boundaries match those of the full text up to the corresponding ``recut_starts``.
    """

    offsets: np.ndarray  # byte offset of each character position, including the end
    text_bounds: np.ndarray
    edges: np.ndarray
    specials: np.ndarray  # start positions of special tokens
    recut_starts: np.ndarray
    recut_ends: np.ndarray


class PreTokenizer:
    def __init__(self, special_tokens: Sequence[str]):
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self.special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.kinds = np.zeros(0, np.uint8)

    def split(self, texts: Texts) -> PreTokens:
        codes, offsets = texts.characters()
        offsets = np.append(offsets, len(texts.data))
        text_bounds = np.searchsorted(offsets, texts.bounds)
        char_classes = self._kinds_of(codes)
        special_starts, special_ends = np.searchsorted(
            offsets, self._special_spans(texts)
        ).T
        special_interior = spread(special_starts + 1, special_ends - special_starts - 1)

        # True where the characters on both sides of a position belong to the same span of non-special text.
        is_continuation = np.ones(len(offsets), bool)
        is_continuation[
            np.concatenate(
                [text_bounds, special_starts, special_interior, special_ends]
            )
        ] = False
        is_boundary = ~is_continuation
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        is_whitespace = char_classes == _WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & is_continuation[1:-1]
        )
        resplit_ends = [
            special_interior,
            last_whitespace[~is_boundary[last_whitespace]] + 1,
        ]
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace[codes[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((codes == ord("'")) & is_boundary[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(contraction[1:], 1):
                matches = matches[is_continuation[matches + i]]
                matches = matches[codes[matches + i] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + len(contraction)] = (
                False,
                True,
            )
            resplit_ends += [matches + 2] * (len(contraction) > 2)
        is_boundary[special_interior] = False

        # Truncating a text affects the truncated pre-token and at most the two before it.
        boundaries = np.flatnonzero(is_boundary)
        resplit_ends = np.concatenate(resplit_ends)
        lookback_starts = boundaries[
            np.maximum(np.searchsorted(boundaries, resplit_ends) - 3, 0)
        ]
        resplit_starts = np.maximum(
            lookback_starts, text_bounds[np.searchsorted(text_bounds, resplit_ends) - 1]
        )
        return PreTokens(
            offsets,
            text_bounds,
            boundaries,
            special_starts,
            resplit_starts,
            resplit_ends,
        )

    def _special_spans(self, texts: Texts) -> np.ndarray:
        bounds = texts.bounds.tolist() if self.special.search(texts.data) else []
        spans = [
            match.span()
            for span in zip(bounds, bounds[1:])
            for match in self.special.finditer(texts.data, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Classify characters. Unicode versions differ, so query ``tokenizers`` and cache the result per character."""
        self.kinds = np.pad(
            self.kinds, (0, max(0, codes.max(initial=0) + 1 - len(self.kinds)))
        )
        char_classes = self.kinds.take(codes)
        if char_classes.all():
            return char_classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(codes[char_classes == _UNSEEN]).tolist():
            matches = (
                kind
                for kind, probe in enumerate("a1!", _LETTER)
                if len(pre_tokenize(probe + chr(code))) == 1
            )
            self.kinds[code] = next(matches, _WHITE)
        return self.kinds.take(codes)
