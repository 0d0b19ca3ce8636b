r"""Pre-tokenization: split texts into the words that byte-level BPE merges are applied to.

Word boundaries match the regex ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
but are computed for a whole batch at once from the character classes of adjacent characters.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from ferrybook.llm.arrays import (
    binaries,
    get_bytes_and_offsets,
    distinct,
    concat_ranges,
    run_starts,
)
from ferrybook.llm.words import Words

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)


class PreTokenizer:
    """Splits texts into words. A special token is always a separate word."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kind_of = np.zeros(0x110000, np.uint8)

    def split(self, texts: pa.Array) -> Words:
        """Split each text into words, returned as dictionary-encoded bytes."""
        data, offsets = get_bytes_and_offsets(texts)
        raw = data.tobytes()
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_starts = np.searchsorted(byte_offsets, offsets)
        special_spans = np.searchsorted(byte_offsets, self._special_spans(raw, offsets))

        is_hard_boundary = np.zeros(len(byte_offsets), bool)
        is_hard_boundary[text_starts] = is_hard_boundary[special_spans.ravel()] = True
        is_boundary = self._cuts(code_points, is_hard_boundary)
        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False

        boundaries = np.flatnonzero(is_boundary)
        encoded = binaries(data, byte_offsets[boundaries]).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_starts),
        )

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special and self._special.search(raw):
            spans = [
                match.span()
                for text_span in pairwise(offsets)
                for match in self._special.finditer(raw, *text_span)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _cuts(
        self, code_points: np.ndarray, is_hard_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask marking each word start and the end of the input. Words never cross a hard boundary."""
        char_classes = self._kinds(code_points)
        is_boundary = is_hard_boundary | np.append(run_starts(char_classes), True)

        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_spaces] = True
        is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_boundary

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the tokenizers library, since Unicode versions differ on new characters."""
        char_classes = self._kind_of[code_points]
        if char_classes.all():
            return char_classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in distinct(code_points[char_classes == _UNKNOWN]).tolist():
            probes = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
            self._kind_of[code_point] = next(
                (
                    char_class
                    for char_class, probe in probes
                    if len(pre_tokenize(probe + chr(code_point))) == 1
                ),
                _SPACE,
            )
        return self._kind_of[code_points]
