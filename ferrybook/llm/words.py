"""Batch tokenization with dictionary encoding, so that expensive operations run once per distinct token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ferrybook.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mix64,
    unnest,
)

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens. Text ``i`` consists of ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.Array) -> "Words":
        """Build from one Arrow list of strings per text, dropping empty strings."""
        tokens, offsets = unnest(token_lists)
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        filtered_offsets = lengths_to_offsets(
            is_nonempty.to_numpy(zero_copy_only=False)
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), filtered_offsets[offsets]
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return get_parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every token in the batch."""
        return hash_strings(self.vocabulary)[self.ids]

    def expand(self, subtokens: "Words") -> "Words":
        """Replace each token with its subtokens. ``subtokens`` holds one sequence per vocabulary entry."""
        counts = subtokens.lengths[self.ids]
        ids = subtokens.ids[concat_ranges(subtokens.offsets[self.ids], counts)]
        return Words(
            subtokens.vocabulary, ids, lengths_to_offsets(counts)[self.offsets]
        )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace."""
    return Words.of(pc.ascii_split_whitespace(texts))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercase runs of letters, marks and digits. Each Chinese or Japanese character is its own token."""
    raw_tokens = tokenize_whitespace(texts)
    tokens = pc.ascii_trim(pc.utf8_lower(raw_tokens.vocabulary), _PUNCTUATION)
    tokens = pc.replace_substring_regex(
        tokens, r"[^\pL\pM\pN]+|([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
    )
    return raw_tokens.expand(tokenize_whitespace(tokens))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per string that is stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return a combined hash for each window ``hashes[start:start + width]``. Widths must be at least 1."""
    combined = hashes[starts]
    for offset in range(1, int(np.max(widths, initial=1))):
        combined = np.where(
            offset < widths,
            mix64(combined) + hashes.take(starts + offset, mode="clip"),
            combined,
        )
    return mix64(combined)
