"""Map words to a reduced alphabet and generate their neighbours within one edit.

Letters are hashed to a few symbols, so a word's full neighbourhood is small regardless of script. If two words differ
by one edit, their reduced words differ by at most one. See Boytsov, "Indexing Methods for Approximate Dictionary
Searching" (2011).

Many words can share a reduced word, so its bucket is split further. A single edit leaves either the first or the second
half of the other word unchanged, so each word is indexed under both halves, and a neighbour is looked up by the
unchanged half. Strings are represented as polynomial hashes, so each neighbour takes constant time to compute.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferrybook.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    get_parent_indices,
    run_starts,
    mix64,
)

# Parallel arrays of word indices within the batch and their join keys.
Keys = tuple[np.ndarray, np.ndarray]

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 2**64))


class ReducedWords:
    """A batch of non-empty words, stored as flat arrays with one entry per letter and one for the end of each word."""

    def __init__(self, words: pa.Array, symbols: int) -> None:
        self._alphabet = symbols
        self._lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(self._lengths + 1)
        self._starts = offsets[:-1]
        self._owners = get_parent_indices(offsets)
        self._places = np.arange(offsets[-1]) - self._starts[self._owners]
        self._is_letter = self._places < self._lengths[self._owners]
        self._weights = _powers(_HASH_BASE, self._places)

        letters = np.zeros(offsets[-1], np.uint64)
        letters[self._is_letter] = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        letters = mix64(letters + _HASH_BASE)
        self._symbols = letters % symbols + 1
        self._original_prefixes, self._prefixes = self._prefix_hashes(
            letters
        ), self._prefix_hashes(self._symbols)
        self._wholes = self._prefixes[self._starts + self._lengths]

    def buckets(self) -> Iterator[Keys]:
        """Yield the two bucket keys under which each word is indexed."""
        for half_hashes in self._halves(growth=0):
            yield np.arange(len(half_hashes)), mix64(self._wholes) + half_hashes

    def neighbours(self) -> Iterator[Keys]:
        """Yield the lookup keys for every deletion, substitution and insertion, one edit type at a time.

        Includes substituting a symbol with itself, since different letters can map to the same symbol.
        """
        prefixes = self._prefixes
        word_hashes = self._wholes[self._owners]
        suffixes = word_hashes - prefixes - self._symbols * self._weights
        delete_halves, replace_halves, insert_halves = map(
            self._untouched_halves, (-1, 0, 1)
        )
        yield self._keys(
            prefixes + suffixes * _HASH_BASE_INVERSE, delete_halves, self._is_letter
        )
        for step in range(1, self._alphabet + 1):
            replacements = (self._symbols + step) % self._alphabet + 1
            yield self._keys(
                prefixes + replacements * self._weights + suffixes,
                replace_halves,
                self._is_letter,
            )
            yield self._keys(
                prefixes + step * self._weights + (word_hashes - prefixes) * _HASH_BASE,
                insert_halves,
                True,
            )

    def _prefix_hashes(self, values: np.ndarray) -> np.ndarray:
        """For each position, hash the preceding values in the same word."""
        terms = values * self._weights
        prefix_sums = np.cumsum(terms) - terms
        return prefix_sums - prefix_sums[self._starts][self._owners]

    def _halves(self, growth: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's prefix and suffix, sized to match the halves of a word that is ``growth`` letters longer."""
        prefix_lengths = (self._lengths + growth) // 2
        prefixes = self._original_prefixes
        suffix_starts = prefix_lengths - growth
        suffixes = (
            prefixes[self._starts + self._lengths]
            - prefixes[self._starts + suffix_starts]
        )
        return prefixes[self._starts + prefix_lengths], mix64(
            suffixes * _powers(_HASH_BASE_INVERSE, suffix_starts)
        )

    def _untouched_halves(self, growth: int) -> np.ndarray:
        prefixes, suffixes = self._halves(growth)
        prefix_unchanged = self._places >= ((self._lengths + growth) // 2)[self._owners]
        return np.where(
            prefix_unchanged, prefixes[self._owners], suffixes[self._owners]
        )

    def _keys(
        self, hashes: np.ndarray, half_hashes: np.ndarray, is_valid: np.ndarray | bool
    ) -> Keys:
        """Build lookup keys, deduplicating those produced by the same edit within a run of identical symbols."""
        keys = mix64(hashes) + half_hashes
        mask = is_valid & (run_starts(keys) | (self._places == 0))
        return self._owners[mask], keys[mask]


def _powers(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(exponents.max(initial=0), base)))[
        exponents
    ]
