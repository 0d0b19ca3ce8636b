"""A minimal acyclic finite-state transducer (FST) from words to token IDs, stored as a flat, memory-mappable array.

Each arc emits the longest common output prefix of the words that pass through it, and equivalent states are
deduplicated, so words share both prefixes and suffixes. See Mihov and Maurel, "Direct Construction of Minimal Acyclic
Subsequential Transducers" (2001).
"""

from array import array
from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ferrybook.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

# Arc labels are either byte values or this end-of-word symbol.
_END_SYMBOL = 256
_ALPHABET_SIZE = 257

Entry = tuple[bytes, Sequence[int]]


def compile_transducer(entries: Iterable[Entry]) -> np.ndarray:
    """Compile ``(word, token IDs)`` entries into a flat array. Words must be unique and in ascending order.

    The layout is: start state, arc count, sorted arc keys, arc targets, output offsets, outputs.
    Entries are read in a single pass and each state is registered after its last word, so no trie is held in memory.
    """
    state_ids: dict[bytes, int] = {}
    keys = array("q")
    targets = array("q")
    offsets = array("q", [0])
    outputs = array("q")

    def register_state(arcs: list[tuple[int, int, Sequence[int]]]) -> int:
        signature = b"".join(
            array("i", [symbol, target, len(ids), *ids]) for symbol, target, ids in arcs
        )
        if signature not in state_ids:
            state_ids[signature] = len(state_ids)
            for symbol, target, ids in arcs:
                keys.append(state_ids[signature] * _ALPHABET_SIZE + symbol)
                targets.append(target)
                outputs.extend(ids)
                offsets.append(len(outputs))
        return state_ids[signature]

    def build_state(group: Iterable[Entry], depth: int) -> tuple[int, Sequence[int]]:
        """Build the state for words sharing their first ``depth`` bytes. Return it with their common output prefix."""
        arcs = []
        for symbol, subgroup in groupby(
            group,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else _END_SYMBOL,
        ):
            arcs.append(
                (
                    symbol,
                    *(
                        (0, next(subgroup)[1])
                        if symbol == _END_SYMBOL
                        else build_state(subgroup, depth + 1)
                    ),
                )
            )
        if len({symbol for symbol, _, _ in arcs}) < len(arcs):
            raise ValueError("The words are not in ascending order")
        output_prefix = commonprefix([ids for _, _, ids in arcs]) if depth else []
        return (
            register_state(
                sorted(
                    (symbol, target, ids[len(output_prefix) :])
                    for symbol, target, ids in arcs
                )
            ),
            output_prefix,
        )

    start_state, _ = build_state(entries, 0)
    return np.concatenate(
        [[start_state, len(keys)], keys, targets, offsets, outputs], dtype=np.int64
    )


class Transducer:
    """Vectorized word lookup over a compiled transducer array. The array is never copied."""

    def __init__(self, table: np.ndarray) -> None:
        self._start, num_arcs = table[:2]
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            table[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        """Memory-map a transducer from a local file, so all processes on the host share its pages."""
        return cls(np.asarray(np.memmap(path, "<i8", mode="r")))

    @property
    def states(self) -> int:
        return int(self._start) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-word offsets. Words missing from the lexicon have no IDs."""
        data, offsets = get_bytes_and_offsets(words)
        data = np.append(data, _END_SYMBOL)
        lengths = np.diff(offsets)
        active = np.arange(len(words))
        states = np.full(len(words), self._start)
        is_accepted = np.zeros(len(words), bool)
        emissions = [np.empty((2, 0), np.int64)]
        depth = 0
        while len(active) and len(self._keys):
            at_end = lengths[active] == depth
            lookup_keys = states * _ALPHABET_SIZE + np.where(
                at_end, _END_SYMBOL, data[offsets[active] + depth]
            )
            arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == lookup_keys
            has_output = has_arc & (self._offsets[arcs] < self._offsets[arcs + 1])
            emissions.append(np.stack([active[has_output], arcs[has_output]]))
            is_accepted[active[has_arc & at_end]] = True
            active = active[has_arc & ~at_end]
            states = self._targets[arcs[has_arc & ~at_end]]
            depth = depth + 1

        word_indices, arcs = np.hstack(emissions)
        order = np.flatnonzero(is_accepted[word_indices])
        order = order[np.argsort(word_indices[order], kind="stable")]
        starts = self._offsets[arcs[order]]
        counts = self._offsets[arcs[order] + 1] - self._offsets[arcs[order]]
        return self._outputs[concat_ranges(starts, counts)], lengths_to_offsets(
            np.bincount(word_indices[order], counts, len(words))
        )
