"""BPE merging of characters into pieces, using a priority queue (agenda) of adjacent pairs, highest score first.

Two characters can only merge if they are adjacent in some piece. Texts are split wherever that is not the case, and
the resulting chunks, mostly words, merge independently with exactly the same result as within the full text. Each
task therefore only has to merge each distinct chunk once.
"""

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa

from ferrybook.llm.arrays import binaries, get_bytes_and_offsets
from ferrybook.llm.pieces.model import PieceType, PieceModel
from ferrybook.llm.words import Words

# Each heap entry is a packed integer: the pair's position in these low bits, and its score rank above them.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# The character adjacency matrix grows quadratically, so characters share rows beyond this limit.
# Collisions are safe: they only omit split points.
MAX_JOINERS = 4_095


class AgendaMerger:
    """Splits normalized texts into chunks and applies BPE merges to produce token ids."""

    def __init__(self, model: PieceModel) -> None:
        mergeable = model.ids_of(
            PieceType.NORMAL, PieceType.USER_DEFINED, PieceType.UNUSED
        )
        score_ranks = {
            score: rank
            for rank, score in enumerate(
                sorted(set(model.scores), reverse=True), start=1
            )
        }
        self._priority_of = {
            piece: score_ranks[model.scores[i]] << _POSITION_BITS
            for piece, i in mergeable.items()
        }
        self._id_of = model.ids_of(
            PieceType.NORMAL, PieceType.USER_DEFINED, PieceType.CONTROL
        )
        self._unused = model.ids_of(PieceType.UNUSED)
        self._byte_ids = model.byte_ids() if model.byte_fallback else None
        self.unknown_id = model.kinds.index(PieceType.UNKNOWN)

        user_symbols = sorted(
            model.ids_of(PieceType.USER_DEFINED), key=len, reverse=True
        )
        self._whole_symbol = (
            re.compile(f"({'|'.join(map(re.escape, user_symbols))})")
            if user_symbols
            else None
        )

        bigrams = np.array(
            [
                (ord(left), ord(right))
                for piece in mergeable
                for left, right in pairwise(piece)
            ],
            int,
        )
        code_points, char_indices = np.unique(bigrams.ravel(), return_inverse=True)
        default_index = min(len(code_points), MAX_JOINERS)
        self._number_of = np.full(0x110000, default_index, np.int32)
        self._number_of[code_points] = np.arange(len(code_points)) % MAX_JOINERS
        self._may_join = np.zeros((default_index + 1,) * 2, bool)
        self._may_join[
            char_indices[::2] % MAX_JOINERS, char_indices[1::2] % MAX_JOINERS
        ] = True

    def chunks(self, texts: pa.Array) -> Words:
        """Split each text into chunks that can be merged independently."""
        data, offsets = get_bytes_and_offsets(texts)
        char_indices = self._number_of.take(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        )
        is_boundary = np.ones(len(char_indices) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            char_indices[:-1] * len(self._may_join) + char_indices[1:]
        )
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        is_boundary[np.searchsorted(byte_offsets, offsets)] = True
        splits = byte_offsets[is_boundary]
        encoded = binaries(data, splits).dictionary_encode()
        return Words(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            np.searchsorted(splits, offsets),
        )

    def merge(self, chunk: str) -> list[int]:
        """Encode a chunk. User-defined symbols are never split, and unknown characters use byte fallback if enabled."""
        if not self._whole_symbol:
            return self._merge_characters(chunk)
        ids = []
        for i, part in enumerate(self._whole_symbol.split(chunk)):
            ids += [self._id_of[part]] if i % 2 else self._merge_characters(part)
        return ids

    def _merge_characters(self, characters: str) -> list[int]:
        """Apply BPE merges in score order, breaking ties leftmost first and skipping stale heap entries.

        Each symbol is stored at the index of its first character, so adding its length gives the next symbol's index.
        """
        get_priority = self._priority_of.get
        end = len(characters)
        symbols = [*characters, ""]
        prev_positions = list(range(-1, end))
        split_offsets = {}
        priorities = [*map(get_priority, map(add, characters, characters[1:])), None]
        heap = [priority + pos for pos, priority in enumerate(priorities) if priority]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            if priorities[left] != entry - left:
                continue
            right = left + len(symbols[left])
            merged = symbols[left] + symbols[right]
            if self._unused:
                split_offsets[merged] = right - left
            symbols[left], symbols[right], priorities[left], priorities[right] = (
                merged,
                "",
                None,
                None,
            )
            if (next_pos := left + len(merged)) < end:
                prev_positions[next_pos] = left
                if priority := get_priority(merged + symbols[next_pos]):
                    priorities[left] = priority
                    heappush(heap, priority + left)
            if (prev_pos := prev_positions[left]) >= 0:
                priorities[prev_pos] = priority = get_priority(
                    symbols[prev_pos] + merged
                )
                if priority:
                    heappush(heap, priority + prev_pos)
        ids = list(map(self._id_of.get, filter(None, symbols)))
        if None in ids:
            return [
                token_id
                for symbol in filter(None, symbols)
                for token_id in self._spelled(symbol, split_offsets)
            ]
        return ids

    def _spelled(self, symbol: str, split_offsets: dict[str, int]) -> Iterator[int]:
        """Yield the token ids for any symbol, recursively splitting unused pieces into the pair they came from."""
        if symbol in self._id_of:
            yield self._id_of[symbol]
        elif symbol in split_offsets:
            yield from self._spelled(symbol[: split_offsets[symbol]], split_offsets)
            yield from self._spelled(symbol[split_offsets[symbol] :], split_offsets)
        elif symbol in self._unused:
            yield self._unused[symbol]
        elif self._byte_ids:
            yield from (self._byte_ids[byte] for byte in symbol.encode())
        else:
            yield self.unknown_id
