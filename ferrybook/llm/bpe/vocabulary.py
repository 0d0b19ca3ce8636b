"""Byte-level BPE vocabulary and merge rules, with an exact implementation of the merge algorithm."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferrybook.llm.arrays import get_bytes_and_offsets, lengths_to_offsets

# Words up to this many bytes use the vectorized merge; longer words are merged individually using a heap.
SHORT_WORD_BYTES = 48

_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by ID, plus merge rules: ``pairs[rank]`` packs two IDs that merge into ``merged[rank]``."""

    tokens: pa.Array
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a local Hugging Face tokenizers JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        alphabet = _alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {token_id: token for token, token_id in special_ids.items()}
        unicode_to_byte = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        for token, token_id in token_to_id.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            tokens=pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 1)
                ]
            ),
            special_ids=special_ids,
            byte_ids=np.array(
                [token_to_id[character] for character in alphabet], np.int64
            ),
            pairs=np.array(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                np.int64,
            ),
            merged=np.array(
                [token_to_id[left + right] for left, right in merges], np.int64
            ),
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges (lowest rank first, leftmost on ties) and return flat token IDs and per-word offsets."""
        data, offsets = get_bytes_and_offsets(words)
        ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        for token, token_id in self.special_ids.items():
            for word_idx in np.flatnonzero(pc.equal(words, token)):
                ids[offsets[word_idx] : offsets[word_idx + 1]] = _TOMBSTONE
                ids[offsets[word_idx]], lengths[word_idx] = token_id, 0
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            ids[offsets[word_idx] : offsets[word_idx + 1]] = self._merge_long(
                ids[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
        self._merge_short(ids, offsets[:-1], lengths)
        return ids[ids != _TOMBSTONE], lengths_to_offsets(ids != _TOMBSTONE)[offsets]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    @cached_property
    def _ranks_by_pair(self) -> tuple[np.ndarray, np.ndarray]:
        ranks = np.argsort(self.pairs)
        return np.append(self.pairs[ranks], np.iinfo(np.int64).max), np.append(
            ranks, len(ranks)
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place. Each step applies one vectorized merge to words with the same symbol count."""
        (sorted_pairs, pair_ranks), sentinel_rank = self._ranks_by_pair, len(self.pairs)
        max_length = lengths[lengths <= SHORT_WORD_BYTES].max(initial=0)
        active = np.empty(0, np.int64)
        for length in range(max_length, 1, -1):
            active = np.append(active, starts[lengths == length])
            symbols = ids[active[:, None] + np.arange(length)]
            pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
            pair_indices = np.searchsorted(sorted_pairs, pairs)
            ranks = np.where(
                sorted_pairs[pair_indices] == pairs,
                pair_ranks[pair_indices],
                sentinel_rank,
            )
            can_merge = ranks.min(axis=1) < sentinel_rank
            active = active[can_merge]
            symbols = symbols[can_merge]
            ranks = ranks[can_merge]
            merge_pos = ranks.argmin(axis=1)
            columns = np.arange(length - 1)
            ids[active[:, None] + columns] = np.where(
                columns > merge_pos[:, None], symbols[:, 1:], symbols[:, :-1]
            )
            ids[active + merge_pos], ids[active + length - 1] = (
                self.merged[ranks.min(axis=1)],
                _TOMBSTONE,
            )

    def _merge_long(self, symbols: list[int]) -> list[int]:
        pair_to_rank, end = self._rank_of, len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and symbols[pos] != _TOMBSTONE and next_pos[pos] < end
            return (
                pair_to_rank.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if has_pair
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self.merged[rank]),
                    _TOMBSTONE,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return symbols


def _alphabet() -> list[str]:
    """Return the byte-to-Unicode table. Visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(0x100)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_keys = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, unsupported_model_keys),
    ]
    unsupported_options += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    return (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(unsupported_options)
    )
