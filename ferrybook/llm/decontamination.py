"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows k edits is split into k + 1 segments, so any match must contain at least one segment unchanged.
A trie finds exact segment matches, and the surrounding text is verified with the bit-parallel edit distance from
Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999). An edit is
a word insertion, deletion or substitution. Case, whitespace and punctuation are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.llm.arrays import run_starts
from ferrybook.llm.batches import make_batched_udf, broadcast_model, sanitize_text
from ferrybook.llm.words import tokenize_alphanumeric
from ferrybook.session import materialize

_MATCHES_SCHEMA = "array<struct<item_id: bigint, distance: int, start_word: int, end_word: int, item_words: int>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        **dict.fromkeys(
            ["distance", "start_word", "end_word", "item_words"], pa.int32()
        ),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents."""

    # An item of n words allows up to ``floor(n * error_rate)`` edits.
    error_rate: float = 0.25
    # Matches of shorter items are reported but do not count as contamination. Raise this for answers such as "yes".
    min_words: int = 1
    # Larger benchmarks are broadcast in shards of about this size, with one pass over the documents per shard.
    bytes_per_pass: int = 8 * 2**20

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "The error rate must lie in [0, 1), and an item needs at least one word"
            )

    def budget(self, num_words: int) -> int:
        return math.floor(num_words * self.error_rate)

    def contaminates(self, matches_col: str) -> Column:
        return F.exists(
            matches_col, lambda match: match["item_words"] >= self.min_words
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search each document's full ``text`` for the items in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, ``n_items`` and ``matches`` for every row, including duplicates. Each match
    is an item's closest occurrence (the first on a tie), with its edit distance, half-open word range and the item's
    word count. Item and text lengths are unlimited. Null texts, texts with no words and empty tables on either side
    produce no matches. Benchmark items are deduplicated, and other columns are ignored.
    """
    summary_cols = [
        config.contaminates("matches").alias("contaminated"),
        F.size("matches").alias("n_items"),
    ]
    with_matches = _add_matches(docs.select("doc_id", "text"), benchmark, config)
    return with_matches.select("doc.doc_id", *summary_cols, "matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns. Documents are not shuffled."""
    return (
        _add_matches(docs, benchmark, config)
        .where(~config.contaminates("matches"))
        .select("doc.*")
    )


def _add_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1)
        / config.bytes_per_pass
    )
    df = docs.select(
        F.struct("*").alias("doc"), F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for shard_index in range(num_shards):
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_index
        )
        df = materialize(df) if shard_index else df
        df = df.withColumn(
            "matches",
            F.sort_array(F.concat("matches", _find_matches(shard, config, "doc.text"))),
        )
    return df


def _find_matches(items: DataFrame, config: MatchConfig, text_col: str) -> Column:
    get_index = broadcast_model(
        items.sparkSession, _PieceIndex(items.toArrow(), config)
    )
    return make_batched_udf(lambda: get_index().search, _MATCHES_SCHEMA)(
        sanitize_text(text_col)
    )


class _PieceIndex:
    """Benchmark items stored as token ID sequences, with a trie over their segments."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self._matching = config
        self._item_ids = items["item_id"].to_pylist()
        self._words = tokenize_alphanumeric(items["text"].combine_chunks())
        self._pieces_at = defaultdict(list)
        children = {}
        for item_index in np.flatnonzero(self._words.lengths).tolist():
            pattern = self._pattern(item_index)
            num_segments = config.budget(len(pattern)) + 1
            for start, end in pairwise(
                len(pattern) * i // num_segments for i in range(num_segments + 1)
            ):
                node = 0
                for token_id in pattern[start:end]:
                    node = children.setdefault(node << 32 | token_id, len(children) + 1)
                self._pieces_at[node].append((item_index, start))
        self._arcs, self._targets = (
            np.array(sorted(children.items()), np.int64).reshape(-1, 2).T.copy()
        )
        self._ends_piece = np.isin(np.arange(len(children) + 1), list(self._pieces_at))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark matches for each text."""
        tokens = tokenize_alphanumeric(texts)
        token_ids = (
            pc.index_in(tokens.vocabulary, self._words.vocabulary)
            .fill_null(-1)
            .to_numpy()[tokens.ids]
        )
        hits_by_item = defaultdict(list)
        for node, positions in self._piece_hits(token_ids):
            for item_index, start in self._pieces_at[node]:
                hits_by_item[item_index].append((positions, start))

        matches = [[] for _ in range(len(texts))]
        for item_index, hits in hits_by_item.items():
            pattern = self._pattern(item_index)
            max_edits = self._matching.budget(len(pattern))
            best_matches = {}
            for text_index, window_start, window_end in _get_candidate_windows(
                hits, tokens.offsets, len(pattern), max_edits
            ):
                window = token_ids[window_start:window_end].tolist()
                distance, end = find_best_match_end(pattern, window)
                if distance < best_matches.get(text_index, (max_edits + 1,))[0]:
                    _, length = find_best_match_end(pattern[::-1], window[:end][::-1])
                    end += window_start - tokens.offsets[text_index]
                    best_matches[text_index] = distance, end - length, end
            for text_index, match in best_matches.items():
                matches[text_index].append(
                    (self._item_ids[item_index], *match, len(pattern))
                )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _pattern(self, item_index: int) -> list[int]:
        return self._words.ids[
            self._words.offsets[item_index] : self._words.offsets[item_index + 1]
        ].tolist()

    def _piece_hits(self, token_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched segment's terminal trie node and start positions, traversing all positions at once."""
        token_ids = np.append(token_ids, -1)
        positions = np.flatnonzero(token_ids >= 0)
        nodes = np.zeros(len(positions), np.int64)
        depth = 0
        while len(positions) and len(self._arcs):
            edge_keys = nodes << 32 | token_ids[positions + depth]
            edge_indices = np.minimum(
                np.searchsorted(self._arcs, edge_keys), len(self._arcs) - 1
            )
            has_edge = self._arcs[edge_indices] == edge_keys
            positions = positions[has_edge]
            nodes = self._targets[edge_indices[has_edge]]
            depth = depth + 1
            hit_indices = np.flatnonzero(self._ends_piece[nodes])
            hit_indices = hit_indices[np.argsort(nodes[hit_indices], kind="stable")]
            for node_hits in np.split(
                hit_indices, np.flatnonzero(run_starts(nodes[hit_indices]))
            )[1:]:
                yield int(nodes[node_hits[0]]), positions[node_hits]


def _get_candidate_windows(
    hits: Sequence[tuple[np.ndarray, int]],
    offsets: np.ndarray,
    pattern_length: int,
    max_edits: int,
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, end) windows around an item's segment hits, merging any that overlap."""
    hit_positions = np.concatenate([positions for positions, _ in hits])
    item_starts = np.concatenate([positions - start for positions, start in hits])
    text_indices = np.searchsorted(offsets, hit_positions, "right") - 1
    starts = np.maximum(item_starts - max_edits, offsets[text_indices])
    order = np.argsort(starts)
    ends = np.maximum.accumulate(
        np.minimum(item_starts + pattern_length + max_edits, offsets[text_indices + 1])[
            order
        ]
    )
    first_indices = np.flatnonzero(np.append(True, starts[order][1:] >= ends[:-1]))
    last_indices = np.append(first_indices[1:], len(order)) - 1
    return zip(
        text_indices[order[first_indices]].tolist(),
        starts[order[first_indices]].tolist(),
        ends[last_indices].tolist(),
    )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any substring of the text, and the first such match's end.

    One column of the distance matrix is stored as two bit vectors, marking its positive and negative vertical deltas.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
    return best
