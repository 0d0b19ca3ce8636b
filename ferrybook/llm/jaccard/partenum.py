"""PartEnum signatures: any two sets that meet the similarity threshold share at least one signature.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Set sizes are grouped into power-of-two
bands, and a set emits signatures for every band that could contain a similar set of equal or greater size. Within a
band, similar sets differ in at most k shingles. The hash domain is split into partitions of three cells. Each pair of
cells in a partition yields one signature, the hash of the set's shingles in those cells. At least two differences are
needed to change all three signatures.

There are more partitions than k differences can invalidate, so a set needs only a subset of its signatures. It
selects the densest (those covering the most shingles), which unrelated sets are least likely to share. All sets use
the same ordering, so the first signatures that two sets have in common are selected by both. Each set also selects
some redundant signatures, so similar sets share at least ``min_shared_signatures`` rather than just one. This filters
out texts that only quote the same passage.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrybook.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mix64,
)

_CELLS_PER_PARTITION = 3
# A set's signatures tolerate one extra difference for each multiple of this many allowed differences.
_DIFFERENCES_PER_SPARE = 4
# Allocate more partitions than the minimum so that even the largest sets in a band can skip empty signatures.
_HEADROOM_FACTOR = 1.25
_FULL = 63


def min_shared_signatures(size_col: str, threshold_pct: int) -> Column:
    """Return the minimum number of signatures that a set of size ``size_col`` shares with any similar set."""
    min_match_size = f"({size_col} * {threshold_pct} DIV 100)"
    return F.expr(
        f"{min_match_size} * {100 - threshold_pct} DIV {threshold_pct * _DIFFERENCES_PER_SPARE} + 1"
    )


def signatures_per_shingle(threshold_pct: int) -> float:
    """Estimate the number of signatures per shingle for a large set."""
    return 2.5 * (100 - threshold_pct) / threshold_pct


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of all sets and the set index of each signature. Empty sets have no signatures."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[nonempty_indices]
    first_band = _size_band(sizes)
    last_band = _size_band(sizes * 100 // threshold_pct)
    set_indices, sizes = (
        np.repeat(values, last_band - first_band + 1)
        for values in (nonempty_indices, sizes)
    )
    bands = concat_ranges(first_band, last_band - first_band + 1)

    max_sizes = (1 << bands) - 1
    num_partitions = np.ceil(
        _required_difference_count(max_sizes, max_sizes, threshold_pct)
        * _HEADROOM_FACTOR
        / 2
    ).astype(np.int64)
    cell_offsets = lengths_to_offsets(_CELLS_PER_PARTITION * num_partitions)
    set_band_ids = get_parent_indices(cell_offsets)

    band_shingles = shingles[concat_ranges(offsets[set_indices], sizes)]
    cells = (band_shingles >> 32).astype(np.int64) * np.repeat(
        _CELLS_PER_PARTITION * num_partitions, sizes
    ) >> 32
    cell_counts = np.bincount(
        cells + np.repeat(cell_offsets[:-1], sizes), minlength=len(set_band_ids)
    )
    # Sets are sorted and cells are hash ranges, so each cell's shingles are contiguous.
    cell_sums = np.diff(
        np.append(np.uint64(0), np.cumsum(band_shingles))[
            lengths_to_offsets(cell_counts)
        ]
    )

    required_diffs = _required_difference_count(
        sizes, np.minimum(max_sizes, sizes * 100 // threshold_pct), threshold_pct
    )
    selected = _select_densest_signatures(
        np.minimum(_sum_other_cells(cell_counts), _FULL),
        set_band_ids,
        cell_offsets,
        required_diffs,
    )
    set_band_ids = set_band_ids[selected]
    cell_keys = (
        (selected - cell_offsets[set_band_ids]) << 6 | bands[set_band_ids]
    ).astype(np.uint64)
    return (
        mix64(_sum_other_cells(cell_sums)[selected] + mix64(cell_keys)),
        set_indices[set_band_ids],
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _required_difference_count(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the number of differences it must take to invalidate all of a set's selected signatures."""
    max_diffs = (sizes + other_sizes) * (100 - threshold_pct) // (100 + threshold_pct)
    return (
        max_diffs
        + 1
        + sizes * (100 - threshold_pct) // (threshold_pct * _DIFFERENCES_PER_SPARE)
    )


def _sum_other_cells(values: np.ndarray) -> np.ndarray:
    """For each cell, sum the other cells in its partition."""
    return (
        np.repeat(
            sum(
                values[cell::_CELLS_PER_PARTITION]
                for cell in range(_CELLS_PER_PARTITION)
            ),
            _CELLS_PER_PARTITION,
        )
        - values
    )


def _select_densest_signatures(
    density: np.ndarray,
    set_band_ids: np.ndarray,
    offsets: np.ndarray,
    required_diffs: np.ndarray,
) -> np.ndarray:
    """Return the indices of the densest signatures for each (set, band) pair.

    Enough are selected that invalidating them all takes ``required_diffs`` differences. Invalidating a partition's
    first signature takes one difference, which may also invalidate the second. The last requires another difference.
    """
    sort_keys = (_FULL - density) * _CELLS_PER_PARTITION + np.arange(
        len(density)
    ) % _CELLS_PER_PARTITION
    keys_by_cell = [
        sort_keys[cell::_CELLS_PER_PARTITION] for cell in range(_CELLS_PER_PARTITION)
    ]
    min_keys, max_keys = (
        np.repeat(ufunc.reduce(keys_by_cell), _CELLS_PER_PARTITION)
        for ufunc in (np.minimum, np.maximum)
    )
    order = np.argsort(set_band_ids * (_FULL + 1) + _FULL - density, kind="stable")
    cumulative_diffs = lengths_to_offsets(
        ((sort_keys == min_keys) | (sort_keys == max_keys))[order]
    )
    return order[
        cumulative_diffs[:-1] - cumulative_diffs[offsets[:-1]][set_band_ids]
        < required_diffs[set_band_ids]
    ]
