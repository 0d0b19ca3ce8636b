"""Convert texts to word shingle sets and compute exact Jaccard similarities for a bounded number of sets."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferrybook.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    run_starts,
)
from ferrybook.llm.words import tokenize_whitespace, window_hashes

_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity with shingle size ``words``. Two texts match if they score at least ``percent`` percent.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size forms
    a single shingle. Shingles are stored as 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the offsets of these sets."""
        tokens = tokenize_whitespace(pc.ascii_lower(texts))
        widths = np.minimum(tokens.lengths, self.words)
        counts = np.where(widths > 0, tokens.lengths - widths + 1, 0)
        shingles = window_hashes(
            tokens.hashes(),
            concat_ranges(tokens.offsets[:-1], counts),
            np.repeat(widths, counts),
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_starts(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def linked_pairs(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index pairs of the non-empty sets that meet the threshold, and their similarities.

        Intersection sizes come from multiplying the incidence matrix by its transpose, in chunks of columns.
        """
        sizes = np.diff(offsets)
        order = np.argsort(shingles)
        is_first = run_starts(shingles[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = get_parent_indices(offsets)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1

        intersections = np.zeros((len(sizes), len(sizes)))
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(columns // _COLUMNS_PER_PRODUCT)), len(columns)]
        ):
            incidence = np.zeros(
                (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] - columns[start]] = 1
            intersections += incidence @ incidence.T
        unions = sizes[:, None] + sizes - intersections
        pair_indices = np.nonzero(
            np.triu(100 * intersections >= self.percent * unions, 1)
        )
        return *pair_indices, intersections[pair_indices] / unions[pair_indices]
