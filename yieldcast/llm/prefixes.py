"""The adaptive prefix filter of Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012).

Given a global shingle order, two sets with an overlap of ``o`` shingles share at least ``m`` among
the first ``size - o + m`` of each. A cost estimate selects ``m`` (``matches``) for each set, and a
pair is verified only if its prefix overlap reaches the smaller of the two values.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from yieldcast.llm.words import (
    RaggedArray,
    lengths_to_offsets,
    ranges,
    ragged_from_arrow,
)
from yieldcast.settings import setting

_SHINGLES_PER_PRODUCT = 4_096


@setting
class Similarity:
    """Settings for the set similarity join.

    Two documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. ``max_matches`` and ``tile_shingles`` affect performance, not results.
    """

    shingle_words: int = 5
    percent: int = 75
    max_matches: int = 16
    tile_shingles: int = 65_536

    def __post_init__(self) -> None:
        if self.percent > 100 or min(vars(self).values()) < 1:
            raise ValueError(
                f"percent must be from 1 to 100, and the others positive: {self}"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, regardless of the other set's size."""
        return -(-self.percent * sizes // 100)

    def overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the overlap required for a match between sets of the given sizes."""
        return -(-self.percent * (sizes + other_sizes) // (100 + self.percent))


class Tile(NamedTuple):
    """A bounded batch of shingle sets that are likely to be similar."""

    nodes: np.ndarray
    sizes: np.ndarray
    matches: np.ndarray
    shared: RaggedArray

    @classmethod
    def of(cls, members: pa.ListScalar) -> Tile:
        *scalar_columns, shared = members.values.flatten()
        return cls(
            *(column.to_numpy() for column in scalar_columns), ragged_from_arrow(shared)
        )

    def prefixes(self, overlaps: np.ndarray) -> RaggedArray:
        """Return each prefix's shared shingles, or none if the set cannot reach its overlap."""
        slack = self.shared.lengths - overlaps
        return _take_prefixes(
            self.shared, np.where(slack >= 0, slack + self.matches, 0)
        )


def choose_match_counts(
    sizes: np.ndarray, frequencies: RaggedArray, config: Similarity
) -> np.ndarray:
    """Choose the lowest-cost required prefix overlap for each set, or 0 if it cannot match.

    Probing a prefix costs the total length of its posting lists. A candidate must appear in ``m``
    lists, so there is at most one per ``m`` postings, and verifying each costs the size of the set.
    Prefixes therefore extend over rare shingles but stop before frequent ones such as boilerplate.
    """
    posting_offsets = lengths_to_offsets(frequencies.values - 1)
    overlap = config.least_overlap(sizes)[:, None]
    matches = np.arange(1, config.max_matches + 1)
    starts = frequencies.offsets[:-1, None]
    n_shared = frequencies.lengths[:, None]
    ends = starts + np.clip(n_shared - overlap + matches, 0, n_shared)
    n_postings = posting_offsets[ends] - posting_offsets[starts]
    cost = np.where(
        matches <= overlap, n_postings + sizes[:, None] * (n_postings / matches), np.inf
    )
    return np.where(frequencies.lengths > 0, matches[cost.argmin(axis=1)], 0)


def compute_anchors(
    shared: RaggedArray, frequencies: RaggedArray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return a frequency-weighted MinHash of each prefix, which near-duplicates tend to share."""
    prefixes = _take_prefixes(shared, prefix_lengths)
    weights = _take_prefixes(frequencies, prefix_lengths).values
    weighted_hashes = -np.log((prefixes.values % 2**32 + 0.5) / 2**32) / weights
    min_indices = np.lexsort((weighted_hashes, prefixes.owners()))[
        prefixes.offsets[:-1][prefix_lengths > 0]
    ]
    anchors = np.zeros(len(prefix_lengths), np.int64)
    anchors[prefix_lengths > 0] = prefixes.values[min_indices]
    return anchors


def postings(tile: Tile, config: Similarity) -> dict[str, np.ndarray]:
    """Return a tile's distinct prefix shingles, each with the minimum ``matches`` among its sets.

    The smaller set of a pair has a tighter overlap bound and therefore a shorter prefix. Only the
    shingles in that shorter prefix are flagged as ``indexed``.
    """
    probe_prefixes = tile.prefixes(config.least_overlap(tile.sizes))
    shingles, inverse = np.unique(probe_prefixes.values, return_inverse=True)
    matches = np.full(len(shingles), config.max_matches)
    np.minimum.at(matches, inverse, np.repeat(tile.matches, probe_prefixes.lengths))
    index_prefixes = tile.prefixes(config.overlap(tile.sizes, tile.sizes))
    is_indexed = np.zeros(len(shingles), bool)
    is_indexed[np.searchsorted(shingles, index_prefixes.values)] = True
    return {"shingle": shingles, "matches": matches, "indexed": is_indexed}


def links(left: Tile, right: Tile, config: Similarity) -> tuple[np.ndarray, ...]:
    """Return the node IDs and Jaccard similarity of every matching pair between two tiles."""
    min_overlap = config.overlap(left.sizes[:, None], right.sizes)
    is_candidate = (
        np.minimum(left.shared.lengths[:, None], right.shared.lengths) >= min_overlap
    )
    is_candidate &= left.nodes[:, None] != right.nodes
    prefixes = (
        tile.prefixes(config.least_overlap(tile.sizes)) for tile in (left, right)
    )
    is_candidate &= _intersection_sizes(*prefixes) >= np.minimum(
        left.matches[:, None], right.matches
    )
    overlap = _intersection_sizes(
        _take_prefixes(left.shared, left.shared.lengths * is_candidate.any(axis=1)),
        _take_prefixes(right.shared, right.shared.lengths * is_candidate.any(axis=0)),
    )
    i, j = np.nonzero(is_candidate & (overlap >= min_overlap))
    union = left.sizes[i] + right.sizes[j] - overlap[i, j]
    return left.nodes[i], right.nodes[j], overlap[i, j] / union


def _take_prefixes(sequences: RaggedArray, lengths: np.ndarray) -> RaggedArray:
    indices = ranges(sequences.offsets[:-1], lengths)
    return RaggedArray(sequences.values[indices.values], indices.offsets)


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes between ``left`` and ``right`` as a matrix product."""
    values, inverse = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    sides = inverse[: len(left.values)], inverse[len(left.values) :]
    in_both = np.logical_and(
        *(np.bincount(side, minlength=len(values)) for side in sides)
    )
    columns = np.where(in_both, np.cumsum(in_both) - 1, -1)
    n_columns = in_both.sum()

    def build_incidence_matrix(
        sets: RaggedArray, indices: np.ndarray, width: int
    ) -> np.ndarray:
        in_bounds = (indices >= 0) & (indices < width)
        matrix = np.zeros((len(sets.lengths), width), np.float32)
        matrix[sets.owners()[in_bounds], indices[in_bounds]] = 1
        return matrix

    counts = np.zeros((len(left.lengths), len(right.lengths)))
    for start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, n_columns - start)
        left_matrix = build_incidence_matrix(left, columns[sides[0]] - start, width)
        counts += (
            left_matrix
            @ build_incidence_matrix(right, columns[sides[1]] - start, width).T
        )
    return counts
