"""Vectorised Smith-Waterman local alignment of one word sequence against many passages."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

MATCH, MISMATCH, GAP = 2, -1, -1

# Cells are packed as ``score * _SCALE + start``, so taking a maximum also propagates the start.
_SCALE = 1 << 32


class Alignments(NamedTuple):
    """The best score for each passage, with the indices of its first and last aligned words."""

    scores: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def score_upper_bounds(query: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return an upper bound on each passage's ``align`` score, at the cost of one matrix row.

    The bound is the maximum subarray score when any word present in the query counts as a match.
    """
    in_query = (
        pd.Series(passages.ravel()).isin(query).to_numpy().reshape(passages.shape)
    )
    prefix_sums = np.where(in_query, MATCH, max(MISMATCH, GAP)).cumsum(axis=1)
    return (prefix_sums - np.minimum.accumulate(prefix_sums, axis=1).clip(max=0)).max(
        axis=1
    )


def align(query: np.ndarray, passages: np.ndarray) -> Alignments:
    """Align ``query`` with every row of ``passages``, breaking ties by earliest end position.

    Only one row of the scoring matrix is stored. With a linear gap penalty, gaps along that row
    reduce to a running maximum, so each query word takes a few array operations for all passages.
    """
    n_passages, width = passages.shape
    positions = np.arange(width + 1)
    passage_idx = np.arange(n_passages)
    gap_penalties = positions * GAP * _SCALE
    row = np.tile(positions, (n_passages, 1))
    best = np.zeros(n_passages, np.int64)
    ends = np.zeros(n_passages, np.int64)
    for word in query:
        diagonal = row[:, :-1] + np.where(
            passages == word, MATCH * _SCALE, MISMATCH * _SCALE
        )
        row = np.maximum(row + GAP * _SCALE, positions)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        max_idx = (row // _SCALE).argmax(axis=1)
        gains = row[passage_idx, max_idx] // _SCALE - best // _SCALE
        is_tighter = (max_idx == ends) & (row[passage_idx, max_idx] > best)
        is_better = (gains > 0) | ((gains == 0) & (max_idx < ends)) | is_tighter
        best = np.where(is_better, row[passage_idx, max_idx], best)
        ends = np.where(is_better, max_idx, ends)
    return Alignments(best // _SCALE, best % _SCALE, ends - 1)
