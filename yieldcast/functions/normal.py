"""Normal score transform, computed on Arrow batches because Spark has no inverse normal CDF."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np

MIN_QUANTILE_LEVEL = 1e-7


def normal_scores(values: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Map values to standard normal scores using ``quantiles`` at evenly spaced levels.

    Levels are linearly interpolated between quantiles. A value tied with several quantiles gets the
    midpoint of their levels. Levels are clipped away from 0 and 1, bounding scores at about +/-5.2.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    last_idx = len(quantiles) - 1
    left_idx = np.searchsorted(quantiles, distinct, side="left")
    right_idx = np.searchsorted(quantiles, distinct, side="right")
    interpolated = np.interp(distinct, quantiles, np.arange(last_idx + 1))
    levels = (
        np.where(left_idx < right_idx, (left_idx + right_idx - 1) / 2, interpolated)
        / last_idx
    )
    levels[distinct >= quantiles[last_idx]] = 1
    levels[distinct <= quantiles[0]] = 0
    levels = levels.clip(MIN_QUANTILE_LEVEL, 1 - MIN_QUANTILE_LEVEL)
    return np.fromiter(map(NormalDist().inv_cdf, levels.tolist()), float)[inverse]
