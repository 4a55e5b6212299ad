"""Ridge regression from per-segment moments.

A single scan is enough to fit every fold, penalty and feature subset and to compute their training
and validation errors. ``LinearRegression`` would scan the data twice for each combination.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldcast.functions.numeric import constant_at, quoted
from yieldcast.models.base import FitResult, FitRequest
from yieldcast.models.moments import Moments, segment_moments
from yieldcast.operators.folds import Fold, Split
from yieldcast.settings import setting
from yieldcast.sources.schemas import require_columns


@setting
class RidgeModel:
    """Scaling parameters and scaled-feature weights. ``intercept`` is None if fitted on no rows."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    divisors: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float | None

    @staticmethod
    def predict_chosen(
        models: Sequence[RidgeModel], choice: str, inputs: Mapping[str, Column]
    ) -> Column:
        """Predict each row with ``models[choice]``, or null if no model matches."""
        prediction = F.expr(constant_at((model.intercept for model in models), choice))
        for i, name in enumerate(models[0].features):
            mean = F.expr(constant_at((model.means[i] for model in models), choice))
            slope = F.expr(
                constant_at(
                    (model.weights[i] / model.divisors[i] for model in models), choice
                )
            )
            prediction += F.coalesce((inputs[name] - mean) * slope, F.lit(0.0))
        return prediction


@setting
class Ridge:
    """Least squares with an L2 penalty of strength ``alpha`` and an unpenalised intercept.

    Missing values are imputed with the feature's training mean. With ``standardize``, features are
    also divided by their training standard deviation so that they are penalised equally.
    """

    alpha: float = 20.0
    standardize: bool = True

    def __post_init__(self) -> None:
        if self.alpha <= 0:
            raise ValueError("the ridge penalty must be positive")

    def trainer(
        self, split: Split, columns: Sequence[str], target: str
    ) -> RidgeTrainer:
        """Compute the labelled rows' moments in one scan and return a trainer that reuses them."""
        require_columns(split.rows, [*columns, target], "the training table")
        labelled_df = split.rows.where(f"{quoted(target)} IS NOT NULL")
        return RidgeTrainer(segment_moments(labelled_df, [*columns, target]), columns)


class RidgeTrainer:
    """Fits ridge models from precomputed moments whose last column is the label."""

    def __init__(self, segments: Mapping[int, Moments], columns: Sequence[str]):
        self._segments = segments
        self._positions = {name: i for i, name in enumerate(columns)}
        self._folds: dict[Fold, tuple[Moments, Moments]] = {}

    def fit(self, requests: Sequence[FitRequest]) -> list[FitResult]:
        return [self._fit(*request) for request in requests]

    def score(self, requests: Sequence[FitRequest]) -> list[float]:
        return [fit.val_rmse for fit in self.fit(requests)]

    def _fold_moments(self, fold: Fold) -> tuple[Moments, Moments]:
        """Return the fold's training and validation moments, both centred on the training means."""
        if fold not in self._folds:
            empty_moments = Moments.of(np.empty((0, len(self._positions) + 1)))
            train, val = (
                sum(
                    (self._segments[s] for s in segments if s in self._segments),
                    empty_moments,
                )
                for segments in (fold.train, fold.val)
            )
            self._folds[fold] = train, val.around(train.centre)
        return self._folds[fold]

    def _fit(self, settings: Ridge, fold: Fold, features: Sequence[str]) -> FitResult:
        train, val = self._fold_moments(fold)
        indices = [self._positions[name] for name in features]
        submatrix_index = np.ix_([*indices, -1], [*indices, -1])
        products = train.products[submatrix_index]
        stds = np.sqrt(
            products.diagonal().clip(0) / np.maximum(train.counts[[*indices, -1]], 1)
        )
        has_variance = (train.low[indices] < train.high[indices]) & (stds[:-1] > 0)
        divisors = np.where(has_variance & settings.standardize, stds[:-1], 1.0)

        gram = products[:-1, :-1] / np.outer(divisors, divisors)
        penalised_gram = gram + settings.alpha * np.eye(len(indices))
        weights = np.linalg.solve(penalised_gram, products[:-1, -1] / divisors)
        residual_coefs = np.append(weights / divisors, -1)
        n_train = round(train.counts[-1])
        n_val = round(val.counts[-1])

        def rmse(moments: Moments, n: int) -> float | None:
            sse = residual_coefs @ moments.products[submatrix_index] @ residual_coefs
            return math.sqrt(max(sse, 0) / n) if n and n_train else None

        model = RidgeModel(
            features=tuple(features),
            means=tuple(train.centre[indices].tolist()),
            divisors=tuple(divisors.tolist()),
            weights=tuple(weights.tolist()),
            intercept=float(train.centre[-1]) if n_train else None,
        )
        label_std = float(stds[-1]) if n_train else None
        return FitResult(
            model, n_train, n_val, label_std, rmse(train, n_train), rmse(val, n_val)
        )
