"""Interfaces that every model family implements for cross-validation and model selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple, Protocol

from yieldcast.operators.folds import Fold, Split

# Random seeds for the final ensemble, ordered by model number.
ENSEMBLE_SEEDS = (8, 168, 88, 888, 2022)


class FitRequest(NamedTuple):
    """The learner, fold and features for fitting a single model."""

    learner: Learner
    fold: Fold
    features: Sequence[str]


class Tree(NamedTuple):
    """A boosted tree's nodes, per-feature gain shares, and the RMSE after its boosting round."""

    nodes: Sequence[tuple]
    gains: Sequence[float]
    train_rmse: float
    val_rmse: float | None


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its metrics. Rounds, curves and gains apply only to boosted trees."""

    model: Any
    n_train: int
    n_val: int
    label_std: float | None
    train_rmse: float | None
    val_rmse: float | None
    best_round: int | None = None
    train_curve: Sequence[float] = ()
    val_curve: Sequence[float] = ()
    gain_shares: Mapping[str, float] = field(default_factory=dict)


class Trainer(Protocol):
    """Fits multiple models on a data split that is prepared only once."""

    def fit(self, requests: Sequence[FitRequest]) -> list[FitResult]:
        """Fit one model per request, in order. Search-only model families do not implement this."""

    def score(self, requests: Sequence[FitRequest]) -> list[float]:
        """Return only each model's validation RMSE, which is all that a search needs."""


class Learner(Protocol):
    """The hyperparameters of a model family."""

    def trainer(self, split: Split, columns: Sequence[str], target: str) -> Trainer:
        """Prepare the labelled rows for training on any subset of ``columns``."""


def find_early_stopping_rounds(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best round and the last round run, both 1-based.

    Training stops after ``patience`` rounds without improvement. Ties go to the earliest round.
    """
    best_round = 1
    for round_no, error in enumerate(errors, 1):
        if error < errors[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, len(errors)
