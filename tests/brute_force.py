"""Brute-force reference implementations of the models, using pandas and numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd

from tests.support import read_input, rmse

REPORTED_FEATURES = [
    "capacity",
    "angle",
    "irradiance",
    "irradiance_m",
    "temp_avg",
    "temp_m",
]


def load_labelled_rows(input_dir: str) -> pd.DataFrame:
    df = read_input(input_dir, "panel_train").dropna(subset="generation")
    return df.sort_values("row_id", ignore_index=True)


def expanding_window_folds(
    df: pd.DataFrame, dates_per_fold: int = 112
) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """Yield the training and validation sets of three expanding-window folds."""
    dates = sorted(set(df.obs_date))[-3 * dates_per_fold :]
    for start in range(0, len(dates), dates_per_fold):
        val_dates = dates[start : start + dates_per_fold]
        yield df[df.obs_date < val_dates[0]], df[df.obs_date.isin(val_dates)]


def mean_baseline_errors(df: pd.DataFrame) -> list[pd.Series]:
    """Return the per-fold errors of a baseline that predicts the training mean."""
    return [
        val.generation - train.generation.mean()
        for train, val in expanding_window_folds(df)
    ]


def ridge(
    train: pd.DataFrame, features: Sequence[str] = REPORTED_FEATURES, alpha: float = 20
) -> Callable[[pd.DataFrame], pd.Series]:
    """Fit ridge regression by least squares on standardised features augmented with penalty rows."""
    masked_features = np.ma.masked_invalid(train[features].to_numpy(float))
    mean = masked_features.mean(axis=0).filled(np.nan)
    std = np.where(masked_features.ptp(axis=0) > 0, masked_features.std(axis=0), 1)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        scaled = np.nan_to_num((df[features].to_numpy(float) - mean) / std)
        return np.column_stack([scaled, np.ones(len(df))])

    penalty = np.sqrt(alpha) * np.eye(len(features), len(features) + 1)
    labels = np.concatenate([train.generation, np.zeros(len(features))])
    weights = np.linalg.lstsq(np.vstack([build_design_matrix(train), penalty]), labels)[
        0
    ]
    return lambda df: pd.Series(build_design_matrix(df) @ weights, df.index)


def ridge_fold_rmses(
    folds: Sequence[tuple[pd.DataFrame, pd.DataFrame]],
    features: Sequence[str] = REPORTED_FEATURES,
    alpha: float = 20,
) -> list[float]:
    return [
        rmse(ridge(train, features, alpha)(val) - val.generation)
        for train, val in folds
    ]


def forward_select(
    candidates: Sequence[str], score_fn: Callable[[list[str]], float]
) -> dict[str, float]:
    """Run forward selection and return the chosen features in order, with the score at each step."""
    selected: dict[str, float] = {}
    while remaining := [name for name in sorted(candidates) if name not in selected]:
        scores = {name: score_fn([*selected, name]) for name in remaining}
        best = next(
            name
            for name in remaining
            if scores[name] <= min(scores.values()) * (1 + 1e-9)
        )
        if selected and scores[best] * (1 + 1e-9) >= min(selected.values()):
            break
        selected[best] = scores[best]
    return selected


def predict_row(nodes: pd.DataFrame, row: dict) -> float:
    """Return a stored tree ensemble's prediction for a single row."""
    total = 0.0
    for _, tree in nodes.groupby("tree_no"):
        nodes_by_id = {node.node_no: node for node in tree.itertuples()}
        node_id = 1
        while node_id in nodes_by_id and nodes_by_id[node_id].feature is not None:
            node, value = nodes_by_id[node_id], row.get(nodes_by_id[node_id].feature)
            is_number = isinstance(value, (int, float)) and not np.isnan(value)
            node_id = 2 * node_id + (
                not (value <= node.threshold if is_number else node.missing_left)
            )
        total += nodes_by_id[node_id].leaf_value if node_id in nodes_by_id else 0
    return total
