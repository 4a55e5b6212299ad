"""Tests that scalers match their mathematical definitions on edge-case columns."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    to_pandas_df,
    read_input,
    reports,
    to_sorted_tuples,
    write_inputs,
)
from yieldcast.errors import SchemaError
from yieldcast.operators.scaling import scale_by_fold
from yieldcast.plans import scaling
from yieldcast.sources.schemas import PANEL_NUMERIC_COLUMNS

NORMAL = NormalDist()


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    """Write inputs with constant, all-null, initially null, drifting and mostly zero columns."""
    rng = np.random.default_rng(2)
    panel = reports(
        {1: range(360), 2: range(10, 360)},
        lat=lambda *_: 0.1,
        angle=lambda _, offset: offset % 5 if offset > 100 else None,
        irradiance=lambda *_: max(round(rng.normal(), 1), 0.0),
        irradiance_m=lambda _, offset: offset + rng.lognormal(3),
        temp_avg=lambda *_: rng.choice([np.nan, np.inf, -3.5, 2, 2, 2, 9]),
        temp_m=lambda *_: rng.normal(1e4),
    )
    return write_inputs(
        tmp_path_factory.mktemp("odd"), panel_train=panel, panel_test=[]
    )


def iter_fold_columns(inputs: str, scaled_df):
    """Yield (sorted training values, all non-null values, their scores) per fold and column."""
    panel = read_input(inputs, "panel_train").set_index("row_id")
    actual = to_pandas_df(scaled_df).set_index(["fold_no", "row_id"])
    for fold_no, (train, val) in enumerate(brute_force.expanding_window_folds(panel)):
        rows = pd.concat([train, val])
        assert sorted(actual.loc[fold_no].index) == sorted(rows.index)
        for name in PANEL_NUMERIC_COLUMNS:
            train_values = np.sort(train[name].dropna())
            scores = actual.loc[fold_no].loc[rows.index, name]
            has_score = rows[name].notna() & (len(train_values) > 0)
            assert (scores[~has_score] == 0).all()
            if len(train_values):
                yield train_values, rows[name][has_score].to_numpy(), scores[
                    has_score
                ].to_numpy()


def interpolate_quantile_level(knots: np.ndarray, x: float) -> float:
    if x <= knots[0] or x >= knots[-1]:
        return float(x > knots[0])
    if len(matching_indices := np.flatnonzero(knots == x)):
        return matching_indices.mean() / 499
    lower_idx = np.flatnonzero(knots < x)[-1]
    return (
        lower_idx + (x - knots[lower_idx]) / (knots[lower_idx + 1] - knots[lower_idx])
    ) / 499


def test_exact_quantile_scores(spark, odd, as_on_a_cluster):
    for train_values, values, scores in iter_fold_columns(
        odd, scaling.scale_quantile_normal(spark, odd)
    ):
        knots = np.interp(
            np.arange(500) * (len(train_values) - 1) / 499,
            range(len(train_values)),
            train_values,
        )
        levels = np.clip(
            [interpolate_quantile_level(knots, x) for x in values], 1e-7, 1 - 1e-7
        )
        np.testing.assert_allclose(scores, [*map(NORMAL.inv_cdf, levels)], atol=1e-7)


def test_approx_quantile_scores_are_monotonic_and_within_tolerance(spark, small):
    for train_values, values, scores in iter_fold_columns(
        small, scaling.scale_quantile_approx(spark, small)
    ):
        levels = np.array([*map(NORMAL.cdf, scores)])
        tolerance = 0.005 + 1 / len(train_values)
        assert (
            levels
            >= np.searchsorted(train_values, values, "left") / len(train_values)
            - tolerance
        ).all()
        assert (
            levels
            <= np.searchsorted(train_values, values, "right") / len(train_values)
            + tolerance
        ).all()
        assert (np.diff(scores[np.argsort(values)]) >= 0).all()
        assert np.abs(scores).max() <= 5.2


def test_saved_scalers_apply_without_training_panel(spark, odd, tmp_path, out, store):
    scaling.scale_standard(spark, odd, out, columns=["lat"])
    test_inputs = write_inputs(
        tmp_path, panel_test=[{"row_id": 7, "lat": 2.1, "angle": 30.0}]
    )

    scaled_df = scaling.scale_test_with_saved(spark, test_inputs, out)
    assert to_sorted_tuples(scaled_df, "fold_no", "lat", "angle") == [
        (fold_no, 2, 30) for fold_no in range(3)
    ]
    with pytest.raises(SchemaError, match="lat"):
        scale_by_fold(scaled_df.drop("lat"), store.document("standard_scalers").read())
