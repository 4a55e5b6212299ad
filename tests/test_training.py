"""Tests for training jobs: holdout accuracy and saved artifacts."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import mean_baseline_errors, expanding_window_folds
from tests.support import to_pandas_df, rmse, run_sql_spec, to_sorted_tuples
from yieldcast.models.boosting import Boosting
from yieldcast.models.ensemble import Ensemble
from yieldcast.plans import imputers, preparation


def get_experiment_dir(store, exp_id: str):
    return store.within("experiments").within(exp_id)


def mean_baseline_score(pdf: pd.DataFrame) -> float:
    """Return the average RMSE of a baseline that predicts each fold's training mean."""
    return np.mean([rmse(errors) for errors in mean_baseline_errors(pdf)])


def test_trained_imputers_beat_mean_baseline_and_impute_panel(spark, small, out, store):
    sort_keys = ["data_split", "row_id"]
    filled_pdf = run_sql_spec(small, "station_filled_panel").sort_values(sort_keys)
    train_pdf = filled_pdf.query("data_split == 'train' and cluster_name == 'S'")
    actual_pdf = to_pandas_df(imputers.train_imputers(spark, small, out), *sort_keys)
    config = preparation.Imputation(use_trained=True)
    imputed_df = preparation.impute_panel(spark, small, out, imputation=config)
    north_pdf = to_pandas_df(imputed_df.where("cluster_name = 'N'"), *sort_keys)

    for sensor in ("temp_m", "irradiance_m"):
        measured = actual_pdf[f"{sensor}_measured"]
        np.testing.assert_allclose(
            measured, filled_pdf.query("cluster_name == 'N'")[sensor]
        )
        assert actual_pdf[sensor].notna().all()
        baseline_rmse = rmse(measured.dropna() - train_pdf[sensor].mean())
        assert rmse((actual_pdf[sensor] - measured).dropna()) < 0.9 * baseline_rmse
        np.testing.assert_allclose(north_pdf[sensor], actual_pdf[sensor])

        exp_dir = get_experiment_dir(store, preparation.imputer_id(sensor))
        curve = to_pandas_df(exp_dir.table("length_search").read())
        (best_round,) = curve.round_no[curve.is_best]
        assert len(curve) == best_round + Boosting().patience
        tree_counts = [
            model.nodes.tree_no.nunique()
            for model in Ensemble.load(exp_dir, "whole").models
        ]
        assert tree_counts == [best_round * 10 // 6] * 5
