"""Tests for prepared-panel audits, selection and forecasts, using pandas and holdout data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import expanding_window_folds
from tests.support import read_input, run_sql_spec, to_sorted_tuples
from yieldcast.operators.drift import compute_drift
from yieldcast.plans.drift import train_test_drift


@pytest.fixture(scope="module")
def panel(small) -> pd.DataFrame:
    return run_sql_spec(small, "impute_panel").sort_values(
        ["obs_date", "row_id"], ignore_index=True
    )


@pytest.fixture(scope="module")
def subsets(small, panel) -> dict[str, pd.DataFrame]:
    train = panel.query("data_split == 'train'").dropna(subset="generation")
    test_months = {date.month for date in read_input(small, "panel_test").obs_date}
    return {
        "all": train,
        "season": train[[date.month in test_months for date in train.obs_date]],
        "recency": train[train.obs_date.isin(sorted(set(train.obs_date))[-112:])],
    }


def test_drift_distance_is_null_when_either_sample_has_no_values(spark):
    df = spark.range(4).selectExpr("id AS x", "double(NULL) AS y")
    drift_df = compute_drift(df, {"low": df.x < 2, "none": df.x < 0}, df, ["x", "y"])
    assert to_sorted_tuples(drift_df) == [
        ("low", "x", 2, 4, 0, 0, 0.5),
        ("low", "y", 0, 0, 100, 100, None),
        ("none", "x", 0, 4, None, 0, None),
        ("none", "y", 0, 0, None, 100, None),
    ]
