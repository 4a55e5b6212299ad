"""Tests for tree inference against a reference traversal, and boosting on synthetic data."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests import brute_force
from tests.support import to_pandas_df, reports, rmse, table, write_inputs
from yieldcast.errors import DataError
from yieldcast.models.base import find_early_stopping_rounds
from yieldcast.models.boosting import Boosting
from yieldcast.models.ensemble import Ensemble, with_prediction
from yieldcast.models.forest import NODE_COLUMNS, Forest, load_forests
from yieldcast.models.validation import cross_validate
from yieldcast.operators.encoding import mark_unordered
from yieldcast.operators.folds import Fold, Split, TimeFolds
from yieldcast.operators.scaling import Scaling
from yieldcast.session import create_small_dataframe
from yieldcast.sources import Inputs

FEATURES = ["irradiance", "temp_m", "angle", "temp_avg"]


def make_random_nodes(rng: np.random.Generator, depth: int) -> pd.DataFrame:
    """Generate trees with missing nodes, early leaves, and splits on string and unknown columns."""
    features = ["a", "a", "b", "b", "text", "unknown", None]
    nodes = [
        (
            tree_no,
            node_no,
            rng.choice(features) if node_no < 2**depth else None,
            float(rng.choice([-1, 0, 1, np.inf])),
            rng.random() < 0.5,
            rng.normal(),
        )
        for tree_no in range(12)
        for node_no in range(1, 2 ** (depth + 1))
        if rng.random() < 0.95
    ]
    return pd.DataFrame(nodes, columns=NODE_COLUMNS)


def test_predictions_match_reference_traversal(spark):
    rng = np.random.default_rng(8)
    models = [make_random_nodes(rng, depth) for depth in (0, 3, 7)]
    values = [None, -2, -1, 0, 1, 2]
    rows = [(a, b, "1") for a in values for b in values]
    df = create_small_dataframe(spark, rows, "a double, b long, text string")
    mean_prediction = Forest.average([Forest(nodes) for nodes in models]).predict(df)

    for row in df.withColumn("mean", mean_prediction).collect():
        predictions = [brute_force.predict_row(nodes, row.asDict()) for nodes in models]
        assert row.mean == pytest.approx(np.mean(predictions))


def test_loads_only_existing_models(spark):
    leaf = {"model_name": "y", "model_type": "fold", "tree_no": 0, "node_no": 1}
    nodes_df = table(
        spark, "model_trees", [leaf | {"model_no": model_no} for model_no in (0, 2, 3)]
    )
    assert list(load_forests(nodes_df, "y", "fold", [0, 1, 2])) == [0, 2]
    with pytest.raises(DataError, match="no such whole model"):
        load_forests(nodes_df, "y", "whole")


@pytest.mark.parametrize(
    ("errors", "best_and_last"),
    [
        ([3, 2, 1], (3, 3)),
        ([3, 1, 1, 1, 0], (2, 4)),
        ([3, 1, 2, 0, 5], (4, 5)),
        ([1], (1, 1)),
    ],
)
def test_early_stopping_patience_counts_from_first_best_round(errors, best_and_last):
    assert find_early_stopping_rounds(errors, patience=2) == best_and_last


@pytest.fixture(scope="module")
def split(spark, tmp_path_factory):
    """Build a split whose label depends only on irradiance, missing ``temp_m`` and noise."""
    rng = np.random.default_rng(9)
    panel = pd.DataFrame(
        reports(dict.fromkeys(range(10), range(90)), angle=lambda *_: 5.0)
    )
    panel["irradiance"] = rng.uniform(0, 25, len(panel))
    panel["temp_m"] = rng.choice([np.nan, -10, 0, 30], len(panel))
    noise = rng.normal(0, 20, len(panel))
    panel["generation"] = 20 * panel.irradiance + 150 * panel.temp_m.isna() + noise
    panel.loc[::50, "generation"] = np.inf
    input_dir = write_inputs(
        tmp_path_factory.mktemp("known"), panel_train=panel.to_dict("records")
    )
    return TimeFolds(1, 30).split(Inputs(spark, input_dir).table("panel_train"))


@pytest.mark.parametrize("scaling", [None, Scaling("quantile", ("irradiance",), 20)])
def test_reloaded_model_reproduces_training_metrics(split, store, scaling):
    cv_result = cross_validate(split, Boosting(), FEATURES, "generation", scaling)
    (fit,) = cv_result.fits
    cv_result.ensemble.save(store, "generation", "fold")
    pdf = to_pandas_df(
        split.rows.withColumn("pred", Ensemble.load(store, "fold").mean(split.rows))
    )
    errors = (pdf.pred - pdf.generation).dropna().groupby(pdf.val_fold)

    assert errors.size().tolist() == [fit.n_train, fit.n_val]
    assert errors.agg(rmse).tolist() == pytest.approx([fit.train_rmse, fit.val_rmse])
    assert fit.val_rmse < 0.25 * fit.label_std
    expected_shares = {"irradiance": 0.83, "temp_m": 0.17, "angle": 0, "temp_avg": 0}
    assert fit.gain_shares == pytest.approx(expected_shares, abs=0.06)


def test_boosting_stops_early_when_validation_stops_improving(split):
    overfit_config = Boosting(
        1.0, max_depth=5, min_leaf_rows=1, round_limit=500, patience=2
    )
    original_fit = RandomForestRegressor.fit
    with mock.patch.object(
        RandomForestRegressor, "fit", autospec=True, side_effect=original_fit
    ) as spy:
        (fit,) = cross_validate(split, overfit_config, FEATURES, "generation").fits
    assert spy.call_count == len(fit.val_curve)
    assert len(fit.val_curve) == len(fit.train_curve) == fit.best_round + 2 < 20
    assert fit.val_rmse == min(fit.val_curve)
    assert fit.model.nodes.tree_no.nunique() == fit.best_round


def test_boosting_depends_on_seed_not_partitioning(split):
    def get_val_curve(df, seed):
        config = Boosting(round_limit=2, seed=seed)
        cv_result = cross_validate(
            replace(split, rows=df), config, FEATURES, "generation"
        )
        return cv_result.fits[0].val_curve

    assert (
        get_val_curve(split.rows.repartition(7), 1)
        == get_val_curve(split.rows, 1)
        != get_val_curve(split.rows, 2)
    )


@pytest.fixture(scope="module")
def two_levels(spark):
    """Label every third code 110 and the rest 80, so no threshold on ``code`` separates them."""
    df = spark.range(1800).selectExpr(
        "id AS row_id",
        "int(id % 30) AS code",
        "id % 3 AS level",
        "IF(id % 3 = 0, 110, 80) AS y",
    )
    return Split.of(mark_unordered(df, ["code"]), df.row_id >= 1200, [Fold((0,), (1,))])


@pytest.mark.parametrize("feature", ["level", "code"])
def test_boosting_starts_from_mean_and_applies_learning_rate(two_levels, feature):
    config = Boosting(0.1, max_depth=1, row_fraction=1.0, round_limit=7)
    (fit,) = cross_validate(two_levels, config, [feature], "y").fits
    assert fit.val_curve == pytest.approx([200**0.5 * 0.9**n for n in range(1, 8)])


def test_saved_categorical_split_treats_unseen_categories_as_null(
    spark, two_levels, store
):
    config = Boosting(1.0, max_depth=1, round_limit=1)
    cross_validate(two_levels, config, ["code"], "y").ensemble.save(store, "y", "fold")
    df = create_small_dataframe(
        spark, [(code,) for code in (*range(30), 99, None)], "code int"
    )
    *seen, unseen, missing = to_pandas_df(
        df.select(Ensemble.load(store, "fold").mean(df))
    ).iloc[:, 0]
    assert (
        seen == pytest.approx([110, 80, 80] * 10)
        and unseen == missing
        and missing in seen
    )


@pytest.mark.parametrize("n_codes, n_train", [(1500, 4500), (300, 300)])
def test_boosting_handles_high_cardinality_categories(spark, store, n_codes, n_train):
    df = spark.range(n_train + n_codes).selectExpr(
        "id AS row_id", f"int(id % {n_codes}) AS code", "IF(id % 3 = 0, 110, 80) AS y"
    )
    split = Split.of(
        mark_unordered(df, ["code"]), df.row_id >= n_train, [Fold((0,), (1,))]
    )
    config = Boosting(0.5, max_depth=1, row_fraction=1.0, round_limit=2)
    cv_result = cross_validate(split, config, ["code"], "y")
    assert cv_result.fits[0].val_curve == pytest.approx([200**0.5 / 2, 200**0.5 / 4])
    cv_result.ensemble.save(store, "y", "fold")
    df = create_small_dataframe(
        spark, [(code,) for code in (*range(n_codes), 9999, None)], "code int"
    )
    *seen, unseen, missing = to_pandas_df(
        df.select(Ensemble.load(store, "fold").mean(df))
    ).iloc[:, 0]
    assert (
        seen == pytest.approx([105, 82.5, 82.5] * (n_codes // 3)) and unseen == missing
    )


def test_models_exceeding_node_limit_are_scored_in_multiple_passes(spark, store):
    rng = np.random.default_rng(2)
    ensemble = Ensemble(
        ["a", "b"], [Forest(make_random_nodes(rng, depth)) for depth in (2, 3)]
    )
    ensemble.save(store, "y", "whole")
    df = spark.range(20).selectExpr("id", "id % 5 - 2 AS a", "id % 3 - 1 AS b")
    expected = to_pandas_df(df.select("id", ensemble.mean(df).alias("y")), "id").y
    with mock.patch("yieldcast.models.forest.MAX_NODES", 130):
        with pytest.raises(DataError, match="one pass"):
            ensemble.mean(df)
        for slices in (ensemble.slices(), Ensemble.load_slices(store, "whole")):
            np.testing.assert_allclose(
                to_pandas_df(with_prediction(df, "y", slices), "id").y, expected
            )
