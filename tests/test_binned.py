"""Tests for histogram-based gradient boosting distributed across multiple tasks."""

import gc
from dataclasses import replace
from functools import partial
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD, cloudpickle

from tests.support import to_pandas_df, rmse
from yieldcast.models import binned, boosting
from yieldcast.models.base import FitRequest
from yieldcast.models.boosting import Boosting
from yieldcast.models.ensemble import Ensemble
from yieldcast.models.validation import cross_validate, train_on_all
from yieldcast.operators.encoding import mark_unordered
from yieldcast.operators.folds import Fold, Split

FOLDS = [Fold((0,), (1,)), Fold((0, 2), (1,)), Fold((1,), (2,))]


@pytest.fixture(scope="module")
def split(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.integers([9, 6, 300], size=(3000, 3)), columns=["a", "b", "site"]
    )
    pdf["x"] = np.where(rng.random(3000) < 0.1, np.nan, rng.normal(size=3000))
    pdf["y"] = pdf.a * (pdf.b % 3) + 4 * (pdf.site % 2) + 3 * pdf.x.fillna(2)
    pdf["y"] += rng.normal(size=3000)
    df = spark.createDataFrame(pdf.assign(row_id=pdf.index)).replace(np.nan, None, "x")
    df = mark_unordered(df.selectExpr("*", "double(NULL) AS empty"), ["b", "site"])
    return Split.of(df, df.row_id % 3, FOLDS)


def test_models_share_one_job_per_level_and_match_spark_ml(spark, split):
    learner = Boosting(max_depth=2, row_fraction=1.0, round_limit=3)
    requests = [FitRequest(learner, fold, ["a", "b"]) for fold in FOLDS]
    expected = learner.trainer(split, ["a", "b"], "y").fit(requests)
    trainer = replace(learner, rows_per_task=1000).trainer(split, ["b", "x", "a"], "y")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "boosting")
    actual = trainer.fit(requests)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
        == 2 * 3 + 2
    )
    for actual_fit, expected_fit in zip(actual, expected, strict=True):
        assert actual_fit.train_curve == pytest.approx(expected_fit.train_curve)
        assert actual_fit.val_curve == pytest.approx(expected_fit.val_curve)
        assert actual_fit.gain_shares == pytest.approx(expected_fit.gain_shares)


def test_saved_deep_trees_reproduce_early_stopping_rmse(split, store):
    learner = Boosting(0.8, 7, 2, feature_fraction=0.7, patience=1, rows_per_task=1000)
    single_fold_split = replace(split, folds=(FOLDS[1],))
    with mock.patch.object(binned, "_ROUNDS_PER_CHECKPOINT", 2):
        result = cross_validate(
            single_fold_split, learner, ["empty", "a", "b", "site", "x"], "y"
        )
    (fit,) = result.fits
    result.ensemble.save(store, "y", "fold")
    scored_pdf = to_pandas_df(
        split.rows.withColumn("pred", Ensemble.load(store, "fold").mean(split.rows))
    )
    errors = (scored_pdf.pred - scored_pdf.y).groupby(scored_pdf.segment == 1).agg(rmse)

    assert errors.tolist() == pytest.approx([fit.train_rmse, fit.val_rmse])
    assert (
        len(fit.val_curve)
        == fit.best_round + 1
        == fit.model.nodes.tree_no.nunique() + 1
    )
    assert fit.val_rmse == min(fit.val_curve) < 0.7 * fit.label_std


def test_trees_depend_on_seed_but_not_on_histogram_merge_strategy(split):
    def compute_val_curves(df, seeds):
        learners = [
            Boosting(0.5, 2, round_limit=1, rows_per_task=1000, seed=s) for s in seeds
        ]
        trainer = learners[0].trainer(replace(split, rows=df), ["a", "x"], "y")
        fits = trainer.fit(
            [FitRequest(learner, FOLDS[0], ["a", "x"]) for learner in learners]
        )
        return [fit.val_curve for fit in fits]

    first, second = compute_val_curves(split.rows, [1, 2])
    with mock.patch.object(binned, "_MAX_UNMERGED_CELLS", 0):
        assert compute_val_curves(split.rows.repartition(7), [1]) == [first] != [second]


def test_models_train_to_round_limit_without_validation(split):
    learners = [
        Boosting(max_depth=n, round_limit=3 - n, rows_per_task=1000) for n in (1, 2)
    ]
    result = train_on_all(split.rows, learners, ["a", "site"], "y")
    assert result.best_rounds == [2, 1]
    assert [len(fit.model.nodes) for fit in result.fits] == [6, 7]
    assert all(
        fit.val_rmse is None and fit.train_rmse < fit.label_std for fit in result.fits
    )


def test_workers_exclude_library_objects_from_garbage_collection(spark):
    def count_frozen_objects(blocks, compute_histograms=binned._compute_histograms):
        gc.unfreeze()
        return [*compute_histograms({}, blocks), gc.get_freeze_count()]

    assert (
        spark.sparkContext.parallelize([], 1)
        .mapPartitions(count_frozen_objects)
        .collect()[0]
        > 20_000
    )


def test_vectorized_level_matches_applying_splits_sequentially():
    rng = np.random.default_rng(3)
    bins = [rng.integers(n, size=4000).astype(np.min_scalar_type(n)) for n in (900, 40)]
    levels, expected = [], np.zeros(4000, int)
    n_leaves = 1
    for _ in range(10):
        splits = []
        leaves = rng.permutation(n_leaves)[n_leaves // 9 :].tolist()
        for new_leaf, leaf in enumerate(leaves, n_leaves):
            column = new_leaf % 2
            rule = rng.random(40) < 0.5 if column else int(rng.integers(900))
            expected[
                (expected == leaf) & (rule[bins[1]] if column else bins[0] > rule)
            ] = new_leaf
            splits.append((new_leaf, leaf, column, rule))
        levels.append(binned._level(splits))
        n_leaves += len(splits)
    actual = binned._TreeState((0,), (), n_leaves - 1, levels).leaves(
        bins, slice(7, 4000)
    )

    assert isinstance(levels[-1], binned._VectorizedLevel)
    np.testing.assert_array_equal(actual, expected[7:])


def test_computes_per_feature_histograms_in_one_pass_over_training_rows():
    rng = np.random.default_rng(4)
    segments = np.repeat(np.int32([0, 1, 2, 3]), 50)
    labels = rng.integers(-9, 9, 200) * 1.0
    values = rng.integers(5, size=(3, 200)) * 1.0
    bins = [binned._Bins(np.arange(5.0), 1, True)] * 3
    block = binned._bin_block(
        bins, 1, [np.zeros(200, np.int32), segments, labels, *values]
    )
    request = FitRequest(Boosting(), Fold((1, 3), (0,)), ["a", "b", "c"])
    model = binned._ModelState(request, dict(enumerate(bins)), (100, 0.0, 5.0))
    model.begin_tree()
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        sums = dict(binned._compute_histograms({0: model.question()}, [block]))

    assert add_spy.at.call_count == 1
    is_train = segments % 2 == 1
    for feature_values, histogram in zip(
        values, sums[0, "cells"].reshape(3, 6), strict=True
    ):
        bin_ids = feature_values[is_train].astype(int) + 1
        assert histogram.imag.tolist() == np.bincount(bin_ids).tolist()
        assert (histogram.real * model.unit).tolist() == np.bincount(
            bin_ids, labels[is_train]
        ).tolist()
    expected_errors = [100, (labels[is_train] ** 2).sum(), 50, (labels[:50] ** 2).sum()]
    assert sums[0, "errors"].tolist() == expected_errors


def test_task_closures_serialize_tree_state_without_code(split, monkeypatch):
    closure_sizes = []
    original_map_partitions = RDD.mapPartitions

    def record_closure_size(rdd, fn, *args, **kwargs):
        if isinstance(fn, partial):
            closure_sizes.append(len(cloudpickle.dumps(fn)))
        return original_map_partitions(rdd, fn, *args, **kwargs)

    monkeypatch.setattr(RDD, "mapPartitions", record_closure_size)
    cross_validate(
        split, Boosting(max_depth=2, round_limit=1, rows_per_task=1000), ["a"], "y"
    )
    assert len(closure_sizes) == 5
    assert max(closure_sizes) < 3_000


def test_table_is_ranked_once_across_search_steps(spark, split):
    learner = Boosting(max_depth=1, round_limit=1, rows_per_task=1000)
    trainer = learner.trainer(split, ["a", "x"], "y")
    sc = spark.sparkContext
    scores = {}
    for step in ("first step", "second step"):
        sc.setLocalProperty("spark.jobGroup.id", step)
        scores[step] = trainer.score([FitRequest(learner, FOLDS[0], ["x"])])
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert [len(sc.statusTracker().getJobIdsForGroup(step)) for step in scores] == [
        3,
        2,
    ]
    assert scores["first step"] == scores["second step"]


def test_finds_best_split_per_leaf_across_sampled_features():
    rng = np.random.default_rng(6)
    n_bins = [5, 1, 9, 2, 7]
    bin_ids = rng.integers(n_bins, size=(30, 40, 5))
    residuals = rng.integers(-9, 9, (30, 40))
    is_sampled = rng.random((30, 5)) < 0.4
    offsets = np.cumsum([0, *n_bins])
    histograms = np.zeros((30, offsets[-1]), complex)
    expected = []
    for leaf, leaf_residuals in enumerate(residuals):
        np.add.at(
            histograms[leaf], bin_ids[leaf] + offsets[:-1], leaf_residuals[:, None] + 1j
        )
        gains = {}
        for feature in np.flatnonzero(is_sampled[leaf]):
            for threshold in range(n_bins[feature]):
                left = leaf_residuals[bin_ids[leaf, :, feature] <= threshold]
                right = leaf_residuals[bin_ids[leaf, :, feature] > threshold]
                if min(len(left), len(right)) >= 6:
                    split_sse = len(left) * left.var() + len(right) * right.var()
                    gains[feature, threshold, left.sum() + 1j * len(left)] = (
                        len(leaf_residuals) * leaf_residuals.var() - split_sse
                    )
        if gains:
            feature, threshold, left = max(gains, key=gains.get)
            expected.append(
                (leaf, feature, threshold, pytest.approx(max(gains.values())), left)
            )

    assert [*binned._find_best_splits(histograms, offsets, is_sampled, 6)] == expected


def test_trainer_checkpoints_input_once(split):
    with mock.patch.object(
        boosting, "checkpointed", wraps=boosting.checkpointed
    ) as checkpoint_spy:
        Boosting(rows_per_task=1000).trainer(split, ["a", "x"], "y")
    assert checkpoint_spy.call_count == 1


def test_batches_models_by_depth_and_preserves_request_order(split, monkeypatch):
    learners = [
        Boosting(max_depth=n, round_limit=1, rows_per_task=1000) for n in (3, 1, 4, 2)
    ]
    requests = [FitRequest(learner, FOLDS[0], ["a", "x"]) for learner in learners]
    trainer = learners[0].trainer(split, ["a", "x"], "y")
    single_pass_scores = trainer.score(requests)
    monkeypatch.setattr(binned, "_MODELS_PER_PASS", 3)
    with mock.patch.object(
        binned, "_boost_together", wraps=binned._boost_together
    ) as boost_spy:
        assert trainer.score(requests) == single_pass_scores

    batches = [call.args[1].values() for call in boost_spy.call_args_list]
    assert [[model.settings.max_depth for model in batch] for batch in batches] == [
        [1, 2],
        [3, 4],
    ]
    assert np.argsort(single_pass_scores).tolist() == [2, 0, 3, 1]
