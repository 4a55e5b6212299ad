"""Tests for fold and holdout splits: sizes, balance, determinism and input validation."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import to_pandas_df, reports, table, to_sorted_tuples, write_inputs
from yieldcast.errors import DataError
from yieldcast.operators.folds import (
    GroupFolds,
    ShuffledFolds,
    StableFolds,
    StratifiedFolds,
    TimeFolds,
)
from yieldcast.operators.holdout import Holdout
from yieldcast.plans import splits

# Skewed data: one plant has a third of the 4,503 rows, and some have fewer rows than folds.
FLEET_REPORTS = reports(
    {0: range(1500), 1: [0], 2: [0, 1]} | dict.fromkeys(range(3, 13), range(300))
)


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("fleet"), panel_train=FLEET_REPORTS)


def assert_independent_of_plant_and_month(
    pdf: pd.DataFrame, fold_col: str, fold_ids
) -> None:
    for group_key in (pdf.plant_id, pd.to_datetime(pdf.obs_date).dt.to_period("M")):
        counts = pd.crosstab(group_key, pdf[fold_col])
        sizes = counts.sum(axis=1)
        for fold_id in fold_ids:
            assert ((counts[fold_id] - sizes / 5).abs() <= 3 * np.sqrt(sizes))[
                sizes >= 100
            ].all()


@pytest.mark.parametrize(
    "job", [splits.shuffled_kfold, splits.stable_kfold, splits.stratified_kfold]
)
def test_random_folds_are_uniformly_distributed(spark, fleet, job):
    pdf = to_pandas_df(job(spark, fleet), "row_id")
    assert pdf.row_id.tolist() == list(range(len(FLEET_REPORTS)))
    assert_independent_of_plant_and_month(pdf, "fold_no", range(5))
    assert 0.15 < (pdf.fold_no.diff() == 0).mean() < 0.25


@pytest.mark.parametrize(
    "folds", [ShuffledFolds(), StableFolds(), StratifiedFolds()], ids=repr
)
def test_random_folds_depend_on_seed_not_partitioning(spark, folds, as_on_a_cluster):
    def assign_folds(splitter, df):
        return to_sorted_tuples(splitter.split(df).rows, "row_id", "val_fold")

    df = table(spark, "panel_train", FLEET_REPORTS)
    baseline = assign_folds(folds, df)
    assert (
        assign_folds(
            folds, table(spark, "panel_train", FLEET_REPORTS[::-1]).repartition(7)
        )
        == baseline
    )
    assert assign_folds(replace(folds, seed=1), df) != baseline


def test_shuffled_folds_assign_remainder_to_first_folds(spark, fleet):
    sizes = to_sorted_tuples(
        splits.shuffled_kfold(spark, fleet).groupBy("fold_no").count()
    )
    assert sizes == list(enumerate([901, 901, 901, 900, 900]))


def test_stratified_folds_are_balanced_per_plant_and_overall(
    spark, fleet, as_on_a_cluster
):
    pdf = to_pandas_df(splits.stratified_kfold(spark, fleet))
    counts = pd.crosstab(pdf.plant_id, pdf.fold_no, margins=True).drop(columns="All")
    assert (counts.max(axis=1) - counts.min(axis=1)).max() == 1


def test_stable_folds_are_unaffected_by_new_rows_and_row_ids(spark, fleet, tmp_path):
    subset = [row | {"row_id": -row["row_id"]} for row in FLEET_REPORTS[::3]]
    subset_df = splits.stable_kfold(spark, write_inputs(tmp_path, panel_train=subset))
    full_df = splits.stable_kfold(spark, fleet)
    assert set(to_sorted_tuples(subset_df.drop("row_id"))) < set(
        to_sorted_tuples(full_df.drop("row_id"))
    )


@pytest.mark.parametrize("n_folds", [2, 3, 7])
def test_group_folds_match_greedy_assignment(spark, n_folds):
    sizes = dict(
        enumerate(
            [300, 41, *np.random.default_rng(n_folds).integers(1, 9, 120).tolist()]
        )
    )
    df = table(
        spark, "panel_train", reports({plant: range(n) for plant, n in sizes.items()})
    )
    fold_sizes, expected = [0] * n_folds, {}
    for plant in sorted(sizes, key=lambda plant: (sizes[plant], plant), reverse=True):
        expected[plant] = fold_sizes.index(min(fold_sizes))
        fold_sizes[expected[plant]] += sizes[plant]

    actual = to_sorted_tuples(
        GroupFolds(n_folds).split(df).rows, "plant_id", "val_fold"
    )
    assert actual == [
        (plant, expected[plant]) for plant, n in sizes.items() for _ in range(n)
    ]


def test_null_group_keys_form_a_single_group(spark):
    panel = reports(
        {1: range(3), 2: range(2)}, module_name=lambda plant, _: {1: "a"}.get(plant)
    )
    df = table(spark, "panel_train", panel)
    split = GroupFolds(2, "module_name").split(df)
    assert (
        to_sorted_tuples(split.rows, "plant_id", "val_fold")
        == [(1, 0)] * 3 + [(2, 1)] * 2
    )
    with pytest.raises(DataError):
        GroupFolds(3).split(df)


@pytest.mark.parametrize(
    ("train_dates", "roles"),
    [
        (None, ["ttvv....", "ttttvv..", "ttttttvv"]),
        (3, ["ttvv....", ".tttvv..", "...tttvv"]),
    ],
)
def test_time_folds_count_only_observed_dates(spark, train_dates, roles):
    df = table(spark, "panel_train", reports({1: [0, 1, 5, 6, 7, 30, 31, 90]}))
    memberships_df = TimeFolds(3, 2, train_dates).split(df).memberships()
    actual = {
        (row.fold_no, row.row_id): row.fold_role[0] for row in memberships_df.collect()
    }
    assert [
        "".join(actual.get((fold_no, i), ".") for i in range(8)) for fold_no in range(3)
    ] == roles


def test_time_folds_require_at_least_one_training_date(spark):
    with pytest.raises(DataError, match="need 7 dates"):
        TimeFolds(3, 2).split(
            table(spark, "panel_train", reports({1: range(6), 2: range(6)}))
        )


def test_retraining_rounds_and_minimum_fold_count():
    assert TimeFolds().retraining_rounds([1, 1, 3]) == 5
    assert TimeFolds().retraining_rounds([9, 9, 1]) == 1
    assert StratifiedFolds().retraining_rounds([2, 2, 2, 3, 3]) == 3
    with pytest.raises(ValueError, match="two folds"):
        StratifiedFolds(1)


def test_random_holdout_sets_have_exact_sizes_and_are_unbiased(spark, fleet):
    pdf = to_pandas_df(splits.holdout_random(spark, fleet), "row_id")
    assert pdf.holdout_fold.value_counts().to_dict() == {-1: 2703, 0: 900, 1: 900}
    assert_independent_of_plant_and_month(pdf, "holdout_fold", [0, 1])
    reseeded_df = splits.holdout_random(
        spark, fleet, holdout=replace(splits.RANDOM_HOLDOUT, seed=1)
    )
    assert not to_pandas_df(reseeded_df, "row_id").equals(pdf)


def test_tail_holdout_can_split_a_date_and_sorts_null_capacity_last(spark):
    panel = reports(
        dict.fromkeys(range(5), range(2)), capacity=lambda plant, _: plant or None
    )
    holdout = Holdout(share=0.2)
    marked_df = holdout.mark(table(spark, "panel_train", panel))
    train_df, holdout_df = holdout.separate(marked_df, 1)

    assert to_sorted_tuples(holdout_df, "plant_id", "row_id") == [(0, 1), (4, 9)]
    assert to_sorted_tuples(train_df.groupBy("holdout_fold").count()) == [
        (-1, 6),
        (0, 2),
    ]
    undersized_df = holdout.mark(table(spark, "panel_train", panel[:4]))
    assert set(to_sorted_tuples(undersized_df, "holdout_fold")) == {(-1,)}
    with pytest.raises(DataError, match="exceed"):
        Holdout(share=0.6).mark(marked_df)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"starts": ("2021-01-01",), "ends": ("2021-01-02",)},
        {
            "n_sets": 1,
            "starts": ("2021-01-01",),
            "ends": ("2021-01-02",),
            "chronological": False,
        },
    ],
)
def test_holdout_rejects_incomplete_settings(settings):
    with pytest.raises(ValueError):
        Holdout(**settings)
