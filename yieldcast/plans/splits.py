"""Assign the training panel's rows to folds and holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldcast.operators.folds import (
    FoldScheme,
    GroupFolds,
    ShuffledFolds,
    Split,
    StableFolds,
    StratifiedFolds,
    TimeFolds,
    count_plant_rows_by_fold,
)
from yieldcast.operators.holdout import Holdout
from yieldcast.sources import Inputs
from yieldcast.sources.schemas import ROW_KEYS

LAST_TWO_MONTHS_HOLDOUT = Holdout(
    starts=("2021-08-28", "2021-09-28"), ends=("2021-09-28", "2021-10-28")
)
CHRONOLOGICAL_HOLDOUT = Holdout(share=0.2)
RANDOM_HOLDOUT = Holdout(share=0.2, chronological=False)


def _split_training_panel(
    spark: SparkSession, input_dir: str, folds: FoldScheme
) -> Split:
    columns = dict.fromkeys([*ROW_KEYS, *folds.columns])
    return folds.split(Inputs(spark, input_dir).table("panel_train").select(*columns))


def _select_fold_roles(split: Split) -> DataFrame:
    return split.memberships().select("fold_no", *ROW_KEYS, "fold_role")


def _select_fold_assignments(split: Split) -> DataFrame:
    return split.rows.selectExpr(*ROW_KEYS, "val_fold AS fold_no")


def _assign_holdout_sets(
    spark: SparkSession, input_dir: str, holdout: Holdout
) -> DataFrame:
    assigned_df = holdout.mark(Inputs(spark, input_dir).table("panel_train"))
    return assigned_df.select(*ROW_KEYS, "holdout_fold")


def time_series_folds(
    spark: SparkSession, input_dir: str, *, folds: TimeFolds = TimeFolds()
) -> DataFrame:
    """Assign rows to expanding-window folds that each train on all earlier dates."""
    return _select_fold_roles(_split_training_panel(spark, input_dir, folds))


def sliding_time_folds(
    spark: SparkSession,
    input_dir: str,
    *,
    folds: TimeFolds = TimeFolds(train_dates=168),
) -> DataFrame:
    """Assign rows to sliding-window folds that each train on a fixed number of earlier dates."""
    return _select_fold_roles(_split_training_panel(spark, input_dir, folds))


def cold_start_plants(
    spark: SparkSession, input_dir: str, *, folds: TimeFolds = TimeFolds()
) -> DataFrame:
    """Count rows per plant and time fold to find plants with validation but no training rows."""
    return count_plant_rows_by_fold(_split_training_panel(spark, input_dir, folds))


def shuffled_kfold(
    spark: SparkSession, input_dir: str, *, folds: ShuffledFolds = ShuffledFolds()
) -> DataFrame:
    """Assign rows to random folds of equal size, deterministically for a given seed."""
    return _select_fold_assignments(_split_training_panel(spark, input_dir, folds))


def stable_kfold(
    spark: SparkSession, input_dir: str, *, folds: StableFolds = StableFolds()
) -> DataFrame:
    """Assign rows to folds by hash, so that assignments stay stable as the panel grows."""
    return _select_fold_assignments(_split_training_panel(spark, input_dir, folds))


def group_kfold(
    spark: SparkSession, input_dir: str, *, folds: GroupFolds = GroupFolds()
) -> DataFrame:
    """Assign rows to balanced folds grouped by plant, so models are validated on unseen plants."""
    return _select_fold_assignments(_split_training_panel(spark, input_dir, folds))


def stratified_kfold(
    spark: SparkSession, input_dir: str, *, folds: StratifiedFolds = StratifiedFolds()
) -> DataFrame:
    """Assign rows to random folds stratified by plant."""
    return _select_fold_assignments(_split_training_panel(spark, input_dir, folds))


def holdout_date_ranges(
    spark: SparkSession, input_dir: str, *, holdout: Holdout = LAST_TWO_MONTHS_HOLDOUT
) -> DataFrame:
    """Hold out the rows in the given date ranges for final evaluation."""
    return _assign_holdout_sets(spark, input_dir, holdout)


def holdout_tail(
    spark: SparkSession, input_dir: str, *, holdout: Holdout = CHRONOLOGICAL_HOLDOUT
) -> DataFrame:
    """Hold out the most recent rows, in sets that each contain an exact fraction of the panel."""
    return _assign_holdout_sets(spark, input_dir, holdout)


def holdout_random(
    spark: SparkSession, input_dir: str, *, holdout: Holdout = RANDOM_HOLDOUT
) -> DataFrame:
    """Hold out disjoint random sets of an exact fraction each, deterministic for a given seed."""
    return _assign_holdout_sets(spark, input_dir, holdout)
