"""Ridge regression baselines trained on plant-reported data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.functions.numeric import rmse
from yieldcast.models.ridge import Ridge
from yieldcast.models.search import TIE, first_best, fold_errors, trial_table
from yieldcast.models.validation import cross_validate
from yieldcast.operators.folds import Fold, GroupFolds, Split, TimeFolds
from yieldcast.operators.holdout import Holdout
from yieldcast.operators.outliers import NotRecent, OutOfSeason
from yieldcast.plans.experiment import Experiment, ExperimentRun
from yieldcast.plans.feature_set import REPORTED_DATA_CONFIG, load_labelled_panel
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import ROW_KEYS, TARGET

RIDGE_EXPERIMENT = Experiment("ridge", REPORTED_DATA_CONFIG, Ridge())
AUTUMN_HOLDOUT = Holdout(
    starts=("2021-08-28", "2021-09-28"), ends=("2021-09-27", "2021-10-28")
)


def ridge_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Ridge = Ridge(),
    folds: TimeFolds = TimeFolds(),
) -> DataFrame:
    """Cross-validate a ridge model over time folds and save its scalers, weights and errors."""
    inputs = Inputs(spark, input_dir)
    run = ExperimentRun(
        inputs,
        Store(spark, output_dir),
        replace(RIDGE_EXPERIMENT, learner=learner, folds=folds),
    )
    return run.validate(folds.split(load_labelled_panel(inputs))).out_of_fold.drop(
        "fold_rmse"
    )


def ridge_holdout_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Ridge = Ridge(),
    holdout: Holdout = AUTUMN_HOLDOUT,
) -> DataFrame:
    """Cross-validate a ridge model with each holdout set excluded, then score it on that set."""
    inputs = Inputs(spark, input_dir)
    run = ExperimentRun(
        inputs,
        Store(spark, output_dir),
        replace(RIDGE_EXPERIMENT, learner=learner, holdout=holdout),
    )
    scores = run.validate_around_holdouts(load_labelled_panel(inputs)).scores
    count_cols = ["n_train", "n_val", "n_holdout"]
    rmse_cols = ["train_rmse", "val_rmse", "holdout_rmse"]
    return scores.select("holdout_fold", "fold_no", *count_cols, *rmse_cols)


def ridge_group_cv(
    spark: SparkSession, input_dir: str, *, learner: Ridge = Ridge(), n_folds: int = 3
) -> DataFrame:
    """Compute a ridge model's per-plant RMSE on unseen plants using group k-fold validation."""
    split = GroupFolds(n_folds).split(Inputs(spark, input_dir).table("panel_train"))
    oof = cross_validate(
        split, learner, REPORTED_DATA_CONFIG.features, TARGET
    ).out_of_fold()
    return (
        oof.where(f"{TARGET} IS NOT NULL")
        .groupBy("plant_id", F.col("val_fold").alias("fold_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(rmse(f"pred - {TARGET}")).alias("rmse"),
            F.max("fold_rmse").alias("fold_rmse"),
        )
    )


def ridge_alpha_search(
    spark: SparkSession,
    input_dir: str,
    *,
    alphas: Sequence[float] = (2, 20, 200, 2_000, 20_000, 200_000),
    folds: TimeFolds = TimeFolds(),
) -> DataFrame:
    """Grid-search the ridge penalty over time folds, breaking ties by the smallest alpha."""
    alphas = sorted(alphas)
    split = folds.split(load_labelled_panel(Inputs(spark, input_dir)))
    trainer = Ridge().trainer(split, REPORTED_DATA_CONFIG.features, TARGET)
    errors = fold_errors(
        trainer,
        split.folds,
        [(Ridge(a), REPORTED_DATA_CONFIG.features) for a in alphas],
    )
    best = first_best([fmean(alpha_errors) for alpha_errors in errors], TIE)
    schema = (
        "alpha int"
        if all(isinstance(alpha, int) for alpha in alphas)
        else "alpha double"
    )
    return trial_table(spark, [[alpha] for alpha in alphas], schema, errors, best)


def season_recency_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    learner: Ridge = Ridge(),
    recent_dates: int = 112,
) -> DataFrame:
    """Forecast the test rows with models trained on all history, the same season and recent days.

    The three training sets overlap, so rows are segmented by set membership and scanned only
    once.
    """
    inputs = Inputs(spark, input_dir).check("panel_train", "panel_test")
    train_df = load_labelled_panel(inputs)
    test_df = inputs.table("panel_test")
    out_of_season = OutOfSeason.of(test_df).picks(train_df)
    not_recent = NotRecent(recent_dates).picks(train_df)
    segment = out_of_season.cast("int") + 2 * not_recent.cast("int")
    train_sets = {
        "pred_all": Fold((0, 1, 2, 3)),
        "pred_season": Fold((0, 2)),
        "pred_recency": Fold((0, 1)),
    }
    cv_result = cross_validate(
        Split.of(train_df, segment, list(train_sets.values())),
        learner,
        REPORTED_DATA_CONFIG.features,
        TARGET,
    )
    return test_df.select(*ROW_KEYS, *cv_result.ensemble.each(test_df)).toDF(
        *ROW_KEYS, *train_sets
    )
