"""Configure and run experiments, and persist their artifacts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.numeric import quoted, rmse
from yieldcast.models.base import ENSEMBLE_SEEDS, Learner
from yieldcast.models.boosting import Boosting
from yieldcast.models.ensemble import Ensemble, with_prediction
from yieldcast.models.validation import TrainingResult, cross_validate, train_on_all
from yieldcast.operators.folds import FoldScheme, Split, TimeFolds
from yieldcast.operators.holdout import Holdout
from yieldcast.operators.scaling import Scaling
from yieldcast.plans.feature_set import DataConfig, FeatureSet
from yieldcast.plans.publishing import PredictionPool
from yieldcast.session import run_concurrently
from yieldcast.settings import setting
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import ROW_KEYS


@setting
class Experiment:
    """Complete training configuration, saved with the model for reproducibility.

    Attributes:
        exp_id: Identifier for the experiment's directory and its predictions in the pool.
        data: Training row and feature selection.
        learner: Model family and hyperparameters, for boosting (``Boosting``) or ridge.
        folds: Cross-validation scheme from ``operators.folds``.
        scaling: Optional feature scaling, applied within each fold.
        holdout: Optional holdout, excluded from cross-validation for final evaluation.
    """

    exp_id: str = "boosted_trees"
    data: DataConfig = DataConfig()
    learner: Learner = Boosting()
    folds: FoldScheme = TimeFolds()
    scaling: Scaling | None = None
    holdout: Holdout | None = None


class ValidationResult(NamedTuple):
    """An experiment's fold models and out-of-fold predictions."""

    training: TrainingResult
    out_of_fold: DataFrame


class HoldoutValidationResult(NamedTuple):
    """Fold models for each holdout set, with row counts and error metrics per model."""

    trainings: Sequence[TrainingResult]
    scores: DataFrame


class ExperimentRun:
    """Runs the steps of an experiment and writes their results under ``experiments/<exp_id>``."""

    def __init__(self, inputs: Inputs, store: Store, experiment: Experiment):
        self.inputs = inputs
        self.store = store
        self.experiment = experiment
        self.data = experiment.data
        self.folder = get_experiment_store(store, experiment.exp_id)
        codes_table = self.folder.table("category_codes")
        self.features = FeatureSet(
            self.data, inputs, store, codes_table, experiment.folds.columns
        )

    @classmethod
    def load(cls, inputs: Inputs, store: Store, exp_id: str) -> ExperimentRun | None:
        """Load a previous run from its saved configuration, or return None if there is none."""
        experiment = get_experiment_store(store, exp_id).document("config").get()
        return experiment and cls(inputs, store, experiment)

    def store_training_set(self, panel_df: DataFrame) -> Split:
        """Write the training set with its fold assignments and configuration metadata."""
        with self.features.for_training(panel_df) as train_df:
            split = self.experiment.folds.split(train_df)
            metadata = {"data": self.data, "folds": self.experiment.folds}
            stored_df = self.folder.table("training_set").replace(
                split.rows, notes=metadata
            )
        return Split(stored_df, split.folds)

    def cross_validate(self, split: Split) -> TrainingResult:
        """Fit one model per fold without saving the results."""
        data_config = self.data
        learner = self.experiment.learner
        scaling = self.experiment.scaling
        if data_config.code_by_target and data_config.categories:
            raise ValueError(
                "codes by target would leak validation labels into the folds"
            )
        return cross_validate(
            split, learner, data_config.model_features, data_config.target, scaling
        )

    def validate(self, split: Split) -> ValidationResult:
        """Cross-validate and save the models, scores, importances and out-of-fold predictions.

        Predictions are also recorded in the pool for stacking in later experiments. With a holdout,
        each set is cross-validated separately, and the last set's models represent the experiment.
        """
        if self.experiment.holdout:
            unsplit_df = split.rows.drop("segment", "val_fold")
            result = self.validate_around_holdouts(unsplit_df).trainings[-1]
        else:
            result = self.cross_validate(split)
        stored_tables = self.store_models(result, "fold", oof=self._out_of_fold(result))
        oof_df = stored_tables["oof"].where("val_fold >= 0")
        PredictionPool(self.store).record(
            oof_df, "oof", {self.experiment.exp_id: "pred"}
        )
        return ValidationResult(result, stored_tables["oof"])

    def validate_around_holdouts(self, df: DataFrame) -> HoldoutValidationResult:
        """Cross-validate with each holdout set excluded, and score the fold models on that set."""
        holdout = self.experiment.holdout
        target = self.data.target
        marked_df = holdout.mark(df)
        holdout_splits = [
            holdout.separate(marked_df, set_no) for set_no in range(holdout.n_sets)
        ]

        def fit_fold_models(train_df: DataFrame) -> TrainingResult:
            return self.cross_validate(self.experiment.folds.split(train_df))

        results = run_concurrently(
            self.store.spark,
            [partial(fit_fold_models, train_df) for train_df, _ in holdout_splits],
        )
        holdout_predictions = [
            result.by_each_fold(holdout_df).select("fold_no", *ROW_KEYS, target, "pred")
            for result, (_, holdout_df) in zip(results, holdout_splits, strict=True)
        ]
        prediction_tables = {
            "holdout_oof": _union_holdout_sets(
                [self._out_of_fold(result) for result in results]
            ),
            "holdout_predictions": _union_holdout_sets(holdout_predictions),
        }
        model_keys = ["holdout_fold", "fold_no"]
        rmse_expr = rmse(f"pred - {quoted(target)}")
        holdout_scores_df = (
            self.folder.replace_tables(prediction_tables)["holdout_predictions"]
            .groupBy(model_keys)
            .agg(
                F.count("*").alias("n_holdout"), F.expr(rmse_expr).alias("holdout_rmse")
            )
        )
        fold_scores_df = _union_holdout_sets([result.scores() for result in results])
        scores_df = fold_scores_df.join(holdout_scores_df, model_keys, "left").fillna(
            0, "n_holdout"
        )
        return HoldoutValidationResult(
            results, self.folder.table("holdout_scores").replace(scores_df)
        )

    def retrain(
        self, train_df: DataFrame, best_rounds: Sequence[int] | None = None
    ) -> TrainingResult:
        """Fit and save the final models on all rows: five seeded boosting models, or one ridge.

        The number of boosting rounds is derived from the per-fold ``best_rounds`` if given, and
        otherwise defaults to the learner's round limit.
        """
        data_config = self.data
        learner = self.experiment.learner
        scaling = self.experiment.scaling
        learners = [learner]
        if isinstance(learner, Boosting):
            n_rounds = learner.round_limit
            if best_rounds is not None:
                n_rounds = self.experiment.folds.retraining_rounds(best_rounds)
            learners = [
                replace(learner, round_limit=n_rounds, seed=seed)
                for seed in ENSEMBLE_SEEDS
            ]
        result = train_on_all(
            train_df, learners, data_config.model_features, data_config.target, scaling
        )
        self.store_models(result, "whole")
        return result

    def store_models(
        self, result: TrainingResult, model_type: str, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Save the configuration, models, scores, importances and any additional ``tables``."""
        index_col = "fold_no" if model_type == "fold" else "model_no"
        reports = {f"{model_type}_scores": result.scores(index_col)}
        if result.fits[0].gain_shares:
            reports[f"{model_type}_importances"] = result.importances(index_col)
        exp_id = F.lit(self.experiment.exp_id).alias("exp_id")
        tables |= {
            name: report_df.select(exp_id, "*").coalesce(1)
            for name, report_df in reports.items()
        }
        write_tasks = [
            partial(self.folder.replace_tables, tables),
            partial(result.ensemble.save, self.folder, self.data.target, model_type),
            partial(self.folder.document("config").write, self.experiment),
        ]
        return run_concurrently(self.store.spark, write_tasks)[0]

    def predict(
        self, panel_df: DataFrame, model_type: str, output_col: str
    ) -> DataFrame:
        """Replace ``output_col`` in ``panel_df`` with the mean prediction of the saved models."""
        features_df = self.features.for_prediction(panel_df)
        predictions_df = with_prediction(
            features_df, output_col, Ensemble.load_slices(self.folder, model_type)
        )
        return predictions_df.selectExpr(*map(quoted, panel_df.columns))

    def _out_of_fold(self, result: TrainingResult) -> DataFrame:
        columns = [*ROW_KEYS, "val_fold", self.data.target, "pred", "fold_rmse"]
        return result.out_of_fold().select(columns)


def get_experiment_store(store: Store, exp_id: str) -> Store:
    return store.within("experiments").within(exp_id)


def _union_holdout_sets(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the per-holdout DataFrames, tagging each with its index as ``holdout_fold``."""
    tagged_dfs = [
        df.selectExpr(f"{set_no} AS holdout_fold", "*") for set_no, df in enumerate(dfs)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
