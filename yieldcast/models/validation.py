"""Cross-validation and retraining for any fold scheme, scaling and model family."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.numeric import constant_at
from yieldcast.models.base import FitResult, Learner, FitRequest
from yieldcast.models.ensemble import Ensemble, with_prediction
from yieldcast.operators.encoding import unordered_columns
from yieldcast.operators.folds import Split
from yieldcast.operators.scaling import (
    Scaler,
    Scaling,
    replicate_per_fold,
    scale_by_fold,
)
from yieldcast.session import create_small_dataframe


@dataclass(frozen=True)
class TrainingResult:
    """Models fitted on a split: one per fold, or one per seed on a split without validation."""

    split: Split
    features: Sequence[str]
    fits: Sequence[FitResult]
    scalers: Sequence[Scaler] = ()

    @property
    def ensemble(self) -> Ensemble:
        return Ensemble(self.features, [fit.model for fit in self.fits], self.scalers)

    @property
    def best_rounds(self) -> list[int | None]:
        """The number of trees in each model, or ``None`` for models without trees."""
        return [fit.best_round for fit in self.fits]

    def out_of_fold(self) -> DataFrame:
        """Add out-of-fold ``pred`` and ``fold_rmse``, both null for rows in no validation fold."""
        predictions_df = with_prediction(
            self.split.rows, "pred", self.ensemble.slices(), "val_fold"
        )
        fold_rmse = F.expr(constant_at((fit.val_rmse for fit in self.fits), "val_fold"))
        return predictions_df.withColumn("fold_rmse", fold_rmse)

    def by_each_fold(self, df: DataFrame) -> DataFrame:
        """Replicate unseen rows once per ``fold_no`` and add that fold's prediction as ``pred``."""
        replicated_df = replicate_per_fold(df, len(self.fits))
        return with_prediction(replicated_df, "pred", self.ensemble.slices(), "fold_no")

    def scores(self, index_col: str = "fold_no") -> DataFrame:
        """Return one row per model with its row counts, best round and RMSEs."""
        return create_small_dataframe(
            self.split.rows.sparkSession,
            (
                (
                    i,
                    fit.n_train,
                    fit.n_val,
                    fit.best_round,
                    fit.train_rmse,
                    fit.val_rmse,
                )
                for i, fit in enumerate(self.fits)
            ),
            f"{index_col} int, n_train long, n_val long, best_round int, "
            "train_rmse double, val_rmse double",
        )

    def curves(self) -> DataFrame:
        """Return learning curves: training and validation RMSE per fold and boosting round."""
        rows = [
            (fold_no, round_no, *errors, round_no == fit.best_round)
            for fold_no, fit in enumerate(self.fits)
            for round_no, errors in enumerate(
                zip(fit.train_curve, fit.val_curve, strict=True), 1
            )
        ]
        schema = "fold_no int, round_no int, train_rmse double, val_rmse double, is_best boolean"
        return create_small_dataframe(self.split.rows.sparkSession, rows, schema)

    def importances(self, index_col: str = "fold_no") -> DataFrame:
        """Return each feature's gain share and rank per model, and its mean share across models."""
        rows = [
            (
                i,
                name,
                fit.gain_shares[name],
                rank,
                fmean(f.gain_shares[name] for f in self.fits),
            )
            for i, fit in enumerate(self.fits)
            for rank, (_, name) in enumerate(
                sorted((-s, n) for n, s in fit.gain_shares.items()), 1
            )
        ]
        schema = f"{index_col} int, feature string, gain_share double, gain_rank int, mean_share double"
        return create_small_dataframe(self.split.rows.sparkSession, rows, schema)


def scale_split(
    split: Split, features: Sequence[str], scaling: Scaling | None
) -> tuple[Split, Sequence[Scaler]]:
    """Apply ``scaling``, if any, and return the resulting split and each fold's scaler."""
    if scaling is None:
        return split, ()
    ordered_features = tuple(
        name for name in features if name not in unordered_columns(split.rows)
    )
    scalers = replace(scaling, columns=scaling.columns or ordered_features).fit(split)
    return split.per_fold(scale_by_fold(split.memberships(), scalers)), scalers


def cross_validate(
    split: Split,
    learner: Learner,
    features: Sequence[str],
    target: str,
    scaling: Scaling | None = None,
) -> TrainingResult:
    """Fit one model per fold. Validation rows are used only for early stopping and scoring."""
    return cross_validate_each(split, [learner], features, target, scaling)[0]


def cross_validate_each(
    split: Split,
    learners: Sequence[Learner],
    features: Sequence[str],
    target: str,
    scaling: Scaling | None = None,
) -> list[TrainingResult]:
    """Cross-validate several configurations of one model family, preparing the data only once."""
    scaled_split, scalers = scale_split(split, features, scaling)
    requests = [
        FitRequest(learner, fold, features)
        for learner in learners
        for fold in scaled_split.folds
    ]
    fits = learners[0].trainer(scaled_split, features, target).fit(requests)
    n_folds = len(split.folds)
    return [
        TrainingResult(split, features, fits[i : i + n_folds], scalers)
        for i in range(0, len(fits), n_folds)
    ]


def train_on_all(
    df: DataFrame,
    learners: Sequence[Learner],
    features: Sequence[str],
    target: str,
    scaling: Scaling | None = None,
) -> TrainingResult:
    """Fit several configurations of one model family on the full dataset."""
    results = cross_validate_each(Split.whole(df), learners, features, target, scaling)
    fits = [result.fits[0] for result in results]
    scalers = [scaler for result in results for scaler in result.scalers]
    return TrainingResult(results[0].split, features, fits, scalers)
