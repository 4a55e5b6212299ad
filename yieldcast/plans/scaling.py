"""Scale the panel's numeric features per fold, fitting on training rows only to avoid leakage.

Each job scales the given ``columns``, or all numeric features by default, and saves its scalers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldcast.operators.folds import FoldScheme, Split, TimeFolds
from yieldcast.operators.scaling import (
    Scaler,
    Scaling,
    replicate_per_fold,
    scale_by_fold,
)
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import PANEL_NUMERIC_COLUMNS, ROW_KEYS


def _fit(
    inputs: Inputs, store: Store, scaling: Scaling, folds: FoldScheme
) -> tuple[Split, Sequence[Scaler]]:
    split = folds.split(
        inputs.table("panel_train").select(*ROW_KEYS, *PANEL_NUMERIC_COLUMNS)
    )
    scalers = scaling.fit(split)
    store.document(f"{scaling.method}_scalers").write(scalers)
    return split, scalers


def _scale_folds(
    inputs: Inputs, store: Store, scaling: Scaling, folds: FoldScheme
) -> DataFrame:
    split, scalers = _fit(inputs, store, scaling, folds)
    return scale_by_fold(split.memberships(), scalers).select(
        "fold_no", "row_id", "fold_role", *PANEL_NUMERIC_COLUMNS
    )


def scale_minmax(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = (),
    folds: FoldScheme = TimeFolds(),
) -> DataFrame:
    """Min-max scale the numeric features using each fold's training range."""
    scaling = Scaling("minmax", tuple(columns))
    return _scale_folds(
        Inputs(spark, input_dir), Store(spark, output_dir), scaling, folds
    )


def scale_standard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = (),
    folds: FoldScheme = TimeFolds(),
) -> DataFrame:
    """Standardise the numeric features using each fold's training mean and standard deviation."""
    scaling = Scaling("standard", tuple(columns))
    return _scale_folds(
        Inputs(spark, input_dir), Store(spark, output_dir), scaling, folds
    )


def scale_quantile_normal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = (),
    n_quantiles: int = 500,
    folds: FoldScheme = TimeFolds(),
) -> DataFrame:
    """Map numeric features to a normal distribution using each fold's exact training quantiles."""
    scaling = Scaling("quantile", tuple(columns), n_quantiles)
    return _scale_folds(
        Inputs(spark, input_dir), Store(spark, output_dir), scaling, folds
    )


def scale_quantile_approx(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = (),
    n_quantiles: int = 500,
    folds: FoldScheme = TimeFolds(),
) -> DataFrame:
    """Map numeric features to a normal distribution using approximate quantiles to avoid a sort."""
    scaling = Scaling("approx_quantile", tuple(columns), n_quantiles)
    return _scale_folds(
        Inputs(spark, input_dir), Store(spark, output_dir), scaling, folds
    )


def scale_test_with_saved(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    method: str = "standard",
) -> DataFrame:
    """Scale the test panel with each fold's saved scaler, so that inference matches training.

    Training rows are read only if the output directory has no scalers for ``method`` yet.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    scalers_doc = store.document(f"{method}_scalers")
    if scalers_doc.get() is None:
        _fit(inputs, store, Scaling(method), TimeFolds())
    scalers = scalers_doc.read()
    replicated_df = replicate_per_fold(inputs.table("panel_test"), len(scalers))
    return scale_by_fold(replicated_df, scalers).select(
        "fold_no", "row_id", *PANEL_NUMERIC_COLUMNS
    )
