"""Feature scaling, fitted on each fold's training rows and applicable to any rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.normal import normal_scores
from yieldcast.functions.numeric import constant_at, quoted, snap_to_zero
from yieldcast.operators.folds import Split
from yieldcast.operators.keyed import melt
from yieldcast.operators.ranking import exact_quantiles
from yieldcast.settings import setting
from yieldcast.sources.schemas import ROW_KEYS, TARGET, numeric_columns, require_columns

METHODS = ("minmax", "standard", "quantile", "approx_quantile")

_NON_FEATURE_COLUMNS = (*ROW_KEYS, TARGET, "segment", "val_fold", "holdout_fold")

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


@setting
class Scaler:
    """One fold's fitted parameters per column: an offset and a divisor, or quantile knots.

    A column with no non-null training values has empty parameters.
    """

    is_linear: bool
    figures: Mapping[str, tuple[float, ...]]


@setting
class Scaling:
    """Scaling configuration. All numeric features are scaled if ``columns`` is empty."""

    method: str = "standard"
    columns: tuple[str, ...] = ()
    n_quantiles: int = 500

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"the scaling method must be one of {METHODS}, not {self.method!r}"
            )
        if self.n_quantiles < 2:
            raise ValueError("at least two quantiles are needed")

    def fit(self, split: Split) -> tuple[Scaler, ...]:
        """Fit one scaler per fold in a single scan of the data."""
        columns = self.columns or numeric_columns(
            split.rows, exclude=_NON_FEATURE_COLUMNS
        )
        require_columns(split.rows, columns, "the table to scale")
        compute_params = (
            self._exact_knots if self.method == "quantile" else self._aggregate
        )
        params = compute_params(split, columns)
        return tuple(
            Scaler(
                self.method in ("minmax", "standard"),
                {
                    name: tuple(params.get((fold_no, i)) or ())
                    for i, name in enumerate(columns)
                },
            )
            for fold_no in range(len(split.folds))
        )

    def _exact_knots(self, split: Split, columns: Sequence[str]) -> dict:
        train_df = split.rows.where(
            F.col("segment").isin([s for f in split.folds for s in f.train])
        )
        values = melt(train_df, columns, keep=["segment"]).where("value IS NOT NULL")
        counts = values.groupBy("segment", "feature_no", "value").agg(
            F.count("*").alias("n")
        )
        fold_counts = split.memberships(counts, "train").drop("segment", "fold_role")
        return exact_quantiles(fold_counts, ["fold_no", "feature_no"], self.n_quantiles)

    def _aggregate(self, split: Split, columns: Sequence[str]) -> dict:
        levels = f"from_json('{np.linspace(0, 1, self.n_quantiles).tolist()}', 'array<double>')"
        params_expr = {
            "minmax": "array(min({x}), IF(min({x}) = max({x}), 1D, max({x}) - min({x})))",
            "standard": """IF(min({x}) = max({x}), array(min({x}), 1D),
                              array(avg({x}), stddev_pop({x})))""",
            "approx_quantile": f"approx_percentile({{x}}, {levels}, {_SKETCH_ACCURACY})",
        }[self.method]
        template = f"IF(count({{x}}) = 0, NULL, {params_expr}) AS figures_{{i}}"
        aggregates = [
            template.format(x=f"double({quoted(n)})", i=i)
            for i, n in enumerate(columns)
        ]
        folds = (
            split.memberships(role="train")
            .groupBy("fold_no")
            .agg(*map(F.expr, aggregates))
        )
        return {
            (fold_no, i): params
            for fold_no, *row in folds.collect()
            for i, params in enumerate(row)
        }


def scaled_columns(
    df: DataFrame, scalers: Sequence[Scaler], choice: str
) -> dict[str, Column]:
    """Return each fitted column scaled by ``scalers[choice]``, with missing results set to 0."""
    require_columns(df, scalers[0].figures, "the table to scale")
    scale = _scale_linear if scalers[0].is_linear else _scale_to_normal
    return {
        name: scale(
            f"double({quoted(name)})",
            [scaler.figures[name] for scaler in scalers],
            choice,
        )
        for name in scalers[0].figures
    }


def scale_by_fold(df: DataFrame, scalers: Sequence[Scaler]) -> DataFrame:
    """Scale each row with the scaler for its ``fold_no``."""
    return df.withColumns(scaled_columns(df, scalers, "fold_no"))


def replicate_per_fold(df: DataFrame, n_folds: int) -> DataFrame:
    """Replicate each row once per ``fold_no``, so that every fold's model can score unseen data."""
    return df.selectExpr("*", f"explode(sequence(0, {n_folds - 1})) AS fold_no")


def _scale_linear(
    value: str, figures: Sequence[tuple[float, ...]], choice: str
) -> Column:
    offsets, divisors = zip(
        *(params or (None, None) for params in figures), strict=True
    )
    scaled = f"(({value} - {constant_at(offsets, choice)}) / {constant_at(divisors, choice)})"
    return F.expr(f"coalesce({snap_to_zero(scaled)}, 0D)")


def _scale_to_normal(
    value: str, figures: Sequence[tuple[float, ...]], choice: str
) -> Column:
    knots_by_scaler = {
        i: np.array(params) for i, params in enumerate(figures) if params
    }

    @F.arrow_udf("double")
    def to_normal(index_batch: pa.Array, value_batch: pa.Array) -> pa.Array:
        scaler_indices = index_batch.to_numpy(zero_copy_only=False)
        values = value_batch.to_numpy(zero_copy_only=False)
        scores = np.zeros(len(values))
        for i, knots in knots_by_scaler.items():
            mask = (scaler_indices == i) & ~np.isnan(values)
            scores[mask] = normal_scores(values[mask], knots)
        return pa.array(scores)

    return to_normal(F.expr(choice), F.expr(value))
