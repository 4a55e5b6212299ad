"""An ensemble of one experiment's fitted models, each paired with its training scaler."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.models.forest import (
    Forest,
    slice_forests,
    load_slices,
    build_node_table,
    numeric_inputs,
    get_single_slice,
    with_summed_predictions,
)
from yieldcast.models.ridge import RidgeModel
from yieldcast.operators.scaling import Scaler, scaled_columns
from yieldcast.sources.schemas import require_columns
from yieldcast.sources.store import Store


@dataclass(frozen=True)
class Ensemble:
    """Models of one family trained on ``features``, with one scaler per model or none at all."""

    features: Sequence[str]
    models: Sequence[Forest] | Sequence[RidgeModel]
    scalers: Sequence[Scaler] = ()

    def chosen(self, df: DataFrame, choice: str) -> Column:
        """Predict each row with the model at index ``choice``, or null if no model matches."""
        require_columns(df, self.features, "the table to predict")
        inputs = numeric_inputs(df, self.features)
        if self.scalers:
            inputs |= scaled_columns(df, self.scalers, choice)
        return self.models[0].predict_chosen(self.models, choice, inputs)

    def each(self, df: DataFrame) -> list[Column]:
        """Return one prediction column per model."""
        return [self._subset([i]).chosen(df, "0") for i in range(len(self.models))]

    def mean(self, df: DataFrame) -> Column:
        """Return the unweighted mean of the models' predictions."""
        if not self.is_linear and not self.scalers:
            return replace(self, models=[Forest.average(self.models)]).chosen(df, "0")
        return reduce(add, self.each(df)) / len(self.models)

    @property
    def is_linear(self) -> bool:
        return isinstance(self.models[0], RidgeModel)

    def slices(self) -> Iterator[Ensemble]:
        """Split into size-limited ensembles whose predictions sum to this ensemble's."""
        model_slices = [self.models] if self.is_linear else slice_forests(self.models)
        return (replace(self, models=models) for models in model_slices)

    def _subset(self, indices: Sequence[int]) -> Ensemble:
        scalers = [self.scalers[i] for i in indices] if self.scalers else ()
        return Ensemble(self.features, [self.models[i] for i in indices], scalers)

    def save(self, store: Store, target: str, model_type: str) -> None:
        """Save the models as type ``fold`` or ``whole``. Trees are written to a node table."""
        if not self.is_linear:
            nodes = build_node_table(store.spark, self.models, target, model_type)
            store.table(f"{model_type}_trees").replace(nodes)
        store.document(f"{model_type}_models").write(
            {
                "target": target,
                "features": self.features,
                "scalers": self.scalers,
                "ridge": self.models if self.is_linear else (),
            }
        )

    @classmethod
    def load(
        cls, store: Store, model_type: str, model_nos: Sequence[int] | None = None
    ) -> Ensemble:
        """Load all models written by ``save``, or only those in ``model_nos`` that exist."""
        return get_single_slice(cls.load_slices(store, model_type, model_nos))

    @classmethod
    def load_slices(
        cls, store: Store, model_type: str, model_nos: Sequence[int] | None = None
    ) -> Iterator[Ensemble]:
        """Like ``load``, but read one slice at a time to support models of any size."""
        metadata = store.document(f"{model_type}_models").read()
        if ridges := dict(enumerate(metadata["ridge"])):
            model_slices = [
                {i: ridges[i] for i in ridges if model_nos is None or i in model_nos}
            ]
            if not model_slices[0]:
                raise DataError(
                    f"there is no {model_type} model numbered {list(model_nos)}"
                )
        else:
            nodes = store.table(f"{model_type}_trees").read()
            model_slices = load_slices(nodes, metadata["target"], model_type, model_nos)
        for models in model_slices:
            scalers = (
                [metadata["scalers"][i] for i in models] if metadata["scalers"] else ()
            )
            yield cls(metadata["features"], list(models.values()), scalers)


def with_prediction(
    df: DataFrame,
    output_col: str,
    slices: Iterable[Ensemble],
    choice: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the mean prediction, or that of model ``choice`` if given."""
    predict = (
        Ensemble.mean if choice is None else partial(Ensemble.chosen, choice=choice)
    )
    return with_summed_predictions(df, output_col, slices, predict)


def with_model_predictions(
    df: DataFrame, output_col: str, slices: Iterable[Ensemble]
) -> DataFrame:
    """Add an array column ``output_col`` with one prediction per model."""

    def predict(ensemble: Ensemble, input_df: DataFrame) -> Column:
        return F.array(*ensemble.each(input_df))

    return with_summed_predictions(
        df, output_col, slices, predict, partial(F.zip_with, f=add)
    )
