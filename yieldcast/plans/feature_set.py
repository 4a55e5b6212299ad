"""Configure a model's training data and build its features from a panel."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from yieldcast.functions.numeric import quoted
from yieldcast.operators import encoding
from yieldcast.operators.features import (
    DERIVED_FEATURES,
    MODULE_FEATURES,
    with_derived,
    with_module_features,
)
from yieldcast.operators.outliers import (
    NotRecent,
    OutOfSeason,
    RowRule,
    Spikes,
    apply_rules,
)
from yieldcast.operators.pool import neighbour_feature_names, require_out_of_fold
from yieldcast.plans.publishing import load_prediction_log, with_stacking_features
from yieldcast.session import cached
from yieldcast.settings import setting
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import ROW_KEYS, TARGET, require_columns
from yieldcast.sources.store import Table


@setting
class DataConfig:
    """Row and feature selection for model training.

    Attributes:
        target: Column to predict. Rows with a null target are excluded from training.
        features: Panel columns, derived features and module data-sheet values.
        categories: Categorical columns to encode as ``<name>_code``. Trees treat label-encoded
            columns as unordered.
        code_by_target: Use mean target encoding instead of label encoding in sorted order.
        meta_features: Previous experiments whose predictions for the same row are used as features.
        neighbour_features: Pairs of a previous experiment and a number of nearest plants, whose
            same-day predictions are used as features.
        row_rules: Rules for dropping training rows. Never applied at prediction time.
    """

    target: str = TARGET
    features: tuple[str, ...] = (
        "irradiance_m",
        "sea_pres",
        "irradiance",
        "sun_set",
        "rh_min",
        "temp_m2temp_ratio",
        "irrad_m2irrad_ratio",
    )
    categories: tuple[str, ...] = ()
    code_by_target: bool = False
    meta_features: tuple[str, ...] = ()
    neighbour_features: tuple[tuple[str, int], ...] = ()
    row_rules: tuple[RowRule, ...] = (Spikes(),)

    @property
    def uncoded_features(self) -> list[str]:
        neighbour_cols = neighbour_feature_names(dict(self.neighbour_features))
        return [*self.features, *self.meta_features, *neighbour_cols]

    @property
    def stacked_on(self) -> list[str]:
        """IDs of the experiments whose predictions are used as stacking features."""
        return list(
            dict.fromkeys([*self.meta_features, *dict(self.neighbour_features)])
        )

    @property
    def code_features(self) -> list[str]:
        return [f"{name}_code" for name in self.categories]

    @property
    def model_features(self) -> list[str]:
        """All model input columns."""
        return [*self.uncoded_features, *self.code_features]


# Plant-reported features only, so a model can be trained without the preparation step.
REPORTED_DATA_CONFIG = DataConfig(
    features=("capacity", "angle", "irradiance", "irradiance_m", "temp_avg", "temp_m"),
    row_rules=(),
)


def load_labelled_panel(inputs: Inputs) -> DataFrame:
    """Load the raw training panel, excluding rows with null generation."""
    return inputs.table("panel_train").where(f"{TARGET} IS NOT NULL")


def build_season_recency_rules(inputs: Inputs) -> dict[str, RowRule]:
    """Build the season and recency rules that limit history to rows resembling the test period."""
    return {
        "season": OutOfSeason.of(inputs.table("panel_test")),
        "recency": NotRecent(),
    }


@dataclass(frozen=True)
class FeatureSet:
    """Builds the features configured in ``data`` consistently for training and prediction.

    Attributes:
        inputs: Source of module data, plant locations and logged predictions.
        store: Source of pooled predictions.
        codes: Table that persists category encodings between training and prediction.
        keep: Additional columns to retain for training, such as the fold grouping column.
    """

    data: DataConfig
    inputs: Inputs
    store: Store
    codes: Table
    keep: Sequence[str] = ()

    def added_to(self, panel_df: DataFrame) -> DataFrame:
        """Add the unencoded features missing from ``panel_df``, raising on unknown features."""
        data_config = self.data
        required_cols = dict.fromkeys(
            [*data_config.uncoded_features, *data_config.categories]
        )
        missing_cols = [name for name in required_cols if name not in panel_df.columns]
        df = with_derived(
            panel_df, [name for name in missing_cols if name in DERIVED_FEATURES]
        )
        if set(missing_cols) & set(MODULE_FEATURES):
            df = with_module_features(df, self.inputs.table("pv_modules"))
        if set(missing_cols) - {*data_config.features, *data_config.categories}:
            prediction_log = load_prediction_log(self.inputs, self.store)
            neighbour_counts = dict(data_config.neighbour_features)
            df = with_stacking_features(
                df,
                prediction_log,
                self.inputs,
                data_config.meta_features,
                neighbour_counts,
            )
        require_columns(df, list(required_cols), "the configured panel")
        return df

    @contextmanager
    def for_training(self, panel_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the labelled rows that pass the row rules, with their features.

        Also fits and saves the category encodings. The required columns are cached because rules
        and folds scan the rows several times. Raises if an experiment used for stacking has no
        out-of-fold predictions.
        """
        data_config = self.data
        if data_config.stacked_on:
            require_out_of_fold(
                load_prediction_log(self.inputs, self.store), data_config.stacked_on
            )
        rule_cols = [*ROW_KEYS, "capacity", TARGET]
        required_cols = [
            *rule_cols,
            *self.keep,
            data_config.target,
            *data_config.uncoded_features,
            *data_config.categories,
        ]
        labelled_df = self.added_to(panel_df).where(
            f"{quoted(data_config.target)} IS NOT NULL"
        )
        with cached(
            labelled_df.selectExpr(*map(quoted, dict.fromkeys(required_cols)))
        ) as candidates_df:
            train_df = apply_rules(candidates_df, data_config.row_rules)
            if data_config.categories and data_config.code_by_target:
                self.codes.replace(
                    encoding.fit_target_codes(
                        train_df, data_config.categories, data_config.target
                    )
                )
            elif data_config.categories:
                self.codes.replace(
                    encoding.fit_label_codes(train_df, data_config.categories)
                )
            yield self._with_codes(train_df)

    def for_prediction(self, panel_df: DataFrame) -> DataFrame:
        """Build features for every row of ``panel_df`` using the saved category encodings."""
        return self._with_codes(self.added_to(panel_df))

    def _with_codes(self, df: DataFrame) -> DataFrame:
        """Encode categories. Unseen values get null, or the global mean with target encoding."""
        if not self.data.categories:
            return df
        codes_df = self.codes.read()
        encoded_df = encoding.with_codes(df, codes_df, self.data.categories)
        if not self.data.code_by_target:
            return encoding.mark_unordered(encoded_df, self.data.code_features)
        (global_mean,) = codes_df.selectExpr(
            "sum(label_code * n_rows) / sum(n_rows)"
        ).first()
        return encoded_df.fillna(global_mean or 0.0, self.data.code_features)
