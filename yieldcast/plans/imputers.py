"""Train the models that impute module sensor readings for cluster N."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.models.boosting import Boosting
from yieldcast.models.validation import cross_validate
from yieldcast.operators import impute
from yieldcast.operators.folds import FoldScheme, TimeFolds
from yieldcast.plans.experiment import Experiment, ExperimentRun
from yieldcast.plans.feature_set import DataConfig
from yieldcast.plans.preparation import imputer_id, merged_panel
from yieldcast.session import cached, run_concurrently
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import ROW_KEYS, TARGET

# Features used to impute each module sensor.
IMPUTER_CONFIGS = (
    DataConfig(
        target="temp_m",
        features=(
            "lat",
            "stn_pres_min_i",
            "irradiance",
            "sun_light_hr",
            "sun_rise",
            "irradiance_i",
            "temp_max_i",
            "rh_i",
            "ws",
            "ws_i",
            "wd_gust_i",
            "precp_max10",
            "no2_std",
            "o3_kurt",
            "month_no",
        ),
        categories=("location_key", "angle"),
        code_by_target=True,
        row_rules=(),
    ),
    DataConfig(
        target="irradiance_m",
        features=(
            "capacity",
            "angle",
            "stn_pres_max",
            "sun_light_hr",
            "sun_rise",
            "sun_set",
            "irradiance_i",
            "temp_min",
            "temp_avg_i",
            "rh_min",
            "co_median",
            "month_no",
        ),
        categories=("location_key",),
        code_by_target=True,
        row_rules=(),
    ),
)


def train_imputers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learner: Boosting = Boosting(),
    folds: FoldScheme = TimeFolds(n_folds=1),
    imputers: Sequence[DataConfig] = IMPUTER_CONFIGS,
) -> DataFrame:
    """Train module sensor imputers on cluster S and impute cluster N's unreliable readings.

    Each sensor gets five seeded models, saved as the experiment ``impute_<sensor>``. The result
    contains their mean prediction alongside the measured value. Early stopping on ``folds`` selects
    the number of trees. That search excludes categorical features to avoid leakage, because their
    target encodings are fitted on all labels.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    sensors = [data_config.target for data_config in imputers]
    required_cols = {
        "data_split",
        "cluster_name",
        "capacity",
        TARGET,
        *ROW_KEYS,
        *sensors,
        *folds.columns,
    }
    required_cols.update(
        *(data_config.features + data_config.categories for data_config in imputers)
    )
    filled_df = impute.fill_from_stations(merged_panel(inputs))
    panel_df = filled_df.select(
        [name for name in filled_df.columns if name in required_cols]
    )

    def fit_imputer(data_config: DataConfig) -> ExperimentRun:
        experiment = Experiment(
            imputer_id(data_config.target), data_config, learner, folds
        )
        run = ExperimentRun(inputs, store, experiment)
        trusted_df = panel_df.where(f"data_split = 'train' AND {impute.IS_TRUSTED}")
        with run.features.for_training(trusted_df) as train_df:
            cv_result = cross_validate(
                folds.split(train_df),
                learner,
                data_config.uncoded_features,
                data_config.target,
            )
            run.folder.table("length_search").replace(cv_result.curves())
            run.retrain(train_df, cv_result.best_rounds)
        return run

    with cached(panel_df):
        measured_cols = {f"{sensor}_measured": F.col(sensor) for sensor in sensors}
        untrusted_df = panel_df.where(f"NOT {impute.IS_TRUSTED}").withColumns(
            measured_cols
        )
        for run in run_concurrently(
            spark, [partial(fit_imputer, data_config) for data_config in imputers]
        ):
            untrusted_df = run.predict(untrusted_df, "whole", run.data.target)
        imputed_df = untrusted_df.select(
            "data_split", *ROW_KEYS, *measured_cols, *sensors
        )
        return store.table("imputed_sensors").replace(imputed_df)
