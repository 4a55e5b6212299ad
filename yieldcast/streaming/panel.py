"""Streaming jobs for daily plant reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.models.ensemble import with_model_predictions
from yieldcast.operators import impute, merge
from yieldcast.operators.keyed import DaySpan
from yieldcast.operators.lookback import Lookback
from yieldcast.plans.forecasting import stored_models
from yieldcast.plans.preparation import (
    ALL_SOURCES,
    Imputation,
    check_inputs,
    build_cleaned_sources,
)
from yieldcast.session import run_concurrently, materialize
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import ROW_KEYS, TARGET
from yieldcast.streaming.runner import Pace, append_once


def _build_batch_merger(
    inputs: Inputs, source_names: Sequence[str], pace: Pace
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a micro-batch to the static sources for its date range.

    A single-batch run cleans only those dates. A multi-batch run cleans and materializes the full
    sources once, up front.
    """
    materialized_sources = {}
    if not pace.is_one_batch:
        materialized_sources = {
            name: materialize(df)
            for name, df in build_cleaned_sources(inputs, source_names).given().items()
        }

    def join_sources(batch_df: DataFrame) -> DataFrame:
        date_range = DaySpan.of(batch_df)
        if materialized_sources:
            sources = merge.Sources(
                **{
                    name: date_range.select(df)
                    for name, df in materialized_sources.items()
                }
            )
        else:
            sources = build_cleaned_sources(inputs, source_names, date_range)
        return merge.merge_sources(
            merge.with_stations(batch_df, inputs.table("plants")), sources
        )

    return join_sources


def stream_panel_enrich(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Fill incoming reports' temperature and irradiance from station data, recording the source."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir).within("enriched_reports")
    source_names = ["temp", "irrad"]
    check_inputs(inputs, ["train"], source_names)
    join_sources = _build_batch_merger(inputs, source_names, pace)
    enriched_table = store.partitioned_table("reports", pace.part)

    def enrich_batch(batch_df: DataFrame, batch_no: int) -> None:
        filled_df = impute.fill_reported_measures(join_sources(batch_df))
        columns = [
            "temp_avg",
            "temp_source",
            "irradiance",
            "irradiance_source",
            "irradiance_m",
        ]
        append_once(enriched_table, filled_df.select(*ROW_KEYS, *columns), batch_no)

    pace.run(inputs.stream("panel_train", pace.files_per_batch), store, enrich_batch)
    return pace.result(enriched_table)


def stream_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    exp_id: str = "stored_trees",
    imputation: Imputation = Imputation(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming test rows with the mean, min and max prediction of the full-dataset models.

    Rows for plants outside clusters N and S cannot be preprocessed and are quarantined.
    """
    inputs = Inputs(spark, input_dir)
    output_store = Store(spark, output_dir)
    _, imputers, (run, model_slices) = run_concurrently(
        spark,
        [
            partial(check_inputs, inputs, ["test"], ALL_SOURCES),
            partial(imputation.models, inputs, output_store),
            partial(stored_models, inputs, output_store, exp_id, "whole", None),
        ],
    )
    join_sources = _build_batch_merger(inputs, ALL_SOURCES, pace)
    store = output_store.within("live_forecast")
    forecast_table = store.partitioned_table("forecast", pace.part)
    quarantine_table = store.partitioned_table("rows_without_cluster", pace.part)

    def score_batch(batch_df: DataFrame, batch_no: int) -> None:
        panel_df = join_sources(batch_df.withColumn("data_split", F.lit("test")))
        features_df = run.features.for_prediction(
            impute.impute_panel(panel_df, imputers, imputation.keep_measured)
        )
        predictions_df = with_model_predictions(
            features_df, "outputs", model_slices
        ).selectExpr(
            *ROW_KEYS,
            f"aggregate(outputs, 0D, (total, one) -> total + one) / size(outputs) AS {TARGET}",
            "array_min(outputs) AS pred_min",
            "array_max(outputs) AS pred_max",
        )
        with_stations_df = merge.with_stations(batch_df, inputs.table("plants"))
        rejected_df = with_stations_df.where(f"({impute.HAS_CLUSTER}) IS NOT TRUE")
        appends = [(forecast_table, predictions_df), (quarantine_table, rejected_df)]
        run_concurrently(
            spark, [partial(append_once, *append, batch_no) for append in appends]
        )

    pace.run(inputs.stream("panel_test", pace.files_per_batch), store, score_batch)
    return pace.result(forecast_table)


def stream_latest_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    window: Lookback = Lookback(),
    n_buckets: int = 8,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each plant's latest lookback window, merging late reports in date order.

    The stored windows are the only state. Plants are hashed into ``n_buckets`` partitions.
    """
    store = Store(spark, output_dir).within("latest_windows")
    windows_table = store.partitioned_table(
        "windows",
        f"pmod(xxhash64(plant_id), {n_buckets})",
        resolve=lambda versions_df: window.latest(window.rows_of(versions_df)),
    )

    def update_windows(batch_df: DataFrame, batch_no: int) -> None:
        append_once(windows_table, window.latest(batch_df), batch_no)

    reports_df = Inputs(spark, input_dir).stream("panel_train", pace.files_per_batch)
    pace.run(
        reports_df.select("plant_id", "obs_date", *window.features),
        store,
        update_windows,
    )
    return pace.result(windows_table).drop("obs_date_seq")
