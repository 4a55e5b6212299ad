"""Streaming jobs for the experiment prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldcast.operators import pool
from yieldcast.session import cached
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import PLANT_DAY, TARGET
from yieldcast.streaming.runner import Pace


def stream_pool_wide(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    experiments: Sequence[str] = ("exp_a", "exp_b", "exp_c", "exp_d"),
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the prediction pool, pivoted to one column per experiment.

    Each prediction is stored with its version, so a late older run cannot overwrite a newer one.
    """
    store = Store(spark, output_dir).within("wide_pool")
    entries_table = store.partitioned_table(
        "entries", pace.part, resolve=pool.merge_wide_entries
    )

    def append_batch(batch_df: DataFrame, _: int) -> None:
        entries_table.append(pool.pivot_entries(batch_df, experiments))

    pace.run(
        Inputs(spark, input_dir).stream("prediction_log", pace.files_per_batch),
        store,
        append_batch,
    )
    return pool.extract_wide_predictions(pace.result(entries_table))


def stream_error_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the prediction and metered generation streams and update daily error metrics.

    Meter readings are stored alongside predictions as entries of kind ``metered``, so the join
    matches no matter how late either side arrives. Metrics are recomputed only for the dates in
    each micro-batch.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir).within("error_monitor")
    inputs.check("prediction_log", "panel_train")
    entries_table = store.partitioned_table(
        "entries", pace.part, resolve=pool.current_entries
    )
    daily_table = store.partitioned_table("daily", pace.part)
    predictions_df = inputs.stream("prediction_log", pace.files_per_batch).where(
        "pred_kind = 'oof'"
    )
    readings_df = inputs.stream("panel_train", pace.files_per_batch).selectExpr(
        "row_id AS entry_id", "'metered' AS pred_kind", *PLANT_DAY, f"{TARGET} AS pred"
    )

    def update_daily_errors(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.select("obs_date").distinct()) as dates_df:
            entries_table.upsert(batch_df)
            current_df = entries_table.read_around(dates_df, ["obs_date"]).join(
                dates_df, "obs_date", "left_semi"
            )
            actuals_df = current_df.where("pred_kind = 'metered'").selectExpr(
                *PLANT_DAY, f"pred AS {TARGET}"
            )
            errors_df = pool.with_errors(
                current_df.where("pred_kind = 'oof'"), actuals_df
            )
            updated_df = pool.error_summary(errors_df, "obs_date")
            # Rewrites are cheap: partitions hold one row per experiment and day at any fleet size.
            partitions = daily_table.parts_of(dates_df)
            unchanged_df = daily_table.read_parts(partitions, updated_df).join(
                dates_df, "obs_date", "left_anti"
            )
            daily_table.replace_parts(partitions, updated_df.unionByName(unchanged_df))

    pace.run(
        predictions_df.unionByName(readings_df, allowMissingColumns=True),
        store,
        update_daily_errors,
    )
    return daily_table.read()
