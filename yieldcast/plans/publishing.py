"""Publish predictions to the submission file and to the prediction pool used for stacking."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.operators import pool
from yieldcast.operators.neighbours import nearest_neighbours
from yieldcast.session import run_concurrently, materialize
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import PLANT_DAY, ROW_KEYS, TARGET


class PredictionPool:
    """The latest predictions of every experiment, partitioned by experiment and prediction kind."""

    def __init__(self, store: Store):
        partition_expr = "crc32(concat(exp_id, '/', pred_kind))"
        self.table = store.partitioned_table(
            "pool", partition_expr, False, pool.current_entries
        )

    def apply(self, entries: DataFrame) -> None:
        """Upsert log entries, keeping the latest run per key. Idempotent and order-independent."""
        self.table.upsert(entries)

    def record(
        self, predictions: DataFrame, pred_kind: str, columns: Mapping[str, str]
    ) -> None:
        """Upsert predictions. ``columns`` maps each experiment ID to its prediction column."""
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        prediction_structs = [
            F.struct(F.lit(exp_id).alias("exp_id"), F.col(c).alias("pred"))
            for exp_id, c in columns.items()
        ]
        entries = predictions.select(
            F.inline(F.array(*prediction_structs)),
            F.lit(pred_kind).alias("pred_kind"),
            *PLANT_DAY,
            F.expr(f"TIMESTAMP_NTZ '{now}' AS written_at"),
            F.col("row_id").alias("entry_id"),
        )
        self.table.upsert(entries)


def load_prediction_log(inputs: Inputs, store: Store) -> DataFrame:
    """Return the union of the input prediction log and the predictions recorded in ``store``."""
    pool_table = PredictionPool(store).table
    if not pool_table.exists():
        return inputs.table("prediction_log")
    if not inputs.has("prediction_log"):
        return pool_table.read()
    log_df = inputs.table("prediction_log")
    # Anti-join to avoid duplicates, since the pool may have been populated from this same log.
    return log_df.unionByName(
        pool_table.read().join(log_df, [*pool.POOL_KEY, *pool.VERSION], "left_anti")
    )


def with_stacking_features(
    panel: DataFrame,
    log_df: DataFrame,
    inputs: Inputs,
    experiments: Sequence[str] = (),
    neighbour_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add the predictions of ``experiments`` for each row, and those for its plant's neighbours."""
    counts = dict(neighbour_counts or {})
    wide_df = pool.extract_wide_predictions(
        pool.pivot_entries(log_df, list(dict.fromkeys([*experiments, *counts])))
    )
    if not counts:
        return pool.with_meta_features(panel, wide_df, experiments)
    # The pool is looked up once per neighbour, so materialize it to avoid recomputation.
    wide_df, neighbours = run_concurrently(
        inputs.spark,
        [
            lambda: materialize(wide_df.drop("last_written_at")),
            lambda: materialize(
                nearest_neighbours(inputs.table("plants"), max(counts.values()))
            ),
        ],
    )
    if experiments:
        panel = pool.with_meta_features(panel, wide_df, experiments)
    return pool.with_neighbour_features(panel, wide_df, neighbours, counts)


def publish_forecast(
    store: Store, forecast: DataFrame, exp_id: str, *extra_cols: str
) -> DataFrame:
    """Save a forecast of the test rows, write its submission, and record it in the pool.

    The submission is a directory of CSV files with the header ``ID,Generation``. Read in file name
    order, the rows are sorted by ID, so a large forecast never has to go through a single task.
    """
    forecast_store = store.within("forecasts").within(exp_id)
    saved_df = forecast_store.table("forecast").replace(
        forecast.select(*ROW_KEYS, *extra_cols, TARGET)
    )
    submission = saved_df.selectExpr("row_id AS ID", f"{TARGET} AS Generation").orderBy(
        "ID"
    )
    run_concurrently(
        store.spark,
        [
            lambda: forecast_store.table("submission").replace(
                submission, file_format="csv"
            ),
            lambda: PredictionPool(store).record(saved_df, "test", {exp_id: TARGET}),
        ],
    )
    return saved_df
