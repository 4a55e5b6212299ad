"""The pool of experiment predictions, and the stacking features and scores derived from it.

Experiments log one entry per prediction. Reruns and duplicate deliveries produce multiple entries
per key; the *current* entry is the most recently written one, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.functions.numeric import (
    count_non_null,
    mean_non_null,
    quoted,
    rmse,
    snap_to_zero,
)
from yieldcast.operators.keyed import (
    prepare_for_skew_join,
    latest_per_key,
    assert_unique_keys,
)
from yieldcast.sources.schemas import PLANT_DAY, ROW_KEYS, TARGET

WIDE_KEY = ("pred_kind", *PLANT_DAY)
POOL_KEY = ("exp_id", *WIDE_KEY)
VERSION = ("written_at", "entry_id")

# Training rows must only use out-of-fold predictions, or the label would leak into the features.
KIND_OF_SPLIT = "IF(data_split = 'train', 'oof', 'test')"


def current_entries(log: DataFrame) -> DataFrame:
    """Deduplicate the log, keeping the latest entry for each key."""
    return latest_per_key(log.select(*POOL_KEY, "pred", *VERSION), POOL_KEY, VERSION)


def require_out_of_fold(log: DataFrame, experiments: Sequence[str]) -> None:
    """Raise ``DataError`` if an experiment has no non-null out-of-fold predictions.

    Such an experiment would produce an all-null training feature.
    """
    usable = log.where("pred_kind = 'oof' AND pred IS NOT NULL").select("exp_id")
    found = usable.where(F.col("exp_id").isin(list(experiments))).distinct().collect()
    if missing := sorted(set(experiments) - {exp_id for (exp_id,) in found}):
        raise DataError(f"the pool has no out-of-fold predictions of {missing}")


def pivot_entries(log: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """Pivot to one row per kind and plant-day, with each experiment's current entry as a struct.

    The structs sort by version, so ``merge_wide_entries`` can merge these tables later.
    """
    entry = F.struct(*VERSION, "pred")
    latest = [
        F.max(F.when(F.col("exp_id") == name, entry)).alias(name)
        for name in experiments
    ]
    return (
        log.where(F.col("exp_id").isin(list(experiments)))
        .groupBy(*WIDE_KEY)
        .agg(*latest)
    )


def merge_wide_entries(entries: DataFrame) -> DataFrame:
    """Merge unioned ``pivot_entries`` outputs, keeping the latest entry per key and experiment."""
    latest = [
        F.max(quoted(name)).alias(name)
        for name in entries.columns
        if name not in WIDE_KEY
    ]
    return entries.groupBy(*WIDE_KEY).agg(*latest)


def extract_wide_predictions(entries: DataFrame) -> DataFrame:
    """Extract the predictions and each row's latest write time from ``pivot_entries`` output."""
    names = [quoted(name) for name in entries.columns if name not in WIDE_KEY]
    return entries.selectExpr(
        *WIDE_KEY,
        *(f"{name}.pred AS {name}" for name in names),
        f"array_max(array({', '.join(f'{name}.written_at' for name in names)})) AS last_written_at",
    )


def with_meta_features(
    panel: DataFrame, wide_df: DataFrame, experiments: Sequence[str]
) -> DataFrame:
    """Add one prediction column per experiment. Fails unless the join is one-to-one."""
    keyed_panel = assert_unique_keys(
        panel.withColumn("pred_kind", F.expr(KIND_OF_SPLIT)), WIDE_KEY, "the panel"
    )
    predictions = wide_df.select(*WIDE_KEY, *map(quoted, experiments))
    return keyed_panel.join(predictions, list(WIDE_KEY), "left").drop("pred_kind")


def neighbour_feature_names(neighbour_counts: Mapping[str, int]) -> list[str]:
    """Return the names of the columns added by ``with_neighbour_features``."""
    return [
        f"{name}_n{rank}" for name, k in neighbour_counts.items() for rank in range(k)
    ]


def with_neighbour_features(
    panel: DataFrame,
    wide_df: DataFrame,
    neighbours: DataFrame,
    neighbour_counts: Mapping[str, int],
) -> DataFrame:
    """Add ``<experiment>_n<i>``, the same-day prediction for the plant's i-th neighbour.

    ``neighbour_counts`` gives the number of neighbours per experiment. The lowest plant ids at a
    dense site are neighbours of every plant there, which makes them hot keys. Each join is
    therefore keyed by neighbour and date, never by plant alone.
    """
    ranks = range(max(neighbour_counts.values()))
    ids = [
        F.expr(f"max(IF(neighbour_no = {i}, neighbour_id, NULL)) AS _n{i}")
        for i in ranks
    ]
    df = panel.withColumn("pred_kind", F.expr(KIND_OF_SPLIT))
    df = df.join(
        prepare_for_skew_join(neighbours.groupBy("plant_id").agg(*ids)),
        "plant_id",
        "left",
    )
    for i in ranks:
        features = [
            F.col(quoted(name)).alias(f"{name}_n{i}")
            for name, k in neighbour_counts.items()
            if i < k
        ]
        neighbour_preds = wide_df.select(
            "pred_kind", F.col("plant_id").alias(f"_n{i}"), "obs_date", *features
        )
        df = df.join(neighbour_preds, ["pred_kind", f"_n{i}", "obs_date"], "left").drop(
            f"_n{i}"
        )
    return df.drop("pred_kind")


def blend_predictions(
    panel: DataFrame, wide_df: DataFrame, experiments: Sequence[str]
) -> DataFrame:
    """Return the mean and count (``n_models``) of each row's non-null predictions."""
    names = [quoted(name) for name in experiments]
    return with_meta_features(panel, wide_df, experiments).selectExpr(
        *ROW_KEYS,
        f"{count_non_null(names)} AS n_models",
        f"{mean_non_null(names)} AS {TARGET}",
    )


def validate(log: DataFrame, panels: DataFrame) -> DataFrame:
    """Reconcile the log one-to-one with the panel, counting mismatches per experiment and kind."""
    entries = (
        log.where("pred_kind IN ('oof', 'test')")
        .groupBy(*POOL_KEY, *VERSION, F.isnull("pred").alias("is_null"))
        .agg(F.count("*").alias("n_rows"))
    )
    key_stats = entries.groupBy(*POOL_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_entries"),
        F.max_by("is_null", F.struct(*VERSION)).alias("is_null"),
    )
    expected = panels.selectExpr(
        f"{KIND_OF_SPLIT} AS pred_kind", *PLANT_DAY, "1 AS in_panel"
    )
    aggregates = [
        "sum(n_rows) AS n_rows",
        "sum(n_entries) AS n_entries",
        "count(*) AS n_keys",
        "count_if(n_entries > 1) AS n_rewritten",
        "count_if(in_panel IS NULL) AS n_orphan",
        "count_if(is_null) AS n_null",
    ]
    grouped = key_stats.join(expected, list(WIDE_KEY), "left").groupBy(
        "exp_id", "pred_kind"
    )
    expected_counts = expected.groupBy("pred_kind").agg(
        F.count("*").alias("n_expected")
    )
    n_missing = "coalesce(n_expected, 0) - (n_keys - n_orphan)"
    return (
        grouped.agg(*map(F.expr, aggregates))
        .join(expected_counts, "pred_kind", "left")
        .selectExpr(
            "exp_id",
            "pred_kind",
            "n_rows",
            "n_entries",
            "n_keys",
            "n_rewritten",
            "n_orphan",
            f"{n_missing} AS n_missing",
            "n_null",
            f"n_orphan + {n_missing} + n_null = 0 AS is_complete",
        )
    )


def with_errors(latest_entries: DataFrame, panel: DataFrame) -> DataFrame:
    """Join non-null predictions to labelled rows and add ``error`` (prediction minus target)."""
    predictions = latest_entries.where("pred IS NOT NULL").select(
        "exp_id", *PLANT_DAY, "pred"
    )
    labelled = predictions.join(panel.where(f"{TARGET} IS NOT NULL"), list(PLANT_DAY))
    return labelled.withColumn("error", F.expr(f"pred - {TARGET}"))


def error_summary(errors: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``rmse`` and signed ``mean_error`` by experiment and ``group_cols``."""
    aggregates = [
        "count(*) AS n_rows",
        f"{snap_to_zero(rmse('error'))} AS rmse",
        f"{snap_to_zero('avg(error)')} AS mean_error",
    ]
    return errors.groupBy("exp_id", *group_cols).agg(*map(F.expr, aggregates))


def fold_scores(errors: DataFrame) -> DataFrame:
    """Compute each experiment's RMSE per ``fold_no``, plus its mean RMSE, pooled RMSE and rank.

    The windows process only one row per experiment and fold, regardless of pool size.
    """
    scores = error_summary(errors, "fold_no").drop("mean_error")
    exp_window = "OVER (PARTITION BY exp_id)"
    summary = scores.selectExpr(
        "*",
        f"avg(rmse) {exp_window} AS mean_rmse",
        f"sqrt(sum(n_rows * rmse * rmse) {exp_window} / sum(n_rows) {exp_window}) AS pooled_rmse",
    )
    return summary.withColumn(
        "exp_rank", F.dense_rank().over(Window.orderBy("mean_rmse", "exp_id"))
    )


def with_error_share(summary: DataFrame) -> DataFrame:
    """Add each group's share of its experiment's squared error to an ``error_summary``."""
    squared_error = "n_rows * rmse * rmse"
    totals = summary.groupBy("exp_id").agg(F.expr(f"sum({squared_error}) AS _total"))
    share = F.expr(snap_to_zero(f"try_divide({squared_error}, _total)"))
    return (
        summary.join(prepare_for_skew_join(totals), "exp_id")
        .withColumn("error_share", share)
        .drop("_total")
    )
