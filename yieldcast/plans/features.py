"""Standalone feature-engineering jobs over the raw panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldcast.errors import DataError
from yieldcast.functions.text import location_key
from yieldcast.operators import encoding
from yieldcast.operators.features import (
    CONTRAST_FEATURES,
    MODULE_FEATURES,
    with_derived,
    with_module_features,
)
from yieldcast.operators.folds import FoldScheme, TimeFolds
from yieldcast.operators.impute import convert_irradiance_to_mj
from yieldcast.operators.neighbours import nearest_neighbours
from yieldcast.operators.outliers import FaultyPeriod, RowRule, Spikes
from yieldcast.plans.preparation import merged_panel
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import ROW_KEYS, TARGET

# Maps each categorical panel column to its encoded column name.
CATEGORY_CODE_COLUMNS = {
    "module_name": "module_code",
    "angle": "angle_code",
    "location_key": "location_code",
}


def drop_spike_outliers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rule: Spikes = Spikes(),
) -> DataFrame:
    """Remove known meter spikes from the training panel and report the dropped row count."""
    return _apply_rule(
        Inputs(spark, input_dir), Store(spark, output_dir), "dropped_spikes", rule
    )


def drop_faulty_period(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rule: FaultyPeriod = FaultyPeriod(),
) -> DataFrame:
    """Remove a known faulty period from the training panel and report the dropped row count."""
    return _apply_rule(
        Inputs(spark, input_dir), Store(spark, output_dir), "dropped_period", rule
    )


def _apply_rule(
    inputs: Inputs, store: Store, report_name: str, rule: RowRule
) -> DataFrame:
    train_df = inputs.table("panel_train").select(*ROW_KEYS, "capacity", TARGET)
    valid_df, dropped_df = rule.separate(
        train_df, inputs.matching("panel_train", rule.looks_at)
    )
    store.report(report_name, rule=rule, n_dropped=dropped_df.count())
    return valid_df


def module_month_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the calendar month and the six module data-sheet values to each training row."""
    inputs = Inputs(spark, input_dir).check("panel_train", "pv_modules")
    train_df = with_derived(inputs.table("panel_train"), ["month_no"])
    enriched_df = with_module_features(train_df, inputs.table("pv_modules"))
    return enriched_df.select(*ROW_KEYS, "module_name", "month_no", *MODULE_FEATURES)


def temp_irrad_features(
    spark: SparkSession,
    input_dir: str,
    *,
    features: Sequence[str] = tuple(CONTRAST_FEATURES),
) -> DataFrame:
    """Derive temperature and irradiance differences and ratios from the unimputed training rows."""
    merged_df = merged_panel(Inputs(spark, input_dir), ["train"], ["temp"])
    return with_derived(convert_irradiance_to_mj(merged_df), features).select(
        *ROW_KEYS, *features
    )


def _with_location_key(panel_df: DataFrame) -> DataFrame:
    return panel_df.selectExpr("*", f"{location_key()} AS location_key")


def label_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save label encodings for the training panel's modules, angles and locations."""
    panel_df = _with_location_key(Inputs(spark, input_dir).table("panel_train"))
    return (
        Store(spark, output_dir)
        .table("label_codes")
        .replace(encoding.fit_label_codes(panel_df, list(CATEGORY_CODE_COLUMNS)))
    )


def label_encode_test(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Apply the saved label encodings to the test panel and flag values unseen in training.

    The encodings are fitted first only if the output directory has none. With ``strict``, an unseen
    value fails the job.
    """
    store = Store(spark, output_dir)
    codes_table = store.table("label_codes")
    codes_df = (
        codes_table.read()
        if codes_table.exists()
        else label_inventory(spark, input_dir, store.location.path)
    )
    panel_df = _with_location_key(Inputs(spark, input_dir).table("panel_test"))
    encoded_df = encoding.with_codes(panel_df, codes_df, list(CATEGORY_CODE_COLUMNS))
    encoded_df = encoded_df.withColumn(
        "has_unseen", encoding.has_unseen(list(CATEGORY_CODE_COLUMNS))
    )
    if strict and (
        unseen_rows := encoded_df.where("has_unseen")
        .select("row_id", *CATEGORY_CODE_COLUMNS)
        .take(1)
    ):
        raise DataError(
            f"a test row has a value without a code: {unseen_rows[0].asDict()}"
        )
    alias_exprs = [
        f"{name}_code AS {alias}" for name, alias in CATEGORY_CODE_COLUMNS.items()
    ]
    return encoded_df.selectExpr(*ROW_KEYS, *alias_exprs, "has_unseen")


def target_encoding(
    spark: SparkSession, input_dir: str, *, folds: FoldScheme = TimeFolds()
) -> DataFrame:
    """Encode each validation row with its plant's mean generation over the fold's training rows."""
    split = folds.split(Inputs(spark, input_dir).table("panel_train"))
    encoded_df = encoding.with_target_means(split, TARGET, role="val")
    return encoded_df.select(*ROW_KEYS, "fold_no", "gen_mean", "gen_month_mean")


def plant_neighbours(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, k: int = 3
) -> DataFrame:
    """Find and save each plant's ``k`` nearest neighbours."""
    neighbours_df = nearest_neighbours(Inputs(spark, input_dir).table("plants"), k)
    return Store(spark, output_dir).table("plant_neighbours").replace(neighbours_df)
