"""Data profiling jobs that summarise the inputs as tables for plotting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from yieldcast.operators import air, profile
from yieldcast.plans.preparation import merged_panel
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import (
    PANEL_NUMERIC_COLUMNS,
    ROW_KEYS,
    TARGET,
    numeric_columns,
)

NUMERIC_COLUMNS = (*PANEL_NUMERIC_COLUMNS, TARGET)
MEASUREMENTS = ("irradiance", "irradiance_m", "temp_avg", "temp_m", TARGET)


def table_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = ("panel_train", "panel_test"),
    preview_rows: int = 5,
) -> DataFrame:
    """Report each table's shape and each column's null and zero rates, and write a preview."""
    inputs = Inputs(spark, input_dir).check(*tables)
    previews = {
        f"{name}_preview": inputs.table(name).limit(preview_rows) for name in tables
    }
    Store(spark, output_dir).replace_tables(previews)
    summaries = [
        profile.column_summary(inputs.table(name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, summaries)


def univariate_profile(
    spark: SparkSession, input_dir: str, *, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute range, central tendency, mode, skewness and kurtosis of numeric training columns."""
    return profile.univariate_statistics(
        Inputs(spark, input_dir).table("panel_train"), columns
    )


def histogram_bins(
    spark: SparkSession,
    input_dir: str,
    *,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    n_bins: int = 250,
) -> DataFrame:
    """Compute equal-width histograms of the numeric training columns, including empty bins."""
    return profile.histogram(
        Inputs(spark, input_dir).table("panel_train"), columns, n_bins
    )


def density_curve(
    spark: SparkSession,
    input_dir: str,
    *,
    columns: Sequence[str] = MEASUREMENTS,
    n_points: int = 200,
) -> DataFrame:
    """Estimate a smooth density for each measurement column, to overlay on its histogram."""
    return profile.density(
        Inputs(spark, input_dir).table("panel_train"), columns, n_points
    )


def bivariate_fit(
    spark: SparkSession, input_dir: str, *, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the correlation and least-squares fit for every pair of numeric columns."""
    return profile.pairwise_fits(Inputs(spark, input_dir).table("panel_train"), columns)


def feature_target_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the completeness and target correlation of each numeric merged feature."""
    merged_df = merged_panel(Inputs(spark, input_dir), ["train"])
    return profile.target_correlations(
        merged_df, numeric_columns(merged_df, [*ROW_KEYS, TARGET]), TARGET
    )


def location_plants(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every site with its coordinates and installed capacities, for a fleet map."""
    return profile.summarize_sites(Inputs(spark, input_dir).panels())


def air_profile_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the raw air-quality readings per station and item, using sketches to avoid sorts."""
    return air.approximate_profile(Inputs(spark, input_dir).table("air_readings"))
