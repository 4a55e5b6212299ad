"""Profiling statistics for exploratory charts. Each profile scans all its columns together."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from yieldcast.functions.numeric import constant_at, quoted, snap_to_zero
from yieldcast.functions.shape import DistributionStats
from yieldcast.functions.text import location_key
from yieldcast.operators.keyed import melt, column_name_at
from yieldcast.operators.ranking import exact_quantiles
from yieldcast.session import checkpointed
from yieldcast.sources.schemas import numeric_columns

# This many bins per bandwidth keeps the density's binning error well under one percent.
_BINS_PER_BANDWIDTH = 64

# Spark computes variance from deviations from the running mean, so it is exactly 0 for a constant.
_CORRELATION = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"


def _melt_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return melt(df, columns).where("value IS NOT NULL")


def _aggregate_columns(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    template = (
        "struct(count({0}) n, min({0}) low, max({0}) high, stddev({0}) deviation)"
    )
    return list(
        df.selectExpr(
            *(template.format(f"double({quoted(name)})") for name in columns)
        ).first()
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return the table's shape and each column's null and zero percentages, with their ranks."""
    columns = df.columns
    numeric_cols = numeric_columns(df)
    counts = ", ".join(
        f"""struct(count_if({quoted(name)} IS NULL) AS n_null,
                   count_if({f"{quoted(name)} = 0" if name in numeric_cols else "false"}) AS n_zero)"""
        for name in columns
    )
    totals = df.selectExpr("count(*) AS n_rows", f"array({counts}) AS counts")
    per_column = totals.selectExpr(
        "n_rows", "posexplode(counts) AS (feature_no, counts)"
    )
    rank = "row_number() OVER (PARTITION BY n_rows ORDER BY counts.{} DESC, column_name)".format
    return per_column.withColumn("column_name", column_name_at(columns)).selectExpr(
        "column_name",
        "n_rows",
        f"{len(columns)} AS n_columns",
        "try_divide(100D * counts.n_null, n_rows) AS null_pct",
        "try_divide(100D * counts.n_zero, n_rows) AS zero_pct",
        f"{rank('n_null')} AS null_rank",
        f"{rank('n_zero')} AS zero_rank",
    )


def extent_aggregates(df: DataFrame) -> list[Column]:
    """Build aggregates for the row count, first and last dates as strings, and total null count."""
    null_flags = ", ".join(f"isnull({quoted(name)})" for name in df.columns)
    aggregates = [
        "count(*) AS n_rows",
        "string(min(obs_date)) AS first_date",
        "string(max(obs_date)) AS last_date",
        f"coalesce(sum(size(array_remove(array({null_flags}), false))), 0) AS null_cells",
    ]
    return list(map(F.expr, aggregates))


def univariate_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's range, mean, exact median, smallest mode, skewness and kurtosis.

    The table is scanned once for value counts, from which all statistics are derived.
    """
    value_counts = (
        _melt_non_null(df, columns)
        .groupBy("feature_no", "value")
        .agg(F.count("*").alias("n"))
    )
    counts = checkpointed(value_counts)
    quantiles = exact_quantiles(counts, ["feature_no"], 3)
    medians = [
        quantiles[i,][1] if (i,) in quantiles else None for i in range(len(columns))
    ]
    stats = DistributionStats("value", constant_at(medians, "feature_no"), "n")
    mode = "min(struct(-n, value)).value AS mode_value"
    summary = (
        counts.groupBy("feature_no")
        .agg(*map(F.expr, [*stats.sums, mode]))
        .selectExpr("*", *stats.moments)
        .selectExpr(
            "feature_no",
            "value_n AS n_values",
            "value_min AS min_value",
            "value_max AS max_value",
            f"{snap_to_zero('value_mean')} AS mean_value",
            "value_median AS median_value",
            "mode_value",
            f"{snap_to_zero(stats.sample_skewness)} AS skew_value",
            f"{snap_to_zero(stats.sample_kurtosis)} AS kurt_value",
        )
    )
    all_features = _feature_index(df, columns).join(summary, "feature_no", "left")
    return all_features.drop("feature_no").fillna(0, "n_values")


def _feature_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, so that columns without values still appear in the output."""
    indices = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS feature_no"
    )
    return indices.withColumn("feature", column_name_at(columns))


def histogram(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count values in ``n_bins`` equal-width bins between each column's minimum and maximum."""
    stats = _aggregate_columns(df, columns)
    ranges = [
        (s.low - 0.5, s.high + 0.5) if s.n and s.low == s.high else (s.low, s.high)
        for s in stats
    ]
    low, high = (
        constant_at(bounds, "feature_no") for bounds in zip(*ranges, strict=True)
    )
    bin_no = f"int(least(floor((value - {low}) / ({high} - {low}) * {n_bins}), {n_bins - 1}))"
    counts = (
        _melt_non_null(df, columns)
        .groupBy("feature_no", F.expr(bin_no).alias("bin_no"))
        .count()
    )
    non_empty_features = _feature_index(df, columns).where(f"{low} IS NOT NULL")
    bins = non_empty_features.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no"
    )
    bin_edge = f"({low} + ({{}}) * ({high} - {low}) / {n_bins})".format
    return bins.join(counts, ["feature_no", "bin_no"], "left").selectExpr(
        "feature",
        "bin_no",
        f"{snap_to_zero(bin_edge('bin_no'))} AS bin_start",
        f"{snap_to_zero(bin_edge('bin_no + 1'))} AS bin_end",
        "coalesce(count, 0) AS n_values",
    )


def density(df: DataFrame, columns: Sequence[str], n_points: int) -> DataFrame:
    """Compute each column's Gaussian kernel density estimate at ``n_points`` evenly spaced points.

    The bandwidth follows Scott's rule. Values are pre-aggregated into the counts and means of
    narrow bins, and each bin contributes only to nearby grid points. This avoids evaluating the
    kernel for every combination of value and point.
    """
    stats = [
        s if s.n and s.low < s.high else None for s in _aggregate_columns(df, columns)
    ]
    n = constant_at((s and s.n for s in stats), "feature_no")
    low = constant_at((s and s.low for s in stats), "feature_no")
    span = constant_at((s and s.high - s.low for s in stats), "feature_no")
    bandwidth = constant_at(
        (s and s.deviation * s.n**-0.2 for s in stats), "feature_no"
    )
    # Beyond this many bandwidths, all values combined contribute under 0.1% of one value's peak.
    radius = math.sqrt(2 * math.log(1000 * max((s.n for s in stats if s), default=1)))

    bin_no = F.expr(f"floor((value - {low}) / {bandwidth} * {_BINS_PER_BANDWIDTH})")
    bins = (
        _melt_non_null(df, columns)
        .where(f"{n} IS NOT NULL")
        .groupBy("feature_no", bin_no)
        .agg(F.count("*").alias("weight"), F.avg("value").alias("centre"))
    )
    grid_index = f"(centre {{}} {radius}D * {bandwidth} - {low}) / {span} * {n_points - 1}".format
    nearby_points = f"""sequence(int(greatest(floor({grid_index("-")}), 0)),
                        int(least(ceil({grid_index("+")}), {n_points - 1})))"""
    grid_value = f"({low} + point_no * {span} / {n_points - 1})"
    kernel = f"exp(-pow((centre - {grid_value}) / {bandwidth}, 2) / 2)"
    kernel_sums = (
        bins.selectExpr("*", f"explode({nearby_points}) AS point_no")
        .groupBy("feature_no", "point_no")
        .agg(F.expr(f"sum(weight * {kernel}) AS mass"))
    )
    varying_features = _feature_index(df, columns).where(f"{n} IS NOT NULL")
    points = varying_features.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point_no"
    )
    return points.join(kernel_sums, ["feature_no", "point_no"], "left").selectExpr(
        "feature",
        "point_no",
        f"{snap_to_zero(grid_value)} AS grid_value",
        f"{bandwidth} AS bandwidth",
        f"coalesce(mass, 0) / ({n} * {bandwidth} * sqrt(2 * pi())) AS density",
    )


def pairwise_fits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation and least-squares line for every pair of ``columns``."""
    pairs = list(combinations(columns, 2))
    x_cols, y_cols = zip(*pairs, strict=True)
    pair_structs = ", ".join(
        f"struct(double({quoted(x)}) AS x, double({quoted(y)}) AS y)" for x, y in pairs
    )
    points = df.selectExpr(f"posexplode(array({pair_structs})) AS (feature_no, point)")
    slope = "try_divide(covar_pop(x, y), var_pop(x))"
    aggregates = [
        "count(*) AS n",
        f"{snap_to_zero(_CORRELATION)} AS correlation",
        f"{snap_to_zero(slope)} AS slope",
        f"{snap_to_zero(f'avg(y) - {slope} * avg(x)')} AS intercept",
    ]
    valid_points = points.select("feature_no", "point.*").where(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    fits = valid_points.groupBy("feature_no").agg(*map(F.expr, aggregates))
    pair_index = _feature_index(df, x_cols).withColumn(
        "feature_y", column_name_at(y_cols)
    )
    return pair_index.join(fits, "feature_no", "left").selectExpr(
        "feature AS feature_x",
        "feature_y",
        "coalesce(n, 0) AS n_pairs",
        "correlation",
        "slope",
        "intercept",
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute each column's coverage and correlation with ``target`` over the labelled rows."""
    labelled = df.where(F.col(target).isNotNull())
    points = melt(
        labelled, columns, keep=[f"double({quoted(target)}) AS target"]
    ).selectExpr("feature_no", "value AS x", "IF(value IS NULL, NULL, target) AS y")
    aggregates = [
        "count(x) AS n",
        "100D * count_if(x IS NULL) / count(*) AS null_pct",
        f"{snap_to_zero(_CORRELATION)} AS correlation",
    ]
    correlations = points.groupBy("feature_no").agg(*map(F.expr, aggregates))
    return (
        _feature_index(df, columns)
        .join(correlations, "feature_no", "left")
        .selectExpr("feature", "coalesce(n, 0) AS n_pairs", "null_pct", "correlation")
    )


def summarize_sites(panels: DataFrame) -> DataFrame:
    """Return one row per site, with its distinct capacities and plant count.

    Daily rows are deduplicated to plants before the shuffle, then to distinct capacities, so each
    site's array holds only the values needed in the output.
    """
    with_coordinates = panels.where("lat IS NOT NULL AND lon IS NOT NULL")
    plants = with_coordinates.select("lat", "lon", "plant_id", "capacity").distinct()
    per_site = plants.groupBy("lat", "lon").agg(
        F.sort_array(F.collect_set("capacity")).alias("capacities"),
        F.count_distinct("plant_id").alias("n_plants"),
    )
    return per_site.selectExpr(f"{location_key()} AS location_key", "*")
