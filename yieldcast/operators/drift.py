"""Feature distribution drift between subsets of the training data and the test set."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.functions.batches import iter_column_blocks
from yieldcast.functions.numeric import quoted
from yieldcast.operators.keyed import column_name_at

# Quantiles per distribution. This keeps the KS distance within 0.002 of the exact value.
N_QUANTILES = 1_000

# Rows a task sorts per block, and points it samples per column at evenly spaced ranks.
_BLOCK_ROWS = 50_000
_BLOCK_POINTS = 2_000

_SKETCH_KEY_SCHEMA = "subset_name string, feature_no int"


def compute_drift(
    train_df: DataFrame,
    subsets: Mapping[str, Column],
    test_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Compute counts, null percentages and Kolmogorov-Smirnov distance per subset and feature.

    Each input is scanned once to build mergeable quantile sketches, which all later steps use.
    """
    train_sketches = _build_sketches(train_df, subsets, features, "train")
    # Add a non-test placeholder row so every feature is listed even if the test set is empty.
    flagged = test_df.select(*map(quoted, features), F.lit(True).alias("_is_test"))
    placeholder = test_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "false AS _is_test"
    )
    flagged = flagged.unionByName(placeholder, allowMissingColumns=True)
    test_sketches = _build_sketches(
        flagged, {"test": F.col("_is_test")}, features, "test"
    )
    test_sketches = test_sketches.withColumn(
        "subset_name", F.explode(F.lit(list(subsets)))
    )
    keys = ["subset_name", "feature_no"]
    joined = test_sketches.join(train_sketches, keys, "left").fillna(0, "n_train")

    metrics = ["n_train", "n_test", "train_null_pct", "test_null_pct"]
    cdf_steps = [
        f"transform({side}_quantiles, x -> struct(x, {sign} AS step))"
        for side, sign in (("train", 1), ("test", -1))
    ]
    merged = joined.selectExpr(
        *keys, *metrics, f"inline_outer(concat({', '.join(cdf_steps)}))"
    )
    cdf_gap = (
        F.abs(F.sum("step").over(Window.partitionBy(keys).orderBy("x"))) / N_QUANTILES
    )
    grouped = merged.withColumn("gap", cdf_gap).groupBy(*keys, *metrics)
    ks_df = grouped.agg(F.max("gap").alias("ks_distance"))
    return ks_df.select(
        "subset_name",
        column_name_at(features).alias("feature"),
        *metrics,
        "ks_distance",
    )


def _round_significand(values: np.ndarray) -> np.ndarray:
    """Round to 32 significant bits (Veltkamp splitting) so float noise is not reported as drift."""
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = values * (2**21 + 1.0)
        rounded = scaled - (scaled - values)
    return np.where(np.isnan(rounded), values, rounded)


def _build_sketches(
    df: DataFrame, subsets: Mapping[str, Column], features: Sequence[str], side: str
) -> DataFrame:
    flags = [F.coalesce(condition, F.lit(False)) for condition in subsets.values()]
    columns = [*flags, *(F.expr(f"double({quoted(name)})") for name in features)]
    projected = df.select(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    block_sketches = projected.mapInArrow(
        partial(_build_block_sketches, list(subsets)),
        f"{_SKETCH_KEY_SCHEMA}, n_rows long, n long, points binary",
    )
    stats_schema = (
        f"n_{side} long, {side}_null_pct double, {side}_quantiles array<double>"
    )
    grouped = block_sketches.groupBy("subset_name", "feature_no")
    return grouped.applyInArrow(
        lambda group: _merge_sketches(group, side),
        f"{_SKETCH_KEY_SCHEMA}, {stats_schema}",
    )


def _build_block_sketches(
    subsets: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the row count, non-null count and quantile points per block, subset and feature."""
    for columns in iter_column_blocks(batches, _BLOCK_ROWS):
        subset_indices = [*map(np.flatnonzero, columns[: len(subsets)])]
        sketches = []
        for feature_no, column in enumerate(
            map(_round_significand, columns[len(subsets) :])
        ):
            for name, row_indices in zip(subsets, subset_indices, strict=True):
                values = np.sort(column[row_indices])
                n = values.searchsorted(np.nan)
                n_points = min(n, _BLOCK_POINTS)
                points = values[
                    (2 * np.arange(n_points) + 1) * n // max(2 * n_points, 1)
                ]
                sketches.append(
                    (name, np.int32(feature_no), len(row_indices), n, points.tobytes())
                )
        names = ["subset_name", "feature_no", "n_rows", "n", "points"]
        yield pa.record_batch([*map(pa.array, zip(*sketches, strict=True))], names)


def _merge_sketches(sketches: pa.Table, side: str) -> pa.Table:
    counts = sketches["n"].to_numpy()
    n_rows = sketches["n_rows"].to_numpy().sum()
    points = [np.frombuffer(buffer) for buffer in sketches["points"].to_pylist()]
    sizes = np.array([*map(len, points)])
    n = counts.sum()
    quantiles = None
    if n:
        values = np.concatenate(points)
        order = values.argsort()
        ranks = np.repeat(counts / np.maximum(sizes, 1), sizes)[order].cumsum()
        levels = (np.arange(N_QUANTILES) + 0.5) / N_QUANTILES
        quantiles = values[order[ranks.searchsorted(levels * n)]]
    return pa.table(
        {
            **{name: sketches[name][:1] for name in ("subset_name", "feature_no")},
            f"n_{side}": [n],
            f"{side}_null_pct": pa.array(
                [100 * ((n_rows - n) / n_rows) if n_rows else None], "f8"
            ),
            f"{side}_quantiles": pa.array([quantiles], pa.list_(pa.float64())),
        }
    )
