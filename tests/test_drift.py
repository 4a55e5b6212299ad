"""Tests for feature drift computed across multiple blocks of rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from yieldcast.operators import drift


def test_block_sketch_size_is_bounded():
    batch = pa.record_batch({"member": np.ones(40_000, bool), "x": np.arange(40_000.0)})
    (sketches,) = drift._build_block_sketches(["all"], [batch])
    assert sketches["n"].to_pylist() == [40_000] and sketches.nbytes < batch.nbytes / 15


def test_blocks_are_weighted_by_row_count(spark):
    train_df = spark.range(180_000, numPartitions=1).union(
        spark.range(180_000, 200_000, 1, 7)
    )
    (row,) = drift.compute_drift(
        train_df, {"all": F.lit(True)}, spark.range(150_000), ["id"]
    ).collect()
    assert (row.n_train, row.n_test) == (200_000, 150_000)
    assert row.ks_distance == pytest.approx(0.25, abs=0.002)


def test_reports_features_when_test_set_is_empty(spark):
    df = spark.range(4)
    result_df = drift.compute_drift(df, {"all": F.lit(True)}, df.limit(0), ["id"])
    assert to_sorted_tuples(result_df) == [("all", "id", 4, 0, 0, None, None)]
