"""Tests that reruns into the same output directory process input changes incrementally."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql_spec,
    day,
    make_input_table,
    reports,
    count_written_rows,
    stopped_before_publishing,
    to_sorted_tuples,
    write_inputs,
)
from tests.test_air import reading
from tests.test_stacking import make_entry
from yieldcast.plans import cleaning
from yieldcast.plans.publishing import PredictionPool
from yieldcast.sources import Inputs
from yieldcast.sources.files import Location
from yieldcast.streaming import air, panel, pool
from yieldcast.streaming.runner import Pace

MONTH_ENTRIES = [make_entry(i, 1.0, plant=i // 30, offset=i % 30) for i in range(300)]


def test_restart_with_different_partitioning_keeps_one_row_per_key(
    spark, tmp_path, out, store
):
    inputs = write_inputs(
        tmp_path,
        prediction_log=[make_entry(1, 1.0, offset=40)],
        panel_train=reports({1: [0], 2: [0]}),
    )
    pool.stream_pool_wide(spark, inputs, out)
    panel.stream_latest_window(spark, inputs, out)
    write_inputs(
        tmp_path,
        prediction_log=[make_entry(2, 2.0, offset=40)],
        panel_train=reports({1: [1], 2: [1]}),
    )
    wide_df = pool.stream_pool_wide(
        spark, inputs, out, pace=Pace(period="day", compact=True)
    )
    windows_df = panel.stream_latest_window(spark, inputs, out, n_buckets=64)
    assert to_sorted_tuples(wide_df, "exp_a") == [(2,)]
    assert store.within("wide_pool").table("entries").read().count() == 1
    assert to_sorted_tuples(windows_df, "plant_id", "n_rows") == [(1, 2), (2, 2)]


def test_redelivered_file_replaces_previous_version_after_interrupted_run(
    spark, tmp_path, out
):
    unchanged_row = reading("2021-09-01 01:00:00", "CO", "3.0", "2021-10.csv")
    original_rows = [
        reading(f"2021-09-0{day_no} 00:00:00", "CO", "1.0", "2021-09.csv")
        for day_no in (1, 2)
    ]
    revised_rows = [
        reading(f"2021-09-0{day_no} 00:00:00", "CO", "9.0", "2021-09.csv")
        for day_no in (1, 3)
    ]
    inputs = write_inputs(tmp_path, air_readings=[unchanged_row, *original_rows])
    cleaning.air_daily_refresh(spark, inputs, out)
    (file,) = Path(inputs).glob("air_readings.parquet/*")
    pq.write_table(
        make_input_table("air_readings", [unchanged_row, *revised_rows]), file
    )
    with stopped_before_publishing("air_delivered_cells"):
        cleaning.air_daily_refresh(spark, inputs, out)
    daily_df = cleaning.air_daily_refresh(spark, inputs, out).selectExpr(
        "day(obs_date) d", "co_mean"
    )
    assert to_sorted_tuples(daily_df) == [(1, 6), (3, 9)]


def test_fingerprint_detects_same_size_change_in_nested_file(spark, tmp_path):
    file = tmp_path / "station" / "2021-01.csv"
    file.parent.mkdir()
    file.write_text("1.0")
    os.utime(file, (1, 1))
    initial_fingerprint = Location(spark, tmp_path).fingerprint()
    assert Location(spark, tmp_path).fingerprint() == initial_fingerprint
    file.write_text("9.0")
    assert Location(spark, tmp_path).fingerprint() != initial_fingerprint


@pytest.mark.parametrize(
    ("job", "most_rows"),
    [
        (pool.stream_pool_wide, 1),
        (pool.stream_error_monitor, 31),
        (air.stream_air_dedupe, 1),
        (air.stream_air_daily_stats, 2),
    ],
)
def test_single_row_batch_does_not_rewrite_entire_month(
    spark, tmp_path, out, job, most_rows
):
    timestamps = [
        f"{day(offset)} {hour:02}:00:00" for offset in range(30) for hour in range(10)
    ]
    inputs = write_inputs(
        tmp_path,
        prediction_log=MONTH_ENTRIES,
        panel_test=[],
        panel_train=reports(
            dict.fromkeys(range(10), range(30)), generation=lambda *_: 2.0
        ),
        air_readings=[reading(timestamp, "CO", "1") for timestamp in timestamps],
    )
    job(spark, inputs, out)
    initial_count = count_written_rows(out)
    late_reading = reading(f"{day(3)} 23:00:00", "CO", "5")
    write_inputs(
        tmp_path, prediction_log=[make_entry(999, 5.0)], air_readings=[late_reading]
    )
    assert_matches_sql_spec(job(spark, inputs, out), inputs, job.__name__)
    assert initial_count >= 300 and count_written_rows(out) - initial_count <= most_rows


def test_upsert_reads_only_batch_key_range(spark, tmp_path, store):
    log_df = Inputs(spark, write_inputs(tmp_path, prediction_log=MONTH_ENTRIES)).table(
        "prediction_log"
    )
    prediction_pool = PredictionPool(store)
    batch_df = log_df.where("entry_id = 33")
    prediction_pool.apply(log_df)
    prediction_pool.apply(batch_df)
    in_range_df = prediction_pool.table.read_around(batch_df, ["plant_id", "obs_date"])
    assert (
        to_sorted_tuples(in_range_df, "entry_id") == [(33,)]
        and count_written_rows(store.location.path) == 301
    )
    (scan,) = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        in_range_df._jdf.queryExecution().sparkPlan().collectLeaves()
    )
    assert "GreaterThanOrEqual(obs_date,2021-01-04)" in scan.metadata().apply(
        "PushedFilters"
    )
