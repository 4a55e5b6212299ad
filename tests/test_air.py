"""Tests for the air quality jobs. All invalid readings and timestamps are synthetic."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql_spec,
    day,
    to_pandas_df,
    stopped_before_publishing,
    to_sorted_tuples,
    write_inputs,
)
from yieldcast.errors import DataError
from yieldcast.plans import cleaning, profiling


def reading(
    time, item, raw_value, file_name="2021-09.csv", station="s", **overrides
) -> dict:
    key_fields = {"station": station, "reading_time": time, "item_name": item}
    return key_fields | {"reading": raw_value, "file_name": file_name} | overrides


EDGE_CASE_READINGS = [
    reading("2021-09-01 00:00:00", "CO", "1"),
    reading("2021-09-01 00:00:00", "CO", "1", "2021-10.csv", county="another"),
    reading("2021-09-01 00:00:00", "PM2.5", " -2.5 "),
    reading("2021-09-01 01:00:00", "CO", "2"),
    reading("2021-09-01 01:00:00", "CO", "2.0", "2021-11.csv"),
    reading("2021-09-01 01:00:00", "PM2.5", "4"),
    reading("2021-09-01 01:00:00", "PM2.5", None),
    reading("2021-09-01 02:00:30", "CO", "x"),
    reading("2021-09-01 02:00:30", "PM2.5", "17#"),
    reading("2021-09-02 03:00:00", None, "5"),
    reading("2021-10-01 04:00:00", "co", "6", "2021-10.csv"),
    reading("2021-09-01 24:00:00", "CO", "7"),
    reading(None, "CO", "7"),
    reading("2021-09-01 05:00:00", "CO", "8", "2021-09.csv.bak"),
    reading("2021-12-01 06:00:00", "CO", "9", "2021-12.csv"),
]


@pytest.fixture
def odd(tmp_path) -> str:
    wide_rows = [
        {"station": "s", "obs_day": "2021-11-30", "obs_hour": "00", "co": "1"},
        {
            "station": "s",
            "obs_day": "2021-12-01",
            "obs_hour": "24",
            "co": "#" + " " * 30,
        },
        {"station": "s", "obs_day": None, "obs_hour": "00", "co": "1"},
    ]
    return write_inputs(tmp_path, air_readings=EDGE_CASE_READINGS, air_wide=wide_rows)


def test_pivot_deduplicates_readings_and_nulls_conflicting_values(spark, odd):
    assert to_sorted_tuples(
        cleaning.air_hourly_pivot(spark, odd), "obs_hour", "co", "pm25"
    ) == [
        (0, 1, -2.5),
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]


def test_files_can_be_skipped_per_station(spark, odd):
    skipped = [("s", "2021-09.csv"), ("elsewhere", "2021-12.csv"), "2021-10.csv"]
    hourly_df = cleaning.air_hourly_pivot(spark, odd, skipped_files=skipped)
    assert to_sorted_tuples(hourly_df, "obs_hour", "co") == [(1, 2), (6, 9)]


def test_daily_stats_quarantine_discarded_cells(spark, odd, out, store):
    assert_matches_sql_spec(
        cleaning.air_daily_stats(spark, odd, out), odd, "air_daily_stats"
    )
    assert to_sorted_tuples(
        store.table("air_discarded_cells").read(), "reason", "item_name"
    ) == [
        ("bad_time", "CO"),
        ("bad_time", "CO"),
        ("conflict", "CO"),
        ("conflict", "PM2.5"),
        ("junk", "PM2.5"),
    ]


def test_strict_mode_writes_rejected_cells_before_raising(spark, odd, out, store):
    with pytest.raises(DataError, match="faulty air-quality cells"):
        cleaning.air_rejected_cells(spark, odd, out, strict=True)
    rejected_df = store.table("air_rejected_cells").read()
    assert rejected_df.count() == 6
    assert_matches_sql_spec(rejected_df, odd, "air_rejected_cells")


def test_daily_stats_handle_small_samples_constants_large_offsets_and_ties(
    spark, tmp_path
):
    daily_values = [
        [5],
        [1, 3],
        [0.1] * 7,
        [None, 1, 2, 7],
        [None],
        [1, 2, 4, 8, 16, 3.5],
        [1e9 + delta for delta in (1, 2, 4, 8, 17)],
        [2] * 500 + [3] * 499 + [10],
    ]
    wide_rows = [
        {"station": "s", "obs_day": str(day(340 + i)), "co": value and str(value)}
        for i, values in enumerate(daily_values)
        for value in values
    ]
    input_dir = write_inputs(tmp_path, air_readings=[], air_wide=wide_rows)
    daily_pdf = to_pandas_df(
        cleaning.air_daily_stats(spark, input_dir), "obs_date"
    ).filter(like="co_")

    for values, actual in zip(daily_values, daily_pdf.to_numpy(float), strict=True):
        series = pd.Series(values, dtype=float)
        centered = series - series.mean()
        has_kurtosis = series.notna().all() and series.nunique() > 1
        kurtosis = (
            (centered**4).mean() / (centered**2).mean() ** 2 - 3
            if has_kurtosis
            else np.nan
        )
        expected = [
            *series.dropna().agg(["mean", "min", "max", "median", "std", "skew"]),
            kurtosis,
        ]
        np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-9)


def test_interrupted_refresh_resumes_and_applies_each_batch_once(
    spark, odd, out, store
):
    with stopped_before_publishing("air_daily_current"):
        cleaning.air_daily_refresh(spark, odd, out)
    assert_matches_sql_spec(
        cleaning.air_daily_refresh(spark, odd, out), odd, "air_daily_refresh"
    )

    folders = store.table("air_daily_current").folders()
    assert len({folder.rsplit("/", 1)[0] for folder in folders}) == 3
    cleaning.air_daily_refresh(spark, odd, out)
    assert store.table("air_daily_current").folders() == folders


def test_refresh_ingests_late_arriving_files_for_processed_batch(
    spark, odd, tmp_path, out
):
    cleaning.air_daily_refresh(spark, odd, out)
    write_inputs(
        tmp_path,
        air_readings=[reading("2021-09-01 00:00:00", "CO", "3", "2022-01.csv")],
    )
    assert_matches_sql_spec(
        cleaning.air_daily_refresh(spark, odd, out), odd, "air_daily_refresh"
    )


def test_approximate_profile_is_close_to_exact_stats(spark, tmp_path):
    values = np.random.default_rng(1).lognormal(2, 1, 20_000).round(1)
    dense_rows = [
        reading(f"time {i // 4}", "CO", str(value)) for i, value in enumerate(values)
    ]
    sparse_rows = [
        reading(None, "O3", " 2 "),
        reading("t", "O3", "x"),
        reading("t", None, "1"),
    ]
    write_inputs(tmp_path, air_readings=dense_rows[::2])
    input_dir = write_inputs(tmp_path, air_readings=dense_rows[1::2] + sparse_rows)

    co_stats, o3_stats = (
        profiling.air_profile_approx(spark, input_dir).orderBy("item_name").collect()
    )

    assert tuple(o3_stats) == ("s", "O3", 1, *[2] * 7, 0)
    assert co_stats[2:6] == pytest.approx(
        (len(values), values.min(), values.max(), values.mean())
    )
    assert co_stats.approx_times == pytest.approx(5000, rel=0.1)
    for percentile in (25, 50, 75, 99):
        assert (values < co_stats[f"p{percentile}"]).mean() <= percentile / 100 + 0.01
        assert (values <= co_stats[f"p{percentile}"]).mean() >= percentile / 100 - 0.01
