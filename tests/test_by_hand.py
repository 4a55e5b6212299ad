"""End-to-end job tests on a three-plant fleet, checked against hand-calculated results."""

import datetime

import pytest

from tests.support import day, reports, to_sorted_tuples, write_inputs
from tests.test_air import reading
from tests.test_solar import page
from tests.test_stacking import make_entry
from yieldcast.plans import cleaning, features, preparation, profiling, splits


def report(row_id, plant, offset, **overrides) -> dict:
    return {
        "row_id": row_id,
        "plant_id": plant,
        "obs_date": day(offset),
        "capacity": 9.0,
    } | overrides


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    """Write input tables for three plants and return the input directory.

    Plant 1 has station data for its first two days, plant 2 has no stations, and plant 3 is
    missing from the plants table.
    """
    stations = {"temp_station": "t", "irrad_station": "i", "air_station": "s"}
    temp_fields = {"file_name": "t.csv", "sta_name": "t", "obs_month": "2021-01"}
    irrad_lines = [
        "",
        "Date" + ",m" * 19,
        "2021/01/01" + ",7" * 19,
        "2021/01/02" + "," * 19,
    ]
    return write_inputs(
        tmp_path_factory.mktemp("fleet"),
        panel_train=[
            report(
                0,
                1,
                0,
                generation=10.0,
                temp_avg=12.0,
                temp_m=30.0,
                module_name="M",
                angle=1.0,
            )
            | {"irradiance": 0.0, "irradiance_m": 1000.0},
            report(
                1,
                1,
                1,
                generation=20.0,
                temp_m=float("nan"),
                module_name="m",
                angle=3.0,
            ),
            report(2, 2, 31, generation=30.0, module_name="M ", angle=2.0),
            report(3, 3, 0, angle=50.0),
        ],
        panel_test=[report(4, 1, 400)],
        plants=[{"plant_id": 1, "cluster_name": "N"} | stations, {"plant_id": 2}],
        pv_modules=[dict(module_name="M", pmax=1, vmp=2, imp=3, voc=4, isc=5, eff=6)],
        temp_weather=[
            dict(
                temp_fields,
                line_no=1,
                obs_time="1",
                temp_avg="10",
                temp_max="16",
                temp_min="-4",
            ),
            dict(temp_fields, line_no=2, obs_time="2", temp_avg="11"),
        ],
        irrad_weather_lines=[
            {"file_name": "i.csv", "line_no": i, "line_text": line}
            for i, line in enumerate(irrad_lines, 1)
        ],
        air_readings=[reading("2021-01-01 05:00:00", "CO", "x")],
        air_wide=[],
        solar_pages=[
            {"fetch_id": i, "plant_id": i, "obs_date": day(0), "html": page()}
            for i in (1, 3)
        ],
        prediction_log=[
            *[make_entry(1, 13.0, hour=2)] * 2,
            make_entry(2, 99.0, hour=1),
            make_entry(3, 16.0, offset=1),
            make_entry(4, 35.0, plant=2, offset=31),
            make_entry(5, float("inf"), plant=7),
            make_entry(6, 10.0, exp_id="exact"),
            make_entry(7, 1.0, kind="test", offset=400),
            make_entry(8, 1.0, kind="OOF"),
        ],
    )


def test_source_coverage(spark, fleet):
    assert to_sorted_tuples(preparation.source_coverage(spark, fleet)) == [
        ("test", 1, True, 1, 0, 0, 0, 0, 0),
        ("train", 1, True, 2, 2, 2, 1, 1, 1),
        ("train", 2, True, 1, 0, 0, 0, 0, 0),
        ("train", 3, False, 1, 0, 0, 0, 1, 0),
    ]


def test_imputation_report(spark, fleet):
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(preparation.imputation_report(spark, fleet))
    }
    assert len(actual) == 2 * 14
    assert actual["train", "N", "temp_avg"] == (2, 1, 1, 0, 0, 1)
    assert actual["train", "N", "rh"] == (2, 0, 0, 1, 1, 0)
    assert actual["train", "N", "ws"] == (2, 0, 0, 0, 2, 0)
    assert actual["test", "N", "irradiance"] == (1, 0, 0, 0, 1, 0)


def test_module_month_features(spark, fleet):
    assert [
        row[3:]
        for row in to_sorted_tuples(features.module_month_features(spark, fleet))
    ] == [
        ("M", 1, 1, 2, 3, 4, 5, 6),
        ("m", 1, *[None] * 6),
        ("M ", 2, *[None] * 6),
        (None, 1, *[None] * 6),
    ]


def test_temp_irrad_features(spark, fleet):
    complete_row, *other_rows = (
        row[3:] for row in to_sorted_tuples(features.temp_irrad_features(spark, fleet))
    )
    assert complete_row == pytest.approx((20, 4, 16, 18, 3.6, 5, 1 / 3, 4, 1.5, 3.6e7))
    assert other_rows == [(None,) * 10] * 3


def test_feature_target_correlation(spark, fleet):
    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(profiling.feature_target_correlation(spark, fleet))
    }
    assert actual["angle"] == pytest.approx((3, 0, 0.5))
    assert actual["capacity"] == (3, 0, None)
    assert actual["temp_avg_t"] == pytest.approx((2, 100 / 3, 1))
    assert actual["temp_m"] == (1, pytest.approx(200 / 3), None)
    assert actual["co_mean"] == (0, 100, None)


def test_air_wide_clean(spark, tmp_path):
    valid_row = {
        "station": "s",
        "obs_day": "2021-12-01",
        "obs_hour": "07",
        "co": " +1.5 ",
        "no2": "#  ",
    }
    malformed_row = {
        "station": "s",
        "obs_day": "2030-01-01",
        "obs_hour": "7",
        "co": "NaN",
        "so2": "1e3",
    }
    dropped_rows = [
        valid_row | {"obs_day": text}
        for text in ("2021-11-30", "2021-12-32", "2021-12-1", None)
    ]
    input_dir = write_inputs(
        tmp_path, air_wide=[valid_row, valid_row, malformed_row, *dropped_rows]
    )
    assert to_sorted_tuples(cleaning.air_wide_clean(spark, input_dir)) == [
        *[("s", datetime.date(2021, 12, 1), 7, 1.5, *[None] * 5)] * 2,
        ("s", datetime.date(2030, 1, 1), *[None] * 7),
    ]


def test_shared_boundary_date_is_assigned_to_later_holdout_range(spark, tmp_path):
    expected_by_date = {
        "08-27": -1,
        "08-28": 0,
        "09-27": 0,
        "09-28": 1,
        "10-28": 1,
        "10-29": -1,
    }
    offsets = [
        (datetime.date.fromisoformat(f"2021-{date}") - day(0)).days
        for date in expected_by_date
    ]
    input_dir = write_inputs(tmp_path, panel_train=reports({1: offsets}))
    assert [
        row[3] for row in to_sorted_tuples(splits.holdout_date_ranges(spark, input_dir))
    ] == [*expected_by_date.values()]


def test_cold_start_plants(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, panel_train=reports({1: range(340), 2: [116, 227], 3: [3]})
    )
    assert to_sorted_tuples(
        splits.cold_start_plants(spark, input_dir).where("plant_id > 1")
    ) == [
        (0, 3, 1, 0, day(3), None, False),
        (1, 2, 0, 2, None, day(116), True),
        (1, 3, 1, 0, day(3), None, False),
        (2, 2, 2, 0, day(227), None, False),
        (2, 3, 1, 0, day(3), None, False),
    ]
