"""Tests for merging, imputation and the staged pipeline that persists both results."""

import pandas as pd
import pytest

from tests.support import (
    day,
    to_sorted_tuples,
    write_inputs,
)
from yieldcast.models.forest import NODE_COLUMNS, Forest
from yieldcast.operators import impute, merge
from yieldcast.plans import preparation
from yieldcast.session import create_small_dataframe

NUMERIC_COLUMNS = (
    *("lat", "lon", "temp_m", "irradiance_m", "temp_avg_t"),
    *impute.FILLABLE_MEASURES,
    *(f"{name}_i" for name in impute.FILLABLE_MEASURES),
)
CONSTANT_FOREST = Forest(
    pd.DataFrame([(0, 1, None, 0.0, True, 7.0)], columns=NODE_COLUMNS)
)


def make_merged_df(spark, *row_specs: tuple[str, str | None, dict]):
    """Build a merged DataFrame from (split, cluster, non-null numeric values) tuples."""
    key_schema = "row_id long, obs_date date, data_split string, cluster_name string"
    rows = [
        (row_id, day(0), split, cluster, *map(values.get, NUMERIC_COLUMNS))
        for row_id, (split, cluster, values) in enumerate(row_specs)
    ]
    return create_small_dataframe(
        spark,
        rows,
        ", ".join([key_schema, *(f"{name} double" for name in NUMERIC_COLUMNS)]),
    )


def test_merge_preserves_all_rows_and_suffixes_only_conflicting_columns(spark):
    panel_df = create_small_dataframe(
        spark,
        [(1, day(0), "a", "b", 1.0), (2, day(0), None, "B", 2.0)],
        "plant_id long, obs_date date, temp_station string, irrad_station string, temp_avg double",
    )
    schema = "station string, obs_date date, temp_avg double, rh double"
    sources = merge.Sources(
        temp=create_small_dataframe(
            spark, [("a", day(0), 3.0, 4.0), (None, day(0), 0.0, 0.0)], schema
        ),
        irrad=create_small_dataframe(
            spark, [("b", day(0), 5.0, 6.0), ("b", day(1), 0.0, 0.0)], schema
        ),
    )
    joined_df = merge.merge_sources(panel_df, sources)

    assert joined_df.columns[4:] == [
        "temp_avg",
        "temp_avg_t",
        "rh",
        "temp_avg_i",
        "rh_i",
    ]
    assert [row[4:] for row in to_sorted_tuples(joined_df)] == [
        (1, 3, 4, 5, 6),
        (2, None, None, None, None),
    ]


def test_imputed_columns_depend_on_split_and_cluster(spark):
    station_values = {"irradiance_i": 1.0, "ws_i": 2.0, "rh_i": 3.0}
    groups = [
        ("train", "N"),
        ("train", "S"),
        ("test", "N"),
        ("test", "n"),
        ("test", None),
    ]
    imputed_df = impute.fill_from_stations(
        make_merged_df(spark, *[(*group, station_values) for group in groups])
    )
    assert to_sorted_tuples(imputed_df, "row_id", "irradiance", "ws", "rh") == [
        (0, 1, None, 3),
        (1, 1, 2, 3),
        (2, None, 2, 3),
    ]


def test_corrects_only_training_temperatures_well_above_station_reading(spark):
    cases = [
        ("train", 22.0, 20.0, 21),
        ("train", 20.1, 20.0, 20.1),
        ("train", 18.0, 20.0, 18),
        ("train", 2.0, 0.0, 1),
        ("train", -2.0, 0.0, -2),
        ("train", -4.0, -2.0, -3),
        ("train", 22.0, None, 22),
        ("train", None, 20.0, 20),
        ("test", 22.0, 20.0, 22),
    ]
    rows = [
        (split, "S", {"temp_avg": temp, "temp_avg_t": station_temp})
        for split, temp, station_temp, _ in cases
    ]
    imputed_df = impute.impute_panel(make_merged_df(spark, *rows), {})
    assert [temp for _, temp in to_sorted_tuples(imputed_df, "row_id", "temp_avg")] == [
        c[3] for c in cases
    ]


@pytest.mark.parametrize(("keep_measured", "measured_north"), [(False, 7), (True, 30)])
def test_module_sensors_are_predicted_in_cluster_n_only(
    spark, keep_measured, measured_north
):
    measured = {"temp_m": 30.0, "irradiance_m": 1000.0}
    merged_df = make_merged_df(
        spark,
        *[("test", cluster, values) for cluster in "NS" for values in (measured, {})],
    )
    imputed_df = impute.impute_panel(
        merged_df, {"temp_m": impute.SensorModel([CONSTANT_FOREST])}, keep_measured
    )
    assert to_sorted_tuples(imputed_df, "row_id", "temp_m", "irradiance_m") == [
        (0, measured_north, 3.6),
        (1, 7, None),
        (2, 30, 3.6),
        (3, None, None),
    ]


def test_preparation_validates_inputs_before_writing(spark, tmp_path, out, store):
    with pytest.raises(FileNotFoundError):
        preparation.prepare_data(spark, write_inputs(tmp_path, temp_weather=[]), out)
    assert not store.location.exists()
