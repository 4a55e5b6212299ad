"""Round-trip tests for reading input tables from CSV exports.

The edge-case files and lines are synthetic.
"""

import pytest

from tests.support import (
    assert_same_rows,
    make_input_table,
    read_input,
    to_sorted_tuples,
    write_inputs,
)
from yieldcast.errors import SchemaError
from yieldcast.sources import Inputs, exports
from yieldcast.sources.schemas import AIR_READING_COLUMNS, TEMP_WEATHER_COLUMNS


def assert_same_table(spark, export_dir, source_dir: str, name: str) -> None:
    """Assert that an exported table matches its source.

    Empty strings are expected to read back as null, because an empty CSV field could be either.
    """
    expected_df = Inputs(spark, source_dir).table(name).replace("", None)
    assert_same_rows(Inputs(spark, str(export_dir)).table(name), expected_df)


def test_temperature_files_round_trip(spark, tiny, tmp_path):
    (tmp_path / "temp_weather").mkdir()
    for name, file_pdf in read_input(tiny, "temp_weather").groupby("file_name"):
        data_pdf = file_pdf.sort_values("line_no")[list(TEMP_WEATHER_COLUMNS)]
        export_pdf = data_pdf.rename(
            columns=exports.TEMP_WEATHER_HEADERS | {"stn_pres": "StnPres"}
        )
        export_pdf.to_csv(
            tmp_path / "temp_weather" / name, index=False, encoding="utf-8-sig"
        )
    assert_same_table(spark, tmp_path, tiny, "temp_weather")


@pytest.mark.parametrize(
    "headings", [TEMP_WEATHER_COLUMNS[1:], TEMP_WEATHER_COLUMNS[::-1]]
)
def test_rejects_temperature_file_with_unexpected_header(spark, tmp_path, headings):
    (tmp_path / "temp_weather").mkdir()
    (tmp_path / "temp_weather" / "odd.csv").write_text(",".join(headings) + "\n1,2\n")
    with pytest.raises(Exception, match="header of odd.csv"):
        Inputs(spark, str(tmp_path)).table("temp_weather").collect()


def test_irradiance_line_numbers_are_preserved_across_partitions(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [f"{i},°C,…,T\xa0" if i % 7 else "" for i in range(1, 400)]
    (tmp_path / "irrad_weather_lines").mkdir()
    export_path = tmp_path / "irrad_weather_lines" / "north 1+2.csv"
    export_path.write_bytes("".join(f"{line}\r\n" for line in lines).encode("cp1252"))

    actual = to_sorted_tuples(Inputs(spark, str(tmp_path)).table("irrad_weather_lines"))
    assert actual == [
        (export_path.name, line_no, line) for line_no, line in enumerate(lines, 1)
    ]


def test_air_quality_folders_round_trip(spark, tiny, tmp_path):
    for (station, name), file_pdf in read_input(tiny, "air_readings").groupby(
        ["station", "file_name"]
    ):
        station_dir = tmp_path / "air_readings" / station
        station_dir.mkdir(parents=True, exist_ok=True)
        file_pdf[list(AIR_READING_COLUMNS)].to_csv(station_dir / name, index=False)
    assert_same_table(spark, tmp_path, tiny, "air_readings")


@pytest.mark.parametrize(
    ("name", "headings"),
    [
        ("panel_train", exports.PANEL_HEADERS),
        ("air_wide", exports.AIR_WIDE_HEADERS),
        ("plants", {}),
    ],
)
def test_reads_csv_columns_in_any_order(spark, tiny, tmp_path, name, headings):
    reversed_pdf = read_input(tiny, name).iloc[:, ::-1]
    export_pdf = reversed_pdf.rename(
        columns={column: header for header, column in headings.items()}
    )
    export_pdf.to_csv(tmp_path / f"{name}.csv", index=False)
    assert_same_table(spark, tmp_path, tiny, name)


def test_missing_plant_id_is_derived_from_capacity(spark, tmp_path):
    (tmp_path / "panel_test.csv").write_text(
        "ID,Date,Temp_m,Generation,Irradiance,Capacity,Lat,Lon,Angle,Irradiance_m,Temp,Module\n"
        "7.0,2021-10-29,NaN,,9.1,438.3,24.1,120.4,4.6,3000,23,M\n"
    )
    panel_df = Inputs(spark, str(tmp_path)).table("panel_test")
    assert to_sorted_tuples(panel_df, "row_id", "plant_id", "temp_m", "temp_avg") == [
        (7, 438_300, None, 23)
    ]


def test_errors_identify_type_mismatches_and_missing_tables(spark, tmp_path):
    plants = make_input_table("plants", [{"plant_id": 1}]).set_column(
        1, "lat", [["north"]]
    )
    inputs = Inputs(spark, write_inputs(tmp_path, plants=plants))
    with pytest.raises(SchemaError, match="lat is string, not double"):
        inputs.table("plants")
    with pytest.raises(FileNotFoundError, match="pv_modules"):
        inputs.table("pv_modules")
