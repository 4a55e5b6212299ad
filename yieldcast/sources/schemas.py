"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from yieldcast.errors import SchemaError

PLANT_DAY = ("plant_id", "obs_date")
STATION_DAY = ("station", "obs_date")
ROW_KEYS = ("row_id", *PLANT_DAY)
TARGET = "generation"

# Numeric plant attributes and daily measurements in the panel, excluding the label.
PANEL_NUMERIC_COLUMNS = (
    "lat",
    "lon",
    "capacity",
    "angle",
    "irradiance",
    "irradiance_m",
    "temp_avg",
    "temp_m",
)

# Columns of a temperature station export, in file order.
TEMP_WEATHER_COLUMNS = (
    "obs_time",
    "stn_pres",
    "sea_pres",
    "stn_pres_max",
    "stn_pres_max_time",
    "stn_pres_min",
    "stn_pres_min_time",
    "temp_avg",
    "temp_max",
    "temp_max_time",
    "temp_min",
    "temp_min_time",
    "td_dew_point",
    "rh",
    "rh_min",
    "rh_min_time",
    "ws",
    "wd",
    "ws_gust",
    "wd_gust",
    "gust_time",
    "precp",
    "precp_hour",
    "precp_max10",
    "precp_max10_time",
    "precp_max60",
    "precp_max60_time",
    "sun_shine",
    "sun_shine_rate",
    "globl_rad",
    "visb_mean",
    "evap_a",
    "uvi_max",
    "uvi_max_time",
    "cloud_amount",
    "obs_month",
    "sta_name",
)

# Columns of a monthly air-quality export, in file order.
AIR_READING_COLUMNS = (
    "site_id",
    "site_name",
    "county",
    "item_id",
    "item_label",
    "item_name",
    "item_unit",
    "reading_time",
    "reading",
)


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_PLANT_DAY_SCHEMA = {"plant_id": "bigint", "obs_date": "date"}
_FILE_LINE_SCHEMA = {"file_name": "string", "line_no": "bigint"}
_PANEL_SCHEMA = {
    "row_id": "bigint",
    **_PLANT_DAY_SCHEMA,
    **_columns_of_type("double", "lat", "lon", "irradiance", "temp_avg"),
    "module_name": "string",
    **_columns_of_type(
        "double", "capacity", "angle", "irradiance_m", "temp_m", "generation"
    ),
}

SCHEMAS: dict[str, dict[str, str]] = {
    "panel_train": _PANEL_SCHEMA,
    "panel_test": _PANEL_SCHEMA,
    "plants": {
        "plant_id": "bigint",
        **_columns_of_type("double", "lat", "lon"),
        **_columns_of_type(
            "string", "temp_station", "irrad_station", "air_station", "cluster_name"
        ),
    },
    "pv_modules": {
        "module_name": "string",
        **_columns_of_type("double", "pmax", "vmp", "imp", "voc", "isc", "eff"),
    },
    "temp_weather": {
        **_FILE_LINE_SCHEMA,
        **_columns_of_type("string", *TEMP_WEATHER_COLUMNS),
    },
    "irrad_weather_lines": {**_FILE_LINE_SCHEMA, "line_text": "string"},
    "air_readings": _columns_of_type(
        "string", "station", "file_name", *AIR_READING_COLUMNS
    ),
    "air_wide": _columns_of_type(
        "string",
        "station",
        "obs_day",
        "obs_hour",
        "co",
        "no2",
        "o3",
        "pm10",
        "pm25",
        "so2",
    ),
    "solar_pages": {"fetch_id": "bigint", **_PLANT_DAY_SCHEMA, "html": "string"},
    "prediction_log": {
        "entry_id": "bigint",
        **_columns_of_type("string", "exp_id", "pred_kind"),
        **_PLANT_DAY_SCHEMA,
        "pred": "double",
        "written_at": "timestamp_ntz",
    },
    "model_trees": {
        **_columns_of_type("string", "model_name", "model_type"),
        **_columns_of_type("bigint", "model_no", "tree_no", "node_no"),
        "feature": "string",
        "threshold": "double",
        "missing_left": "boolean",
        "leaf_value": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a column-to-type mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``SchemaError`` listing any of ``columns`` that are missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{description} lacks the column(s) {', '.join(missing_columns)}"
        )


def require_schema(df: DataFrame, table: str) -> None:
    """Validate ``df`` against the schema of ``table``. Narrower numeric types are accepted."""
    require_columns(df, SCHEMAS[table], table)
    integer_types = {"tinyint", "smallint", "int", "bigint"}
    compatible_types = {
        "bigint": integer_types,
        "double": integer_types | {"float", "double"},
    }
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in SCHEMAS[table].items()
        if actual_types[name]
        not in compatible_types.get(expected_type, {expected_type})
    ]
    if mismatches:
        raise SchemaError(f"in {table}, {'; '.join(mismatches)}")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names of ``df``, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
