"""Readers for the CSV exports from stations and plant operators.

Each returns the same columns as the Parquet table of that name, so jobs work with either format.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldcast.functions.numeric import quoted
from yieldcast.functions.text import matches
from yieldcast.sources.schemas import (
    AIR_READING_COLUMNS,
    SCHEMAS,
    TEMP_WEATHER_COLUMNS,
    to_ddl,
    require_columns,
)

# Maps headers in the plant operators' files to column names.
PANEL_HEADERS = {
    "ID": "row_id",
    "Plant": "plant_id",
    "Date": "obs_date",
    "Lat": "lat",
    "Lon": "lon",
    "Irradiance": "irradiance",
    "Temp": "temp_avg",
    "Module": "module_name",
    "Capacity": "capacity",
    "Angle": "angle",
    "Irradiance_m": "irradiance_m",
    "Temp_m": "temp_m",
    "Generation": "generation",
}

# Maps headers in the wide air-quality files to column names.
AIR_WIDE_HEADERS = {
    "Station": "station",
    "Date": "obs_day",
    "Hour": "obs_hour",
    "CO": "co",
    "NO2": "no2",
    "O3": "o3",
    "PM10": "pm10",
    "PM2.5": "pm25",
    "SO2": "so2",
}

# Most temperature station headers match their column name, ignoring case and spacing. These are
# the accepted header aliases for the remaining columns.
TEMP_WEATHER_HEADERS = {
    "temp_avg": "Temperature",
    "temp_max": "T Max",
    "temp_max_time": "T Max Time",
    "temp_min": "T Min",
    "temp_min_time": "T Min Time",
    "gust_time": "WGustTime",
    "obs_month": "month",
}


def _path_segment(index_from_end: int) -> Column:
    """Return the URL-decoded name of the input file (1) or its parent directory (2)."""
    segment = F.split_part(
        F.col("_metadata.file_path"), F.lit("/"), F.lit(-index_from_end)
    )
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def _decode_windows_1252(text: Column) -> Column:
    """Decode as Latin-1 and remap the 32 bytes that differ, since Spark lacks Windows-1252."""
    c1_bytes = bytes(range(0x80, 0xA0))
    latin1_text = F.decode(text.cast("binary"), "ISO-8859-1")
    return F.translate(
        latin1_text,
        c1_bytes.decode("latin-1"),
        c1_bytes.decode("cp1252", errors="replace"),
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the CSV files in ``folder``, with its file name and 1-based line number.

    A large file is read in blocks by several tasks. Lines are numbered within their block, then
    offset by the line count of the preceding blocks.
    """
    lines = spark.read.text(folder, pathGlobFilter="*.csv").select(
        _path_segment(1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    blocks = lines.groupBy("file_name", "block").agg(F.count("*").alias("size"))
    blocks = blocks.withColumn(
        "before", F.sum("size").over(cumulative_window) - F.col("size")
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("read_order")
    return (
        lines.withColumn("place", F.row_number().over(block_window))
        .join(blocks, ["file_name", "block"])
        .selectExpr("file_name", "before + place AS line_no", "line_text")
    )


def read_temp_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Read one file per temperature station, each with a header line and columns in schema order.

    The read fails if a file's header has missing or reordered columns.
    """

    def normalize_header(header: str) -> str:
        return re.sub(r"[\W_]", "", header).lower()

    header_pattern = ",".join(
        f"(?:{normalize_header(name)}|{normalize_header(TEMP_WEATHER_HEADERS.get(name, name))})"
        for name in TEMP_WEATHER_COLUMNS
    )
    is_header = matches(
        "regexp_replace(lower(line_text), '[^a-z0-9,]', '')", header_pattern
    )
    error_message = (
        "concat('the header of ', file_name, ' does not have the expected columns')"
    )
    is_data = f"line_no > 1 OR IF({is_header}, false, raise_error({error_message}))"
    fields = F.from_csv(
        "line_text", to_ddl(dict.fromkeys(TEMP_WEATHER_COLUMNS, "string"))
    )
    lines = read_numbered_lines(spark, folder).where(is_data)
    return lines.select("file_name", "line_no", F.inline(F.array(fields)))


def read_irrad_weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one Windows-1252 file per irradiance station as numbered lines."""
    lines = read_numbered_lines(spark, folder)
    return lines.withColumn("line_text", _decode_windows_1252(F.col("line_text")))


def read_air_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read one directory of monthly files per station, with columns in schema order."""
    schema = to_ddl(dict.fromkeys(AIR_READING_COLUMNS, "string"))
    raw_df = spark.read.csv(folder, schema, header=True, recursiveFileLookup=True)
    return raw_df.select(
        _path_segment(2).alias("station"), _path_segment(1).alias("file_name"), "*"
    )


def _read_csv_with_headers(
    spark: SparkSession, path: str, header_map: Mapping[str, str]
) -> DataFrame:
    return spark.read.csv(path, header=True, enforceSchema=False).withColumnsRenamed(
        header_map
    )


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    require_columns(df, SCHEMAS[table], table)
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {name}"
            for name, dtype in SCHEMAS[table].items()
        )
    )


def read_air_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read the replacement exports, which have one column per pollutant, in any column order."""
    return _cast_to_schema(
        _read_csv_with_headers(spark, path, AIR_WIDE_HEADERS), "air_wide"
    )


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read daily plant reports, in any column order.

    A small fleet may identify its plants by capacity alone. If the file has no plant column,
    the capacity in watts is used as the plant ID.
    """
    raw_df = _read_csv_with_headers(spark, path, PANEL_HEADERS)
    if "plant_id" not in raw_df.columns and "capacity" in raw_df.columns:
        raw_df = raw_df.withColumn("plant_id", F.expr("round(double(capacity) * 1000)"))
    require_columns(raw_df, ["row_id"], "the panel")
    integer_id_df = raw_df.withColumn("row_id", F.col("row_id").cast("decimal(19, 0)"))
    return _cast_to_schema(integer_id_df, "panel_train")


def _read_reference_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return _cast_to_schema(_read_csv_with_headers(spark, path, {}), table)


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "panel_train": read_panel,
    "panel_test": read_panel,
    "plants": partial(_read_reference_table, table="plants"),
    "pv_modules": partial(_read_reference_table, table="pv_modules"),
    "temp_weather": read_temp_weather,
    "irrad_weather_lines": read_irrad_weather_lines,
    "air_readings": read_air_readings,
    "air_wide": read_air_wide,
}
