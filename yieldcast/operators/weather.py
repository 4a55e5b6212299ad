"""Daily weather from the text exports of temperature and irradiance stations.

Both export formats are first normalised to a common *weather lines* schema: ``file_name``,
``line_no``, ``station``, ``obs_date``, one string column per measure, and a rejection ``reason``,
which is null for valid lines. Both formats then share the same cleaning and reporting logic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.text import (
    parse_date_parts,
    exact_date,
    is_plain_decimal,
    plain_decimal,
)
from yieldcast.operators.keyed import (
    with_pushdown_barrier,
    latest_per_key,
    keys_with_day_part,
)
from yieldcast.sources.schemas import STATION_DAY

TEMP_MEASURES = (
    "stn_pres",
    "stn_pres_max",
    "stn_pres_min",
    "temp_avg",
    "temp_max",
    "temp_min",
    "rh",
    "rh_min",
    "ws",
    "wd",
    "ws_gust",
    "wd_gust",
    "precp",
)

# Irradiance station measures, in the column order shared by all files.
IRRAD_MEASURES = (
    "stn_pres",
    "sea_pres",
    "stn_pres_max",
    "stn_pres_min",
    "temp_avg",
    "temp_max",
    "temp_min",
    "td_dew_point",
    "rh",
    "rh_min",
    "ws",
    "wd",
    "ws_gust",
    "wd_gust",
    "precp",
    "precp_max10",
    "precp_max60",
    "sun_shine",
    "irradiance",
)

# Headers of non-measure columns. Time-of-day columns (ending in "Time") are also excluded.
OTHER_HEADERS = ("Date", "StaCode", "month", "EvapA")

# Sentinels for missing values and trace precipitation. Each ends in a non-breaking space.
MISSING_MARKERS = ("...\xa0", "X\xa0")
TRACE_MARKER = "T\xa0"

CELL_CLASSES = ("number", "marked", "trace", "empty", "junk")


def _sql_in_list(values: Sequence[str]) -> str:
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def temp_weather_lines(raw_df: DataFrame) -> DataFrame:
    """Normalise temperature station rows to the weather lines schema."""
    dated_df = with_pushdown_barrier(
        raw_df, ["*"], f"{parse_date_parts('obs_month', 'obs_time')} AS obs_date"
    )
    return dated_df.selectExpr(
        "file_name",
        "line_no",
        "sta_name AS station",
        "obs_date",
        *TEMP_MEASURES,
        "obs_month",
        "obs_time",
        """CASE WHEN sta_name IS NULL THEN 'no_station'
                WHEN obs_date IS NULL THEN 'bad_date' END AS reason""",
    )


def irrad_file_layouts(raw_df: DataFrame) -> DataFrame:
    """Return the date and measure column indices of each file with a valid header on line 2."""
    indices_where = "filter(sequence(0, size(headings) - 1), i -> {})".format
    excluded_headers = _sql_in_list(OTHER_HEADERS)
    is_measure = (
        f"headings[i] NOT IN {excluded_headers} AND NOT endswith(headings[i], 'Time')"
    )
    headers_df = raw_df.where("line_no = 2").selectExpr(
        "file_name", "split(line_text, ',') AS headings"
    )
    layouts_df = with_pushdown_barrier(
        headers_df,
        ["file_name"],
        "size(headings) AS n_fields",
        indices_where("headings[i] = 'Date'") + " AS date_at",
        indices_where(is_measure) + " AS measure_at",
    )
    return layouts_df.where(
        f"size(date_at) = 1 AND size(measure_at) = {len(IRRAD_MEASURES)}"
    )


def irrad_weather_lines(raw_df: DataFrame) -> DataFrame:
    """Parse irradiance station files into weather lines, skipping the two header lines."""
    with_layout_df = raw_df.where("line_no > 2").join(
        irrad_file_layouts(raw_df), "file_name", "left"
    )
    fields_df = with_pushdown_barrier(
        with_layout_df, ["*"], "split(line_text, ',') AS fields"
    )
    dated_df = with_pushdown_barrier(
        fields_df, ["*"], f"{exact_date('get(fields, date_at[0])', '/')} AS obs_date"
    )
    return dated_df.selectExpr(
        "file_name",
        "line_no",
        r"regexp_replace(file_name, r'\.csv\z', '') AS station",
        "obs_date",
        *(
            f"get(fields, measure_at[{i}]) AS {name}"
            for i, name in enumerate(IRRAD_MEASURES)
        ),
        "line_text",
        """CASE WHEN n_fields IS NULL THEN 'bad_header'
                WHEN size(fields) != n_fields THEN 'field_count'
                WHEN obs_date IS NULL THEN 'bad_date' END AS reason""",
    )


def irrad_rejected_files(raw_df: DataFrame) -> DataFrame:
    """Return the files without a valid header, with their line counts."""
    line_counts_df = raw_df.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    return line_counts_df.join(irrad_file_layouts(raw_df), "file_name", "left_anti")


def daily_weather(lines_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Deduplicate valid lines to one typed row per station and day.

    Stations append revisions, so the latest line supersedes earlier ones in every column.
    """
    keys = keys_with_day_part(STATION_DAY, lines_df)
    latest_df = latest_per_key(
        lines_df.where("reason IS NULL"), keys, ["file_name", "line_no"]
    )
    return latest_df.selectExpr(
        *keys, *(f"{plain_decimal(name)} AS {name}" for name in measures)
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines that ``daily_weather`` filters out."""
    return lines_df.where("reason IS NOT NULL")


def classify_cells(lines_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot the measures to one row per cell, with a ``cell_class`` from ``CELL_CLASSES``."""
    cell_structs = ", ".join(
        f"struct('{name}' AS measure_name, {name} AS cell)" for name in measures
    )
    return lines_df.selectExpr(
        "file_name", "line_no", f"inline(array({cell_structs}))"
    ).selectExpr(
        "*",
        f"""CASE WHEN cell IS NULL OR cell = '' THEN 'empty'
                 WHEN cell IN {_sql_in_list(MISSING_MARKERS)} THEN 'marked'
                 WHEN cell = '{TRACE_MARKER}' THEN 'trace'
                 WHEN {is_plain_decimal("cell")} THEN 'number'
                 ELSE 'junk' END AS cell_class""",
    )


def find_junk_cells(lines_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the non-empty cells of valid lines that are neither numeric nor a known sentinel."""
    cells_df = classify_cells(lines_df.where("reason IS NULL"), measures)
    return cells_df.where("cell_class = 'junk'").drop("cell_class")


def audit_cells(lines_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count cells by class and find the first line with a junk cell, per file and measure."""
    count_exprs = [
        f"count_if(cell_class = '{name}') AS n_{name}" for name in CELL_CLASSES
    ]
    first_junk_expr = "min(IF(cell_class = 'junk', line_no, NULL)) AS first_junk_line"
    by_measure = classify_cells(lines_df, measures).groupBy("file_name", "measure_name")
    return by_measure.agg(*map(F.expr, [*count_exprs, first_junk_expr]))
