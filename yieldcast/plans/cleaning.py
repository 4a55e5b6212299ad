"""Turn the raw weather, air-quality and solar inputs into typed daily tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.operators import air, solar, weather
from yieldcast.operators.profile import extent_aggregates
from yieldcast.session import cached, run_concurrently
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import ROW_KEYS, STATION_DAY
from yieldcast.sources.store import PERIODS, PartitionedTable


def _require_no_violations(violations_df: DataFrame, description: str) -> None:
    sample_rows = violations_df.take(1)
    if sample_rows:
        raise DataError(
            f"strict mode found {description}, such as {sample_rows[0].asDict()}"
        )


def clean_temp_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse temperature station files into one typed row per station and day.

    Lines without a station or a valid date are quarantined, and junk cells are reported. With
    ``strict``, a junk cell fails the job instead of becoming null.
    """
    lines_df = weather.temp_weather_lines(
        Inputs(spark, input_dir).table("temp_weather")
    )
    return _store_weather(
        Store(spark, output_dir),
        "weather_temp",
        lines_df,
        weather.TEMP_MEASURES,
        strict,
    )


def clean_irrad_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse irradiance station files into typed daily rows, using each file's own header.

    Files with an invalid header and malformed lines are quarantined, and junk cells are reported.
    With ``strict``, a junk cell fails the job instead of becoming null.
    """
    raw_df = Inputs(spark, input_dir).table("irrad_weather_lines")
    return _store_weather(
        Store(spark, output_dir),
        "weather_irrad",
        weather.irrad_weather_lines(raw_df),
        weather.IRRAD_MEASURES,
        strict,
        weather_irrad_rejected_files=weather.irrad_rejected_files(raw_df),
    )


def _store_weather(
    store: Store,
    name: str,
    lines_df: DataFrame,
    measures: Sequence[str],
    strict: bool,
    **extra_tables: DataFrame,
) -> DataFrame:
    with cached(lines_df):
        junk_cells_df = weather.find_junk_cells(lines_df, measures)
        if strict:
            _require_no_violations(junk_cells_df, "junk weather cells")
        tables = {
            name: weather.daily_weather(lines_df, measures),
            f"{name}_rejected_lines": weather.rejected_lines(lines_df),
            f"{name}_junk_cells": junk_cells_df,
        }
        return _store_source(store, name, tables | extra_tables)


def _store_source(
    store: Store, name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the cleaned table ``name`` with its extent metrics and quarantine tables."""
    return store.replace_tables(tables, **{name: extent_aggregates(tables[name])})[name]


def weather_cell_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count numeric, missing and junk cells per weather file and measure to detect bad exports."""
    return weather.audit_cells(
        Inputs(spark, input_dir).table("temp_weather"), weather.TEMP_MEASURES
    )


def air_hourly_pivot(
    spark: SparkSession,
    input_dir: str,
    *,
    skipped_files: air.SkippedFiles = air.SKIPPED_FILES,
) -> DataFrame:
    """Pivot long-format air-quality readings into one typed row per station and timestamp."""
    readings = air.filter_usable_readings(
        Inputs(spark, input_dir).table("air_readings"), skipped_files
    )
    return air.long_samples(air.pivot_cells(readings))


def air_wide_clean(
    spark: SparkSession, input_dir: str, *, first_date: str = air.WIDE_FIRST_DATE
) -> DataFrame:
    """Parse the wide-format air-quality exports that replace a faulty month of long-format data."""
    return air.wide_samples(Inputs(spark, input_dir).table("air_wide"), first_date)


def air_daily_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    skipped_files: air.SkippedFiles = air.SKIPPED_FILES,
) -> DataFrame:
    """Aggregate long- and wide-format air-quality readings into 42 statistics per station and day.

    Cells with an invalid timestamp, conflicting readings or a junk value are quarantined. Both
    output tables share a single scan of the readings.
    """
    inputs = Inputs(spark, input_dir).check("air_readings", "air_wide")
    readings = air.filter_usable_readings(inputs.table("air_readings"), skipped_files)
    with cached(air.pivot_cells(readings)) as cells:
        tables = {
            "air_daily": air.aggregate_daily_air(cells, inputs.table("air_wide")),
            "air_discarded_cells": air.find_discarded_cells(cells),
        }
        return _store_source(Store(spark, output_dir), "air_daily", tables)


def air_rejected_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    skipped_files: air.SkippedFiles = air.SKIPPED_FILES,
    strict: bool = False,
) -> DataFrame:
    """Quarantine air-quality cells with an invalid timestamp, missing item, conflict or junk value.

    With ``strict``, the job writes the quarantine table and then fails if it is not empty.
    """
    readings = air.filter_usable_readings(
        Inputs(spark, input_dir).table("air_readings"), skipped_files
    )
    quarantine_table = Store(spark, output_dir).table("air_rejected_cells")
    invalid_df = quarantine_table.replace(air.find_invalid_cells(readings))
    if strict:
        _require_no_violations(invalid_df, "faulty air-quality cells")
    return invalid_df


def air_daily_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    later_deliveries: Sequence[str] = ("2021-10", "2021-11"),
    skipped_files: air.SkippedFiles = air.SKIPPED_FILES,
    period: str = "month",
) -> DataFrame:
    """Incrementally refresh the daily air-quality table from deliveries of monthly files.

    Delivery 1 contains the earliest files, and each entry in ``later_deliveries`` is the file name
    at which another delivery starts. The table metadata records a digest per delivery, so a rerun
    applies only new or changed deliveries. A changed delivery replaces its previous version, so the
    table always matches a full recomputation over the current files.
    """
    readings = air.filter_usable_readings(
        Inputs(spark, input_dir).table("air_readings"), skipped_files
    )
    store = Store(spark, output_dir)
    cells = store.partitioned_table(
        "air_delivered_cells", PERIODS[period], regroup=False
    )
    daily = store.partitioned_table(
        "air_daily_current", PERIODS[period], resolve=latest_revisions
    )
    summarise = partial(
        _aggregate_cells_daily, n_samples="count(*)", last_delivery="max(delivery)"
    )

    boundary_flags = [
        (F.col("file_name") >= start).cast("int") for start in later_deliveries
    ]
    readings = readings.withColumn("delivery", sum(boundary_flags, F.lit(1)))
    row_hash = "xxhash64(station, reading_time, item_name, reading, isnull(reading))"
    digest = F.expr(f"string(sum(CAST({row_hash} AS DECIMAL(28))))")
    digests = dict(readings.groupBy("delivery").agg(digest).collect())
    for number in range(1, len(later_deliveries) + 2):
        digest_key = f"digest_of_delivery_{number}"
        metadata = {digest_key: digests.get(number)}
        if cells.notes().get(digest_key, metadata[digest_key]) != metadata[digest_key]:
            _roll_back_delivery(cells, daily, number, summarise, digest_key)
        if daily.notes().get(digest_key, "not applied") != metadata[digest_key]:
            delivery_df = readings.where(F.col("delivery") == number)
            merge_air_delivery(cells, daily, delivery_df, number, summarise, metadata)
    return daily.read().drop("revision")


def _roll_back_delivery(
    cells: PartitionedTable,
    daily: PartitionedTable,
    number: int,
    summarise: Callable[[DataFrame], DataFrame],
    digest_key: str,
) -> None:
    """Remove a delivery's cells and recompute the affected station-days.

    ``daily`` is rewritten first so that a retry after an interruption can still find those cells.
    """
    in_delivery = F.col("delivery") == number
    affected_keys_df = cells.read().where(in_delivery).select(*STATION_DAY).distinct()
    partitions = cells.parts_of(affected_keys_df)
    remaining_df = cells.read_parts(partitions, affected_keys_df).where(~in_delivery)
    recomputed_df = _recompute_station_days(
        daily,
        remaining_df.join(affected_keys_df, list(STATION_DAY), "left_semi"),
        summarise,
    )
    unchanged_df = daily.read_parts(partitions, recomputed_df).join(
        affected_keys_df, list(STATION_DAY), "left_anti"
    )
    daily.replace_parts(
        partitions, recomputed_df.unionByName(unchanged_df), {digest_key: None}
    )
    cells.replace_parts(partitions, remaining_df, {digest_key: None})


def _aggregate_cells_daily(cells: DataFrame, **extra: str) -> DataFrame:
    return air.daily_statistics(air.long_samples(cells, "delivery"), **extra)


def merge_air_delivery(
    cells: PartitionedTable,
    daily: PartitionedTable,
    readings: DataFrame,
    number: int,
    summarise: Callable[[DataFrame], DataFrame],
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Append a delivery to the ``cells`` table and recompute the affected station-days.

    Merging cells is idempotent, so an interrupted or duplicate delivery can safely be reapplied.
    """
    pivoted_df = (
        air.pivot_cells(readings).where("reading_ts IS NOT NULL").drop("reading_time")
    )
    with cached(pivoted_df.withColumn("delivery", F.lit(number))) as incoming_df:
        affected_keys_df = incoming_df.select(*STATION_DAY).distinct()
        existing_df = cells.read_around(incoming_df, STATION_DAY)
        affected_cells_df = existing_df.join(
            affected_keys_df, list(STATION_DAY), "left_semi"
        ).unionByName(incoming_df)
        tasks = [
            partial(_recompute_station_days, daily, affected_cells_df, summarise),
            partial(cells.append, incoming_df, notes),
        ]
        daily.append(run_concurrently(readings.sparkSession, tasks)[0], notes)


def _recompute_station_days(
    daily: PartitionedTable,
    cells: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the next revision of each station-day, given its complete set of cells."""
    # Repartition by station-day so that the merge and the aggregation share one shuffle.
    merged_df = air.merge_cells(
        cells.repartition(*STATION_DAY), F.max("delivery").alias("delivery")
    )
    return summarise(merged_df).withColumn("revision", F.lit(daily.next_revision()))


def latest_revisions(days: DataFrame) -> DataFrame:
    """Return the rows with the latest revision for each station-day."""
    revision_rank = F.rank().over(
        Window.partitionBy(*STATION_DAY).orderBy(F.desc("revision"))
    )
    return days.withColumn("_age", revision_rank).where("_age = 1").drop("_age")


def solar_page_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract daily solar values from saved calculator pages and quarantine invalid pages."""
    pages_df = Inputs(spark, input_dir).table("solar_pages")
    with cached(solar.parse_pages(pages_df)) as parsed_df:
        tables = {
            "solar": solar.build_solar_table(parsed_df),
            "solar_bad_pages": solar.find_invalid_pages(parsed_df),
        }
        return _store_source(Store(spark, output_dir), "solar", tables)


def solar_pending_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the panel rows that lack a valid calculator page, with their request parameters."""
    inputs = Inputs(spark, input_dir).check("panel_train", "panel_test", "solar_pages")
    panels_df = inputs.panels().select("data_split", *ROW_KEYS, "lat", "lon", "angle")
    parsed_df = solar.parse_pages(inputs.table("solar_pages"))
    return solar.find_pending_requests(panels_df, parsed_df).drop("angle")


def solar_geometry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily solar geometry for every panel row without using calculator pages."""
    panels_df = (
        Inputs(spark, input_dir).panels().select("data_split", *ROW_KEYS, "lat", "lon")
    )
    return solar.with_solar_geometry(panels_df).drop("lat", "lon")
