"""Parse long-format air quality readings into samples and aggregate them into daily statistics.

A *cell* is one item at one station and time; it may have duplicate records with conflicting
readings. A *sample* is one typed row with all six pollutants for a station and time.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.numeric import snap_to_zero
from yieldcast.functions.shape import DistributionStats
from yieldcast.functions.text import (
    exact_date,
    exact_hour,
    exact_timestamp,
    is_plain_decimal,
    plain_decimal,
)
from yieldcast.operators.keyed import (
    with_pushdown_barrier,
    dealt_by_day,
    keys_with_day_part,
)
from yieldcast.session import materialize
from yieldcast.sources.schemas import STATION_DAY

# Maps each pollutant's column name to its item name in the raw readings.
POLLUTANTS = {
    "co": "CO",
    "no2": "NO2",
    "o3": "O3",
    "pm10": "PM10",
    "pm25": "PM2.5",
    "so2": "SO2",
}

# The long-format files for December 2021 are a faulty download; wide-format exports replace them.
SKIPPED_FILES = ("2021-12.csv",)
WIDE_FIRST_DATE = "2021-12-01"

# Placeholder values that stations report for a missing reading.
MISSING_READING_MARKERS = ("", "x")

# A file name skips that file for all stations; a (station, file name) pair skips it for one.
SkippedFiles = Sequence[str | tuple[str, str]]


def filter_usable_readings(
    readings: DataFrame, skipped_files: SkippedFiles = SKIPPED_FILES
) -> DataFrame:
    """Keep readings from CSV files, excluding the known bad files in ``skipped_files``."""
    is_usable = F.col("file_name").endswith("csv")
    for skipped in skipped_files:
        if isinstance(skipped, str):
            is_usable &= F.col("file_name") != skipped
        else:
            is_usable &= (F.col("station") != skipped[0]) | (
                F.col("file_name") != skipped[1]
            )
    return readings.where(is_usable)


def filter_pollutant_readings(readings: DataFrame) -> DataFrame:
    """Keep readings of the six pollutants, dropping the other items that stations measure."""
    return readings.where(F.col("item_name").isin(*POLLUTANTS.values()))


def filter_readings_by_date(
    readings: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Filter to an inclusive date range. Valid timestamps sort as strings, allowing pushdown."""
    return readings.where(
        F.col("reading_time").between(f"{start_date} 00:00:00", f"{end_date} 23:59:59")
    )


def pivot_cells(readings: DataFrame) -> DataFrame:
    """Pivot readings to one row per station and raw timestamp, with a summary of each item.

    Each cell stores its numeric value and the min and max 64-bit hash of its raw readings, which
    differ if the readings conflict. This fixed-width state allows map-side deduplication and lets
    batches be merged later. ``reading_ts`` is null if the timestamp cannot be parsed.
    """
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {i}" for i, name in enumerate(POLLUTANTS.values())
    )
    parsed_df = readings.selectExpr(
        "station",
        "reading_time",
        f"CASE item_name {when_clauses} END AS item_no",
        "xxhash64(reading) AS text_hash",
        f"IF(item_no IS NULL, NULL, {plain_decimal('reading')}) AS value",
    )
    aggregates = [
        F.expr(f"{function}({source}) FILTER (WHERE item_no = {i}) AS {item}{suffix}")
        for i, item in enumerate(POLLUTANTS)
        for function, source, suffix in (
            ("max", "value", ""),
            ("min", "text_hash", "_low"),
            ("max", "text_hash", "_high"),
        )
    ]
    cells = parsed_df.groupBy("station", "reading_time").agg(*aggregates)
    timestamped_df = with_pushdown_barrier(
        cells, ["*"], f"{exact_timestamp('reading_time')} AS reading_ts"
    )
    return timestamped_df.withColumn("obs_date", F.to_date("reading_ts"))


def merge_cells(cells: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge the ``pivot_cells`` output of several batches as if they were a single batch."""
    aggregates = [
        F.expr(f"{function}({item}{suffix}) AS {item}{suffix}")
        for item in POLLUTANTS
        for function, suffix in (("max", ""), ("min", "_low"), ("max", "_high"))
    ]
    return cells.groupBy(*STATION_DAY, "reading_ts").agg(*aggregates, *extra_aggregates)


def long_samples(cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert ``pivot_cells`` output to samples. Cells with conflicting readings become null."""
    return cells.where("reading_ts IS NOT NULL").selectExpr(
        "station",
        "reading_ts",
        "obs_date",
        "hour(reading_ts) AS obs_hour",
        *(
            f"IF({item}_low = {item}_high, {item}, NULL) AS {item}"
            for item in POLLUTANTS
        ),
        *extra_cols,
    )


def wide_samples(wide_df: DataFrame, start_date: str = WIDE_FIRST_DATE) -> DataFrame:
    """Parse wide exports into samples from ``start_date`` onward. Flagged readings become null."""
    dated_df = with_pushdown_barrier(
        wide_df, ["*"], f"{exact_date('obs_day')} AS obs_date"
    )
    return dated_df.where(F.col("obs_date") >= F.to_date(F.lit(start_date))).selectExpr(
        "station",
        "obs_date",
        f"{exact_hour('obs_hour')} AS obs_hour",
        *(f"{plain_decimal(item)} AS {item}" for item in POLLUTANTS),
    )


def daily_statistics(
    samples: DataFrame, frequency: str = "1", **extra_aggregates: str
) -> DataFrame:
    """Compute any ``extra_aggregates``, then seven statistics per item, for each station and day.

    Each row is weighted by ``frequency``. The exact median needs a station-day's distinct samples
    in one partition. Samples are at least a second apart, so even the busiest station has at most
    86,400 per day. Kurtosis is null unless every sample that day has a value for the item.
    """
    keys = keys_with_day_part(STATION_DAY, samples)
    stats_by_item = {
        item: DistributionStats(item, f"{item}_centre", frequency)
        for item in POLLUTANTS
    }
    day_window = f"OVER (PARTITION BY {', '.join(keys)})"
    medians = [
        f"percentile({item}, 0.5D, {frequency}) {day_window} AS {item}_centre"
        for item in POLLUTANTS
    ]
    aggregates = [
        f"sum({frequency}) AS _n_samples",
        *(f"{aggregate} AS {name}" for name, aggregate in extra_aggregates.items()),
        *(aggregate for stats in stats_by_item.values() for aggregate in stats.sums),
    ]
    moments = [moment for stats in stats_by_item.values() for moment in stats.moments]
    stat_exprs = []
    for item, stats in stats_by_item.items():
        kurtosis = f"IF({item}_n < _n_samples, NULL, {stats.excess_kurtosis})"
        stat_exprs += [
            f"{snap_to_zero(f'{item}_mean')} AS {item}_mean",
            f"{item}_min",
            f"{item}_max",
            f"{item}_median",
            f"nanvl({stats.sample_deviation}, NULL) AS {item}_std",
            f"nanvl({snap_to_zero(stats.sample_skewness)}, NULL) AS {item}_skew",
            f"nanvl({snap_to_zero(kurtosis)}, NULL) AS {item}_kurt",
        ]
    return (
        samples.selectExpr("*", *medians)
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
        .selectExpr("*", *moments)
        .selectExpr(*keys, *extra_aggregates, *stat_exprs)
    )


def aggregate_daily_air(
    cells: DataFrame, wide_df: DataFrame, n_parts: int | None = None
) -> DataFrame:
    """Compute daily statistics over both long-format and wide-format samples.

    Duplicate wide rows all count, but are pre-aggregated into frequencies before the shuffle.
    If ``n_parts`` is given, the aggregation uses and preserves the ``dealt_by_day`` partitioning.
    """
    wide_counts_df = (
        wide_samples(wide_df)
        .groupBy(*STATION_DAY, *POLLUTANTS)
        .agg(F.count("*").alias("n_copies"))
    )
    long_df = long_samples(cells).selectExpr(
        *STATION_DAY, *POLLUTANTS, "1L AS n_copies"
    )
    return daily_statistics(
        dealt_by_day(long_df.unionByName(wide_counts_df), n_parts), "n_copies"
    )


def _unpivot_cells(cells: DataFrame) -> DataFrame:
    structs = ", ".join(
        f"struct('{name}' AS item_name, {item} AS value, {item}_low AS low, {item}_high AS high)"
        for item, name in POLLUTANTS.items()
    )
    return cells.selectExpr("*", f"inline(array({structs}))").where("low IS NOT NULL")


def daily_item_summary(cells: DataFrame) -> DataFrame:
    """Compute counts, mean, min, max and standard deviation per station, day and item."""
    values_df = _unpivot_cells(cells).withColumn(
        "value", F.expr("IF(low = high, value, NULL)")
    )
    aggregates = [
        "count(*) AS n_cells",
        "count(value) AS n_values",
        f"{snap_to_zero('avg(value)')} AS mean_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"{snap_to_zero('stddev_samp(value)')} AS std_value",
    ]
    return values_df.groupBy(*STATION_DAY, "item_name").agg(*map(F.expr, aggregates))


def find_discarded_cells(cells: DataFrame) -> DataFrame:
    """Return the pollutant cells from ``pivot_cells`` that samples exclude, with a ``reason``."""
    missing_hashes = ", ".join(
        f"xxhash64({literal})"
        for literal in ["string(NULL)", *map(repr, MISSING_READING_MARKERS)]
    )
    reason = f"""CASE WHEN reading_ts IS NULL THEN 'bad_time'
                      WHEN low != high THEN 'conflict'
                      WHEN value IS NULL AND low NOT IN ({missing_hashes}) THEN 'junk' END AS reason"""
    classified_df = _unpivot_cells(cells).selectExpr(
        "station", "reading_time", "item_name", reason
    )
    return classified_df.where("reason IS NOT NULL")


def find_invalid_cells(readings: DataFrame) -> DataFrame:
    """Return cells of any item that a strict load would reject, with row, reading and file counts.

    Distinct counts over all cells would shuffle the largest table, raw strings included, several
    times. Instead, a first pass shuffles only hashes to find the few suspect cells, and only their
    rows are counted.
    """
    cell_keys = ["station", "reading_time", "item_name"]
    is_bad_time = f"{exact_timestamp('reading_time')} IS NULL"
    is_malformed = f"coalesce(reading NOT IN {MISSING_READING_MARKERS} AND NOT {is_plain_decimal('reading')}, false)"
    hashed_df = readings.select(
        *cell_keys, "reading", "file_name", F.xxhash64(*cell_keys).alias("cell_hash")
    )
    flagged_df = hashed_df.groupBy("cell_hash").agg(
        F.expr(
            f"""min(xxhash64(reading)) != max(xxhash64(reading))
                OR bool_or(item_name IS NULL OR {is_malformed} OR {is_bad_time}) AS is_suspect"""
        )
    )
    suspect_hashes_df = materialize(flagged_df.where("is_suspect").select("cell_hash"))
    counts_df = (
        hashed_df.join(suspect_hashes_df, "cell_hash", "left_semi")
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("reading")).alias("n_readings"),
            F.count_distinct("file_name").alias("n_files"),
            F.expr(f"bool_or({is_malformed}) AS is_junk"),
        )
    )
    reason = f"""CASE WHEN {is_bad_time} THEN 'bad_time'
                      WHEN item_name IS NULL THEN 'no_item'
                      WHEN n_readings > 1 THEN 'conflict'
                      WHEN is_junk THEN 'junk' END AS reason"""
    return counts_df.selectExpr(
        *cell_keys, reason, "n_rows", "n_readings", "n_files"
    ).where("reason IS NOT NULL")


def approximate_profile(readings: DataFrame) -> DataFrame:
    """Profile each station and item: range, mean, approximate quantiles and distinct timestamps.

    The sketches are fixed-size and mergeable across tasks, so data skew does not raise memory use.
    """
    parsed_df = with_pushdown_barrier(
        readings, ["*"], f"{plain_decimal('reading')} AS value"
    )
    quantiles = "approx_percentile(value, array(0.25D, 0.5D, 0.75D, 0.99D), 1000)"
    aggregates = [
        "count(*) AS n_values",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        *(
            f"{quantiles}[{i}] AS p{percentile}"
            for i, percentile in enumerate((25, 50, 75, 99))
        ),
        "hll_sketch_estimate(hll_sketch_agg(reading_time, 13)) AS approx_times",
    ]
    valid_df = parsed_df.where("item_name IS NOT NULL AND value IS NOT NULL")
    return valid_df.groupBy("station", "item_name").agg(*map(F.expr, aggregates))
