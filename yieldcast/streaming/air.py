"""Streaming jobs for air-quality readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yieldcast.functions.text import exact_timestamp, plain_decimal
from yieldcast.operators import air
from yieldcast.operators.keyed import with_pushdown_barrier
from yieldcast.plans.cleaning import latest_revisions, merge_air_delivery
from yieldcast.session import run_concurrently
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import STATION_DAY
from yieldcast.streaming.runner import Pace, append_once


def _stream_readings(
    inputs: Inputs, pace: Pace, skipped_files: air.SkippedFiles
) -> DataFrame:
    stream_df = inputs.stream("air_readings", pace.files_per_batch)
    usable_df = air.filter_pollutant_readings(
        air.filter_usable_readings(stream_df, skipped_files)
    )
    return usable_df.select("station", "reading_time", "item_name", "reading")


def _parse_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.where("reading_ts IS NOT NULL").selectExpr(
        "station",
        "reading_ts",
        "item_name",
        "reading AS reading_text",
        f"{plain_decimal('reading')} AS reading_value",
        "date(reading_ts) AS obs_date",
    )


def stream_air_dedupe(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    skipped_files: air.SkippedFiles = air.SKIPPED_FILES,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate incoming readings into a typed table; quarantine those with invalid timestamps.

    Each micro-batch is compared only with stored rows in its own date and station ranges, no matter
    how late it arrives.
    """
    store = Store(spark, output_dir).within("air_landing")
    readings_table = store.partitioned_table("readings", pace.part, regroup=False)
    quarantine_table = store.partitioned_table("bad_times", "0")

    def ingest_batch(batch_df: DataFrame, batch_no: int) -> None:
        timestamped_df = with_pushdown_barrier(
            batch_df, ["*"], f"{exact_timestamp('reading_time')} AS reading_ts"
        )
        new_df = _parse_readings(timestamped_df.drop("reading_time").distinct())
        if readings_table.exists():
            new_df = new_df.subtract(
                readings_table.read_around(_parse_readings(timestamped_df), STATION_DAY)
            )
        rejected_df = timestamped_df.where("reading_ts IS NULL").drop("reading_ts")
        appends = [(readings_table, new_df), (quarantine_table, rejected_df)]
        run_concurrently(
            spark, [partial(append_once, *append, batch_no) for append in appends]
        )

    pace.run(
        _stream_readings(Inputs(spark, input_dir), pace, skipped_files),
        store,
        ingest_batch,
    )
    return pace.result(readings_table).drop("obs_date")


def stream_air_daily_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    skipped_files: air.SkippedFiles = air.SKIPPED_FILES,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update daily statistics per station and item.

    A late reading that conflicts with an earlier one retracts that value from the statistics.
    """
    store = Store(spark, output_dir).within("air_statistics")
    cells_table = store.partitioned_table("cells", pace.part, regroup=False)
    daily_table = store.partitioned_table("daily", pace.part, resolve=latest_revisions)
    merge_batch = partial(
        merge_air_delivery, cells_table, daily_table, summarise=air.daily_item_summary
    )
    pace.run(
        _stream_readings(Inputs(spark, input_dir), pace, skipped_files),
        store,
        merge_batch,
    )
    return pace.result(daily_table).drop("revision")
