"""Streams end with the same tables however their rows arrive, and across a stop."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql_spec,
    reports,
    run_sql,
    stopped_before_publishing,
    to_sorted_tuples,
    write_inputs,
)
from yieldcast import sqlspec
from yieldcast.sources.schemas import SCHEMAS
from yieldcast.streaming import air, panel, pool
from yieldcast.streaming.runner import Pace


def run_three_batches_with_crash(
    spark, job, original: str, folder: Path, out: str, streamed, stop_at
):
    """Shuffle the ``streamed`` tables into three files each, and kill the job during the second."""
    for name in SCHEMAS.keys() - streamed:
        shutil.copyfile(f"{original}/{name}.parquet", folder / f"{name}.parquet")
    random = np.random.default_rng(0)
    tables = {name: pq.read_table(f"{original}/{name}.parquet") for name in streamed}
    delivery_of = {
        name: random.integers(3, size=len(rows)) for name, rows in tables.items()
    }

    def deliver_and_run(no: int):
        files = {
            name: rows.filter(delivery_of[name] == no) for name, rows in tables.items()
        }
        return job(
            spark, write_inputs(folder, **files), out, pace=Pace(files_per_batch=1)
        )

    deliver_and_run(0)
    with stopped_before_publishing(stop_at):
        deliver_and_run(1)
    assert_matches_sql_spec(deliver_and_run(2), original, job.__name__)


@pytest.mark.parametrize(
    ("job", "streamed", "stop_at"),
    [
        (air.stream_air_daily_stats, ["air_readings"], "daily"),
        (panel.stream_panel_enrich, ["panel_train"], "reports"),
        (panel.stream_latest_window, ["panel_train"], "windows"),
        (pool.stream_pool_wide, ["prediction_log"], "entries"),
        (pool.stream_error_monitor, ["prediction_log", "panel_train"], "daily"),
    ],
)
def test_late_rows_and_a_stop_change_nothing(
    spark, tiny, tmp_path, out, job, streamed, stop_at
):
    run_three_batches_with_crash(spark, job, tiny, tmp_path, out, streamed, stop_at)


def test_landed_and_quarantined_readings_are_each_written_once(
    spark, tiny, tmp_path, out, store
):
    job = air.stream_air_dedupe
    run_three_batches_with_crash(
        spark, job, tiny, tmp_path, out, ["air_readings"], "bad_times"
    )
    bad_times = run_sql(
        tiny,
        f"""{sqlspec.build_statement("typed_air_readings")}
        WHERE reading_ts IS NULL AND item_name IN ('CO', 'NO2', 'O3', 'PM10', 'PM2.5', 'SO2')""",
    )
    assert store.within("air_landing").table("bad_times").read().count() == len(
        bad_times
    )


def test_a_running_job_waits_for_its_first_file(spark, tmp_path, out):
    staged = write_inputs(tmp_path / "staged", panel_train=reports({1: range(3)}))
    arrivals = tmp_path / "panel_train.parquet"
    arrivals.mkdir()
    job = partial(panel.stream_latest_window, spark, str(tmp_path), out)

    with ThreadPoolExecutor(1) as background:
        running = background.submit(job, pace=Pace(interval="100 milliseconds"))
        while not (spark.streams.active or running.done()):
            time.sleep(0.05)
        for query in spark.streams.active:
            try:
                next(Path(staged).glob("*/*.parquet")).rename(
                    arrivals / "first.parquet"
                )
                # The first wait may end with a listing that began before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert to_sorted_tuples(running.result(), "plant_id", "n_rows", "is_ready") == [
        (1, 3, False)
    ]
