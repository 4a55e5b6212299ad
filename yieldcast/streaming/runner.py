"""Run streaming queries in micro-batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from yieldcast.settings import setting
from yieldcast.sources import Store
from yieldcast.sources.store import PERIODS, PartitionedTable


@setting
class Pace:
    """Trigger, partitioning and compaction settings for a streaming job.

    Without an ``interval``, the job processes all available files and returns, which suits
    scheduled runs. With one, such as ``"5 minutes"``, it keeps running. ``period`` sets the date
    partition granularity: ``"month"`` or ``"day"``. With ``compact``, the job finishes by removing
    superseded row versions from its output, so the directories can be read as plain Parquet.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    period: str = "month"
    compact: bool = False

    @property
    def part(self) -> str:
        return PERIODS[self.period]

    @property
    def is_one_batch(self) -> bool:
        return not (self.files_per_batch or self.interval)

    def run(
        self,
        stream_df: DataFrame,
        store: Store,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` on each micro-batch. Spark may replay the last one on restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{store.location.path}/progress"
        )
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def result(self, table: PartitionedTable) -> DataFrame:
        """Read the output table after the stream ends, compacting it first if configured."""
        if self.compact:
            table.compact()
        return table.read()


def append_once(table: PartitionedTable, rows: DataFrame, batch_no: int) -> None:
    """Append a micro-batch idempotently, skipping it if it has already been committed."""
    if batch_no > table.notes().get("batch_no", -1):
        table.append(rows, {"batch_no": batch_no})
