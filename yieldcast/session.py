"""Spark session setup, shared directory management and job execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yieldcast.errors import DataError

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The text inputs compress about 100x, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # The prepared panel is so wide that whole-stage codegen can exceed the JIT method size limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's call site costs more than planning a hundred columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the tuned defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("yieldcast")
    builder = builder.config(map={**SESSION_DEFAULTS, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="yieldcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_staging_dir(spark: SparkSession) -> str:
    """Return this library's staging directory under the shared directory."""
    return f"{get_shared_dir(spark)}/yieldcast"


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving their partitions."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` (a staging path by default) and read them back.

    Unlike a checkpoint, the result has size statistics, so Spark can choose between a broadcast
    and a shuffle join before it shuffles the other side. Upstream shuffle files are cleaned up
    immediately instead of at the next garbage collection.
    """
    spark = rows.sparkSession
    path = path or new_staging_path(spark, "stage")
    with preferring(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def preferring(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist them on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class BroadcastValue(Generic[T]):
    """A value of bounded size broadcast to every executor; tasks call the instance to read it.

    Unlike a plain broadcast variable, it can hold this package's own classes. When used as a
    context manager, it destroys the broadcast on exit.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def __call__(self) -> T:
        return cloudpickle.loads(self._pickled.value)

    def __enter__(self) -> BroadcastValue[T]:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pickled.destroy(blocking=True)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows, raising ``DataError`` rather than truncating if exceeded."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise DataError(f"expected at most {limit:,} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
