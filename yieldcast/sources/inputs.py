"""Read and validate a job's input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from yieldcast.functions.numeric import finite_or_null
from yieldcast.session import run_concurrently
from yieldcast.sources.exports import READERS
from yieldcast.sources.files import Location
from yieldcast.sources.schemas import SCHEMAS, to_ddl, require_schema

SPLITS = ("train", "test")


class Inputs:
    """A directory of input tables, validated against their declared schemas when opened.

    Each table is read from the Parquet file or directory ``<name>.parquet``, falling back to its
    CSV export in the directory ``<name>`` or the file ``<name>.csv``. NaN and infinite values are
    converted to null, so downstream code handles only one kind of missing value.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.location = Location(spark, input_dir)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table with exactly its declared columns."""
        if name not in self._opened:
            df = self._open(name)
            require_schema(df, name)
            self._opened[name] = _conform_to_schema(df, name)
        return self._opened[name]

    def matching(self, name: str, condition: Column) -> DataFrame:
        """Filter a table on its raw values, before casting, to allow predicate pushdown."""
        self.check(name)
        return _conform_to_schema(self._open(name).where(condition), name)

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def fingerprints(self, *names: str) -> list[str]:
        """Return one fingerprint per table, to detect changes since a stage last read them."""
        self.check(*names)
        return run_concurrently(
            self.spark, [self._find(name).fingerprint for name in names]
        )

    def check(self, *names: str) -> Inputs:
        """Open and validate tables concurrently, so a job fails before writing any output."""
        run_concurrently(self.spark, [partial(self.table, name) for name in names])
        return self

    def panels(self, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Union the training and test panels, tagging each row with its ``data_split``."""
        self.check(*(f"panel_{split}" for split in splits))
        split_dfs = [
            self.table(f"panel_{s}").selectExpr(f"'{s}' AS data_split", "*")
            for s in splits
        ]
        return reduce(DataFrame.unionByName, split_dfs)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a file stream. The table may have no files yet."""
        source = self.location / f"{name}.parquet"
        if source.names():
            self.check(name)
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        is_file = source.file_size() is not None
        path = f"{self.location.path}/{{{name}.parquet}}" if is_file else source.path
        return _conform_to_schema(reader.parquet(path), name)

    def _find(self, name: str) -> Location | None:
        suffixes = (".parquet", "", ".csv") if name in READERS else (".parquet",)
        candidates = (self.location / f"{name}{suffix}" for suffix in suffixes)
        return next((candidate for candidate in candidates if candidate.exists()), None)

    def _open(self, name: str) -> DataFrame:
        source = self._find(name)
        if source is None:
            raise FileNotFoundError(f"{self.location.path} holds no table {name}")
        if source.path.endswith(".parquet"):
            return self.spark.read.parquet(source.path)
        return READERS[name](self.spark, source.path)


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    columns = []
    for name, data_type in SCHEMAS[table].items():
        cast_expr = f"CAST({name} AS {data_type})"
        # An infinite threshold is a valid tree split: it separates missing values from all others.
        is_measure = data_type == "double" and name != "threshold"
        columns.append(
            f"{finite_or_null(cast_expr) if is_measure else cast_expr} AS {name}"
        )
    return df.selectExpr(*columns)
