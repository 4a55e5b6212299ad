"""Temporary storage for intermediate tables used within a single operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldcast.session import new_staging_path, materialize, get_staging_dir
from yieldcast.sources.files import Location


def list_staged_dirs(spark: SparkSession) -> list[str]:
    """List leftover intermediate tables for a retention job to delete while no job is running."""
    staging_dir = Location(spark, get_staging_dir(spark))
    names = (
        name for name in staging_dir.names() if name.startswith(("stage-", "scratch-"))
    )
    return [f"{staging_dir.path}/{name}" for name in sorted(names)]


class ScratchDir(Location):
    """A temporary subdirectory of the staging directory, deleted when its ``with`` block exits.

    Results used after the block must not depend on these tables: write them with ``materialize``.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_staging_path(spark, "scratch"))
        self._n_tables = 0

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and truncate its lineage. The result is valid until the block exits."""
        self._n_tables += 1
        return materialize(df, f"{self.path}/{self._n_tables}")
