"""Versioned storage for job output: Parquet tables and small JSON documents.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job leaves
missing or partial data. Here every write goes to a new directory and then commits a small manifest
listing the table's directories. Readers see either the old snapshot or the new one, a table can be
rewritten from its own rows, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldcast.errors import DataError
from yieldcast.functions.numeric import quoted
from yieldcast.session import collect_bounded, run_concurrently, new_staging_path
from yieldcast.settings import from_json, to_json
from yieldcast.sources.files import Location

_log = logging.getLogger(__name__)

MAX_PARTS = 200_000

# When a partition has more directories than this, all but the first are compacted into one.
MAX_FOLDERS_PER_PART = 32

# Date partition expressions. For a large fleet, daily partitions mean fewer files listed per batch.
# Values wrap around every ten years, so outlier dates cannot inflate the partition count.
PERIODS = {
    "month": "year(obs_date) % 10 * 100 + month(obs_date)",
    "day": "year(obs_date) % 10 * 1000 + dayofyear(obs_date)",
}

# Merges multiple row versions into the current version for each key.
Resolve = Callable[[DataFrame], DataFrame]


class VersionedDocument:
    """A JSON value stored as numbered files, where the highest version is current."""

    def __init__(self, location: Location):
        self.location = location

    def last_version(self) -> int:
        """Return the latest version number, or 0 if none exists.

        Versions are contiguous, so an exponential search avoids listing a long history.
        """
        version, step = 0, 1
        while step:
            if (self.location / f"{version + step:08d}.json").exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def get(self, default: Any = None) -> Any:
        """Return the current value, or ``default`` if none has been written."""
        version = self.last_version()
        if not version:
            return default
        return from_json(
            json.loads((self.location / f"{version:08d}.json").read_text())
        )

    def read(self) -> Any:
        """Return the current value, raising ``FileNotFoundError`` if there is none."""
        value = self.get()
        if value is None:
            raise FileNotFoundError(f"nothing has been stored at {self.location.path}")
        return value

    def write(self, value: Any) -> None:
        text = json.dumps(to_json(value), indent=1)
        self.location.create_file(f"{self.last_version() + 1:08d}.json", text)


class Table:
    """A table that is overwritten in full. Metadata (``notes``) is committed with the data."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location
        self._state = VersionedDocument(location)

    def exists(self) -> bool:
        return self._state.get() is not None

    def notes(self) -> dict[str, Any]:
        return self._state.get({}).get("notes", {})

    def folders(self) -> list[str]:
        """List the data directories of the current snapshot, for external readers."""
        return self._paths(self._state.read()["parts"].values())

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories left by earlier or aborted writes.

        A retention job may delete them while no job is running.
        """
        partitions = self._state.get({}).get("parts", {})
        active_dirs = {
            data_dir.partition("/")[0]
            for dirs in partitions.values()
            for data_dir in dirs
        }
        all_dirs = {name for name in self.location.names() if name.startswith("rows-")}
        return self._paths([sorted(all_dirs - active_dirs)])

    def read(self) -> DataFrame:
        manifest = self._state.read()
        if manifest.get("has_old_versions"):
            raise DataError(
                f"{self.location.path} must be read through its job, or be compacted"
            )
        return self._scan(manifest, manifest["parts"].values())

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        notes: Mapping[str, Any] | None = None,
        figures: Sequence[Column] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written data.

        Aggregates in ``figures`` are observed during the write and added to ``notes``. ``options``
        are passed to the Spark writer.
        """
        observation = Observation()
        observed_df = rows.observe(observation, *figures) if figures else rows
        data_dir = self._write(
            observed_df, partition_by, file_format, **(options or {})
        )
        notes = {**(notes or {}), **(observation.get if figures else {})}
        manifest = self._publish(rows, {"all": [data_dir]}, notes, format=file_format)
        return self._scan(manifest, [[data_dir]])

    def _write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        file_format: str,
        **options: str,
    ) -> str:
        data_dir = f"rows-{uuid.uuid4().hex}"
        writer = (
            rows.write.format(file_format)
            .option("header", True)
            .partitionBy(*partition_by)
        )
        writer.save(f"{self.location.path}/{data_dir}", **options)
        return data_dir

    def _publish(
        self, rows: DataFrame, partitions: Mapping, notes: Mapping, **properties: Any
    ) -> dict:
        manifest = {
            **properties,
            "parts": partitions,
            "notes": notes,
            "schema": rows.schema.json(),
        }
        self._state.write(manifest)
        return manifest

    def _paths(self, partition_dirs: Iterable[Sequence[str]]) -> list[str]:
        return [
            f"{self.location.path}/{data_dir}"
            for dirs in partition_dirs
            for data_dir in dirs
        ]

    def _scan(
        self, manifest: Mapping, partition_dirs: Iterable[Sequence[str]]
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(manifest["schema"]))
        reader = (
            self.spark.read.format(manifest["format"])
            .option("header", True)
            .schema(schema)
        )
        return reader.load(self._paths(partition_dirs)).selectExpr(
            *map(quoted, schema.names)
        )


class PartitionedTable(Table):
    """A table that is updated per partition; ``part`` is an integer partition expression.

    With ``regroup``, rows are rebalanced by partition before writing. This costs a shuffle but
    prevents every task from writing a small file to each of many partitions.

    With ``resolve``, the table supports merge-on-read upserts. These only append new row versions,
    so their cost scales with batch size rather than table size. Superseded versions are dropped on
    read and during compaction.

    A table written with a different ``part`` expression is repartitioned when it is opened.
    """

    def __init__(
        self,
        location: Location,
        part: str,
        regroup: bool = True,
        resolve: Resolve | None = None,
    ):
        super().__init__(location)
        self._part = f"bigint({part})"
        self._regroup = regroup
        self._resolve = resolve
        manifest = self._state.get()
        if manifest and manifest.get("part") != self._part:
            self.replace_parts(manifest["parts"], self.read())

    def next_revision(self) -> int:
        """Return a revision number greater than that of any earlier write."""
        return self._state.last_version() + 1

    def read(self) -> DataFrame:
        manifest = self._state.read()
        return self._current(manifest, manifest["parts"].values())

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        partitions_df = rows.selectExpr(self._part).distinct()
        return [
            str(part)
            for (part,) in collect_bounded(partitions_df, MAX_PARTS, "table parts")
        ]

    def read_parts(
        self, partitions: Iterable[str], template_df: DataFrame
    ) -> DataFrame:
        """Read the given partitions.

        Before the first write, return an empty DataFrame with the schema of ``template_df``.
        """
        manifest = self._state.get()
        if manifest is None:
            return template_df.limit(0)
        return self._current(
            manifest, [manifest["parts"].get(part, ()) for part in partitions]
        )

    def read_around(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read only the partitions and key ranges covered by ``rows``, pruning the rest."""
        if not self.exists():
            return rows.limit(0)
        bounds = [agg_fn(key) for key in keys for agg_fn in (F.min, F.max)]
        stats = collect_bounded(
            rows.groupBy(F.expr(self._part)).agg(*bounds), MAX_PARTS, "parts"
        )
        stored_df = self.read_parts([str(row[0]) for row in stats], rows)
        bounds = list(zip(*stats, strict=True))
        for key, min_values, max_values in zip(
            keys, bounds[1::2], bounds[2::2], strict=False
        ):
            stored_df = stored_df.where(
                F.col(key).between(min(min_values), max(max_values))
            )
        return stored_df

    def append(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append ``rows``. Existing data is read only to compact fragmented partitions."""
        self._add(rows, {}, notes)
        manifest = self._state.read()
        fragmented = {
            p: dirs
            for p, dirs in manifest["parts"].items()
            if len(dirs) > MAX_FOLDERS_PER_PART
        }
        if fragmented:
            compacted_df = self._current(
                manifest, [dirs[1:] for dirs in fragmented.values()]
            )
            self._add(
                compacted_df, {part: dirs[:1] for part, dirs in fragmented.items()}
            )

    def upsert(
        self, updates_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Write new row versions. Equivalent to ``append`` if the input has no duplicate keys."""
        self.append(self._resolve(updates_df), notes)

    def compact(self) -> None:
        """Rewrite each multi-directory partition as one directory, keeping only current rows."""
        partitions = [
            part for part, dirs in self._state.read()["parts"].items() if len(dirs) > 1
        ]
        if partitions:
            self.replace_parts(partitions, self.read_parts(partitions, self.read()))

    def replace_parts(
        self,
        partitions: Iterable[str],
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Drop ``partitions`` and insert ``rows``. Other partitions keep their existing files."""
        self._add(rows, dict.fromkeys(partitions, ()), notes)

    def _current(
        self, manifest: Mapping, partition_dirs: Collection[Sequence[str]]
    ) -> DataFrame:
        df = self._scan(manifest, partition_dirs)
        return self._resolve(df) if self._has_old_versions(partition_dirs) else df

    def _has_old_versions(self, partition_dirs: Iterable[Sequence[str]]) -> bool:
        return bool(self._resolve) and any(len(dirs) > 1 for dirs in partition_dirs)

    def _add(
        self,
        rows: DataFrame,
        retained_dirs: Mapping[str, Sequence[str]],
        notes: Mapping | None = None,
    ) -> None:
        """Atomically add ``rows`` and trim the given partitions to their ``retained_dirs``."""
        partitioned_df = rows.withColumn("part", F.expr(self._part))
        if self._regroup:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        # Sort by date so that scans can skip the dates a batch does not touch.
        partitioned_df = partitioned_df.sortWithinPartitions(
            "part", *({"obs_date"} & set(rows.columns))
        )
        data_dir = self._write(partitioned_df, ["part"], "parquet")
        manifest = self._state.get({"parts": {}, "notes": {}})
        partitions = {
            part: [*dirs]
            for part, dirs in {**manifest["parts"], **retained_dirs}.items()
            if dirs
        }
        for name in (self.location / data_dir).names():
            if name.startswith("part="):
                partitions.setdefault(name.removeprefix("part="), []).append(
                    f"{data_dir}/{name}"
                )
        self._publish(
            self.read_parts((), rows).unionByName(rows, allowMissingColumns=True),
            partitions,
            {**manifest["notes"], **(notes or {})},
            format="parquet",
            part=self._part,
            has_old_versions=self._has_old_versions(partitions.values()),
        )


class Store:
    """A directory of tables and documents, each supporting one writer at a time.

    If ``path`` is omitted, a new directory under the session's staging directory is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.location = Location(spark, path or new_staging_path(spark, "run"))

    def within(self, name: str) -> Store:
        """Return a store rooted at the given subdirectory."""
        if not name or name in (".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot name a folder")
        return Store(self.spark, f"{self.location.path}/{name}")

    def document(self, name: str) -> VersionedDocument:
        return VersionedDocument(self.location / name)

    def table(self, name: str) -> Table:
        return Table(self.location / name)

    def partitioned_table(
        self, name: str, part: str, regroup: bool = True, resolve: Resolve | None = None
    ) -> PartitionedTable:
        return PartitionedTable(self.location / name, part, regroup, resolve)

    def replace_tables(
        self, tables: Mapping[str, DataFrame], **figures: Sequence[Column]
    ) -> dict[str, DataFrame]:
        """Overwrite tables concurrently. ``figures`` maps table names to metrics to observe."""
        writes = [
            partial(self.table(name).replace, df, figures=figures.get(name, ()))
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def report(self, name: str, **figures: Any) -> None:
        """Log run metrics and save them alongside the output."""
        _log.info("%s: %s", name, figures)
        self.document(name).write(figures)

    def run_once(
        self, stage: str, fingerprint: Any, run_stage: Callable[[], Any]
    ) -> None:
        """Run a stage unless it has already completed in this store with the same ``fingerprint``.

        The fingerprint should cover all of the stage's dependencies: input versions and settings.
        """
        completion_marker = self.within("finished").document(stage)
        if to_json(completion_marker.get()) == to_json(fingerprint):
            _log.info("stage %s is already finished", stage)
        else:
            run_stage()
            completion_marker.write(fingerprint)
