"""Tests for the table store and its atomic writes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    count_written_rows,
    stopped_before_publishing,
    to_sorted_tuples,
)
from yieldcast.errors import DataError
from yieldcast.plans.linear import RIDGE_EXPERIMENT
from yieldcast.session import materialize
from yieldcast.sources.scratch import ScratchDir, list_staged_dirs


def test_table_can_be_overwritten_from_its_own_rows(spark, store):
    table = store.table("numbers")
    original_df = table.replace(spark.range(2), notes={"run": 1})
    table.replace(table.read().selectExpr("id + 10 AS id"), notes={"run": 2})

    assert to_sorted_tuples(table.read()) == [(10,), (11,)]
    assert table.notes() == {"run": 2}
    assert to_sorted_tuples(original_df) == [(0,), (1,)]


def test_uncommitted_write_is_not_visible(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(1))
    with stopped_before_publishing("numbers"):
        table.replace(spark.range(5))

    assert to_sorted_tuples(table.read()) == [(0,)]
    (orphan_dir,) = table.superseded_folders()
    assert Path(orphan_dir).is_dir() and orphan_dir not in table.folders()


def greatest_per_digit(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.id % 10).max("id").toDF("digit", "id").select("id")


def test_upsert_writes_only_incoming_rows_and_supersedes_old_versions(spark, store):
    table = store.partitioned_table("numbers", "id % 2", resolve=greatest_per_digit)
    table.upsert(spark.range(0))
    assert to_sorted_tuples(table.read()) == []

    table.upsert(spark.range(4))
    dirs_before = set(table.folders())
    table.upsert(spark.range(13, 14))

    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,), (13,)]
    assert (
        dirs_before < set(table.folders())
        and count_written_rows(table.location.path) == 5
    )
    with pytest.raises(DataError, match="compacted"):
        store.table("numbers").read()
    table.compact()
    assert to_sorted_tuples(store.table("numbers").read()) == [(0,), (1,), (2,), (13,)]
    assert [Path(path).name for path in dirs_before & set(table.folders())] == [
        "part=0"
    ]


def test_small_upserts_are_compacted_without_rewriting_base_dir(spark, store):
    table = store.partitioned_table("numbers", "0", resolve=greatest_per_digit)
    table.upsert(spark.range(2))
    (base_dir,) = table.folders()
    with mock.patch("yieldcast.sources.store.MAX_FOLDERS_PER_PART", 2):
        for value in (31, 11, 21):
            table.upsert(spark.range(value, value + 1))
    assert to_sorted_tuples(table.read()) == [(0,), (31,)]
    assert len(table.folders()) == 2 and base_dir in table.folders()


def test_intermediate_tables_are_listed_for_retention(spark):
    dirs_before = set(list_staged_dirs(spark))
    with ScratchDir(spark) as scratch:
        staged_df = materialize(scratch.keep(spark.range(3)))
    (staged_dir,) = set(list_staged_dirs(spark)) - dirs_before
    assert (
        to_sorted_tuples(staged_df)
        == to_sorted_tuples(spark.read.parquet(staged_dir))
        == [(0,), (1,), (2,)]
    )


def test_compaction_preserves_rows_and_metadata(spark, store):
    table = store.partitioned_table("numbers", "id % 2")
    for batch_no in (1, 2):
        table.append(spark.range(batch_no), {"batch_no": batch_no})
    table.compact()

    assert to_sorted_tuples(table.read()) == [(0,), (0,), (1,)]
    assert len(table.folders()) == 2 and table.notes() == {"batch_no": 2}


def test_document_read_returns_latest_version(store):
    document = store.document("config")
    with pytest.raises(FileNotFoundError):
        document.read()
    for version in range(12):
        document.write({"version": version, "experiment": RIDGE_EXPERIMENT})
        assert document.read() == {"version": version, "experiment": RIDGE_EXPERIMENT}


def test_stage_runs_once_per_fingerprint(store):
    runs = []
    for fingerprint in ("a", "a", ["a", RIDGE_EXPERIMENT], ["a", RIDGE_EXPERIMENT]):
        store.run_once("stage", fingerprint, lambda: runs.append(1))
    assert len(runs) == 2


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_store_rejects_unsafe_path_names(store, name):
    with pytest.raises(ValueError):
        store.within(name)
