"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from yieldcast import sqlspec
from yieldcast.sources.schemas import SCHEMAS, to_ddl
from yieldcast.sources.store import VersionedDocument, Store

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> datetime.date:
    return datetime.date(2021, 1, 1) + datetime.timedelta(days=int(offset))


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(input_dir: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Append a Parquet file to each named table and return the input directory path."""
    for name, rows in tables.items():
        path = input_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_input_table(name, rows)
        pq.write_table(table, path / f"part-{len(list(path.iterdir())):03d}.parquet")
    return str(input_dir)


def run_sql(input_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def run_sql_spec(input_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL specification and return the result as a pandas DataFrame."""
    return run_sql(input_dir, sqlspec.build_statement(name)).to_pandas()


def to_pandas_df(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    columns = columns or tuple(df.columns)
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors, float)))))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_nested(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def assert_matches_sql_spec(
    actual: DataFrame | pa.Table, input_dir: str, name: str
) -> None:
    assert_same_rows(actual, run_sql(input_dir, sqlspec.build_statement(name)))


def read_input(input_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas, with null and infinite numbers as NaN."""
    return (
        run_sql(input_dir, f"FROM {name}")
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``make_input_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_input_table(name, rows), to_ddl(SCHEMAS[name]))


def reports(
    days_per_plant: Mapping[int, Iterable[int]], **column_fns: Callable
) -> list[dict]:
    """Build a panel row per plant and day; ``column_fns`` map (plant, day offset) to a value."""
    keys = [
        (plant, offset)
        for plant, offsets in days_per_plant.items()
        for offset in offsets
    ]
    return [
        {
            "row_id": row_id,
            "plant_id": plant,
            "obs_date": day(offset),
            "capacity": 100.0 + plant,
        }
        | {name: fn(plant, offset) for name, fn in column_fns.items()}
        for row_id, (plant, offset) in enumerate(keys)
    ]


def read_submission(store: Store, exp_id: str) -> pd.DataFrame:
    """Read and concatenate an experiment's submission CSVs in file name order."""
    (folder,) = store.within("forecasts").within(exp_id).table("submission").folders()
    return pd.concat(
        map(pd.read_csv, sorted(Path(folder).glob("*.csv"))), ignore_index=True
    )


def count_written_rows(folder: str) -> int:
    """Count rows in all Parquet files under a folder, including stale and uncommitted files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Inject and expect a crash after a table's files are written but before they are committed."""
    original_write = VersionedDocument.write

    def write_or_crash(document: VersionedDocument, value) -> None:
        if document.location.path.endswith(f"/{table_name}"):
            raise SimulatedCrash("killed")
        original_write(document, value)

    with mock.patch.object(VersionedDocument, "write", write_or_crash):
        with pytest.raises(Exception, match="killed"):
            yield
