"""Helpers for DataFrames whose rows are identified by key columns, never by position."""

from __future__ import annotations

import datetime
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.functions.numeric import quoted

# The partition ID column added by ``dealt_by_day``.
DAY_PART = "_day_part"


class DaySpan(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: datetime.date
    last: datetime.date

    @classmethod
    def of(cls, rows: DataFrame) -> DaySpan:
        """Return the date range of ``rows``, or an empty range if there are no rows."""
        first, last = rows.agg(F.min("obs_date"), F.max("obs_date")).first()
        return cls(first or datetime.date.max, last or datetime.date.min)

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to this date range."""
        return rows.where(
            f"obs_date BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        )


def dealt_by_day(rows: DataFrame, n_parts: int | None) -> DataFrame:
    """Repartition ``rows`` by date into ``n_parts`` partitions.

    This is a no-op if ``n_parts`` is unset or ``rows`` already has ``DAY_PART``. Aggregations and
    joins keyed on the date can all reuse this shuffle, provided their keys also include the
    partition column: see ``keys_with_day_part``.
    """
    if not n_parts or DAY_PART in rows.columns:
        return rows
    partition_id = F.expr(f"pmod(coalesce(unix_date(obs_date), 0), {n_parts})")
    return rows.withColumn(DAY_PART, partition_id).repartitionById(n_parts, DAY_PART)


def keys_with_day_part(keys: Sequence[str], rows: DataFrame) -> list[str]:
    """Return ``keys``, with ``DAY_PART`` appended if ``rows`` is partitioned by day."""
    return [*keys, DAY_PART] if DAY_PART in rows.columns else list(keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows for each key.

    Spark applies the limit before the shuffle, so each task shuffles at most ``n`` rows per key,
    even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).where(f"_place <= {n}").drop("_place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_columns`` values."""
    return first_per_key(rows, keys, [F.desc(name) for name in version_columns])


def prepare_for_skew_join(rows: DataFrame) -> DataFrame:
    """Rebalance a DataFrame just aggregated by its join key, ahead of a possibly skewed join.

    Spark only splits a hot key when both sides of the join come directly from a shuffle, so the
    aggregation's partitioning is discarded. This costs one extra shuffle of the small side.
    """
    return rows.hint("rebalance")


def left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Left-join on ``keys``, appending ``suffix`` to conflicting column names from ``right``."""
    left_columns = left.columns
    aliases = {
        name: name + suffix if name in left_columns else name
        for name in right.columns
        if name not in keys
    }
    joined = left.join(
        right.withColumnsRenamed(
            {old: new for old, new in aliases.items() if old != new}
        ),
        list(keys),
        "left",
    )
    return joined.selectExpr(*map(quoted, [*left_columns, *aliases.values()]))


def assert_unique_keys(
    rows: DataFrame, keys: Sequence[str], table_name: str
) -> DataFrame:
    """Return ``rows`` with a lazy check that fails on duplicate keys when evaluated.

    When placed before a join on the same keys, the check shares that join's shuffle and sort.
    """
    is_duplicate = F.lag(F.lit(True), 1, False).over(
        Window.partitionBy(*keys).orderBy(*keys)
    )
    error_message = F.concat(
        F.lit(f"{table_name} repeats the key "), F.to_json(F.struct(*keys))
    )
    assertion = F.when(F.col("_is_repeat"), F.raise_error(error_message)).otherwise(
        True
    )
    return (
        rows.withColumn("_is_repeat", is_duplicate).where(assertion).drop("_is_repeat")
    )


def melt(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per value, with the column's index in ``feature_no``."""
    casts = ", ".join(f"double({quoted(name)})" for name in columns)
    packed = rows.selectExpr(*keep, f"array({casts}) AS _cells")
    return packed.selectExpr(
        "* EXCEPT (_cells)", "posexplode_outer(_cells) AS (feature_no, value)"
    )


def column_name_at(names: Sequence[str], index_column: str = "feature_no") -> Column:
    """Look up the column name for an index produced by ``melt``."""
    return F.get(
        F.from_json(F.lit(json.dumps(list(names))), "array<string>"),
        F.col(index_column),
    )


def with_pushdown_barrier(
    rows: DataFrame, keep: Sequence[str], *expressions: str
) -> DataFrame:
    """Add expensive ``expressions`` without letting downstream filters re-evaluate them.

    Predicate pushdown inlines a projection's expressions into each filter pushed through it. Spark
    does not do this for generators, so the values are emitted by a single-row generator.
    """
    return rows.selectExpr(*keep, f"inline(array(struct({', '.join(expressions)})))")
