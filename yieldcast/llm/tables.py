"""DataFrame helpers for corpus-sized tables. None of them runs Python on the executors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.session import shuffle_partitions

MAX_BROADCAST_KEYS = 2_000_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table, and cap the session's Arrow batch size if not already set.

    Spark's default suits numeric rows. With text, it makes every task hold several copies of a
    64 MB batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return a column as valid UTF-8, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types operators expect, plus ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def literal(value: object, data_type: str) -> Column:
    """Build a nested literal of any size as a single expression in the query plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], columns: str
) -> DataFrame:
    """Create a DataFrame from literal configuration rows, such as rules or templates."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal([*rows], f"array<struct<{columns}>>"))
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``rows`` with a ``semi`` or ``anti`` join against materialized, fixed-width ``keys``.

    Triggers a count of ``keys``. Small key sets are broadcast to avoid shuffling the text, and
    larger ones fall back to a shuffle join.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    join_conditions = [
        F.col(f"rows.{name}") == F.col(f"keys.{name}") for name in keys.columns
    ]
    return rows.alias("rows").join(keys.alias("keys"), join_conditions, how)


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per ``key``, salting to handle skew.

    The salt is a hash of the ``salt_by`` column. Lookup entries are replicated only to the salts
    that occur for their key, so a cold key needs just one copy. ``rows`` is scanned twice.
    """
    n_salts = shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), n_salts).cast("int"))
    replicated_table = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(replicated_table, [key, "salt"], how).drop("salt")
