"""Exact ranks, running totals and quantiles for tables too large to sort in a single task.

An unpartitioned window, or a hot window partition, runs in one task. Instead, rows are
range-partitioned by sort key, and each partition is processed independently and offset by the totals
of the preceding ones. Range boundaries are sampled, so a checkpoint fixes them before counting.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldcast.functions.numeric import quoted
from yieldcast.session import checkpointed, collect_bounded, create_small_dataframe

ROWS_PER_TASK = 1_000_000
MAX_RANGES = 1_000_000

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def _with_range_offsets(
    partitioned: DataFrame, groups: Sequence[str], weight: str, origin: str = "0"
) -> DataFrame:
    """Add each group's weight over all ranges (``_total``) and preceding ranges (``_offset``).

    The group's minimum ``origin`` within the row's range is subtracted from the offset.
    """
    keys = [*groups, "_range"]
    totals = partitioned.groupBy(*keys).agg(
        F.expr(f"sum({weight})"), F.expr(f"min({origin})")
    )
    sorted_totals = sorted(
        collect_bounded(totals, MAX_RANGES, "ranges"), key=lambda row: row["_range"]
    )
    group_totals: Counter = Counter()
    starts = []
    for *group, range_no, range_weight, min_origin in sorted_totals:
        starts.append((tuple(group), range_no, group_totals[tuple(group)] - min_origin))
        group_totals[tuple(group)] += range_weight
    schema = (
        StructType(totals.schema.fields[:-2])
        .add("_offset", "long")
        .add("_total", "long")
    )
    offsets = [
        (*group, range_no, start, group_totals[group])
        for group, range_no, start in starts
    ]
    joined = partitioned.join(
        F.broadcast(create_small_dataframe(partitioned.sparkSession, offsets, schema)),
        keys,
    )
    return joined.selectExpr(*map(quoted, partitioned.columns), "_offset", "_total")


def with_rank(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``order``.

    The ``groups`` columns must be non-null and have low cardinality.
    """
    keys = [*groups, *order]
    position = f"monotonically_increasing_id() % {1 << _POSITION_BITS} AS _place"
    sorted_df = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    partitioned = checkpointed(
        sorted_df.selectExpr("*", "spark_partition_id() AS _range", position)
    )
    with_offsets = _with_range_offsets(partitioned, groups, "1L", origin="_place")
    ranked = with_offsets.withColumn(output_col, F.expr("_offset + _place"))
    return ranked.drop("_range", "_place", "_offset", "_total")


def with_running_total(
    rows: DataFrame, order: Sequence[str], weight: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Sum the integer ``weight`` over a group's preceding rows (``before``) and all (``total``)."""
    repartitioned = rows.repartitionByRange(*groups, *order)
    with_range_ids = checkpointed(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    window = Window.partitionBy("_range", *groups).orderBy(*order)
    running_sum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _with_range_offsets(with_range_ids, groups, weight)
        .withColumn("before", running_sum + F.expr(f"_offset - {weight}"))
        .withColumnRenamed("_total", "total")
        .drop("_range", "_offset")
    )


def rank_interval(
    rows: DataFrame,
    order: Sequence[str],
    get_boundaries: Callable[[int], Sequence[int]],
) -> Column:
    """Build an expression counting the boundary ranks at or below each row's rank.

    ``get_boundaries`` maps the row count to the boundary ranks. ``order`` must contain non-null
    expressions that sort the rows without ties, and the first must have low cardinality, such as a
    date. Counting by that key locates each boundary's bucket, and only those buckets are ranked.
    The boundary rows' sort keys become literals, so the full table is never shuffled.
    """
    names = [f"_key{i}" for i in range(len(order))]
    keys = rows.selectExpr(
        *(f"{key} AS {name}" for key, name in zip(order, names, strict=True))
    )
    sizes = sorted(
        collect_bounded(keys.groupBy("_key0").count(), MAX_RANGES, "leading values")
    )
    starts = [0, *accumulate(size for _, size in sizes)]
    ranks = [rank for rank in get_boundaries(starts[-1]) if rank < starts[-1]]
    if not ranks:
        return F.lit(0)
    buckets = [bisect_right(starts, rank) - 1 for rank in ranks]
    boundaries = [
        (sizes[i][0], rank - starts[i]) for i, rank in zip(buckets, ranks, strict=True)
    ]

    candidates = keys.where(
        F.col("_key0").isin([leading_key for leading_key, _ in boundaries])
    )
    if max(sizes[i][1] for i in buckets) <= ROWS_PER_TASK:
        candidates = candidates.withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("_key0").orderBy(*names)) - 1,
        )
    else:
        candidates = with_rank(candidates, names[1:], "_rank", groups=["_key0"])
    matches = candidates.where(
        F.col("_rank").isin([offset for _, offset in boundaries])
    ).collect()
    key_lookup = {(row["_key0"], row["_rank"]): row for row in matches}

    sort_key = F.struct(
        *(F.expr(key).alias(name) for key, name in zip(order, names, strict=True))
    )
    interval_no = F.lit(0)
    for boundary in boundaries:
        boundary_key = F.struct(
            *(F.lit(key_lookup[boundary][name]).alias(name) for name in names)
        )
        interval_no += (sort_key >= boundary_key.cast(keys.schema)).cast("int")
    return interval_no


def exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], n_quantiles: int
) -> dict[tuple, list[float]]:
    """Compute ``n_quantiles`` linearly interpolated quantiles per group, evenly spaced from 0 to 1.

    ``counts`` holds the frequency (``n``) of each ``value``, so even a very common value takes only
    one row. Only rows adjacent to a requested quantile position are collected: at most three per
    quantile.
    """
    steps = n_quantiles - 1
    levels_up_to = f"(({{}}) * {steps}) DIV greatest(total - 1, 1)".format
    candidates = with_running_total(counts, ["value"], "n", group_cols).where(
        f"before <= 1 OR {levels_up_to('before + n')} > {levels_up_to('before - 1')}"
    )
    rows_by_group: dict[tuple, list[Row]] = defaultdict(list)
    for row in sorted(candidates.collect(), key=lambda row: row["before"]):
        rows_by_group[tuple(row[name] for name in group_cols)].append(row)
    return {key: _interpolate(rows, steps) for key, rows in rows_by_group.items()}


def _interpolate(value_counts: list[Row], steps: int) -> list[float]:
    starts = [row["before"] for row in value_counts]
    values = [row["value"] for row in value_counts]
    quantiles = []
    for level in range(steps + 1):
        rank, remainder = divmod(level * (value_counts[0]["total"] - 1), steps)
        low = values[bisect_right(starts, rank) - 1]
        high = values[bisect_right(starts, rank + (remainder > 0)) - 1]
        quantiles.append(low + (high - low) * (remainder / steps))
    return quantiles
