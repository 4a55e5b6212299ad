"""Join panel rows to the daily station and solar tables."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.operators.keyed import (
    DAY_PART,
    dealt_by_day,
    left_join,
    keys_with_day_part,
)
from yieldcast.sources.schemas import PLANT_DAY, STATION_DAY

# Suffix per station type for columns whose names conflict with the panel's.
SUFFIXES = {"temp": "_t", "irrad": "_i", "air": "_a"}

# Target panel rows per day partition, and the maximum size as a multiple of that target.
ROWS_PER_PART = 200_000
_MAX_PARTITION_SKEW = 4


@dataclass(frozen=True)
class Sources:
    """The cleaned daily tables, each with one row per key. All are optional."""

    temp: DataFrame | None = None
    irrad: DataFrame | None = None
    air: DataFrame | None = None
    solar: DataFrame | None = None

    def given(self) -> dict[str, DataFrame]:
        """Return the provided tables, keyed by source type."""
        return {kind: df for kind, df in vars(self).items() if df is not None}


def with_stations(panel: DataFrame, plants: DataFrame) -> DataFrame:
    """Add each plant's three stations and its cluster. Unregistered plants get nulls."""
    return left_join(panel, plants.drop("lat", "lon"), ["plant_id"])


def choose_day_partition_count(panel: DataFrame) -> int | None:
    """Choose the number of day partitions that ``merge_sources`` should use for a panel.

    Return None if the panel is too small to benefit, or so skewed by date that a partition would
    be too large for one task.
    """
    day_counts = (
        panel.groupBy(F.expr("coalesce(unix_date(obs_date), 0)")).count().collect()
    )
    n_rows = sum(n for _, n in day_counts)
    cores = panel.sparkSession.sparkContext.defaultParallelism
    if n_rows <= ROWS_PER_PART:
        return None
    n_parts = cores * math.ceil(n_rows / (cores * ROWS_PER_PART))
    partition_sizes = Counter()
    for day_no, n in day_counts:
        partition_sizes[day_no % n_parts] += n
    return (
        n_parts
        if max(partition_sizes.values()) <= _MAX_PARTITION_SKEW * ROWS_PER_PART
        else None
    )


def merge_sources(
    panel: DataFrame, sources: Sources, n_parts: int | None = None
) -> DataFrame:
    """Left-join a panel with station columns to the sources, without dropping or duplicating rows.

    All sources grow with the fleet, so no broadcast hints are used: Spark broadcasts those it
    measures to be small and shuffles the rest. Every join key includes the date, which avoids skew
    from a station that serves many plants.

    With ``n_parts`` from ``choose_day_partition_count``, all tables are co-partitioned by date once
    and the joins need no further shuffle; a source already partitioned this way during cleaning is
    not reshuffled. Otherwise the rows are shuffled once per join. The narrow solar table is joined
    first and the wide air table last to keep intermediate results small.
    """
    partition_by_day = partial(dealt_by_day, n_parts=n_parts)
    merged = partition_by_day(panel)
    solar_columns = []
    date_keys = keys_with_day_part(["obs_date"], merged)
    if sources.solar is not None:
        # The join needs this shuffle anyway. Making it explicit also distributes the rows before
        # the joins widen them, even if the panel's files have few row groups.
        partitioned = merged if n_parts else merged.repartition(*PLANT_DAY)
        merged = left_join(
            partitioned, partition_by_day(sources.solar), ["plant_id", *date_keys]
        )
        solar_columns = merged.columns[len(partitioned.columns) :]
    for kind, suffix in SUFFIXES.items():
        if kind in sources.given():
            station_key = f"{kind}_station"
            daily_df = sources.given()[kind].withColumnRenamed("station", station_key)
            merged = left_join(
                merged, partition_by_day(daily_df), [station_key, *date_keys], suffix
            )
    return merged.selectExpr(
        *sorted(merged.columns, key=solar_columns.__contains__)
    ).drop(DAY_PART)


def compute_coverage(
    panels: DataFrame, plants: DataFrame, sources: Sources
) -> DataFrame:
    """Count the days covered by each source and by all sources, per split and plant."""
    indicators = {
        kind: df.selectExpr(
            *(PLANT_DAY if kind == "solar" else STATION_DAY), f"1 AS has_{kind}"
        )
        for kind, df in sources.given().items()
    }
    enriched = with_stations(panels, plants.withColumn("listed", F.lit(1)))
    aggregates = [
        "count(listed) > 0 AS is_listed",
        "count(*) AS n_days",
        *(f"count(has_{kind}) AS n_{kind}" for kind in indicators),
        f"count({', '.join(f'has_{kind}' for kind in indicators)}) AS n_complete",
    ]
    by_plant = merge_sources(enriched, Sources(**indicators)).groupBy(
        "data_split", "plant_id"
    )
    return by_plant.agg(*map(F.expr, aggregates))
