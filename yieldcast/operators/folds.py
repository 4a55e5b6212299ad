"""Cross-validation folds.

A scheme divides the rows into a few *segments*, and each fold lists its training and validation
segments. Rows are therefore stored once regardless of the number of folds, and additive aggregates
are computed once per segment and reused across folds. All randomization uses seeded hashes of keys,
so fold assignment does not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

import datetime
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.operators.ranking import rank_interval, with_rank
from yieldcast.session import collect_bounded, create_small_dataframe
from yieldcast.settings import setting

DEFAULT_SEED = 168

# Reaching this many distinct group sizes would take at least 500 billion rows.
MAX_GROUP_SIZES = 1_000_000


@dataclass(frozen=True)
class Fold:
    """The training and validation segments of a fold."""

    train: tuple[int, ...]
    val: tuple[int, ...] = ()


@dataclass(frozen=True)
class Split:
    """Rows with their ``segment`` and ``val_fold`` (-1 for rows in no validation set)."""

    rows: DataFrame
    folds: tuple[Fold, ...]

    @classmethod
    def of(cls, df: DataFrame, segment: Column, folds: Sequence[Fold]) -> Split:
        """Build a split by adding the ``segment`` and ``val_fold`` columns to ``df``."""
        cases = " ".join(
            f"WHEN {s} THEN {i}" for i, fold in enumerate(folds) for s in fold.val
        )
        val_fold = F.expr(f"CASE segment {cases} ELSE -1 END" if cases else "-1")
        assigned = df.withColumn("segment", segment.cast("int")).withColumn(
            "val_fold", val_fold
        )
        return cls(assigned, tuple(folds))

    @classmethod
    def whole(cls, df: DataFrame) -> Split:
        """Build a split with a single fold that trains on all rows."""
        return cls.of(df, F.lit(0), [Fold(train=(0,))])

    def memberships(
        self, df: DataFrame | None = None, role: str | None = None
    ) -> DataFrame:
        """Explode each row into one row per fold it belongs to, with ``fold_no`` and ``fold_role``.

        ``df`` may be any DataFrame with this split's ``segment``, such as per-segment totals.
        """
        by_segment: dict[int, list[str]] = {}
        for fold_no, fold in enumerate(self.folds):
            for fold_role in [role] if role else ["train", "val"]:
                for segment in getattr(fold, fold_role):
                    membership = (
                        f"struct({fold_no} AS fold_no, '{fold_role}' AS fold_role)"
                    )
                    by_segment.setdefault(segment, []).append(membership)
        cases = " ".join(
            f"WHEN {s} THEN array({', '.join(exprs)})"
            for s, exprs in by_segment.items()
        )
        df = self.rows if df is None else df
        return df.selectExpr("*", f"inline(CASE segment {cases} END)")

    def per_fold(self, memberships: DataFrame) -> Split:
        """Rebuild the same folds over ``memberships`` rows that hold fold-specific values."""
        folds = [
            Fold((2 * i,), (2 * i + 1,) if fold.val else ())
            for i, fold in enumerate(self.folds)
        ]
        return Split.of(
            memberships, F.expr("2 * fold_no + int(fold_role = 'val')"), folds
        )


class FoldScheme(ABC):
    """A strategy for splitting rows into ``n_folds`` folds."""

    n_folds: int

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that the scheme reads in addition to the row keys."""
        return ()

    @abstractmethod
    def split(self, df: DataFrame) -> Split:
        """Assign the rows of ``df`` to segments, and the segments to folds."""

    @abstractmethod
    def retraining_rounds(self, best_rounds: Sequence[int]) -> int:
        """Return the boosting rounds for retraining on all rows, given each fold's best count."""


def last_dates(df: DataFrame, n: int) -> list[datetime.date]:
    """Return up to ``n`` of the latest distinct dates in ``df``, oldest first."""
    dates = df.select("obs_date").distinct().orderBy(F.desc("obs_date")).limit(n)
    return sorted(date for (date,) in dates.collect())


def shuffled_order(seed: int) -> list[str]:
    """Return sort expressions for a seeded random order, for use with ``rank_interval``."""
    hash_expr = f"xxhash64({int(seed)}L, row_id)"
    return [f"shiftright({hash_expr}, 54)", hash_expr, "row_id"]


@setting
class TimeFolds(FoldScheme):
    """Time series folds that split the latest dates into ``n_folds`` validation blocks.

    Each fold trains on all dates before its block, or only the last ``train_dates`` of them. Only
    dates present in the data are counted.
    """

    n_folds: int = 3
    block_dates: int = 112
    train_dates: int | None = None

    def __post_init__(self) -> None:
        sizes = (self.n_folds, self.block_dates, self.train_dates)
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError(
                "the number of folds and the lengths of their windows must be positive"
            )

    def split(self, df: DataFrame) -> Split:
        n_val_dates = self.n_folds * self.block_dates
        dates = last_dates(df, n_val_dates + (self.train_dates or 1))
        if len(dates) <= n_val_dates:
            raise DataError(
                f"the folds need {n_val_dates + 1} dates, but there are {len(dates)}"
            )

        # Indices into ``dates``. Each validation block or training window starts a new segment.
        val_starts = range(len(dates) - n_val_dates, len(dates), self.block_dates)
        train_starts = [
            max(i - self.train_dates, 0) if self.train_dates else -1 for i in val_starts
        ]
        boundaries = sorted({*val_starts, *train_starts} - {-1})

        def get_segments(start: int, end: int) -> tuple[int, ...]:
            return tuple(
                range(
                    bisect_right(boundaries, start),
                    bisect_right(boundaries, end - 1) + 1,
                )
            )

        folds = [
            Fold(
                train=get_segments(train_start, val_start),
                val=get_segments(val_start, val_start + self.block_dates),
            )
            for train_start, val_start in zip(train_starts, val_starts, strict=True)
        ]
        segment_expr = " + ".join(
            f"int(obs_date >= DATE '{dates[i]}')" for i in boundaries
        )
        return Split.of(df, F.expr(segment_expr), folds)

    def retraining_rounds(self, best_rounds: Sequence[int]) -> int:
        """Scale up the last fold's best round count, assuming it trained on 60% of the rows."""
        return best_rounds[-1] * 10 // 6


class _KFoldScheme(FoldScheme):
    """A scheme in which each fold validates on one segment and trains on all the others."""

    def __post_init__(self) -> None:
        if self.n_folds < 2:
            raise ValueError(
                "at least two folds are needed, or there is nothing to train on"
            )

    def _rotate(self, df: DataFrame, segment: Column) -> Split:
        segments = range(self.n_folds)
        folds = [
            Fold(tuple(other for other in segments if other != i), (i,))
            for i in segments
        ]
        split = Split.of(df, segment, folds)
        return Split(split.rows.drop("_rank", "_fold"), split.folds)

    def retraining_rounds(self, best_rounds: Sequence[int]) -> int:
        """Divide the mean best round count by the training fraction 1 - 1/k, rounding down."""
        return sum(best_rounds) // (self.n_folds - 1)


@setting
class ShuffledFolds(_KFoldScheme):
    """Random folds of equal size, with any remainder spread over the first folds."""

    n_folds: int = 5
    seed: int = DEFAULT_SEED

    def split(self, df: DataFrame) -> Split:
        def get_boundaries(n_rows: int) -> list[int]:
            size, remainder = divmod(n_rows, self.n_folds)
            return [i * size + min(i, remainder) for i in range(1, self.n_folds)]

        return self._rotate(
            df, rank_interval(df, shuffled_order(self.seed), get_boundaries)
        )


@setting
class StableFolds(_KFoldScheme):
    """Hash-based folds of roughly equal size. Adding or removing rows never reassigns others."""

    n_folds: int = 5
    seed: int = DEFAULT_SEED

    def split(self, df: DataFrame) -> Split:
        hash_expr = f"xxhash64({int(self.seed)}L, plant_id, obs_date)"
        return self._rotate(df, F.expr(f"pmod({hash_expr}, {self.n_folds})"))


@setting
class StratifiedFolds(_KFoldScheme):
    """Random folds that each hold an equal share of every value of ``column``.

    Rows are sorted by stratum, randomly ordered within it, and assigned to folds round-robin. The
    assignment continues across strata, which also balances the fold sizes, and a large stratum can
    span multiple tasks.
    """

    n_folds: int = 5
    column: str = "plant_id"
    seed: int = DEFAULT_SEED

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def split(self, df: DataFrame) -> Split:
        order = [self.column, *map(F.expr, shuffled_order(self.seed)[1:])]
        return self._rotate(
            with_rank(df, order, "_rank"), F.col("_rank") % self.n_folds
        )


@setting
class GroupFolds(_KFoldScheme):
    """Folds balanced by row count that keep rows with the same ``column`` value together.

    Groups are assigned greedily, largest first, to the fold with the fewest rows. Groups of equal
    size follow a fixed round-robin cycle, so only the distinct sizes are collected to compute the
    cycles, and each group's fold is derived from its rank.
    """

    n_folds: int = 3
    column: str = "plant_id"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def split(self, df: DataFrame) -> Split:
        groups = df.groupBy(F.col(self.column).alias("_group")).agg(
            F.count("*").alias("size")
        )
        ranked = with_rank(groups, [F.desc("size"), F.desc("_group")], "_rank")
        size_counts = collect_bounded(
            ranked.groupBy("size").count(), MAX_GROUP_SIZES, "group sizes"
        )
        if sum(n_groups for _, n_groups in size_counts) < self.n_folds:
            raise DataError(
                f"{self.n_folds} folds need as many values of {self.column}"
            )

        cycles = create_small_dataframe(
            df.sparkSession,
            _round_robin_cycles(sorted(size_counts, reverse=True), self.n_folds),
            "size bigint, first_rank bigint, end_rank bigint, cycle array<int>",
        )
        assigned = (
            ranked.join(cycles, "size")
            .where("_rank >= first_rank AND _rank < end_rank")
            .selectExpr(
                "_group", "cycle[int((_rank - first_rank) % size(cycle))] AS _fold"
            )
        )
        joined = df.join(assigned, F.col(self.column).eqNullSafe(F.col("_group")))
        return self._rotate(joined.drop("_group"), F.col("_fold"))


def _round_robin_cycles(
    size_counts: Sequence[tuple[int, int]], n_folds: int
) -> Iterator[tuple]:
    """Yield (size, first_rank, end_rank, cycle) for each rank range that shares a fold cycle.

    The folds with the lowest ``load // size`` receive groups round-robin, least loaded first, until
    they reach the level of the next fold, which is then added to the cycle.
    """
    loads, rank = [0] * n_folds, 0
    for size, n_groups in size_counts:
        end_rank = rank + n_groups
        while rank < end_rank:
            levels = sorted({load // size for load in loads})
            cycle = [
                fold_no
                for fold_no in range(n_folds)
                if loads[fold_no] // size == levels[0]
            ]
            cycle.sort(key=loads.__getitem__)
            n_assigned = end_rank - rank
            if len(levels) > 1:
                n_assigned = min(n_assigned, (levels[1] - levels[0]) * len(cycle))
            yield size, rank, rank + n_assigned, cycle
            for offset, fold_no in enumerate(cycle):
                loads[fold_no] += size * len(range(offset, n_assigned, len(cycle)))
            rank += n_assigned


def count_plant_rows_by_fold(split: Split) -> DataFrame:
    """Count training and validation rows per fold and plant; ``is_cold`` means no training rows."""
    segments = split.rows.groupBy("plant_id", "segment").agg(
        *map(
            F.expr,
            [
                "count(*) AS n",
                "min(obs_date) AS first_date",
                "max(obs_date) AS last_date",
            ],
        )
    )
    aggregates = [
        "sum(IF(fold_role = 'train', n, 0)) AS n_train",
        "sum(IF(fold_role = 'val', n, 0)) AS n_val",
        "max(IF(fold_role = 'train', last_date, NULL)) AS last_train_date",
        "min(IF(fold_role = 'val', first_date, NULL)) AS first_val_date",
        "bool_and(fold_role = 'val') AS is_cold",
    ]
    return (
        split.memberships(segments)
        .groupBy("fold_no", "plant_id")
        .agg(*map(F.expr, aggregates))
    )
