"""Holdout sets: rows excluded from cross-validation and reserved for final evaluation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.operators.folds import DEFAULT_SEED, shuffled_order
from yieldcast.operators.ranking import rank_interval
from yieldcast.settings import setting

_TIME_ORDER = ["obs_date", "coalesce(capacity, double('inf'))", "plant_id", "row_id"]


@setting
class Holdout:
    """Configuration for ``n_sets`` disjoint holdout sets.

    With ``starts`` and ``ends``, the sets are inclusive date ranges, and the later range takes
    precedence on overlap. Otherwise each holds exactly ``share`` of the rows, rounded down: the
    latest rows if ``chronological``, else a random sample seeded with ``seed``.
    """

    n_sets: int = 2
    chronological: bool = True
    starts: tuple[str, ...] = ()
    ends: tuple[str, ...] = ()
    share: float | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_sets < 1:
            raise ValueError("there must be at least one holdout set")
        if self.starts or self.ends:
            if not self.chronological:
                raise ValueError("date ranges need a chronological holdout")
            if not len(self.starts) == len(self.ends) == self.n_sets:
                raise ValueError("every holdout set needs one start and one end")
        elif self.share is None or not 0 < self.share <= 1:
            raise ValueError(
                "a holdout without date ranges needs a share above 0 and up to 1"
            )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``holdout_fold``: the index of the row's holdout set, or -1 if it is in none."""
        return df.withColumn(
            "holdout_fold", self._by_date() if self.starts else self._by_rank(df)
        )

    def separate(
        self, marked_df: DataFrame, set_no: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the (remaining, holdout) rows for a set. Uses set 0 if ``set_no >= n_sets``."""
        is_holdout = F.col("holdout_fold") == (set_no if set_no < self.n_sets else 0)
        return marked_df.where(~is_holdout), marked_df.where(is_holdout)

    def _by_date(self) -> Column:
        set_no = F.lit(-1)
        for i, (start, end) in enumerate(zip(self.starts, self.ends, strict=True)):
            set_no = F.when(F.col("obs_date").between(start, end), i).otherwise(set_no)
        return set_no

    def _by_rank(self, df: DataFrame) -> Column:
        def get_boundaries(n_rows: int) -> list[int]:
            size = int(n_rows * Fraction(str(self.share)))
            if size * self.n_sets > n_rows:
                raise DataError(
                    f"{self.n_sets} holdout sets of {size} rows exceed {n_rows} rows"
                )
            return [n_rows - size * (self.n_sets - i) for i in range(self.n_sets)]

        order = _TIME_ORDER if self.chronological else shuffled_order(self.seed)
        return rank_interval(df, order, get_boundaries) - 1
