"""Rules that filter known faults and unwanted dates out of a training table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.operators.folds import last_dates
from yieldcast.operators.keyed import first_per_key
from yieldcast.settings import setting
from yieldcast.sources.schemas import TARGET


class RowRule(ABC):
    """Base class for row exclusion rules. Rows where the predicate is null are kept."""

    @abstractmethod
    def picks(self, df: DataFrame) -> Column:
        """Return a predicate matching the rows to drop from ``df``."""

    @property
    def looks_at(self) -> Column:
        """A filter selecting the only rows that ``picks`` needs as input."""
        return F.lit(True)

    def separate(
        self, df: DataFrame, lookup_df: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into kept and dropped rows.

        ``lookup_df`` is an optional, cheaper source from which to build the predicate.
        """
        is_dropped = self.picks(df if lookup_df is None else lookup_df)
        return df.where(~is_dropped.eqNullSafe(True)), df.where(is_dropped)


@setting
class Spikes(RowRule):
    """Drop known meter spikes, given in kWh. Only the earliest row with each value is a spike."""

    values: tuple[float, ...] = (6752, 3765, 3187)

    @property
    def looks_at(self) -> Column:
        return F.col(TARGET).isin([float(value) for value in self.values])

    def picks(self, df: DataFrame) -> Column:
        candidates = df.where(self.looks_at)
        spikes = first_per_key(
            candidates, [TARGET], ["obs_date", F.asc_nulls_last("capacity"), "plant_id"]
        )
        return F.col("row_id").isin(
            [row_id for (row_id,) in spikes.select("row_id").collect()]
        )


@setting
class FaultyPeriod(RowRule):
    """Drop faulty readings from plants of a given capacity within an inclusive date range."""

    capacity: float = 438.3
    first_date: str = "2021-09-09"
    last_date: str = "2021-10-07"

    def picks(self, df: DataFrame) -> Column:
        in_period = F.col("obs_date").between(self.first_date, self.last_date)
        return (F.col("capacity") == self.capacity) & in_period


@setting
class OutOfSeason(RowRule):
    """Drop rows outside the given calendar months, regardless of year."""

    months: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> OutOfSeason:
        """Create a rule that keeps the calendar months present in ``df``."""
        months = df.select(F.month("obs_date")).distinct().collect()
        return cls(tuple(sorted(month for (month,) in months)))

    def picks(self, df: DataFrame) -> Column:
        return ~F.month("obs_date").isin(list(self.months))


@setting
class NotRecent(RowRule):
    """Drop rows older than the table's last ``n_dates`` distinct dates."""

    n_dates: int = 112

    def picks(self, df: DataFrame) -> Column:
        recent_dates = last_dates(df, self.n_dates)
        return F.col("obs_date") < recent_dates[0] if recent_dates else F.lit(False)


def apply_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Apply the rules in order and return the remaining rows."""
    for rule in rules:
        df, _ = rule.separate(df)
    return df
