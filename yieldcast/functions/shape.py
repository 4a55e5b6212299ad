"""Weighted distribution statistics computed from mergeable partial aggregates."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DistributionStats:
    """SQL expressions for statistics of the ``value`` column, with ``weight`` as its frequency.

    Use in three steps: aggregate ``sums``, add ``moments``, then select any of the other
    properties. Power sums are centred on ``median``, which is within one standard deviation of the
    mean, so a large offset causes no precision loss and a constant column gives exactly 0. Unlike
    Spark's ``skewness`` and ``kurtosis``, these aggregates support weights.
    """

    value: str
    median: str
    weight: str

    @property
    def sums(self) -> list[str]:
        """Aggregates for the count, min, max, median and first four moments about the median."""
        x = self.value
        deviation = f"({self.value} - {self.median})"
        n = f"sum(IF({x} IS NULL, 0, {self.weight}))"
        powers = {k: " * ".join([self.weight, *[deviation] * k]) for k in (1, 2, 3, 4)}
        return [
            f"{n} AS {x}_n",
            f"min({x}) AS {x}_min",
            f"max({x}) AS {x}_max",
            f"max({self.median}) AS {x}_median",
            *(
                f"try_divide(sum({power}), {n}) AS {x}_r{k}"
                for k, power in powers.items()
            ),
        ]

    @property
    def moments(self) -> list[str]:
        """Expressions for the mean and the second to fourth central moments."""
        x = self.value
        r1, r2, r3, r4 = (f"{x}_r{k}" for k in (1, 2, 3, 4))
        return [
            f"{x}_median + {r1} AS {x}_mean",
            f"{r2} - {r1} * {r1} AS {x}_m2",
            f"{r3} - {r1} * (3 * {r2} - 2 * {r1} * {r1}) AS {x}_m3",
            f"{r4} - {r1} * (4 * {r3} - {r1} * (6 * {r2} - 3 * {r1} * {r1})) AS {x}_m4",
        ]

    @property
    def sample_deviation(self) -> str:
        """Sample standard deviation: null if n < 2."""
        x = self.value
        return f"sqrt(try_divide({x}_m2 * {x}_n, {x}_n - 1))"

    @property
    def sample_skewness(self) -> str:
        """Adjusted Fisher-Pearson skewness: null if n < 3, 0 for a constant column."""
        x, n = self.value, f"{self.value}_n"
        adjusted = f"try_divide({x}_m3, pow({x}_m2, 1.5D)) * sqrt({n} * ({n} - 1D)) / ({n} - 2)"
        return f"IF({n} < 3, NULL, coalesce({adjusted}, 0D))"

    @property
    def excess_kurtosis(self) -> str:
        """Population excess kurtosis: null for a constant column."""
        x = self.value
        return f"(try_divide({x}_m4, {x}_m2 * {x}_m2) - 3)"

    @property
    def sample_kurtosis(self) -> str:
        """Bias-corrected excess kurtosis: null if n < 4, 0 for a constant column."""
        n = f"{self.value}_n"
        corrected = f"(({n} + 1) * {self.excess_kurtosis} + 6) * ({n} - 1) / ({n} - 2) / ({n} - 3)"
        return f"IF({n} < 4, NULL, coalesce({corrected}, 0D))"
