"""Numeric SQL expressions: null handling, safe ratios and error metrics."""

from __future__ import annotations

from collections.abc import Iterable

RATIO_EPSILON = 1e-7
ZERO_TOLERANCE = 1e-9


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a full-precision double literal for ``value``."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def constant_at(values: Iterable[float | None], index: str) -> str:
    """Return the constant at a zero-based ``index``, or null if out of bounds."""
    return f"get(array({', '.join(map(double, values))}), {index})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < CAST('Infinity' AS DOUBLE), {value}, NULL)"


def snap_to_zero(value: str) -> str:
    """Round near-zero values to zero to remove floating-point cancellation error."""
    return f"IF(abs({value}) <= {double(ZERO_TOLERANCE)}, 0D, {value})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide ``numerator`` by ``abs(denominator)``, adding an epsilon to avoid division by zero."""
    return f"(({numerator}) / (abs({denominator}) + {double(RATIO_EPSILON)}))"


def rmse(error: str) -> str:
    """Return an aggregate expression for the root mean square of the non-null errors."""
    return f"sqrt(avg(({error}) * ({error})))"


def count_non_null(values: Iterable[str]) -> str:
    """Count the non-null ``values`` in each row."""
    return f"({' + '.join(f'int({value} IS NOT NULL)' for value in values)})"


def mean_non_null(values: Iterable[str]) -> str:
    """Return the row-wise mean of the non-null ``values``, or null if all are null."""
    values = list(values)
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    return f"try_divide({total}, {count_non_null(values)})"
