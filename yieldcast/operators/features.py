"""Features derived from a row's own values or from its module's data sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.errors import SchemaError
from yieldcast.functions.numeric import safe_ratio, snap_to_zero

MODULE_FEATURES = ("pmax", "vmp", "imp", "voc", "isc", "eff")

# Each contrast is a measure minus a baseline. Its ratio variant divides by the baseline magnitude.
_CONTRASTS = {
    "temp_range": ("temp_max", "temp_min"),
    "temp_max2avg": ("temp_max", "temp_avg"),
    "temp_avg2min": ("temp_avg", "temp_min"),
    "temp_m2temp": ("temp_m", "temp_avg"),
    "irrad_m2irrad": ("irradiance_m", "irradiance"),
}

CONTRAST_FEATURES = {
    **{
        name: snap_to_zero(f"{value} - {base}")
        for name, (value, base) in _CONTRASTS.items()
    },
    **{
        f"{name}_ratio": snap_to_zero(safe_ratio(f"{value} - {base}", base))
        for name, (value, base) in _CONTRASTS.items()
    },
}

DERIVED_FEATURES = {"month_no": "month(obs_date)", **CONTRAST_FEATURES}


def with_derived(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named ``DERIVED_FEATURES``. Both irradiance columns must be in the same unit."""
    unknown = [name for name in names if name not in DERIVED_FEATURES]
    if unknown:
        raise SchemaError(f"no derived feature is called {', '.join(unknown)}")
    return rows.withColumns({name: F.expr(DERIVED_FEATURES[name]) for name in names})


def with_module_features(rows: DataFrame, modules: DataFrame) -> DataFrame:
    """Add the data sheet values of each row's module. Unknown modules get nulls."""
    return rows.join(
        modules.select("module_name", *MODULE_FEATURES), "module_name", "left"
    )
