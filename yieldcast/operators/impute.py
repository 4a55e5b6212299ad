"""Impute and correct the measurements of the merged panel.

The steps, in order:

1. filter to plants in clusters N and S, and add each row's location key;
2. convert module irradiance from Wh/m² to MJ/m² to match the other irradiance columns;
3. fill the air temperature from the temperature station;
4. fill weather from the irradiance station, for the measures listed per split and cluster;
5. replace the unreliable module sensor readings of cluster N with model predictions;
6. in training rows, replace a temperature well above the station's with the mean of the two.

Each step is a projection with conditions on split and cluster, so the table is scanned once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.numeric import quoted, rmse, snap_to_zero
from yieldcast.functions.text import location_key
from yieldcast.models.forest import Forest, with_summed_predictions
from yieldcast.operators.features import with_derived

HAS_CLUSTER = "cluster_name IN ('N', 'S')"
IS_TRUSTED = "cluster_name = 'S'"
MODULE_SENSORS = ("temp_m", "irradiance_m")

FILLABLE_MEASURES = (
    "irradiance",
    "stn_pres",
    "stn_pres_max",
    "stn_pres_min",
    "temp_avg",
    "temp_max",
    "temp_min",
    "rh",
    "rh_min",
    "ws",
    "wd",
    "ws_gust",
    "wd_gust",
    "precp",
)

# Step 4 fills all the measures above, except in rows that match the measure's condition below.
_NORTHERN_TRAINING = "data_split = 'train' AND cluster_name = 'N'"
FILL_EXCLUSIONS = {
    "irradiance": "data_split = 'test'",
    "stn_pres": _NORTHERN_TRAINING,
    "ws": _NORTHERN_TRAINING,
    "wd": _NORTHERN_TRAINING,
    "precp": _NORTHERN_TRAINING,
}

# Step 6 applies when the plant's temperature exceeds the station's by more than this fraction.
TEMP_TOLERANCE = 0.01


def convert_irradiance_to_mj(df: DataFrame) -> DataFrame:
    """Convert ``irradiance_m`` from Wh/m² to MJ/m²."""
    return df.withColumn("irradiance_m", F.expr("irradiance_m / 1000 * 3.6D"))


def _fallback_exprs(measure: str) -> tuple[str, str]:
    """Return the SQL fallback expressions of steps 3 and 4 for a missing ``measure``."""
    from_temp_station = "temp_avg_t" if measure == "temp_avg" else "double(NULL)"
    return (
        from_temp_station,
        f"IF({FILL_EXCLUSIONS.get(measure, 'false')}, NULL, {measure}_i)",
    )


def _fill_expr(measure: str) -> str:
    return f"coalesce({measure}, {', '.join(_fallback_exprs(measure))})"


def _exceeds_temp_tolerance(temp: str) -> str:
    """Build the predicate for step 6. If the station reads exactly 0 degrees, any excess counts."""
    excess = f"({temp} - temp_avg_t)"
    relative_excess = f"try_divide({excess}, temp_avg_t)"
    exceeds = f"IF(temp_avg_t = 0, {excess} > 0, {relative_excess} > {TEMP_TOLERANCE}D)"
    return f"coalesce(data_split = 'train' AND {exceeds}, false)"


def fill_from_stations(merged: DataFrame) -> DataFrame:
    """Filter to clusters N and S, convert units and fill nulls from station data (steps 1 to 4)."""
    updates = {
        "location_key": location_key(),
        **{name: _fill_expr(name) for name in FILLABLE_MEASURES},
    }
    clustered = convert_irradiance_to_mj(merged.where(HAS_CLUSTER))
    return clustered.withColumns({name: F.expr(expr) for name, expr in updates.items()})


@dataclass(frozen=True)
class SensorModel:
    """Forests whose summed predictions estimate a sensor, and a transform adding their features."""

    slices: Iterable[Forest]
    with_inputs: Callable[[DataFrame], DataFrame] = partial(
        with_derived, names=["month_no"]
    )


def predict_module_sensors(
    filled: DataFrame, imputers: Mapping[str, SensorModel], keep_measured: bool = False
) -> DataFrame:
    """Predict cluster N's sensor readings (step 5). With ``keep_measured``, only fill nulls."""
    df = filled
    for sensor, model in imputers.items():
        should_impute = f"NOT {IS_TRUSTED}" + (
            f" AND {sensor} IS NULL" if keep_measured else ""
        )
        predict = partial(Forest.predict, where=should_impute)
        df = with_summed_predictions(
            model.with_inputs(df), "_estimate", model.slices, predict
        )
        df = df.withColumn(sensor, F.coalesce("_estimate", sensor))
        df = df.selectExpr(*map(quoted, filled.columns))
    return df


def correct_temperature(df: DataFrame) -> DataFrame:
    """Average training temperatures that exceed the tolerance with the station's (step 6)."""
    corrected = f"IF({_exceeds_temp_tolerance('temp_avg')}, (temp_avg + temp_avg_t) / 2, temp_avg)"
    return df.withColumn("temp_avg", F.expr(corrected))


def impute_panel(
    merged: DataFrame, imputers: Mapping[str, SensorModel], keep_measured: bool = False
) -> DataFrame:
    """Run all six steps. ``merged`` must include ``data_split`` and ``cluster_name``."""
    filled = fill_from_stations(merged)
    return correct_temperature(predict_module_sensors(filled, imputers, keep_measured))


def audit_sensors(filled: DataFrame, imputers: Mapping[str, SensorModel]) -> DataFrame:
    """Compare measured readings with the step 5 predictions, per plant and sensor."""
    measured = {f"{sensor}_measured": F.col(sensor) for sensor in imputers}
    cluster_override = {
        "own_cluster": F.col("cluster_name"),
        "cluster_name": F.lit("N"),
    }
    estimated = predict_module_sensors(
        filled.withColumns(measured | cluster_override), imputers
    )
    structs = [
        f"struct('{s}' measure_name, {s}_measured measured, {s} estimate)"
        for s in imputers
    ]
    melted = estimated.selectExpr(
        "plant_id",
        "own_cluster AS cluster_name",
        f"inline(array({', '.join(structs)}))",
    ).withColumn("estimate", F.expr("IF(measured IS NULL, NULL, estimate)"))
    has_variance = "min(measured) < max(measured) AND min(estimate) < max(estimate)"
    stddev_product = "stddev_pop(measured) * stddev_pop(estimate)"
    pearson = f"try_divide(covar_pop(measured, estimate), {stddev_product})"
    metrics = [
        "count(*) AS n_rows",
        "count_if(measured IS NULL) AS n_missing",
        "count_if(measured = 0) AS n_zero",
        f"{snap_to_zero('avg(estimate - measured)')} AS mean_error",
        f"{snap_to_zero(rmse('estimate - measured'))} AS rmse",
        f"IF({has_variance}, {snap_to_zero(pearson)}, NULL) AS correlation",
    ]
    return melted.groupBy("plant_id", "measure_name", "cluster_name").agg(
        *map(F.expr, metrics)
    )


def summarize_provenance(merged: DataFrame) -> DataFrame:
    """Count the values ``impute_panel`` takes from each source, per split, cluster and measure."""
    structs = []
    for name in FILLABLE_MEASURES:
        from_t, from_i = _fallback_exprs(name)
        origin = f"""CASE WHEN {name} IS NOT NULL THEN 'own' WHEN {from_t} IS NOT NULL THEN 'from_t'
                          WHEN {from_i} IS NOT NULL THEN 'from_i' ELSE 'missing' END"""
        is_corrected = (
            _exceeds_temp_tolerance(_fill_expr(name)) if name == "temp_avg" else "false"
        )
        structs.append(
            f"struct('{name}' AS measure_name, {origin} AS origin, {is_corrected} AS corrected)"
        )
    origins = merged.where(HAS_CLUSTER).selectExpr(
        "data_split", "cluster_name", f"inline(array({', '.join(structs)}))"
    )
    counts = [
        f"count_if(origin = '{o}') AS n_{o}"
        for o in ("own", "from_t", "from_i", "missing")
    ]
    return origins.groupBy("data_split", "cluster_name", "measure_name").agg(
        *map(
            F.expr,
            ["count(*) AS n_rows", *counts, "count_if(corrected) AS n_corrected"],
        )
    )


def fill_reported_measures(merged: DataFrame) -> DataFrame:
    """Fill temperature and irradiance from station data for all plants, and record the source."""
    fallback_chains = {
        ("temp_avg", "temp_source"): {
            "own": "temp_avg",
            "temp_station": "temp_avg_t",
            "irrad_station": "temp_avg_i",
        },
        ("irradiance", "irradiance_source"): {
            "own": "irradiance",
            "irrad_station": "irradiance_i",
        },
    }
    updates = {}
    for (measure, source_column), chain in fallback_chains.items():
        cases = " ".join(
            f"WHEN {column} IS NOT NULL THEN '{source}'"
            for source, column in chain.items()
        )
        updates[measure] = F.coalesce(*chain.values())
        updates[source_column] = F.expr(f"CASE {cases} ELSE 'none' END")
    return convert_irradiance_to_mj(merged).withColumns(updates)
