"""Build the model input tables: join the panels to the cleaned sources and impute them."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.models.ensemble import Ensemble
from yieldcast.models.forest import Forest, ModelSlices, load_slices
from yieldcast.operators import air, impute, merge, solar, weather
from yieldcast.operators.impute import SensorModel
from yieldcast.operators.keyed import DaySpan, prepare_for_skew_join, dealt_by_day
from yieldcast.operators.profile import extent_aggregates
from yieldcast.plans import cleaning
from yieldcast.plans.experiment import ExperimentRun
from yieldcast.session import run_concurrently, create_small_dataframe
from yieldcast.settings import setting
from yieldcast.sources import Inputs, Store
from yieldcast.sources.inputs import SPLITS
from yieldcast.sources.store import Table

# Input tables required by each source kind.
SOURCE_INPUTS = {
    "temp": ("temp_weather",),
    "irrad": ("irrad_weather_lines",),
    "air": ("air_readings", "air_wide"),
    "solar": ("solar_pages",),
}
ALL_SOURCES = tuple(SOURCE_INPUTS)
ALL_DAYS = DaySpan(datetime.date.min, datetime.date.max)

# Maps each source kind to its output table and the cleaning job that writes it.
_CLEANERS = {
    "temp": ("weather_temp", cleaning.clean_temp_weather),
    "irrad": ("weather_irrad", cleaning.clean_irrad_weather),
    "air": ("air_daily", cleaning.air_daily_stats),
    "solar": ("solar", cleaning.solar_page_extract),
}

# Maps each output table of ``prepare_data`` to the stage that writes it.
STAGE_OF_TABLE = {
    "weather_temp": 1,
    "weather_irrad": 1,
    "air_daily": 2,
    "solar": 3,
    "merged_train": 4,
    "merged_test": 4,
    "prepared_train": 5,
    "prepared_test": 5,
}


@setting
class Imputation:
    """Configuration for imputing the module sensor readings of cluster N.

    By default, the full-dataset models in the input table ``model_trees`` are used. ``use_trained``
    selects the models that ``train_imputers`` saved to the output directory instead. With
    ``keep_measured``, only missing values are imputed.
    """

    use_trained: bool = False
    keep_measured: bool = False

    def models(self, inputs: Inputs, store: Store) -> dict[str, SensorModel]:
        """Load the averaged imputation model for each module sensor."""
        loader = (
            partial(_load_trained_model, store=store)
            if self.use_trained
            else _load_supplied_model
        )
        tasks = [partial(loader, sensor, inputs) for sensor in impute.MODULE_SENSORS]
        return dict(
            zip(
                impute.MODULE_SENSORS,
                run_concurrently(inputs.spark, tasks),
                strict=True,
            )
        )


def imputer_id(sensor: str) -> str:
    """Return the experiment ID under which a module sensor's trained models are stored."""
    return f"impute_{sensor}"


def _load_supplied_model(sensor: str, inputs: Inputs) -> SensorModel:
    loader = partial(load_slices, inputs.table("model_trees"), sensor, "whole")
    return SensorModel(
        ModelSlices(lambda: (Forest.average([*batch.values()]) for batch in loader()))
    )


def _load_trained_model(sensor: str, inputs: Inputs, store: Store) -> SensorModel:
    run = ExperimentRun.load(inputs, store, imputer_id(sensor))
    if run is None:
        raise DataError(
            f"no imputer of {sensor} has been trained into {store.location.path}"
        )
    loader = partial(Ensemble.load_slices, run.folder, "whole")
    slices = ModelSlices(lambda: (Forest.average(batch.models) for batch in loader()))
    return SensorModel(slices, run.features.for_prediction)


def build_cleaned_sources(
    inputs: Inputs,
    kinds: Sequence[str] = ALL_SOURCES,
    date_range: DaySpan = ALL_DAYS,
    n_parts: int | None = None,
) -> merge.Sources:
    """Build the cleaned sources as lazy DataFrames so that Spark can prune unused columns.

    The two large sources, solar pages and air readings, are filtered to ``date_range`` before
    parsing. Many plants may share a station-day key, so station tables are prepared for skew joins.

    If ``n_parts`` is given (see ``merge.choose_day_partition_count``), each source is instead
    repartitioned by day before it is reduced to one row per key, so the reduction and the join
    share one shuffle. The trade-off is that superseded weather lines and the values parsed from
    refetched pages are shuffled too.
    """
    repartition = partial(dealt_by_day, n_parts=n_parts)

    def handle_skew(df: DataFrame) -> DataFrame:
        return df if n_parts else prepare_for_skew_join(df)

    def build_temp() -> DataFrame:
        lines = weather.temp_weather_lines(inputs.table("temp_weather"))
        return handle_skew(
            weather.daily_weather(
                repartition(date_range.select(lines)), weather.TEMP_MEASURES
            )
        )

    def build_irrad() -> DataFrame:
        lines = weather.irrad_weather_lines(inputs.table("irrad_weather_lines"))
        return handle_skew(
            weather.daily_weather(
                repartition(date_range.select(lines)), weather.IRRAD_MEASURES
            )
        )

    def build_air() -> DataFrame:
        readings = air.filter_readings_by_date(
            air.filter_usable_readings(inputs.table("air_readings")), *date_range
        )
        return handle_skew(
            air.aggregate_daily_air(
                air.pivot_cells(readings), inputs.table("air_wide"), n_parts
            )
        )

    def build_solar() -> DataFrame:
        pages = date_range.select(inputs.table("solar_pages"))
        return solar.build_solar_table(repartition(solar.parse_pages(pages)))

    builders = {
        "temp": build_temp,
        "irrad": build_irrad,
        "air": build_air,
        "solar": build_solar,
    }
    cleaned_dfs = run_concurrently(inputs.spark, [builders[kind] for kind in kinds])
    return merge.Sources(**dict(zip(kinds, cleaned_dfs, strict=True)))


def merged_panel(
    inputs: Inputs, splits: Sequence[str] = SPLITS, kinds: Sequence[str] = ALL_SOURCES
) -> DataFrame:
    """Join panel rows to their stations and to the sources of the given ``kinds``."""
    check_inputs(inputs, splits, kinds)
    panel_with_stations = merge.with_stations(
        inputs.panels(splits), inputs.table("plants")
    )
    # A single panel covers only part of the sources' date range, and the test panel very little.
    filter_by_date = len(splits) == 1 and "solar" in kinds
    date_range = DaySpan.of(inputs.panels(splits)) if filter_by_date else ALL_DAYS
    n_parts = merge.choose_day_partition_count(inputs.panels(splits))
    return merge.merge_sources(
        panel_with_stations,
        build_cleaned_sources(inputs, kinds, date_range, n_parts),
        n_parts,
    )


def load_prepared_panel(inputs: Inputs, store: Store, split: str) -> DataFrame:
    """Read the panel that ``prepare_data`` wrote to ``store``, or build it from the raw inputs.

    A stored panel is refreshed first, in case its inputs have changed since it was written.
    """
    table = store.table(f"prepared_{split}")
    if table.exists():
        run_preparation(inputs, store, table.notes().get("imputation", Imputation()))
        return table.read()
    tasks = [
        partial(merged_panel, inputs, [split]),
        partial(Imputation().models, inputs, store),
    ]
    return impute.impute_panel(*run_concurrently(inputs.spark, tasks))


def load_prepared_panels(inputs: Inputs, store: Store) -> list[DataFrame]:
    """Load the prepared training and test panels."""
    return [load_prepared_panel(inputs, store, split) for split in SPLITS]


def check_inputs(inputs: Inputs, splits: Sequence[str], kinds: Sequence[str]) -> None:
    """Fail fast if a table needed to join these sources is missing or has an invalid schema."""
    source_tables = [name for kind in kinds for name in SOURCE_INPUTS[kind]]
    inputs.check("plants", *(f"panel_{split}" for split in splits), *source_tables)


def merge_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join both panels to their stations' weather and air quality and to the solar table.

    Station columns keep their names unless they collide, in which case they are suffixed with
    ``_t`` for the temperature station or ``_i`` for the irradiance station.
    """
    return merged_panel(Inputs(spark, input_dir))


def impute_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    imputation: Imputation = Imputation(),
) -> DataFrame:
    """Impute and correct the measurements of both merged panels, for clusters N and S."""
    inputs = Inputs(spark, input_dir)
    models = imputation.models(inputs, Store(spark, output_dir))
    return impute.impute_panel(merged_panel(inputs), models, imputation.keep_measured)


def prepare_data(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    imputation: Imputation = Imputation(),
) -> DataFrame:
    """Run the five preparation stages on the raw inputs and return a summary of the output tables.

    The stages are weather, air quality, solar pages, merging and imputation. Each reads only
    completed tables and none overwrites its own input. A rerun recomputes only the stages that
    are incomplete or whose inputs have changed.
    """
    store = Store(spark, output_dir)
    run_preparation(Inputs(spark, input_dir), store, imputation)
    get_metrics = itemgetter("n_rows", "first_date", "last_date", "null_cells")
    rows = [
        (stage_no, name, *get_metrics(store.table(name).notes()))
        for name, stage_no in STAGE_OF_TABLE.items()
    ]
    schema = """stage_no int, table_name string, n_rows long, first_date string, last_date string,
        null_cells long"""
    date_casts = {
        name: F.col(name).cast("date") for name in ("first_date", "last_date")
    }
    return create_small_dataframe(spark, rows, schema).withColumns(date_casts)


def run_preparation(inputs: Inputs, store: Store, imputation: Imputation) -> None:
    """Refresh the tables in ``STAGE_OF_TABLE``, running independent stages concurrently."""
    spark = inputs.spark
    check_inputs(inputs, SPLITS, ALL_SOURCES)
    models = imputation.models(inputs, store)

    def clean_source(kind: str) -> Table:
        name, job = _CLEANERS[kind]
        run_job = partial(job, spark, inputs.location.path, store.location.path)
        store.run_once(name, inputs.fingerprints(*SOURCE_INPUTS[kind]), run_job)
        return store.table(name)

    cleaned_tables = run_concurrently(
        spark, [partial(clean_source, kind) for kind in ALL_SOURCES]
    )
    sources = [table.read() for table in cleaned_tables]

    def prepare_split(split: str) -> None:
        merged_table = store.table(f"merged_{split}")
        prepared_table = store.table(f"prepared_{split}")

        def write_merged() -> None:
            panel = inputs.panels([split])
            panel_with_stations = merge.with_stations(panel, inputs.table("plants"))
            filtered_sources = merge.Sources(*map(DaySpan.of(panel).select, sources))
            df = merge.merge_sources(
                panel_with_stations,
                filtered_sources,
                merge.choose_day_partition_count(panel),
            )
            merged_table.replace(df, figures=extent_aggregates(df))

        def write_prepared() -> None:
            df = impute.impute_panel(
                merged_table.read(), models, imputation.keep_measured
            )
            prepared_table.replace(
                df, notes={"imputation": imputation}, figures=extent_aggregates(df)
            )

        merge_deps = [
            inputs.fingerprints(f"panel_{split}", "plants"),
            [t.folders() for t in cleaned_tables],
        ]
        store.run_once(f"merged_{split}", merge_deps, write_merged)
        checksums = [
            forest.checksum for model in models.values() for forest in model.slices
        ]
        imputation_deps = [merged_table.folders(), imputation, checksums]
        store.run_once(f"prepared_{split}", imputation_deps, write_prepared)

    run_concurrently(spark, [partial(prepare_split, split) for split in SPLITS])


def source_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the days each source covers per plant, to detect missing data before modelling."""
    inputs = Inputs(spark, input_dir)
    check_inputs(inputs, SPLITS, ALL_SOURCES)
    return merge.compute_coverage(
        inputs.panels(), inputs.table("plants"), build_cleaned_sources(inputs)
    )


def imputation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the prepared panels' weather values by provenance, including those still missing."""
    return impute.summarize_provenance(
        merged_panel(Inputs(spark, input_dir), kinds=["temp", "irrad"])
    )


def module_sensor_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    imputation: Imputation = Imputation(),
) -> DataFrame:
    """Assess each plant's module sensors by comparing their readings with imputer predictions."""
    inputs = Inputs(spark, input_dir)
    models = imputation.models(inputs, Store(spark, output_dir))
    return impute.audit_sensors(impute.fill_from_stations(merged_panel(inputs)), models)
