"""Tests for job scalability: scan pruning, minimal shuffles and handling of skewed keys."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table
from yieldcast.operators import air, pool, solar
from yieldcast.plans import features, preparation, scaling, splits
from yieldcast.sources import Inputs

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffle_records(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.metrics().contains("shuffleRecordsWritten"):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_forecast_pushes_down_date_filters_and_prunes_columns(
    spark, tiny, store, plan_of
):
    panel_df = preparation.load_prepared_panel(Inputs(spark, tiny), store, "test")
    plan = plan_of(panel_df.select("row_id", "irradiance_m", "sun_set"))

    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(reading_time,2021-11", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(obs_date,2021-11", plan)
    assert "co_median" in plan and not re.search("so2_|site_name|cloud_amount", plan)


@pytest.mark.parametrize(
    "job",
    [
        preparation.impute_panel,
        features.label_encode_test,
        features.target_encoding,
    ],
)
def test_unbounded_tables_are_not_force_broadcast(spark, tiny, plan_of, job):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", plan_of(job(spark, tiny))
    )


@pytest.mark.parametrize(
    "job",
    [
        splits.time_series_folds,
        splits.shuffled_kfold,
        splits.holdout_tail,
        scaling.scale_standard,
    ],
)
def test_splitting_and_scaling_do_not_shuffle(spark, tiny, plan_of, job):
    assert not re.search("Exchange|Python", plan_of(job(spark, tiny)))


@pytest.mark.parametrize(
    ("name", "reduce"),
    [
        ("air_readings", air.pivot_cells),
        ("prediction_log", pool.current_entries),
        (
            "solar_pages",
            lambda pages_df: solar.build_solar_table(solar.parse_pages(pages_df)),
        ),
    ],
)
def test_deduplicates_before_shuffle(spark, tiny, set_conf, name, reduce):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = table(
        spark, name, [Inputs(spark, tiny).table(name).first().asDict()] * 5000
    )
    assert 0 < count_shuffle_records(reduce(duplicates_df.coalesce(4))) <= 4
