from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from yieldcast.plans.preparation import prepare_data
from yieldcast.session import build_session
from yieldcast.sources import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def _prepared_once(spark, small, tmp_path_factory) -> Path:
    prepared_dir = tmp_path_factory.mktemp("prepared")
    prepare_data(spark, small, str(prepared_dir))
    return prepared_dir


@pytest.fixture
def prepared(_prepared_once, out) -> str:
    """Return the test's output directory, populated with panels prepared from the ``small`` dataset."""
    return shutil.copytree(_prepared_once, out)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def store(spark, out) -> Store:
    return Store(spark, out)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(set_conf):
    """Simulate cluster execution on small tables: multiple partitions, small batches, no auto-broadcast."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
