"""Tests for the shared checkpoint directory, bounded collection, settings and the CLI."""

import json
from pathlib import Path
from unittest import mock

import pytest

from tests.support import reports, to_sorted_tuples, write_inputs
from yieldcast import cli
from yieldcast.errors import DataError
from yieldcast.operators.folds import TimeFolds
from yieldcast.session import (
    checkpointed,
    collect_bounded,
    materialize,
    preferring,
    get_shared_dir,
)
from yieldcast.settings import from_json

REPO = Path(__file__).parents[1]


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpointed(spark.range(3))

    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert all(
        checkpoint_dir in path for path in materialize(checkpointed_df).inputFiles()
    )


def test_cluster_session_requires_checkpoint_directory():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(DataError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_from_json_applies_defaults_and_rejects_unknown_types():
    assert from_json({"type": "TimeFolds", "n_folds": 2}) == TimeFolds(2, 112)
    with pytest.raises(ValueError, match="unknown settings type"):
        from_json({"type": "Nothing"})


def test_cli_runs_job_with_options(spark, tmp_path):
    inputs = write_inputs(tmp_path, panel_train=reports({1: range(3)}))
    options_path = tmp_path / "options.json"
    export_path = str(tmp_path / "export")
    options_path.write_text(
        json.dumps({"folds": {"type": "TimeFolds", "n_folds": 1, "block_dates": 2}})
    )

    cli.main(
        [
            "time_series_folds",
            inputs,
            "--options",
            str(options_path),
            "--export",
            export_path,
        ]
    )

    roles = to_sorted_tuples(spark.read.parquet(export_path), "row_id", "fold_role")
    assert roles == [(0, "train"), (1, "val"), (2, "val")]


def test_cli_rejects_unknown_job_option(tmp_path, capsys):
    options_path = tmp_path / "options.json"
    options_path.write_text('{"depth": 3}')
    with pytest.raises(SystemExit):
        cli.main(["plant_neighbours", str(tmp_path), "--options", str(options_path)])
    assert "takes the options ['k']" in capsys.readouterr().err


def test_preferred_conf_is_reset_on_exit_and_does_not_override_existing_value(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with preferring(spark, key, "true"), preferring(spark, key, "false"):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key, None) is None
