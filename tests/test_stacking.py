"""Tests for the prediction pool used for blending and stacking."""

import datetime

import numpy as np
import pandas as pd
import pytest
from tests.brute_force import expanding_window_folds
from tests.support import (
    day,
    reports,
    stopped_before_publishing,
    table,
    to_sorted_tuples,
)
from yieldcast.plans.publishing import PredictionPool


def make_entry(
    entry_id, pred, *, hour=0, offset=0, exp_id="exp_a", kind="oof", plant=1
) -> dict:
    key = {
        "exp_id": exp_id,
        "pred_kind": kind,
        "plant_id": plant,
        "obs_date": day(offset),
    }
    return key | {
        "entry_id": entry_id,
        "pred": pred,
        "written_at": datetime.datetime(2022, 1, 1, hour),
    }


BATCHES = [
    [
        make_entry(1, 10.0),
        make_entry(2, 20.0, offset=1),
        make_entry(3, 30.0, exp_id="EXP_A/../b"),
    ],
    [
        make_entry(4, None, hour=2),
        make_entry(5, 50.0, offset=1),
        make_entry(5, 50.0, offset=1),
    ],
    [make_entry(6, 60.0, hour=1)],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_pool_keeps_latest_entry_regardless_of_batch_order(spark, store, order):
    pool = PredictionPool(store)
    for batch_no in order:
        pool.apply(table(spark, "prediction_log", BATCHES[batch_no]))
    assert to_sorted_tuples(pool.table.read(), "entry_id", "pred") == [
        (3, 30),
        (4, None),
        (5, 50),
    ]


def test_interrupted_batch_loses_no_data_and_retry_preserves_existing_files(
    spark, store
):
    pool = PredictionPool(store)
    pool.apply(table(spark, "prediction_log", BATCHES[0]))
    dirs_before = pool.table.folders()
    with stopped_before_publishing("pool"):
        pool.apply(table(spark, "prediction_log", BATCHES[2]))
    assert pool.table.folders() == dirs_before

    pool.apply(table(spark, "prediction_log", BATCHES[2]))
    assert to_sorted_tuples(pool.table.read(), "entry_id") == [(2,), (3,), (6,)]
    assert (
        set(dirs_before) < set(pool.table.folders()) and len(pool.table.folders()) == 3
    )


def test_record_upserts_only_the_given_keys(spark, store):
    pool = PredictionPool(store)
    pool.apply(table(spark, "prediction_log", BATCHES[0]))
    rerun_df = table(
        spark, "panel_train", reports({1: [1, 2]}, generation=lambda *_: 7.0)
    )
    pool.record(rerun_df, "oof", {"exp_a": "generation"})
    experiment_df = pool.table.read().where("exp_id = 'exp_a'")
    assert to_sorted_tuples(experiment_df, "obs_date", "pred") == [
        (day(0), 10),
        (day(1), 7),
        (day(2), 7),
    ]
