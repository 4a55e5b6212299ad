"""Tests for row filters, derived features, categorical encoding and nearest neighbours."""

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql_spec,
    reports,
    table,
    to_sorted_tuples,
    write_inputs,
)
from yieldcast.errors import DataError, SchemaError
from yieldcast.operators.features import with_derived
from yieldcast.operators.folds import TimeFolds
from yieldcast.operators.outliers import (
    FaultyPeriod,
    NotRecent,
    OutOfSeason,
    apply_rules,
)
from yieldcast.plans import features


def test_drops_only_first_row_matching_each_spike(spark, tmp_path, out, store):
    generation = {
        (2, 0): 6752,
        (1, 0): 6752,
        (1, 1): 6752,
        (2, 1): 3187,
        (1, 2): float("nan"),
    }
    panel = reports(
        {2: range(3), 1: range(3)}, generation=lambda *key: generation.get(key)
    )
    filtered_df = features.drop_spike_outliers(
        spark, write_inputs(tmp_path, panel_train=panel), out
    )

    assert to_sorted_tuples(filtered_df, "row_id", "generation") == [
        (0, 6752),
        (2, None),
        (4, 6752),
        (5, None),
    ]
    assert store.document("dropped_spikes").read()["n_dropped"] == 2


def test_faulty_period_bounds_are_inclusive(spark, tmp_path, out, store):
    capacities = {1: 438.3, 2: float("nan")}
    panel = reports({1: range(5), 2: [2]}, capacity=lambda plant, _: capacities[plant])
    inputs = write_inputs(tmp_path, panel_train=panel)
    rule = FaultyPeriod(first_date="2021-01-02", last_date="2021-01-04")
    filtered_df = features.drop_faulty_period(spark, inputs, out, rule=rule)

    assert to_sorted_tuples(filtered_df, "row_id") == [(0,), (4,), (5,)]
    assert store.document("dropped_period").read()["n_dropped"] == 3


def test_rules_are_applied_sequentially(spark):
    df = table(spark, "panel_train", reports({1: [0, 5, 20, 40, 70]}))
    assert to_sorted_tuples(
        apply_rules(df, [OutOfSeason((1, 2)), NotRecent(2)]), "row_id"
    ) == [(2,), (3,)]


def test_ratios_handle_zero_and_negative_denominators(spark):
    temps = [0.0, -4.0, None]
    panel = reports(
        {1: range(3)}, temp_m=lambda *_: 2.0, temp_avg=lambda _, offset: temps[offset]
    )
    df = table(spark, "panel_train", panel)
    ratios = to_sorted_tuples(
        with_derived(df, ["temp_m2temp_ratio"]), "row_id", "temp_m2temp_ratio"
    )

    assert [ratio for _, ratio in ratios] == pytest.approx([2e7, 1.5, None])
    with pytest.raises(SchemaError, match="temp_squared"):
        with_derived(df, ["temp_squared"])


def test_saved_label_codes_apply_without_training_panel(spark, tmp_path, out):
    def make_panel(*values):
        return [
            {"row_id": row_id, "angle": angle, "module_name": module, "lat": 24.0}
            for row_id, (angle, module) in enumerate(values)
        ]

    train = make_panel(
        (10.0, "b"), (9.0, "B"), (-0.0, "b "), (0.0, None), (float("nan"), "é")
    )
    codes_df = features.label_inventory(
        spark, write_inputs(tmp_path / "a", panel_train=train), out
    )
    angles = to_sorted_tuples(
        codes_df.where("feature = 'angle'"), "label_code", "label_number", "n_rows"
    )
    assert angles == [(0, 0, 2), (1, 9, 1), (2, 10, 1)]

    test_inputs = write_inputs(
        tmp_path / "b", panel_test=make_panel((-0.0, "é"), (None, "B"), (9.5, "b"))
    )
    encoded_df = features.label_encode_test(spark, test_inputs, out)
    assert to_sorted_tuples(
        encoded_df, "row_id", "angle_code", "module_code", "location_code", "has_unseen"
    ) == [
        (0, 0, 3, None, False),
        (1, None, 0, None, False),
        (2, None, 1, None, True),
    ]
    with pytest.raises(DataError, match="9.5"):
        features.label_encode_test(spark, test_inputs, out, strict=True)


def test_target_encoding_uses_only_training_rows(spark, tmp_path):
    labels = {0: 10.0, 31: 20.0, 32: None, 33: 1e6, 60: 1e9}
    panel = reports({1: labels, 2: [60]}, generation=lambda _, offset: labels[offset])
    inputs = write_inputs(tmp_path, panel_train=panel)
    encoded_df = features.target_encoding(spark, inputs, folds=TimeFolds(1, 2))
    assert to_sorted_tuples(encoded_df, "row_id", "gen_mean", "gen_month_mean") == [
        (3, 15, 20),
        (4, 15, None),
        (5, None, None),
    ]


def make_plant_registry(positions) -> list[dict]:
    ids = np.random.default_rng(0).permutation(len(positions))
    return [
        {"plant_id": plant_id, "lat": lat, "lon": lon}
        for plant_id, (lat, lon) in zip(ids, positions, strict=True)
    ]


def test_neighbours_match_brute_force_search(spark, tmp_path, as_on_a_cluster):
    rng = np.random.default_rng(3)
    positions = [
        *rng.uniform((-90, -180), (90, 180), (150, 2)),
        *rng.normal((24, 121), 0.01, (150, 2)),
        *rng.normal((-33, 18), 2e-5, (150, 2)),
        *rng.normal((-33, 18), 1e-9, (150, 2)),
        *[(24.0, 121.0)] * 300,
        *[
            (90, 0),
            (90, 77),
            (89.999, -170),
            (0, 180),
            (0, -180),
            (0.001, 179.999),
            (-0.0, 0),
            (0, 0),
        ],
        *[(None, 0), (np.nan, 0), (91, 0), (0, 181)],
    ]
    inputs = write_inputs(tmp_path, plants=make_plant_registry(positions))
    assert_matches_sql_spec(
        features.plant_neighbours(spark, inputs), inputs, "plant_neighbours"
    )


def test_neighbours_are_exact_in_dense_cluster(spark, tmp_path):
    rng = np.random.default_rng(4)
    dense_positions = rng.normal((24, 121), 3e-6, (2000, 2))
    outlying_positions = rng.normal((24, 121), 1e-4, (12, 2))
    # IDs increase from south to north, so the neighbours chosen by the ID tie-break lie right at
    # the half-metre rounding boundary.
    plants = [
        {"plant_id": plant_id, "lat": lat, "lon": lon}
        for plant_id, (lat, lon) in enumerate(
            sorted(map(tuple, [*dense_positions, *outlying_positions]))
        )
    ]
    inputs = write_inputs(tmp_path, plants=plants)
    assert_matches_sql_spec(
        features.plant_neighbours(spark, inputs), inputs, "plant_neighbours"
    )


def test_near_duplicate_coordinates_avoid_pairwise_comparison(spark, tmp_path):
    positions = np.random.default_rng(5).normal((24, 121), 1e-9, (30_000, 2))
    neighbours_df = features.plant_neighbours(
        spark, write_inputs(tmp_path, plants=make_plant_registry(positions))
    )
    counts = to_sorted_tuples(
        neighbours_df.groupBy("neighbour_id", "distance_m").count()
    )
    assert counts == [(0, 0, 29_999), (1, 0, 29_999), (2, 0, 29_999), (3, 0, 3)]


def test_finds_antipodal_neighbours(spark, tmp_path):
    inputs = write_inputs(tmp_path, plants=make_plant_registry([(10, 20), (-10, -160)]))
    neighbours_df = features.plant_neighbours(spark, inputs)
    assert to_sorted_tuples(neighbours_df) == [
        (0, 0, 1, 20_015_087),
        (1, 0, 0, 20_015_087),
    ]
