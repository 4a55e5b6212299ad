"""Tests that lookup tables for the top levels of large forests match tree traversal."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest

from tests.test_trees import make_random_nodes
from yieldcast.models import forest

EDGE_CASE_VALUES = [np.nan, -np.inf, -1, 0, 0.5, 1, 2, 3, np.inf]
FEATURE_MATRIX = np.array(
    [(a, b, np.nan) for a in EDGE_CASE_VALUES for b in EDGE_CASE_VALUES]
)


def make_deep_forest(depth: int) -> pd.DataFrame:
    rng = np.random.default_rng(depth)
    models = [forest.Forest(make_random_nodes(rng, depth)) for _ in range(12)]
    nodes = forest.Forest.average(models).nodes
    categories = [
        rng.permutation(4)[:2] if name == "b" else None for name in nodes.feature
    ]
    return nodes.assign(categories=categories)


@pytest.mark.parametrize("depth", [1, 4, 6])
@pytest.mark.parametrize("room", [2_000, 10**6])
def test_lookups_match_traversal_within_memory_budget(depth, room):
    nodes = make_deep_forest(depth)
    predictor, reference = (
        forest._ForestPredictor(nodes, ["a", "b"], budget) for budget in (room, 0)
    )
    sizes = [
        bits.nbytes for group in predictor.groups for _, bits in group.lookups.values()
    ]

    assert 0 < sum(sizes) <= room
    np.testing.assert_array_equal(predictor(FEATURE_MATRIX), reference(FEATURE_MATRIX))


def test_shallow_trees_skip_traversal():
    with mock.patch.object(
        forest._ForestPredictor, "_walk", side_effect=AssertionError
    ):
        assert np.isfinite(
            forest._ForestPredictor(make_deep_forest(4), ["a", "b"])(FEATURE_MATRIX)
        ).all()
