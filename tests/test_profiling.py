"""Tests for profiling columns that are empty, constant, sparse or contain outliers."""

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql_spec,
    to_pandas_df,
    read_input,
    reports,
    to_sorted_tuples,
    write_inputs,
)
from yieldcast.plans import profiling


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    rng = np.random.default_rng(7)
    panel = reports(
        dict.fromkeys(range(4), range(500)),
        lat=lambda plant, _: [0.0, -0.0, 24.0, np.nan][plant],
        lon=lambda *_: -0.35,
        irradiance=lambda *_: max(round(rng.normal(5, 9), 1), 0.0),
        irradiance_m=lambda plant, offset: (
            offset if plant == 0 and offset < 3 else np.inf
        ),
        temp_avg=lambda *_: 0.1,
        generation=lambda *key: 1e5 if key == (1, 1) else rng.normal(900, 300),
    )
    return write_inputs(
        tmp_path_factory.mktemp("odd"), panel_train=panel, panel_test=[]
    )


@pytest.mark.parametrize(
    "job",
    [
        profiling.table_summary,
        profiling.univariate_profile,
        profiling.histogram_bins,
        profiling.bivariate_fit,
    ],
)
def test_profiles_of_edge_case_columns_match_sql_spec(spark, odd, job, as_on_a_cluster):
    assert_matches_sql_spec(job(spark, odd), odd, job.__name__)


def test_table_summary_writes_preview(spark, odd, out, store):
    profiling.table_summary(spark, odd, out)
    assert store.table("panel_train_preview").read().count() == 5


def test_positive_and_negative_zero_map_to_same_location(spark, odd):
    assert to_sorted_tuples(profiling.location_plants(spark, odd)) == [
        ("0.0--0.35", 0, -0.35, [100, 101], 2),
        ("24.0--0.35", 24, -0.35, [102], 1),
    ]


def test_density_curves_approximate_exact_kde(spark, odd):
    curves = to_pandas_df(profiling.density_curve(spark, odd), "point_no")
    panel = read_input(odd, "panel_train")
    assert set(curves.feature) == {"irradiance", "irradiance_m", "generation"}
    for name, curve in curves.groupby("feature"):
        values = panel[name].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))

        np.testing.assert_allclose(curve.grid_value, grid)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.density, expected, atol=0.001 * expected.max())
