"""Tests that distributed ranks, running totals and quantiles match an in-memory sort."""

import numpy as np
import pandas as pd
import pytest

from tests.support import to_pandas_df
from yieldcast.operators import ranking
from yieldcast.session import create_small_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Return skewed data: two imbalanced groups, with a third of all rows sharing one value."""
    rng = np.random.default_rng(5)
    samples = np.where(rng.random(900) < 1 / 3, 0.5, rng.normal(size=900).round(1))
    return pd.DataFrame(
        {"id": range(900), "kind": (np.arange(900) > 3) * 1, "value": samples + 0.0}
    )


@pytest.fixture
def rows(spark, values):
    return create_small_dataframe(
        spark, values.itertuples(index=False), "id long, kind int, value double"
    )


def test_ranks_restart_in_each_group(rows, values):
    ranked = to_pandas_df(
        ranking.with_rank(rows, ["value", "id"], "rank", ["kind"]), "id"
    )
    assert (
        ranked["rank"].tolist()
        == (values.groupby("kind").value.rank("first") - 1).tolist()
    )


def test_running_totals_accumulate_across_partitions(rows):
    totals = to_pandas_df(
        ranking.with_running_total(rows, ["value", "id"], "id"), "value", "id"
    )
    assert totals.before.tolist() == (totals.id.cumsum() - totals.id).tolist()
    assert set(totals.total) == {totals.id.sum()}


@pytest.mark.parametrize("n_levels", [3, 500])
def test_quantiles_are_exact(rows, values, n_levels):
    counts_df = rows.groupBy("kind", "value").count().withColumnRenamed("count", "n")
    quantiles = ranking.exact_quantiles(counts_df, ["kind"], n_levels)
    for kind, group in values.groupby("kind"):
        expected = np.quantile(group.value, np.linspace(0, 1, n_levels))
        np.testing.assert_allclose(quantiles[kind,], expected, atol=1e-12)


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_rank_boundaries_are_exact_within_hot_key(rows, monkeypatch, rows_per_task):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", rows_per_task)
    boundaries = [0, 100, 550, 550, 600, 900]
    interval_col = ranking.rank_interval(
        rows, ["value", "id"], lambda n_rows: boundaries
    )
    actual = to_pandas_df(rows.withColumn("reached", interval_col), "value", "id")
    assert (
        actual.reached.tolist()
        == np.searchsorted(boundaries, range(900), side="right").tolist()
    )
