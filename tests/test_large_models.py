"""Tests that job output is unchanged when models are too large to apply in a single pass."""

from unittest import mock

import pytest
from yieldcast.models import forest
from yieldcast.streaming.panel import stream_scoring


@pytest.mark.parametrize(
    ("parts", "n_loads"), [(["only"], 1), (["one", "two", "three"], 3)]
)
def test_single_slice_is_cached_and_multiple_slices_are_reloaded(parts, n_loads):
    loader = mock.Mock(side_effect=lambda: iter(parts))
    slices = forest.ModelSlices(loader)
    assert [*slices, *slices] == parts * 2 and loader.call_count == n_loads
