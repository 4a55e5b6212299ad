"""Input table readers and output storage."""

from yieldcast.sources.inputs import Inputs
from yieldcast.sources.store import Store

__all__ = ["Inputs", "Store"]
