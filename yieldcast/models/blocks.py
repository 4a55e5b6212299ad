"""Convert rows to NumPy blocks for learners that make many passes over the same data.

The conversion costs more than most aggregations over the arrays, so it is done only once.
"""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, cloudpickle
from pyspark.sql import DataFrame

from yieldcast.functions.batches import iter_column_blocks

# GC freeze threshold: below the object count of the imported libraries, far above what a task adds.
_MANY_OBJECTS = 20_000
# The C allocator retains twice the size of the largest freed array, if that array was under 32 MB.
_LARGE_ARRAY_BYTES = 30 * 2**20


def as_blocks(
    rows: DataFrame,
    convert: Callable[[list[np.ndarray]], object],
    n_rows: int,
    n_tasks: int,
) -> RDD:
    """Apply ``convert`` to each partition's column arrays in blocks of about ``n_rows`` rows."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in iter_column_blocks(batches, n_rows):
            yield pa.record_batch({"block": [pickle.dumps(convert(columns))]})

    blocks_df = rows.mapInArrow(serialize_blocks, "block binary").coalesce(n_tasks)
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


@contextmanager
def sent_once(context: SparkContext, function: Callable) -> Iterator[Callable]:
    """Broadcast ``function`` and yield a lightweight proxy that is valid until the context exits.

    Otherwise the function is serialized into every task once per step in the RDD lineage.
    """
    broadcast = context.broadcast(cloudpickle.dumps(function))
    try:
        yield lambda *args: pickle.loads(broadcast.value)(*args)
    finally:
        broadcast.destroy()


def settle_worker() -> None:
    """Tune this Python worker for many short tasks. Call it before the task reads any rows.

    Spark runs garbage collection after every task. Scanning the loaded libraries' objects takes
    longer than a short task, so they are frozen. The allocator is also primed to reuse memory
    between blocks instead of requesting every page from the OS again.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()
        np.empty(_LARGE_ARRAY_BYTES, np.uint8)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
