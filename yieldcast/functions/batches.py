"""Convert Arrow record batches to NumPy column arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_column_blocks(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[list[np.ndarray]]:
    """Buffer batches into blocks of at least ``n_rows`` rows and yield their column arrays.

    The last block may be smaller. Numeric nulls become NaN.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield _columns(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _columns(buffer)


def _columns(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
