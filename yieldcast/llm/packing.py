"""Compressed integer blocks for shuffles where one row per n-gram would exceed the corpus size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard


def pack(sorted_column: np.ndarray, *others: np.ndarray) -> list[bytes]:
    """Compress equal-length columns of non-negative integers, delta-encoding the first."""
    return [
        _pack_column(column) for column in (np.diff(sorted_column, prepend=0), *others)
    ]


def unpack(block: Sequence[bytes]) -> list[np.ndarray]:
    """Decode a block produced by ``pack`` into its original columns."""
    deltas, *others = map(_unpack_column, block)
    return [deltas.cumsum(), *others]


def pack_pairs(
    first: np.ndarray, second: np.ndarray, *others: np.ndarray
) -> list[bytes]:
    """Like ``pack``, but delta-encode the first two columns. Rows must be sorted by them."""
    in_same_run = np.diff(first, prepend=-1) == 0
    return pack(
        first, np.where(in_same_run, np.diff(second, prepend=0), second), *others
    )


def unpack_pairs(block: Sequence[bytes]) -> list[np.ndarray]:
    """Decode a block produced by ``pack_pairs`` into its original columns."""
    first, deltas, *others = unpack(block)
    totals = deltas.cumsum()
    starts = find_run_starts(first)
    run_offsets = np.repeat(
        totals[starts] - deltas[starts], np.diff(starts, append=len(first))
    )
    return [first, totals - run_offsets, *others]


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers lexicographically.

    Uses a faster single-key sort when the columns fit into one 64-bit signed integer.
    """
    bit_widths = [int(column.max(initial=0)).bit_length() for column in columns]
    if sum(bit_widths) > 63:
        return np.lexsort(columns[::-1])
    keys = 0
    for column, width in zip(columns, bit_widths, strict=True):
        keys = keys << width | column
    return np.argsort(keys)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows. Values must be non-negative."""
    return np.flatnonzero(
        np.any([np.diff(column, prepend=-1) != 0 for column in columns], axis=0)
    )


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group small integer keys, yielding each distinct key and its indices in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices


def _pack_column(column: np.ndarray) -> bytes:
    """Encode a column as its byte width followed by its compressed byte planes.

    Each plane starts a new zstd block so that it gets its own entropy coding statistics.
    """
    byte_width = max(1, -(-int(column.max(initial=0)).bit_length() // 8))
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(column)
    )
    parts = [bytes([byte_width])]
    for plane in range(byte_width):
        parts.append(stream.compress((column >> 8 * plane).astype(np.uint8)))
        parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _unpack_column(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes))
