"""Tokenize texts into arrays of 64-bit word hashes for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20

_NON_WORD_PATTERN = r"[^\pL\pN\pM]+"
_UNSPACED_LETTER_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Normalizes whitespace-delimited tokens; a space in the output splits a token into separate words.
Normalizer = Callable[[pa.Array], pa.Array]


class RaggedArray(NamedTuple):
    """Flattened variable-length sequences: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def as_sets(self) -> RaggedArray:
        """Return a copy with each sequence sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values), bool)
        is_first_occurrence[1:] = values[1:] != values[:-1]
        is_first_occurrence[self.offsets[:-1][self.lengths > 0]] = True
        return RaggedArray(values, self.offsets).where(is_first_occurrence)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_from_arrow(list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert an Arrow column of numeric lists to a ``RaggedArray``."""
    lengths = pc.list_value_length(list_array).to_numpy()
    return RaggedArray(
        pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths)
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Build the sequences ``start, start + 1, ...`` with the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def _release_freed_memory() -> None:
    """Release unused Arrow memory so that a reused Python worker does not retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column on row boundaries into slices of about ``n_bytes`` to bound task memory."""
    _release_freed_memory()
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // n_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator:
    """Split record batches into chunks with about ``n_bytes`` of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], n_bytes)
    )


def ascii_lowered(pieces: pa.Array) -> pa.Array:
    """Lowercase ASCII letters in whitespace-delimited tokens without splitting them further."""
    return pc.ascii_lower(pieces)


def without_marks(pieces: pa.Array) -> pa.Array:
    """Normalize to lowercase alphanumeric words. Scripts without spaces get one word per character."""
    return pc.replace_substring_regex(_normalize_tokens(pieces), _NON_WORD_PATTERN, " ")


def with_marks(pieces: pa.Array) -> pa.Array:
    """Normalize like ``without_marks``, but keep each run of punctuation or symbols as a word."""
    return pc.replace_substring_regex(
        _normalize_tokens(pieces), _NON_WORD_PATTERN, r" \0 "
    )


def _normalize_tokens(pieces: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(pc.utf8_normalize(pieces, "NFKD"))
    return pc.replace_substring_regex(lowercased, _UNSPACED_LETTER_PATTERN, r" \0 ")


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array, normalizer: Normalizer) -> RaggedArray:
    """Tokenize non-null texts into word hashes. Each distinct token is normalized only once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    words = pc.ascii_split_whitespace(normalizer(encoded.dictionary))
    hashes = RaggedArray(hash_strings(words.flatten()), words.offsets.to_numpy())
    hashes = hashes.where(pc.binary_length(words.flatten()).to_numpy() > 0)
    codes = encoded.indices.to_numpy()
    indices = ranges(hashes.offsets[codes], hashes.lengths[codes])
    return RaggedArray(
        hashes.values[indices.values], indices.offsets[tokens.offsets.to_numpy()]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Derive new 64-bit hashes by applying a bijective mixing function."""
    mixed = hashes * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(29))


def ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Hash every window of ``n`` consecutive words. Texts with fewer words produce no n-grams."""
    n_windows = max(len(words.values) - n + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(n):
        hashes = mix_hashes(hashes + words.values[shift : shift + n_windows])
    valid_starts = ranges(words.offsets[:-1], np.maximum(words.lengths - n + 1, 0))
    return RaggedArray(hashes[valid_starts.values], valid_starts.offsets)


def pad_sequences(
    sequences: RaggedArray, pad_left: int, pad_right: np.ndarray | int
) -> RaggedArray:
    """Pad each sequence with ``pad_left`` leading and ``pad_right`` trailing zeros."""
    offsets = lengths_to_offsets(sequences.lengths + pad_left + pad_right)
    values = np.zeros(offsets[-1], sequences.values.dtype)
    values[ranges(offsets[:-1] + pad_left, sequences.lengths).values] = sequences.values
    return RaggedArray(values, offsets)
