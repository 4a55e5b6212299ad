"""Build each text's set of word shingles, globally ordered by ascending document frequency.

Nearly all shingles in a corpus occur in only one text. They sort first and cannot be part of any
intersection, so each set is represented by its size and its *shared* shingles.

To count frequencies without one row per shingle, texts are hashed into buckets of a few megabytes.
Each bucket sends each shard one array of its distinct shingles with their counts, and the shard
aggregates them and returns the totals. Even a shingle present in every text therefore costs only
one entry per bucket. Shingles are counted by truncated hash. A collision can only inflate a count,
which changes the order consistently for all texts and so never affects join results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.prefixes import Similarity, compute_anchors, choose_match_counts
from yieldcast.llm.words import (
    RaggedArray,
    ascii_lowered,
    ngrams,
    pad_sequences,
    ragged_from_arrow,
    split_words,
)
from yieldcast.session import shuffle_partitions

_BUCKET_BYTES = 4 << 20
_KEY_BITS = 32


def build_ordered_sets(texts: DataFrame, n_bytes: int, config: Similarity) -> DataFrame:
    """Build the frequency-ordered shingle set of each distinct text.

    ``texts`` needs ``node``, ``digest`` and ``text``, and ``n_bytes`` is its approximate total
    size. Duplicate rows are counted once.

    Returns ``node``, ``digest``, ``n_shingles``, ``shared``, and the prefix's ``matches`` and
    ``anchor``. Sets with too few shared shingles to match get an empty ``shared`` and 0 matches.
    """
    n_parts = max(
        shuffle_partitions(texts.sparkSession), math.ceil(n_bytes / _BUCKET_BYTES)
    )

    def count_shingles(bucket: pa.Table) -> pa.Table:
        sets = _build_shingle_sets(_deduplicate_by_digest(bucket), config.shingle_words)
        keys, counts = np.unique(_to_sharded_keys(sets, n_parts), return_counts=True)
        shard_starts = np.flatnonzero(np.diff(keys >> _KEY_BITS, prepend=-1))
        offsets = np.append(shard_starts, len(keys))
        return pa.table(
            {
                "shard": keys[shard_starts] >> _KEY_BITS,
                "asker": pa.repeat(bucket["bucket"][0], len(shard_starts)),
                "keys": RaggedArray(keys.astype(np.int32), offsets).to_arrow(),
                "counts": RaggedArray(counts.astype(np.int32), offsets).to_arrow(),
            }
        )

    def order_shingles(bucket: pa.Table, global_counts: pa.Table) -> pa.Table:
        deduplicated = _deduplicate_by_digest(bucket)
        sets = _build_shingle_sets(deduplicated, config.shingle_words)
        key_indices = np.unique(_to_sharded_keys(sets, n_parts), return_inverse=True)[1]
        totals = ragged_from_arrow(global_counts.sort_by("shard")["totals"]).values[
            key_indices
        ]
        shared, frequencies = _sort_shared_shingles(sets, totals, config.percent)
        matches = choose_match_counts(sets.lengths, frequencies, config)
        prefix_lengths = np.maximum(
            shared.lengths - config.least_overlap(sets.lengths) + matches, 0
        )
        return pa.table(
            {
                "node": deduplicated["node"],
                "digest": deduplicated["digest"],
                "n_shingles": sets.lengths,
                "shared": shared.to_arrow(),
                "matches": matches,
                "anchor": compute_anchors(shared, frequencies, prefix_lengths),
            }
        )

    # Both stages reuse one shuffle of the texts, which are half the size of their shingles.
    buckets = texts.withColumn("bucket", F.pmod(F.xxhash64("digest"), n_parts))
    buckets = buckets.repartition("bucket").groupBy("bucket")
    partial_counts = buckets.applyInArrow(
        count_shingles, "shard long, asker long, keys array<int>, counts array<int>"
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, "shard long, asker long, totals array<int>"
    )
    return buckets.cogroup(global_counts.groupBy("asker")).applyInArrow(
        order_shingles,
        "node long, digest binary, n_shingles long, shared array<long>, matches long, anchor long",
    )


def _deduplicate_by_digest(bucket: pa.Table) -> pa.Table:
    return bucket.take(pc.index_in(pc.unique(bucket["digest"]), bucket["digest"]))


def _build_shingle_sets(table: pa.Table, n_words: int) -> RaggedArray:
    """Shingle each text. Texts shorter than ``n_words`` yield one shingle, or none if blank."""
    words = split_words(table["text"].combine_chunks(), ascii_lowered)
    pad_lengths = np.where(words.lengths > 0, np.maximum(n_words - words.lengths, 0), 0)
    return ngrams(pad_sequences(words, 0, pad_lengths), n_words).as_sets()


def _to_sharded_keys(sets: RaggedArray, n_shards: int) -> np.ndarray:
    """Map shingles to keys with the shard ID in the high bits and the local key in the low bits."""
    return (sets.values % np.uint64(n_shards << _KEY_BITS)).view(np.int64)


def _aggregate_shard_counts(shard: pa.Table) -> pa.Table:
    counts = ragged_from_arrow(shard["counts"])
    key_indices = np.unique(
        ragged_from_arrow(shard["keys"]).values, return_inverse=True
    )[1]
    totals = np.minimum(np.bincount(key_indices, counts.values), np.iinfo(np.int32).max)
    global_counts = RaggedArray(totals.astype(np.int32)[key_indices], counts.offsets)
    return shard.select(["shard", "asker"]).append_column(
        "totals", global_counts.to_arrow()
    )


def _sort_shared_shingles(
    sets: RaggedArray, totals: np.ndarray, percent: int
) -> tuple[RaggedArray, RaggedArray]:
    can_match = 100 * sets.where(totals > 1).lengths >= percent * sets.lengths
    shared_mask = (totals > 1) & np.repeat(can_match, sets.lengths)
    shared = sets.where(shared_mask)
    totals = totals[shared_mask]
    order = np.lexsort((shared.values, totals, shared.owners()))
    sorted_shingles = shared.values[order].view(np.int64)
    return RaggedArray(sorted_shingles, shared.offsets), RaggedArray(
        totals[order], shared.offsets
    )
