"""Detect test items in training documents, including edited or partly paraphrased copies.

Every word n-gram of an item is a seed, regardless of corpus frequency, since an n-gram may be
frequent because it has leaked. Each seed hit in a document identifies a candidate passage.
Candidates with too few of the item's words are pruned, and the rest are verified by Smith-Waterman
alignment. Matching ignores case and punctuation. Items are processed in blocks of bounded size,
and each block is broadcast and hash-joined to the corpus map-side: no document text is shuffled,
and even an item quoted by a third of all documents creates no hot key.

Null or empty texts and items shorter than a seed never match. Texts are searched in full, without
truncation. Items are deduplicated. Document rows are evaluated independently, so duplicate rows
produce duplicate results, and null ids are passed through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.alignment import MATCH, Alignments, align, score_upper_bounds
from yieldcast.llm.packing import groups
from yieldcast.llm.tables import filter_by_keys, select_id_and_text, text_or_empty
from yieldcast.llm.words import (
    RaggedArray,
    iter_chunks,
    ngrams,
    lengths_to_offsets,
    ranges,
    split_words,
    without_marks,
)
from yieldcast.session import BroadcastValue, materialize
from yieldcast.settings import setting

_CELLS_PER_ALIGNMENT = 1 << 20
_HITS_PER_STEP = 1 << 19
_OVERLAP_SCHEMA = "doc_id long, item_id long, score long, similarity double, first_word long, last_word long"


@setting
class Criteria:
    """Thresholds for candidate generation and matching.

    A document is compared with an item wherever they share ``seed_words`` consecutive words.

    A passage matches if it reaches ``min_similarity`` times the score of an exact copy of the item.
    A verbatim run of ``enough_words`` words always matches, while a run of fewer than ``min_words``
    matches only if it is the whole item.

    Common phrases are excluded. A common phrase is a verbatim run of fewer than ``enough_words``
    words in which every n-gram occurs more than ``rare_count`` times in the corpus, makes up more
    than ``rare_share`` of its n-grams, and is over twice as frequent as the item's median n-gram.
    """

    seed_words: int = 3
    rare_share: float = 1e-7
    min_similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 13
    block_bytes: int = 8 << 20
    rare_count: int = 20

    def least_score(self, n_words: int) -> float:
        required_words = np.clip(
            self.min_similarity * n_words, self.min_words, self.enough_words
        )
        return MATCH * min(required_words, n_words)


@dataclass(frozen=True)
class _SeedIndex:
    """An inverted index from n-gram hashes to positions in ``words``, for one block of items.

    ``common`` holds each item's high-frequency n-grams, used to detect common phrases.
    """

    item_ids: pa.Array
    words: RaggedArray
    hashes: pd.Index
    places: RaggedArray
    common: RaggedArray


def find_overlaps(
    docs: DataFrame, items: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Return one row per matching pair of document and item (``item_id``, ``text``).

    Each row describes the best passage (the earliest on ties): its alignment ``score``, its
    ``similarity`` (1 for a verbatim copy), and its zero-based ``first_word`` and ``last_word``.
    """
    texts = select_id_and_text(docs)
    items = items.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / criteria.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    blocks = (items.where(block_id == i).toArrow() for i in range(n_blocks))
    overlaps = (
        _search_overlaps(texts, _build_seed_index(texts, block, criteria), criteria)
        for block in blocks
    )
    return reduce(DataFrame.union, overlaps)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Drop rows with a contaminated ``doc_id``, keeping all columns. Null ids are never dropped."""
    contaminated_ids = find_overlaps(docs, items, criteria).select("doc_id").distinct()
    return filter_by_keys(docs, materialize(contaminated_ids), "anti")


def _build_seed_index(
    texts: DataFrame, items: pa.Table, criteria: Criteria
) -> _SeedIndex:
    words = split_words(items["text"].combine_chunks(), without_marks)
    grams = ngrams(words, criteria.seed_words)
    hashes, seed_idx, n_positions = np.unique(
        grams.values, return_inverse=True, return_counts=True
    )
    counts, n_total = _count_corpus_ngrams(texts, hashes, criteria.seed_words)
    counts = counts[seed_idx]
    medians = pd.Series(counts).groupby(grams.owners()).transform("median").to_numpy()
    thresholds = np.maximum(
        2 * medians, max(criteria.rare_count, criteria.rare_share * n_total)
    )

    positions = ranges(words.offsets[:-1], grams.lengths).values[np.argsort(seed_idx)]
    item_ids = items["item_id"].combine_chunks()
    common_ngrams = grams.where(counts > thresholds)
    return _SeedIndex(
        item_ids,
        words,
        pd.Index(hashes),
        RaggedArray(positions, lengths_to_offsets(n_positions)),
        common_ngrams,
    )


def _count_corpus_ngrams(
    texts: DataFrame, seed_hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, int]:
    """Return the corpus frequency of each n-gram in ``seed_hashes`` and the total n-gram count."""
    broadcast_index = BroadcastValue(texts.sparkSession, pd.Index(seed_hashes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast_index()
        # The last slot counts all n-grams that are not in the index.
        counts = np.zeros(len(index) + 1, np.int64)
        for chunk in iter_chunks(batches):
            grams = ngrams(split_words(chunk["text"], without_marks), n_words)
            np.add.at(counts, index.get_indexer(grams.values), 1)
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(count, "number long, n long")
    totals = partial_counts.groupBy("number").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(seed_hashes) + 1, np.int64)
    counts[totals["number"].to_numpy()] = totals["n"].to_numpy()
    return counts[:-1], int(counts.sum())


def _search_overlaps(
    texts: DataFrame, seeds: _SeedIndex, criteria: Criteria
) -> DataFrame:
    broadcast_seeds = BroadcastValue(texts.sparkSession, seeds)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast_seeds()
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"], without_marks)
            if matches := list(_iter_matches(words, index, criteria)):
                best = pd.concat(matches).sort_values(
                    ["score", "first"], ascending=[False, True]
                )
                best = best.drop_duplicates(["doc", "item"])
                doc_idx, item_idx, *metrics = (pa.array(best[name]) for name in best)
                columns = [
                    chunk["doc_id"].take(doc_idx),
                    index.item_ids.take(item_idx),
                    *metrics,
                ]
                yield pa.record_batch(
                    columns, [c.split()[0] for c in _OVERLAP_SCHEMA.split(",")]
                )

    return texts.mapInArrow(search, _OVERLAP_SCHEMA)


def _iter_candidate_passages(
    words: RaggedArray, seeds: _SeedIndex, n_words: int
) -> Iterator[np.ndarray]:
    """Yield arrays of (item index, document index, passage start) rows, one item per array.

    A passage is four times as long as its item. It starts at a multiple of the item's length, so
    seeds from the same copy map to the same passage, and leaves at least that length on both sides
    for insertions. Many items may share a seed, so hits are processed in batches of bounded size.
    """
    grams = ngrams(words, n_words)
    seed_idx = seeds.hashes.get_indexer(grams.values)
    hit_idx = np.flatnonzero(seed_idx >= 0)
    starts = seeds.places.offsets[seed_idx[hit_idx]]
    n_positions = seeds.places.offsets[seed_idx[hit_idx] + 1] - starts
    for _, batch in groups(n_positions.cumsum() // _HITS_PER_STEP):
        hits = np.repeat(hit_idx[batch], n_positions[batch])
        positions = seeds.places.values[
            ranges(starts[batch], n_positions[batch]).values
        ]
        doc_idx = np.searchsorted(grams.offsets, hits, "right") - 1
        item_idx = np.searchsorted(seeds.words.offsets, positions, "right") - 1
        item_starts = (hits - grams.offsets[doc_idx]) - (
            positions - seeds.words.offsets[item_idx]
        )
        lengths = seeds.words.lengths[item_idx]
        passages = {
            "item": item_idx,
            "doc": doc_idx,
            "start": (item_starts // lengths - 1) * lengths,
        }
        passages = pd.DataFrame(passages).drop_duplicates().to_numpy()
        yield from (passages[item_rows] for _, item_rows in groups(passages[:, 0]))


def _iter_matches(
    words: RaggedArray, seeds: _SeedIndex, criteria: Criteria
) -> Iterator[pd.DataFrame]:
    for passages in _iter_candidate_passages(words, seeds, criteria.seed_words):
        item = passages[0, 0]
        query = seeds.words.values[
            seeds.words.offsets[item] : seeds.words.offsets[item + 1]
        ]
        common_ngrams = seeds.common.values[
            seeds.common.offsets[item] : seeds.common.offsets[item + 1]
        ]
        min_score = criteria.least_score(len(query))
        batch_size = math.ceil(_CELLS_PER_ALIGNMENT / (4 * len(query)))
        for offset in range(0, len(passages), batch_size):
            _, doc_idx, starts = passages[offset : offset + batch_size].T
            windows = _extract_windows(words, doc_idx, starts, 4 * len(query))
            is_candidate = score_upper_bounds(query, windows) >= min_score
            if not is_candidate.any():
                continue
            doc_idx = doc_idx[is_candidate]
            starts = starts[is_candidate]
            alignments = _align_excluding_common_phrases(
                query, windows[is_candidate], common_ngrams, criteria
            )
            is_match = alignments.scores >= min_score
            if is_match.any():
                columns = {
                    "doc": doc_idx,
                    "item": item,
                    "score": alignments.scores,
                    "similarity": alignments.scores / (MATCH * len(query)),
                    "first": starts + alignments.firsts,
                    "last": starts + alignments.lasts,
                }
                yield pd.DataFrame(columns)[is_match]


def _align_excluding_common_phrases(
    query: np.ndarray,
    windows: np.ndarray,
    common_ngrams: np.ndarray,
    criteria: Criteria,
) -> Alignments:
    """Align each window; while its best match is a common phrase, mask it in place and realign."""
    alignments = align(query, windows)
    rows = np.arange(len(windows))
    while True:
        lengths = alignments.lasts[rows] - alignments.firsts[rows] + 1
        is_phrase = (lengths >= criteria.seed_words) & (lengths < criteria.enough_words)
        is_phrase &= alignments.scores[rows] == MATCH * lengths
        rows = rows[is_phrase]
        spans = ranges(
            rows * windows.shape[1] + alignments.firsts[rows], lengths[is_phrase]
        )
        grams = ngrams(
            RaggedArray(windows.take(spans.values), spans.offsets), criteria.seed_words
        )
        is_common = grams.where(~np.isin(grams.values, common_ngrams)).lengths == 0
        if not is_common.any():
            return alignments
        windows.put(spans.values[is_common[spans.owners()]], 0)
        rows = rows[is_common]
        for values, new_values in zip(
            alignments, align(query, windows[rows]), strict=True
        ):
            values[rows] = new_values


def _extract_windows(
    words: RaggedArray, doc_idx: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of ``width`` words per passage, zero-padded outside the document bounds."""
    doc_starts = words.offsets[doc_idx, None]
    doc_ends = words.offsets[doc_idx + 1, None]
    positions = doc_starts + starts[:, None] + np.arange(width)
    return np.where(
        (positions >= doc_starts) & (positions < doc_ends),
        words.values.take(positions, mode="clip"),
        0,
    )
