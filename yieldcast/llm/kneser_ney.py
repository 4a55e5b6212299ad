"""Interpolated modified Kneser-Ney trigram models (Chen and Goodman, 1998), trained on Spark.

An n-gram is represented by the ids ``u, v, w``, left-padded with ``NO_WORD`` for lower orders.
Counts are sharded by the last two words (Brants et al., 2007), so one shuffle yields both a
trigram's count and its suffix bigram's continuation count.

The model is stored as one additive weight per n-gram: its contribution to the log-probability of
its last word, plus its log backoff weight as the context of the next word. A text's
log-probability is then the sum of the weights of its n-grams that are present in the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.packing import (
    groups,
    pack_pairs,
    argsort_rows,
    find_run_starts,
    unpack_pairs,
)
from yieldcast.llm.tables import literal
from yieldcast.llm.vocabulary import (
    NO_WORD,
    START,
    UNKNOWN,
    Vocabulary,
    fit_vocabulary,
    join_tail_words,
)
from yieldcast.llm.words import RaggedArray, iter_chunks, ranges
from yieldcast.session import BroadcastValue, materialize
from yieldcast.sources.scratch import ScratchDir

Ids = TypeVar("Ids", np.ndarray, Column)

# Weights are quantized to multiples of this many nats, so their sums are order-independent.
WEIGHT_UNIT = 2.0**-16

MIN_SHARDS = 8

_WORDS_PER_SHARD = 1_200_000
_NGRAM_COUNT_COLUMNS = ("model_no", "order", "u", "v", "w", "n", "n_after", "n_grams")


@dataclass(frozen=True)
class Unigrams:
    """Unigram weights and bigram bitmasks by word id, bounded in size by the vocabulary head.

    Every stored bigram ``v, w`` sets bit ``w mod 64`` of ``followers[v]`` and bit ``v mod 64`` of
    ``leaders[w]``. Most words have few neighbours, so the masks filter out most lookup misses.
    The last entry represents the entire tail: it has zero weight and filters nothing.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    followers: np.ndarray
    leaders: np.ndarray

    def may_have(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Test whether each bigram may be stored. Allows false positives but no false negatives."""
        followers = self.followers.take(v, mode="clip")
        leaders = self.leaders.take(w, mode="clip")
        return (followers >> (w & 63)) & (leaders >> (v & 63)) & 1 == 1


@dataclass(frozen=True)
class KneserNey:
    """Trained model: head unigrams, other n-grams with ``model`` and ``weight``, and tail ids."""

    unigrams: Unigrams
    ngrams: DataFrame
    tail: DataFrame


def trigrams(ids: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``u``, ``v`` and ``w`` for every word or end token ``w`` in the encoded texts."""
    starts = ranges(ids.offsets[:-1], ids.lengths - 2).values
    return ids.values[starts], ids.values[starts + 1], ids.values[starts + 2]


def get_shard_ids(v: Ids, w: Ids, n_shards: int) -> Ids:
    """Shard n-grams by their last two words, which spreads a frequent word across all shards."""
    return (v + w) % n_shards


def train(texts: DataFrame, min_count: int = 2) -> KneserNey:
    """Train one model on the ``text`` of each value of the integer column ``model``.

    All n-grams contribute to the discounts and totals. Those seen fewer than ``min_count`` times
    are pruned and their mass goes to the lower order, so probabilities still sum to 1.
    The probability of ``UNKNOWN`` is split evenly among the words it replaced.
    """
    with ScratchDir(texts.sparkSession) as scratch:
        vocabulary, tail = fit_vocabulary(texts, min_count, scratch)
        texts = texts.where(F.col("model").isin(vocabulary.models.tolist()))
        texts = join_tail_words(texts, vocabulary, tail)
        with BroadcastValue(texts.sparkSession, vocabulary) as vocab_bc:
            counts = scratch.keep(
                _count_ngrams(texts, vocab_bc, vocabulary.n_trained, min_count)
            )
        unigrams = (
            counts.where("order = 1")
            .groupBy(*_NGRAM_COUNT_COLUMNS[:5])
            .sum("n", "n_after")
        )
        unigrams = scratch.keep(
            unigrams.withColumn("n_grams", F.lit(1)).toDF(*_NGRAM_COUNT_COLUMNS)
        )
        discounts = scratch.keep(
            _estimate_discounts(unigrams.union(counts.where(f"w = {NO_WORD}")))
        )
        stored = unigrams.union(counts.where(f"order > 1 AND w != {NO_WORD}"))
        stored = stored.join(F.broadcast(discounts), ["model_no", "order"])
        stored = stored.withColumn("kept", F.expr("n - discounts[int(least(n, 3))]"))

        levels = [scratch.keep(_interpolate_unigrams(_with_backoff(stored, 1), stored))]
        for order in (2, 3):
            levels.append(
                scratch.keep(
                    _interpolate_ngrams(_with_backoff(stored, order), levels[-1])
                )
            )
        model = F.get(
            literal(vocabulary.models.tolist(), "array<long>"), F.expr("int(model_no)")
        )
        ngrams = (
            levels[0]
            .where(f"w >= {vocabulary.tail_start}")
            .union(levels[1])
            .union(levels[2])
        )
        ngrams = ngrams.select(model.alias("model"), "u", "v", "w", "weight")
        return KneserNey(
            _build_unigrams(vocabulary, levels[0], levels[1]), materialize(ngrams), tail
        )


def _count_ngrams(
    texts: DataFrame, vocab_bc: BroadcastValue[Vocabulary], n_words: int, min_count: int
) -> DataFrame:
    """Compute each n-gram's Kneser-Ney count ``n`` and its total count as a context, ``n_after``.

    Unigram rows are per-shard partial sums. Rows with no words hold the counts of counts:
    ``n_grams`` is the number of n-grams of that order with count ``n``, including pruned ones.
    """
    n_shards = max(MIN_SHARDS, math.ceil(n_words / _WORDS_PER_SHARD))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocab_bc()
        for chunk in iter_chunks(batches):
            u, v, w = trigrams(vocabulary.encode(chunk))
            v, w, u, n = _sum_by((v, w, u), np.ones_like(w))
            shards = groups(get_shard_ids(v, w, n_shards))
            blocks = {
                shard: pack_pairs(v[idx], w[idx], u[idx], n[idx])
                for shard, idx in shards
            }
            yield pa.record_batch(
                {"shard": list(blocks), "block": list(blocks.values())}
            )

    def merge_counts(shard: pa.Table) -> pa.Table:
        *keys, n = np.hstack(
            [unpack_pairs(block) for block in shard["block"].to_pylist()]
        )
        return _shard_counts(_sum_by(keys, n), vocab_bc(), min_count)

    blocks = texts.mapInArrow(count_trigrams, "shard long, block array<binary>")
    schema = ", ".join(f"`{name}` long" for name in _NGRAM_COUNT_COLUMNS)
    return blocks.groupBy("shard").applyInArrow(merge_counts, schema)


def _sum_by(keys: Sequence[np.ndarray], values: np.ndarray) -> list[np.ndarray]:
    """Group by the ``keys`` columns and return the sorted keys and their summed ``values``."""
    order = argsort_rows(*keys)
    keys = [column[order] for column in keys]
    run_starts = find_run_starts(*keys)
    return [
        *(column[run_starts] for column in keys),
        np.add.reduceat(values[order], run_starts),
    ]


def _shard_counts(
    totals: Sequence[np.ndarray], vocabulary: Vocabulary, min_count: int
) -> pa.Table:
    """Build the ``_count_ngrams`` rows from one shard's sorted trigrams and their counts."""
    (v, w, u, n), model_nos = totals, vocabulary.model_nos
    run_starts = find_run_starts(v, w)
    n_predecessors = np.diff(run_starts, append=len(n))
    v = v[run_starts]
    w = w[run_starts]
    n_pairs = np.add.reduceat(n, run_starts)
    # A bigram at the start of a text has no predecessor, so treat it as the highest order.
    is_start = v == Vocabulary.mark(START, model_nos(v))
    n_bigrams = np.where(is_start, n_pairs, n_predecessors)
    bigram_idx = np.repeat(np.arange(len(run_starts)), n_predecessors)
    n_trigrams = np.where(is_start[bigram_idx], 0, n)

    def build_rows(order: int, model_no: np.ndarray, **columns: np.ndarray) -> pa.Table:
        columns |= {"order": order, "model_no": model_no}
        zeros = np.zeros(len(model_no), np.int64)
        return pa.table(
            {name: zeros + columns.get(name, 0) for name in _NGRAM_COUNT_COLUMNS}
        )

    def build_count_histogram(
        order: int, words: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        n_grams = np.bincount((model_nos(words) * 5 + counts)[counts < 5])
        bins = np.flatnonzero(n_grams)
        return build_rows(order, bins // 5, n=bins % 5, n_grams=n_grams[bins])

    mask2 = n_pairs >= min_count
    mask3 = n_trigrams >= min_count
    v3 = v[bigram_idx[mask3]]
    w3 = w[bigram_idx[mask3]]
    words, word_idx = np.unique(np.concatenate([v, w]), return_inverse=True)
    context_counts = np.bincount(word_idx[: len(v)], n_bigrams, len(words)).astype(int)
    continuation_counts = np.bincount(word_idx[len(v) :], None, len(words))
    return pa.concat_tables(
        [
            build_rows(
                1,
                model_nos(words),
                w=words,
                n=continuation_counts,
                n_after=context_counts,
            ),
            build_rows(
                2,
                model_nos(w[mask2]),
                v=v[mask2],
                w=w[mask2],
                n=n_bigrams[mask2],
                n_after=n_pairs[mask2],
            ),
            build_rows(3, model_nos(w3), u=u[mask3], v=v3, w=w3, n=n[mask3]),
            build_count_histogram(2, w, n_bigrams),
            build_count_histogram(3, w[bigram_idx], n_trigrams),
        ]
    )


def _estimate_discounts(count_histograms: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 0, 1, 2 and 3 or more, per model and order.

    Falls back to half the count when there is too little data for an estimate.
    """
    counts_of_counts = [
        F.expr(f"sum(IF(n = {k}, n_grams, 0)) AS seen_{k}") for k in range(1, 5)
    ]
    y = "try_divide(seen_1, seen_1 + 2 * seen_2)"
    discounts = []
    for k in (1, 2, 3):
        estimate = f"({k} - {k + 1} * {y} * try_divide(seen_{k + 1}, seen_{k}))"
        discounts.append(
            f"IF({estimate} > 0 AND {estimate} < {k}, {estimate}, {k} / 2)"
        )
    stats = count_histograms.groupBy("model_no", "order").agg(*counts_of_counts)
    return stats.selectExpr(
        "model_no", "`order`", f"array(0, {', '.join(discounts)}) AS discounts"
    )


def _with_backoff(ngrams: DataFrame, order: int) -> DataFrame:
    """Select the n-grams of one order and add their backoff mass and weight as a context."""
    higher_order = ngrams.where(F.col("order") == order + 1)
    used_mass = higher_order.groupBy("u", "v").agg(F.sum("kept")).toDF("v", "w", "used")
    df = ngrams.where(F.col("order") == order)
    df = (
        df.join(used_mass, ["v", "w"], "left")
        if order < 3
        else df.withColumn("used", F.lit(0.0))
    )
    backoff_mass = F.col("n_after") - F.coalesce("used", F.lit(0.0))
    backoff = F.coalesce(F.try_divide(backoff_mass, F.col("n_after")), F.lit(1.0))
    return df.withColumns({"passed": backoff_mass, "backoff": backoff})


def _level(ngrams: DataFrame, probability: str, log_gain: str) -> DataFrame:
    weight = f"int(round(({log_gain} + ln(backoff)) / {WEIGHT_UNIT}D)) AS weight"
    columns = ["model_no", "u", "v", "w", "passed", "backoff"]
    return ngrams.selectExpr(*columns, f"{probability} AS p", weight)


def _interpolate_unigrams(unigrams: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Interpolate unigram probabilities with the uniform distribution."""
    uniform = (1 - F.sum("kept") / F.sum("n")) / (F.count_if(F.col("n") > 0) + 1)
    totals = ngrams.where("order = 1").groupBy("model_no")
    totals = totals.agg(F.sum("n").alias("total"), uniform.alias("even"))
    probability = "kept / total + even"
    return _level(
        unigrams.join(F.broadcast(totals), "model_no"),
        probability,
        f"ln({probability})",
    )


def _interpolate_ngrams(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Interpolate n-gram probabilities with the next lower order, joining on context and suffix."""
    contexts = lower_order.selectExpr(
        "v AS u", "w AS v", "passed AS spare", "backoff AS share"
    )
    suffixes = lower_order.selectExpr("v AS suffix_v", "w", "p AS lower_p")
    joined = ngrams.join(contexts, ["u", "v"])
    joined = joined.withColumn("suffix_v", F.expr(f"IF(u = {NO_WORD}, {NO_WORD}, v)"))
    joined = joined.join(suffixes, ["suffix_v", "w"])
    return _level(
        joined, "share * (kept / spare + lower_p)", "log1p(kept / spare / lower_p)"
    )


def _build_unigrams(
    vocabulary: Vocabulary, words: DataFrame, bigrams: DataFrame
) -> Unigrams:
    def collect_by_id(df: DataFrame, fill_value: float = 0) -> np.ndarray:
        head = df.where(df[0] < vocabulary.tail_start)
        ids, values = (column.to_numpy() for column in head.toArrow().columns)
        dense = np.full(vocabulary.tail_start, fill_value, values.dtype)
        dense[ids] = values
        return dense

    def build_neighbour_masks(word_col: str, neighbour_col: str) -> np.ndarray:
        bits = F.expr(f"bit_or(shiftleft(1L, int({neighbour_col} & 63)))")
        return np.append(collect_by_id(bigrams.groupBy(word_col).agg(bits)), -1)

    weights = collect_by_id(words.selectExpr("w", "double(weight)"), np.nan)
    model_nos = np.arange(len(vocabulary.models))
    starts = vocabulary.mark(START, model_nos)
    unknown = vocabulary.mark(UNKNOWN, model_nos)
    # The start token is never predicted, so its probability equals that of an unseen word.
    unseen = np.log(
        collect_by_id(words.where(F.col("w").isin(starts.tolist())).select("w", "p"))[
            starts
        ]
    )
    weights[starts] -= unseen / WEIGHT_UNIT
    per_word_weight = (
        weights[unknown] - np.log(np.maximum(vocabulary.n_unknown, 1)) / WEIGHT_UNIT
    )
    weights[unknown] = np.where(
        vocabulary.n_unknown > 0, per_word_weight, unseen / WEIGHT_UNIT
    )
    return Unigrams(
        vocabulary,
        np.append(np.nan_to_num(weights), 0).round().astype(np.int32),
        build_neighbour_masks("v", "w"),
        build_neighbour_masks("w", "v"),
    )
