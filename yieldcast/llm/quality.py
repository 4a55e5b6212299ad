"""Perplexity-based quality filtering with a quantile threshold per language.

Documents are scored by Kneser-Ney models trained on trusted text. Text is tokenized into lowercased
alphanumeric runs and runs of other symbols. Rows with the same ID, including null, are scored as
one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from yieldcast.llm import kneser_ney
from yieldcast.llm.kneser_ney import (
    MIN_SHARDS,
    WEIGHT_UNIT,
    KneserNey,
    Unigrams,
    get_shard_ids,
    trigrams,
)
from yieldcast.llm.packing import groups, pack_pairs, argsort_rows, unpack_pairs
from yieldcast.llm.tables import filter_by_keys, select_id_and_text
from yieldcast.llm.vocabulary import NO_WORD, join_tail_words
from yieldcast.llm.words import RaggedArray, iter_chunks, lengths_to_offsets
from yieldcast.session import BroadcastValue, materialize
from yieldcast.sources.scratch import ScratchDir

_NGRAMS_PER_SHARD = 500_000
_LOOKUPS_PER_TASK = 16_000_000
_LOAD_SAMPLE = 100
_PARTIAL_SUM_SCHEMA = "doc_id long, lang string, n_words long, weight long"

# Number of buckets per unit of log-perplexity used to compute thresholds.
_THRESHOLD_STEPS = 1_000


def classify(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    quantile: float = 0.9,
    min_count: int = 2,
) -> DataFrame:
    """Score each document by perplexity and flag whether to keep it.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``keep``.

    The trusted documents of each language, including null, are hashed into two folds with one model
    each. A text is scored by the opposite fold's model to avoid training data leakage. It is kept
    if its perplexity is at or below the ``quantile`` of all documents in its language.

    Null or empty texts have null perplexity and are not kept. Texts whose model has no training
    data have null perplexity and ``n_words``, but are kept as there is no evidence of low quality.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"the quantile must be above 0 and at most 1, not {quantile}")
    texts = select_id_and_text(docs, F.col("lang").cast("string"))
    trusted = filter_by_keys(texts, trusted_ids.select("doc_id"), "semi")
    model = kneser_ney.train(trusted.select("text", _model_key(0)), min_count)
    scored = compute_perplexities(texts.withColumn("model", _model_key(1)), model)
    thresholds = _compute_thresholds(scored, quantile)
    df = scored.join(
        F.broadcast(thresholds), F.col("lang").eqNullSafe(F.col("of_lang")), "left"
    )
    keep = F.coalesce(_perplexity_bucket() <= F.col("step"), F.col("n_words").isNull())
    threshold = F.exp(F.col("step") / _THRESHOLD_STEPS)
    return df.select(*scored.columns, threshold.alias("threshold"), keep.alias("keep"))


def compute_perplexities(
    texts: DataFrame, model: KneserNey, n_passes: int = 2
) -> DataFrame:
    """Score each text with the model identified by its ``model`` column.

    Returns ``doc_id``, ``lang``, ``n_words`` and ``perplexity``.

    Frequent words are scored map-side. All other n-grams are packed by shard and shuffled, without
    their text, to the model shards, which each return one partial sum per document. The models are
    split across ``n_passes`` passes. Each pass costs a scan but needs only a fraction of the
    shuffle space.
    """
    pass_id = F.pmod("model", n_passes)
    sums = [F.sum(name).alias(name) for name in ("n_words", "weight")]
    with ScratchDir(texts.sparkSession) as scratch, BroadcastValue(
        scratch.spark, model.unigrams
    ) as shared:
        pass_totals = []
        for i in range(n_passes):
            pass_model = replace(model, ngrams=model.ngrams.where(pass_id == i))
            partials = _compute_partial_sums(
                texts.where(pass_id == i), shared, pass_model
            )
            totals = partials.groupBy("doc_id", "lang").agg(
                *sums, F.count("n_words").alias("n_ends")
            )
            pass_totals.append(scratch.keep(totals))
        n_words = F.sum("n_words")
        log_probability = F.sum("weight") * WEIGHT_UNIT
        # The end-of-text token is also predicted, so it counts toward the denominator.
        perplexity = F.when(
            n_words > 0, F.exp(-log_probability / (n_words + F.sum("n_ends")))
        )
        agg_exprs = F.min("lang").alias("lang"), sums[0], perplexity.alias("perplexity")
        return materialize(
            reduce(DataFrame.union, pass_totals).groupBy("doc_id").agg(*agg_exprs)
        )


def _model_key(fold_offset: int) -> Column:
    fold = F.pmod(F.pmod(F.xxhash64("text"), 2) + fold_offset, 2)
    return F.shiftleft(F.xxhash64("lang"), 1).bitwiseOR(fold).alias("model")


def _compute_partial_sums(
    texts: DataFrame, shared: BroadcastValue[Unigrams], model: KneserNey
) -> DataFrame:
    """Join n-gram lookups to the model by shard, replicating hot shards to mitigate skew."""
    n_shards = max(MIN_SHARDS, math.ceil(model.ngrams.count() / _NGRAMS_PER_SHARD))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigrams = shared()
        # Single-model chunks have few distinct words, so their n-grams compress best.
        for chunk in iter_chunks(batch.sort_by("model") for batch in batches):
            shards, sizes, sums, blocks = zip(
                *_build_shard_lookups(chunk, unigrams, n_shards), strict=True
            )
            offsets = lengths_to_offsets(
                np.array([len(shard_sums) for shard_sums in sums])
            )
            doc_sums = RaggedArray(pa.concat_arrays(sums), offsets).to_arrow()
            columns = {
                "shard": shards,
                "n_lookups": sizes,
                "askers": doc_sums,
                "block": blocks,
            }
            yield pa.record_batch(columns)

    def to_requests(df: DataFrame) -> DataFrame:
        has_words = F.col("text").rlike(r"\S").alias("has_words")
        sums_ddl = f"askers array<struct<{_PARTIAL_SUM_SCHEMA}>>"
        df = df.select("doc_id", "lang", "text", "model", has_words)
        df = join_tail_words(df, model.unigrams.vocabulary, model.tail)
        return df.mapInArrow(
            build_requests,
            f"shard long, n_lookups long, {sums_ddl}, block array<binary>",
        )

    # The sample is only used for load balancing and never affects results.
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), _LOAD_SAMPLE) == 0)
    n_copies = F.floor(F.sum("n_lookups") * _LOAD_SAMPLE / _LOOKUPS_PER_TASK) + 1
    copy_counts = materialize(
        to_requests(sample).groupBy("shard").agg(n_copies.alias("n_copies"))
    )

    def group_by_replica(df: DataFrame, copy_sql: str, *columns: str) -> GroupedData:
        df = df.join(F.broadcast(copy_counts), "shard", "left").fillna(1, "n_copies")
        return df.selectExpr("shard", f"{copy_sql} AS copy", *columns).groupBy(
            "shard", "copy"
        )

    requests = group_by_replica(
        to_requests(texts), "pmod(xxhash64(askers), n_copies)", "askers", "block"
    )
    model_shards = group_by_replica(
        model.ngrams.withColumn(
            "shard", get_shard_ids(F.col("v"), F.col("w"), n_shards)
        ),
        "explode(sequence(0, n_copies - 1))",
        "u",
        "v",
        "w",
        "weight",
    )
    return requests.cogroup(model_shards).applyInArrow(
        _resolve_lookups, _PARTIAL_SUM_SCHEMA
    )


def _build_shard_lookups(
    chunk: pa.RecordBatch, unigrams: Unigrams, n_shards: int
) -> Iterator[tuple]:
    """Yield each shard's ID, lookup count, per-document partial sums and packed n-gram block.

    One extra row carries the sums for head (frequent) words, so each text is tokenized only once.
    """
    has_model = unigrams.vocabulary.models.get_indexer(chunk["model"].to_numpy()) >= 0
    ids = unigrams.vocabulary.encode(chunk.filter(has_model))
    u, v, w = trigrams(ids)
    docs = np.repeat(np.flatnonzero(has_model), ids.lengths - 2)

    n_words, weights = np.zeros((2, len(chunk)), np.int64)
    empty_sums = _to_partial_sum_structs(
        chunk, pa.nulls(len(chunk), pa.int64()), weights.copy()
    )
    n_words[has_model], weights[has_model] = (
        ids.lengths - 3,
        unigrams.weights[ids.values[ids.offsets[:-1]]],
    )
    weights += np.bincount(
        docs, unigrams.weights.take(w, mode="clip"), len(chunk)
    ).astype(np.int64)
    n_words = pa.array(n_words, mask=~has_model & chunk["has_words"].to_numpy(False))
    yield len(w) % n_shards, 0, _to_partial_sum_structs(
        chunk, n_words, weights
    ), pack_pairs(*[u[:0]] * 4)

    may_exist = unigrams.may_have(v, w)
    # A trigram can only be in the model if its leading bigram is too.
    u = np.where(np.roll(may_exist, 1), u, NO_WORD)
    # Tail (rare) words also need a unigram lookup, with no preceding context.
    tail_indices = np.flatnonzero(w >= unigrams.vocabulary.tail_start)
    u, v = (
        np.append(column[may_exist], np.full(len(tail_indices), NO_WORD))
        for column in (u, v)
    )
    w, docs = (
        np.append(column[may_exist], column[tail_indices]) for column in (w, docs)
    )
    for shard, indices in groups(get_shard_ids(v, w, n_shards)):
        shard_docs, doc_indices = np.unique(docs[indices], return_inverse=True)
        order = argsort_rows(v[indices], w[indices])
        block = pack_pairs(
            *(column[indices[order]] for column in (v, w, u)), doc_indices[order]
        )
        yield shard, len(indices), empty_sums.take(shard_docs), block


def _to_partial_sum_structs(
    chunk: pa.RecordBatch, n_words: pa.Array, weights: np.ndarray
) -> pa.StructArray:
    batch = chunk.select(["doc_id", "lang"]).append_column("n_words", n_words)
    return batch.append_column("weight", pa.array(weights)).to_struct_array()


class _ShardWeights:
    """N-gram weight lookup table for one shard.

    Words and word pairs are dictionary-encoded per shard, so keys stay small for IDs of any size.
    """

    def __init__(self, stored: pa.Table):
        codes, words = pd.factorize(
            np.concatenate([stored[name].to_numpy() for name in "uvw"])
        )
        u, v, w = np.split(codes, 3)
        self.words = pd.Index(words)
        pair_codes, pairs = pd.factorize(self._keys(v, w))
        self.pairs, self.ngrams = pd.Index(pairs), pd.Index(self._keys(pair_codes, u))
        self.weights = np.append(stored["weight"].to_numpy(), 0)

    def __call__(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return the weight of ``v, w``, plus that of ``u, v, w`` unless ``u`` is ``NO_WORD``."""
        encode = self.words.get_indexer
        pair_codes = self.pairs.get_indexer(self._keys(encode(v), encode(w)))
        trigram_indices = np.flatnonzero((u != NO_WORD) & (pair_codes >= 0))
        weights = self._stored(pair_codes, encode([NO_WORD]))
        weights[trigram_indices] += self._stored(
            pair_codes[trigram_indices], encode(u[trigram_indices])
        )
        return weights

    def _stored(self, pair_codes: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
        return self.weights[self.ngrams.get_indexer(self._keys(pair_codes, word_codes))]

    def _keys(self, major_codes: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
        """Build composite keys. A code of -1 (missing from the shard) never yields a stored key."""
        return major_codes * (len(self.words) + 1) + word_codes


def _resolve_lookups(asked: pa.Table, stored: pa.Table) -> pa.Table:
    lookup_weights = _ShardWeights(stored)
    increments = []
    for doc_sums, block in zip(asked["askers"], asked["block"], strict=True):
        v, w, u, doc_indices = unpack_pairs(block.as_py())
        weights = lookup_weights(u, v, w)
        increments.append(
            np.bincount(doc_indices, weights, len(doc_sums)).astype(np.int64)
        )
    sums = pa.Table.from_struct_array(pc.list_flatten(asked["askers"]).combine_chunks())
    total = pc.add(
        sums["weight"], pa.chunked_array(increments, pa.int64()).combine_chunks()
    )
    return sums.drop_columns("weight").append_column("weight", total)


def _perplexity_bucket() -> Column:
    return F.ceil(F.log("perplexity") * _THRESHOLD_STEPS)


def _compute_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the perplexity bucket (``step``) at ``quantile`` for each language with a model.

    Bucketing limits memory use, since Spark holds only one count per bucket.
    """
    buckets = scored.select(
        F.col("lang").alias("of_lang"), _perplexity_bucket().alias("step")
    )
    cutoff = F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step) AS step")
    return buckets.dropna(subset="step").groupBy("of_lang").agg(cutoff)
