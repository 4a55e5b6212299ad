"""Toxicity detection: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that
scores are probabilities. Features encode n-gram presence, not frequency. They are normalized by the
square root of the text length, clipped to ``_DAMPED_LENGTHS`` so that a long text cannot dilute
toxic content indefinitely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldcast.llm.tables import select_id_and_text, text_or_empty
from yieldcast.llm.words import (
    RaggedArray,
    chunk_slices,
    iter_chunks,
    lengths_to_offsets,
    ragged_from_arrow,
)
from yieldcast.sources.scratch import ScratchDir

THRESHOLD = 0.5
NGRAM_LENGTHS = range(3, 8)

_DAMPED_LENGTHS = (200, 10_000)
_HASH_BITS = 23
_COUNT_SHARDS = 256
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 15
_EXAMPLES_PER_TASK = 4_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model holding the selected n-gram hashes and their log-odds weights."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The text must not be null."""

        @F.arrow_udf("double")
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ngram_index = _build_ngram_index(self.ngrams)
            for texts in batches:
                log_odds = np.full(len(texts), self.intercept)
                for row_slice in chunk_slices(texts, _CHUNK_BYTES):
                    feature_indices = _extract_distinct_ngrams(
                        texts[row_slice], ngram_index
                    )
                    terms = _compute_feature_values(
                        texts[row_slice], feature_indices, self.weights
                    )
                    np.add.at(log_odds[row_slice], terms.owners(), terms.values)
                yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return score_toxicity(text)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to ``max_rows`` labelled ids, sampled by id hash.

    Labels with a null id or value are ignored. An id with multiple labels is toxic if any label is.
    The row limit allows the labels to be broadcast, which avoids shuffling the corpus.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def train(
    examples: DataFrame,
    *,
    min_chi_square: float = 15.0,
    max_features: int = 30_000,
    penalty: float = 5.0,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1) rows, using balanced class weights.

    The features are the top ``max_features`` n-grams whose chi-square against the label is at least
    ``min_chi_square``. ``penalty`` is the L2 regularization strength relative to the summed loss.
    Unlabelled rows are ignored, null text is treated as empty, and duplicate rows are all counted.
    If either class is missing or no n-gram qualifies, the result is a constant model that predicts
    the smoothed fraction of toxic examples (0.25 if there are no examples).
    """
    label = (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    with ScratchDir(examples.sparkSession) as scratch:
        train_df = scratch.keep(
            examples.select(text_or_empty().alias("text"), label).dropna()
        )
        n_rows, n_toxic = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        n_clean = n_rows - n_toxic
        n_partitions = n_rows // _EXAMPLES_PER_TASK + 2
        prior_log_odds = math.log((n_toxic + 0.5) / (n_clean + 1.5))
        constant_model = ToxicityModel(
            np.empty(0, np.int64), np.empty(0), prior_log_odds
        )
        if not n_toxic or not n_clean:
            return constant_model
        candidates = _select_ngrams_by_chi_square(
            train_df.coalesce(n_partitions), n_toxic, n_clean, min_chi_square
        )
        top_ngrams = (
            candidates.orderBy(F.desc("chi_square"), "ngram")
            .limit(max_features)
            .toArrow()
        )
        if not len(top_ngrams):
            return constant_model
        ngrams = top_ngrams["ngram"].to_numpy()
        ratios = top_ngrams["ratio"].to_numpy()
        features_df = scratch.keep(
            _build_feature_vectors(train_df, ngrams, ratios)
        ).coalesce(n_partitions)
        class_weight = F.when(F.col("label") == 1, n_clean / n_toxic).otherwise(1.0)
        lr_model = LogisticRegression(
            regParam=penalty / (2 * n_clean),
            weightCol="weight",
            standardization=False,
            maxIter=60,
            tol=1e-4,
        ).fit(features_df.withColumn("weight", class_weight))
    return ToxicityModel(
        ngrams, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def classify(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for every input row.

    Each text is scored in full, independently and without a shuffle, so duplicate rows and null ids
    are preserved. Null or empty text is scored using only the intercept.
    """
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``classify`` predicts as toxic, preserving all columns."""
    return docs.where(model.score(text_or_empty()) < THRESHOLD)


def _build_ngram_index(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup array mapping each possible hash to its index in ``ngrams``, or -1 if absent."""
    ngram_index = np.full(1 << _HASH_BITS, -1, np.min_scalar_type(-len(ngrams) - 1))
    ngram_index[ngrams] = np.arange(len(ngrams))
    return ngram_index


def _extract_distinct_ngrams(
    texts: pa.Array, ngram_index: np.ndarray | None = None
) -> RaggedArray:
    """Return sorted distinct n-grams per text: hashes, or indices of matches in ``ngram_index``."""
    padded_texts = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded_texts]))
    code_points = np.maximum(
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32), ord(" ")
    )
    row_indices = RaggedArray(code_points, offsets).owners()
    hashes = code_points * _MULTIPLIER
    pairs_by_length = []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            features = hashes >> (32 - _HASH_BITS)
            features = features if ngram_index is None else ngram_index[features]
            starts = np.flatnonzero(features >= 0)
            starts = starts[row_indices[starts] == row_indices[starts + length - 1]]
            pairs_by_length.append(row_indices[starts] << _HASH_BITS | features[starts])
    pairs = np.sort(np.concatenate(pairs_by_length))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    ngram_offsets = np.searchsorted(pairs, np.arange(len(offsets)) << _HASH_BITS)
    return RaggedArray((pairs % (1 << _HASH_BITS)).astype(np.int32), ngram_offsets)


def _compute_feature_values(
    texts: pa.Array, indices: RaggedArray, weights: np.ndarray
) -> RaggedArray:
    """Return the weight of each matched n-gram, normalized by the length of its text."""
    length_norm = np.sqrt(
        1000 / np.clip(pc.utf8_length(texts).to_numpy(), *_DAMPED_LENGTHS)
    )
    return RaggedArray(
        weights[indices.values] * np.repeat(length_norm, indices.lengths),
        indices.offsets,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each hash's document frequency by class in a partition, yielding one array per shard."""
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        ngram_hashes = _extract_distinct_ngrams(chunk["text"])
        labels = np.repeat(chunk["label"].to_numpy(), ngram_hashes.lengths)
        np.add.at(counts, 2 * ngram_hashes.values + labels, np.int32(1))
    for shard, shard_counts in enumerate(np.split(counts, _COUNT_SHARDS)):
        yield pa.record_batch({"shard": [shard], "counts": [shard_counts]})


def _select_ngrams_by_chi_square(
    df: DataFrame, n_toxic: int, n_clean: int, min_chi_square: float
) -> DataFrame:
    """Return each ``ngram`` with ``chi_square >= min_chi_square``, and its log-count ``ratio``."""
    n_rows = n_toxic + n_clean

    def select_shard_ngrams(shard: pa.Table) -> pa.Table:
        counts = (
            ragged_from_arrow(shard["counts"])
            .values.reshape(len(shard), -1, 2)
            .sum(axis=0)
        )
        clean_rate, toxic_rate = (counts / (n_clean, n_toxic)).T
        pooled_rate = (counts.sum(axis=1) + 1) / (n_rows + 2)
        chi_square = (
            (toxic_rate - clean_rate) ** 2
            / (pooled_rate * (1 - pooled_rate))
            * (n_toxic * n_clean / n_rows)
        )
        selected = np.flatnonzero(
            (chi_square >= min_chi_square) & (toxic_rate != clean_rate)
        )
        # Smooth in proportion to class size so that rare n-grams do not favour the minority class.
        ratio = np.log(
            (toxic_rate[selected] + 2 / n_rows) / (clean_rate[selected] + 2 / n_rows)
        )
        ngram = selected + shard["shard"][0].as_py() * len(counts)
        return pa.table(
            {"ngram": ngram, "ratio": ratio, "chi_square": chi_square[selected]}
        )

    shards = df.mapInArrow(_count_ngrams, "shard long, counts array<int>").groupBy(
        "shard"
    )
    return shards.applyInArrow(
        select_shard_ngrams, "ngram long, ratio double, chi_square double"
    )


def _build_feature_vectors(
    df: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return ``label`` and ``features``, a sparse vector of length-normalized log-count ratios."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_index = _build_ngram_index(ngrams)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            feature_indices = _extract_distinct_ngrams(chunk["text"], ngram_index)
            sparse_vector = {
                "type": np.zeros(len(chunk), np.int8),
                "size": np.full(len(chunk), len(ratios), np.int32),
                "indices": feature_indices.to_arrow(),
                "values": _compute_feature_values(
                    chunk["text"], feature_indices, ratios
                ).to_arrow(),
            }
            features = pa.record_batch(sparse_vector).to_struct_array()
            yield pa.record_batch({"label": chunk["label"], "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return df.mapInArrow(vectorize, schema)
