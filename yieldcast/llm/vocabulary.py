"""Vocabulary for multiple language models, with word ids assigned per model from frequent to rare.

The most frequent words (the head) are broadcast to every executor. The rest (the tail) stay in a
table that is joined to the texts. Results do not depend on the cutoff between head and tail.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.words import (
    RaggedArray,
    iter_chunks,
    pad_sequences,
    mix_hashes,
    split_words,
    with_marks,
)
from yieldcast.operators.ranking import with_rank
from yieldcast.session import BroadcastValue, collect_bounded, materialize
from yieldcast.sources.scratch import ScratchDir

HEAD_WORDS = 1 << 21
MAX_MODELS = 20_000

NO_WORD = 0
START, END, UNKNOWN = _MARKS = (1, 2, 3)


@dataclass(frozen=True)
class Vocabulary:
    """Maps each model's words and special tokens to separate ids, so an id identifies its model.

    Ids are ordered as ``NO_WORD``, three special tokens per model, the head ``words``, and then the
    tail words. ``n_head``, ``n_tail`` and ``n_unknown`` hold distinct word counts per model.
    """

    models: pd.Index
    words: pd.Index
    n_head: np.ndarray
    n_tail: np.ndarray
    n_unknown: np.ndarray
    n_trained: int

    @property
    def tail_start(self) -> int:
        return 1 + len(_MARKS) * len(self.models) + len(self.words)

    def model_nos(self, ids: np.ndarray) -> np.ndarray:
        """Return the model index for each word or special token id."""
        sizes = np.concatenate(
            [np.full(len(self.models), len(_MARKS)), self.n_head, self.n_tail]
        )
        return np.searchsorted(sizes.cumsum(), ids) % len(self.models)

    @staticmethod
    def mark(special_token: int, model_indices: np.ndarray) -> np.ndarray:
        return model_indices * len(_MARKS) + special_token

    def encode(self, chunk: pa.RecordBatch) -> RaggedArray:
        """Encode each ``join_tail_words`` row as ids between two ``START`` tokens and an ``END``."""
        words, _ = _hash_words_by_model(chunk)
        model_indices = self.models.get_indexer(chunk["model"].to_numpy())
        indices = self.words.get_indexer(words.values)
        unknown_ids = np.repeat(self.mark(UNKNOWN, model_indices), words.lengths)
        word_ids = np.where(
            indices < 0, unknown_ids, self.tail_start - len(self.words) + indices
        )
        if self.n_tail.any():
            hashes, tail_ids = (
                field.to_numpy() for field in pc.list_flatten(chunk["tail"]).flatten()
            )
            hashes, first_indices = np.unique(hashes, return_index=True)
            indices = pd.Index(hashes).get_indexer(words.values)
            word_ids[indices >= 0] = tail_ids[first_indices[indices[indices >= 0]]]
        ids = pad_sequences(RaggedArray(word_ids, words.offsets), 2, 1)
        starts, ends = ids.offsets[:-1], ids.offsets[1:]
        ids.values[starts] = ids.values[starts + 1] = self.mark(START, model_indices)
        ids.values[ends - 1] = self.mark(END, model_indices)
        return ids


def fit_vocabulary(
    texts: DataFrame, min_count: int, scratch: ScratchDir
) -> tuple[Vocabulary, DataFrame]:
    """Build a vocabulary of words seen at least ``min_count`` times in (``model``, ``text``) rows.

    Also returns the tail as a table of ``word`` and ``id``. Rarer words map to their model's
    ``UNKNOWN`` token; ``n_unknown`` holds their distinct count per model.
    """
    partial_counts = texts.mapInArrow(_count_words, "word long, model long, n long")
    counts = scratch.keep(
        partial_counts.groupBy("word", "model").agg(F.sum("n").alias("n"))
    )
    remaining_capacity = HEAD_WORDS
    min_head_count = min_count
    # Safe to collect: there are fewer than sqrt(2 * total word count) distinct frequencies.
    for frequency, n_words in sorted(
        counts.groupBy("n").count().collect(), reverse=True
    ):
        remaining_capacity -= n_words
        if remaining_capacity < 0:
            min_head_count = max(min_head_count, frequency + 1)
    in_head = F.col("n") >= min_head_count
    is_unknown = F.col("n") < min_count
    in_tail = ~in_head & ~is_unknown
    sizes = map(F.count_if, (in_head, in_tail, is_unknown))
    totals = counts.groupBy("model").agg(*sizes, F.sum("n"))
    totals = sorted(collect_bounded(totals, MAX_MODELS, "models"))
    models, *sizes, n_words = np.array(totals, np.int64).reshape(-1, 5).T
    head = counts.where(in_head).toArrow()
    head = head.sort_by(
        [("model", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    head_words = pd.Index(head["word"].to_numpy())
    vocabulary = Vocabulary(pd.Index(models), head_words, *sizes, int(n_words.sum()))
    if not vocabulary.n_tail.any():
        return vocabulary, texts.sparkSession.range(0).selectExpr("id AS word", "id")
    tail_df = with_rank(counts.where(in_tail), ["model", "word"], "rank")
    return vocabulary, materialize(
        tail_df.selectExpr("word", f"rank + {vocabulary.tail_start} id")
    )


def join_tail_words(
    texts: DataFrame, vocabulary: Vocabulary, tail_df: DataFrame
) -> DataFrame:
    """Join each (``model``, ``text``) row to its words in ``tail_df`` so that it can be encoded."""
    if not vocabulary.n_tail.any():
        return texts
    head_broadcast = BroadcastValue(texts.sparkSession, vocabulary.words)

    def extract_non_head_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        head_words = head_broadcast()
        for chunk in iter_chunks(batches):
            words, _ = _hash_words_by_model(chunk)
            words = words.where(head_words.get_indexer(words.values) < 0).as_sets()
            digests = chunk["digest"].take(words.owners())
            yield pa.record_batch({"digest": digests, "word": words.values})

    # Digest collisions are harmless: the texts share one list, and extra words in it are ignored.
    texts = texts.withColumn("digest", F.xxhash64("model", "text"))
    keyed_texts = texts.select("digest", "model", "text")
    matches = keyed_texts.mapInArrow(
        extract_non_head_words, "digest long, word long"
    ).join(tail_df, "word")
    tail_by_digest = matches.groupBy("digest").agg(
        F.collect_set(F.struct("word", "id")).alias("tail")
    )
    return texts.drop("tail").join(tail_by_digest, "digest", "left").drop("digest")


def _hash_words_by_model(chunk: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
    """Return a combined (model, word) hash for each word, along with each word's model."""
    words = split_words(chunk["text"], with_marks)
    models = np.repeat(chunk["model"].to_numpy(), words.lengths)
    keys = mix_hashes(words.values + mix_hashes(models.view(np.uint64)))
    return RaggedArray(keys.view(np.int64), words.offsets), models


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, models = _hash_words_by_model(chunk)
        keys, first_indices, counts = np.unique(
            words.values, return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {"word": keys, "model": models[first_indices], "n": counts}
        )
