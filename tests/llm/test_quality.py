import math
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_words, rows_of
from tests.support import to_pandas_df, to_sorted_tuples
from yieldcast.llm import kneser_ney, packing, quality, vocabulary
from yieldcast.session import create_small_dataframe


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, min_count):
        word_counts = Counter(word for text in texts for word in text)
        self.known = {word for word, n in word_counts.items() if n >= min_count}
        self.n_unknown = len(word_counts) - len(self.known)
        self.min_count = min_count
        sequences = list(map(self.marked, texts))
        self.raw = Counter(
            ngram
            for t in sequences
            for ngram in (*zip(t, t[1:]), *zip(t, t[1:], t[2:]))
        )
        counts = Counter(ngram[1:] for ngram in self.raw)
        counts.update(
            {
                ngram: n
                for ngram, n in self.raw.items()
                if len(ngram) == 3 or ngram[0] == "<s>"
            }
        )
        self.spectrum = Counter((len(ngram), n) for ngram, n in counts.items())
        self.followers = defaultdict(dict)
        for ngram, n in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = n

    def marked(self, text):
        return (
            "<s>",
            *(word if word in self.known else "<unk>" for word in text),
            "</s>",
        )

    def discount(self, order, n):
        k = min(n, 3)
        count_freqs = [self.spectrum[order, count] for count in range(5)]
        if not count_freqs[1] or not count_freqs[k]:
            return k / 2
        estimate = (
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(self, context, word):
        next_word_counts = self.followers[context]
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(next_word_counts) + 1)
        )
        discounted = {
            next_word: n - self.discount(len(context) + 1, n)
            for next_word, n in next_word_counts.items()
            if not context or self.raw[(*context, next_word)] >= self.min_count
        }
        total = sum(next_word_counts.values()) or 1
        return (
            discounted.get(word, 0) / total
            + (1 - sum(discounted.values()) / total) * lower_order_prob
        )

    def perplexity(self, text):
        tokens = self.marked(text)
        ngrams = [
            (tokens[max(pos - 2, 0) : pos], tokens[pos])
            for pos in range(1, len(tokens))
        ]
        log_prob = sum(math.log(self.probability(*ngram)) for ngram in ngrams)
        log_prob -= tokens.count("<unk>") * math.log(max(self.n_unknown, 1))
        return math.exp(-log_prob / len(ngrams))


@pytest.mark.parametrize("min_count", [1, 2])
def test_perplexities_match_reference(spark, as_on_a_cluster, min_count):
    texts = [generate_words(i, 1 + i % 40, 400) for i in range(260)] + [
        ["never", "seen", "da", "never"]
    ]
    docs = documents(spark, texts).withColumn("model", F.col("doc_id") % 2)
    docs = docs.select("doc_id", "text", "lang", "model")
    model = kneser_ney.train(docs.where("doc_id < 200"), min_count)
    reference_models = [
        ReferenceKneserNey(texts[model_id:200:2], min_count) for model_id in (0, 1)
    ]
    with mock.patch.multiple(quality, _LOAD_SAMPLE=2, _LOOKUPS_PER_TASK=100):
        actual = to_pandas_df(quality.compute_perplexities(docs, model), "doc_id")
    expected = [
        reference_models[i % 2].perplexity(text) for i, text in enumerate(texts)
    ]
    assert actual["perplexity"].tolist() == pytest.approx(expected, rel=1e-4)
    assert actual["n_words"].tolist() == list(map(len, texts))
    context = reference_models[0].marked(texts[38])[1:3]
    words = [*reference_models[0].followers[()], "other"]
    assert sum(
        reference_models[0].probability(context, word) for word in words
    ) == pytest.approx(1)


def test_perplexities_match_reference_when_vocabulary_exceeds_broadcast_limit(spark):
    texts = [generate_words(i, 1 + i % 40, 400) for i in range(260)] + [
        ["never", "seen"]
    ]
    docs = documents(spark, texts).selectExpr(
        "doc_id", "text", "lang", "doc_id % 2 AS model"
    )
    with mock.patch.object(vocabulary, "HEAD_WORDS", 40):
        model = kneser_ney.train(docs.where("doc_id < 200"))
    reference_models = [
        ReferenceKneserNey(texts[model_id:200:2], 2) for model_id in (0, 1)
    ]
    expected = [
        reference_models[i % 2].perplexity(text) for i, text in enumerate(texts)
    ]
    actual = to_pandas_df(quality.compute_perplexities(docs, model), "doc_id")
    assert actual["perplexity"].tolist() == pytest.approx(expected, rel=1e-4)
    assert len(model.unigrams.vocabulary.words) <= 40 < model.tail.count()


def test_packing_and_lookup_support_large_ids():
    u, v, w = np.unique(
        np.random.default_rng(0).integers(1, 6, size=(3, 60)) << 40, axis=1
    )
    sorted_ids = np.array([v, w, u])[:, packing.argsort_rows(v, w, u)]
    assert list(zip(*packing.unpack_pairs(packing.pack_pairs(*sorted_ids)))) == sorted(
        zip(v, w, u)
    )
    weights = np.arange(len(u)) * (np.arange(len(u)) % 2)
    weight_table = pa.table({"u": u, "v": v, "w": w, "weight": weights}).filter(
        weights > 0
    )
    assert quality._ShardWeights(weight_table)(u, v, w).tolist() == weights.tolist()


def test_rejects_low_quality_text_per_language_and_handles_edge_case_rows(spark):
    # Synthetic test data: deliberately corrupt text.
    def generate_noise(seed):
        return " ".join(
            f"{random.Random(seed + pos).random():.6f}%%" for pos in range(30)
        )

    rows = []
    for lang, vocab_size in (("plain", 30), (None, 3_000)):
        texts = [
            *(" ".join(generate_words(i, 80, vocab_size)) for i in range(90)),
            *map(generate_noise, range(10)),
        ]
        rows += [(len(rows) + i, text, lang) for i, text in enumerate(texts)]
    long_text = " ".join(generate_words("long", 100_000, 30))
    rows += [
        rows[0],
        (200, None, "plain"),
        (201, " ", "new"),
        (202, "some words", "new"),
    ]
    docs = rows_of(
        spark,
        [*rows, (None, long_text, "plain")],
        "doc_id long, text string, lang string",
    )
    trusted_ids = [(doc_id,) for doc_id in (None, 0, 200, *range(60), *range(100, 160))]
    actual = quality.classify(
        docs, create_small_dataframe(spark, trusted_ids, "doc_id long")
    )
    assert (
        actual.count() == 204
        and actual.select("threshold").dropna().distinct().count() == 2
    )
    dropped_ids = [
        doc_id for (doc_id,) in to_sorted_tuples(actual.where("NOT keep"), "doc_id")
    ]
    assert dropped_ids == [*range(90, 100), *range(190, 202)]
    unscored = to_sorted_tuples(
        actual.where("perplexity IS NULL"), "doc_id", "n_words", "keep"
    )
    assert unscored == [(200, 0, False), (201, 0, False), (202, None, True)]


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_keeps_all_documents_when_trusted_set_is_empty(spark, texts):
    docs = documents(spark, texts)
    assert to_sorted_tuples(quality.classify(docs, docs.limit(0)), "keep") == [
        (True,)
    ] * len(texts)
