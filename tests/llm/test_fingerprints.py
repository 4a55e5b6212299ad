import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import documents, apply_random_edits, generate_words, rows_of
from tests.support import to_sorted_tuples
from yieldcast.llm.fingerprints import IMatch, fingerprints, fit_lexicon, likeness
from yieldcast.session import create_small_dataframe

TEXTS = [generate_words(i, 300) for i in range(200)]
IMATCH_SETTINGS = IMatch(min_idf=math.log(200 / 20), max_idf=math.log(200 / 3))


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(documents(spark, TEXTS), IMATCH_SETTINGS)


def fingerprint_similarities(spark, lexicon, pairs):
    pairs_df = create_small_dataframe(
        spark, [map(" ".join, pair) for pair in pairs], "one string, other string"
    )
    similarities = pairs_df.select(
        likeness(lexicon.fingerprint("one"), lexicon.fingerprint("other"))
    )
    return np.array(similarities.collect()).ravel()


def test_first_signature_hashes_sorted_terms_in_idf_range(spark, lexicon):
    doc_frequencies = Counter(word for words in TEXTS for word in set(words))
    lexicon_terms = {word for word, n in doc_frequencies.items() if 3 <= n <= 20}

    def hash_and_sort(words):
        return np.array(
            sorted(xxhash.xxh3_64_intdigest(w.encode()) for w in words), np.uint64
        )

    assert lexicon.terms.tolist() == hash_and_sort(lexicon_terms).tolist()
    actual = to_sorted_tuples(
        documents(spark, TEXTS).select("doc_id", lexicon.fingerprint().alias("own"))
    )
    expected = [
        xxhash.xxh3_64_hexdigest(hash_and_sort(lexicon_terms & set(words)))
        for words in TEXTS
    ]
    assert [fingerprint.split(":")[0] for _, fingerprint in actual] == expected


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    noisy_pairs = [
        (t, [*map(str.upper, t[::-1]), "unheard-of,", "da", *t[:9]]) for t in TEXTS[:20]
    ]
    assert (fingerprint_similarities(spark, lexicon, noisy_pairs) == 1).all()


def test_similarity_decreases_as_more_text_changes(spark, lexicon):
    text_pairs = list(zip(TEXTS[:100], TEXTS[100:], strict=True))
    near_duplicate = fingerprint_similarities(
        spark, lexicon, [(a, apply_random_edits(a, 10, b[:5])) for a, b in text_pairs]
    )
    half_overlap = fingerprint_similarities(
        spark, lexicon, [(a, a[:150] + b[:150]) for a, b in text_pairs]
    )
    unrelated = fingerprint_similarities(spark, lexicon, text_pairs)
    assert (
        near_duplicate.min() > unrelated.max()
        and near_duplicate.mean() > 5 * half_overlap.mean() > 50 * unrelated.mean()
    )


def test_handles_edge_case_rows_and_no_terms_in_idf_range(spark):
    long_text = " ".join(generate_words("long", 150_000))
    rows = [
        (0, None),
        (1, ""),
        (2, "only this"),
        (2, "only this"),
        (3, "only that"),
        (None, long_text),
    ]
    actual = fingerprints(rows_of(spark, rows, "doc_id long, text string"))
    doc_fingerprints = [row.fingerprint for row in actual.collect()]
    assert [doc_fingerprints.index(value) for value in doc_fingerprints] == [
        0,
        0,
        2,
        2,
        4,
        5,
    ]
    self_similarity = likeness(F.col("fingerprint"), F.col("fingerprint")).alias(
        "likeness"
    )
    assert to_sorted_tuples(actual.select(self_similarity)) == [(1,)] * 6
    assert fingerprints(documents(spark, [])).isEmpty()
