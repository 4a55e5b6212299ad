"""I-Match document fingerprints with randomised lexicons (Kolcz, Chowdhury and Alspector, 2004).

The lexicon holds the corpus terms within an inverse document frequency (IDF) range: more frequent
terms are not discriminative, and rarer ones are mostly noise. A signature is the hash of a text's
distinct lexicon terms in sorted order. Changing one term changes the signature, so additional
signatures are computed over random subsets of the lexicon, some of which exclude that term. Subset
sizes decay geometrically: large subsets identify near-duplicates, while small ones still match
texts that only partly overlap.

Terms are lowercased runs of letters and digits. Null text is treated as empty. A text with no
lexicon terms falls back to hashing all its terms. Identical texts have identical fingerprints,
regardless of length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.llm.tables import text_or_empty
from yieldcast.llm.words import (
    RaggedArray,
    chunk_slices,
    iter_chunks,
    mix_hashes,
    split_words,
    without_marks,
)
from yieldcast.session import BroadcastValue
from yieldcast.settings import setting
from yieldcast.sources.scratch import ScratchDir

# At any corpus size, the lexicon has at most exp(max_idf) times the mean distinct terms per text.
MAX_LEXICON_TERMS = 16_000_000

_SEPARATOR = ":"


@setting
class IMatch:
    """I-Match settings: the IDF range and how lexicon subsets are sampled.

    IDF is ln(documents / documents containing the term). Subset ``k`` samples a fraction
    ``thinning ** k`` of the terms, so subset 0 is the whole lexicon.
    """

    min_idf: float = math.log(10)
    max_idf: float = math.log(20_000)
    n_subsets: int = 32
    thinning: float = 0.84
    seed: int = 0


class Lexicon:
    """The hashed terms within an IDF range, broadcast for fingerprinting any text."""

    def __init__(self, spark: SparkSession, terms: np.ndarray, settings: IMatch):
        self.terms, self.settings = terms, settings
        self._shared = BroadcastValue(spark, pd.Index(terms))

    def fingerprint(self, text_col: str = "text") -> Column:
        """Join a text's signatures into one string, with blanks for subsets that match no term."""
        broadcast_lexicon = self._shared
        settings = self.settings

        @F.arrow_udf("string")
        def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = broadcast_lexicon()
            for texts in batches:
                results: list[str] = []
                for chunk_slice in chunk_slices(texts):
                    results += _compute_fingerprints(
                        texts[chunk_slice], lexicon, settings
                    )
                yield pa.array(results, pa.string())

        return fingerprint(text_or_empty(text_col))


def fit_lexicon(docs: DataFrame, settings: IMatch = IMatch()) -> Lexicon:
    """Fit a lexicon on all rows, including duplicates. Terms found in only one row are excluded."""
    n_docs = docs.count()
    min_docs = max(2, n_docs / math.exp(settings.max_idf))
    max_docs = n_docs / math.exp(settings.min_idf)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_terms, "term long, n long"
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("n").alias("n"))
    with ScratchDir(docs.sparkSession) as scratch:
        lexicon_df = scratch.keep(
            doc_freqs.where(F.col("n").between(round(min_docs, 6), round(max_docs, 6)))
        )
        if lexicon_df.count() > MAX_LEXICON_TERMS:
            raise DataError(
                f"the band holds over {MAX_LEXICON_TERMS:,} terms; lower max_idf"
            )
        terms = lexicon_df.select("term").toArrow()["term"].to_numpy()
    return Lexicon(docs.sparkSession, np.sort(terms.view(np.uint64)), settings)


def fingerprints(docs: DataFrame, settings: IMatch = IMatch()) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, using a lexicon fitted on ``docs``."""
    return docs.select(
        "doc_id", fit_lexicon(docs, settings).fingerprint().alias("fingerprint")
    )


def likeness(left_col: Column, right_col: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those blank in both fingerprints."""
    matches = F.zip_with(
        F.split(left_col, _SEPARATOR),
        F.split(right_col, _SEPARATOR),
        lambda left, right: F.when((left != "") | (right != ""), left == right),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        term_sets = split_words(chunk["text"], without_marks).as_sets()
        terms, counts = np.unique(term_sets.values, return_counts=True)
        yield pa.record_batch({"term": terms.view(np.int64), "n": counts})


def _compute_fingerprints(
    texts: pa.Array, lexicon: pd.Index, settings: IMatch
) -> Iterator[str]:
    terms = split_words(texts, without_marks).as_sets()
    in_lexicon = lexicon.get_indexer(terms.values) >= 0
    lexicon_terms = terms.where(in_lexicon)
    use_fallback = np.repeat(lexicon_terms.lengths == 0, terms.lengths)
    signatures = [_hash_sets(terms.where(in_lexicon | use_fallback), "0")]
    salts = np.random.default_rng(settings.seed).integers(
        1 << 63, size=settings.n_subsets
    )
    for k in range(1, settings.n_subsets):
        hashes = mix_hashes(
            mix_hashes(lexicon_terms.values ^ np.uint64(salts[k]))
        ) >> np.uint64(32)
        signatures.append(
            _hash_sets(
                lexicon_terms.where(hashes < round(settings.thinning**k * 2**32)), ""
            )
        )
    return map(_SEPARATOR.join, zip(*signatures, strict=True))


def _hash_sets(term_sets: RaggedArray, empty_signature: str) -> list[str]:
    return [
        (
            xxhash.xxh3_64_hexdigest(term_sets.values[start:end])
            if end > start
            else empty_signature
        )
        for start, end in pairwise(term_sets.offsets.tolist())
    ]
