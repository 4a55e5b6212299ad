import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from yieldcast.llm import packing, words

TEXTS = st.lists(st.text("aB é\t\n\x0b\x1c\xa0.,", max_size=30), max_size=6)
hypothesis_settings = settings(max_examples=60, deadline=None, database=None)


def hash_words(*texts):
    return [[xxhash.xxh3_64_intdigest(word) for word in text] for text in texts]


@hypothesis_settings
@given(TEXTS)
def test_whitespace_splitting_and_lowercasing_are_ascii_only(texts):
    tokens = words.split_words(pa.array(["skipped", *texts])[1:], words.ascii_lowered)
    expected = (
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    )
    assert tokens.to_arrow().to_pylist() == hash_words(*expected)
    assert (
        words.ngrams(tokens, 3).lengths.tolist()
        == np.maximum(tokens.lengths - 2, 0).tolist()
    )
    expected_sets = [sorted(set(hashes)) for hashes in tokens.to_arrow().to_pylist()]
    assert tokens.as_sets().to_arrow().to_pylist() == expected_sets


def test_punctuation_is_dropped_or_tokenized():
    text = pa.array(["Well,DONE?! ＯＫ 中文"])

    def tokenize(normalizer):
        return words.split_words(text, normalizer).to_arrow().to_pylist()

    assert tokenize(words.without_marks) == hash_words(
        "well done ok 中 文".encode().split()
    )
    assert tokenize(words.with_marks) == hash_words(
        "well , done ?! ok 中 文".encode().split()
    )


def test_chunking_does_not_split_or_drop_texts():
    texts = pa.array(["aa", "", "b" * 50, "c", "dddd", "", "e"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in words.chunk_slices(texts, 5)
    ]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) == 3
    assert not list(words.chunk_slices(texts[:0]))


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 2**40))))
def test_pack_unpack_round_trip(rows):
    columns = np.array(sorted(rows), np.int64).reshape(-1, 2).T
    assert (packing.unpack(packing.pack(*columns)) == columns).all()
