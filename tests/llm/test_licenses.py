import random
import re

import pytest

from tests.llm.support import documents, generate_words, rows_of, uses_python_workers
from tests.support import to_sorted_tuples
from yieldcast.llm import jobs, licenses
from yieldcast.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def places(words, phrase):
    return [
        pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
    ]


def reference_base_stats(text):
    words = words_of(text)
    positions_by_label = {
        template.label: places(words, words_of(template.text))
        for template in BASE_PHRASES
    }
    starts = sum(positions_by_label.values(), [])
    labels = ",".join(sorted(filter(positions_by_label.get, positions_by_label)))
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("percent", [60, 80])
def test_filters_preserve_all_matching_blocks(spark, percent):
    rng = random.Random(percent)
    texts = [" ".join(generate_words(i, rng.randrange(90), 40)) for i in range(60)]
    templates = [
        LicenseTemplate("x", " ".join(generate_words(-n, n, 60)), exact=n < 4)
        for n in range(2, 24)
    ]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        for template_id, template in enumerate(templates):
            template_words = words_of(template.text)
            stride = next(n for n in (8, 16, 32) if n >= len(template_words))
            for start in range(0, len(words), stride):
                n_common = len(
                    set(words[start : start + 2 * stride]) & set(template_words)
                )
                positions = [
                    pos
                    for pos in places(words, template_words)
                    if start <= pos < start + stride
                ]
                if (
                    positions
                    if template.exact
                    else 100 * n_common >= percent * len(set(template_words))
                ):
                    expected.append(
                        (
                            doc_id,
                            start,
                            template_id,
                            "x",
                            n_common / len(set(template_words)),
                            positions,
                        )
                    )
    actual = licenses.find_matching_blocks(documents(spark, texts), templates, percent)
    assert len(expected) > 50 and to_sorted_tuples(actual) == sorted(expected)


def test_counts_each_phrase_occurrence_once_at_any_offset(spark):
    texts = ["x " * n + "UNDER the\nMIT_license; cc-by-nc" for n in range(20)]
    texts += [None, "", "...", "cc by nc cc by nc", "nc by cc", "cc by ncé"]
    texts += [
        "under the mİt license",
        "word " * 200_000 + "Apache License, Version 2.0",
    ]
    actual = licenses.scan(documents(spark, texts))
    assert to_sorted_tuples(actual, *actual.columns[:6]) == [
        (n, *reference_base_stats(t)) for n, t in enumerate(texts)
    ]


def test_handles_edited_notices_duplicate_rows_and_null_ids(spark):
    edited_bsd = NOTICES[1].text.replace("binary", "compiled").replace(", ", ",\n * ")
    rows = [
        (1, edited_bsd),
        (2, "CC BY-NC. All rights reserved."),
        (2, "CC BY-NC. All rights reserved."),
    ]
    rows += [(None, "The use of forms is permitted, but all seats are reserved.")]
    actual = licenses.scan(rows_of(spark, rows, "doc_id long, text string"))
    assert to_sorted_tuples(
        actual, "doc_id", "n_base", "base_labels", "labels", "score"
    ) == [
        (None, 0, "", "", 0),
        (1, 0, "", "bsd", pytest.approx(18 / 19)),
        (2, 1, "cc-by-nc", "all-rights-reserved,cc-by-nc", 1),
    ]
    assert licenses.scan(documents(spark, [])).isEmpty()


def test_job_finds_all_phrases_without_python_workers(spark, small):
    actual = jobs.license_labels(spark, small)
    texts = to_sorted_tuples(
        spark.read.parquet(f"{small}/documents.parquet"), "doc_id", "text"
    )
    assert to_sorted_tuples(actual, *actual.columns[:6]) == [
        (doc_id, *reference_base_stats(text)) for doc_id, text in texts
    ]
    assert not uses_python_workers(actual)
