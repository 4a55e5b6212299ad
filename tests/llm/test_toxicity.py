import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_words, rows_of
from tests.support import to_pandas_df, to_sorted_tuples
from yieldcast.llm import jobs, toxicity
from yieldcast.session import create_small_dataframe

# Synthetic insults, invented for these tests.
INSULTS = ("snotwhistle", "crudwaffle", "Jackwagon", "twitch-wit")


def text_of(no, n_words=None):
    """Generate text seeded by ``no``, inserting insults when ``no`` is a multiple of five."""
    rng = random.Random(no)
    words = generate_words(no, n_words or rng.randrange(20, 200))
    for insult in rng.sample(INSULTS, 2) * (no % 5 == 0):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_examples_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text_of(i), int(i % 5 == 0)) for i in range(400)]
    return toxicity.train(
        make_examples_df(
            spark, [*rows, rows[0], (None, 0), ("", 0), (INSULTS[0], None)]
        )
    )


def test_classifies_held_out_texts_correctly(spark, model):
    result_df = toxicity.classify(
        documents(spark, map(text_of, range(1000, 1200))), model
    )
    assert to_sorted_tuples(result_df, "doc_id", "predicted") == [
        (i, int(i % 5 == 0)) for i in range(200)
    ]


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    long_text = text_of(1, 100_000)
    toxic_text = " ".join(INSULTS).upper()
    rows = [(0, None), (1, ""), (2, long_text), (3, f"{long_text} {toxic_text}")]
    rows += [(4, toxic_text), (4, toxic_text), (None, "hi")]
    docs_df = rows_of(spark, rows, "doc_id long, text string")
    result_pdf = to_pandas_df(toxicity.classify(docs_df, model), "doc_id")
    assert result_pdf["predicted"].tolist() == [0, 0, 0, 1, 1, 1, 0]
    assert result_pdf["score"][:2].tolist() == pytest.approx(
        [1 / (1 + np.exp(-model.intercept))] * 2
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (None, 0, 1, 2)
    ]
    assert toxicity.classify(documents(spark, []), model).isEmpty()


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["Ab\ncd", "", "ab cd ab cd", "ñ"]
    actual = toxicity._extract_distinct_ngrams(pa.array(texts)).to_arrow().to_pylist()
    for text, ngrams in zip(texts, actual, strict=True):
        padded = f" {' '.join(text.lower().split())} "
        spans = [
            (i, i + n)
            for n in toxicity.NGRAM_LENGTHS
            for i in range(len(padded) - n + 1)
        ]
        assert len(ngrams) == len({padded[start:end] for start, end in spans})
    assert set(actual[0]) < set(actual[2])


def test_log_ratios_match_naive_bayes(spark):
    df = create_small_dataframe(
        spark, [("x", 1)] * 3 + [("x", 0)] + [("", 0)] * 4, "text string, label int"
    )
    ((_, ratio, _),) = toxicity._select_ngrams_by_chi_square(
        df.coalesce(2), 3, 5, 1.0
    ).collect()
    assert ratio == pytest.approx(np.log((3 / 3 + 2 / 8) / (1 / 5 + 2 / 8)))


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0.25), ([("a", 0)] * 3, 0.1), ([("a", 0), ("a", 0), ("a", 1)], 0.3)],
)
def test_score_falls_back_to_base_rate_without_informative_features(spark, rows, score):
    result_df = toxicity.classify(
        documents(spark, ["a"]), toxicity.train(make_examples_df(spark, rows))
    )
    assert to_sorted_tuples(result_df) == [(0, pytest.approx(score), 0)]


def test_sample_deduplicates_ids_and_respects_max_rows(spark):
    docs_df = documents(spark, "abcdefgh")
    rows = [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (3, 0), (4, 1)]
    labels_df = create_small_dataframe(spark, rows, "doc_id long, toxic int")
    sample_df = toxicity.sample_labelled_docs(docs_df, labels_df)
    assert to_sorted_tuples(sample_df) == [("a", 1), ("c", 0), ("d", 0), ("e", 1)]
    assert toxicity.sample_labelled_docs(docs_df, labels_df, max_rows=2).count() == 2


def test_job_excludes_held_out_labels_from_training(spark, tmp_path):
    docs_df = documents(spark, map(text_of, range(200)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out_only_label = (
        (jobs.is_held_out() & (docs_df.doc_id % 5 == 0)).cast("int").alias("toxic")
    )
    docs_df.select("doc_id", held_out_only_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_pdf = to_pandas_df(jobs.toxicity_scores(spark, str(tmp_path)))
    assert result_pdf["score"].nunique() == 1 and 20 < result_pdf["held_out"].sum() < 60
