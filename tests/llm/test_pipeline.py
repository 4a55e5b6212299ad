import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_words, rows_of
from tests.support import to_sorted_tuples
from yieldcast.session import create_small_dataframe

# The insults and the credential are synthetic test data.
INSULTS = " you snotwhistle, you crudwaffle"
CREDENTIAL = "9f2c41d07be85a63c1f04e7d92ab386f5d10c7e4"
BENCHMARK_ITEM = " ".join(generate_words("item", 30))


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    docs = rows_of(spark, rows + rows[1:2], f"{DOCUMENT_SCHEMA}, n_chars long")
    labels = [(doc_id, int(INSULTS in text)) for doc_id, text in enumerate(texts[:100])]
    tables = {
        "documents": docs,
        "labels": create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return docs


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path, out):
    texts = [
        " ".join(generate_words(doc_id, 80)) + INSULTS * (doc_id % 6 == 0)
        for doc_id in range(120)
    ]
    texts += [texts[1], texts[2] + " and more", texts[3][:200] + " " + BENCHMARK_ITEM]
    texts += [f'token = "{CREDENTIAL}"', None, ""]
    docs = write_corpus(spark, tmp_path, texts)
    mixed = corpus_pipeline.run(spark, str(tmp_path), out)
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]

    assert all(df.columns == docs.columns for df in stage_dfs)
    clean_ids = [doc_id for doc_id in range(120) if doc_id % 6]
    assert [
        [doc_id for (doc_id,) in to_sorted_tuples(df, "doc_id")] for df in stage_dfs
    ] == [
        [1, *clean_ids, *range(120, 126)],
        [*clean_ids, *range(122, 126)],
        [*clean_ids, *range(123, 126)],
        [*clean_ids, *range(123, 126)],
    ]
    redacted = to_sorted_tuples(stage_dfs[3], "doc_id", "text", "n_chars")
    changed_rows = [row for row in redacted if row[1] != texts[row[0]]]
    assert changed_rows == [(123, 'token = "[REDACTED]"', 20)]
    sampled_rows = to_sorted_tuples(mixed, "position", "doc_id")
    assert len(sampled_rows) == pytest.approx(1.5 * len(clean_ids), abs=3)
    assert {doc_id for _, doc_id in sampled_rows} < {*clean_ids, 123}


def test_empty_input_produces_empty_stream(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
