import json

from tests.llm.support import documents, rows_of
from tests.support import to_sorted_tuples
from yieldcast import catalog, cli
from yieldcast.llm import jobs


def test_cli_runs_job_with_options_file(spark, tmp_path, out):
    documents(spark, ["one two", "three"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    options_path = tmp_path / "options.json"
    options_path.write_text(
        json.dumps({"settings": {"type": "IMatch", "n_subsets": 3}})
    )
    argv = [
        "document_fingerprints",
        str(tmp_path),
        "--options",
        str(options_path),
        "--export",
        out,
    ]
    cli.main(argv, catalog.discover_jobs(jobs))
    assert [
        fingerprint.count(":")
        for _, fingerprint in to_sorted_tuples(spark.read.parquet(out))
    ] == [2, 2]


def test_url_and_preference_jobs_read_input_tables(spark, tmp_path):
    # The pages and the conversation are synthetic test data.
    turn_schema = "conv_id long, turn long, role string, text string"
    tables = {
        "pages": (
            enumerate(["x://a/1", "x://b/1", "x://c/1"]),
            "page_id long, url string",
        ),
        "url_rules": (
            [("a", "/", "block")],
            "host string, path string, verdict string",
        ),
        "listed_urls": ([("y://B/1/", "block")], "url string, verdict string"),
        "chosen": ([(1, 0, "user", "?"), (1, 1, "assistant", "yes")], turn_schema),
        "rejected": ([(1, 0, "user", "?"), (1, 1, "assistant", "no")], turn_schema),
    }
    for name, table in tables.items():
        rows_of(spark, *table).write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts = to_sorted_tuples(
        jobs.url_verdicts(spark, str(tmp_path)), "page_id", "verdict"
    )
    assert verdicts == [(0, "block"), (1, "block"), (2, "allow")]
    pairs = jobs.preference_examples(spark, str(tmp_path))
    assert to_sorted_tuples(pairs, "n_prompt_turns", "is_trainable") == [(1, True)]
