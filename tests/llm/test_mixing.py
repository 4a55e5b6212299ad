import random

from pyspark.sql import functions as F

from tests.llm.support import documents, rows_of
from tests.support import to_pandas_df, to_sorted_tuples
from yieldcast.llm.mixing import Recipe, plan_mix


def test_assigns_source_weights_in_code_point_order_with_nulls_last():
    sizes = dict.fromkeys([None, "a", "é", "Z"], 100)
    assert Recipe(budget_share=0.9).targets(sizes) == {
        "Z": 120,
        "a": 40,
        "é": 80,
        None: 120,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 1000, "c": 260, "d": 0, "e": 730}
    assert Recipe().targets(sizes) == {"a": 20, "b": 1230, "c": 520, "d": 0, "e": 1230}
    assert Recipe({"a": 1}).targets({"a": 10, "b": 90}) == {"a": 20, "b": 0}


def test_schedule_matches_weighted_fair_queueing_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "a", "b", None]
    rows = [
        (doc_id, "w " * rng.randrange(1, 40), "en", rng.choice(sources))
        for doc_id in range(300)
    ]
    mix = plan_mix(rows_of(spark, rows))
    report = to_pandas_df(mix.report(), "doc_id")
    epoch_hashes = mix.sizes.select(
        "key.doc_id", *(F.xxhash64(F.lit(0), F.lit(e), "key") for e in (0, 1))
    )
    queue = sorted(
        (e, row[1 + e], row[0]) for row in epoch_hashes.collect() for e in (0, 1)
    )
    budget = 1.5 * report["size"].sum()
    cumulative_sizes = dict.fromkeys(sources, 0)
    finish_times = []
    for epoch, _, doc_id in queue:
        cumulative_sizes[rows[doc_id][3]] += report["size"][doc_id]
        finish_times.append(
            (
                cumulative_sizes[rows[doc_id][3]] / report["target"][doc_id] * budget,
                doc_id,
                epoch,
            )
        )
    expected = []
    for _, doc_id, epoch in sorted(finish_times):
        if (budget := budget - report["size"][doc_id]) >= 0:
            expected.append((len(expected), doc_id, epoch))
    assert (
        to_sorted_tuples(mix.schedule.selectExpr("position", "key.doc_id", "epoch"))
        == expected
    )

    by_source = report.groupby("source", dropna=False)
    assert (abs(by_source["taken"].sum() - by_source["target"].first()) < 80).all()
    assert (
        set(report["n_copies"]) == {1, 2}
        and (report["taken"] <= 2 * report["size"]).all()
    )
    repartitioned_mix = plan_mix(rows_of(spark, rows[::-1]).repartition(7))
    assert to_sorted_tuples(repartitioned_mix.schedule) == to_sorted_tuples(
        mix.schedule
    )


def test_handles_null_blank_duplicate_and_long_rows(spark):
    rows = [(1, None, "a"), (2, " \n", "b"), (3, "x\xa0y z", "c"), (3, "x\xa0y z", "c")]
    rows += [(None, "one", None), (4, "w " * 200_000, "c")]
    docs = rows_of(spark, rows, "doc_id long, text string, source string")
    mix = plan_mix(docs, Recipe(budget_share=2))
    assert to_sorted_tuples(
        mix.report(), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 1, 1, 2, 2),
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 200_002, 400_004, 4),
        (4, 200_000, 200_002, 400_004, 400_000),
    ]
    stream = mix.stream(docs)
    assert sorted(stream.columns) == sorted(docs.columns)
    assert [(row.position, row.key) for row in stream.collect()] == [
        (n, "extra") for n in range(6)
    ]


def test_empty_input_produces_empty_mix(spark):
    assert plan_mix(documents(spark, [])).report().isEmpty()
