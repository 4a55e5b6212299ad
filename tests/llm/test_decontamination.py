import numpy as np
import pytest

from tests.llm.support import documents, apply_random_edits, generate_words, rows_of
from tests.support import to_sorted_tuples
from yieldcast.llm.alignment import GAP, MATCH, MISMATCH, align, score_upper_bounds
from yieldcast.llm.decontamination import Criteria, drop_contaminated, find_overlaps

BENCHMARK_ITEMS = [generate_words(("item", i), 20 + 8 * i) for i in range(6)]


def items(spark, texts=BENCHMARK_ITEMS):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(query, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for query_word in query:
        prev_row, row = row, [0]
        for pos, passage_word in enumerate(passage):
            pair_score = MATCH if query_word == passage_word else MISMATCH
            row.append(
                max(
                    0,
                    prev_row[pos] + pair_score,
                    prev_row[pos + 1] + GAP,
                    row[pos] + GAP,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def test_alignment_score_and_span_match_reference():
    rng = np.random.default_rng(0)
    query = rng.integers(5, size=12)
    passages = rng.integers(5, size=(200, 30))
    for passage, score, first, last in zip(
        passages, *align(query, passages), strict=True
    ):
        assert (
            score
            == reference_alignment_score(query, passage)
            == reference_alignment_score(query, passage[first : last + 1])
        )
        assert score > reference_alignment_score(query, passage[first + 1 : last + 1])


@pytest.mark.parametrize("n_known", [3, 20, 200])
def test_alignment_score_never_exceeds_upper_bound(n_known):
    rng = np.random.default_rng(1)
    query = rng.integers(n_known, size=12)
    passages = rng.integers(n_known, size=(300, 30))
    passages[0, :12] = passages[1, -12:] = query
    assert (score_upper_bounds(query, passages) >= align(query, passages).scores).all()


@pytest.mark.parametrize("n_repeats", [3, 1_000])
def test_overlaps_match_brute_force_for_repeated_partial_and_edited_copies(
    spark, n_repeats
):
    # Synthetic test data: deliberately altered copies of benchmark items.
    reworded = [
        "changed" if pos % 5 == 4 else word
        for pos, word in enumerate(BENCHMARK_ITEMS[3])
    ]
    copies = [reworded, BENCHMARK_ITEMS[5][20:33], BENCHMARK_ITEMS[4][5:11]]
    texts = [
        generate_words(i, 30) + copy + generate_words(-i, 10)
        for i, copy in enumerate(copies)
    ]
    scores = [
        (d, i, reference_alignment_score(q, t))
        for d, t in enumerate(texts)
        for i, q in enumerate(BENCHMARK_ITEMS)
    ]
    base_matches = [
        (d, i, s)
        for d, i, s in scores
        if s >= Criteria().least_score(len(BENCHMARK_ITEMS[i]))
    ]
    expected = [
        (len(texts) * repeat + d, i, s)
        for repeat in range(n_repeats)
        for d, i, s in base_matches
    ]
    overlaps = find_overlaps(documents(spark, texts * n_repeats), items(spark))
    assert (
        len(base_matches) == 2
        and to_sorted_tuples(overlaps, "doc_id", "item_id", "score") == expected
    )


@pytest.mark.parametrize("criteria", [Criteria(), Criteria(block_bytes=500)])
def test_overlaps_match_brute_force_for_edited_copies(spark, as_on_a_cluster, criteria):
    texts = [generate_words(doc_id, 120) for doc_id in range(60)]
    for doc_id, words in enumerate(texts[:36]):
        item = BENCHMARK_ITEMS[doc_id % 6]
        words[3 * doc_id : 3 * doc_id] = apply_random_edits(
            item, len(item) * (doc_id // 6) // 20, doc_id
        )
    scores = [
        (d, i, reference_alignment_score(q, t))
        for d, t in enumerate(texts)
        for i, q in enumerate(BENCHMARK_ITEMS)
    ]
    expected = [
        (d, i, s)
        for d, i, s in scores
        if s >= criteria.least_score(len(BENCHMARK_ITEMS[i]))
    ]
    overlaps = find_overlaps(documents(spark, texts), items(spark), criteria)
    assert (
        len(expected) == 36
        and to_sorted_tuples(overlaps, "doc_id", "item_id", "score") == expected
    )


def test_detects_widely_leaked_item_and_ignores_boilerplate(spark):
    boilerplate = "which of the following statements is true of it all".split()
    texts = [
        generate_words(i, 30) + boilerplate + BENCHMARK_ITEMS[0] * (i % 3 == 0)
        for i in range(90)
    ]
    overlaps = find_overlaps(
        documents(spark, texts),
        items(spark, [BENCHMARK_ITEMS[0], boilerplate + BENCHMARK_ITEMS[1][:14]]),
    )
    assert to_sorted_tuples(overlaps) == [
        (i, 0, 40, 1.0, 40, 59) for i in range(0, 90, 3)
    ]


def test_detects_rare_short_overlap_next_to_boilerplate(spark):
    boilerplate = [f"stock{i}" for i in range(10)]
    item_body = [f"own{i}" for i in range(12)]
    texts = [
        generate_words(i, 30)
        + (item_body[3:] + generate_words(-i, 2)) * (i < 3)
        + boilerplate
        for i in range(90)
    ]
    overlaps = find_overlaps(
        documents(spark, texts), items(spark, [boilerplate + item_body])
    )
    assert to_sorted_tuples(overlaps, "doc_id", "score", "first_word") == [
        (i, 18, 30) for i in range(3)
    ]


def test_detects_sentence_length_excerpt_of_long_item(spark):
    texts = [
        generate_words(n_words, 50) + BENCHMARK_ITEMS[5][20 : 20 + n_words]
        for n_words in (6, 13)
    ]
    assert to_sorted_tuples(
        find_overlaps(documents(spark, texts), items(spark)), "doc_id"
    ) == [(1,)]


def test_handles_null_empty_duplicate_and_long_rows(spark):
    uppercase_item = ", ".join(BENCHMARK_ITEMS[0]).upper()
    long_text = " ".join([*generate_words("long", 150_000), uppercase_item])
    rows = [
        (0, None),
        (1, ""),
        (2, f"{uppercase_item} {uppercase_item}"),
        (3, long_text),
    ]
    rows += [(4, "yes it is"), (None, uppercase_item)]
    docs = rows_of(spark, [*rows, rows[2]], "doc_id long, text string")
    edge_case_items = [
        (None, uppercase_item),
        (None, uppercase_item),
        (1, None),
        (2, ""),
        (3, "yes it"),
    ]
    edge_case_items = rows_of(spark, edge_case_items, "item_id long, text string")
    overlaps = to_sorted_tuples(
        find_overlaps(docs, edge_case_items), "doc_id", "item_id", "first_word"
    )
    assert overlaps == [(None, None, 0), (2, None, 0), (2, None, 0), (3, None, 150_000)]
    clean_docs = drop_contaminated(docs, edge_case_items)
    assert clean_docs.columns == docs.columns and to_sorted_tuples(
        clean_docs, "doc_id"
    ) == [(None,), (0,), (1,), (4,)]


def test_handles_empty_tables(spark):
    assert find_overlaps(documents(spark, []), items(spark)).isEmpty()
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), items(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
