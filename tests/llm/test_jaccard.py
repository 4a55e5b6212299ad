import random
import re
from itertools import combinations
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, apply_random_edits, generate_words, rows_of
from tests.support import assert_same_rows, to_sorted_tuples
from yieldcast import sqlspec
from yieldcast.llm import jaccard, jobs, tables
from yieldcast.llm.components import connected_components, spanning_links
from yieldcast.llm.prefixes import Similarity, choose_match_counts
from yieldcast.llm.words import RaggedArray
from yieldcast.session import create_small_dataframe
from yieldcast.sources.scratch import ScratchDir


def shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def corpus():
    """Build a shuffled corpus of near-threshold copies, chained overlaps, boilerplate and short texts."""
    texts = []
    for group_id in range(12):
        words = generate_words(group_id, 15 + 14 * group_id)
        texts += [
            words,
            words,
            words[3:],
            *(apply_random_edits(words, n, (group_id, n)) for n in range(1, 8)),
        ]
    chain_words = generate_words("chain", 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 11)]
    texts += [
        generate_words("shared", 80) + generate_words(("own", n), 4 + n)
        for n in range(20)
    ]
    texts = [" ".join(words) for words in texts]
    texts += ["", " \n", "", "One", "one\t", "É", "é"]
    texts += ["a b c d", "A  b c D", "a b c d e", "x " * 50]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(shingle_words=2, percent=50, tile_shingles=200)],
)
def test_similarity_join_matches_brute_force_on_distinct_texts(spark, similarity):
    texts = corpus()
    pairs, members = jaccard.similar_pairs(documents(spark, texts), similarity)
    canonical_ids = [texts.index(text) for text in texts]
    edges = {
        pair: score
        for pair, score in brute_force_similar_pairs(texts, similarity).items()
        if {*pair} <= {*canonical_ids}
    }
    assert to_sorted_tuples(pairs) == sorted(
        (*pair, pytest.approx(score)) for pair, score in edges.items()
    )
    assert to_sorted_tuples(members) == list(enumerate(canonical_ids))


def test_link_counts_match_brute_force(spark):
    texts = corpus()
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (-1, None)]
    actual = jaccard.link_counts(rows_of(spark, rows, "doc_id long, text string"))
    edges = brute_force_similar_pairs(texts, Similarity())
    component_ids = reference_components(range(len(texts)), edges)
    neighbours = {text: set() for text in texts}
    for a, b in edges:
        neighbours[texts[a]].add(texts[b])
        neighbours[texts[b]].add(texts[a])
    assert to_sorted_tuples(actual) == [(-1, 0, -1, 0)] + [
        (
            doc_id,
            len(shingles(text, 5)),
            component_ids[doc_id],
            len(neighbours[text] - {text}),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_preclustering_large_duplicate_group_reduces_pairs_and_preserves_components(
    spark, as_on_a_cluster
):
    words = generate_words("crowd", 120)
    near_duplicates = [
        words,
        *(apply_random_edits(words, 1 + n % 4, n) for n in range(500)),
    ]
    texts = [*corpus(), *map(" ".join, near_duplicates)]
    similarity = Similarity(tile_shingles=400)
    pair_counts = []
    original_crowded_pairs = jaccard._PrefixIndex.crowded_pairs

    def record_pair_count(index):
        pair_counts.append(original_crowded_pairs(index))
        return pair_counts[-1]

    with mock.patch.object(jaccard._PrefixIndex, "crowded_pairs", record_pair_count):
        groups = jaccard.near_duplicate_groups(documents(spark, texts), similarity)
    component_ids = reference_components(
        range(len(texts)), brute_force_similar_pairs(texts, similarity)
    )
    assert to_sorted_tuples(groups) == [
        (i, len(shingles(t, 5)), component_ids[i]) for i, t in enumerate(texts)
    ]
    assert pair_counts[-1] < pair_counts[0] / 2


def test_deduplication_handles_null_duplicate_and_long_rows(spark):
    long_words = generate_words("long", 150_000)
    text = " ".join(generate_words("text", 60))
    rows = [(-5, text), (7, text + " more"), (7, text + " more"), (None, text)]
    rows += [(8, None), (9, None), (10, "twice"), (10, "twice")]
    rows += [(2**62, " ".join(long_words)), (11, " ".join(long_words[900:]))]
    docs = rows_of(spark, [(*row, None, None) for row in rows])
    with mock.patch.object(tables, "MAX_BROADCAST_KEYS", 0):
        deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id") == [
        (None,),
        (-5,),
        (8,),
        (9,),
        (10,),
        (11,),
    ]


def test_empty_input_produces_no_groups(spark):
    groups = jaccard.near_duplicate_groups(documents(spark, []))
    assert (
        groups.columns == ["doc_id", "n_shingles", "component_id"] and groups.isEmpty()
    )


def test_prefix_extends_over_rare_shingles_and_stops_at_boilerplate():
    rare = [2] * 100
    frequent_from_30 = [2] * 30 + [9_000] * 70
    frequent_from_26 = [2] * 26 + [9_000] * 74
    offsets = np.array([0, 100, 200, 300, 300])
    frequencies = RaggedArray(
        np.array(rare + frequent_from_30 + frequent_from_26), offsets
    )
    assert choose_match_counts(np.full(4, 100), frequencies, Similarity()).tolist() == [
        16,
        5,
        1,
        0,
    ]


def test_connected_components_on_path_and_star_graphs(spark, as_on_a_cluster):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, n) for n in range(100, 150)),
        (300, 300),
        (5, 4),
        (5, 4),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
    assert sorted(zip(*spanning_links(*np.array(edges).T))) == expected
    with ScratchDir(spark) as scratch:
        actual = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), scratch
        )
        assert to_sorted_tuples(actual) == expected
    assert not scratch.exists()


def test_job_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{small}/documents.parquet'")
        expected = pa.table(
            connection.sql(sqlspec.build_statement("near_duplicate_groups"))
        )
    assert_same_rows(jobs.near_duplicate_groups(spark, small), expected)
