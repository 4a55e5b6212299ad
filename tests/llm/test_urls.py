import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import rows_of, uses_python_workers
from tests.support import to_sorted_tuples
from yieldcast.llm import urls
from yieldcast.llm.bloom import BloomFilter
from yieldcast.session import create_small_dataframe

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, page_urls):
    return rows_of(spark, enumerate(page_urls), "page_id long, url string")


def reference_verdict(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("bits_per_key", [16, 0.1])
def test_longest_matching_rule_applies_regardless_of_bloom_filter_saturation(
    spark, bits_per_key
):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randint(1, 4)))

    def generate_path():
        return ("/" + "".join(rng.choices("e/1", k=4)))[: rng.randint(0, 5)]

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    page_urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/e', '#/1'])}"
        for _ in range(300)
    ]
    page_urls += [
        None,
        "",
        "org/e",
        "://",
        "x://A.ORG/E",
        "x://É.org/",
        "x://a.org:80/e",
    ]
    page_urls += ["a?b://org/1://a/", "x://" + "a." * 20_000 + "org/" + "e" * 100_000]
    result_df = urls.classify_urls(
        pages(spark, page_urls),
        create_small_dataframe(spark, rules, RULE_SCHEMA),
        bits_per_key=bits_per_key,
    )
    expected = [
        (page_id, *reference_verdict(url, rules))
        for page_id, url in enumerate(page_urls)
    ]
    assert to_sorted_tuples(result_df.drop("is_listed")) == expected


def test_listed_urls_match_after_normalization_and_rules_take_precedence(spark):
    equivalent_urls = [
        "HTTPS://u@WWW.Spam.test.:443//%61/./b/?y=2&utm_source=x&x=1#top"
    ]
    equivalent_urls += ["x://spam.test/a/b?x=1&y=2"]
    other_urls = [
        "x://spam.test/a/b",
        "x://spam.test/A/b?x=1&y=2",
        "x://spam.test/%zz+%2F%",
        None,
    ]
    entries = [
        (equivalent_urls[1], "block"),
        (equivalent_urls[1], "allow"),
        (None, "block"),
        ("x://ok.test/", "block"),
    ]
    listed_df = create_small_dataframe(
        spark, [*entries, (other_urls[0], None)], "url string, verdict string"
    )
    rules = [("OK.test", None, "allow"), (None, "/", "block"), ("test", "/", "ask")]
    pages_df = pages(spark, [*equivalent_urls, *other_urls, "x://ok.test"])
    result_df = urls.classify_urls(
        pages_df, create_small_dataframe(spark, rules, RULE_SCHEMA), listed_df
    )
    verdicts = [
        row[1:]
        for row in to_sorted_tuples(result_df, "page_id", "verdict", "is_listed")
    ]
    assert verdicts == [("block", True)] * 2 + [("allow", False)] * 4 + [
        ("allow", True)
    ]
    assert not uses_python_workers(result_df)


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "x://a/"), (1, "x://a/"), (None, "x://a/"), (None, "x://b/")]
    rows = rows_of(spark, rows, "page_id long, url string")
    rules_df = create_small_dataframe(spark, [("a", "/", "allow")] * 2, RULE_SCHEMA)
    actual = to_sorted_tuples(
        urls.classify_urls(rows, rules_df, default="block"), "page_id", "verdict"
    )
    assert actual == [(None, "allow"), (None, "block"), (1, "allow"), (1, "allow")]
    assert (
        to_sorted_tuples(urls.classify_urls(rows, rules_df.limit(0)), "rule", "verdict")
        == [(None, "allow")] * 4
    )
    assert urls.classify_urls(pages(spark, []), rules_df).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).select("id", F.col("id").cast("string").alias("key"))
    hits_df = BloomFilter.of(keys_df.where("id < 20000")).possible_hits(keys_df)
    n_true_positives, n_false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert n_true_positives == 20_000 and 0 < n_false_positives < 300
