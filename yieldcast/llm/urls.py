"""URL filtering in pure Spark SQL, using a Bloom filter to prefilter candidates for an exact join.

URLs are checked against two lists. A *rule* (``host``, ``path``, ``verdict``) matches its host and
all subdomains when its path is a prefix of the URL's path. A *listed URL* (``url``, ``verdict``)
matches any URL with the same canonical form. The longest matching rule takes precedence, then the
listed URL, then the default. On a tie, ``block`` overrides ``allow``.

Each URL is exploded into its candidate lookup keys for both lists. The Bloom filter discards nearly
all of them, so the exact join shuffles only true matches and a few false positives, regardless of
list size.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.bloom import BloomFilter
from yieldcast.llm.tables import literal, salted_lookup, text_or_empty
from yieldcast.session import collect_bounded, materialize

ALLOW, BLOCK = "allow", "block"

# Maximum number of distinct rule shapes, i.e. (host label count, path length) pairs.
MAX_RULE_SHAPES = 100_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters used only for tracking.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(?:utm_\w+|fbclid|gclid|mc_cid|mc_eid|msclkid|ref)(?:=|$)"
)

# Percent-encodings of unreserved characters: letters, digits and - . _ ~
_UNRESERVED_ESCAPE_PATTERN = "(?i:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` to ``/``, ``?`` or ``#``); empty if absent."""
    return _ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters and repeated
    or trailing slashes. Decodes unreserved characters in the path and sorts the query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?$", ""
    )
    escaped_path = F.regexp_replace(
        extract_path(url), f"%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25"
    )
    path = F.url_decode(F.regexp_replace(escaped_path, r"\+", "%2B"))
    path = F.regexp_replace(path, r"/\.?(?=/|$)", "")
    params = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.array_join(F.sort_array(params), "&")
    return F.when(host != "", F.concat(host, path, F.lit("?"), query))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    listed_urls: DataFrame | None = None,
    *,
    default: str = ALLOW,
    bits_per_key: float = 16,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    ``rule`` is the host and path of the applied rule, or null. ``is_listed`` flags a match with a
    listed URL. A URL that is null or lacks ``://`` gets an empty host and path and the default
    verdict. Duplicate rows and null ids are preserved. The lists may contain duplicates; entries that
    can never match or have an unknown verdict are ignored, and a null rule path is treated as empty.
    """
    rule_host = _ascii_lower(text_or_empty("host")).alias("host")
    rules = rules.select(rule_host, text_or_empty("path").alias("path"), "verdict")
    rules = rules.where("host RLIKE '^[^/?]+$' AND path RLIKE '^(/[^?]*)?$'")
    lookup_df = materialize(_build_lookup_table(rules, listed_urls))

    url = text_or_empty("url")
    page_key = F.struct("page_id", F.xxhash64(url).alias("url_hash")).alias("page")
    url_parts = extract_host(url).alias("host"), extract_path(url).alias("path")
    parsed_pages = pages.select(page_key, url.alias("url"), *url_parts)
    keys = _candidate_rule_keys(rules)
    keys = (
        keys
        if listed_urls is None
        else F.array_append(keys, canonicalize_url(F.col("url")))
    )
    probes = parsed_pages.select("page", F.explode(keys).alias("key"))

    candidates = materialize(
        BloomFilter.of(lookup_df, bits_per_key).possible_hits(probes)
    )
    matches = salted_lookup(candidates, lookup_df.hint("shuffle_hash"), "key", "page")
    best_matches = matches.groupBy("page").agg(
        F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias(
            "best"
        ),
        F.bool_or(F.col("rule").isNull()).alias("is_listed"),
    )
    return parsed_pages.join(best_matches, "page", "left").select(
        "page.page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.coalesce("is_listed", F.lit(False)).alias("is_listed"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_lookup_table(rules: DataFrame, listed_urls: DataFrame | None) -> DataFrame:
    """Union both lists, keyed by ``key``. Only URL keys contain ``?``, so they never collide with rules."""
    entries = rules.selectExpr(
        "concat(host, path) AS key", "concat(host, path) AS rule", "verdict"
    )
    if listed_urls is not None:
        url_entries = listed_urls.select(
            canonicalize_url(text_or_empty("url")).alias("key"), "verdict"
        )
        entries = entries.unionByName(url_entries, allowMissingColumns=True)
    valid_entries = entries.where(
        F.col("key").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_entries.distinct()


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys (host suffix + path prefix) for the shapes present in ``rules``."""

    def count_labels(host: Column) -> Column:
        return F.regexp_count(host, F.lit(r"\.")) + 1

    host, path = F.col("host"), F.col("path")
    shapes = rules.select(
        count_labels(host).alias("n_labels"), F.length(path).alias("n_chars")
    )
    shapes = collect_bounded(shapes.distinct(), MAX_RULE_SHAPES, "shapes of rules")
    shapes = literal(
        [row.asDict() for row in shapes], "array<struct<n_labels int, n_chars int>>"
    )

    def build_key(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", host, F.lit("."), -shape["n_labels"]
        )
        return F.concat(suffix, F.left(path, shape["n_chars"]))

    return F.array_distinct(F.transform(shapes, build_key))
