"""Jobs that run the text operators on a folder of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` has ``quality`` and
``toxic`` (0 or 1) for a subset, keyed by ``doc_id``. ``benchmark`` has ``item_id`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.llm import (
    chat,
    decontamination,
    fingerprints,
    jaccard,
    licenses,
    mixing,
    quality,
    secret_scan,
    toxicity,
    urls,
)
from yieldcast.llm.secret_examples import starter_findings
from yieldcast.llm.tables import read_table
from yieldcast.sources.files import Location


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out to evaluate the toxicity classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the folder's labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    return toxicity.train(
        toxicity.sample_labelled_docs(read_table(spark, folder, "documents"), labels)
    )


def fit_secret_forest(spark: SparkSession, folder: str) -> secret_scan.SecretForest:
    """Train a forest on the starter findings and the folder's ``reviewed_findings``, if present."""
    findings = starter_findings(spark).drop("doc_id")
    if (Location(spark, folder) / "reviewed_findings.parquet").exists():
        reviewed = read_table(spark, folder, "reviewed_findings")
        findings = findings.union(reviewed.select(findings.columns))
    return secret_scan.train(findings)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, input_dir, "documents")
    scored = toxicity.classify(docs, fit_toxicity(spark, input_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(
    spark: SparkSession, input_dir: str, *, recipe: mixing.Recipe = mixing.Recipe()
) -> DataFrame:
    """Mix the sources to their target weights and report the words sampled from each document."""
    return mixing.plan_mix(read_table(spark, input_dir, "documents"), recipe).report()


def license_labels(
    spark: SparkSession, input_dir: str, *, percent: int = 80
) -> DataFrame:
    """Label every document with the licenses whose phrases or notices it contains."""
    return licenses.scan(read_table(spark, input_dir, "documents"), percent=percent)


def near_duplicate_groups(
    spark: SparkSession,
    input_dir: str,
    *,
    similarity: jaccard.Similarity = jaccard.Similarity(),
    count_links: bool = False,
) -> DataFrame:
    """Assign each document the minimum id in its connected component of exact and near duplicates.

    ``count_links`` adds its link count, which requires verifying every near-duplicate pair.
    """
    group_fn = jaccard.link_counts if count_links else jaccard.near_duplicate_groups
    return group_fn(read_table(spark, input_dir, "documents"), similarity)


def quality_scores(
    spark: SparkSession, input_dir: str, *, quantile: float = 0.9
) -> DataFrame:
    """Classify documents by perplexity under models trained on those labelled high quality."""
    trusted = read_table(spark, input_dir, "labels").where(F.col("quality") == 1)
    return quality.classify(
        read_table(spark, input_dir, "documents"), trusted, quantile=quantile
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all candidate credentials with the forest's prediction for each."""
    docs = read_table(spark, input_dir, "documents")
    return secret_scan.scan(docs, fit_secret_forest(spark, input_dir))


def benchmark_overlaps(
    spark: SparkSession,
    input_dir: str,
    *,
    criteria: decontamination.Criteria = decontamination.Criteria(),
) -> DataFrame:
    """List documents containing a verbatim or edited benchmark item, with the match positions."""
    docs, items = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, items, criteria)


def document_fingerprints(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: fingerprints.IMatch = fingerprints.IMatch(),
) -> DataFrame:
    """Compute a fingerprint for each document that is mostly stable under small edits."""
    return fingerprints.fingerprints(
        read_table(spark, input_dir, "documents"), settings
    )


def url_verdicts(
    spark: SparkSession, input_dir: str, *, default: str = urls.ALLOW
) -> DataFrame:
    """Allow or block each row of ``pages`` using the ``url_rules`` and ``listed_urls`` tables."""
    tables = (
        read_table(spark, input_dir, name)
        for name in ("pages", "url_rules", "listed_urls")
    )
    return urls.classify_urls(*tables, default=default)


def preference_examples(
    spark: SparkSession,
    input_dir: str,
    *,
    vocabulary_file: str | None = None,
    template: chat.ChatTemplate = chat.ChatTemplate(),
) -> DataFrame:
    """Format the ``chosen`` and ``rejected`` conversations as prompts and masked completions."""
    tables = (read_table(spark, input_dir, name) for name in ("chosen", "rejected"))
    return chat.format_preferences(
        *tables, vocabulary_file=vocabulary_file, template=template
    )
