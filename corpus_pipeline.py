"""Build a training stream from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the input directory that
contains the labels and benchmark tables. Every stage preserves its input columns.
Handling of nulls, empty texts and duplicate rows is documented on each operator; empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.llm import decontamination, jaccard, jobs, mixing, secret_scan, toxicity
from yieldcast.llm.tables import read_table
from yieldcast.session import new_staging_path, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    return toxicity.drop_toxic(docs, jobs.fit_toxicity(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of exact or near duplicates, and all documents with no words."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Null text stays null."""
    redacted = docs.withColumn(
        "text", secret_scan.redact_text(jobs.fit_secret_forest(spark, sf_dir))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, adding ``epoch`` and ``position``."""
    return mixing.plan_mix(docs).stream(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Stage outputs are written under ``output_dir``, which defaults to a new shared staging path.
    """
    output_dir = output_dir or new_staging_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
