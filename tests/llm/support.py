"""Helpers that build small synthetic corpora for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block c component count digest epoch f hits key label model n_words node p position rows salt "
    "score size words"
).split()


def generate_words(seed: object, n_words: int, vocab_size: int = 5_000) -> list[str]:
    """Generate synthetic alphabetic words with a heavily skewed frequency distribution."""
    rng = random.Random(str(seed))
    word_ids = (
        int(vocab_size ** rng.random()) + rng.randrange(3) for _ in range(n_words)
    )
    return [
        "".join("bdfgklmnpr"[int(d)] + "aeiou"[word_id % 5] for d in str(word_id))
        for word_id in word_ids
    ]


def apply_random_edits(words: Sequence[str], n_edits: int, seed: object) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    rng = random.Random(str(seed))
    edited = list(words)
    for new_word in generate_words(seed, n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice([[new_word], [], [edited[pos], new_word]])
    return edited


def documents(
    spark: SparkSession, texts: Iterable[str | Sequence[str] | None]
) -> DataFrame:
    """Create documents from strings or word lists, with IDs from 0 and a fixed language and source."""
    joined = (
        text if text is None or isinstance(text, str) else " ".join(text)
        for text in texts
    )
    return rows_of(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(joined)]
    )


def rows_of(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with ``CONFLICTING_COLUMNS`` added."""
    df = create_small_dataframe(spark, rows, schema).coalesce(2)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    plan = get_executed_plan(df)
    return any(name in plan for name in ("Python", "Pandas", "Arrow", "ExistingRDD"))
