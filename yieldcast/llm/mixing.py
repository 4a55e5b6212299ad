"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled and repeated once per epoch. A document's virtual
finish time is its source's cumulative word count up to and including that document, divided by the
source's target weight. Sorting by finish time interleaves the sources so that every prefix of the
stream has the target proportions. The stream is then truncated at the word budget.

A document's size is its word count, split on ASCII whitespace. Null or empty texts have size 0 and
are never sampled. Null is a valid source and a valid ID. Rows are deduplicated on ``doc_id``,
``source`` and ``text``. Ordering is hash-based, so results are deterministic across runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.llm.tables import text_or_empty
from yieldcast.session import (
    checkpointed,
    collect_bounded,
    materialize,
    create_small_dataframe,
)
from yieldcast.settings import setting

# Per-source targets are computed on the driver and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 1_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Source = str | None


@setting
class Recipe:
    """Mix settings: sample ``budget_share`` of all words, with at most ``max_epochs`` per source.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned cyclically to the sources in code point order, nulls last.
    """

    weights: Mapping[Source, float] | Sequence[float] = (3, 1, 2)
    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                f"needs weights and a budget from 0 up, and an epoch at least: {self}"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count per source, redistributing any shortfall by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        if isinstance(self.weights, Mapping):
            weights = {source: self.weights.get(source, 0) for source in sources}
        else:
            weights = dict(zip(sources, cycle(self.weights)))
        targets = dict.fromkeys(sources, 0.0)
        words_left = self.budget_share * sum(sizes.values())
        weight_left = sum(weights.values())
        for source in sorted(
            filter(weights.get, sources), key=lambda s: sizes[s] / weights[s]
        ):
            fair_share = (
                words_left * weights[source] / max(weight_left, weights[source])
            )
            targets[source] = float(min(fair_share, self.max_epochs * sizes[source]))
            words_left -= targets[source]
            weight_left -= weights[source]
        return targets


class MixPlan(NamedTuple):
    """A sampling plan for a mix. Its DataFrames hold no text and identify documents by ``key``."""

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return sampling statistics for each document.

        Includes its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.
        """
        copy_counts = self.schedule.groupBy("key").agg(F.count("*").alias("n_copies"))
        doc_stats = self.sizes.join(copy_counts, "key", "left").fillna(0, "n_copies")
        return _join_sources(doc_stats, self.sources).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "size * n_copies AS taken",
            "source",
            "n_copies",
        )

    def stream(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents in training order, one row per copy.

        Adds ``epoch`` and ``position``, replacing any input columns with those names.
        """
        df = docs.select(
            _key().alias("key"), F.struct("*").alias("row")
        ).dropDuplicates(["key"])
        input_cols = [
            name for name in docs.columns if name.lower() not in ("epoch", "position")
        ]
        fields = [F.col("row")[name].alias(name) for name in input_cols]
        sampled = df.join(self.schedule, "key").select(*fields, "epoch", "position")
        return sampled.orderBy("position")


def plan_mix(docs: DataFrame, config: Recipe = Recipe()) -> MixPlan:
    """Plan which documents to sample, how many times and in what order."""
    spark = docs.sparkSession
    size = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    sizes = docs.select(
        _key().alias("key"), F.col("source").cast("string"), size.alias("size")
    )
    sizes = materialize(sizes.distinct())
    totals = dict(
        collect_bounded(sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    targets = config.targets(totals)

    # Concatenate the queues so one range sort yields every running total, regardless of skew.
    queue_sizes = [config.max_epochs * totals[source] for source in targets]
    queue_starts = dict(zip(targets, accumulate(queue_sizes, initial=0)))
    sources = create_small_dataframe(
        spark,
        [
            (source, totals[source], targets[source], queue_starts[source])
            for source in targets
        ],
        "name string, source_size long, target double, queue_start long",
    )
    queued = _join_sources(sizes.where("size > 0"), sources).select(
        "key",
        "size",
        "target",
        "queue_start",
        F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1))).alias("epoch"),
    )
    queued = queued.withColumn("lot", F.xxhash64(F.lit(config.seed), "epoch", "key"))
    queued = _with_cumulative_words(queued, "queue_start", "epoch", "lot", "key")

    budget = round(sum(targets.values()), 3)
    finish_time = (F.col("words") - F.col("queue_start")) / F.col("target") * budget
    timed = queued.where("target > 0").select(
        "key", "epoch", "size", finish_time.alias("finish")
    )
    schedule = _with_cumulative_words(timed, "finish", "key", "epoch").where(
        F.col("words") <= budget
    )
    return MixPlan(
        sizes, sources, materialize(schedule.select("key", "epoch", "position"))
    )


def _key() -> Column:
    source, text = (F.col(name).cast("string") for name in ("source", "text"))
    digest = F.xxhash64(source, source.isNull(), text, text.isNull())
    return F.struct("doc_id", digest.alias("digest"))


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))


def _with_cumulative_words(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``words``, the running total of ``size``, and a zero-based ``position``.

    ``order_by`` must be a unique sort key. Rows are range-partitioned, and only the totals (one row
    per shuffle partition) go through a single task. The checkpoint ensures that both downstream
    branches see the same sampled range boundaries.
    """
    partitioned = df.repartitionByRange(*order_by)
    partitioned = checkpointed(partitioned.withColumn("part", F.spark_partition_id()))
    totals = partitioned.groupBy("part").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    global_window = Window.orderBy("part")
    offsets = totals.select(
        "part",
        (F.sum("size").over(global_window) - F.col("size")).alias("words_before"),
        (F.sum("n").over(global_window) - F.col("n")).alias("n_before"),
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "part").select(
        *df.columns,
        (F.col("words_before") + F.sum("size").over(window)).alias("words"),
        (F.col("n_before") + F.row_number().over(window) - 1).alias("position"),
    )
