"""Exact Jaccard similarity self-join of documents on their word shingles.

Exact duplicates collapse into one *node*. Each node's shingles are sorted in a global order
(``shingles``), and a prefix length is chosen per node (``prefixes``). Nodes with similar prefixes
are packed into tiles of bounded size. The prefix join then pairs tiles rather than documents, and
the task that receives a tile pair filters and verifies its sets. This avoids producing a row per
pair for a group of near duplicates.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size yields one shingle. A null or blank text yields none and matches nothing, not even its exact
duplicates. Rows with a null id are dropped. Duplicate rows count once; an id with several distinct
texts gets one row per text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm import prefixes
from yieldcast.llm.components import connected_components, spanning_links
from yieldcast.llm.prefixes import Similarity, Tile
from yieldcast.llm.shingles import build_ordered_sets
from yieldcast.llm.tables import filter_by_keys, select_id_and_text, salted_lookup
from yieldcast.session import materialize
from yieldcast.sources.scratch import ScratchDir

_SETS_PER_TILE = 256
_ROWS_PER_BATCH = 50_000

# Tile count above which a prefix shingle is a hot key; node count above which a component is large.
_HOT_KEY_THRESHOLD = 32
_IN_LEAD_COMPONENT = "((component = lead.component) IS TRUE)"
_COMPONENT_ID = "IF(n_shingles > 0, coalesce(component, node), doc_id) AS component_id"

_Columns = dict[str, np.ndarray]


class SimilarityLinks(NamedTuple):
    """Similar pairs of distinct texts, keyed by minimum id, and each document's representative."""

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarityLinks:
    """Run the similarity join and return all matching pairs.

    ``pairs`` has ``doc_id``, ``other_id`` and ``jaccard``; ``members`` has ``doc_id`` and
    ``representative``. The pair count is quadratic in the size of a near-duplicate group; use
    ``near_duplicate_groups`` to avoid that cost.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sets, members = _distinct_sets(docs, similarity, scratch)
        index = _PrefixIndex(sets, _empty_components(sets), similarity, scratch)
        pairs = index.links(index.all_candidates(), _normalize_links, "jaccard double")
        pairs = pairs.selectExpr("node AS doc_id", "other AS other_id", "jaccard")
        members = members.selectExpr("doc_id", "node AS representative")
        return SimilarityLinks(materialize(pairs), materialize(members))


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's minimum id.

    The result is the same as verifying every pair, but tiles within one component are never
    paired. While hot shingles would make the join expensive, each tile is first compared only with
    its best candidate, which merges a very large near-duplicate group in linear time. The final
    pass verifies all remaining candidates.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sets, members = _distinct_sets(docs, similarity, scratch)
        components, prev_cost, is_final = _empty_components(sets), math.inf, False
        while not is_final:
            index = _PrefixIndex(sets, components, similarity, scratch)
            cost = index.crowded_pairs()
            is_final, prev_cost = (
                cost <= index.postings.count() or cost > prev_cost / 2,
                cost,
            )
            pairs = index.all_candidates() if is_final else index.best_candidates()
            links = index.links(pairs, _reduce_to_spanning_links)
            components = connected_components(links.union(components), scratch)
        result = salted_lookup(members, components, "node", "doc_id", "left")
        return materialize(result.selectExpr("doc_id", "n_shingles", _COMPONENT_ID))


def link_counts(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``near_duplicate_groups`` plus ``n_links``, each document's count of similar texts.

    Exact duplicates are one text, so a document's own duplicates are not counted and those of a
    match count once. Every candidate pair is verified, which takes quadratic time within a
    near-duplicate group, but each task pre-aggregates its counts and never emits a row per pair.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sets, members = _distinct_sets(docs, similarity, scratch)
        index = _PrefixIndex(sets, _empty_components(sets), similarity, scratch)
        counts = index.links(index.all_candidates(), _summarize_links, "n_links long")
        n_links = F.sum("n_links").alias("n_links")
        counts = scratch.keep(counts.groupBy("node", "other").agg(n_links))
        components = connected_components(counts.select("node", "other"), scratch)
        nodes = counts.groupBy("node").agg(n_links).join(components, "node", "left")
        result = salted_lookup(members, nodes, "node", "doc_id", "left").fillna(
            0, "n_links"
        )
        return materialize(
            result.selectExpr("doc_id", "n_shingles", _COMPONENT_ID, "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each group, with all its columns.

    Repeated rows are deduplicated. Rows with a null id or no words are all retained.
    """
    groups = near_duplicate_groups(docs, similarity)
    retained = filter_by_keys(
        docs, groups.where("doc_id != component_id").select("doc_id"), "anti"
    )
    duplicate_ids = (
        docs.select("doc_id").dropna().groupBy("doc_id").count().where("count > 1")
    )
    duplicate_ids = materialize(duplicate_ids.select("doc_id"))
    if duplicate_ids.isEmpty():
        return retained
    deduped = filter_by_keys(retained, duplicate_ids, "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_keys(retained, duplicate_ids, "anti").union(deduped)


def _empty_components(sets: DataFrame) -> DataFrame:
    return sets.selectExpr("node", "node AS component").limit(0)


def _distinct_sets(
    docs: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the ordered shingle sets of nodes that could match, and the document-to-node map."""
    digest = F.unhex(F.sha2("text", 256))
    texts = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("digest", digest)
    )
    digests = scratch.keep(
        texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    )
    min_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    )
    duplicates = salted_lookup(digests, min_ids.where("n > 1"), "digest", "doc_id")
    duplicates = scratch.keep(
        duplicates.where("doc_id != node").select("doc_id", "digest")
    )

    distinct = filter_by_keys(texts, duplicates, "anti").withColumnRenamed(
        "doc_id", "node"
    )
    n_bytes = digests.agg(F.sum("size")).first()[0] or 0
    sets = scratch.keep(build_ordered_sets(distinct, n_bytes, similarity))

    nodes = sets.select("digest", "node", "n_shingles")
    members = nodes.withColumn("doc_id", F.col("node"))
    members = members.unionByName(salted_lookup(duplicates, nodes, "digest", "doc_id"))
    return sets.where("matches > 0").drop("digest"), members.drop("digest")


class _PrefixIndex:
    """Inverted index: ``tiles`` of sets, prefix ``postings`` and hot shingles (``crowded``)."""

    def __init__(
        self,
        sets: DataFrame,
        components: DataFrame,
        similarity: Similarity,
        scratch: ScratchDir,
    ):
        self.similarity = similarity
        self.tiles = scratch.keep(_build_tiles(sets, components, similarity))
        self.postings = scratch.keep(_build_postings(self.tiles, similarity))
        counts = self.postings.groupBy("shingle").count()
        hot_keys = scratch.keep(
            counts.where(F.col("count") > _HOT_KEY_THRESHOLD).select("shingle")
        )
        self.crowded = scratch.keep(
            _select_lead_tiles(filter_by_keys(self.postings, hot_keys, "semi"))
        )

    def crowded_pairs(self) -> int:
        """Estimate how many rows the hot shingles would add to the join."""
        return self.crowded.selectExpr(
            "coalesce(sum(double(n) * n_outside), 0)"
        ).first()[0]

    def best_candidates(self) -> DataFrame:
        """Pair each tile with the most frequent lead tile among its hot shingles."""
        joined = self.postings.join(self.crowded, "shingle").where(
            f"NOT {_IN_LEAD_COMPONENT}"
        )
        votes = joined.where("tile != lead.tile").groupBy(
            "tile", F.col("lead.tile").alias("other")
        )
        best = F.max(F.struct("count", "other"))["other"]
        return votes.count().groupBy("tile").agg(best.alias("other"))

    def all_candidates(self) -> DataFrame:
        """Return tile pairs whose prefix overlap meets the minimum required by any of their sets.

        Tiles in a shingle's lead component are never joined to each other: the join key includes a
        side flag, and they probe only tiles outside that component. Hot shingles are salted.
        """
        postings = self.postings.join(self.crowded, "shingle", "left")
        n_salts = f"coalesce(n DIV {_HOT_KEY_THRESHOLD}, 1)"
        tile_info = "struct(tile, component, matches)"
        index = postings.where("indexed").selectExpr(
            "shingle",
            f"{_IN_LEAD_COMPONENT} AS side",
            f"explode(sequence(0, {n_salts} - 1)) AS salt",
            f"{tile_info} AS a",
        )
        probes = postings.selectExpr(
            "shingle",
            f"explode(IF({_IN_LEAD_COMPONENT}, array(false), array(false, true))) AS side",
            f"pmod(tile, {n_salts}) AS salt",
            f"{tile_info} AS b",
        )
        joined = probes.join(index, ["shingle", "side", "salt"])
        joined = joined.where(
            "a.tile != b.tile AND (a.component = b.component) IS NOT TRUE"
        )
        has_min_overlap = F.count("*") >= F.min(F.least("a.matches", "b.matches"))
        pairs = (
            joined.groupBy("a.tile", "b.tile")
            .agg(has_min_overlap)
            .toDF("a", "b", "has_enough")
        )
        pairs = pairs.where("has_enough")
        return pairs.selectExpr(
            "least(a, b) AS tile", "greatest(a, b) AS other"
        ).distinct()

    def links(
        self,
        pairs: DataFrame,
        transform: Callable[[_Columns], _Columns],
        *extra_columns: str,
    ) -> DataFrame:
        """Find the links within each tile and across the tile ``pairs``, and apply ``transform``.

        ``transform`` receives ``node``, ``other`` and ``jaccard``, and returns ``node``, ``other``
        and any ``extra_columns``.
        """
        similarity = self.similarity

        def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Columns]:
            for batch in batches:
                for members, partners in zip(*batch.columns, strict=True):
                    left = Tile.of(members)
                    right = Tile.of(partners) if partners.is_valid else left
                    a, b, jaccard = prefixes.links(left, right, similarity)
                    mask = (a < b) | partners.is_valid
                    yield transform(
                        {"node": a[mask], "other": b[mask], "jaccard": jaccard[mask]}
                    )

        other_tiles = self.tiles.selectExpr("tile AS other", "members AS partners")
        between = salted_lookup(pairs, other_tiles, "other", "tile").join(
            self.tiles, "tile"
        )
        within = self.tiles.where("size(members) > 1").select("members")
        inputs = between.select("members", "partners").unionByName(
            within, allowMissingColumns=True
        )
        schema = ", ".join(["node long", "other long", *extra_columns])
        return inputs.mapInArrow(
            lambda batches: _to_record_batches(compare_tiles(batches)), schema
        )


def _normalize_links(links: _Columns) -> _Columns:
    endpoints = links["node"], links["other"]
    return links | {"node": np.minimum(*endpoints), "other": np.maximum(*endpoints)}


def _reduce_to_spanning_links(links: _Columns) -> _Columns:
    """Reduce the links to a minimal set with the same connected components."""
    nodes, roots = spanning_links(links["node"], links["other"])
    return {"node": nodes, "other": roots}


def _summarize_links(links: _Columns) -> _Columns:
    """Return each linked node with its minimum reachable node and its link count."""
    nodes, n_links = np.unique([links["node"], links["other"]], return_counts=True)
    spanning = _reduce_to_spanning_links(links)
    roots = nodes.copy()
    roots[np.searchsorted(nodes, spanning["node"])] = spanning["other"]
    return {"node": nodes, "other": roots, "n_links": n_links}


def _build_tiles(
    sets: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Group the sets by anchor and hash-partition each group into as many tiles as it needs.

    Sets in a large component get dedicated tiles, tagged with that ``component``.
    """
    large = (
        components.groupBy("component")
        .count()
        .where(F.col("count") > _HOT_KEY_THRESHOLD)
    )
    in_large = salted_lookup(components, large.select("component"), "component", "node")
    sets = sets.join(in_large, "node", "left").withColumn(
        "kin", F.xxhash64("anchor", "component")
    )
    load = F.greatest(
        F.col("n_shingles") / similarity.tile_shingles, F.lit(1 / _SETS_PER_TILE)
    )
    counts = sets.groupBy("kin").agg(
        F.ceil(F.sum(load.cast("decimal(20, 8)"))).alias("n_tiles")
    )
    sets = salted_lookup(sets, counts.where("n_tiles > 1"), "kin", "node", "left")
    tile = F.xxhash64("kin", F.pmod(F.hash("node"), "n_tiles")).alias("tile")
    members = F.collect_list(F.struct("node", "n_shingles", "matches", "shared"))
    return sets.groupBy(tile, "component").agg(members.alias("members"))


def _build_postings(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Build each tile's postings. ``centrality`` is its sets' maximum shared-shingle ratio."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (
                prefixes.postings(Tile.of(tile), similarity)
                for tile in batch["members"]
            )
            parts = (
                part | {"row": np.full(len(part["shingle"]), i)}
                for i, part in enumerate(parts)
            )
            for postings in _to_record_batches(parts):
                tile_info = batch.drop_columns("members").take(postings["row"])
                postings = postings.drop_columns("row")
                names = postings.column_names + tile_info.column_names
                yield pa.record_batch(postings.columns + tile_info.columns, names)

    centrality = (
        "array_max(transform(members, own -> size(own.shared) / own.n_shingles))"
    )
    tiles = tiles.selectExpr(
        "tile", "component", f"{centrality} AS centrality", "members"
    )
    return tiles.mapInArrow(
        emit_postings,
        "shingle long, matches long, indexed boolean, tile long, component long, centrality double",
    )


def _select_lead_tiles(postings: DataFrame) -> DataFrame:
    """Select each shingle's ``lead``: the most central tile of its largest component, if any."""
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("n"),
        F.count("component").alias("n_inside"),
        F.max(F.struct("centrality", "tile")).alias("best"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.sum("n").alias("n"),
        F.max(F.struct("n_inside", "best.tile", "component")).alias("lead"),
    )
    return shingle_stats.withColumn("n_outside", F.expr("n - lead.n_inside"))


def _to_record_batches(parts: Iterable[_Columns]) -> Iterator[pa.RecordBatch]:
    """Coalesce many small column dicts into fewer, larger record batches."""
    buffer, n_rows = [], 0
    for part in parts:
        buffer.append(pa.record_batch(part))
        n_rows += len(buffer[-1])
        if n_rows >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)
