"""Node table storage and inference for tree ensembles.

Every tree model is stored as a node table, whether or not this library trained it. Node 1 is a
tree's root. A row goes from node n to 2n if its value for the node's feature is at most the
threshold, or is missing and ``missing_left`` is set, and otherwise to 2n + 1. A node without a
feature is a leaf. The prediction is the sum of the leaves reached; an absent node counts as 0.

A node table may have an optional ``categories`` column. A node that lists categories is a
categorical split: listed values take the opposite branch from missing values, and all other values
take the same branch as missing values.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.functions.numeric import quoted
from yieldcast.session import BroadcastValue, checkpointed
from yieldcast.sources.schemas import SCHEMAS, to_ddl, numeric_columns

T = TypeVar("T")

NODE_COLUMNS = [
    "tree_no",
    "node_no",
    "feature",
    "threshold",
    "missing_left",
    "leaf_value",
]
CATEGORIES_COLUMN = "categories"

# Maximum number of nodes broadcast at once (about 160 MB). Larger models take multiple passes.
MAX_NODES = 4_000_000

# Traversals (rows times trees) per batch, sized to keep the working arrays in the CPU cache.
_TRAVERSALS_PER_BATCH = 32_768

# For each group of this many trees, per-feature lookup tables replace traversal of the top levels.
_TREES_PER_GROUP = 128
_LOOKUP_DEPTH = 4
# Memory budget for all lookup tables in a pass. Groups that don't fit are traversed from the roots.
_MAX_LOOKUP_BYTES = 96 * 2**20


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree model as a table of ``NODE_COLUMNS``. Size depends on its settings and categories."""

    nodes: pd.DataFrame

    @classmethod
    def average(cls, forests: Sequence[Forest]) -> Forest:
        """Merge ``forests`` into a single forest that predicts their mean."""
        nodes = pd.concat(
            [forest.nodes.assign(member=i) for i, forest in enumerate(forests)]
        )
        nodes["tree_no"] = nodes.groupby(["member", "tree_no"]).ngroup().to_numpy()
        nodes["leaf_value"] /= len(forests)
        return cls(nodes.drop(columns="member").reset_index(drop=True))

    @property
    def features(self) -> list[str]:
        return sorted(self.nodes["feature"].dropna().unique())

    @property
    def checksum(self) -> int:
        """A hash of the nodes' ``NODE_COLUMNS``, for detecting model changes."""
        return int(
            pd.util.hash_pandas_object(self.nodes[NODE_COLUMNS], index=False).sum()
        )

    def predict(self, df: DataFrame, where: str = "true") -> Column:
        """Return predictions for rows matching ``where``, and null for all other rows."""
        return self.predict_chosen(
            [self], f"IF({where}, 0, NULL)", numeric_inputs(df, self.features)
        )

    @staticmethod
    def predict_chosen(
        forests: Sequence[Forest], choice: str, inputs: Mapping[str, Column]
    ) -> Column:
        """Predict each row with ``forests[choice]``, or null if no forest matches.

        Only features used by the trees are sent from the JVM to Python. Features absent from
        ``inputs`` are treated as missing.
        """
        names = sorted(
            {name for forest in forests for name in forest.features if name in inputs}
        )
        if sum(len(forest.nodes) for forest in forests) > MAX_NODES:
            raise DataError(f"at most {MAX_NODES:,} nodes can be applied in one pass")
        make_predictor = partial(
            _ForestPredictor, names=names, room=_MAX_LOOKUP_BYTES // len(forests)
        )
        broadcast_predictors = BroadcastValue(
            SparkSession.active(), [make_predictor(forest.nodes) for forest in forests]
        )

        @F.arrow_udf("double")
        def walk_trees(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            predictors = broadcast_predictors()
            for arrays in batches:
                model_nos, *columns = (
                    array.to_numpy(zero_copy_only=False) for array in arrays
                )
                values = np.column_stack(columns)
                predictions = np.full(len(model_nos), np.nan)
                for i, predictor in enumerate(predictors):
                    predictions[model_nos == i] = predictor(values[model_nos == i])
                yield pa.array(predictions, mask=np.isnan(predictions))

        null_feature = F.lit(None).cast("double")
        return walk_trees(
            F.expr(choice), *(inputs[name] for name in names), null_feature
        )


def numeric_inputs(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Return the numeric columns of ``df`` listed in ``names``, cast to double."""
    numeric_cols = set(numeric_columns(df))
    return {
        name: F.expr(f"double({quoted(name)})")
        for name in names
        if name in numeric_cols
    }


class _TreeGroupLookup(NamedTuple):
    """QuickScorer lookup tables for a tree group's top levels (Lucchese et al., SIGIR 2015).

    ``ends`` holds each tree's exit nodes at level ``depth``, from left to right. ``lookups`` maps
    each feature to its upper bin edges and a bitmask per bin and tree. An exit node's bit is set
    unless the node is in the right subtree of a split that sends the bin left. A row reaches the
    rightmost exit node whose bit is set for every feature.
    """

    depth: int
    ends: np.ndarray
    lookups: Mapping[int, tuple[np.ndarray, np.ndarray]]


class _ForestPredictor:
    """A forest stored as flat arrays for vectorized traversal over a batch of rows."""

    def __init__(
        self, nodes: pd.DataFrame, names: Sequence[str], room: int = _MAX_LOOKUP_BYTES
    ):
        tree_no = nodes["tree_no"].to_numpy()
        node_no = nodes["node_no"].to_numpy()
        is_leaf = nodes["feature"].isna().to_numpy()
        node_keys = pd.MultiIndex.from_arrays([tree_no, node_no])
        # Leaves point to themselves. Absent nodes map to index -1, a sentinel leaf with value 0.
        children = [
            np.where(
                is_leaf,
                np.arange(len(nodes)),
                node_keys.get_indexer(pd.MultiIndex.from_arrays(child)),
            )
            for child in ([tree_no, 2 * node_no], [tree_no, 2 * node_no + 1])
        ]
        self.children = np.append(np.column_stack(children), [-1, -1])
        self.roots = np.flatnonzero(node_no == 1)
        self.depth = int(node_no.max(initial=1)).bit_length() - 1
        self.threshold = np.append(nodes["threshold"].to_numpy(float), 0)
        self.value = np.append(
            np.where(is_leaf, nodes["leaf_value"].to_numpy(float), 0), 0
        )
        # Each row holds its features twice. In the second copy, missing values are -inf to go left.
        column = pd.Index(names).get_indexer(nodes["feature"]) % (len(names) + 1)
        self.column = np.append(
            column + nodes["missing_left"].to_numpy(bool) * (len(names) + 1), 0
        )
        # A categorical split sends all values one way, except for these (node, category) pairs.
        categories = (
            nodes.reindex(columns=[CATEGORIES_COLUMN])[CATEGORIES_COLUMN]
            .reset_index(drop=True)
            .dropna()
        )
        default_left = nodes["missing_left"].to_numpy(bool)[categories.index]
        self.threshold[categories.index] = np.where(default_left, np.inf, -np.inf)
        categories = categories.explode()
        self.exceptions = pd.Index(
            categories.index.to_numpy() + 1j * categories.to_numpy(float)
        )
        self.groups = []
        for start in range(0, len(self.roots), _TREES_PER_GROUP):
            roots = self.roots[start : start + _TREES_PER_GROUP, None]
            self.groups.append(self._group(roots, len(names) + 1, room))
            room -= sum(masks.nbytes for _, masks in self.groups[-1].lookups.values())

    def _group(self, roots: np.ndarray, n_columns: int, room: int) -> _TreeGroupLookup:
        depth = min(self.depth, _LOOKUP_DEPTH)
        exit_nodes = roots
        splits = [np.zeros((3, 0), int)]
        for level in range(depth):
            trees, positions = np.nonzero(self.children[2 * exit_nodes] != exit_nodes)
            subtree_width = 2 ** (depth - level - 1)
            right_masks = (2**subtree_width - 1) << (2 * positions + 1) * subtree_width
            splits.append([trees, exit_nodes[trees, positions], right_masks])
            exit_nodes = self.children.reshape(-1, 2)[exit_nodes].reshape(
                len(roots), -1
            )
        splits, lookups = np.hstack(splits), {}
        features = self.column[splits[1]] % n_columns
        category_pairs = self.exceptions.to_numpy(complex)
        category_pairs = category_pairs[np.isin(category_pairs.real, splits[1])]
        for feature in np.unique(features):
            trees, node_indices, right_masks = splits[:, features == feature]
            pairs = category_pairs[np.isin(category_pairs.real, node_indices)]
            # Each category gets its own bin, as does NaN (missing), which sorts last.
            extra_edges = [
                pairs.imag,
                np.nextafter(pairs.imag, -np.inf),
                [np.inf, np.nan],
            ]
            edges = np.unique(
                np.concatenate([self.threshold[node_indices], *extra_edges])
            )
            room -= 2 * len(edges) * len(roots)
            if room < 0:
                return _TreeGroupLookup(0, roots, {})
            masks = np.full(
                (len(roots), len(edges)), 2 ** exit_nodes.shape[1] - 1, np.uint16
            )
            starts, stops = pairs.real.searchsorted([node_indices, node_indices + 1])
            for tree, node, right_mask, *bounds in zip(
                trees, node_indices, right_masks, starts, stops, strict=True
            ):
                missing = -np.inf if self.column[node] >= n_columns else np.nan
                goes_left = np.append(edges[:-1], missing) <= self.threshold[node]
                goes_left[edges.searchsorted(pairs.imag[slice(*bounds)])] ^= True
                masks[tree] &= ~(goes_left * np.uint16(right_mask))
            lookups[feature] = edges, masks.T.copy()
        return (
            _TreeGroupLookup(depth, exit_nodes, lookups)
            if lookups
            else _TreeGroupLookup(0, roots, {})
        )

    def __call__(self, values: np.ndarray) -> np.ndarray:
        feature_matrix = np.hstack(
            [values, np.where(np.isnan(values), -np.inf, values)]
        )
        lookup_features = {
            feature for group in self.groups for feature in group.lookups
        }
        uniques = {
            i: np.unique(values[:, i], return_inverse=True) for i in lookup_features
        }
        totals = np.zeros(len(values))
        for depth, exit_nodes, lookups in self.groups:
            binned_features = [
                (masks, edges.searchsorted(uniques[i][0]).take(uniques[i][1]))
                for i, (edges, masks) in lookups.items()
            ]
            # An integer's highest set bit is its float64 exponent minus the bias of 1023.
            offsets = np.arange(0, exit_nodes.size, exit_nodes.shape[1]) - 1023
            exit_table = (
                exit_nodes.ravel()
                if depth < self.depth
                else self.value.take(exit_nodes.ravel())
            )
            batch_size = _TRAVERSALS_PER_BATCH // len(exit_nodes)
            for start in range(0, len(values), batch_size):
                rows, outputs = slice(start, start + batch_size), exit_table[None, :]
                if binned_features:
                    exit_masks = reduce(
                        operator.iand,
                        (masks.take(bins[rows], 0) for masks, bins in binned_features),
                    )
                    positions = exit_masks.astype(float).view(np.int64)
                    positions >>= 52
                    positions += offsets
                    outputs = exit_table.take(positions, mode="wrap")
                if depth < self.depth:
                    outputs = self._walk(
                        feature_matrix[rows], outputs, self.depth - depth
                    )
                totals[rows] += outputs.sum(axis=1)
        return totals

    def _walk(
        self, batch: np.ndarray, node_indices: np.ndarray, n_levels: int
    ) -> np.ndarray:
        # Wrap mode maps index -1 to the last element and is twice as fast as bounds checking.
        take = partial(np.take, mode="wrap")
        row_starts = np.arange(0, batch.size, batch.shape[1])[:, None]
        for _ in range(n_levels):
            values = take(batch, row_starts + take(self.column, node_indices))
            goes_left = values <= take(self.threshold, node_indices)
            if len(self.exceptions):
                pairs = node_indices + 1j * np.where(np.isfinite(values), values, -1)
                goes_left ^= (
                    self.exceptions.get_indexer(pairs.ravel()).reshape(pairs.shape) >= 0
                )
            node_indices = take(self.children, 2 * node_indices + ~goes_left)
        return take(self.value, node_indices)


def _n_slices(n_nodes: int) -> int:
    """Return the slice count, targeting half of ``MAX_NODES`` each because tree sizes vary."""
    return 1 if n_nodes <= MAX_NODES else math.ceil(2 * n_nodes / MAX_NODES)


def slice_forests(forests: Sequence[Forest]) -> Iterator[list[Forest]]:
    """Yield subsets of each forest's trees. A forest's prediction is the sum over its slices."""
    n_slices = _n_slices(sum(len(forest.nodes) for forest in forests))
    for i in range(n_slices):
        yield [
            Forest(forest.nodes[forest.nodes["tree_no"] % n_slices == i])
            for forest in forests
        ]


def load_slices(
    nodes: DataFrame,
    model_name: str,
    model_type: str,
    model_nos: Sequence[int] | None = None,
) -> Iterator[dict[int, Forest]]:
    """Load the models for a target and type one slice at a time, keyed by model number."""
    models_df = nodes.where(
        (F.col("model_name") == model_name) & (F.col("model_type") == model_type)
    )
    if model_nos is not None:
        models_df = models_df.where(F.col("model_no").isin(list(model_nos)))
    node_counts = dict(models_df.groupBy("model_no").count().collect())
    if not node_counts:
        raise DataError(f"there is no such {model_type} model of {model_name}")
    n_slices = _n_slices(sum(node_counts.values()))
    for slice_no in range(n_slices):
        slice_df = models_df.where(F.pmod("tree_no", n_slices) == slice_no).drop(
            "model_name", "model_type"
        )
        slice_pdf = slice_df.toArrow().to_pandas().sort_values(["tree_no", "node_no"])
        node_model_nos = slice_pdf.pop("model_no")
        yield {i: Forest(slice_pdf[node_model_nos == i]) for i in sorted(node_counts)}


class ModelSlices(Generic[T]):
    """A reusable iterable of slices. A single slice is cached; several are reloaded each time."""

    def __init__(self, load: Callable[[], Iterable[T]]):
        first_slices = list(islice(load(), 2))
        self._load = load if len(first_slices) > 1 else lambda: first_slices

    def __iter__(self) -> Iterator[T]:
        return iter(self._load())


def with_summed_predictions(
    df: DataFrame,
    output_col: str,
    slices: Iterable[T],
    predict: Callable[[T, DataFrame], Column],
    add: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add ``output_col`` with the sum of the predictions from all ``slices``.

    Each slice is applied in a separate pass, so executors hold only one slice at a time.
    """
    for i, model_slice in enumerate(slices):
        df = checkpointed(df) if i else df
        prediction = predict(model_slice, df)
        df = df.withColumn("_sum", add(F.col("_sum"), prediction) if i else prediction)
    return df.withColumn(output_col, F.col("_sum")).drop("_sum")


def load_forests(
    nodes: DataFrame,
    model_name: str,
    model_type: str,
    model_nos: Sequence[int] | None = None,
) -> dict[int, Forest]:
    """Load models small enough to apply in one pass. Use ``load_slices`` for larger ones."""
    return get_single_slice(load_slices(nodes, model_name, model_type, model_nos))


def get_single_slice(slices: Iterator[T]) -> T:
    first_slice = next(slices)
    if next(slices, None):
        raise DataError(f"at most {MAX_NODES:,} nodes can be applied in one pass")
    return first_slice


def split_counts(nodes: DataFrame) -> DataFrame:
    """Count splits per model and feature, covering every feature used in the model's ensemble."""
    ensemble_keys = ["model_name", "model_type"]
    model_keys = [*ensemble_keys, "model_no"]
    counts_df = nodes.groupBy(*model_keys, "feature").agg(
        F.count("feature").alias("n_splits")
    )
    used_features_df = (
        counts_df.where("n_splits > 0").select(*ensemble_keys, "feature").distinct()
    )
    model_features_df = (
        counts_df.select(model_keys).distinct().join(used_features_df, ensemble_keys)
    )
    df = model_features_df.join(counts_df, [*model_keys, "feature"], "left").fillna(
        0, "n_splits"
    )
    model_window = Window.partitionBy(model_keys)
    df = df.withColumns(
        {
            "split_share": F.col("n_splits")
            / F.greatest(F.sum("n_splits").over(model_window), F.lit(1)),
            "split_rank": F.row_number().over(
                model_window.orderBy(F.desc("n_splits"), "feature")
            ),
        }
    )
    feature_window = Window.partitionBy(*ensemble_keys, "feature")
    return df.withColumn("mean_share", F.avg("split_share").over(feature_window))


def build_node_table(
    spark: SparkSession, forests: Sequence[Forest], model_name: str, model_type: str
) -> DataFrame:
    """Build the node table for ``forests``, numbering the models from 0."""
    model_pdfs = [
        forest.nodes.assign(model_name=model_name, model_type=model_type, model_no=i)
        for i, forest in enumerate(forests)
    ]
    nodes = pd.concat(model_pdfs)
    schema = SCHEMAS["model_trees"] | (
        {CATEGORIES_COLUMN: "array<long>"} if CATEGORIES_COLUMN in nodes else {}
    )
    table = pa.Table.from_pandas(nodes[list(schema)], preserve_index=False)
    return spark.createDataFrame(table, to_ddl(schema)).coalesce(_n_slices(len(nodes)))
