"""Gradient-boosted trees, each fitted to the residuals of the previous trees.

Spark ML's booster applies no shrinkage to its first tree and cannot resume training. This module
implements its own loop, which starts from the mean label, shrinks every tree and stops early.

Spark ML fits the trees for tables of up to twice ``rows_per_task`` rows. It re-bins all rows for
every tree, so larger tables use ``models.binned``, which takes the same settings but bins once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.functions.numeric import double, quoted
from yieldcast.models.base import (
    FitResult,
    FitRequest,
    Trainer,
    Tree,
    find_early_stopping_rounds,
)
from yieldcast.models.binned import boost
from yieldcast.models.forest import CATEGORIES_COLUMN, NODE_COLUMNS, Forest
from yieldcast.operators.encoding import most_frequent_codes, unordered_columns
from yieldcast.operators.folds import Split
from yieldcast.session import checkpointed, run_concurrently, create_small_dataframe
from yieldcast.settings import setting
from yieldcast.sources.schemas import require_columns

# Replaces missing values during training. It is below any real value, so it always goes left.
_MISSING_SENTINEL = -1e30

_ROUNDS_PER_CHECKPOINT = 6

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)")


@setting
class Boosting:
    """Hyperparameters for gradient-boosted regression trees.

    The defaults use a high learning rate, so training stops early after a few dozen trees.
    ``PRESETS`` use low learning rates.

    Attributes:
        learning_rate: Shrinkage applied to each tree.
        max_depth: Maximum number of splits from the root to a leaf.
        min_leaf_rows: Minimum number of training rows per leaf.
        row_fraction: Fraction of rows sampled for each tree.
        feature_fraction: Fraction of features sampled for each split.
        round_limit: Maximum number of trees.
        patience: Stop after this many trees without an improvement in validation error.
        max_bins: Maximum number of bins per feature.
        max_categories: Maximum number of categories per feature that Spark ML splits natively. If
            there are more, each tree can also split all of them by their mean training residual.
        rows_per_task: Target number of rows per partition during training.
        seed: Random seed for all sampling.
    """

    learning_rate: float = 0.5
    max_depth: int = 4
    min_leaf_rows: int = 20
    row_fraction: float = 0.8
    feature_fraction: float = 1.0
    round_limit: int = 1_000
    patience: int = 3
    max_bins: int = 64
    max_categories: int = 1_000
    rows_per_task: int = 100_000
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.round_limit, self.patience) < 1:
            raise ValueError("the round limit and the patience must be at least 1")

    def trainer(self, split: Split, columns: Sequence[str], target: str) -> Trainer:
        """Build a trainer on the labelled rows, checkpointed in evenly sized, sorted partitions.

        Spark ML samples split candidates by row position, so a seeded fit needs this fixed layout
        to be reproducible across clusters.
        """
        require_columns(split.rows, [*columns, target], "the training table")
        columns = list(dict.fromkeys(columns))
        feature_cols = [
            F.col(quoted(name)).alias(f"x{i}") for i, name in enumerate(columns)
        ]
        label = F.col(quoted(target)).cast("double").alias("label")
        labelled_df = split.rows.select(
            "row_id", "segment", label, *feature_cols
        ).dropna(subset="label")
        n_tasks = max(2, math.ceil(labelled_df.count() / self.rows_per_task))
        partitioned_df = labelled_df.repartition(n_tasks, "row_id")
        sorted_df = checkpointed(
            partitioned_df.sortWithinPartitions("segment", "row_id")
        )
        agg_exprs = [
            "count(*) n",
            "avg(label) mean",
            "var_pop(label) variance",
            "min(row_id) first",
        ]
        segments = sorted(
            sorted_df.groupBy("segment").agg(*map(F.expr, agg_exprs)).collect()
        )
        if n_tasks > 2:
            unordered = unordered_columns(split.rows)
            return BinnedTrainer(
                sorted_df, {name: name in unordered for name in columns}, segments
            )
        # Fetch one extra category to detect features that exceed the limit.
        categories = {
            name: most_frequent_codes(sorted_df, f"x{i}", self.max_categories + 1)
            for i, name in enumerate(columns)
            if name in unordered_columns(split.rows)
        }
        return BoostingTrainer(
            sorted_df, columns, segments, categories, self.max_categories
        )


_BASE_PRESET = Boosting(
    learning_rate=0.01, round_limit=10_000, patience=500, max_bins=256
)

# Tuned hyperparameters for the three base generation models and the sensor imputers.
PRESETS = {
    "depth10": replace(
        _BASE_PRESET,
        max_depth=10,
        min_leaf_rows=17,
        row_fraction=0.553,
        feature_fraction=0.692,
    ),
    "depth8": replace(
        _BASE_PRESET,
        learning_rate=0.02,
        max_depth=8,
        min_leaf_rows=5,
        row_fraction=0.539,
        feature_fraction=0.985,
    ),
    "depth6": replace(_BASE_PRESET, max_depth=6, min_leaf_rows=1, seed=16888),
    "imputer": replace(
        _BASE_PRESET,
        max_depth=6,
        row_fraction=0.7,
        feature_fraction=0.8,
        round_limit=2500,
    ),
}


class _CategoryOrder(NamedTuple):
    """A feature's categories sorted by mean residual, and the position of the best split."""

    codes: list[int | None]
    best_cut: int


class _BoostingRound(NamedTuple):
    tree: RandomForestRegressionModel
    orders: Mapping[str, _CategoryOrder]
    train_rmse: float
    val_rmse: float | None


class BinnedTrainer:
    """Fits models in batches on a large table. ``columns`` flags the categorical features."""

    def __init__(
        self, table: DataFrame, columns: Mapping[str, bool], segments: Sequence[Row]
    ):
        self._table = table
        self._columns = columns
        self._segments = segments
        self._bins = {}

    def fit(self, requests: Sequence[FitRequest]) -> list[FitResult]:
        requests = [
            r._replace(features=list(dict.fromkeys(r.features))) for r in requests
        ]
        label_stats = [
            _label_stats(self._segments, request.fold.train) for request in requests
        ]
        if not all(n_train for n_train, _, _ in label_stats):
            raise DataError("a fold has no labelled row to train on")
        n_rows = sum(segment.n for segment in self._segments)
        trees = boost(
            self._table, self._columns, n_rows, requests, label_stats, self._bins
        )
        return list(map(partial(_build_best_fit, self._segments), requests, trees))

    def score(self, requests: Sequence[FitRequest]) -> list[float]:
        return [fit.val_rmse for fit in self.fit(requests)]


class BoostingTrainer:
    """Fits models concurrently on one table, overlapping their stages to keep executors busy.

    ``segments`` holds the count, mean and variance of each segment's labels. ``categories`` holds
    up to ``max_categories + 1`` codes per categorical feature, in descending order of frequency.
    """

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str],
        segments: Sequence[Row],
        categories: Mapping[str, Sequence[int]],
        max_categories: int,
    ):
        self._table = table
        self._columns = list(columns)
        self._segments = segments
        self._categories = categories
        self._max_categories = max_categories

    def fit(self, requests: Sequence[FitRequest]) -> list[FitResult]:
        return run_concurrently(
            self._table.sparkSession, [partial(self._fit, r) for r in requests]
        )

    def score(self, requests: Sequence[FitRequest]) -> list[float]:
        return run_concurrently(
            self._table.sparkSession, [partial(self._score, r) for r in requests]
        )

    def _score(self, request: FitRequest) -> float:
        return min(result.val_rmse for result in self._rounds(request))

    def _fit(self, request: FitRequest) -> FitResult:
        features = request.features
        codes = self._codes(request)
        feature_indices = [
            *range(len(features)),
            *map(features.index, [*self._ranked(request)] * 2),
        ]
        trees = []
        with closing(self._rounds(request)) as rounds:
            for tree, orders, *errors in rounds:
                gains = np.bincount(feature_indices, tree.featureImportances.toArray())
                trees.append(
                    Tree(
                        [*_parse_tree_nodes(tree, features, codes, orders)],
                        gains,
                        *errors,
                    )
                )
        return _build_best_fit(self._segments, request, trees)

    def _rounds(self, request: FitRequest) -> Iterator[_BoostingRound]:
        """Yield each round's tree and RMSEs until early stopping or the round limit."""
        settings, fold, _ = request
        if not _label_stats(self._segments, fold.train)[0]:
            raise DataError("a fold has no labelled row to train on")
        is_train, is_val = (
            F.col("segment").isin(*ids) for ids in (fold.train, fold.val)
        )
        rmse_exprs = [
            F.sqrt(F.avg(F.when(mask, F.col("label") ** 2)))
            for mask in (is_train, is_val)
        ]
        # Always include one row so that the training sample is never empty.
        first_row_id = min(s.first for s in self._segments if s.segment in fold.train)
        df, val_curve = self._residuals(request).where(is_train | is_val), []
        regressor = _build_tree_regressor(settings, self._codes(request))
        residual = F.expr(
            f"label - {double(settings.learning_rate)} * prediction AS label"
        )
        ranked_cols = self._ranked(request)
        try:
            for round_no in range(1, settings.round_limit + 1):
                uniform_sql = f"pmod(xxhash64({settings.seed}, {round_no}, row_id), 1000000) / 1000000"
                is_sampled = F.expr(
                    f"{uniform_sql} < {settings.row_fraction} OR row_id = {first_row_id}"
                )
                orders = {
                    name: _order_categories(df.where(is_train), column)
                    for name, column in ranked_cols.items()
                }
                encoded_df = _with_category_ranks(
                    df, {ranked_cols[name]: order for name, order in orders.items()}
                )
                tree = regressor.setSeed(settings.seed * 2**20 + round_no).fit(
                    encoded_df.where(is_train & is_sampled)
                )
                previous_df, df = df, tree.transform(encoded_df)
                df = df.select(
                    "row_id", "segment", "features", residual, *ranked_cols.values()
                )
                df = (
                    df.persist()
                    if round_no % _ROUNDS_PER_CHECKPOINT
                    else checkpointed(df)
                )
                result = _BoostingRound(tree, orders, *df.agg(*rmse_exprs).collect()[0])
                previous_df.unpersist()
                yield result
                val_curve += [] if result.val_rmse is None else [result.val_rmse]
                best_round, last_round = find_early_stopping_rounds(
                    val_curve, settings.patience
                )
                if last_round - best_round >= settings.patience:
                    break
        finally:
            df.unpersist()

    def _codes(self, request: FitRequest) -> dict[str, Sequence[int]]:
        """Return the codes that Spark ML splits natively. It requires fewer categories than rows."""
        limit = int(
            _label_stats(self._segments, request.fold.train)[0]
            * request.learner.row_fraction
            / 2
        )
        limit = min(limit, self._max_categories)
        return {
            name: codes[:limit]
            for name, codes in self._categories.items()
            if name in request.features
        }

    def _ranked(self, request: FitRequest) -> dict[str, str]:
        """Map each feature with more categories than ``_codes`` covers to its column name."""
        return {
            name: f"x{self._columns.index(name)}"
            for name, codes in self._codes(request).items()
            if len(codes) < len(self._categories[name])
        }

    def _residuals(self, request: FitRequest) -> DataFrame:
        """Assemble the feature vectors and subtract the training mean from the labels.

        Categories outside ``_codes`` are encoded as 0. Each ``_ranked`` feature gets two extra
        slots at the end of the vector, for ``_with_category_ranks`` to fill.
        """
        feature_exprs = []
        nominal = []
        codes = self._codes(request)
        for feature_idx, name in enumerate(request.features):
            column = f"x{self._columns.index(name)}"
            if codes.get(name):
                codes_sql = f"array({', '.join(map(str, codes[name]))})"
                feature_exprs.append(
                    f"coalesce(array_position({codes_sql}, {column}), 0D)"
                )
                nominal.append({"idx": feature_idx, "num_vals": len(codes[name]) + 1})
            else:
                feature_exprs.append(f"coalesce({column}, {double(_MISSING_SENTINEL)})")
        ranked_cols = self._ranked(request).values()
        feature_exprs += ["0D"] * 2 * len(ranked_cols)
        attributes = {
            "num_attrs": len(feature_exprs),
            "attrs": {"nominal": nominal} if nominal else {},
        }
        vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
        return self._table.select(
            "row_id",
            "segment",
            vector.alias("features", metadata={"ml_attr": attributes}),
            (
                F.col("label") - _label_stats(self._segments, request.fold.train)[1]
            ).alias("label"),
            *ranked_cols,
        )


def _label_stats(
    segments: Iterable[Row], own: Sequence[int]
) -> tuple[int, float | None, float | None]:
    """Return the label count, mean and population standard deviation of the segments in ``own``."""
    selected = [s for s in segments if s.segment in own]
    n = sum(s.n for s in selected)
    if not n:
        return 0, None, None
    mean = sum(s.n * s.mean for s in selected) / n
    return (
        n,
        mean,
        math.sqrt(sum(s.n * (s.variance + (s.mean - mean) ** 2) for s in selected) / n),
    )


def _build_best_fit(
    segments: Sequence[Row], request: FitRequest, trees: Sequence[Tree]
) -> FitResult:
    """Build a result with the model truncated at the best round and the full learning curves."""
    settings, fold, features = request
    n_train, mean, label_std = _label_stats(segments, fold.train)
    train_curve = [tree.train_rmse for tree in trees]
    val_curve = [tree.val_rmse for tree in trees if tree.val_rmse is not None]
    best_round = val_curve.index(min(val_curve)) + 1 if val_curve else len(train_curve)

    nodes = [
        (tree_no, *node)
        for tree_no, tree in enumerate(trees[:best_round])
        for node in tree.nodes
    ]
    nodes = pd.DataFrame(nodes, columns=[*NODE_COLUMNS, CATEGORIES_COLUMN])
    # The stored model has no intercept, so add the mean to the leaves of the first tree.
    intercept = mean * (nodes["feature"].isna() & (nodes["tree_no"] == 0))
    nodes = nodes.assign(
        leaf_value=intercept + settings.learning_rate * nodes["leaf_value"]
    )
    # Attribute each round's MSE reduction to the features in proportion to their gain in its tree.
    mse_reductions = -np.diff(np.square([label_std, *train_curve[:best_round]])).clip(
        max=0
    )
    importances = mse_reductions @ np.array([tree.gains for tree in trees[:best_round]])
    return FitResult(
        model=Forest(nodes),
        n_train=n_train,
        n_val=_label_stats(segments, fold.val)[0],
        label_std=label_std,
        train_rmse=train_curve[best_round - 1],
        val_rmse=val_curve[best_round - 1] if val_curve else None,
        best_round=best_round,
        train_curve=train_curve,
        val_curve=val_curve,
        gain_shares=dict(
            zip(
                features, (importances / (importances.sum() or 1)).tolist(), strict=True
            )
        ),
    )


def _order_categories(rows: DataFrame, column: str) -> _CategoryOrder:
    """Sort a column's categories, including null, by mean residual and find the best split.

    The optimal partition of the categories is a single split point in this order. Means are
    compared in single precision so that summation order does not break ties.
    """
    stat_rows = (
        rows.groupBy(column).agg(F.avg("label").cast("float"), F.count("*")).collect()
    )
    stats = {None: (0.0, 0)} | {code: (mean, n) for code, mean, n in stat_rows}
    codes = sorted(stats, key=lambda code: (stats[code][0], code is not None, code))
    means, counts = np.array([stats[code] for code in codes]).T
    n_left = counts.cumsum()
    left_sums = (counts * (means - np.average(means, weights=counts))).cumsum()
    gains = left_sums**2 / np.maximum(n_left * (counts.sum() - n_left), 1)
    return _CategoryOrder(codes, int(gains.argmax()) + 1)


def _with_category_ranks(
    rows: DataFrame, orders: Mapping[str, _CategoryOrder]
) -> DataFrame:
    """Fill the trailing vector slots with category ranks and best-split indicators.

    The indicators are needed because Spark ML tries only some thresholds on a rank and could miss
    the best one. Unseen categories get the same rank as null.
    """
    if not orders:
        return rows
    metadata = rows.schema["features"].metadata
    ranks = []
    indicators = []
    for column, (codes, best_cut) in orders.items():
        schema = (
            f"{column}_rank int, {column} {rows.schema[column].dataType.simpleString()}"
        )
        lookup_df = create_small_dataframe(rows.sparkSession, enumerate(codes), schema)
        rows = rows.join(F.broadcast(lookup_df), column, "left")
        ranks.append(F.expr(f"double(coalesce({column}_rank, {codes.index(None)}))"))
        indicators.append((ranks[-1] >= best_cut).cast("double"))
    n_base_features = metadata["ml_attr"]["num_attrs"] - 2 * len(orders)
    base_features = F.slice(vector_to_array("features"), 1, n_base_features)
    vector = array_to_vector(F.concat(base_features, F.array(*ranks, *indicators)))
    return rows.withColumn("features", vector).withMetadata("features", metadata)


def _build_tree_regressor(
    settings: Boosting, codes: Mapping[str, Sequence[int]]
) -> RandomForestRegressor:
    """Build a single-tree forest, which unlike a decision tree can sample features per split."""
    return RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        maxBins=max(
            [settings.max_bins, *(len(categories) + 1 for categories in codes.values())]
        ),
    )


def _parse_tree_nodes(
    tree: RandomForestRegressionModel,
    features: Sequence[str],
    codes: Mapping[str, Sequence[int]],
    orders: Mapping[str, _CategoryOrder],
) -> Iterator[tuple]:
    """Parse a tree's nodes from ``toDebugString``, the only place PySpark exposes them.

    Nodes are listed depth first, left branch before right. Splits on the ranks in ``orders`` are
    converted to category lists, so the stored tree does not need the ranks.
    """
    stack = [1]
    for line in map(str.strip, tree.toDebugString.splitlines()):
        if line.startswith("Predict: "):
            yield stack.pop(), None, 0.0, True, float(
                line.removeprefix("Predict: ")
            ), None
        elif split := _SPLIT_PATTERN.fullmatch(line):
            node_no = stack.pop()
            feature = [*features, *orders, *orders][int(split[1])]
            stack += [2 * node_no + 1, 2 * node_no]
            if int(split[1]) >= len(features):
                sorted_codes, split_idx = orders[feature]
                if int(split[1]) < len(features) + len(orders):
                    split_idx = math.floor(float(split[2])) + 1
                left, right = sorted_codes[:split_idx], sorted_codes[split_idx:]
                yield node_no, feature, 0.0, None in left, 0.0, (
                    right if None in left else left
                )
            elif split[2]:
                yield node_no, feature, float(split[2]), True, 0.0, None
            else:
                left = set(map(float, split[3].split(",")))
                indexed_codes = enumerate(codes[feature], 1)
                non_default_codes = [
                    code for i, code in indexed_codes if (i in left) != (0 in left)
                ]
                yield node_no, feature, 0.0, 0 in left, 0.0, non_default_codes
