"""Histogram-based gradient boosting for large tables.

Rows are binned once and cached on the executors with each model's residuals. One Spark job per tree
level sums all models' residuals by leaf, feature and bin. Only these histograms are collected to
the driver to choose the splits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce
from operator import add, or_
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from yieldcast.models.base import FitRequest, Tree, find_early_stopping_rounds
from yieldcast.models.blocks import as_blocks, sent_once, settle_worker

# Numeric bins are this many times finer than histogram cells, so split candidates vary per tree.
_FINENESS = 16
# Number of values per column, evenly spaced by rank, sampled to compute the bin edges.
_RANKS = 200_000
_LOWEST_BIN_EDGE = -5e29

_MODELS_PER_PASS = 16
_BLOCKS_PER_TASK = 20
_ROUNDS_PER_CHECKPOINT = 40
# Above this total cell count across all tasks, histograms are merged on the executors.
_MAX_UNMERGED_CELLS = 2_000_000
# Below this many splits per level, evaluating each split against all rows is faster.
_VECTORIZED_SPLIT_THRESHOLD = 32
# Features are aggregated together as long as their joint histogram fits in the CPU cache.
_MAX_JOINT_CELLS = 17_000


class _Bins(NamedTuple):
    """A column's upper bin edges or categories. Bin 0 holds missing values.

    Each tree merges ``width`` adjacent bins into a histogram cell and splits only between cells.
    """

    values: np.ndarray
    width: int
    is_unordered: bool

    @property
    def n_cells(self) -> int:
        return (len(self.values) + self.width - 1) // self.width + 1

    def of(self, values: np.ndarray) -> np.ndarray:
        bin_ids = np.searchsorted(self.values, values) + self.is_unordered
        dtype = np.min_scalar_type(len(self.values) + self.width)
        return np.where(np.isnan(values), 0, bin_ids).astype(dtype)


class _VectorizedLevel(NamedTuple):
    """The splits of one tree level as arrays indexed by leaf, applied in one pass over the rows.

    Each leaf has a split column, either its last left bin or the offset of its category mask in
    ``flags``, and the offset to its right child's leaf ID (0 if the leaf is not split).
    """

    columns: np.ndarray
    lasts: np.ndarray
    starts: np.ndarray
    steps: np.ndarray
    flags: np.ndarray

    def moved(self, leaf_ids: np.ndarray, flat_bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf ID after this level. ``flat_bins`` is in column-major order."""
        gather = partial(np.take, indices=leaf_ids.astype(np.intp), mode="wrap")
        bin_ids = flat_bins.take(
            gather(self.columns * len(leaf_ids)) + np.arange(len(leaf_ids)), mode="wrap"
        )
        goes_right = bin_ids > gather(self.lasts.astype(bin_ids.dtype))
        if len(self.flags) > 1:
            start = gather(self.starts)
            goes_right = np.where(
                start, self.flags.take(start + bin_ids, mode="clip"), goes_right
            )
        return leaf_ids + gather(self.steps.astype(leaf_ids.dtype)) * goes_right


def _level(splits: list[tuple]) -> list[tuple] | _VectorizedLevel:
    """Return a level's splits as a list or in vectorized form, whichever is faster to apply."""
    if len(splits) < _VECTORIZED_SPLIT_THRESHOLD:
        return splits
    columns, thresholds, mask_offsets, leaf_offsets = np.zeros(
        (4, splits[0][0]), np.intp
    )
    flags, n_flags = [[False]], 1
    for new_leaf, leaf, column, rule in splits:
        columns[leaf], leaf_offsets[leaf] = column, new_leaf - leaf
        if isinstance(rule, int):
            thresholds[leaf] = rule
        else:
            mask_offsets[leaf], n_flags = n_flags, n_flags + len(rule)
            flags.append(rule)
    return _VectorizedLevel(
        columns, thresholds, mask_offsets, leaf_offsets, np.concatenate(flags)
    )


class _TreeState(NamedTuple):
    """The state of a model's current tree that is sent to each task.

    A split is ``(n, leaf, column, rule)``, numbered from 1; rows that go right move to leaf n.
    A rule is either the last bin that goes left or a mask of the categories that go right.
    """

    train: tuple[int, ...]
    val: tuple[int, ...]
    n_splits: int
    levels: Sequence[list[tuple] | tuple]

    def leaves(self, bins: Sequence[np.ndarray], row_slice: slice) -> np.ndarray:
        leaf_ids = np.zeros(
            row_slice.stop - row_slice.start, np.min_scalar_type(self.n_splits)
        )
        columns = [bin_ids[row_slice] for bin_ids in bins]
        flat_bins = None
        for level in self.levels:
            if isinstance(level, tuple):
                flat_bins = np.concatenate(columns) if flat_bins is None else flat_bins
                leaf_ids = _VectorizedLevel(*level).moved(leaf_ids, flat_bins)
                continue
            for new_leaf, leaf, column, rule in level:
                if isinstance(rule, int):
                    goes_right = (leaf_ids == leaf) & (columns[column] > rule)
                    leaf_ids += goes_right.view(np.uint8) * leaf_ids.dtype.type(
                        new_leaf - leaf
                    )
                else:
                    rows = np.flatnonzero(leaf_ids == leaf)
                    leaf_ids[rows.compress(rule.take(columns[column].take(rows)))] = (
                        new_leaf
                    )
        return leaf_ids


class _ModelState:
    """Training state for one fit request: its completed trees and the tree being built."""

    def __init__(
        self, request: FitRequest, columns: Mapping[int, _Bins], labels: tuple
    ):
        self.settings, self.fold, self.features = request
        self.columns = columns
        self.trees = []
        self.val_curve = []
        self.is_done = False
        self.random = np.random.default_rng(self.settings.seed % 2**64)
        self.ends = np.cumsum([0, *(bins.n_cells for bins in columns.values())])
        n_train, mean, std = labels
        # Multiples of this unit sum exactly, so summation order cannot affect the splits.
        self.unit = 2.0 ** (math.frexp(n_train * std)[1] - 50)
        self.n_splits = 0
        self.levels = []
        self.changes = np.array([mean])
        self.nodes = None

    @property
    def step(self) -> tuple:
        """The ``_TreeState`` fields as plain tuples, to avoid serializing class code with tasks."""
        levels = [
            tuple(level) if isinstance(level, _VectorizedLevel) else level
            for level in self.levels
        ]
        return tuple(self.fold.train), tuple(self.fold.val), self.n_splits, levels

    def begin_tree(self) -> None:
        self.last = self.nodes and (self.nodes, self.gains / (self.gains.sum() or 1))
        self.n_splits, self.levels, self.nodes, self.gains = (
            0,
            [],
            [],
            np.zeros(len(self.features)),
        )
        self.node_nos, self.means, self.wanted = {0: 1}, {0: 0.0}, {0: None}
        self.lot = int(self.random.integers(2**31)) * 2 + 1
        self.shifts = [
            int(self.random.integers(bins.width)) for bins in self.columns.values()
        ]

    def question(self) -> tuple:
        """Build the ``_compute_histograms`` request for the ``wanted`` leaves."""
        layout = zip(self.columns.items(), self.shifts, strict=True)
        cell_specs = [
            (column, shift, bins.width, bins.n_cells)
            for (column, bins), shift in layout
        ]
        max_hash = min(int(self.settings.row_fraction * 2**32), 2**32 - 1)
        return self.step, [*self.wanted], cell_specs, self.lot, max_hash, self.unit

    def record(self, n_train: int, train: Fraction, n_val: int, val: Fraction) -> None:
        """Record the previous tree with its RMSEs and check the stopping criteria."""
        val_rmse = math.sqrt(val / n_val) if n_val else None
        self.trees.append(Tree(*self.last, math.sqrt(train / n_train), val_rmse))
        self.val_curve += [val_rmse] if n_val else []
        best_round, last_round = find_early_stopping_rounds(
            self.val_curve, self.settings.patience
        )
        if (
            last_round - best_round >= self.settings.patience
            or len(self.trees) == self.settings.round_limit
        ):
            self.is_done, self.wanted = True, {}

    def grow(self, histograms: np.ndarray, depth: int) -> None:
        """Add a tree level, deriving each larger sibling by histogram subtraction."""
        leaves = [*self.wanted]
        siblings = [sibling for sibling in self.wanted.values() if sibling]
        if siblings:
            leaves += [leaf for leaf, _ in siblings]
            histograms = np.vstack(
                [histograms, np.array([parent for _, parent in siblings]) - histograms]
            )
        totals = histograms[:, : self.ends[1]].sum(axis=1).tolist()
        self.means |= zip(leaves, map(_mean, totals), strict=True)
        columns = [*self.columns.items()]
        n_sampled = math.ceil(self.settings.feature_fraction * len(columns))
        is_sampled = (
            self.random.random((len(leaves), len(columns))).argsort(axis=1) < n_sampled
        )
        sorted_histograms, orders = _sort_categorical_cells(
            histograms, self.ends, [bins.is_unordered for _, bins in columns]
        )
        best_splits = _find_best_splits(
            sorted_histograms, self.ends, is_sampled, self.settings.min_leaf_rows
        )
        self.wanted, splits = {}, []
        for new_leaf, (i, feature_idx, split_cell, gain, left) in enumerate(
            best_splits, self.n_splits + 1
        ):
            leaf, (column, bins) = leaves[i], columns[feature_idx]
            if bins.is_unordered:
                rule = np.zeros(bins.n_cells, bool)
                rule[orders[feature_idx][i, split_cell + 1 :]] = True
                rule[
                    histograms[
                        i, self.ends[feature_idx] : self.ends[feature_idx + 1]
                    ].imag
                    == 0
                ] = rule[0]
                node_fields = (
                    0.0,
                    not rule[0],
                    0.0,
                    bins.values[rule[1:] != rule[0]].astype(np.int64),
                )
            else:
                rule = (split_cell + 1) * bins.width - self.shifts[feature_idx] - 1
                node_fields = float(bins.values[rule]), True, 0.0, None
            node_no = self.node_nos[leaf]
            right = totals[i] - left
            splits.append((new_leaf, leaf, column, rule))
            self.nodes.append((node_no, self.features[feature_idx], *node_fields))
            self.gains[feature_idx] += gain
            self.node_nos |= {leaf: 2 * node_no, new_leaf: 2 * node_no + 1}
            self.means |= {leaf: _mean(left), new_leaf: _mean(right)}
            if depth < self.settings.max_depth:
                smaller, larger = (
                    (leaf, new_leaf) if left.imag <= right.imag else (new_leaf, leaf)
                )
                self.wanted[smaller] = larger, histograms[i]
        self.n_splits += len(splits)
        self.levels.append(_level(splits))

    def end_tree(self) -> None:
        values = self.unit * np.array(
            [self.means[leaf] for leaf in range(len(self.means))]
        )
        self.nodes += [
            (node_no, None, 0.0, True, values[leaf], None)
            for leaf, node_no in self.node_nos.items()
        ]
        self.changes = self.settings.learning_rate * values


def boost(
    table: DataFrame,
    columns: Mapping[str, bool],
    n_rows: int,
    requests: Sequence[FitRequest],
    labels: Sequence[tuple[int, float, float]],
    bin_cache: dict[int, list[_Bins]],
) -> list[list[Tree]]:
    """Fit trees for each request until early stopping or its round limit.

    ``table`` has ``row_id``, ``segment``, ``label`` and then the features in ``columns``, which
    flags the categorical ones. Its partitions must be bounded in size and sorted by segment.
    ``labels`` holds the count, mean and standard deviation of each request's training labels.
    ``bin_cache`` stores bins by ``max_bins``, so later calls on the same table can reuse them.
    """
    n_blocks = table.rdd.getNumPartitions()
    cores = table.rdd.context.defaultParallelism
    n_tasks = cores * math.ceil(n_blocks / (cores * _BLOCKS_PER_TASK))
    hashed_df = table.selectExpr("hash(xxhash64(row_id))", *table.columns[1:])
    build_blocks = partial(as_blocks, hashed_df, n_rows=n_rows, n_tasks=n_tasks)
    unordered, trees = [*columns.values()], {}
    samples = build_blocks(
        partial(_sample_feature_values, unordered, max(1, n_rows // _RANKS))
    )
    samples_by_column = samples.flatMap(enumerate).groupByKey(min(len(columns), cores))
    for max_bins in sorted({request.learner.max_bins for request in requests}):
        if max_bins not in bin_cache:
            bin_specs = samples_by_column.map(
                partial(_compute_column_bins, unordered, max_bins)
            ).collectAsMap()
            bin_cache[max_bins] = [
                _Bins(*bin_specs[i], is_unordered)
                for i, is_unordered in enumerate(unordered)
            ]
        bins = bin_cache[max_bins]
        request_ids = [
            i
            for i, request in enumerate(requests)
            if request.learner.max_bins == max_bins
        ]
        # Batch by depth: all residuals in a batch are read once per level of its deepest model.
        request_ids.sort(key=lambda i: requests[i].learner.max_depth)
        for batch in np.array_split(
            request_ids, math.ceil(len(request_ids) / _MODELS_PER_PASS)
        ):
            models = []
            for i in batch.tolist():
                column_indices = map([*columns].index, requests[i].features)
                models.append(
                    _ModelState(
                        requests[i], {j: bins[j] for j in column_indices}, labels[i]
                    )
                )
                trees[i] = models[-1].trees
            blocks = build_blocks(partial(_bin_block, bins, len(models)))
            broadcast = partial(sent_once, blocks.context)
            with broadcast(_update_residuals) as residual_fn, broadcast(
                _compute_histograms
            ) as histogram_fn:
                _boost_together(
                    blocks, dict(enumerate(models)), residual_fn, histogram_fn
                )
    return [trees[i] for i in range(len(requests))]


def _boost_together(
    blocks: RDD,
    models: Mapping[int, _ModelState],
    less_trees: Callable,
    summed: Callable,
) -> None:
    previous_blocks, round_no = blocks, 0
    try:
        while models:
            round_no += 1
            updates = {
                model_id: (model.step, model.changes)
                for model_id, model in models.items()
            }
            previous_blocks, blocks = blocks, blocks.mapPartitions(
                partial(less_trees, updates)
            )
            # Blocks are already serialized. Other storage levels would decompress them in every job.
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if round_no % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            for model in models.values():
                model.begin_tree()
            depth = 0
            while active_models := {
                model_id: model for model_id, model in models.items() if model.wanted
            }:
                depth += 1
                aggregates = _aggregate_level_histograms(blocks, active_models, summed)
                for model_id, model in active_models.items():
                    if depth == 1 and model.last:
                        model.record(*aggregates[model_id, "errors"])
                    if model.is_done or depth > model.settings.max_depth:
                        model.wanted = {}
                    else:
                        model.grow(aggregates[model_id, "cells"], depth)
            previous_blocks.unpersist()
            models = {
                model_id: model
                for model_id, model in models.items()
                if not model.is_done
            }
            for model in models.values():
                model.end_tree()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()


def _aggregate_level_histograms(
    blocks: RDD, models: Mapping[int, _ModelState], summed: Callable
) -> dict[tuple[int, str], np.ndarray]:
    partial_sums = blocks.mapPartitions(
        partial(summed, {model_id: m.question() for model_id, m in models.items()})
    )
    n_cells = sum(len(model.wanted) * model.ends[-1] for model in models.values())
    if n_cells * blocks.getNumPartitions() > _MAX_UNMERGED_CELLS:
        partial_sums = partial_sums.reduceByKey(add, len(models), lambda key: key[0])
    aggregates = {}
    for key, partial_sum in partial_sums.collect():
        aggregates[key] = aggregates.get(key, 0) + partial_sum
    return aggregates


def _sample_feature_values(
    unordered: Sequence[bool], stride: int, columns: list
) -> list[np.ndarray]:
    """Return each feature's distinct categories, or every ``stride``-th sorted value, in a block."""
    start = columns[0][0] % stride
    finite_values = (
        values[np.isfinite(values)].astype(float) for values in columns[3:]
    )
    return [
        np.unique(values) if is_unordered else np.sort(values)[start::stride]
        for values, is_unordered in zip(finite_values, unordered, strict=True)
    ]


def _compute_column_bins(
    unordered: Sequence[bool], max_bins: int, group: tuple
) -> tuple[int, tuple]:
    column, samples = group
    values = np.sort(np.concatenate([*samples]))
    distinct = np.unique(values)
    if unordered[column]:
        return column, (distinct, 1)
    n_coarse = max(max_bins - 2, 1)
    edges = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > (n_fine := n_coarse * _FINENESS):
        edge_indices = distinct.searchsorted(
            values[np.arange(1, n_fine) * len(values) // n_fine]
        )
        edges = edges[np.unique(edge_indices.clip(max=len(edges) - 1))]
    width = math.ceil((len(edges) + 1) / n_coarse)
    # Pad with empty bins after bin 0 so missing values keep their own cell under any shift.
    return column, (np.append([_LOWEST_BIN_EDGE] * width, edges), width)


def _bin_block(
    bins: Sequence[_Bins], n_models: int, columns: list[np.ndarray]
) -> tuple:
    row_hashes, segments, labels, *values = columns
    binned = [
        column_bins.of(column) for column_bins, column in zip(bins, values, strict=True)
    ]
    segment_ids, starts, sizes = (
        array.tolist() for array in np.unique(segments, True, return_counts=True)
    )
    slices = {
        segment: slice(start, start + n)
        for segment, start, n in zip(segment_ids, starts, sizes, strict=True)
    }
    return (
        row_hashes.view(np.uint32),
        slices,
        binned,
        dict.fromkeys(range(n_models), labels),
    )


def _segment_slice(segments: Mapping[int, slice], used: Sequence[int]) -> slice:
    """Return the slice from the first to the last row of the ``used`` segments in a block."""
    slices = [bounds for segment, bounds in segments.items() if segment in used]
    return slice(slices[0].start, slices[-1].stop) if slices else slice(0, 0)


def _update_residuals(
    trees: Mapping[int, tuple[tuple, np.ndarray]], blocks: Iterable
) -> Iterator[tuple]:
    """Yield blocks with each model's latest tree output subtracted from its fold's residuals."""
    settle_worker()
    for row_hashes, segments, bins, residuals in blocks:
        updated = {}
        for model_id, (fields, leaf_values) in trees.items():
            tree = _TreeState(*fields)
            fold_slice = _segment_slice(segments, tree.train + tree.val)
            current = (
                residuals[model_id][fold_slice]
                if len(residuals[model_id]) == len(row_hashes)
                else residuals[model_id]
            )
            updated[model_id] = current - leaf_values.take(
                tree.leaves(bins, fold_slice), mode="wrap"
            )
        yield row_hashes, segments, bins, updated


def _compute_histograms(
    questions: Mapping[int, tuple], blocks: Iterable[tuple]
) -> Iterator[tuple]:
    """Compute each model's histograms over the sampled rows in its requested leaves.

    A cell stores the residual sum in its real part and the row count in its imaginary part.
    Training and validation errors are also returned for trees that have no splits yet.
    """
    settle_worker()
    aggregates, joint_histograms = {}, {}
    for row_hashes, segments, bins, residuals in blocks:
        for model_id, (
            fields,
            target_leaves,
            cell_specs,
            multiplier,
            max_hash,
            unit,
        ) in questions.items():
            tree = _TreeState(*fields)
            offset = _segment_slice(segments, tree.train + tree.val).start
            train_slice = _segment_slice(segments, tree.train)
            if not tree.n_splits:
                compute_sse = partial(
                    _sum_squared_errors, residuals[model_id], offset, segments
                )
                errors = np.array([*compute_sse(tree.train), *compute_sse(tree.val)])
                aggregates[model_id, "errors"] = (
                    aggregates.get((model_id, "errors"), 0) + errors
                )
            is_sampled = row_hashes[train_slice] * np.uint32(multiplier) <= max_hash
            for segment, bounds in segments.items():
                if segment not in tree.train and bounds.start >= train_slice.start:
                    is_sampled[
                        bounds.start
                        - train_slice.start : bounds.stop
                        - train_slice.start
                    ] = False
            rows, leaf_indices = _select_leaf_rows(
                tree.leaves(bins, train_slice), is_sampled, target_leaves
            )
            weights = np.full(len(rows), 1j)
            sampled = residuals[model_id][train_slice.start - offset :].take(
                rows, mode="wrap"
            )
            weights.real = np.rint(np.divide(sampled, unit, out=sampled), out=sampled)
            if model_id not in joint_histograms:
                joint_histograms[model_id] = _allocate_joint_histograms(
                    cell_specs, len(target_leaves)
                )
            for features, histogram in joint_histograms[model_id]:
                flat_indices = leaf_indices.astype(np.min_scalar_type(histogram.size))
                for column, shift, width, n_cells in features:
                    flat_indices *= n_cells
                    flat_indices += (
                        bins[column][train_slice].take(rows, mode="wrap") + shift
                    ) // width
                np.add.at(histogram.reshape(-1), flat_indices.astype(np.intp), weights)
    for model_id, groups in joint_histograms.items():
        aggregates[model_id, "cells"] = np.hstack(
            [
                marginal
                for _, histogram in groups
                for marginal in _marginalize_by_feature(histogram)
            ]
        )
    return iter(aggregates.items())


def _sum_squared_errors(
    residuals: np.ndarray,
    first: int,
    segments: Mapping[int, slice],
    used: Sequence[int],
) -> tuple[int, Fraction]:
    """Return the ``used`` segments' row count and SSE. ``residuals`` starts at row ``first``."""
    slices = [bounds for segment, bounds in segments.items() if segment in used]
    errors = np.concatenate(
        [[], *(residuals[s.start - first : s.stop - first] for s in slices)]
    )
    return len(errors), Fraction(np.square(errors, out=errors).sum())


def _select_leaf_rows(
    leaf_ids: np.ndarray, is_sampled: np.ndarray, wanted: Sequence[int]
) -> tuple:
    """Return the sampled rows in the ``wanted`` leaves and each row's leaf index in ``wanted``."""
    leaf_to_index = np.full(
        max(wanted) + 2, len(wanted), np.min_scalar_type(len(wanted))
    )
    leaf_to_index[wanted] = range(len(wanted))
    if len(wanted) < _VECTORIZED_SPLIT_THRESHOLD:
        in_target_leaf = reduce(or_, (leaf_ids == leaf for leaf in wanted))
    else:
        in_target_leaf = leaf_to_index.take(leaf_ids, mode="clip") < len(wanted)
    rows = np.flatnonzero(in_target_leaf & is_sampled)
    return rows, (
        leaf_to_index.take(leaf_ids.take(rows))
        if len(wanted) > 1
        else np.zeros(len(rows), np.uint8)
    )


def _allocate_joint_histograms(
    cell_specs: Sequence[tuple], n_leaves: int
) -> list[tuple[list, np.ndarray]]:
    """Group adjacent features and allocate a zeroed joint histogram per group, indexed by leaf."""
    groups, size = [], math.inf
    for feature in cell_specs:
        size *= max(feature[-1], 2)
        if size > _MAX_JOINT_CELLS:
            groups.append([])
            size = n_leaves * feature[-1]
        groups[-1].append(feature)
    return [
        (group, np.zeros((n_leaves, *(n for *_, n in group)), complex))
        for group in groups
    ]


def _marginalize_by_feature(table: np.ndarray) -> list[np.ndarray]:
    axes = range(1, table.ndim)
    return [table.sum(tuple(other for other in axes if other != axis)) for axis in axes]


def _sort_categorical_cells(
    histograms: np.ndarray, ends: np.ndarray, unordered: Sequence[bool]
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the histograms with categorical cells sorted by mean residual, and the sort orders.

    The optimal partition of a feature's categories is a single split point in this order.
    """
    sorted_histograms, orders = histograms.copy(), {}
    for feature_idx in np.flatnonzero(unordered).tolist():
        cells = sorted_histograms[:, ends[feature_idx] : ends[feature_idx + 1]]
        orders[feature_idx] = np.argsort(
            cells.real / np.maximum(cells.imag, 1), axis=1, kind="stable"
        )
        cells[:] = np.take_along_axis(cells, orders[feature_idx], axis=1)
    return sorted_histograms, orders


def _find_best_splits(
    histograms: np.ndarray, ends: np.ndarray, is_sampled: np.ndarray, min_rows: int
) -> Iterator[tuple]:
    """Return the best split of each leaf that has a positive gain.

    Each result is (leaf index, feature index, last left cell, gain, left sums). The features' cells
    are concatenated, with boundaries at ``ends``. ``histograms`` is overwritten.
    """
    totals = histograms[:, : ends[1]].sum(axis=1, keepdims=True)
    # Each feature's cells sum exactly to the totals, so this resets the cumulative sum per feature.
    histograms[:, ends[1:-1]] -= totals
    left = histograms.cumsum(axis=1, out=histograms)
    right = totals - left
    scaled_mean_diff = left.real * right.imag - right.real * left.imag
    gains = scaled_mean_diff**2 / np.maximum(left.imag * right.imag * totals.imag, 1)
    gains *= (np.minimum(left.imag, right.imag) >= min_rows) & is_sampled.repeat(
        np.diff(ends), 1
    )
    leaves = np.flatnonzero(gains.max(axis=1) > 0)
    cells = gains.argmax(axis=1)[leaves]
    features = ends.searchsorted(cells, "right") - 1
    fields = (
        leaves,
        features,
        cells - ends[features],
        gains[leaves, cells],
        left[leaves, cells],
    )
    return zip(*(field.tolist() for field in fields), strict=True)


def _mean(cell: complex) -> float:
    return cell.real / max(cell.imag, 1)
