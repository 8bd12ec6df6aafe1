"""Tweedie gradient boosting for a batch of series within one task.

Implements Friedman (2001) with Newton leaf values, histogram splits and best-first growth
(Ke et al. 2017), using the Tweedie loss of Yang, Qian and Zou (2018).
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from stocktide.learners.batches import to_padded_matrix, take_unchecked, start_offsets
from stocktide.learners.row_sets import unpack_bitsets, pack_bitsets
from stocktide.learners.trees import (
    CATEGORY_FEATURE,
    GRADIENT_PAIR_DTYPE,
    GRADIENT_PAIR_RANGE,
    BinnedFeatures,
    Grower,
    bin_features,
)
from stocktide.settings import TreeSettings

SERIES_PER_BATCH = 100  # Amortizes NumPy call overhead; larger batches exceed the CPU cache and are no faster.
TYPICAL_SERIES_ROWS = 2048  # Longer series are trained in smaller batches.
MIN_LEAF_HESSIAN = 1e-3
LEAF_FEATURE = CATEGORY_FEATURE + 1


class Forest(NamedTuple):
    """A tree ensemble stored as flat node arrays. The prediction is `mean * exp(sum of leaf values)`.

    A node's children are `child` and `child + 1`. A leaf points to itself and has an infinite
    threshold, so further traversal steps stay on that leaf.
    """

    mean: float
    depth: int = 0
    roots: np.ndarray = np.empty(0, np.int32)
    feature: np.ndarray = np.empty(0, np.int8)
    threshold: np.ndarray = np.empty(0, np.float32)
    child: np.ndarray = np.empty(0, np.int32)
    value: np.ndarray = np.empty(0, np.float32)


def fit_forests(
    features: list[np.ndarray],
    bin_edges: list[list[np.ndarray]],
    targets: list[np.ndarray],
    settings: TreeSettings,
) -> list[Forest]:
    """Fit one forest per series. A series that is constant or too short to split gets no trees."""
    forests = [Forest(float(y.mean()) if len(y) else 0.0) for y in targets]
    trainable = [
        i
        for i, y in enumerate(targets)
        if len(y) >= 2 * settings.min_leaf_rows and np.ptp(y) > 0
    ]
    if not trainable or not settings.n_trees:
        return forests
    for batch in _group_by_length({i: len(targets[i]) for i in trainable}):
        binned = [bin_features(features[i], bin_edges[i]) for i in batch]
        # The loss is scale-invariant, so each series is normalized by its mean.
        y_scaled = np.concatenate(
            [targets[i] / forests[i].mean for i in batch], dtype=np.float32
        )
        for i, series, *trees in zip(
            batch, binned, *_boost(Grower(binned, settings), y_scaled, settings)
        ):
            forests[i] = _build_forest(forests[i].mean, series, *trees)
    return forests


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Return a prediction for each row of `x`, evaluating all trees at once."""
    values = (
        _leaf_values_by_bitset(forest, x)
        if forest.roots.ndim == 1
        else _leaf_values_by_row(forest, x)
    )
    return forest.mean * np.exp(values.sum(axis=1, dtype=np.float64))


def side_by_side(forests: list[Forest]) -> Forest:
    """Stack forests so that `predict` scores row i with forest i. Node 0 is a placeholder for missing trees."""
    offsets = 1 + start_offsets(np.array([len(forest.child) for forest in forests]))
    return Forest(
        mean=np.array([forest.mean for forest in forests]),
        depth=max(forest.depth for forest in forests),
        roots=to_padded_matrix(
            [forest.roots + offset for forest, offset in zip(forests, offsets)]
        ),
        feature=np.concatenate(
            [np.int8([LEAF_FEATURE]), *(forest.feature for forest in forests)]
        ),
        threshold=np.concatenate(
            [np.float32([np.inf]), *(forest.threshold for forest in forests)]
        ),
        child=np.concatenate(
            [[0], *(forest.child + offset for forest, offset in zip(forests, offsets))]
        ),
        value=np.concatenate([np.float32([0]), *(forest.value for forest in forests)]),
    )


def _leaf_values_by_bitset(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Return leaf values by row and tree. Distinct splits are few, so each is evaluated once into a row bitset."""
    keys = forest.feature.astype(np.int64) << 32 | forest.threshold.view(np.uint32)
    unique_splits, split_ids = np.unique(keys, return_inverse=True)
    feature = unique_splits >> 32
    threshold = unique_splits.astype(np.uint32).view(np.float32)
    right_bitsets = pack_bitsets(
        _goes_right(x.T[feature], feature[:, None], threshold[:, None]), len(x)
    )
    n_trees = len(forest.roots)
    nodes = forest.roots[None]
    rows = np.invert(
        np.zeros((1, n_trees, right_bitsets.shape[1]), right_bitsets.dtype)
    )
    path_bits = np.zeros((n_trees, len(x)), np.min_scalar_type(1 << forest.depth))
    for depth in range(forest.depth):
        right_rows = rows & right_bitsets.take(split_ids[nodes], axis=0)
        left_child = forest.child.take(nodes)
        path_bits += unpack_bitsets(np.bitwise_or.reduce(right_rows))[
            :, : len(x)
        ] * path_bits.dtype.type(1 << depth)
        nodes = np.concatenate([left_child, left_child + (left_child != nodes)])
        rows = np.concatenate([rows ^ right_rows, right_rows])
    values = forest.value.take(nodes.T).take(
        path_bits + np.arange(n_trees)[:, None] * len(nodes)
    )
    return np.ascontiguousarray(values.T)


def _leaf_values_by_row(forests: Forest, x: np.ndarray) -> np.ndarray:
    """Return leaf values by row and tree for forests stacked by `side_by_side`, using forest i for row i."""
    node = forests.roots
    row_start = np.arange(len(x))[:, None] * x.shape[1]
    for _ in range(forests.depth):
        feature = forests.feature.take(node)
        threshold = forests.threshold.take(node)
        node = forests.child.take(node) + _goes_right(
            x.take(row_start + feature), feature, threshold
        )
    return forests.value.take(node)


def _goes_right(
    feature_value: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    return (feature_value > threshold) | (
        (feature == CATEGORY_FEATURE) & (feature_value < threshold)
    )


def _group_by_length(n_rows: dict[int, int]) -> Iterator[np.ndarray]:
    """Yield training batches of similar-length series, since row bitsets are sized for a batch's longest series."""
    sorted_ids = sorted(n_rows, key=n_rows.get)
    for length_bucket, members in groupby(
        sorted_ids, key=lambda i: (n_rows[i] // TYPICAL_SERIES_ROWS).bit_length()
    ):
        series = list(members)
        yield from np.array_split(
            series, 1 + (len(series) - 1) // max(SERIES_PER_BATCH >> length_bucket, 1)
        )


def _boost(grower: Grower, y: np.ndarray, settings: TreeSettings) -> list[np.ndarray]:
    """Run boosting and return split flags, split bins and leaf values, indexed by series, tree and heap index."""
    power = settings.power
    score = np.zeros(len(y))
    grad_pairs = np.empty(len(y), GRADIENT_PAIR_DTYPE)
    tree_arrays = []
    y, (target_term, pred_term, buffer) = y.astype(np.float64), np.empty((3, len(y)))
    for _ in range(settings.n_trees):
        np.exp(np.multiply(score, 1 - power, out=target_term), out=target_term)
        target_term *= y
        np.exp(np.multiply(score, 2 - power, out=pred_term), out=pred_term)
        scale = GRADIENT_PAIR_RANGE / np.add.reduceat(
            np.add(target_term, pred_term, out=buffer), grower.first_rows
        )
        row_scale = scale.repeat(grower.n_rows)
        np.subtract(pred_term, target_term, out=buffer)
        buffer *= row_scale
        grad_pairs["gradient"] = np.rint(buffer, out=buffer)
        target_term *= power - 1
        pred_term *= 2 - power
        pred_term += target_term
        pred_term *= row_scale
        grad_pairs["hessian"] = np.rint(pred_term, out=pred_term)
        trees = grower.grow(grad_pairs.view(np.int64), MIN_LEAF_HESSIAN * scale)
        newton_step = -trees.total["gradient"] / np.maximum(trees.total["hessian"], 1)
        value = (settings.learning_rate * newton_step * trees.split[:, [1]]).astype(
            np.float32
        )
        score += take_unchecked(value.ravel().astype(np.float64), trees.leaf)
        tree_arrays.append((trees.split, trees.cut, value))
    return [np.stack(arrays, axis=1) for arrays in zip(*tree_arrays)]


def _build_forest(
    mean: float,
    binned: BinnedFeatures,
    split: np.ndarray,
    cut: np.ndarray,
    value: np.ndarray,
) -> Forest:
    """Compact one series' trees into a `Forest`, dropping unused heap slots and trees with no splits."""
    used = split[:, : split.shape[1] // 2].repeat(2, axis=1)
    used[:, 1] = split[:, 1]
    node_ids = used.cumsum(dtype=np.int32).reshape(used.shape) - 1
    (tree, heap_idx), is_internal, cut = np.nonzero(used), split[used], cut[used]
    return Forest(
        mean=mean,
        depth=int(heap_idx.max(initial=1)).bit_length() - 1,
        roots=np.flatnonzero(heap_idx == 1).astype(np.int32),
        feature=np.where(is_internal, binned.feature[cut], LEAF_FEATURE).astype(
            np.int8
        ),
        threshold=np.where(is_internal, binned.threshold[cut], np.inf).astype(
            np.float32
        ),
        child=node_ids[tree, np.where(is_internal, 2 * heap_idx, heap_idx)],
        value=np.where(is_internal, 0, value[used]),
    )
