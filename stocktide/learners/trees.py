"""Batched regression tree training, with one tree per series.

A daily series has about a thousand rows, too few to amortize NumPy overhead, so the histograms of all active
nodes are concatenated and each array operation processes a whole level of all trees. Each node stores its rows
as a bitset, and only the rows of the smaller child are scanned.

Nodes are identified by heap index (`place`): the root is 1, and node p has children 2p and 2p + 1.
A row's hessian and gradient are 32-bit integers packed into one 64-bit gradient pair. One pass therefore
sums both, and the sums are exact, so a tree never depends on the other series in its batch.
"""

from typing import NamedTuple

import numpy as np

from stocktide.learners.batches import take_unchecked, start_offsets
from stocktide.learners.row_sets import unpack_bitsets, pack_bitsets
from stocktide.settings import TreeSettings

CATEGORY_FEATURE = (
    0  # Column index of the categorical feature, which uses one-vs-rest splits.
)
GRADIENT_PAIR_DTYPE = np.dtype([("hessian", "<i4"), ("gradient", "<i4")])
GRADIENT_PAIR_RANGE = 2**30  # Bound on a series' quantized gradient and hessian sums.
MIN_RELATIVE_GAIN = (
    1e-9  # A gain below this fraction of a node's hessian is rounding noise.
)
_COMPARISON_BATCH_SIZE = 2**22


class BinnedFeatures(NamedTuple):
    """One series' features as bin indices, numbered consecutively across features."""

    bins: np.ndarray  # Indexed by row and feature.
    feature: np.ndarray  # Indexed by bin.
    threshold: np.ndarray  # Indexed by bin.


class Trees(NamedTuple):
    """One tree per series. The first three arrays are indexed by series and heap index."""

    split: np.ndarray
    cut: np.ndarray  # The bin at which a node is split.
    total: np.ndarray  # The sum of a node's gradient pairs.
    leaf: np.ndarray  # Each row's leaf, as a flat index into the arrays above.


class _Level(NamedTuple):
    """Nodes at the same depth, across all trees in the batch."""

    series: np.ndarray
    place: np.ndarray
    size: np.ndarray
    total: np.ndarray
    rows: np.ndarray

    def only(self, nodes: np.ndarray) -> "_Level":
        return _Level(*(field.take(nodes, axis=0) for field in self))


def bin_features(x: np.ndarray, bin_edges: list[np.ndarray]) -> BinnedFeatures:
    """Bin the features, with one bin per category and one per `bin_edges` interval of each numeric feature."""
    bins = [x[:, CATEGORY_FEATURE].astype(np.intp)]
    thresholds = [np.arange(x[:, CATEGORY_FEATURE].max() + 1)]
    for column, edges in zip(x.T[CATEGORY_FEATURE + 1 :], bin_edges, strict=True):
        bins.append(np.searchsorted(edges, column) + sum(map(len, thresholds)))
        thresholds.append(np.append(edges, np.inf))
    n_bins = [len(edges) for edges in thresholds]
    return BinnedFeatures(
        np.column_stack(bins),
        np.arange(len(bins)).repeat(n_bins),
        np.concatenate(thresholds),
    )


class Grower:
    """Grows trees on the same binned series, with new gradient pairs in each boosting round.

    A histogram has one cell per split from `_find_candidate_splits`, plus a trailing cell per feature
    for the remaining rows.
    """

    def __init__(self, binned: list[BinnedFeatures], settings: TreeSettings):
        self.settings = settings
        self.n_rows = np.array([len(series.bins) for series in binned])
        self.first_rows, max_rows = start_offsets(self.n_rows), self.n_rows.max()
        self.root_rows = pack_bitsets(
            np.arange(max_rows) < self.n_rows[:, None], max_rows
        )
        self.root_size = self.n_rows.astype(np.min_scalar_type(max_rows))
        self.is_row = unpack_bitsets(self.root_rows).view(bool)
        self.first_places = (np.arange(len(binned)) * (2 << settings.max_depth)).repeat(
            self.n_rows
        )
        self._lay_out_cells(binned)
        self._sort_root_cells()

    def grow(self, grad_pairs: np.ndarray, min_hessian: np.ndarray) -> Trees:
        """Grow trees level by level to the maximum depth, then prune them to match best-first growth."""
        depth = self.settings.max_depth
        min_rows = self.settings.min_leaf_rows
        series = np.arange(len(self.n_rows))
        gains, cuts, totals = (
            np.zeros((len(series), 2 << depth), dtype)
            for dtype in ("f4", self.cut.dtype, "i8")
        )
        root_totals = np.add.reduceat(grad_pairs, self.first_rows)
        level = _Level(
            series, np.ones_like(series), self.root_size, root_totals, self.root_rows
        )
        left_sums = self._root_left_sums(grad_pairs, root_totals)
        left_counts = self.root_left_rows
        # After reaching its leaf, a row follows left children, so every row ends at the maximum depth.
        final_node = np.full(
            self.is_row.shape, 1 << depth, np.min_scalar_type(1 << depth)
        )
        for levels_left in reversed(range(depth)):
            width = self.width[level.series]
            has_min_rows = (
                np.minimum(left_counts, level.size.repeat(width) - left_counts)
                >= min_rows
            )
            best_idx, gain = _best_splits(
                left_sums, has_min_rows, level.total, min_hessian[level.series], width
            )
            cell = best_idx - start_offsets(width) + self.first_cells[level.series]
            gains[level.series, level.place], cuts[level.series, level.place] = (
                gain,
                self.cut[cell],
            )

            children = self._children(
                level, cell, left_counts[best_idx], left_sums[best_idx]
            )
            totals[children.series, children.place] = children.total
            right_rows = np.zeros(
                (1 << depth - levels_left - 1, *self.root_rows.shape),
                self.root_rows.dtype,
            )
            right_rows[level.place - len(right_rows), level.series] = children.rows[
                len(cell) :
            ]
            final_node += unpack_bitsets(
                np.bitwise_or.reduce(right_rows)
            ) * final_node.dtype.type(1 << levels_left)
            n_left, n_right = children.size.reshape(2, -1)
            can_expand = (np.maximum(n_left, n_right) >= 2 * min_rows) & (gain > 0)
            if not levels_left or not can_expand.any():
                break

            # Histogram subtraction: sum only the smaller child and derive the larger one from the parent.
            parents = np.flatnonzero(can_expand)
            smaller_offset = (n_left > n_right)[can_expand] * len(cell)
            smaller = parents + smaller_offset
            larger = parents + len(cell) - smaller_offset
            small_sums, small_counts = self._left_of_cuts(
                children.only(smaller), grad_pairs
            )
            can_split_smaller = children.size[smaller] >= 2 * min_rows
            level = children.only(np.concatenate([larger, smaller[can_split_smaller]]))
            parent_mask = can_expand.repeat(width)
            small_mask = can_split_smaller.repeat(width[parents])
            left_sums = np.concatenate(
                [left_sums[parent_mask] - small_sums, small_sums[small_mask]]
            )
            left_counts = np.concatenate(
                [left_counts[parent_mask] - small_counts, small_counts[small_mask]]
            )
        split = _select_best_first_splits(gains, self.settings.max_leaves)
        leaf = take_unchecked(
            _nearest_retained_ancestors(split).ravel(),
            self.first_places + final_node[self.is_row],
        )
        return Trees(split, cuts, totals.view(GRADIENT_PAIR_DTYPE), leaf)

    def _lay_out_cells(self, binned: list[BinnedFeatures]) -> None:
        """Build the histogram layout: `cells` per row, `last_cells` per feature, and `cut` and `sent_left` per cell."""
        candidates = [
            _find_candidate_splits(
                series, self.settings.min_leaf_rows, self.n_rows.max()
            )
            for series in binned
        ]
        features = [
            series.feature[cuts] for series, (cuts, _) in zip(binned, candidates)
        ]
        widths = 1 + np.array(
            [
                np.bincount(feature_ids, minlength=binned[0].bins.shape[1])
                for feature_ids in features
            ]
        )
        widths[:, CATEGORY_FEATURE] = self.category_width = widths[
            :, CATEGORY_FEATURE
        ].max()
        active_features = np.union1d([CATEGORY_FEATURE], np.concatenate(features))
        self.width, self.last_cells = (
            widths.sum(axis=1),
            widths.cumsum(axis=1)[:, active_features] - 1,
        )
        self.first_cells, max_bins = start_offsets(self.width), max(
            len(series.feature) for series in binned
        )
        self.cut = np.zeros(self.width.sum(), np.min_scalar_type(max_bins))
        self.sent_left, cells = (
            np.zeros((len(self.cut), self.root_rows.shape[1]), self.root_rows.dtype),
            [],
        )
        for series, feature, (cuts, bitsets), n_cells, offset in zip(
            binned, features, candidates, widths, self.first_cells
        ):
            bins = np.arange(len(series.feature))
            cell = (
                start_offsets(n_cells)[series.feature]
                + cuts.searchsorted(bins)
                - feature.searchsorted(series.feature)
            )
            cell[(series.feature == CATEGORY_FEATURE) & ~np.isin(bins, cuts)] = (
                self.category_width - 1
            )
            self.cut[offset + cell[cuts]], self.sent_left[offset + cell[cuts]] = (
                cuts,
                bitsets,
            )
            cells.append(
                cell.astype(np.min_scalar_type(self.width.max())).take(
                    series.bins.T[active_features]
                )
            )
        self.cells = np.concatenate(cells, axis=1)

    def _sort_root_cells(self) -> None:
        """Sort root rows by cell, skipping each feature's most populated cell, which mostly holds zero-demand days."""
        cells = (
            (self.cells + self.first_cells.repeat(self.n_rows))
            .ravel()
            .astype(np.min_scalar_type(len(self.cut)))
        )
        counts = np.bincount(cells, minlength=len(self.cut))
        self.root_inputs = np.append(
            0, (self.last_cells + 1 + self.first_cells[:, None]).ravel()[:-1]
        )
        self.fullest = self.root_inputs + [
            histogram.argmax() for histogram in np.split(counts, self.root_inputs[1:])
        ]
        is_listed = counts > 0
        is_listed[self.fullest] = False
        entries = np.flatnonzero(is_listed[cells])
        self.listed_rows = (
            entries[cells[entries].argsort(kind="stable")] % self.n_rows.sum()
        )
        self.listed_cells, self.listed_starts = np.flatnonzero(
            is_listed
        ), start_offsets(counts[is_listed])
        self.root_breaks = self._breaks(np.arange(len(self.n_rows)), self.first_cells)
        self.root_left_rows = _accumulate_histogram(
            counts.astype(self.root_size.dtype), self.root_size, *self.root_breaks
        )

    def _root_left_sums(self, grad_pairs: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the left child's gradient pair sum for each root and candidate split."""
        sums = np.zeros(len(self.cut), np.int64)
        sums[self.listed_cells] = np.add.reduceat(
            take_unchecked(grad_pairs, self.listed_rows), self.listed_starts
        )
        sums[self.fullest] = totals.repeat(len(self.cells)) - np.add.reduceat(
            sums, self.root_inputs
        )
        return _accumulate_histogram(sums, totals, *self.root_breaks)

    def _children(
        self,
        level: _Level,
        cell: np.ndarray,
        n_left: np.ndarray,
        left_total: np.ndarray,
    ) -> _Level:
        """Split each node at its selected cell and return all left children, followed by all right children."""
        return _Level(
            series=np.concatenate([level.series, level.series]),
            place=np.concatenate([2 * level.place, 2 * level.place + 1]),
            size=_concat_with_siblings(level.size, n_left),
            total=_concat_with_siblings(level.total, left_total),
            rows=_concat_with_siblings(
                level.rows, level.rows & self.sent_left.take(cell, axis=0)
            ),
        )

    def _left_of_cuts(
        self, level: _Level, grad_pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left child's gradient pair sum and row count for each node and candidate split."""
        masks = unpack_bitsets(level.rows)
        width = self.width[level.series]
        size = level.size.astype(np.intp)
        rows = np.flatnonzero(masks.view(bool))
        first_cells = start_offsets(width)
        rows += (
            self.first_rows[level.series] - np.arange(0, masks.size, masks.shape[1])
        ).repeat(size)
        offsets = first_cells.repeat(size)
        row_pairs = take_unchecked(grad_pairs, rows)
        one = level.size.dtype.type(1)
        sums, counts = (
            np.zeros(first_cells[-1] + width[-1], dtype)
            for dtype in (np.int64, one.dtype)
        )
        for feature_cells in self.cells:
            cells = offsets + take_unchecked(feature_cells, rows)
            np.add.at(sums, cells, row_pairs)
            np.add.at(counts, cells, one)
        boundaries = self._breaks(level.series, first_cells)
        return _accumulate_histogram(
            sums, level.total, *boundaries
        ), _accumulate_histogram(counts, level.size, *boundaries)

    def _breaks(
        self, series: np.ndarray, first_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per node, the categorical cells and the last cell of each numeric feature."""
        offsets = first_cells[:, None]
        return (
            offsets + np.arange(self.category_width),
            offsets + self.last_cells[series, CATEGORY_FEATURE + 1 :],
        )


def _accumulate_histogram(
    histogram: np.ndarray,
    totals: np.ndarray,
    category_cells: np.ndarray,
    last_cells: np.ndarray,
) -> np.ndarray:
    """Convert node histograms in place to cumulative sums per numeric feature. Cells without a split become 0.

    A feature's cells sum to the node total, so subtracting it from the last cell resets the sum for the next feature.
    """
    category_sums = histogram[category_cells[:, :-1]]
    histogram[category_cells] = 0
    histogram[last_cells] -= totals[:, None]
    histogram.cumsum(dtype=histogram.dtype, out=histogram)
    histogram[category_cells[:, :-1]] = category_sums
    return histogram


def _find_candidate_splits(
    series: BinnedFeatures, min_rows: int, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate split bins and, for each, a bitset of the rows it sends left.

    A split must leave at least `min_rows` on both sides. Splits that send the same rows left are
    deduplicated, keeping the first, since it would win every tie.
    """
    bitsets = []
    for feature, bins in enumerate(np.ascontiguousarray(series.bins.T, np.int32)):
        cuts = np.flatnonzero(series.feature == feature).astype(np.int32)[:, None]
        for chunk in np.array_split(
            cuts, 1 + len(cuts) * len(bins) // _COMPARISON_BATCH_SIZE
        ):
            bitsets.append(
                pack_bitsets(
                    bins == chunk if feature == CATEGORY_FEATURE else bins <= chunk,
                    max_rows,
                )
            )
    bitsets = np.concatenate(bitsets)
    keys = bitsets.view(f"V{bitsets[0].nbytes}").ravel().tolist()
    unique_cuts = np.sort(
        [*{key: cut for cut, key in reversed([*enumerate(keys)])}.values()]
    )
    n_left = np.bitwise_count(bitsets[unique_cuts]).sum(axis=1, dtype=np.intp)
    candidates = unique_cuts[np.minimum(n_left, len(series.bins) - n_left) >= min_rows]
    return candidates, bitsets[candidates]


def _best_splits(
    left_sums: np.ndarray,
    is_valid: np.ndarray,
    total: np.ndarray,
    least: np.ndarray,
    width: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best valid split cell and its gain. Both children's hessians must exceed `least`.

    The gain of a split is (G_left - H_left G / H)^2 H / (H_left H_right).
    """
    left = left_sums.view(GRADIENT_PAIR_DTYPE)
    node = total.view(GRADIENT_PAIR_DTYPE)
    hessian = np.maximum(node["hessian"], 1).astype(np.float32)
    left_hessian = left["hessian"].astype(np.float32)
    right_hessian = hessian.repeat(width)
    right_hessian -= left_hessian
    gain = (node["gradient"].astype(np.float32) / hessian).repeat(width)
    gain *= left_hessian
    gain -= left["gradient"].astype(np.float32)
    gain *= gain
    gain *= is_valid & (
        np.minimum(left_hessian, right_hessian) > least.astype(np.float32).repeat(width)
    )
    right_hessian *= left_hessian
    right_hessian += 1
    gain /= right_hessian
    first_cells = start_offsets(width)
    best_gain = np.maximum.reduceat(gain, first_cells)
    ties = np.flatnonzero(gain == best_gain.repeat(width))
    return ties[ties.searchsorted(first_cells)], best_gain * hessian * (
        best_gain > MIN_RELATIVE_GAIN
    )


def _select_best_first_splits(gains: np.ndarray, max_leaves: int) -> np.ndarray:
    """Return a mask of the splits that best-first growth would make with at most `max_leaves` leaves."""
    split = gains > 0
    oversized = np.flatnonzero(split.sum(axis=1) >= max_leaves)
    if len(oversized):
        tree = np.arange(len(oversized))
        child_gains = gains[oversized].reshape(len(oversized), -1, 2)
        frontier_gains = np.zeros_like(child_gains)
        frontier_gains[:, 0] = child_gains[:, 0]
        flat_frontier = frontier_gains.reshape(len(oversized), -1)
        split[oversized] = False
        for _ in range(max_leaves - 1):
            heap_idx = flat_frontier.argmax(axis=1)
            split[oversized, heap_idx], flat_frontier[tree, heap_idx] = True, 0
            frontier_gains[tree, heap_idx] = child_gains[tree, heap_idx]
    return split


def _nearest_retained_ancestors(split: np.ndarray) -> np.ndarray:
    """Map each heap slot to its own flat index or, if it was pruned, to that of its nearest retained ancestor."""
    ancestors = np.arange(split.size).reshape(split.shape)
    for depth in range(split.shape[1].bit_length() - 2):
        parents = slice(1 << depth, 2 << depth)
        children = slice(2 << depth, 4 << depth)
        np.copyto(
            ancestors[:, children],
            ancestors[:, parents].repeat(2, axis=1),
            where=~split[:, parents].repeat(2, axis=1),
        )
    return ancestors


def _concat_with_siblings(parent: np.ndarray, part: np.ndarray) -> np.ndarray:
    return np.concatenate([part, parent - part])
