"""Test the learners against brute-force reference implementations and known results."""

from dataclasses import replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from stocktide.learners import boosting, trees
from stocktide.settings import BACKTEST_TREES, DiffusionSettings, TreeSettings

SMALL_TREES = TreeSettings(n_trees=40, max_depth=4, max_leaves=7)


def generate_demand(seed, n_rows=400):
    """Generate features (category, weekday, two lags) and a lumpy demand target that depends on the first three."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, [4, 7, 12, 9], (n_rows, 4)).astype(np.float32)
    return x, rng.poisson(true_mean(x) / 3) * rng.gamma(3, 1, n_rows)


def true_mean(x):
    return (
        3
        * np.where(x[:, 1] < 5, 1, 0.1)
        * np.where(x[:, 0] == 2, 3, 1)
        * (0.3 + x[:, 2] / 6)
    )


def reference_borders(values, max_bins):
    """Return a bin edge after each value where the cumulative row count reaches a new multiple of the bin size."""
    bin_size = max(3, Fraction(len(values), max_bins))
    bin_edges = []
    for value, next_value in pairwise(np.unique(values)):
        if (
            len(values[values <= value]) // bin_size
            > len(values[values < value]) // bin_size
        ):
            bin_edges.append(value / 2 + next_value / 2)
    return np.array(bin_edges, np.float32)


def fit_all(inputs, targets, settings):
    bin_edges = [
        [reference_borders(values, settings.max_bins) for values in x.T[1:]]
        for x in inputs
    ]
    return boosting.fit_forests(inputs, bin_edges, targets, settings)


def fit(x, y, settings=SMALL_TREES):
    return fit_all([x], [y], settings)[0]


def reference_boosting(x, y, settings):
    """Return fitted values from best-first boosting, evaluating every threshold of every leaf for each split."""
    power = settings.power
    score = np.full(len(y), np.log(y.mean()))
    for _ in range(settings.n_trees):
        gradient = np.exp((2 - power) * score) - y * np.exp((1 - power) * score)
        hessian = (2 - power) * np.exp((2 - power) * score) - (1 - power) * y * np.exp(
            (1 - power) * score
        )
        leaves = [(np.ones(len(y), bool), 0)]
        while len(leaves) < settings.max_leaves:
            candidates = []
            for leaf_index, (mask, depth) in enumerate(leaves):
                for feature, column in enumerate(
                    x.T if depth < settings.max_depth else ()
                ):
                    for value in np.unique(column):
                        left = mask & (
                            (column == value) if feature == 0 else (column <= value)
                        )
                        children = [left, mask & ~left]
                        if (
                            min(child.sum() for child in children)
                            >= settings.min_leaf_rows
                        ):
                            gains = [
                                gradient[node].sum() ** 2 / hessian[node].sum()
                                for node in (*children, mask)
                            ]
                            candidates.append(
                                (gains[0] + gains[1] - gains[2], leaf_index, children)
                            )
            if not candidates:
                break
            _, leaf_index, children = max(
                candidates, key=lambda candidate: candidate[0]
            )
            depth = leaves.pop(leaf_index)[1]
            leaves += [(child, depth + 1) for child in children]
        for mask, _ in leaves:
            score[mask] -= (
                settings.learning_rate * gradient[mask].sum() / hessian[mask].sum()
            )
    return np.exp(score)


@pytest.mark.parametrize(
    ("max_depth", "max_leaves"), [(1, 2), (3, 31), (5, 6), (6, 31)]
)
def test_trees_match_reference_best_first_boosting(max_depth, max_leaves):
    (x, y), settings = generate_demand(max_depth), TreeSettings(
        n_trees=8, max_depth=max_depth, max_leaves=max_leaves
    )
    # Add jitter to break ties: equal targets produce splits with identical gain, where either choice is valid.
    y += np.random.default_rng(0).uniform(0, 0.5, len(y))
    assert boosting.predict(fit(x, y, settings), x) == pytest.approx(
        reference_boosting(x, y, settings), rel=1e-5
    )


def test_trees_approximate_true_mean_on_holdout_data():
    (x, y), (holdout_x, holdout_y) = generate_demand(1, 1000), generate_demand(2, 1000)
    mse = np.square(boosting.predict(fit(x, y), holdout_x) - holdout_y).mean()
    assert (
        mse
        < 1.1 * np.square(true_mean(holdout_x) - holdout_y).mean()
        < 0.7 * holdout_y.var()
    )


@pytest.mark.parametrize(
    "y", [np.zeros(100), np.full(100, 2.5), np.arange(39.0), np.empty(0)]
)
def test_predicts_series_mean_when_no_split_is_possible(y):
    x, _ = generate_demand(3)
    forest = fit(x[: len(y)], y)
    assert len(forest.roots) == 0
    assert boosting.predict(forest, x) == pytest.approx(
        np.full(len(x), y.mean() if len(y) else 0)
    )


@pytest.mark.parametrize("demand_share", [0.02, 0.2, 1])
def test_every_leaf_satisfies_min_leaf_rows(demand_share):
    x, y = generate_demand(4)
    forest = fit(
        x, y * (np.random.default_rng(0).random(len(y)) < demand_share), BACKTEST_TREES
    )
    assert len(forest.roots) > 0
    for root in forest.roots:
        stack = [(root, x)]
        while stack:
            node, rows = stack.pop()
            assert len(rows) >= BACKTEST_TREES.min_leaf_rows
            if forest.child[node] != node:
                values = rows[:, forest.feature[node]]
                threshold = forest.threshold[node]
                left = (
                    values <= threshold if forest.feature[node] else values == threshold
                )
                stack += [
                    (forest.child[node], rows[left]),
                    (forest.child[node] + 1, rows[~left]),
                ]


def test_batch_fit_matches_individual_fit():
    inputs, targets = map(
        list, zip(*(generate_demand(seed, 45 + 37 * seed) for seed in range(25)))
    )
    inputs[7][:, 0] *= 9
    for index, batched_forest in list(enumerate(fit_all(inputs, targets, SMALL_TREES)))[
        ::6
    ]:
        assert all(
            map(np.array_equal, batched_forest, fit(inputs[index], targets[index]))
        )


def test_split_search_skips_duplicate_splits_and_undersized_leaves(monkeypatch):
    (x, y), best_splits, counts = generate_demand(7), trees._best_splits, []
    monkeypatch.setattr(
        trees,
        "_best_splits",
        lambda sums, *args: counts.append(len(sums)) or best_splits(sums, *args),
    )
    stump = TreeSettings(n_trees=1, max_depth=1, max_leaves=2)
    sparse_feature = np.maximum(np.arange(400, dtype="f4") - 384, 0)
    base_forest = fit(x, y, stump)
    extended_forest = fit(np.column_stack([x, 2 * x[:, 2], sparse_feature]), y, stump)
    assert all(map(np.array_equal, base_forest, extended_forest))
    assert counts[1] == counts[0] + 2


@pytest.mark.parametrize("n_rows", [63, 64, 65, 255, 256, 257])
def test_trees_match_reference_with_rare_categories_at_bitset_word_boundaries(n_rows):
    (x, y), settings = generate_demand(n_rows, n_rows), TreeSettings(
        n_trees=4, max_depth=8, max_leaves=9
    )
    x[::3, 0] = 4 + np.arange(len(x[::3])) % 9
    y += np.random.default_rng(0).uniform(0, 0.5, n_rows) + 9 * (x[:, 0] > 3)
    assert boosting.predict(fit(x, y, settings), x) == pytest.approx(
        reference_boosting(x, y, settings), rel=1e-5
    )


def test_constant_features_produce_no_trees():
    x, y = generate_demand(8)
    assert len(fit(np.zeros_like(x), y).roots) == 0


def test_very_long_series_is_fitted_in_separate_batch(monkeypatch):
    batches = []

    def grower_spy(binned, settings):
        batches.append([len(series.bins) for series in binned])
        return trees.Grower(binned, settings)

    monkeypatch.setattr(boosting, "Grower", grower_spy)
    inputs, targets = zip(
        generate_demand(0, 100), generate_demand(1, 70_000), generate_demand(2, 1200)
    )
    forests = fit_all(inputs, targets, replace(SMALL_TREES, n_trees=2))
    assert batches == [[100, 1200], [70_000]] and [
        len(forest.roots) for forest in forests
    ] == [2, 2, 2]


def test_split_search_is_batched_across_series(monkeypatch):
    best_splits, calls = trees._best_splits, []
    monkeypatch.setattr(
        trees, "_best_splits", lambda *args: calls.append(args) or best_splits(*args)
    )
    inputs, targets = zip(*(generate_demand(seed, 60) for seed in range(100)))
    stump = TreeSettings(n_trees=1, max_depth=1, max_leaves=2)
    forests = fit_all(inputs, targets, stump)
    assert len(calls) == 1
    assert all(map(np.array_equal, forests[-1], fit(inputs[-1], targets[-1], stump)))


def test_predict_evaluates_each_distinct_split_once_and_matches_row_wise_traversal(
    monkeypatch,
):
    (x, y), goes_right, eval_counts = generate_demand(9), boosting._goes_right, []
    forest = fit(x, y, replace(BACKTEST_TREES, n_trees=200))
    holdout_x = generate_demand(10, 130)[0]
    holdout_x[:3] = [[-1, 0, 0, 0], [1, np.inf, -np.inf, 2], [2, np.nan, np.nan, 3]]
    row_wise_predictions = boosting.predict(
        boosting.side_by_side([forest] * len(holdout_x)), holdout_x
    )
    monkeypatch.setattr(
        boosting,
        "_goes_right",
        lambda *args: eval_counts.append(args[0].size) or goes_right(*args),
    )
    assert np.array_equal(boosting.predict(forest, holdout_x), row_wise_predictions)
    assert sum(eval_counts) == len(holdout_x) * len(
        set(zip(forest.feature, forest.threshold))
    )
    assert len(boosting.predict(forest, holdout_x[:0])) == 0


def test_predictions_scale_with_the_unit_of_measure():
    x, y = generate_demand(5)
    for scale in (2.0**-30, 2.0**200):
        assert boosting.predict(fit(x, y * scale), x) == pytest.approx(
            boosting.predict(fit(x, y), x) * scale, abs=0
        )


def test_stacked_forests_score_one_row_each():
    x, y = generate_demand(6)
    forests = [
        fit(x, y),
        fit(x, np.zeros_like(y)),
        fit(x, y[::-1], replace(SMALL_TREES, n_trees=3, max_depth=2)),
    ]
    expected = [
        boosting.predict(forest, x[[row]])[0] for row, forest in enumerate(forests)
    ]
    assert boosting.predict(boosting.side_by_side(forests), x[:3]) == pytest.approx(
        expected
    )


def test_noise_schedule():
    alpha_bars = DiffusionSettings().signal_shares
    assert [alpha_bars[t] for t in (0, 1, 15, 29)] == pytest.approx(
        [0.9999, 0.999114, 0.919204, 0.738182], abs=1e-6
    )
