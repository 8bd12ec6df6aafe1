"""Hard-negative mining against scoring all pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from stocktide.errors import InputError
from stocktide.llm import negatives
from stocktide.llm.angles import Region, bearings, score_bounds
from stocktide.llm.negatives import MiningSettings, mine_hard_negatives
from tests.llm.support import make_dataframe
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, label string, embedding array<long>"
ANCHOR_FILTER = "vec_id % 10 = 0"


def reference_negatives(rows, wanted=MiningSettings()):
    mined, (low, high) = [], wanted.window
    for anchor_id, label, anchor in (row for row in rows if row[0] % 10 == 0):
        scored = [
            (sum(a * b for a, b in zip(anchor, row[2])), *row[:2])
            for row in rows
            if row[0] != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for best, positive_id, _ in [row for row in scored if row[2] == label][
            : wanted.positives
        ]:
            inside = [
                row
                for row in scored
                if row[2] != label and low * best <= 100 * row[0] <= high * best
            ]
            ranked = enumerate(inside[: wanted.negatives], start=1)
            mined += [
                (anchor_id, positive_id, rank, vec_id, best, score)
                for rank, (score, vec_id, _) in ranked
            ]
    return sorted(mined)


def clustered_rows(count, width, noise):
    random = np.random.default_rng(0)
    centres = random.normal(size=(12, width))[random.integers(12, size=count)]
    vectors = (centres + noise * random.normal(size=(count, width))) * random.uniform(
        40, 80, (count, 1)
    )
    return list(
        zip(
            range(count),
            random.choice(list("aaabcde"), count).tolist(),
            vectors.astype(int).tolist(),
        )
    )


def mine_negatives(spark, rows, wanted=MiningSettings()):
    return collect_sorted_rows(
        mine_hard_negatives(
            make_dataframe(spark, rows, EMBEDDING_SCHEMA), expr(ANCHOR_FILTER), wanted
        )
    )


@given(st.integers(1, 6), st.sampled_from([2, 300, 2**30]), st.integers(0, 2**32))
@settings(deadline=None, max_examples=300)
def test_bounds_enclose_every_score_also_on_and_opposite_a_reference(width, size, seed):
    vectors = np.random.default_rng(seed).integers(-size, size, (12, width))
    vectors = np.vstack(
        [
            vectors,
            -vectors[:3],
            vectors[:3] + 1,
            np.ones((1, width), int),
            np.zeros((1, width), int),
        ]
    )
    references = vectors[vectors.any(axis=1)][:3].astype(float)
    found = bearings(
        vectors, references / np.linalg.norm(references, axis=1, keepdims=True)
    ).T
    scores = vectors.astype(object) @ vectors.T.astype(object)
    low, high = score_bounds(
        Region(*[found[:, :, None]] * 2), Region(*[found[:, None, :]] * 2)
    )
    assert ((low <= scores) & (scores <= high)).all()
    ranges = [
        Region(part.min(axis=1, keepdims=True), part.max(axis=1, keepdims=True))
        for part in np.hsplit(found, 10)
    ]
    low, high = score_bounds(ranges[0], ranges[3])
    assert low[0] <= scores[:2, 6:8].min() and scores[:2, 6:8].max() <= high[0]


def test_many_small_blocks_with_copies_and_ties_give_what_all_pairs_give(
    spark, shuffled_joins
):
    rows = clustered_rows(600, 24, noise=1.0)
    rows = [
        (vec_id, label, rows[0][2] if vec_id % 3 == 0 else vector)
        for vec_id, label, vector in rows
    ]
    wanted = MiningSettings(
        positives=3, negatives=7, window=(55, 110), block_size=23, sample_rows=50
    )
    assert (
        mine_negatives(spark, rows, wanted) == reference_negatives(rows, wanted) != []
    )


def test_clustered_vectors_are_mostly_ruled_out_by_their_angles(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)
    exact_scores = negatives.exact_scores

    def counted(vectors, *others):
        scored.add(len(vectors))
        return exact_scores(vectors, *others)

    monkeypatch.setattr(negatives, "exact_scores", counted)
    counted.__module__ = negatives.__name__
    rows = clustered_rows(1500, 16, noise=0.1)
    assert mine_negatives(
        spark, rows, MiningSettings(block_size=64)
    ) == reference_negatives(rows)
    assert 0 < scored.value < 0.15 * 150 * len(rows)


def test_odd_rows_take_no_part_or_count_once(spark):
    usable = [
        *[
            (0, "a", [10, 0]),
            (1, "a", [10]),
            (2, "a", [-3, 1]),
            (3, "a", [0, 5]),
            (4, "b", [8, 9, 9]),
        ],
        *[
            (5, "b", [7, 1]),
            (6, "b", []),
            (7, "b", [11, 0]),
            (8, "b", [-3, 0]),
            (10, "a", [0, 0]),
        ],
        *[
            (20, "alone", [1, 1]),
            (11, "a", [2**59, 1]),
            (12, "b", [2**59 - 1, 0]),
            (13, "b", [2**59 + 1, 0]),
        ],
    ]
    unusable = [
        (30, None, [9, 0]),
        (40, "a", None),
        (50, "b", [9, None]),
        (None, "b", [9, 0]),
        (4, "c", [9]),
    ]
    mined = mine_negatives(spark, usable + usable[:5] + unusable)
    assert mined == reference_negatives(usable)
    assert {
        (0, 1, 1, 4, 100, 80),
        (0, 3, 1, 6, 0, 0),
        (0, 11, 1, 12, 10 * 2**59, 10 * 2**59 - 10),
    } < set(mined)


def test_an_empty_table_gives_no_rows(spark):
    assert mine_negatives(spark, []) == []


def test_fractions_and_scores_beyond_a_long_are_errors(spark):
    with pytest.raises(InputError, match="whole numbers"):
        mine_hard_negatives(
            make_dataframe(spark, [], EMBEDDING_SCHEMA.replace("<long>", "<float>")),
            expr(ANCHOR_FILTER),
        )
    with pytest.raises(InputError, match="64 bits"):
        negatives.exact_scores(
            np.array([[2**40]]), np.array([2**40]), may_overflow=True
        )
