import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from stocktide.llm import embedding_dedup
from stocktide.llm.embedding_dedup import (
    Passes,
    are_signatures_close,
    find_near_duplicate_vectors,
    compute_signatures,
)
from stocktide.llm.top_k import top_inner_products
from stocktide.llm.vectors import quantize
from tests.llm.support import (
    connected_components,
    make_dataframe,
    largest_partition_fraction,
)

DOUBLES = "vec_id long, embedding array<double>"
LONGS = "vec_id long, embedding array<long>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [math.inf, 1.0]),
]


def clustered_vectors():
    """Generate unrelated vectors, pairs around the similarity threshold, a chain, a dense cluster and duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((150, 16))
    chain = [
        np.cos(angle) * np.eye(16)[0] + np.sin(angle) * np.eye(16)[1]
        for angle in np.arange(0, 3, 0.3)
    ]
    dense_cluster = base_vectors[0] + 0.15 * rng.standard_normal((120, 16))
    perturbed_vectors = 3 * (base_vectors[1:80] + 0.33 * rng.standard_normal((79, 16)))
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                chain,
                dense_cluster,
                perturbed_vectors,
                [dense_cluster[0]] * 40,
            ]
        )
    )


def reference_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def reference_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)
        )


def test_link_counts_and_clusters_match_brute_force(spark):
    vectors = clustered_vectors()
    singletons = [*INVALID_VECTORS, (-5, []), (-6, [0.0] * 16), (-7, [0.0] * 16)]
    rows = [*enumerate(vectors.tolist()), *singletons, (None, [1.0])]
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, rows, DOUBLES), window=16
    )
    adjacency = reference_adjacency(vectors)
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    ] + [(i, 0, i, True) for i, _ in singletons]
    assert sorted(result_df.collect()) == sorted(expected)


def test_fewer_passes_meet_recall_target_without_double_counting(spark):
    vectors = clustered_vectors()
    df = make_dataframe(spark, enumerate(vectors.tolist()), DOUBLES)
    actual = find_near_duplicate_vectors(df, window=16, miss_rate=0.1).collect()
    degrees = reference_adjacency(vectors).sum(axis=1)
    assert all(row.n_links <= degrees[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.9 * degrees.sum()


@pytest.mark.parametrize("broadcast_buckets", [0, embedding_dedup.BROADCAST_BUCKETS])
def test_skewed_buckets_are_compared_blockwise(
    spark, many_small_tasks, monkeypatch, broadcast_buckets
):
    monkeypatch.setattr(embedding_dedup, "BROADCAST_BUCKETS", broadcast_buckets)
    rng = np.random.default_rng(7)
    vectors = np.vstack(
        [rng.standard_normal((60, 16)), 1 + 0.2 * rng.standard_normal((200, 16))]
    )
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, enumerate(vectors.tolist()), DOUBLES), window=8
    )
    assert [row.n_links for row in sorted(result_df.collect())] == reference_adjacency(
        vectors
    ).sum(axis=1).tolist()


def test_matching_handles_extreme_magnitudes_mixed_dimensions_and_duplicate_rows(spark):
    rows = [(1, [1e300, 0.0]), (2, [1e-300]), (2, [1e-300]), (3, [-1.0, -0.0])]
    actual = find_near_duplicate_vectors(make_dataframe(spark, rows, DOUBLES)).collect()
    assert sorted(actual) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
    ]


def test_large_duplicate_cluster_is_labelled_across_partitions(spark, shuffled_joins):
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(2000)], DOUBLES)
    )
    assert sorted(result_df.collect()) == [
        (vec_id, 1999, 0, vec_id == 0) for vec_id in range(2000)
    ]
    assert largest_partition_fraction(result_df) < 0.8


@pytest.mark.parametrize("vectors", [0, 10**3, 10**10])
def test_planned_passes_meet_target_miss_rate_at_any_size(vectors):
    passes = Passes.plan(
        vectors, 64, threshold=0.95, window=256, miss_rate=0.01, seed=1
    )
    assert (
        1 - (1 - math.acos(0.95) / math.pi) ** passes.leading_bits
    ) ** passes.count <= 0.01


def test_finds_all_links_between_anisotropic_vectors(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((600, 32)) + 3**0.5
    vectors = np.vstack(
        [base_vectors, base_vectors[:200] + 0.6 * rng.standard_normal((200, 32))]
    )
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, enumerate(vectors.tolist()), DOUBLES), window=16
    )
    assert [row.n_links for row in sorted(result_df.collect())] == reference_adjacency(
        vectors
    ).sum(axis=1).tolist()


def test_extra_hash_bits_reduce_comparisons_for_anisotropic_vectors():
    def estimate_candidate_fraction(n_vectors, typical_cosine):
        passes = Passes.plan(
            n_vectors,
            64,
            0.95,
            window=256,
            miss_rate=1e-4,
            seed=1,
            usual_cosines=[typical_cosine],
        )
        return passes.count * (1 - math.acos(0.75) / math.pi) ** passes.leading_bits

    assert (
        estimate_candidate_fraction(200_000, 0.0) > 1.5
        and estimate_candidate_fraction(200_000, 0.75) < 0.35
    )
    assert estimate_candidate_fraction(10**8, 0.75) < 0.01


def test_signature_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(6)
    passes = Passes.plan(1000, 64, 0.95, window=256, miss_rate=1e-4, seed=1)
    base_vectors, orthogonal_vectors = np.linalg.qr(rng.standard_normal((1000, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    rotated_vectors = (
        0.95 * base_vectors + math.sin(math.acos(0.95)) * orthogonal_vectors
    )
    assert (
        are_signatures_close(
            compute_signatures(base_vectors, passes),
            compute_signatures(rotated_vectors, passes),
            passes,
        )
        == np.eye(1000)
    ).all()


def test_top_k_is_exact_with_ties_and_varying_vector_lengths(spark):
    rng = np.random.default_rng(2)
    matrix = (
        rng.integers(-3, 4, (400, 6))
        * [9, 4, 2, 1, 1, 1]
        * rng.choice([1, 1, 1, 20], (400, 1))
    )
    edge_cases = [[0] * 6, [], [5, 5], [2**31 + 1, 1], [2**31 + 1], [0] * 6 + [2**62]]
    vectors = dict(
        enumerate([*matrix.tolist(), *[matrix[3].tolist()] * 30, *edge_cases])
    )
    rows = [*vectors.items(), (3, vectors[3]), (None, [1]), (-1, None), (-2, [1, None])]
    df = make_dataframe(spark, rows, LONGS)
    query_ids = [*range(0, 430, 7), *range(430, 436)]
    result_df = top_inner_products(
        df.filter(df.vec_id.isin([*query_ids, -1, -2])), df, k=12, block_size=10
    )
    assert sorted(result_df.collect()) == sorted(
        reference_top_k(vectors, query_ids, 12)
    )


def test_top_k_searches_doubles_across_tiles_and_handles_fewer_than_k_candidates(spark):
    vectors = dict(
        enumerate((np.random.default_rng(3).integers(-64, 64, (700, 8)) / 16).tolist())
    )
    df = make_dataframe(spark, [*vectors.items(), *INVALID_VECTORS], DOUBLES)
    actual = top_inner_products(df.filter("vec_id < 9"), df, k=5).collect()
    assert sorted(actual) == sorted(reference_top_k(vectors, range(9), 5))
    small_df, vectors = df.filter("vec_id < 3"), {i: vectors[i] for i in range(3)}
    assert sorted(top_inner_products(small_df, small_df).collect()) == sorted(
        reference_top_k(vectors, range(3), 20)
    )


@pytest.mark.parametrize(
    ("schema", "large", "one"), [(LONGS, 2**62, 1), (DOUBLES, 2.0**1000, 1.0)]
)
def test_top_k_supports_large_norms_and_raises_on_score_overflow(
    spark, schema, large, one
):
    vectors = dict(
        enumerate(
            [[large, large], [large, -large], [one], [-2 * one], [0 * one, one], []]
        )
    )
    df = make_dataframe(spark, vectors.items(), schema)
    actual = top_inner_products(df, df, k=5, block_size=3).collect()
    assert sorted(actual) == sorted(
        reference_top_k({i: list(map(int, v)) for i, v in vectors.items()}, vectors, 5)
    )
    with pytest.raises(PythonException, match="query 9 and vector 0 does not fit"):
        top_inner_products(make_dataframe(spark, [(9, [2**30 * one] * 2)], schema), df)


def test_quantize_rounds_down(spark):
    df = make_dataframe(spark, [(1, [0.5, -0.001, 1e30, math.nan, None])], DOUBLES)
    assert df.select(quantize("embedding", 64)).first()[0] == [32, -1, None, None, None]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_dataframe(spark, [], DOUBLES)
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert top_inner_products(empty_df, empty_df).collect() == []
    assert (
        top_inner_products(
            empty_df, make_dataframe(spark, [(1, [1.0])], DOUBLES)
        ).collect()
        == []
    )
