import random
import re
from itertools import combinations

import pytest
import xxhash

from stocktide.llm import components as graph
from stocktide.llm.gray_index import link_similar_fingerprints, with_gray_rank
from stocktide.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm.support import connected_components, make_dataframe, generate_text


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_duplicate_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return connected_components(
        fingerprints,
        ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance),
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_clusters_match_brute_force(spark):
    edge_cases = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE\ttwo",
        "one two",
        "É é",
        "a\xa0b c\x1fd e",
        generate_text(0, 70_000),
    ]
    near_duplicates = [
        generate_text(seed, 400) + " extra" * edits
        for seed in range(1, 15)
        for edits in range(5)
    ]
    texts = dict(
        enumerate([*edge_cases, *near_duplicates, *near_duplicates[:10]], start=-3)
    )
    actual = cluster_by_simhash(
        make_dataframe(spark, [*texts.items(), (0, texts[0]), (None, "no id")]),
        leaf_size=8,
    ).collect()
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    assert len(actual) == len(texts) + 1
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == near_duplicate_groups(
        fingerprints, 2
    )
    assert len(set(near_duplicate_groups(fingerprints, 2).values())) < len(
        set(fingerprints.values())
    )


@pytest.mark.parametrize(("leaf_size", "distance"), [(5, 2), (700, 3)])
def test_index_preserves_connectivity_in_dense_clusters_and_long_chains(
    spark, leaf_size, distance
):
    rng = random.Random(1)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        current = centre = rng.getrandbits(64)
        for _ in range(12):
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values |= {current, centre ^ rng.getrandbits(4) << 60}
    fingerprints = dict(enumerate(values))
    df = make_dataframe(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node long, fingerprint long",
    )
    edges = link_similar_fingerprints(
        df.select("node", "fingerprint"), distance, leaf_size
    ).collect()
    assert connected_components(fingerprints, edges) == near_duplicate_groups(
        fingerprints, distance
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    df = make_dataframe(
        spark,
        [(to_signed_int64(value << 58),) for value in range(64)],
        "fingerprint long",
    )
    ordered = [
        row.fingerprint % 2**64 >> 58
        for row in with_gray_rank(df).orderBy("gray_rank").collect()
    ]
    assert ordered == [rank ^ rank >> 1 for rank in range(64)]


def test_components_merge_across_tasks(spark, monkeypatch, many_small_tasks):
    monkeypatch.setattr(graph, "LINKS_IN_MEMORY", 10)
    chain = random.Random(2).sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (3001, 3000),
        (3001, 3000),
    ]
    edges_df = make_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    actual = graph.connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    documents_df = make_dataframe(
        spark,
        [
            (3, generate_text(1, 300)),
            (2, generate_text(1, 300).upper().lower()),
            (2, generate_text(1, 300)),
            (7, "other"),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(
        (row.doc_id, row.fingerprint) for row in deduplicated_df.collect()
    ) == [(2, "extra"), (7, "extra")]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(make_dataframe(spark, [])).collect() == []
