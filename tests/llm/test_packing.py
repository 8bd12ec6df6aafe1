"""Tests for tokenization, the cutting-stock solver and sequence packing."""

import random
import zlib
from collections import Counter
from itertools import combinations, groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat
from tokenizers import Tokenizer

from stocktide.errors import InputError
from stocktide.llm import queries
from stocktide.llm.cutting_stock import (
    solve_pricing_knapsack,
    solve_lp_relaxation,
    solve_integer_patterns,
)
from stocktide.llm.packing import (
    pack_pieces,
    build_packed_sequences,
    tokenize_documents,
)
from stocktide.llm.word_tokens import TextEncoder
from tests.llm.support import make_dataframe, largest_partition_fraction, generate_text
from tests.support import collect_sorted_rows

END, PAD = 1, 0
HISTOGRAMS = st.dictionaries(
    st.integers(2, 12), st.integers(1, 9), min_size=1, max_size=3
)
FRAGMENTS = [
    *"aJİΣß漢1'.,!- \t\n\x1c\x85 ̌́각ﬁ😀",
    "'s",
    "The",
    "<|endoftext|>",
    "x" * 41,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_path(queries.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [
        END
    ]


def all_patterns(histogram, capacity):
    lengths, demand = np.array(sorted(histogram.items())).T
    counts = np.array(list(product(*(range(count + 1) for count in demand))))
    return lengths, demand, counts[counts @ lengths <= capacity][1:]


def sequence_lengths(pieces):
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    token_counts = Counter()
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (
            piece["offset"] == token_counts[piece["sequence_id"]]
            and piece["length"] > 0
        )
        token_counts[piece["sequence_id"]] += piece["length"]
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr("stocktide.llm.word_tokens.REMEMBERED_STEMS", 50)
    tokenizer_json = Path(queries.tokenizer_path(name)).read_text(encoding="utf-8")
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=size % 12)) for size in range(5000)]
    letters = [
        chr(code_point)
        for code_point in [*range(0x2500), *range(0x2500, 0x32000, 7)]
        if chr(code_point).isalpha()
    ]
    texts += [f"{letter} b{letter}{rng.choice(letters)}." for letter in letters]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(tokenizer_json)
    assert encoder.by_word == by_word
    for batch in (slice(0, 1), slice(1, 3000), slice(3000, None)):
        assert encoder.encode(pa.array(texts)[batch]).to_pylist() == [
            encoding.ids for encoding in expected[batch]
        ]


@given(HISTOGRAMS, st.integers(0, 2**32))
@settings(deadline=None)
def test_pricing_knapsack_finds_optimal_pattern(histogram, seed):
    lengths, demand, patterns = all_patterns(histogram, 12)
    prices = np.random.default_rng(seed).uniform(-0.2, 1, len(lengths))
    candidates = solve_pricing_knapsack(lengths, demand, prices, 12)
    assert set(map(tuple, candidates)) <= set(map(tuple, patterns))
    assert (candidates @ prices).max() == pytest.approx((patterns @ prices).max())


@given(HISTOGRAMS, st.sampled_from([2.5, 144]))
@settings(deadline=None)
def test_column_generation_matches_brute_force_optimum(histogram, cut_cost):
    lengths, demand, patterns = all_patterns(histogram, 12)
    columns = np.vstack([patterns, np.eye(len(lengths))])
    token_cost = (1 + cut_cost / 12) / 12
    costs = np.append(np.ones(len(patterns)), lengths * token_cost)
    bases = np.array(list(combinations(range(len(columns)), len(lengths))))
    bases = bases[np.abs(np.linalg.det(columns[bases])) > 0.5]
    basic_solutions = demand @ np.linalg.inv(columns[bases])
    optimum = (
        (basic_solutions * costs[bases])
        .sum(axis=1)[(basic_solutions > -1e-9).all(axis=1)]
        .min()
    )
    pattern_counts = solve_lp_relaxation(histogram, 12, cut_cost)
    residual_tokens = lengths @ demand - sum(
        sum(pattern) * count for pattern, count in pattern_counts.items()
    )
    assert sum(pattern_counts.values()) + residual_tokens * token_cost == pytest.approx(
        optimum, abs=1e-3
    )


def test_solver_finds_perfect_packing_missed_by_first_fit_decreasing():
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9, 24: 0}
    assert solve_integer_patterns(histogram, 100, 100**2) == {
        (51, 26, 23): 6 * 10**9,
        (27, 27, 23, 23): 3 * 10**9,
    }


def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark, many_small_tasks, tokenizer_file, ids_of
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in [7, *range(120)]
    ] + [(None, "no id")]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, generate_text(0, 20_000)),
        (204, "=" * 100_000),
    ]
    packed_df = pack_pieces(
        tokenize_documents(make_dataframe(spark, rows), tokenizer_file, END, 64),
        64,
        cut_cost=3,
    )
    assert min(sequence_lengths(packed_df.collect())[:-1]) >= 64 - 3

    actual = Counter()
    for sequence in build_packed_sequences(packed_df, PAD, 64).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [PAD] * (64 - sequence.n_tokens) * (
            sequence.n_tokens.bit_count() > 1
        )
        for offset, doc_id, start, length in sequence.pieces:
            actual.update(
                (doc_id, *token)
                for token in enumerate(ids[offset : offset + length], start)
            )
    assert actual == Counter(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(ids_of(text))
    )


def make_pieces_df(spark, count, length):
    ids = repeat(lit("abcd"), length.cast("int")).cast("binary")
    pieces = spark.range(count).select(
        "id", lit(0).cast("long"), length.cast("long"), length.cast("long"), ids
    )
    return pieces.toDF("doc_id", "start", "length", "doc_tokens", "token_ids")


def test_skewed_length_is_distributed_and_split_unless_cut_cost_is_high(
    spark, shuffled_joins
):
    pieces = make_pieces_df(spark, 3000, lit(40))
    packed_df = pack_pieces(pieces, 64, cut_cost=3)
    assert (
        sequence_lengths(packed_df.collect()) == [64] * (3000 * 40 // 64)
        and largest_partition_fraction(packed_df) < 0.5
    )
    assert (
        sequence_lengths(pack_pieces(pieces, 64, cut_cost=64**2).collect())
        == [40] * 3000
    )


def test_layout_is_independent_of_row_order_and_task_count(spark, monkeypatch):
    pieces = make_pieces_df(spark, 500, 1 + col("id") % 50)
    layout = collect_sorted_rows(pack_pieces(pieces, 64))
    monkeypatch.setattr("stocktide.llm.packing.task_count", lambda _: 1000)
    assert collect_sorted_rows(pack_pieces(pieces.repartition(3), 64)) == layout


def test_empty_input_returns_no_rows_and_oversized_piece_is_rejected(
    spark, tokenizer_file
):
    assert (
        build_packed_sequences(
            pack_pieces(
                tokenize_documents(make_dataframe(spark, []), tokenizer_file, END)
            ),
            PAD,
        ).collect()
        == []
    )
    with pytest.raises(InputError, match="1 to 64"):
        pack_pieces(make_pieces_df(spark, 1, lit(65)), 64)


def test_sample_packs_with_high_utilization_and_few_splits(sample, sample_dir, ids_of):
    pieces = (
        sample(queries.packed_documents)
        .sort_by([("doc_id", "ascending"), ("start", "ascending")])
        .to_pylist()
    )
    texts = collect_sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    documents = {doc_id: ids_of(text) for doc_id, text in texts}
    lengths = sequence_lengths(pieces)
    min_pieces = sum(-(-len(ids) // 2048) for ids in documents.values())
    assert (
        max(lengths) == 2048
        and sum(lengths) > 0.995 * 2048 * len(lengths)
        and len(pieces) < 1.01 * min_pieces
    )
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece["doc_id"]):
        ids, start = np.array(documents.pop(doc_id), "<u4"), 0
        for piece in doc_pieces:
            expected = (
                start,
                zlib.crc32(ids[start : start + piece["length"]]),
                len(ids),
            )
            assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == expected
            start += piece["length"]
        assert start == len(ids)
    assert not documents
