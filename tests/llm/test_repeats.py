import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.errors import InputError
from stocktide.llm.repeats import (
    annotate_repeated_spans,
    remove_repeated_spans,
    find_repeated_spans,
)
from stocktide.llm.shards import Piece, Shard
from stocktide.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.support import make_dataframe, generate_text

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80).map(bytes)


def reference_span_removals(texts, window):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return result


def to_span_removals(rows):
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    }


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 9), small_alphabet_bytes)
def test_suffix_and_plcp_arrays_match_naive_sort(pattern, repeats, tail):
    data = pattern * repeats + tail
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, [len(data), *suffix_array])
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected


def test_suffix_array_is_sorted_for_large_repetitive_shard():
    data = (generate_text(1, 20_000) + generate_text(1, 3000) + "ab" * 2000).encode()
    suffix_array = build_suffix_array(data).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    rank = dict(zip(suffix_array, range(len(data)))) | {len(data): -1}
    assert all(
        (data[a], rank[a + 1]) < (data[b], rank[b + 1])
        for a, b in zip(suffix_array, suffix_array[1:])
    )


@settings(deadline=None)
@given(
    st.lists(
        small_alphabet_bytes.filter(lambda data: len(data) >= 6), min_size=1, max_size=4
    ),
    st.integers(1, 6),
)
def test_identical_windows_have_same_anchor_key(contents, anchor_bytes):
    shard = Shard.of(
        [Piece(doc_id, 0, content) for doc_id, content in enumerate(contents)], window=6
    )
    key_by_window, window_count = {}, 0
    for first, stop, key in zip(*shard.stretches(shard.windows(), anchor_bytes)):
        windows = {shard.data[start : start + 6] for start in range(first, stop)}
        assert len(windows) == stop - first and all(
            key_by_window.setdefault(window, key) == key for window in windows
        )
        window_count += len(windows)
    assert window_count == sum(len(content) - 5 for content in contents)


def test_repeated_spans_match_brute_force(spark):
    shared_text = "".join(random.Random(3).choices("abcdefgh", k=101))
    texts = [
        None,
        "",
        "short",
        generate_text(1, 40_000),
        generate_text(2, 50) + generate_text(1, 30_000),
        "x" * 70_000,
        "ab" * 90,
        "é" * 200,
    ]
    texts += [
        f"1{shared_text}1",
        f"2{shared_text[:99]}2",
        f"3{shared_text[:100]}3",
        shared_text[:60],
        shared_text[60:],
        shared_text[1:],
    ]
    texts += [
        generate_text(4, 40) + generate_text(seed, 30) + generate_text(4, 40)
        for seed in range(10, 20)
    ]
    texts_by_id = dict(zip([5, -2, 9, 2**40, 2**41, *range(10, 100)], texts))
    actual = annotate_repeated_spans(
        make_dataframe(
            spark,
            [
                *reversed(texts_by_id.items()),
                (13, texts_by_id[13]),
                (None, shared_text),
            ],
        )
    ).collect()
    assert len(actual) == len(texts_by_id) + 2
    assert to_span_removals(actual) == reference_span_removals(texts_by_id, 100) | {
        None: (101, [], shared_text.encode())
    }


def test_finds_all_spans_when_skewed_anchors_exceed_shard_size(spark, many_small_tasks):
    rng = random.Random(5)

    def random_padding():
        return "".join(rng.choices("ab", k=rng.randint(3, 12)))

    texts = dict(
        enumerate(
            [random_padding() + "the hot line" + random_padding() for _ in range(300)]
            + ["one and the same text"] * 150
        )
    )
    actual = annotate_repeated_spans(
        make_dataframe(spark, texts.items()), window=18, shard_bytes=1500
    ).collect()
    assert to_span_removals(actual) == reference_span_removals(texts, 18)


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    shared_text = generate_text(1, 60)
    documents_df = make_dataframe(
        spark,
        [
            (1, f"é{shared_text}é"),
            (2, f"own Щ{shared_text}è end"),
            (3, shared_text),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = remove_repeated_spans(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    actual = {row.doc_id: (row.text, row.spans) for row in deduplicated_df.collect()}
    assert actual == {
        1: (f"é{shared_text}é", "extra"),
        2: ("own  end", "extra"),
        4: (None, "extra"),
        5: ("", "extra"),
    }


def test_empty_input_returns_no_spans_and_oversized_window_raises(spark):
    assert annotate_repeated_spans(make_dataframe(spark, [])).collect() == []
    with pytest.raises(InputError):
        find_repeated_spans(make_dataframe(spark, []), window=100, shard_bytes=200)
