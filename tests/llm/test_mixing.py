import math
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from stocktide.llm.mixing import (
    assign_cyclic_weights,
    golden_ratio_stride,
    build_mixed_blocks,
    build_mixed_documents,
    plan_mix,
    count_sampled_words,
)
from stocktide.llm.stored_order import add_storage_row_number
from stocktide.session import task_count
from tests.llm.support import make_dataframe, get_physical_plan, generate_text

SCHEMA = "doc_id long, source string, text string"
BLOCK_WORDS = 50

# Maps each source to (document count, weight), in code point order with null last.
SOURCES = {
    "B": (2, 5),
    "a": (120, 2),
    "b": (30, 1),
    "blank": (0, 5),
    "Ａ": (9, 2),
    "😀": (25, 1),
    None: (40, 5),
}
ROWS = [
    (
        1000 * source_index + doc_index,
        source,
        generate_text(1000 * source_index + doc_index, 1 + doc_index * 37 % 130),
    )
    for source_index, (source, (count, _)) in enumerate(SOURCES.items())
    for doc_index in range(count)
] + [
    (-1, "blank", None),
    (-2, "blank", " \n"),
    (-3, "a", generate_text(7, 9000)),
    (-4, "b", "\tone\xa0word \x0b two\n"),
]
WORD_COUNTS = {
    doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for doc_id, _, text in ROWS
}


def reference_targets():
    sizes = {
        name: sum(WORD_COUNTS[doc_id] for doc_id, source, _ in ROWS if source == name)
        for name in SOURCES
    }
    capped = {}
    while True:
        weights = {
            name: weight for name, (_, weight) in SOURCES.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, target in targets.items()
            if target > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def build_mix_plan(documents):
    return plan_mix(
        documents, assign_cyclic_weights(documents, (5, 2, 1)), block_words=BLOCK_WORDS
    )


@pytest.fixture(scope="module")
def documents(spark):
    return make_dataframe(spark, [*ROWS, ROWS[5], (None, "a", "no id")], SCHEMA)


@pytest.fixture(scope="module")
def mix(documents):
    return build_mix_plan(documents)


@pytest.fixture(scope="module")
def schedule(mix):
    return sorted(mix.schedule.collect(), key=lambda row: (row.slot, row.place))


def test_sources_meet_targets_within_three_epochs(mix):
    actual = count_sampled_words(mix).collect()
    targets = reference_targets()
    assert sorted((row.doc_id, row.size) for row in actual) == sorted(
        WORD_COUNTS.items()
    )
    assert all(
        row.target == pytest.approx(targets[row.source]) and row.taken <= 3 * row.size
        for row in actual
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) - min(epochs) <= 1


def test_blocks_have_equal_size_and_every_prefix_matches_target_proportions(schedule):
    slot_word_counts, slot_sources = Counter(), {}
    for row in schedule:
        assert (
            row.place == slot_word_counts[row.slot]
            and slot_sources.setdefault(row.slot, row.source) == row.source
        )
        slot_word_counts[row.slot] += row.n_words
    last_slots = {source: slot for slot, source in slot_sources.items()}
    assert list(slot_sources) == list(range(len(slot_sources)))
    assert all(
        count == BLOCK_WORDS
        for slot, count in slot_word_counts.items()
        if slot not in last_slots.values()
    )
    quotas = Counter(slot_sources.values())
    seen = Counter()
    for slot, source in slot_sources.items():
        seen[source] += 1
        assert all(
            abs(seen[name] - (slot + 1) * quota / len(slot_sources)) < 3
            for name, quota in quotas.items()
        )


def test_first_slots_match_reference_golden_ratio_schedule(mix):
    def shuffle_key(doc_id):
        digest = 42
        for part in (
            (42).to_bytes(4, "little"),
            bytes(4),
            doc_id.to_bytes(8, "little", signed=True),
        ):
            digest = xxhash.xxh64_intdigest(part, digest)
        return digest % 1024, digest ^ 2**63

    word_targets = {
        source: math.floor(reference_targets()[source] + 0.5) for source in SOURCES
    }
    block_sources = [
        source
        for source in SOURCES
        for _ in range(math.ceil(word_targets[source] / BLOCK_WORDS))
    ]
    stride = golden_ratio_stride(len(block_sources))
    expected = dict.fromkeys(WORD_COUNTS)
    assert min(stride / len(block_sources), 1 - stride / len(block_sources)) > 0.1
    for source in SOURCES:
        slots = [
            slot
            for slot in range(len(block_sources))
            if block_sources[slot * stride % len(block_sources)] == source
        ]
        start = 0
        for doc_id in sorted(
            (row[0] for row in ROWS if row[1] == source and WORD_COUNTS[row[0]]),
            key=shuffle_key,
        ):
            expected[doc_id] = (
                slots[start // BLOCK_WORDS] if start < word_targets[source] else None
            )
            start += WORD_COUNTS[doc_id]
    assert {
        row.doc_id: row.first_slot for row in count_sampled_words(mix).collect()
    } == expected


def test_schedule_is_independent_of_row_order(spark, schedule):
    rerun_df = build_mix_plan(
        make_dataframe(spark, reversed(ROWS), SCHEMA).repartition(3)
    ).schedule
    assert sorted(rerun_df.collect(), key=lambda row: (row.slot, row.place)) == schedule
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(rerun_df)
    )


def test_mixed_documents_contain_exactly_the_sampled_words(documents, mix, schedule):
    mixed_df = build_mixed_documents(documents, mix)
    texts = {doc_id: text for doc_id, _, text in ROWS}
    assert mixed_df.columns == documents.columns
    word_count_diffs = Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.taken == "extra"
        word_count_diffs[row.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", row.text))
    for row in schedule:
        word_count_diffs[row.doc_id] -= row.n_words
    assert set(word_count_diffs.values()) == {0}


def test_mixed_documents_are_written_in_schedule_order(
    spark, documents, mix, schedule, output
):
    build_mixed_documents(documents, mix).write.parquet(output)
    stored_df = spark.read.parquet(output)
    actual = (
        add_storage_row_number(stored_df, "position")
        .select("position", "doc_id")
        .collect()
    )
    assert sorted(actual) == list(
        enumerate((row.doc_id for row in schedule if row.first_word == 0), start=1)
    )
    assert len(stored_df.inputFiles()) == task_count(spark)


def test_blocks_match_schedule_and_reassemble_into_documents(documents, mix, schedule):
    blocks = build_mixed_blocks(documents, mix)
    texts = {doc_id: text for doc_id, _, text in ROWS}
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(blocks)
    )
    parts = [
        (block, part) for block in sorted(blocks.collect()) for part in block.parts
    ]
    reassembled = defaultdict(str)
    for (block, part), row in zip(parts, schedule, strict=True):
        assert (block.slot, block.source, part.doc_id) == (
            row.slot,
            row.source,
            row.doc_id,
        )
        assert (
            part.text.encode().split()
            == texts[row.doc_id].encode().split()[row.first_word :][: row.n_words]
        )
        assert block.n_words == sum(
            len(block_part.text.encode().split()) for block_part in block.parts
        )
        reassembled[row.doc_id, row.epoch] += part.text
    expected = build_mixed_documents(documents, mix).select("doc_id", "text").collect()
    assert sorted(
        (doc_id, text) for (doc_id, _), text in reassembled.items()
    ) == sorted(expected)


@pytest.mark.parametrize("slots", [1, 2, 6, 89, 30_030, 10**12])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_stride(slots), slots) == 1


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    documents = make_dataframe(spark, rows, SCHEMA)
    mix = build_mix_plan(documents)
    assert [(row.target, row.taken) for row in count_sampled_words(mix).collect()] == [
        (0, 0)
    ] * len(rows)
    assert build_mixed_blocks(documents, mix).collect() == []
