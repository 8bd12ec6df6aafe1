"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
from dataclasses import asdict
from itertools import product

import pytest
from pyspark.sql.functions import col, concat, lit, when

from stocktide.errors import InputError
from stocktide.llm.conversations import (
    audit_conversations,
    edit_conversations,
    repair_conversations,
)
from stocktide.llm.turn_edits import EditCosts
from tests.llm import plain_repair
from tests.llm.support import make_dataframe, get_physical_plan
from tests.support import collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
TEXTS = [
    "Why?",
    "Because. \n",
    "Yes!",
    "No.",
    "ไม่.",
    "cut of",
    "Done. ",
    " \t",
    "",
    None,
]


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    random.Random(0).shuffle(rows)
    return make_dataframe(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["copy", "fault", "pointers", "cost"], lit("extra"))
    )


def random_conversations(count):
    rng = random.Random(1)
    return {
        conv_id: [
            (rng.choice([None, *range(12)]), rng.choice(ROLES), rng.choice(TEXTS))
            for _ in range(length)
        ]
        for conv_id, length in enumerate(rng.choices(range(1, 8), k=count))
    }


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=6, insert=2, truncated=1)]
)
def test_audits_match_reference_across_small_batches(spark, many_small_tasks, costs):
    role_sequences = [
        roles
        for length in range(1, 5)
        for roles in product(("system", "user", "assistant"), repeat=length)
    ]
    role_cases = {
        -1 - i: [(n, role, f"{n}.") for n, role in enumerate(roles)]
        for i, roles in enumerate(role_sequences)
    }
    conversations = role_cases | random_conversations(300)
    expected = [
        (conv_id, *plain_repair.audit_conversation(rows, **asdict(costs)))
        for conv_id, rows in conversations.items()
    ]
    assert collect_sorted_rows(
        audit_conversations(make_turns_df(spark, conversations), costs=costs)
    ) == sorted(expected)


def test_repaired_turns_match_reference(spark):
    conversations = random_conversations(100)
    expected = [
        (conv_id, turn, *message)
        for conv_id, rows in conversations.items()
        for turn, message in enumerate(
            plain_repair.min_cost_repair(plain_repair.sort_turns(rows))[2]
        )
    ]
    assert (
        collect_sorted_rows(repair_conversations(make_turns_df(spark, conversations)))
        == expected
    )


def test_lists_each_edit_with_reason_and_cost(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Why"),
        (1, "user", "Why"),
        (4, "tool", "So."),
        (5, "user", "And?"),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            edit_conversations(make_turns_df(spark, {1: rows}))
        )
    ] == [
        (0, "K", 0, 0, "system", None, "system", "Be brief."),
        (1, "K", 3, 1, "user", "truncated", "user", "Why"),
        (2, "D", 4, 1, "user", "duplicate", "user", "Why"),
        (3, "R", 3, 4, "tool", None, "assistant", "So."),
        (4, "K", 0, 5, "user", None, "user", "And?"),
        (5, "I", 3, None, None, None, "assistant", ""),
    ]


def test_handles_null_and_large_ids_long_texts_and_empty_conversations(spark):
    conversations = {
        None: [
            (None, None, None),
            (2**62 + 1, "user", "One."),
            (2**62 + 4, "assistant", "Two."),
        ],
        7: [],
        2**62: [(0, "user", "word " * 1_000_000 + ".")],
        2**62 + 1: [(None, "assistant", "Alone.")],
    }
    expected_ids_df = make_dataframe(spark, [(7,), (7,), (2**62,)], "conv_id long")
    audits = collect_sorted_rows(
        audit_conversations(make_turns_df(spark, conversations), expected_ids_df)
    )
    assert audits == [
        (conv_id, *plain_repair.audit_conversation(rows))
        for conv_id, rows in conversations.items()
    ]
    assert audits[1] == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_empty_input_returns_no_rows(spark):
    for operator in (audit_conversations, edit_conversations, repair_conversations):
        assert collect_sorted_rows(operator(make_turns_df(spark, {}))) == []


def test_audits_large_conversation_with_one_shuffle(spark):
    num_turns, missing_turn = 120_000, 70_001
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    turns = (
        spark.range(num_turns)
        .filter(col("id") != missing_turn)
        .select(lit("chat"), "id", role, concat("id", lit(".")))
    )
    audits = audit_conversations(turns.toDF("conv_id", "turn", "role", "text"))
    assert get_physical_plan(audits).count("Exchange") == 1
    lines = [
        f"{('user', 'assistant')[turn % 2]}:{'' if turn == missing_turn else f'{turn}.'}"
        for turn in range(num_turns)
    ]
    edits = "K" * missing_turn + "I" + "K" * (num_turns - missing_turn - 1)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert collect_sorted_rows(audits) == [("chat", 1, 0, 0, 0, 1, 3, edits, digest)]


def test_rejects_zero_insert_cost():
    with pytest.raises(InputError):
        EditCosts(insert=0)
