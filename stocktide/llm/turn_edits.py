"""Compute and apply the minimum-cost edits that make a conversation well formed, one row at a time.

A well-formed conversation is either empty or has an optional system turn followed by one or more user/assistant pairs.
Roles are identified by their first letter. A row is kept (K), reassigned to the expected role (R) or deleted (D), and
an empty turn with the expected role can be inserted (I) anywhere.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from stocktide.errors import InputError

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# State machine for the repaired prefix of a conversation. The tuples are indexed by state: the expected role, the state
# that role transitions to, and the number of turns missing if the conversation ends in that state.
_EMPTY, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_MISSING_TURNS = (0, 2, 1, 0)

# Candidate edit sequences for one row, including preceding inserts, in ASCII order. None is a prefix of another, so
# breaking cost ties by this order at every row yields the lexicographically smallest audit string overall.
_EDIT_SEQUENCES = ("D", "ID", "IID", "IIK", "IIR", "IK", "IR", "K", "R")
_EDIT_SEQUENCE_BITS = 4

CostsToGo = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a row is free, and a truncated row adds `truncated` unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise InputError(
                "No edit may have a negative cost, and inserting must have a positive one."
            )

    def of(self, edit: str, fault: str | None) -> int:
        if edit in "DI":
            return self.delete if edit == "D" else self.insert
        return self.rerole * (edit == "R") + self.truncated * (fault == TRUNCATED)


class Edit(NamedTuple):
    """A single edit and its resulting turn. `turn` and `given_role` are None for an inserted turn."""

    edit: str
    cost: int
    turn: int | None
    given_role: str | None
    fault: str | None
    role: str
    text: bytes


def terminal_costs(costs: EditCosts) -> CostsToGo:
    """Return the cost of ending the conversation in each state."""
    return tuple(n_missing * costs.insert for n_missing in _MISSING_TURNS)


def step_back(
    costs: EditCosts, after: CostsToGo, initial: str, fault: str | None
) -> tuple[CostsToGo, int]:
    """Return the costs-to-go before a row and the row's pointers, given the costs-to-go after it.

    The pointers pack the index of each state's best edit sequence into 16 bits. Costs are normalized relative to the
    cheapest state, so they take few distinct values and results can be cached.
    """
    best = [
        min(
            (sum(costs.of(edit, fault) for edit in edits) + after[next_state], index)
            for index, edits in enumerate(_EDIT_SEQUENCES)
            if (next_state := _next_state(state, edits, initial, fault)) is not None
        )
        for state in _STATES
    ]
    pointers = sum(
        index << _EDIT_SEQUENCE_BITS * state for state, (_, index) in enumerate(best)
    )
    return tuple(cost - min(best)[0] for cost, _ in best), pointers


def reconstruct_edits(costs: EditCosts, rows: Iterable[tuple]) -> Iterator[Edit]:
    """Yield the edits for one conversation from its ordered `(turn, role, text, fault, pointers)` rows."""
    state = _EMPTY
    for turn, role, text, fault, pointers in rows:
        for edit in _EDIT_SEQUENCES[
            (pointers >> _EDIT_SEQUENCE_BITS * state) % (1 << _EDIT_SEQUENCE_BITS)
        ]:
            if edit == "I":
                yield _make_insert_edit(costs, state)
            else:
                new_role = _EXPECTED_ROLE[state] if edit == "R" else role
                yield Edit(
                    edit, costs.of(edit, fault), turn, role, fault, new_role, text
                )
            state = _next_state(state, edit, role[:1], fault)
    while _MISSING_TURNS[state]:
        yield _make_insert_edit(costs, state)
        state = _STATE_AFTER_EXPECTED_ROLE[state]


def _make_insert_edit(costs: EditCosts, state: int) -> Edit:
    return Edit("I", costs.insert, None, None, None, _EXPECTED_ROLE[state], b"")


def _next_state(state: int, edits: str, initial: str, fault: str | None) -> int | None:
    """Return the state after applying `edits` at a row, or None if the transition is invalid."""
    for edit in edits:
        if edit in "KR" and fault in (BLANK, DUPLICATE):
            return None
        if edit == "K" and initial != _EXPECTED_ROLE[state][0]:
            return _AFTER_SYSTEM if (state, initial) == (_EMPTY, "s") else None
        if edit != "D":
            state = _STATE_AFTER_EXPECTED_ROLE[state]
    return state
