"""Reference conversation repair: uniform-cost search over edit sequences, with ties broken in ASCII order."""

import hashlib
import heapq
import re
from itertools import pairwise

WELL_FORMED = re.compile("(s?(ua)+)?")
VALID_PREFIX = re.compile("s?(ua)*u?")


def sort_turns(rows: list[tuple]) -> list[tuple]:
    normalized = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(
        normalized,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        ),
    )


def find_faults(rows: list[tuple]) -> list[str | None]:
    def classify_turn(index, role, text):
        if not re.search(r"[^\x20\x09-\x0D]", text):
            return "blank"
        if (role, text) in [row[1:] for row in rows[:index]]:
            return "duplicate"
        return None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"

    return [classify_turn(index, *row[1:]) for index, row in enumerate(rows)]


def min_cost_repair(
    rows: list[tuple], rerole=3, delete=4, insert=3, truncated=3
) -> tuple[int, str, tuple]:
    """Return the minimum cost, edits and repaired `(role, text)` pairs for rows sorted by `sort_turns`."""
    faults = find_faults(rows)
    queue = [(0, "", 0, ())]
    while True:
        cost, edits, position, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in repaired)
        if position == len(rows) and WELL_FORMED.fullmatch(initials):
            return cost, edits, repaired
        if not VALID_PREFIX.fullmatch(initials):
            continue
        candidates = [(insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            (_, role, text), penalty = rows[position], truncated * (
                faults[position] == "truncated"
            )
            candidates.append((delete, "D", []))
            if faults[position] not in ("blank", "duplicate"):
                candidates.append((penalty, "K", [(role, text)]))
                candidates += [
                    (penalty + rerole, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, added in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edits + edit,
                    position + (edit != "I"),
                    (*repaired, *added),
                ),
            )


def audit_conversation(rows: list[tuple], **costs: int) -> tuple:
    """Return counts of missing turns, each fault and invalid role transitions, then the cost, edits and digest."""
    rows = sort_turns(rows)
    turns, (cost, edits, repaired) = {row[0] for row in rows} - {None}, min_cost_repair(
        rows, **costs
    )
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(
            find_faults(rows).count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(rows)
        ),
        cost,
        edits,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
