"""Repair the structure of chat transcripts using the minimum-cost edits from `turn_edits`.

Rows are shuffled once, by conversation, and then only sorted and streamed. A backward dynamic programming pass runs
from the last turn to the first. It carries four costs across Arrow batches and stores 16 bits of backpointers on each
row. A Spark sort then reverses the rows, spilling very large conversations to disk, and a forward pass follows the
backpointers. A whole conversation is therefore never held in memory.

The input has `conv_id, turn, role, text`; other columns are ignored. Rows are ordered by turn, nulls first, with ties
broken by role and text. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
Texts are read in full regardless of length. Repeated rows count as duplicates, and empty input returns no rows.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktide.llm.batches import batch_by_size, rows
from stocktide.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    VALID_ROLE_TRANSITIONS,
    TRUNCATED,
    Edit,
    EditCosts,
    terminal_costs,
    reconstruct_edits,
    step_back,
)
from stocktide.operators.partitioning import join_null_safe

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_BYTES_AT_ONCE, _BYTES_PER_ROW = 4 << 20, 512
_EDIT_SCHEMA = """
    step long, edit string, cost long, turn long, given_role string, fault string, role string, text binary
"""
_AUDIT_SCHEMA = """
    gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string
"""


def edit_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return one row per edit, with the fields of `Edit` and a zero-based `step` within each conversation.

    A row's `fault` is the first that applies: blank (whitespace only), duplicate (same role and text as an earlier
    row) or truncated (no closing `.`, `!` or `?`). Blank and duplicate rows are always deleted. Among repairs of equal
    cost, the one whose sequence of edit codes sorts first in ASCII order is chosen.
    """
    edits = _map_conversation_edits(
        turns,
        costs,
        lambda conv_edits: ((step, *edit) for step, edit in enumerate(conv_edits)),
        _EDIT_SCHEMA,
    )
    return edits.withColumn("text", col("text").cast("string"))


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Apply the edits from `edit_conversations` and return `conv_id, turn, role, text`, renumbering turns from 0."""

    def renumber_turns(edits: Iterator[Edit]) -> Iterator[tuple]:
        return (
            (turn, edit.role, edit.text)
            for turn, edit in enumerate(edit for edit in edits if edit.edit != "D")
        )

    repaired = _map_conversation_edits(
        turns, costs, renumber_turns, "turn long, role string, text binary"
    )
    return repaired.withColumn("text", col("text").cast("string"))


def audit_conversations(
    turns: DataFrame, expected: DataFrame | None = None, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Summarize the output of `edit_conversations` in one row per conversation.

    `gaps` counts missing turn numbers between the first and last turn, and `illegal` counts invalid role transitions
    between adjacent rows. `audit` concatenates the edit codes, and `repaired_sha256` hashes the repaired turns as
    `role:text` lines. If `expected` (a table of `conv_id`) is given, IDs with no input rows are reported as empty.
    """
    audits = _map_conversation_edits(
        turns, costs, lambda edits: [_audit_edits(edits)], _AUDIT_SCHEMA
    )
    if expected is None:
        return audits
    audit_columns = audits.columns[1:]
    ids = expected.select("conv_id").union(turns.select("conv_id")).distinct()
    return join_null_safe(ids, audits, ["conv_id"], "left").fillna(
        dict(zip(audit_columns, _audit_edits(iter([]))))
    )


def _map_conversation_edits(
    turns: DataFrame, costs: EditCosts, build_rows: Callable, output_ddl: str
) -> DataFrame:
    """Apply `build_rows` to each conversation's edit stream, returning `conv_id` plus the columns in `output_ddl`."""
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (conv_id, *result)
            for conv_id, conv_rows in groupby(rows(batches), itemgetter(0))
            for result in build_rows(
                reconstruct_edits(costs, (row[1:] for row in conv_rows))
            )
        )
        for chunk in batch_by_size(results, _estimate_row_bytes, _BYTES_AT_ONCE):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    return _with_backpointers(_with_faults(turns), costs).mapInArrow(
        apply_edits, schema
    )


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add a `fault` column, partitioning by conversation and sorting each conversation in reverse turn order."""
    filled_columns = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    by_conv = turns.select(
        "conv_id", col("turn").cast("long"), *filled_columns
    ).repartition("conv_id")
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_character = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(col("last_character") == "", BLANK)
        .when(col("copy") > 1, DUPLICATE)
        .when(~col("last_character").isin(*_SENTENCE_ENDS), TRUNCATED)
    )
    annotated = by_conv.withColumns(
        {"copy": occurrence, "last_character": last_character}
    )
    return annotated.sortWithinPartitions(
        *map(desc, [*by_conv.columns, "copy"])
    ).select(*by_conv.columns, fault.alias("fault"))


def _with_backpointers(reversed_turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Add a `pointers` column to the output of `_with_faults` and restore ascending turn order."""

    def compute_backpointers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cached_step = cache(partial(step_back, costs))
        end_costs = terminal_costs(costs)
        current_id = object()
        costs_to_go = None
        for frame in frames:
            pointers = []
            for conv_id, role, fault in zip(
                *(frame[name].tolist() for name in ("conv_id", "role", "fault"))
            ):
                if conv_id is not current_id and conv_id != current_id:
                    current_id, costs_to_go = conv_id, end_costs
                costs_to_go, row_pointers = cached_step(costs_to_go, role[:1], fault)
                pointers.append(row_pointers)
            yield frame.assign(pointers=pointers)

    # Cast numbers to strings to preserve precision: pandas converts a long column to doubles if it contains a null.
    original_types = {
        name: reversed_turns.schema[name].dataType for name in ("conv_id", "turn")
    }
    udf_input = reversed_turns.withColumns(
        {name: col(name).cast("string") for name in original_types}
    )
    udf_input = udf_input.withColumn("text", col("text").cast("binary"))
    with_pointers = udf_input.mapInPandas(
        compute_backpointers,
        StructType(list(udf_input.schema)).add("pointers", "integer"),
    )
    ordered = with_pointers.withColumn(
        "place", monotonically_increasing_id()
    ).sortWithinPartitions(desc("place"))
    return ordered.drop("place").withColumns(
        {name: col(name).cast(dtype) for name, dtype in original_types.items()}
    )


def _audit_edits(edits: Iterator[Edit]) -> tuple:
    faults = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = b""
    gaps = 0
    illegal = 0
    cost = 0
    last_turn = None
    last_role = None
    for edit in edits:
        audit.append(ord(edit.edit))
        faults[edit.fault] += 1
        cost += edit.cost
        if edit.edit != "D":
            digest.update(b"%b%b:%b" % (separator, edit.role.encode(), edit.text))
            separator = b"\n"
        if edit.edit != "I":
            gaps += 0 if last_turn is None else max(edit.turn - last_turn - 1, 0)
            illegal += (
                last_role is not None
                and last_role[:1] + edit.given_role[:1] not in VALID_ROLE_TRANSITIONS
            )
            last_turn, last_role = edit.turn, edit.given_role
    return (
        gaps,
        faults[BLANK],
        faults[DUPLICATE],
        faults[TRUNCATED],
        illegal,
        cost,
        audit.decode(),
        digest.hexdigest(),
    )


def _estimate_row_bytes(row: tuple) -> int:
    return _BYTES_PER_ROW + sum(
        len(value) for value in row if isinstance(value, (str, bytes))
    )
