"""Verify that every query runs on empty and edge-case tables and returns the same schema."""

import inspect

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from stocktide.errors import InputError
from stocktide.queries import (
    augmentation,
    baselines,
    ledgers,
    planning,
    series,
    streams,
)
from tests.support import column_types

QUERIES = [
    function
    for module in (augmentation, baselines, ledgers, planning, series, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]
FILE_INPUT_QUERIES = (planning.backtest_from_files, planning.forecast_from_files)
GRAND_TOTAL_QUERIES = (augmentation.backfill_plan, augmentation.provenance_totals)
QUANTITY_PASSTHROUGH_QUERIES = (
    ledgers.write_sorted_ledger,
    ledgers.merge_ledger_updates,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_edge_case_and_empty_tables(
    answer, awkward_dir, empty_dir, query
):
    result = answer(query, awkward_dir)
    assert result.num_rows > 0
    if query not in QUANTITY_PASSTHROUGH_QUERIES:
        float_columns = [
            column for column in result.columns if pa.types.is_floating(column.type)
        ]
        assert all(
            pc.all(pc.is_finite(column), min_count=0).as_py()
            for column in float_columns
        )
    if query in FILE_INPUT_QUERIES:
        with pytest.raises(InputError):
            answer(query, empty_dir)
    else:
        empty_result = answer(query, empty_dir)
        assert column_types(empty_result) == column_types(result)
        assert empty_result.num_rows == (query in GRAND_TOTAL_QUERIES)
