import pyarrow as pa
import pyarrow.parquet as pq

from stocktide.llm.stored_order import add_storage_row_number
from stocktide.session import session_settings
from tests.llm.support import make_dataframe, get_physical_plan


def test_row_numbers_follow_file_order_regardless_of_input_splits(spark, tmp_path):
    conflicting_columns = ["_metadata", "file", "row", "a.b"]
    for part, ids in {
        0: range(1, 4),
        1: range(0),
        99_999: range(4, 900),
        100_000: range(900, 950),
    }.items():
        values = pa.array(ids, pa.int64())
        columns = dict.fromkeys(conflicting_columns, values) | {
            "position": pa.nulls(len(values), pa.int64())
        }
        pq.write_table(
            pa.table(columns), tmp_path / f"part-{part:05}.parquet", row_group_size=100
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        numbered_df = add_storage_row_number(
            spark.read.parquet(str(tmp_path)), "position"
        )
        assert sorted(numbered_df.collect()) == [
            (row_number,) * 5 for row_number in range(1, 950)
        ]
    assert numbered_df.columns == [
        *conflicting_columns,
        "position",
    ] and "hashpartitioning" not in get_physical_plan(numbered_df)


def test_in_memory_rows_are_numbered_in_input_order(spark):
    numbered_df = add_storage_row_number(
        make_dataframe(spark, [(9, "a"), (None, None), (3, ""), (3, "")]), "position"
    )
    assert sorted(numbered_df.select("position", "doc_id").collect()) == [
        (1, 9),
        (2, None),
        (3, 3),
        (4, 3),
    ]
    assert add_storage_row_number(make_dataframe(spark, []), "position").collect() == []
