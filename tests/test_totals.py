"""Tests for summing quantities without precision loss."""

import random
import struct
from datetime import datetime
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from stocktide.operators.series import daily_demand
from stocktide.operators.totals import merge_totals, exact_totals
from tests.support import LEDGER_SCHEMA, collect_sorted_rows


def make_quantities_df(spark, groups):
    rows = [
        {"key": key, "qty": qty, "n_rows": 1}
        for key, group in enumerate(groups)
        for qty in group
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_exact_totals_round_trip_single_values(spark):
    rng = random.Random(0)
    random_doubles = [
        struct.unpack("d", rng.randbytes(7) + bytes([rng.randrange(0x7F)]))[0]
        for _ in range(3000)
    ]
    edge_cases = [
        5e-324,
        1.7976931348623157e308,
        0.001,
        0.0009999999999999998,
        1e7,
        99999999.99999999,
        1e8,
        2e23,
        0.0,
    ]
    values = [
        *random_doubles,
        *edge_cases,
        *(-rng.random() * 10 ** rng.randint(-5, 9) for _ in range(3000)),
    ]
    totals = exact_totals(
        make_quantities_df(spark, [[value] for value in values]), ["key"]
    )
    assert collect_sorted_rows(totals.select("key", "qty")) == list(enumerate(values))


def test_direct_and_merged_totals_match_exact_decimal_sums(spark):
    rng = random.Random(1)
    groups = [
        [0.1, 0.2, -0.3],
        [1e300, 0.5, -1e300],
        *([rng.uniform(1, 1e6) for _ in range(50)] for _ in range(20)),
    ]
    quantities_df = make_quantities_df(
        spark, [*groups, [None, float("nan"), float("inf")]]
    )
    expected = [
        (key, float(sum(map(Fraction, map(repr, group)))), len(group))
        for key, group in enumerate(groups)
    ]
    partial_totals = exact_totals(
        quantities_df.withColumn("part", pmod(F.hash("qty"), lit(3))),
        ["key", "part"],
        n_rows=F.sum,
    )
    for totals in (
        exact_totals(quantities_df, ["key"], n_rows=F.sum),
        merge_totals(partial_totals, ["key"], n_rows=F.sum),
    ):
        assert collect_sorted_rows(totals.select("key", "qty", "n_rows")) == [
            *expected,
            (len(groups), 0, 3),
        ]


def test_daily_demand_sums_mixed_precision_and_selects_last_class_by_timestamp_and_line(
    spark,
):
    quantities = [0.1, 1 / 3, 99_999_999.999999, *[99_999_999.25] * 100, 0.0005, -0.2]
    noon = datetime(2024, 9, 8, 12)
    later = datetime(2024, 9, 8, 12, 0, 0, 1)
    rows = [
        (line_no, noon, 1, qty, "ABC"[line_no % 3])
        for line_no, qty in enumerate(quantities)
    ]
    rows += [
        (2**63 - 1, noon, 2, 1.0, "C"),
        (-(2**63), later, 2, 1.0, "A"),
        (500, later, 2, 1.0, None),
    ]
    rows += [(2**63 - 2, later, 3, 1.0, "A"), (2**63 - 3, later, 3, 1.0, "B")]
    assert collect_sorted_rows(
        daily_demand(spark.createDataFrame(rows, LEDGER_SCHEMA)).drop("day")
    ) == [
        (1, float(sum(map(Fraction, map(repr, quantities)))), 105, "C"),
        (2, 3, 3, "A"),
        (3, 2, 2, "A"),
    ]
