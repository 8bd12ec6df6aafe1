"""Boundary-value tests for column expressions. The malformed input strings are synthetic."""

import math
import statistics
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from stocktide.functions import arrays, dates, policy, text
from stocktide.settings import ForecastFilter, ServicePolicy
from tests.awkward import BAD_DATES


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"material int, value {data_type}"
    )
    return (
        df.orderBy("material")
        .select(function(col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_read_timestamp_accepts_only_iso_format_by_default(spark):
    valid_dates = [
        "2024-02-29",
        " 2024-01-02 03:04:05\n",
        "2024-09-08T00:30:00",
        "0001-01-01",
        "1582-10-10",
    ]
    assert apply(spark, text.read_timestamp, valid_dates) == [
        datetime(2024, 2, 29),
        datetime(2024, 1, 2, 3, 4, 5),
        datetime(2024, 9, 8, 0, 30),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
    ]
    assert set(apply(spark, text.read_timestamp, BAD_DATES)) == {None}


def test_read_timestamp_with_custom_pattern(spark):
    inputs = [
        " 08/09/2024 00:30",
        "17/03/2023",
        "30/02/2023",
        "2023-03-17",
        "17/03/2023 later",
        "",
        None,
    ]
    inputs += [
        "17/03/2023|junk",
        "17/03/2023,",
        '"17/03/2023"',
        "17/03/2023\njunk",
        '17/03/2023",x',
    ]
    timestamps = apply(
        spark, lambda value: text.read_timestamp(value, "dd/MM/yyyy[ HH:mm]"), inputs
    )
    assert timestamps == [
        datetime(2024, 9, 8, 0, 30),
        datetime(2023, 3, 17),
        *[None] * 10,
    ]


def test_fractional_seconds_are_parsed_only_when_enabled(spark):
    inputs = [
        f"2024-01-02 03:04:05{suffix}"
        for suffix in (".5", ".500000000", ".1234569", ".", ".1234567890", ".5x")
    ]
    timestamps = apply(
        spark,
        lambda value: text.read_timestamp(value, fractions=True),
        [*inputs, "2024-01-02.5"],
    )
    assert [ts and ts.microsecond for ts in timestamps] == [
        500_000,
        500_000,
        123_456,
        None,
        None,
        None,
        None,
    ]
    assert set(apply(spark, text.read_timestamp, inputs)) == {None}


def test_numbers_must_be_finite_decimals(spark):
    assert apply(spark, text.read_number, ["-3", " +2.5\t", "1E2", ".5", "5."]) == [
        -3,
        2.5,
        100,
        0.5,
        5,
    ]
    invalid = [
        "x",
        "NaN",
        "Infinity",
        "-1e999",
        "1,200",
        "3-",
        "2d",
        "๑๒",
        "",
        None,
        "1" * 50_000 + "x",
    ]
    assert set(apply(spark, text.read_number, invalid)) == {None}


def test_serial_dates_round_to_seconds_and_are_null_out_of_range(spark):
    serial_dates = [
        0.0,
        45292.5,
        45292.999999,
        -693593.0,
        -693593.5,
        2958465.99999,
        2958466.0,
        1e300,
    ]
    assert apply(spark, text.serial_timestamp, serial_dates, "double") == [
        datetime(1899, 12, 30),
        datetime(2024, 1, 1, 12),
        datetime(2024, 1, 2),
        datetime(1, 1, 1),
        None,
        datetime(9999, 12, 31, 23, 59, 59),
        None,
        None,
    ]


def test_normalize_class_trims_and_uppercases(spark):
    classes = [" a ", "b\t", " C　", " ", "ａ", "a  b", None]
    assert apply(spark, text.normalize_class, classes) == [
        "A",
        "B",
        "C",
        "",
        "Ａ",
        "A  B",
        None,
    ]


def test_unknown_classes_use_default_service_factor(spark):
    assert apply(spark, policy.service_factor, ["A", "B", "C", "X", None]) == [
        2.33,
        1.645,
        1.28,
        1.645,
        1.645,
    ]
    custom_policy = ServicePolicy(factors={"X": 3}, default_factor=1)
    assert apply(
        spark,
        lambda item_class: policy.service_factor(item_class, custom_policy),
        ["A", "X"],
    ) == [1.0, 3.0]


def test_predictions_round_half_to_even(spark):
    assert apply(
        spark, policy.round_prediction, [0.5, 2.5, -0.7, 3.5, None], "double"
    ) == [0, 2, 0, 4, None]


def test_quantity_overflow_error_identifies_material(spark):
    with pytest.raises(PySparkException, match="Material 1 "):
        apply(spark, policy.round_prediction, [3.0, 1e20], "double")


@pytest.mark.parametrize(
    ("day", "gate", "expected"),
    [
        (date(2025, 6, 6), ForecastFilter(), [0, 0, 1, 2, 2, 4]),
        (date(2025, 6, 7), ForecastFilter(), [0] * 6),
        (date(2025, 6, 8), ForecastFilter(), [0] * 6),
        (
            date(2025, 6, 8),
            ForecastFilter(threshold=2, closed_days=()),
            [0, 0, 0, 0, 2, 4],
        ),
    ],
)
def test_forecast_filter_zeroes_closed_days_and_predictions_below_threshold(
    spark, day, gate, expected
):
    predictions = [-1.0, 0.59, 0.6, 1.5, 2.5, 3.5]
    assert (
        apply(
            spark,
            lambda value: policy.gate_forecast(value, lit(day), gate),
            predictions,
            "double",
        )
        == expected
    )


def test_floating_point_error_does_not_increase_safety_stock(spark):
    sigmas = [0.0, 1e-13, 0.1 + 0.2, 0.30001]
    assert apply(
        spark, lambda sigma: policy.safety_stock(lit(10.0), sigma), sigmas, "double"
    ) == [0, 0, 3, 4]


def test_month_sine_is_exactly_zero_in_june_and_december(spark):
    days = [date(2024, month, 1) for month in range(1, 13)]
    sines = apply(
        spark, lambda day: dates.calendar_features(day)["month_sin"], days, "date"
    )
    assert sines == pytest.approx(
        [math.sin(2 * math.pi * day.month / 12) for day in days], abs=1e-15
    )
    assert [repr(sines[5]), repr(sines[11])] == ["0.0", "0.0"]


def test_date_range_is_empty_when_end_precedes_start(spark):
    start = lit(date(2024, 2, 28))
    ends = [date(2024, 2, 1), date(2024, 2, 28), date(2024, 3, 1), None]
    date_ranges = apply(spark, lambda end: dates.date_range(start, end), ends, "date")
    assert [len(days) for days in date_ranges] == [0, 1, 3, 0]


def test_array_std_is_zero_for_constant_values_and_stable_for_large_values(spark):
    large_values = [1e9 + offset for offset in range(30)]
    values = [[0.1] * 30, large_values, [3.0], []]
    population_std = apply(spark, arrays.array_std, values, "array<double>")
    sample_std = apply(
        spark,
        lambda array: arrays.array_std(array, sample=True),
        values,
        "array<double>",
    )
    assert population_std == [
        0.0,
        pytest.approx(statistics.pstdev(large_values)),
        0.0,
        None,
    ]
    assert sample_std == [
        0.0,
        pytest.approx(statistics.stdev(large_values)),
        None,
        None,
    ]
