"""Unit tests for column expressions, using hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr

from tests import brute_force as model
from tests.helpers import collect_rows
from tests.samples import EDGE_CASE_CELLS
from wattmill.functions import cells, market_time
from wattmill.functions.metadata import metadata_text, merge_metadata
from wattmill.operators.frames import create_literal_frame

FULL_WIDTH_SPACE = "\N{IDEOGRAPHIC SPACE}"


def apply_column_function(spark, function, values, data_type="string"):
    df = create_literal_frame(
        spark, {"value": data_type}, [(value,) for value in values]
    )
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            cells.text,
            {"": None, "-": None, "－": None, " ": " ", "007": "007", "--": "--"},
        ),
        (
            cells.number,
            {
                "1,234.5": 1234.5,
                "-5": -5,
                f"1{FULL_WIDTH_SPACE}0": 10,
                ".5": 0.5,
                "5.": 5,
                "+1E2": 100,
                "9" * 400: None,
            },
        ),
        (
            cells.number,
            dict.fromkeys(
                [
                    "abc",
                    "1d",
                    "1f",
                    "0x1p3",
                    "NaN",
                    "Infinity",
                    "1e999",
                    "１",
                    "－",
                    ".",
                    "1.2.3",
                    "1-2",
                    "--1",
                ]
            ),
        ),
        (
            cells.date,
            {
                "2024/2/29": date(2024, 2, 29),
                " 2024-03-01 ": date(2024, 3, 1),
                "2023/02/29": None,
                "24/1/1": None,
            },
        ),
        (
            cells.code_minutes,
            {
                "1": 0,
                "48": 1_410,
                "49": 1_440,
                " 02 ": 30,
                "1.0": None,
                "-1": None,
                "00001": None,
            },
        ),
        (
            cells.label_minutes,
            {
                "00:00": 0,
                "24:00[kWh]": 1_440,
                "23:59": 1_439,
                "24:30": None,
                "0:30": None,
                "12:60": None,
            },
        ),
        (
            cells.update_time,
            {
                f"2024/4/1{FULL_WIDTH_SPACE}3:5": datetime(2024, 4, 1, 3, 5),
                "2024/04/01 03:05:00": None,
            },
        ),
    ],
)
def test_parses_cell_formats(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


@pytest.mark.parametrize(
    "name", ["number", "code_minutes", "label_minutes", "update_time"]
)
def test_edge_case_cells_match_reference_implementation(spark, name):
    values = [*EDGE_CASE_CELLS, None]
    assert apply_column_function(spark, getattr(cells, name), values) == [
        getattr(model, name)(value) for value in values
    ]


def test_composite_code_is_null_if_any_part_is_null(spark):
    parts = [["東京", "275kV", "線"], ["東京", None, "線"]]
    assert apply_column_function(
        spark, cells.composite_code, parts, "array<string>"
    ) == ["東京|275kV|線", None]


def test_market_time_ignores_session_time_zone_dst(spark):
    times = [
        datetime(2024, 3, 10, 2, 44, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    floored = apply_column_function(
        spark, lambda time: market_time.floor_time(time, 30), times, "timestamp_ntz"
    )
    assert floored == [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 30)]
    assert apply_column_function(
        spark, market_time.epoch_micros, times, "timestamp_ntz"
    ) == [1_710_038_645_000_000, -1]
    chunk_starts = apply_column_function(
        spark, lambda time: market_time.chunk_start(time, 30), times, "timestamp_ntz"
    )
    assert chunk_starts == [date(2024, 2, 17), date(1969, 12, 2)]


def test_fiscal_year_starts_in_april(spark):
    assert apply_column_function(
        spark, market_time.fiscal_year, [date(2024, 3, 31), date(2024, 4, 1)], "date"
    ) == [2023, 2024]


def test_timezone_aware_timestamp_is_converted_to_jst():
    assert market_time.to_naive_jst("2024-03-31T15:00:00+00:00") == datetime(2024, 4, 1)


def test_merge_metadata_keeps_last_value_even_if_null(spark):
    merged = merge_metadata(
        expr("map('b', '1', 'a', '1', 'c', '1')"), expr("map('b', NULL, 'c', '2')")
    )
    assert collect_rows(spark.range(1).select(metadata_text(merged))) == [
        ("a=1;b;c=2",)
    ]
