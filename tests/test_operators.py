"""Operators that partition a series across tasks return the same results as a single sequential pass."""

import math
import random
import statistics
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif

from tests.helpers import assert_same_rows, get_operator_row_counts, collect_rows
from wattmill.operators import series
from wattmill.operators.frames import broadcast_if_small, create_literal_frame
from wattmill.operators.quantiles import exact_percentiles
from wattmill.schema import TS_COLUMN

STEP = timedelta(minutes=30)


@pytest.fixture(scope="module")
def readings():
    """Return one series with multi-day runs of equal values, multi-week gaps and a few off-grid timestamps."""
    rng = random.Random(1)
    ts = datetime(1969, 12, 20)
    value = 0.1
    points = []
    for _ in range(3_000):
        ts += rng.choice([STEP] * 200 + [STEP / 2, 2 * STEP, 1_000 * STEP])
        value = rng.choice([value] * 100 + [0.1, 2.0, 1e9])
        points.append((ts, value))
    return points


@pytest.fixture(scope="module")
def frame(spark, readings):
    return create_literal_frame(
        spark,
        {"id": "int", TS_COLUMN: "timestamp_ntz", "value": "double"},
        [(1, *p) for p in readings],
    )


def test_find_gaps(frame, readings):
    gaps_df = series.find_gaps(frame, ["id"], 30).select(
        f"previous.{TS_COLUMN}", TS_COLUMN, "n_missing"
    )
    assert_same_rows(
        gaps_df,
        [
            (a, b, math.ceil((b - a) / STEP) - 1)
            for (a, _), (b, _) in pairwise(readings)
            if b - a > STEP
        ],
    )


@pytest.mark.parametrize("min_rows", [1, 100])
def test_find_runs(frame, readings, min_rows):
    runs = [[readings[0]]]
    for (prev_ts, prev_value), (ts, value) in pairwise(readings):
        if ts - prev_ts != STEP or prev_value != value:
            runs.append([])
        runs[-1].append((ts, value))
    expected = [
        (run[0][1], run[0][0], run[-1][0], len(run))
        for run in runs
        if run[0][1] != 2 and len(run) >= min_rows
    ]
    runs_df = series.find_runs(
        frame, ["id"], nullif("value", lit(2.0)), 30, min_rows=min_rows
    )
    assert expected
    assert_same_rows(
        runs_df.select("state", "first_time", "last_time", "n_rows"), expected
    )


def test_with_row_number(frame, readings):
    timestamps = [ts for ts, _ in readings]
    numbered_df = series.with_row_number(frame, ["id"], [TS_COLUMN], "no").select(
        "no", TS_COLUMN, "next_time"
    )
    assert_same_rows(
        numbered_df,
        [
            (row_no, *pair)
            for row_no, pair in enumerate(pairwise([*timestamps, None]), 1)
        ],
    )


def test_with_offset_values(frame, readings):
    values_by_ts = dict(readings)
    result_df = series.with_offset_values(
        frame, ["id"], "value", {"before": -30, "later": 3_000}
    )
    expected = [
        (ts, values_by_ts.get(ts - STEP), values_by_ts.get(ts + 100 * STEP))
        for ts in values_by_ts
    ]
    assert_same_rows(result_df.select(TS_COLUMN, "before", "later"), expected)


def test_trailing_statistics(frame, readings):
    expected = []
    for index, (ts, _) in enumerate(readings):
        history = [
            value
            for past_ts, value in readings[max(index - 100, 0) : index]
            if past_ts >= ts - timedelta(days=1)
        ]
        stddev = statistics.stdev(history) if len(set(history)) > 1 else None
        expected.append(
            (ts, len(history), statistics.fmean(history) if history else None, stddev)
        )
    assert_same_rows(
        series.trailing_day_statistics(frame, ["id"], "value").drop("id", "value"),
        expected,
    )


def test_trailing_statistics_run_in_linear_time_on_dense_series(spark):
    per_second_ts = expr("TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * id")
    dense_df = spark.range(200_000).select(
        lit(1).alias("key"),
        per_second_ts.alias(TS_COLUMN),
        (col("id") % 2 * 1.0).alias("value"),
    )
    full_windows_df = series.trailing_day_statistics(dense_df, ["key"], "value").filter(
        "n_history = 86400"
    )
    assert collect_rows(
        full_windows_df.groupBy(F.round("mean", 9), F.round("stddev", 4)).count()
    ) == [(0.5, 0.5, 200_000 - 86_400)]


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = {
        size: sorted(
            rng.choice([0.0, rng.gauss(0, 1)]) + size % 2 * rng.random()
            for _ in range(size)
        )
        for size in (1, 2, 3, 20, 100, 5_001, 20_000)
    }
    values = [(size, value) for size, group in groups.items() for value in group]
    df = create_literal_frame(
        spark, {"size": "int", "value": "double"}, rng.sample(values, len(values))
    ).repartition(7)
    expected = [
        (
            n,
            *(
                group[rank - 1]
                for p in (1, 50, 95)
                for rank in (-(-n * p // 100), n * p // 100 + 1)
            ),
        )
        for n, group in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(df, ["size"], "value", [1, 50, 95], accuracy), expected
    )


def test_broadcast_if_small_respects_max_rows(spark):
    large_df = spark.range(10_000_000)
    small_df = large_df.filter("id < 10")
    assert broadcast_if_small(large_df, max_rows=1_000) is large_df
    assert broadcast_if_small(small_df, max_rows=1_000) is not small_df


def test_short_runs_are_filtered_before_aggregation(spark):
    start, n_days = datetime(2024, 3, 1), 20
    values = [float(slot) for slot in range(48 * n_days)]
    values[10:16], values[20:25], values[45:51] = [-1.0] * 6, [-2.0] * 5, [-3.0] * 6
    points = [(1, start + slot * STEP, value) for slot, value in enumerate(values)]
    df = create_literal_frame(
        spark, {"id": "int", TS_COLUMN: "timestamp_ntz", "value": "double"}, points
    )
    runs_df = series.find_runs(df, ["id"], col("value"), 30, min_rows=6).select(
        "state", "first_time", "n_rows"
    )
    assert max(get_operator_row_counts(runs_df, "HashAggregate")) == 2 * n_days + 1
    assert_same_rows(
        runs_df, [(-1.0, start + 10 * STEP, 6), (-3.0, start + 45 * STEP, 6)]
    )
