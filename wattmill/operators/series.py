"""Window operations on time series that avoid processing a whole series in one task.

A window partitioned only by series key would send that series' entire history to a single task. These
operators partition each series into time buckets, process each bucket separately, and then reconcile the
bucket boundaries using at most two rows per bucket. The results are identical to an unbucketed window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)
from pyspark.sql.types import TimestampType

from wattmill.functions.market_time import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_day,
    epoch_micros,
    floor_divide,
    minutes,
)
from wattmill.operators.frames import named
from wattmill.schema import TS_COLUMN

BUCKET_COLUMN = "time_bucket"

# Readings are bucketed by day. Fetches arrive in bursts, so instants (TimestampType) are bucketed by hour.
INSTANT_BUCKET_SECONDS = 3_600


class RunAggregate(NamedTuple):
    """An aggregate over a run. ``combine`` (sum, min or max) is applied to rows and again to partial results."""

    combine: Callable[[Column], Column]
    value: Column


def with_previous(
    df: DataFrame,
    key_columns: Sequence[str],
    condition: Column,
    order: Sequence[str] = (TS_COLUMN,),
    values: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that have a previous row in their series and satisfy ``condition``.

    Adds ``previous``, a struct of the previous row's ``order`` and ``values`` columns, which ``condition``
    can reference. The first ``order`` column must be a timestamp.
    """
    bucket_window = Window.partitionBy(*key_columns, BUCKET_COLUMN).orderBy(*order)
    reading = struct(*order, *values)
    lagged_df = _with_time_bucket(df, order[0]).withColumns(
        {
            "previous": lag(reading).over(bucket_window),
            "is_last": lead(order[0]).over(bucket_window).isNull(),
        }
    )
    is_boundary = isnull("previous") | col("is_last")
    boundary_window = Window.partitionBy(
        *key_columns, when(~is_boundary, col(BUCKET_COLUMN))
    ).orderBy(*order)
    reconciled_df = lagged_df.filter(is_boundary | condition).withColumn(
        "previous", coalesce("previous", lag(reading).over(boundary_window))
    )
    return reconciled_df.filter(isnotnull("previous") & condition).drop(
        BUCKET_COLUMN, "is_last"
    )


def find_gaps(
    df: DataFrame,
    key_columns: Sequence[str],
    step_minutes: int,
    values: Sequence[str] = (),
) -> DataFrame:
    """Return rows more than one step after their ``previous`` row, with the number of missing steps as ``n_missing``."""
    step_micros = step_minutes * MICROS_PER_MINUTE
    gaps_df = with_previous(
        df,
        key_columns,
        col(TS_COLUMN) - col("previous")[TS_COLUMN] > minutes(step_minutes),
        values=values,
    )
    gap_micros = epoch_micros(col(TS_COLUMN)) - epoch_micros(col("previous")[TS_COLUMN])
    return gaps_df.withColumn("n_missing", floor_divide(gap_micros - 1, step_micros))


def with_row_number(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number per key as ``output_column``, and ``next_time``, which is null on a key's last row.

    The first ``order`` column must be the timestamp, and key columns must not be null.
    """
    time_column = order[0]
    bucketed_df = _with_time_bucket(df, time_column)
    key_window = Window.partitionBy(*key_columns).orderBy(BUCKET_COLUMN)
    bucket_stats_df = bucketed_df.groupBy(*key_columns, BUCKET_COLUMN).agg(
        F.count("*").alias("size"), F.min(time_column).alias("opening")
    )
    offsets_df = bucket_stats_df.select(
        *key_columns,
        BUCKET_COLUMN,
        (F.sum("size").over(key_window) - col("size")).alias("n_before"),
        lead("opening").over(key_window).alias("next_opening"),
    )
    bucket_window = Window.partitionBy(*key_columns, BUCKET_COLUMN).orderBy(*order)
    new_columns = {
        output_column: (col("n_before") + row_number().over(bucket_window)).cast("int"),
        "next_time": coalesce(lead(time_column).over(bucket_window), "next_opening"),
    }
    return (
        bucketed_df.join(offsets_df, [*key_columns, BUCKET_COLUMN])
        .withColumns(new_columns)
        .drop(BUCKET_COLUMN, "n_before", "next_opening")
    )


def with_offset_values(
    df: DataFrame,
    key_columns: Sequence[str],
    value_column: str,
    offsets: Mapping[str, int],
) -> DataFrame:
    """For each named offset, add the series' value exactly that many minutes after each row, or null if there is none.

    Rows near a bucket boundary are replicated into the adjacent bucket, so only one shuffle is needed. The
    bucket column is kept so that a subsequent `find_runs` can reuse the partitioning.
    """
    offset_micros = {
        name: offset * MICROS_PER_MINUTE for name, offset in offsets.items()
    }
    shifts = [0, *offset_micros.values()]

    def get_bucket(shift: int) -> Column:
        return floor_divide(col("micros") + shift, MICROS_PER_DAY)

    micros_df = df.withColumn("micros", epoch_micros(col(TS_COLUMN)))
    replicated_df = micros_df.withColumn(
        BUCKET_COLUMN,
        explode(sequence(get_bucket(-max(shifts)), get_bucket(-min(shifts)))),
    )
    bucket_window = Window.partitionBy(*key_columns, BUCKET_COLUMN).orderBy("micros")
    new_columns = {
        name: F.max(value_column).over(bucket_window.rangeBetween(shift, shift))
        for name, shift in offset_micros.items()
    }
    return (
        replicated_df.withColumns(new_columns)
        .filter(col(BUCKET_COLUMN) == get_bucket(0))
        .drop("micros")
    )


def trailing_day_statistics(
    df: DataFrame, key_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Compute rolling statistics of each series over the 24 hours before each row.

    Spark recomputes a sliding window frame for every row, which is quadratic for a dense series. Instead, the
    window is split into the rest of the previous day and the start of the current day, both running aggregates
    with constant cost per row. Their moments are pooled without subtracting large sums, to avoid precision loss.

    Returns:
        Each row's key, timestamp and value, plus ``n_history``, ``mean`` and the sample ``stddev``, which is
        null unless the values differ.
    """
    micros = epoch_micros(col(TS_COLUMN))
    time_of_day_df = df.select(
        *key_columns,
        TS_COLUMN,
        value_column,
        pmod(micros, lit(MICROS_PER_DAY)).alias("clock"),
    )
    replicated_df = time_of_day_df.withColumn("age", explode(lit([0, 1]))).withColumn(
        BUCKET_COLUMN, epoch_day(col(TS_COLUMN)) + col("age")
    )
    day_window = Window.partitionBy(*key_columns, BUCKET_COLUMN)

    def compute_moments(age_days: int, window: WindowSpec) -> Column:
        day_value = when(col("age") == age_days, col(value_column))
        running_window = window.rowsBetween(Window.unboundedPreceding, -1)
        aggregates = {
            "n": F.count,
            "mean": avg,
            "variance": var_pop,
            "low": F.min,
            "high": F.max,
        }
        return struct(
            *(
                agg(day_value).over(running_window).alias(name)
                for name, agg in aggregates.items()
            )
        )

    partial_stats = {
        "today": compute_moments(0, day_window.orderBy("clock")),
        "yesterday": compute_moments(1, day_window.orderBy(desc("clock"), desc("age"))),
    }
    today, yesterday = map(col, partial_stats)

    def compute_weighted_sum(stat_name: str) -> Column:
        return sum(
            coalesce(stats["n"] * stats[stat_name], lit(0.0))
            for stats in (today, yesterday)
        )

    count = today["n"] + yesterday["n"]
    mean_delta = coalesce(today["mean"] - yesterday["mean"], lit(0.0))
    sum_squared_deviations = compute_weighted_sum("variance") + try_divide(
        mean_delta * mean_delta * today["n"] * yesterday["n"], count
    )
    has_variance = least(today["low"], yesterday["low"]) < greatest(
        today["high"], yesterday["high"]
    )
    statistics = {
        "n_history": count,
        "mean": try_divide(compute_weighted_sum("mean"), count),
        "stddev": when(
            has_variance, sqrt(try_divide(sum_squared_deviations, count - 1))
        ),
    }
    return (
        replicated_df.withColumns(partial_stats)
        .filter(col("age") == 0)
        .select(*key_columns, TS_COLUMN, value_column, *named(statistics))
    )


def find_runs(
    df: DataFrame,
    key_columns: Sequence[str],
    state: Column,
    step_minutes: int | None,
    extra_aggregates: Mapping[str, RunAggregate] | None = None,
    *,
    order: Sequence[str] = (TS_COLUMN,),
    min_rows: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive rows that share a ``state`` and are one step apart (gaps and islands).

    Rows with a null state belong to no run. Without ``step_minutes``, consecutive rows can be any distance
    apart, and the state must never be null.

    Returns:
        One row per run, with the key, ``state``, ``first_time``, ``last_time``, ``n_rows``, the
        ``extra_aggregates``, and ``run_order``, which orders the runs within a key.
    """
    time_column = order[0]
    aggregates = {
        "first_time": RunAggregate(F.min, col(time_column)),
        "last_time": RunAggregate(F.max, col(time_column)),
        "n_rows": RunAggregate(F.sum, lit(1)),
        **(extra_aggregates or {}),
    }

    def flag_breaks(
        window: WindowSpec, end_column: str, start_column: str, is_adjacent: Column
    ) -> Column:
        continues_run = is_adjacent & (lag("state").over(window) == col("state"))
        if step_minutes:
            continues_run &= col(start_column) - lag(end_column).over(
                window
            ) == minutes(step_minutes)
        return when(continues_run, 0).otherwise(1)

    def count_breaks(window: WindowSpec) -> Column:
        return F.sum("breaks").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    bucket_window = Window.partitionBy(*key_columns, BUCKET_COLUMN).orderBy(*order)
    flags = {
        "breaks": flag_breaks(bucket_window, time_column, time_column, lit(True)),
        "opens": lag(time_column).over(bucket_window).isNull(),
        "closes": lead(time_column).over(bucket_window).isNull(),
    }
    flagged_df = (
        _with_time_bucket(df, time_column).withColumn("state", state).withColumns(flags)
    )
    if min_rows > 1:
        flagged_df = _drop_short_interior_runs(flagged_df, bucket_window, min_rows)
    partial_runs_df = (
        flagged_df.filter(isnotnull("state"))
        .withColumn("piece", count_breaks(bucket_window))
        .groupBy(*key_columns, BUCKET_COLUMN, "piece", "state")
        .agg(
            *named({name: agg.combine(agg.value) for name, agg in aggregates.items()}),
            *named({name: F.max(name) for name in ("opens", "closes")}),
        )
    )

    # Only partial runs at a bucket boundary share one window partition per key; the rest stay partitioned by bucket.
    is_boundary = col("opens") | col("closes")
    boundary_window = Window.partitionBy(*key_columns, "home").orderBy(
        BUCKET_COLUMN, "piece"
    )
    runs_df = (
        partial_runs_df.withColumn("home", when(~is_boundary, col(BUCKET_COLUMN)))
        .withColumn(
            "breaks",
            flag_breaks(
                boundary_window,
                "last_time",
                "first_time",
                col("opens") & lag("closes").over(boundary_window),
            ),
        )
        .withColumn("run", count_breaks(boundary_window))
        .groupBy(*key_columns, "home", "run", "state")
        .agg(
            *named({name: agg.combine(col(name)) for name, agg in aggregates.items()}),
            F.min(struct(BUCKET_COLUMN, "piece")).alias("run_order"),
        )
    )
    return runs_df.filter(col("n_rows") >= min_rows).drop("home", "run")


def _drop_short_interior_runs(
    flagged_df: DataFrame, bucket_window: WindowSpec, min_rows: int
) -> DataFrame:
    """Drop runs shorter than ``min_rows`` that do not touch a bucket boundary, using windows over the sorted rows.

    When the state changes often, nearly every row is its own run, and grouping would hold them all in memory.
    """
    run_starts_df = flagged_df.withColumn(
        "piece_start", when(col("breaks") == 1, row_number().over(bucket_window))
    )
    bounds = {
        "own_start": F.max("piece_start").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "next_start": expr("lead(piece_start) IGNORE NULLS").over(bucket_window),
    }
    run_start, next_start = map(col, bounds)
    is_candidate = (
        (run_start == 1) | next_start.isNull() | (next_start - run_start >= min_rows)
    )
    return (
        run_starts_df.withColumns(bounds)
        .filter(is_candidate)
        .drop("piece_start", *bounds)
    )


def _with_time_bucket(df: DataFrame, time_column: str) -> DataFrame:
    if BUCKET_COLUMN in df.columns:
        return df
    if isinstance(df.schema[time_column].dataType, TimestampType):
        return df.withColumn(
            BUCKET_COLUMN,
            floor_divide(unix_seconds(time_column), INSTANT_BUCKET_SECONDS),
        )
    return df.withColumn(BUCKET_COLUMN, epoch_day(col(time_column)))
