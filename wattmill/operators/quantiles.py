"""Exact percentiles of groups that may be too large to sort or hold in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from wattmill.functions.market_time import floor_divide


def exact_percentiles(
    df: DataFrame,
    key_columns: Sequence[str],
    value_column: str,
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the two values that bound each percentile per key, as ``p50_low``, ``p50_high`` and so on.

    For ``n`` values in ascending order, the low value is at rank ``ceil(n * p / 100)`` and the high value at
    ``floor(n * p / 100) + 1``. They differ only when the percentile falls between two ranks.

    An approximate quantile sketch first finds a narrow range guaranteed to contain those ranks. A second pass
    only counts the values outside that range, so just about ``6 / accuracy`` of each group is sorted.
    Keys and values must not be null, and ``percents`` must be strictly between 0 and 100.
    """
    margin = 3 / accuracy
    fractions = [
        min(max(percent / 100 + sign * margin, 0.0), 1.0)
        for percent in percents
        for sign in (-1, 1)
    ]
    bounds_df = df.groupBy(*key_columns).agg(
        percentile_approx(value_column, fractions, accuracy).alias("edges")
    )

    def assign_bin(index: int, percent: int) -> Column:
        low = col("edges")[2 * index]
        high = col("edges")[2 * index + 1]
        side = (
            when(col(value_column) < low, -1)
            .when(col(value_column) > high, 1)
            .otherwise(0)
        )
        return struct(
            lit(percent).alias("pct"),
            side.alias("side"),
            when(side == 0, col(value_column)).alias("held"),
        )

    bins = inline(
        array(*(assign_bin(index, percent) for index, percent in enumerate(percents)))
    )
    counts_df = (
        df.join(bounds_df, list(key_columns))
        .select(*key_columns, bins)
        .groupBy(*key_columns, "pct", "side", "held")
        .count()
    )
    window = Window.partitionBy(*key_columns, "pct")
    ranked_df = counts_df.withColumns(
        {
            "upto": F.sum("count").over(window.orderBy("side", "held")),
            "n": F.sum("count").over(window),
        }
    )

    def get_percentile_value(percent: int, rounding_offset: int) -> Column:
        rank = floor_divide(col("n") * percent + rounding_offset, 100)
        return F.min(when((col("pct") == percent) & (col("upto") >= rank), col("held")))

    rounding_offsets = {"low": 99, "high": 100}
    return ranked_df.groupBy(*key_columns).agg(
        *(
            get_percentile_value(p, rounding_offsets[bound]).alias(f"p{p}_{bound}")
            for p in percents
            for bound in rounding_offsets
        )
    )
