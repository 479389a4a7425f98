"""DataFrame and Column helpers shared by the other operators."""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, when

from wattmill.feeds import Feed
from wattmill.schema import to_ddl

SMALL_FRAME_MAX_BYTES = 32 * 2**20


def union_all(frames: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), frames)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def struct_of(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return struct(*named(fields))


def per_feed(feeds: Iterable[Feed], get_value: Callable[[Feed], object]) -> Column:
    """Select a column or constant by the row's ``source_name``, so that one query plan handles all feeds.

    The result is null for other sources, and for feeds whose value is None.
    """
    case_expr = when(lit(False), None)
    for feed in feeds:
        if (value := get_value(feed)) is not None:
            case_expr = case_expr.when(col("source_name") == feed.name, lit(value))
    return case_expr


def with_struct_fields(frame: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it exactly once per row.

    Spark inlines a projected expression into every filter and lambda that references it, which would
    re-parse a file for each of its records. Generator output is not inlined.

    ``fields`` must reference whole columns, never ``column.field``: Spark 4.1 can lose track of a generator's
    other input columns when it applies nested column pruning below the generator.
    """
    return frame.select("*", inline(array(fields)))


def create_literal_frame(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from literal rows, or an empty one if no rows are given."""
    if not rows:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), list(columns)),
        to_ddl(columns),
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is kept, so it can be recomputed after executor loss."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def is_small(frame: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is at most `SMALL_FRAME_MAX_BYTES`."""
    return (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_FRAME_MAX_BYTES
    )


def broadcast_if_small(frame: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size or row count is small enough.

    Intended for join inputs with a few fixed-width columns whose size Spark overestimates, such as a large
    table filtered to one market. The default limit covers ten years of half-hourly data for ten areas.
    Larger inputs fall back to a shuffle join.
    """
    return broadcast(frame) if is_small(frame) or frame.count() <= max_rows else frame
