"""Test helpers for collecting and comparing results and inspecting query plans."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow to avoid converting timestamps to the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_to_utc(value) for value in column.to_pylist()]
                for column in table.columns
            ),
            strict=True,
        )
    )


def run_sql(location: str, query: str) -> pa.Table:
    """Run a DuckDB query against a directory of plain Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], ordered=False
) -> None:
    """Assert that both inputs have the same rows, including duplicates, within floating-point tolerance."""
    actual_rows = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df: DataFrame) -> int:
    """Execute a simple scan and return the number of files Spark read."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def get_operator_row_counts(
    df: DataFrame, operator: str, metric: str = "numOutputRows"
) -> list[int]:
    """Execute the DataFrame and return the row count of each plan operator with the given name."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == operator:
            counts.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(children.apply, range(children.size()))
    return counts


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        str(_to_utc(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
