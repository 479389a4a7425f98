"""Every report with a reference SQL query returns the same columns, types and rows as that query."""

from importlib.resources import files

import pytest

from tests.helpers import assert_same_rows, collect_rows, run_sql
from wattmill import reports
from wattmill.reports import (
    areas,
    generation,
    grid,
    landing,
    lineage,
    markets,
    saved_queries,
    warehouse_quality,
)

REPORT_MODULES = (
    areas,
    generation,
    grid,
    landing,
    lineage,
    markets,
    saved_queries,
    warehouse_quality,
)
REPORT_NAMES = sorted(
    path.name.removesuffix(".sql") for path in (files(reports) / "sql").iterdir()
)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_reference_sql(spark, location, name):
    (report,) = {
        getattr(module, name) for module in REPORT_MODULES if hasattr(module, name)
    }
    reference_sql = reports.get_reference_sql(name)
    actual = report(spark, location).toArrow()
    expected = run_sql(location, reference_sql)
    assert actual.column_names == expected.column_names
    assert [column.type.id for column in actual.schema] == [
        column.type.id for column in expected.schema
    ]
    assert_same_rows(
        collect_rows(actual),
        collect_rows(expected),
        ordered="\nORDER BY" in reference_sql,
    )
