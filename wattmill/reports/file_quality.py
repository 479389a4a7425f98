"""Data quality reports that explain why landed files are rejected.

The quality gate stops at a file's first failed check. Each report here runs one check on every parsable
file, regardless of other failures, and lists all violations.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    when,
)

from wattmill.feeds import FEEDS
from wattmill.functions.metadata import header_signature
from wattmill.operators import checks
from wattmill.operators.gate import accept_files, validate_files
from wattmill.operators.rules import bound_rules, required_rules, table_rules
from wattmill.operators.scan import missing_headers, scan_files, unexpected_headers
from wattmill.sources.landing import read_landed_files, read_typed_files
from wattmill.sources.tables import Tables

FILE_KEY = ("file_id", "source_name")


def quality_gate(spark: SparkSession, location: str) -> DataFrame:
    """Return ``accepted`` or the first failed load check for each file, including warehouse constraints."""
    checked_files = accept_files(
        read_landed_files(spark, location), Tables(spark, location).area_names()
    )
    return checked_files.select(
        *FILE_KEY,
        "biz_date",
        "raw_relpath",
        coalesce("fault", lit("accepted")).alias("verdict"),
    )


def schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return the missing headers, unexpected headers and schema signature of each readable file.

    If a header could not be decoded, its text is unknown, so only the missing headers are reported.
    """
    files = scan_files(read_landed_files(spark, location, FEEDS)).filter(
        isnotnull("headers")
    )
    has_valid_encoding = ~array_join("headers", ",").contains(
        "\N{REPLACEMENT CHARACTER}"
    )
    return files.select(
        *FILE_KEY,
        col("fault").eqNullSafe("drift").alias("has_drift"),
        array_join(sort_array(missing_headers(FEEDS)), ",").alias("missing_headers"),
        when(
            has_valid_encoding, array_join(sort_array(unexpected_headers(FEEDS)), ",")
        ).alias("unexpected_headers"),
        when(has_valid_encoding, header_signature("headers")).alias("schema_signature"),
    )


def unreadable_times(spark: SparkSession, location: str) -> DataFrame:
    """Return every missing or malformed date, slot code and time label, with its file and record."""
    return checks.find_unparsable_times(read_typed_files(spark, location))


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate keys within each file. A key with more than one distinct value is a conflict."""
    return checks.find_duplicate_keys(read_typed_files(spark, location))


def null_check(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in required columns, per file and column."""
    violations = checks.find_rule_violations(
        read_typed_files(spark, location), FEEDS, required_rules
    )
    return violations.groupBy(*FILE_KEY, "column_name").agg(
        count("*").alias("n_violations"), F.max("n_rows").alias("n_rows")
    )


def range_check(spark: SparkSession, location: str) -> DataFrame:
    """Count out-of-range values per file and column, and report the minimum and maximum invalid values."""
    violations = checks.find_rule_violations(
        read_typed_files(spark, location), FEEDS, bound_rules
    )
    return violations.groupBy(*FILE_KEY, "column_name").agg(
        count_if(col("rule") == "below").alias("n_below"),
        count_if(col("rule") == "above").alias("n_above"),
        F.min("value").alias("min_bad"),
        F.max("value").alias("max_bad"),
    )


def time_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return gaps and too-short intervals in each file's time axis, which is shared by all its series."""
    return checks.find_irregular_intervals(read_typed_files(spark, location))


def table_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count constraint violations in otherwise valid files: unknown areas, null measures and count overflows."""
    get_rules = partial(table_rules, area_names=Tables(spark, location).area_names())
    violations = checks.find_rule_violations(
        validate_files(read_landed_files(spark, location, FEEDS)), FEEDS, get_rules
    )
    return violations.groupBy(*FILE_KEY, "rule", "column_name").agg(
        count("*").alias("n_violations")
    )


def unparsable_cells(spark: SparkSession, location: str) -> DataFrame:
    """Count occurrences of each raw value that silently parses to null, to show which formats to support next."""
    group_cols = ["source_name", "kind", "cell_text"]
    file_counts = (
        checks.find_unparsable_cells(read_typed_files(spark, location))
        .groupBy(*group_cols, "file_id")
        .count()
    )
    return file_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("n_cells"), count("*").alias("n_files")
    )
