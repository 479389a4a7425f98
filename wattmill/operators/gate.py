"""The data quality gate, which accepts or rejects each file.

Each file is validated independently and its parsed records are nested in a single row, so the gate is a
plain projection. It needs no shuffle or state, and works in both streaming and batch queries. After the
scan and parse faults, it checks for the following, in order:

* ``duplicate_key``: two rows have the same timestamp and series;
* ``null_value``: a required field is null;
* ``out_of_range``: a measure is outside its bounds;
* ``time_gap``: two consecutive timestamps in the file are not one step apart;
* ``unknown_area`` and ``constraint``: the rows violate the warehouse table's constraints.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    exists,
    flatten,
    isnull,
    size,
    transform,
    when,
)

from wattmill.feeds import FEEDS, Feed, Feeds
from wattmill.operators.frames import any_of, per_feed, struct_of, with_struct_fields
from wattmill.operators.normalize import (
    locate_field,
    extract_record_field,
    row_count,
    row_minutes,
    parse_files,
)
from wattmill.operators.rules import Rule, bound_rules, required_rules, table_rules
from wattmill.operators.scan import with_fault_if_unset


def validate_files(files: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """Parse landed files and validate them against their feed's rules. A null ``fault`` means valid.

    Successfully parsed files also get ``n_rows`` and ``minutes``, the distinct timestamps of their rows.
    """
    is_parsed = isnull("fault")
    file_stats = struct_of(
        n_rows=when(is_parsed, row_count()), minutes=when(is_parsed, row_minutes())
    )
    return with_fault_if_unset(
        with_struct_fields(parse_files(files, feeds), file_stats), _check_content(feeds)
    )


def accept_files(
    files: DataFrame, area_names: Sequence[str], feeds: Feeds = FEEDS
) -> DataFrame:
    """Validate landed files and check the warehouse table constraints. A null ``fault`` means accepted."""
    return with_fault_if_unset(
        validate_files(files, feeds), _check_table_constraints(feeds, tuple(area_names))
    )


@cache
def _check_content(feeds: Feeds) -> Column:
    return (
        when(has_duplicate_key(), "duplicate_key")
        .when(violates_any_rule(feeds, required_rules), "null_value")
        .when(violates_any_rule(feeds, bound_rules), "out_of_range")
        .when(_has_irregular_interval(), "time_gap")
    )


@cache
def _check_table_constraints(feeds: Feeds, area_names: tuple[str, ...]) -> Column:
    def has_fault(fault: str) -> Column:
        return violates_any_rule(
            feeds,
            lambda feed: [
                rule for rule in table_rules(feed, area_names) if rule.fault == fault
            ],
        )

    return when(has_fault("unknown_area"), "unknown_area").when(
        has_fault("constraint"), "constraint"
    )


def has_duplicate_key() -> Column:
    """Check whether two rows of a parsed file have the same timestamp and series."""
    # Value columns with the same offset hold different series, so one key per distinct offset is enough.
    offsets = array_distinct("value_offsets")
    n_records = size("records")
    keys = transform(
        offsets,
        lambda offset: transform(
            "records",
            lambda record: concat_ws(" ", record["minute"] + offset, record["series"]),
        ),
    )
    # Most files have one record per series or per timestamp, so these checks short-circuit before any key is built.
    has_repeated_series = (
        size(array_distinct(extract_record_field("series"))) < n_records
    )
    has_repeated_time = size(row_minutes()) < n_records * size(offsets)
    return (
        has_repeated_series
        & has_repeated_time
        & (size(array_distinct(flatten(keys))) < n_records * size(offsets))
    )


def _has_irregular_interval() -> Column:
    implied_starts = transform(
        "minutes", lambda minute, index: minute - index * col("step_minutes")
    )
    return size(array_distinct(implied_starts)) > 1


def violates_any_rule(feeds: Feeds, get_rules: Callable[[Feed], list[Rule]]) -> Column:
    """Check whether any row of a parsed file violates a rule that ``get_rules`` returns for its feed."""

    def has_violation(feed: Feed) -> Column:
        return exists(
            "records",
            lambda record: any_of(
                _record_violates_rule(feed, rule, record) for rule in get_rules(feed)
            ),
        )

    return per_feed(feeds, has_violation)


def _record_violates_rule(feed: Feed, rule: Rule, record: Column) -> Column:
    """Check whether any row derived from the record violates the rule."""
    if rule.field == feed.table.main_value:
        return exists(record["values"], lambda value: rule.is_broken(value))
    if rule.field != feed.series_field:
        array_name, index = locate_field(feed, rule.field)
        return rule.is_broken(record[array_name][index])
    if feed.series_parts:
        return rule.is_broken(record["series"])
    return exists("value_series", lambda series: rule.is_broken(series))
