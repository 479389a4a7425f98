"""Diagnostics for the data quality gate: which keys, fields and timestamps in a file are invalid, and how often."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    concat,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from wattmill.feeds import Feed, Feeds
from wattmill.functions import cells
from wattmill.functions.market_time import from_epoch_minutes
from wattmill.operators.frames import per_feed, struct_of
from wattmill.operators.gate import violates_any_rule, has_duplicate_key
from wattmill.operators.normalize import (
    get_record_cells,
    to_long_rows,
    row_count,
    get_row_field,
    row_minutes,
)
from wattmill.operators.rules import Rule
from wattmill.schema import TS_COLUMN


def find_duplicate_keys(parsed: DataFrame) -> DataFrame:
    """Return the keys that are duplicated within a file, with their row counts and distinct value counts.

    Only files with a duplicate key are exploded into rows, so clean files are never shuffled.
    """
    key = ["file_id", "source_name", TS_COLUMN, "series"]
    value_counts = (
        to_long_rows(parsed.filter(has_duplicate_key()))
        .groupBy(*key, "main_value")
        .count()
    )
    key_counts = value_counts.groupBy(*key).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_values")
    )
    return key_counts.filter(col("n_rows") > 1)


def find_rule_violations(
    parsed: DataFrame, feeds: Feeds, get_rules: Callable[[Feed], list[Rule]]
) -> DataFrame:
    """Return one row for each source row and each rule that it violates.

    Returns:
        ``file_id``, ``source_name``, the file's ``n_rows``, ``rule``, ``column_name``, and the ``value``
        if the field is a measure.
    """

    def check_feed(feed: Feed) -> Column | None:
        def check_rule(rule: Rule) -> Column:
            field = get_row_field(feed, rule.field)
            value = field if rule.field in feed.measures else lit(None).cast("double")
            violation = struct_of(
                rule=lit(rule.name), column_name=lit(rule.field), value=value
            )
            return when(rule.is_broken(field), violation)

        return array(*map(check_rule, get_rules(feed))) if get_rules(feed) else None

    invalid_files = parsed.filter(violates_any_rule(feeds, get_rules)).withColumn(
        "n_rows", row_count()
    )
    violations = array_compact(per_feed(feeds, check_feed))
    return to_long_rows(invalid_files, ["n_rows"]).select(
        "file_id", "source_name", "n_rows", inline(violations)
    )


def find_irregular_intervals(parsed: DataFrame) -> DataFrame:
    """Return the pairs of consecutive distinct timestamps in a file that are not exactly one step apart."""
    times = parsed.filter(isnull("fault")).select(
        "file_id", "source_name", "step_minutes", row_minutes().alias("axis")
    )
    consecutive = arrays_zip(
        col("axis").alias("earlier"), F.slice("axis", 2, size("axis")).alias("later")
    )
    gap_minutes = col("later") - col("earlier")
    pairs = times.select("file_id", "source_name", "step_minutes", inline(consecutive))
    return pairs.filter(gap_minutes != col("step_minutes")).select(
        "file_id",
        "source_name",
        from_epoch_minutes(col("earlier")).alias("previous_ts_jst"),
        from_epoch_minutes(col("later")).alias("next_ts_jst"),
        gap_minutes.alias("gap_minutes"),
    )


def find_unparsable_times(parsed: DataFrame) -> DataFrame:
    """Return one row per date, slot code or time label that causes a file to fail parsing.

    ``record_no`` is null for a label in the headers, and ``cell_text`` is null for an empty cell.
    """
    parsers = {
        "date": cells.date,
        "code": cells.code_minutes,
        "label": cells.label_minutes,
    }

    def to_error(record_no: Column, kind: str, cell: Column) -> Column:
        return struct_of(
            record_no=record_no.cast("long"), kind=lit(kind), cell_text=cells.text(cell)
        )

    def check_record(record: Column) -> Column:
        def check_cell(kind: str) -> Column:
            index = col(f"{kind}_index")
            cell = get(get_record_cells(record), index)
            return when(
                index.isNotNull() & parsers[kind](cell).isNull(),
                to_error(record["record_no"], kind, cell),
            )

        return array_compact(array(*map(check_cell, parsers)))

    bad_records = F.filter("records", lambda record: record["minute"].isNull())
    bad_slots = F.filter("value_indexes", lambda _, i: get("value_offsets", i).isNull())
    errors = concat(
        transform(
            bad_slots, lambda index: to_error(lit(None), "label", get("headers", index))
        ),
        flatten(transform(bad_records, check_record)),
    )
    return parsed.filter(col("fault") == "bad_time").select(
        "file_id", "source_name", inline(errors)
    )


def find_unparsable_cells(parsed: DataFrame) -> DataFrame:
    """Return one row per non-empty cell that was parsed as null, with its ``kind`` and ``cell_text``."""

    def check_record(record: Column) -> Column:
        raw = get_record_cells(record)

        def check_cells(kind: str, indexes_col: str, parsed_values: Column) -> Column:
            def check_cell(index: Column, value: Column) -> Column:
                return when(
                    value.isNull(),
                    struct_of(kind=lit(kind), cell_text=cells.text(get(raw, index))),
                )

            return zip_with(indexes_col, parsed_values, check_cell)

        candidates = concat(
            check_cells("number", "value_indexes", record["values"]),
            check_cells("number", "number_indexes", record["numbers"]),
            check_cells("update_time", "update_time_indexes", record["update_times"]),
        )
        return F.filter(candidates, lambda error: error["cell_text"].isNotNull())

    errors = flatten(transform("records", check_record))
    return parsed.filter(isnull("fault")).select(
        "file_id", "source_name", inline(errors)
    )
