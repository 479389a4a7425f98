"""Parse text records into typed rows, using a single query plan for all feeds.

Once its headers are resolved, every feed has the same structure: a record has a timestamp, a series and some
fields, and is unpivoted into one row per *value column*. A spot file has nine value columns, one per area;
a wide file has one per time of day; the other feeds have just one.

`parse_files` nests a file's parsed records in a single row, so the file can be validated without a shuffle
and the fields of a wide record are stored once rather than once per slot. It adds two faults:

* ``no_rows``: the file has no records, or an annual file has none for its business date;
* ``bad_time``: a date, slot code or time label is missing or malformed.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    unix_date,
    when,
)

from wattmill.feeds import FEEDS, Feed, Feeds, ColumnRole
from wattmill.functions import cells
from wattmill.functions.market_time import MINUTES_PER_DAY, from_epoch_minutes
from wattmill.operators.frames import named, per_feed, struct_of, with_struct_fields
from wattmill.operators.scan import (
    biz_date_text,
    indexes_of,
    scan_files,
    slot_headers,
    with_fault_if_unset,
)
from wattmill.schema import TS_COLUMN

# A record stores its fields in one array per role, in the order its feed declares them.
FIELD_ARRAYS = {
    ColumnRole.TEXT: "texts",
    ColumnRole.NUMBER: "numbers",
    ColumnRole.UPDATE_TIME: "update_times",
}

# File-level columns that give the time offset and series of each of a record's values.
VALUE_LAYOUT_COLUMNS = ("value_offsets", "value_series")


def resolve_file_layouts(
    files: DataFrame, feeds: Feeds = FEEDS, all_days: bool = True
) -> DataFrame:
    """Scan landed files and add each file's column indexes, since column order varies between files.

    Adds ``date_index``, ``code_index`` and ``label_index``, which are null if the feed has no such column, and
    an array for each other role, such as ``number_indexes``. ``value_indexes`` has two parallel arrays:
    ``value_offsets``, in minutes, and ``value_series``, the series name of each single-series value column.
    """
    return with_struct_fields(scan_files(files, feeds, all_days), _build_layout(feeds))


def parse_files(files: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """Resolve the layouts of landed files and add their parsed ``records``.

    Each record has a ``record_no``, a ``minute`` (minutes since 1970-01-01 00:00), a ``series``, a ``values``
    array with one element per value column, and its remaining fields in the `FIELD_ARRAYS`.
    """
    layout_df = resolve_file_layouts(files, feeds, all_days=False)
    parsed_df = with_struct_fields(
        layout_df, struct_of(records=when(isnull("fault"), _parse_records()))
    )
    has_bad_time = exists(extract_record_field("minute"), isnull) | exists(
        "value_offsets", isnull
    )
    return with_fault_if_unset(
        parsed_df, when(size("records") == 0, "no_rows").when(has_bad_time, "bad_time")
    )


def extract_record_field(name: str) -> Column:
    """Extract one field from every record of a parsed file, as an array that is safe to use in `with_struct_fields`."""
    return transform("records", lambda record: record[name])


def row_count() -> Column:
    """Return the number of rows a parsed file produces when unpivoted."""
    return size("records").cast("long") * size("value_offsets")


def row_minutes() -> Column:
    """Return a parsed file's distinct row timestamps in ascending order, as minutes since 1970-01-01 00:00."""
    base_minutes = array_distinct(extract_record_field("minute"))
    offsets = array_distinct("value_offsets")
    epoch_minutes = transform(
        base_minutes, lambda base: transform(offsets, lambda offset: base + offset)
    )
    return sort_array(array_distinct(flatten(epoch_minutes)))


def explode_records(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Explode parsed files with no fault into one row per record, keeping the file-level ``extra_columns``."""
    return files.filter(isnull("fault")).select(
        "file_id", "source_name", *extra_columns, inline("records")
    )


def get_record_cells(record: Column) -> Column:
    """Return the raw text cells that a record was parsed from."""
    return element_at("cells", record["record_no"].cast("int"))


def to_long_rows(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot parsed files to one row per record and value column, with its timestamp, ``series`` and ``main_value``.

    Use `get_row_field` to access the other fields. Null values are kept.
    """
    return unpivot_values(
        explode_records(files, [*extra_columns, *VALUE_LAYOUT_COLUMNS]), extra_columns
    )


def to_latest_long_rows(
    files: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the `to_long_rows` output for each record's latest timestamp, without exploding the other slots."""
    max_offset = array_max("value_offsets")
    latest_indexes = array_compact(
        transform(
            "value_offsets", lambda offset, index: when(offset == max_offset, index)
        )
    )
    records_df = explode_records(
        with_struct_fields(files, struct_of(places=latest_indexes)),
        [*extra_columns, *VALUE_LAYOUT_COLUMNS, "places"],
    )
    return _select_timestamped_rows(
        records_df.withColumn("place", explode("places")).withColumn(
            "main_value", get("values", "place")
        ),
        extra_columns,
    )


def unpivot_values(
    records_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `explode_records` output to long format. The input must include the `VALUE_LAYOUT_COLUMNS`."""
    return _select_timestamped_rows(
        records_df.select("*", posexplode("values").alias("place", "main_value")),
        extra_columns,
    )


def _select_timestamped_rows(
    values_df: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    return values_df.select(
        "file_id",
        "source_name",
        *extra_columns,
        "record_no",
        from_epoch_minutes(col("minute") + get("value_offsets", "place")).alias(
            TS_COLUMN
        ),
        coalesce(get("value_series", "place"), "series").alias("series"),
        "main_value",
        *FIELD_ARRAYS.values(),
    )


def select_feed_rows(
    files: DataFrame, feed: Feed, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of one feed, with each of its fields as a column."""
    long_df = to_long_rows(files.filter(col("source_name") == feed.name), extra_columns)
    fields = {name: get_row_field(feed, name) for name in feed.fields}
    if feed.asset:
        fields["asset_name"] = fields[feed.asset.name_field]
    return long_df.select(
        "file_id", *extra_columns, "record_no", TS_COLUMN, *named(fields)
    )


def build_series_key(feed: Feed) -> Column:
    """Build the ``series`` column for rows that have the feed's fields as columns."""
    return (col(feed.series_field) if feed.series_field else lit(feed.name)).alias(
        "series"
    )


def get_row_field(feed: Feed, name: str) -> Column:
    """Return one of the feed's fields from `to_long_rows` output."""
    if name == feed.table.main_value:
        return col("main_value")
    if name == feed.series_field:
        return col("series")
    array_name, index = locate_field(feed, name)
    return get(array_name, index)


def get_text_field(feeds: Feeds, name: str) -> Column:
    """Return a text field from `explode_records` or `to_long_rows` output, or null for feeds without that field."""
    return per_feed(
        feeds, lambda feed: get_row_field(feed, name) if name in feed.fields else None
    ).cast("string")


def locate_field(feed: Feed, name: str) -> tuple[str, int]:
    """Return the name of the record array that holds a field, and the field's index in it."""
    role = next(role for role in FIELD_ARRAYS if name in feed.field_names(role))
    return FIELD_ARRAYS[role], feed.field_names(role).index(name)


def _series_headers(feed: Feed) -> list[str]:
    header_by_field = dict(
        zip(
            feed.field_names(ColumnRole.TEXT),
            feed.header_texts(ColumnRole.TEXT),
            strict=True,
        )
    )
    return [header_by_field[part] for part in feed.series_parts]


@cache
def _build_layout(feeds: Feeds) -> Column:
    def get_role_indexes(role: ColumnRole) -> Column:
        return indexes_of(per_feed(feeds, lambda feed: feed.header_texts(role)))

    value_fields = per_feed(
        feeds, lambda feed: feed.field_names(ColumnRole.VALUE)
    ).cast("array<string>")
    slots = slot_headers(feeds)
    return struct_of(
        date_index=get(get_role_indexes(ColumnRole.DATE), 0),
        code_index=get(get_role_indexes(ColumnRole.CODE), 0),
        label_index=get(get_role_indexes(ColumnRole.LABEL), 0),
        series_indexes=indexes_of(per_feed(feeds, _series_headers)),
        text_indexes=get_role_indexes(ColumnRole.TEXT),
        number_indexes=get_role_indexes(ColumnRole.NUMBER),
        update_time_indexes=get_role_indexes(ColumnRole.UPDATE_TIME),
        value_indexes=concat(get_role_indexes(ColumnRole.VALUE), indexes_of(slots)),
        value_offsets=concat(
            array_repeat(lit(0), size(value_fields)),
            transform(slots, cells.label_minutes),
        ),
        value_series=concat(
            value_fields, array_repeat(lit(None).cast("string"), size(slots))
        ),
        step_minutes=per_feed(feeds, lambda feed: feed.table.step_minutes),
        is_annual=per_feed(feeds, lambda feed: feed.is_annual),
        biz_date_text=biz_date_text(),
    )


@cache
def _parse_records() -> Column:
    return array_compact(transform("cells", _parse_record))


def _parse_record(texts: Column, position: Column) -> Column:
    """Parse a record into typed fields. In an annual file, records for other days return null without being parsed."""

    def parse_cells(indexes_column: str, parser: Callable[[Column], Column]) -> Column:
        return transform(indexes_column, lambda index: parser(get(texts, index)))

    date, code, label = (
        get(texts, col(index)) for index in ("date_index", "code_index", "label_index")
    )
    is_on_biz_date = date == col("biz_date_text")
    record_date = when(is_on_biz_date, col("biz_date")).otherwise(cells.date(date))
    time_of_day = (
        when(isnotnull("code_index"), cells.code_minutes(code, col("step_minutes")))
        .when(isnotnull("label_index"), cells.label_minutes(label))
        .otherwise(0)
    )
    n_parts = size("series_indexes")
    series = (
        when(n_parts == 0, col("source_name"))
        .when(n_parts == 1, cells.text(get(texts, get("series_indexes", 0))))
        .otherwise(cells.composite_code(parse_cells("series_indexes", cells.text)))
    )
    record = struct_of(
        record_no=position.cast("long") + 1,
        minute=unix_date(record_date).cast("long") * MINUTES_PER_DAY + time_of_day,
        series=series,
        values=parse_cells("value_indexes", cells.number),
        texts=parse_cells("text_indexes", cells.text),
        numbers=parse_cells("number_indexes", cells.number),
        update_times=parse_cells("update_time_indexes", cells.update_time),
    )
    return when(~col("is_annual") | is_on_biz_date, record)
