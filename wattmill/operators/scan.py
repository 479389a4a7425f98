"""Split file bodies into text records and detect the faults that prevent a file from being read.

DataFrames here have one row per file and can mix feeds. A file's ``fault`` is the first one that applies,
and later load steps only process files that have no fault yet:

* ``unplaced``: the source and business date cannot be derived from its landing path;
* ``unreadable``: unknown feed, corrupt ZIP, no payload or no records;
* ``drift``: the headers do not match the feed's declared schema;
* ``malformed``: a record has invalid quoting or more cells than there are headers.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnull,
    length,
    lit,
    map_from_arrays,
    posexplode,
    replace,
    size,
    transform,
    when,
)

from wattmill.feeds import FEEDS, Feed, Feeds, ColumnRole
from wattmill.functions.cells import text
from wattmill.functions.payloads import parse_payload, decode_payload
from wattmill.operators.frames import named, per_feed, struct_of, with_struct_fields
from wattmill.session import ARROW_BATCH_BYTES, apply_recommended_setting


def filter_by_feeds(files: DataFrame, feeds: Feeds) -> DataFrame:
    """Keep the rows whose source is one of the feeds."""
    return files.filter(_is_known_source(feeds))


def decode_files(files: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """Add each file's decoded ``text``, its ``text_encoding`` and, for a ZIP, the member it came from."""
    apply_recommended_setting(files.sparkSession, ARROW_BATCH_BYTES)
    return with_struct_fields(
        files, decode_payload(col("body"), *_payload_settings(feeds))
    )


def scan_files(
    files: DataFrame, feeds: Feeds = FEEDS, all_days: bool = True
) -> DataFrame:
    """Add each file's ``headers``, the text ``cells`` of its data records, and any scan ``fault``.

    If ``all_days`` is false, an annual file's records outside its business date are checked but left null.
    """
    apply_recommended_setting(files.sparkSession, ARROW_BATCH_BYTES)
    date_filter_header = (
        lit(None).cast("string") if all_days else _annual_date_header(feeds)
    )
    payload_df = with_struct_fields(
        files,
        parse_payload(
            col("body"), *_payload_settings(feeds), date_filter_header, biz_date_text()
        ),
    )
    return with_struct_fields(payload_df, struct_of(fault=_detect_scan_fault(feeds)))


def biz_date_text() -> Column:
    """Format the business date as ``yyyy/MM/dd``, the format used in annual files."""
    return replace(col("biz_date").cast("string"), lit("-"), lit("/"))


def extract_text_records(scanned_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's records with their ``record_no`` and one text column per declared header.

    Cells are mapped to columns using each file's own headers. A wide feed's slot columns go in the ``slots`` map.
    """
    files = filter_by_feeds(scanned_df, (feed,)).filter(isnull("fault"))
    declared_headers = feed.header_texts()
    layout = struct_of(
        declared=indexes_of(lit(declared_headers)), labels=slot_headers((feed,))
    )
    layout_df = with_struct_fields(
        files, layout.withField("label_indexes", indexes_of(slot_headers((feed,))))
    )
    records_df = layout_df.select("*", posexplode("cells").alias("index", "record"))

    def get_cell(index: Column) -> Column:
        return text(get("record", index))

    columns = {
        header: get_cell(col("declared")[position])
        for position, header in enumerate(declared_headers)
    }
    if feed.slot_pattern:
        columns["slots"] = map_from_arrays(
            "labels", transform("label_indexes", get_cell)
        )
    return records_df.select(
        "file_id", (col("index") + 1).cast("long").alias("record_no"), *named(columns)
    )


def profile_columns(scanned_df: DataFrame) -> DataFrame:
    """Profile each column of each file: position, record and null counts, total length, and min and max text."""

    def extract_column(header: Column, index: Column) -> Column:
        texts = array_compact(
            transform("cells", lambda record: text(get(record, index)))
        )
        return struct_of(
            header=header,
            column_no=index + 1,
            n_records=size("cells").cast("long"),
            texts=texts,
        )

    columns_df = scanned_df.filter(isnull("fault")).select(
        "file_id", inline(transform("headers", extract_column))
    )
    return columns_df.select(
        "file_id",
        "header",
        "column_no",
        "n_records",
        (col("n_records") - size("texts")).alias("n_null"),
        length(array_join("texts", "")).cast("long").alias("n_chars"),
        array_min("texts").alias("min_text"),
        array_max("texts").alias("max_text"),
    )


def index_of(header: Column) -> Column:
    """Return the zero-based column index of a header in the file."""
    return (array_position(col("headers"), header.cast("string")) - 1).cast("int")


def indexes_of(headers: Column) -> Column:
    """Apply `index_of` to each header in an array."""
    return transform(headers.cast("array<string>"), index_of)


def with_fault_if_unset(files: DataFrame, fault: Column) -> DataFrame:
    """Set ``fault`` on files that have none yet. The expression is not evaluated for the other files."""
    renamed_df = files.withColumnRenamed("fault", "earlier_fault")
    return with_struct_fields(
        renamed_df, struct_of(fault=coalesce("earlier_fault", fault))
    ).drop("earlier_fault")


@cache
def expected_headers(feeds: Feeds) -> Column:
    """Return the headers declared by the file's feed."""
    return per_feed(feeds, lambda feed: feed.header_texts())


def missing_headers(feeds: Feeds) -> Column:
    """Return the declared headers that are missing from the file."""
    return array_except(expected_headers(feeds), "headers")


@cache
def slot_headers(feeds: Feeds) -> Column:
    """Return the file's time-of-day headers in file order. The array is empty unless the feed is in wide format."""

    def is_slot(header: Column) -> Column:
        matches = per_feed(
            feeds,
            lambda feed: feed.slot_pattern
            and header.rlike(rf"\A(?:{feed.slot_pattern})\z"),
        )
        return matches.otherwise(False)

    return F.filter("headers", is_slot)


def unexpected_headers(feeds: Feeds) -> Column:
    """Return the file's distinct headers, excluding declared, ignored and time-of-day headers."""
    allowed_headers = per_feed(
        feeds, lambda feed: [*feed.header_texts(), *feed.ignored_headers]
    )
    return array_except("headers", concat(allowed_headers, slot_headers(feeds)))


def _is_known_source(feeds: Feeds) -> Column:
    return col("source_name").isin([feed.name for feed in feeds])


@cache
def _payload_settings(feeds: Feeds) -> tuple[Column, Column, Column]:
    return (
        per_feed(feeds, lambda feed: feed.encoding).cast("string"),
        per_feed(feeds, lambda feed: feed.member_hint).cast("string"),
        per_feed(feeds, lambda feed: feed.has_banner),
    )


@cache
def _annual_date_header(feeds: Feeds) -> Column:
    return per_feed(
        feeds,
        lambda feed: feed.header_texts(ColumnRole.DATE)[0] if feed.is_annual else None,
    ).cast("string")


@cache
def _detect_scan_fault(feeds: Feeds) -> Column:
    n_headers = size("headers")
    has_schema_drift = (
        (size(missing_headers(feeds)) > 0)
        | (size(unexpected_headers(feeds)) > 0)
        | (size(array_distinct("headers")) < n_headers)
        | (
            per_feed(feeds, lambda feed: bool(feed.slot_pattern))
            & (size(slot_headers(feeds)) == 0)
        )
    )
    return (
        when(isnull("biz_date"), "unplaced")
        .when(~_is_known_source(feeds) | isnull("headers"), "unreadable")
        .when(has_schema_drift, "drift")
        .when(col("is_malformed"), "malformed")
    )
