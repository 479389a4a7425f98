"""Reports on the number, date and time formats that publishers use and how they are parsed.

Each report lists the distinct strings for one kind of cell across all readable files, with the parsed ``value``
and the cell count. A null value means the string could not be parsed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, count, explode, get, isnull, when

from wattmill.feeds import FEEDS, Feeds, ColumnRole
from wattmill.functions import cells
from wattmill.functions.market_time import minutes
from wattmill.operators.frames import struct_of, with_struct_fields
from wattmill.operators.normalize import resolve_file_layouts
from wattmill.operators.scan import slot_headers
from wattmill.sources.landing import read_landed_files


def clean_numerics(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct numeric string, such as ``1,234`` or a padded number, with its parsed value."""
    return _parse_cell_texts(
        spark, location, FEEDS, concat("number_indexes", "value_indexes"), cells.number
    )


def normalize_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct date string (slashes or hyphens, padded or not) with its parsed date."""
    return _parse_cell_texts(spark, location, FEEDS, array("date_index"), cells.date)


def normalize_update_times(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct update time string with its parsed wall-clock time."""
    return _parse_cell_texts(
        spark,
        location,
        _get_feeds_with_role(ColumnRole.UPDATE_TIME),
        col("update_time_indexes"),
        cells.update_time,
    )


def timestamp_from_slot(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct (date, slot code) pair with its market timestamp."""
    return _parse_time_texts(
        _read_records(spark, location, _get_feeds_with_role(ColumnRole.CODE)),
        _get_cell_text("code_index"),
        cells.code_minutes,
    )


def timestamp_from_label(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct (date, time label) pair, from cells or slot headers, with its market timestamp."""
    feeds = tuple(
        feed
        for feed in FEEDS
        if feed.slot_pattern or feed.header_texts(ColumnRole.LABEL)
    )
    labels = when(isnull("label_index"), col("slots")).otherwise(
        array(_get_cell_text("label_index"))
    )
    records_df = _read_records(spark, location, feeds).withColumn(
        "label", explode(labels)
    )
    return _parse_time_texts(records_df, col("label"), cells.label_minutes)


def _get_feeds_with_role(role: ColumnRole) -> Feeds:
    return tuple(feed for feed in FEEDS if feed.header_texts(role))


def _read_records(spark: SparkSession, location: str, feeds: Feeds) -> DataFrame:
    files_df = resolve_file_layouts(
        read_landed_files(spark, location, feeds), feeds
    ).filter(isnull("fault"))
    with_slots_df = with_struct_fields(files_df, struct_of(slots=slot_headers(feeds)))
    return with_slots_df.select("*", explode("cells").alias("record"))


def _get_cell_text(index_column: str) -> Column:
    return cells.text(get("record", col(index_column)))


def _parse_cell_texts(
    spark: SparkSession, location: str, feeds: Feeds, indexes: Column, parse: Callable
) -> DataFrame:
    cells_df = _read_records(spark, location, feeds).withColumn(
        "index", explode(indexes)
    )
    counts_df = cells_df.groupBy(
        "source_name", _get_cell_text("index").alias("cell_text")
    ).agg(count("*").alias("n_cells"))
    return counts_df.dropna(subset="cell_text").withColumn(
        "value", parse(col("cell_text"))
    )


def _parse_time_texts(
    records_df: DataFrame, time_text: Column, parse_minutes: Callable
) -> DataFrame:
    by_date_and_time = records_df.groupBy(
        "source_name",
        _get_cell_text("date_index").alias("date_text"),
        time_text.alias("time_text"),
    )
    midnight = cells.date(col("date_text")).cast("timestamp_ntz")
    timestamp = midnight + minutes(1) * parse_minutes(col("time_text"))
    return by_date_and_time.agg(count("*").alias("n_cells")).withColumn(
        "value", timestamp
    )
