"""Individual load stages, run over all landed files without writing anything.

Use them to debug a load, or to read a feed's typed rows directly from the files
without a warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    size,
    transform,
    when,
)

from wattmill.feeds import (
    FEEDS,
    GENERATION,
    INTERTIE,
    INTRADAY,
    RESERVE,
    SPOT,
    TRUNK,
    Feed,
    Feeds,
)
from wattmill.functions import cells
from wattmill.functions.metadata import header_signature, metadata_text
from wattmill.operators.frames import per_feed
from wattmill.operators.normalize import (
    get_record_cells,
    select_feed_rows,
    explode_records,
    get_row_field,
    get_text_field,
)
from wattmill.operators.scan import (
    decode_files,
    expected_headers,
    scan_files,
    slot_headers,
)
from wattmill.operators.star import (
    build_asset_versions,
    build_snapshot_metadata,
    stored_value,
    with_area_id,
    with_line_endpoints,
)
from wattmill.schema import INTERTIE_ENDS, SOURCE_SNAPSHOT
from wattmill.sources.landing import (
    read_accepted_files,
    deduplicate_files,
    read_landed_files,
    read_logged_downloads,
    read_typed_files,
)
from wattmill.sources.selection import Selection
from wattmill.sources.tables import Tables


def delivery_calendar(
    spark: SparkSession,
    location: str,
    first_date: date = date(2024, 2, 12),
    last_date: date = date(2024, 4, 28),
) -> DataFrame:
    """List the files a backfill would load for each feed and day, with null file columns if there are none."""
    selection = Selection.for_mode(
        "backfill", first_date=first_date, last_date=last_date
    )
    downloads_df = selection.apply(read_logged_downloads(spark, location))
    files_df = deduplicate_files(
        downloads_df.select(
            "source_name", "biz_date", "file_id", "raw_relpath", "fetched_at"
        )
    )
    # An outer join would cause skew by sending all of a busy day's files to one task. The date range bounds the broadcast.
    calendar_df = selection.calendar(spark)
    join_keys = ["source_name", "biz_date"]
    missing_days_df = calendar_df.join(
        downloads_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return (
        broadcast(calendar_df)
        .join(files_df, join_keys)
        .unionByName(missing_days_df, allowMissingColumns=True)
    )


def file_banner(spark: SparkSession, location: str, feed: Feed = RESERVE) -> DataFrame:
    """Return each file's banner line and the publication time parsed from it, to help detect stale copies."""
    decoded_df = decode_files(
        read_landed_files(spark, location, (feed,)), (feed,)
    ).filter(isnotnull("update_line"))
    published_at = cells.update_time(
        regexp_extract("update_line", r"^[^:]*:\d+", 0)
    ).alias("published_at_jst")
    return decoded_df.select(
        "file_id", "biz_date", "fetched_at", "zip_member", "update_line", published_at
    )


def normalize_headers(spark: SparkSession, location: str) -> DataFrame:
    """Classify each feed's normalized headers as declared, slot or unexpected, with first and last seen dates."""
    files_df = scan_files(read_landed_files(spark, location, FEEDS))
    file_headers_df = files_df.select(
        "source_name", "biz_date", explode(array_distinct("headers")).alias("header")
    )
    header_stats_df = file_headers_df.groupBy("source_name", "header").agg(
        count("*").alias("n_files"),
        F.min("biz_date").alias("first_date"),
        F.max("biz_date").alias("last_date"),
    )
    kind = (
        when(array_contains(expected_headers(FEEDS), col("header")), "declared")
        .when(size(slot_headers(FEEDS)) > 0, "slot")
        .otherwise("unexpected")
    )
    return (
        header_stats_df.withColumn("headers", array("header"))
        .withColumn("kind", kind)
        .drop("headers")
    )


def schema_signature(spark: SparkSession, location: str) -> DataFrame:
    """Count landed files per schema signature and flag signatures not in the audit trail, to detect schema drift."""
    join_keys = ["source_name", "schema_signature"]
    files_df = scan_files(read_landed_files(spark, location, FEEDS)).filter(
        isnotnull("headers")
    )
    by_signature = files_df.groupBy(
        "source_name", header_signature("headers").alias("schema_signature")
    )
    known_df = (
        Tables(spark, location)
        .read(SOURCE_SNAPSHOT)
        .select(*join_keys, lit(False).alias("is_new"))
        .distinct()
    )
    return (
        by_signature.agg(count("*").alias("n_files"))
        .join(known_df, join_keys, "left")
        .fillna(True, "is_new")
    )


def filter_business_date(spark: SparkSession, location: str) -> DataFrame:
    """Count the records in each readable annual file before and after filtering to its business date."""
    typed_df = read_typed_files(
        spark, location, tuple(feed for feed in FEEDS if feed.is_annual)
    )
    return typed_df.filter(isnotnull("records")).select(
        "file_id",
        "source_name",
        "biz_date",
        size("cells").alias("n_records"),
        size("records").alias("n_taken"),
    )


def unpivot_mapped(spark: SparkSession, location: str) -> DataFrame:
    """Unpivot the area prices in the spot files, keeping each one's source record, header and cell text."""
    return _read_value_cells(spark, location, (SPOT,))


def unpivot_slots(spark: SparkSession, location: str) -> DataFrame:
    """Unpivot the slot values in the wide-format files, keeping each one's source record, header and cell text."""
    return _read_value_cells(spark, location, (TRUNK, GENERATION))


def normalize_spot(spark: SparkSession, location: str) -> DataFrame:
    """Return typed rows from all spot files: nine area rows per half hour of the business date."""
    return _read_typed_rows(spark, location, SPOT)


def normalize_intraday(spark: SparkSession, location: str) -> DataFrame:
    """Return typed rows from all intraday files: one per half hour of the business date."""
    return _read_typed_rows(spark, location, INTRADAY)


def normalize_reserve(spark: SparkSession, location: str) -> DataFrame:
    """Return typed rows from all reserve archives: one per area and half hour."""
    return _read_typed_rows(spark, location, RESERVE)


def normalize_intertie(spark: SparkSession, location: str) -> DataFrame:
    """Return typed rows from all intertie files, with each line's endpoint areas where known."""
    endpoints_df = Tables(spark, location).read(INTERTIE_ENDS)
    return with_line_endpoints(
        _read_typed_rows(spark, location, INTERTIE), endpoints_df, col("asset_name")
    )


def normalize_trunk(spark: SparkSession, location: str) -> DataFrame:
    """Return typed rows from all trunk files: one per line and slot column."""
    return _read_typed_rows(spark, location, TRUNK)


def normalize_generation(spark: SparkSession, location: str) -> DataFrame:
    """Return typed rows from all generation files: one per unit and slot column."""
    return _read_typed_rows(spark, location, GENERATION)


def asset_keys(spark: SparkSession, location: str) -> DataFrame:
    """List the files' asset codes with first and last seen dates. A null code means part of the key is missing."""
    records_df = explode_records(
        read_typed_files(spark, location, (INTERTIE, TRUNK, GENERATION)), ["biz_date"]
    )
    return records_df.groupBy("source_name", col("series").alias("asset_code")).agg(
        count("*").alias("n_records"),
        F.min("biz_date").alias("first_date"),
        F.max("biz_date").alias("last_date"),
    )


def coerce_counts(spark: SparkSession, location: str) -> DataFrame:
    """Compare the contract counts and block numbers in accepted files as parsed and as stored (cast to integers)."""
    integer_columns = {INTRADAY: "contract_count", RESERVE: "block_no"}
    parsed_values = {
        feed: get_row_field(feed, name) for feed, name in integer_columns.items()
    }
    by_value = explode_records(
        read_accepted_files(spark, location, tuple(integer_columns))
    ).groupBy(
        per_feed(integer_columns, integer_columns.get).alias("column_name"),
        per_feed(integer_columns, parsed_values.get).alias("as_read"),
        per_feed(
            integer_columns,
            lambda feed: stored_value(feed, integer_columns[feed], parsed_values[feed]),
        ).alias("as_stored"),
    )
    return by_value.agg(count("*").alias("n_rows"))


def merge_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Return each readable file's snapshot metadata: the logged metadata with scan metadata merged over it."""
    files_df = scan_files(read_landed_files(spark, location, FEEDS)).filter(
        isnotnull("headers")
    )
    return files_df.select(
        "file_id",
        "source_name",
        metadata_text(build_snapshot_metadata(FEEDS)).alias("metadata_text"),
    )


def lookup_intertie_ends(spark: SparkSession, location: str) -> DataFrame:
    """Look up the endpoints of each line in the intertie files. Null endpoints indicate a missing lookup entry."""
    records_df = explode_records(read_typed_files(spark, location, (INTERTIE,))).filter(
        isnotnull("series")
    )
    lines_df = records_df.groupBy(col("series").alias("asset_name")).agg(
        count_distinct("file_id").alias("n_files")
    )
    return with_line_endpoints(
        lines_df, Tables(spark, location).read(INTERTIE_ENDS), col("asset_name")
    )


def resolve_area_keys(spark: SparkSession, location: str) -> DataFrame:
    """Resolve area names in the files' cells to IDs. A null ID marks an unknown name that causes file rejection."""
    feeds = (RESERVE, TRUNK, GENERATION)
    records_df = explode_records(read_typed_files(spark, location, feeds))
    by_area_name = records_df.groupBy(
        "source_name", get_text_field(feeds, "area_name").alias("area_name")
    )
    counts_df = by_area_name.agg(count_distinct("file_id").alias("n_files"))
    resolved_df = with_area_id(
        counts_df, Tables(spark, location).areas(), "area_name", "area_id"
    )
    return resolved_df.select("source_name", "area_name", "area_id", "n_files")


def derive_assets(spark: SparkSession, location: str) -> DataFrame:
    """Return the line and unit versions from each accepted file, before they are merged into the asset dimension."""
    tables = Tables(spark, location)
    feeds = tuple(feed for feed in FEEDS if feed.asset)
    versions_df = build_asset_versions(
        read_accepted_files(spark, location, feeds),
        feeds,
        tables.areas(),
        tables.read(INTERTIE_ENDS),
    )
    return versions_df.withColumn("metadata_text", metadata_text(col("metadata"))).drop(
        "metadata", "created_at"
    )


def _read_value_cells(spark: SparkSession, location: str, feeds: Feeds) -> DataFrame:
    records_with_cells = transform(
        "records", lambda record: record.withField("cells", get_record_cells(record))
    )
    files_df = read_typed_files(spark, location, feeds).filter(isnull("fault"))
    records_df = files_df.select(
        "file_id", "source_name", "headers", "value_indexes", inline(records_with_cells)
    )
    cell_index = get("value_indexes", "place")
    return records_df.select(
        "*", posexplode("values").alias("place", "main_value")
    ).select(
        "file_id",
        "source_name",
        "record_no",
        get("headers", cell_index).alias("header"),
        cells.text(get("cells", cell_index)).alias("cell_text"),
        "main_value",
    )


def _read_typed_rows(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    return select_feed_rows(read_typed_files(spark, location, (feed,)), feed)
