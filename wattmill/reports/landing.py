"""Landing zone reports: file inventory, delivery times and file contents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)

from wattmill.feeds import FEEDS, RESERVE, Feed
from wattmill.functions.market_time import (
    JST,
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    floor_divide,
)
from wattmill.functions.metadata import file_name, sha256
from wattmill.operators.frames import cached, union_all
from wattmill.operators.gate import accept_files
from wattmill.operators.normalize import select_feed_rows, build_series_key, parse_files
from wattmill.operators.quantiles import exact_percentiles
from wattmill.operators.scan import (
    profile_columns,
    decode_files,
    scan_files,
    extract_text_records,
)
from wattmill.schema import FETCH_ORDER, SOURCE_SNAPSHOT, TS_COLUMN
from wattmill.sources.landing import (
    deduplicate_files,
    read_landed_files,
    read_logged_downloads,
)
from wattmill.sources.selection import Selection
from wattmill.sources.storage import materialize, materialize_all
from wattmill.sources.tables import Tables

LATE_AFTER_MINUTES = 2 * MINUTES_PER_DAY


def build_manifest(downloads: DataFrame) -> DataFrame:
    """Return metadata for the latest download of each path. Payloads are hashed first to avoid shuffling them."""
    hashed = downloads.select(
        "raw_relpath",
        "source_name",
        "biz_date",
        *FETCH_ORDER,
        sha256("body").alias("raw_sha256"),
        length("body").cast("long").alias("raw_size_bytes"),
    )
    latest_fetch = F.max(
        struct(*FETCH_ORDER, "source_name", "biz_date", "raw_sha256", "raw_size_bytes")
    )
    path_stats = (
        deduplicate_files(hashed)
        .groupBy("raw_relpath")
        .agg(latest_fetch.alias("last"), count("*").alias("n_fetches"))
    )
    return path_stats.select(
        "raw_relpath",
        "last.source_name",
        "last.biz_date",
        file_name("raw_relpath").alias("raw_filename"),
        "last.raw_sha256",
        "last.raw_size_bytes",
        "last.fetched_at",
        "n_fetches",
    )


def raw_manifest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a manifest of the landing zone with each path's current hash, size and fetch time."""
    return materialize(build_manifest(read_logged_downloads(spark, location)), output)


def decode_payloads(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write every payload as UTF-8 text and return each file's encoding, length and hash.

    The hash is computed on the decoded text, so it does not depend on the source encoding. Files with
    undecodable bytes are flagged as damaged and have a null length and hash.
    """
    files = read_landed_files(spark, location, FEEDS).filter(length("body") > 0)
    decoded = (
        decode_files(files)
        .filter(isnotnull("text"))
        .select("file_id", "source_name", "text_encoding", "text")
    )
    is_damaged = col("text").contains("\N{REPLACEMENT CHARACTER}")
    return materialize(decoded, output).select(
        "file_id",
        "source_name",
        "text_encoding",
        is_damaged.alias("is_damaged"),
        when(~is_damaged, length("text").cast("long")).alias("n_chars"),
        when(~is_damaged, sha256("text")).alias("text_sha256"),
    )


def zip_member_scan(
    spark: SparkSession, location: str, feed: Feed = RESERVE
) -> DataFrame:
    """Return each ZIP archive's data member, identified by content rather than name, and its banner line."""
    decoded = decode_files(read_landed_files(spark, location, (feed,)), (feed,))
    status = (
        when(isnull("n_members"), "broken")
        .when(isnull("member_no"), "no_match")
        .otherwise("found")
    )
    return decoded.select(
        "file_id",
        status.alias("status"),
        "n_members",
        "member_no",
        "zip_member",
        "update_line",
    )


def csv_scan(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the records of all readable files as text, one table per feed, and profile each file's columns.

    No type casting or date filtering is applied, so the output is useful for debugging raw file contents.
    """
    with cached(
        scan_files(read_landed_files(spark, location, FEEDS)).drop("body")
    ) as scanned:
        tables = {feed.name: extract_text_records(scanned, feed) for feed in FEEDS}
        return materialize_all(tables | {"profile": profile_columns(scanned)}, output)[
            "profile"
        ]


def normalize_feeds(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the typed rows of every parsable file, one table per feed, and return their union in long format.

    Rows are not validated or merged, so the output has every version of a value, including rejected ones.
    """
    with cached(
        parse_files(read_landed_files(spark, location, FEEDS)).drop("body", "cells")
    ) as parsed:
        feed_tables = materialize_all(
            {feed.name: select_feed_rows(parsed, feed) for feed in FEEDS}, output
        )

    def to_long_format(feed: Feed) -> DataFrame:
        source = lit(feed.name).alias("source_name")
        value = col(feed.table.main_value).alias("main_value")
        return feed_tables[feed.name].select(
            "file_id", source, "record_no", build_series_key(feed), TS_COLUMN, value
        )

    return union_all(map(to_long_format, FEEDS))


def missing_deliveries(
    spark: SparkSession,
    location: str,
    first_date: date = date(2024, 2, 12),
    last_date: date = date(2024, 4, 28),
    sources: str = "all",
) -> DataFrame:
    """Return the delivery status of each feed and business date, showing where usable data is missing and why.

    The status is ``ready`` if an accepted file has landed, or else ``loaded`` if the warehouse has a snapshot
    for that date. Otherwise it is ``no_file``, ``empty_file``, ``no_rows`` or ``rejected``.
    """
    selection = Selection.for_mode(
        "backfill", sources=sources, first_date=first_date, last_date=last_date
    )
    tables = Tables(spark, location)
    delivery_key = ["source_name", "biz_date"]
    files = deduplicate_files(selection.apply(read_logged_downloads(spark, location)))
    checked_files = accept_files(
        files.withColumn("has_bytes", length("body") > 0),
        tables.area_names(),
        selection.feeds,
    )
    file_counts = checked_files.groupBy(*delivery_key).agg(
        count("*").alias("n_files"),
        count_if(isnull("fault")).alias("n_accepted"),
        count_if("has_bytes").alias("n_with_bytes"),
        count_if(col("fault") == "no_rows").alias("n_without_rows"),
    )
    snapshots = tables.read(SOURCE_SNAPSHOT, first_date, last_date)
    snapshot_counts = snapshots.groupBy(*delivery_key).agg(
        count("*").alias("n_snapshots")
    )
    count_cols = ["n_snapshots", "n_files", "n_accepted"]
    daily_counts = (
        selection.calendar(spark)
        .join(snapshot_counts, delivery_key, "left")
        .join(file_counts, delivery_key, "left")
        .fillna(0, count_cols)
    )
    status = (
        when(col("n_accepted") > 0, "ready")
        .when(col("n_snapshots") > 0, "loaded")
        .when(col("n_files") == 0, "no_file")
        .when(col("n_with_bytes") == 0, "empty_file")
        .when(col("n_with_bytes") == col("n_without_rows"), "no_rows")
        .otherwise("rejected")
    )
    return daily_counts.select(
        *delivery_key, "fiscal_year", *count_cols, status.alias("status")
    )


def delivery_latency(
    spark: SparkSession, location: str, late_after_minutes: int = LATE_AFTER_MINUTES
) -> DataFrame:
    """Summarize minutes from the start of the business day to each path's first fetch, by feed and run mode.

    Percentiles are exact. Latency is negative when a file is fetched before its business day starts.
    """
    by_path = read_logged_downloads(spark, location).groupBy(
        "source_name", "biz_date", "raw_relpath"
    )
    first_fetches = by_path.agg(F.min(struct(*FETCH_ORDER, "run_mode")).alias("first"))
    fetch_epoch_minutes = floor_divide(
        unix_micros("first.fetched_at"), MICROS_PER_MINUTE
    )
    midnight_epoch_minutes = (
        unix_date("biz_date").cast("long") * MINUTES_PER_DAY
        - JST.utcoffset(None).seconds // 60
    )
    latencies = first_fetches.select(
        "source_name",
        "first.run_mode",
        (fetch_epoch_minutes - midnight_epoch_minutes).alias("lag"),
    )
    group_cols = ["source_name", "run_mode"]
    latency_stats = latencies.groupBy(*group_cols).agg(
        count("*").alias("n_files"),
        count_if(col("lag") > late_after_minutes).alias("n_late"),
        F.max("lag").alias("max_minutes"),
    )
    return latency_stats.join(
        exact_percentiles(latencies, group_cols, "lag", [50, 95]), group_cols
    ).select(
        *group_cols,
        "n_files",
        "n_late",
        col("p50_low").alias("p50_minutes"),
        col("p95_low").alias("p95_minutes"),
        "max_minutes",
    )
