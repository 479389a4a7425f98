"""Read landed files from a downloads table or a folder into a DataFrame with the ``raw_files`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)

from wattmill.feeds import FEEDS, Feeds
from wattmill.functions.market_time import fiscal_year
from wattmill.functions.metadata import file_name, create_metadata_map
from wattmill.operators.frames import create_literal_frame, named, per_feed
from wattmill.operators.gate import accept_files
from wattmill.operators.merge import keep_last_per_key
from wattmill.operators.normalize import parse_files
from wattmill.operators.scan import filter_by_feeds
from wattmill.schema import (
    ARCHIVED_BYTES,
    ARCHIVED_FETCHES,
    FETCH_COLUMNS,
    FETCH_ORDER,
    RAW_FILES,
)
from wattmill.sources.files import ENTRY_COLUMNS, expand_folders, with_bodies
from wattmill.sources.selection import ALL_FILES, Selection
from wattmill.sources.storage import Storage
from wattmill.sources.tables import Tables

# Optional columns that a downloader's manifest can provide for each ``raw_relpath``.
MANIFEST_DETAIL_COLUMNS = (
    "file_id",
    "fetched_at",
    "run_mode",
    "http_status",
    "content_type",
)


def read_logged_downloads(
    spark: SparkSession,
    location: str,
    selection: Selection = ALL_FILES,
    run_mode: str = "backfill",
    manifest_df: DataFrame | None = None,
) -> DataFrame:
    """Read the selected downloads at a location. The result may contain duplicates.

    Reads the location's ``raw_files`` table if it has one, or else its archive if it is a warehouse. Any other
    location is treated as a landing folder, and the remaining arguments are passed to `list_landing_folder`.
    """
    tables = Tables(spark, location)
    if tables.has(RAW_FILES):
        return selection.apply(
            tables.read(RAW_FILES, selection.first_date, selection.last_date)
        )
    if tables.version:
        return read_archived_downloads(tables, selection)
    return read_listed_files(
        list_landing_folder(spark, location, selection, run_mode, manifest_df), location
    )


def read_archived_downloads(
    tables: Tables, selection: Selection = ALL_FILES
) -> DataFrame:
    """Read the selected downloads from the warehouse archive, one row per download, exactly as received."""
    fetches_df, bodies_df = (
        selection.apply(tables.read(table, selection.first_date, selection.last_date))
        for table in (ARCHIVED_FETCHES, ARCHIVED_BYTES)
    )
    return (
        fetches_df.hint("shuffle_hash")
        .join(bodies_df, list(ARCHIVED_BYTES.key))
        .select(*RAW_FILES.columns)
    )


def deduplicate_files(downloads_df: DataFrame) -> DataFrame:
    """Deduplicate downloads to one row per file.

    File bodies go through one shuffle and one sort, which distribute them evenly across the parsing tasks. Files
    with the same name and content, such as an annual file fetched for each of its days, end up adjacent and are
    parsed only once.
    """
    if "body" not in downloads_df.columns:
        return downloads_df.dropDuplicates(["file_id"])
    repartitioned_df = downloads_df.withColumn(
        "content", xxhash64("body", file_name("raw_relpath"))
    ).repartition("content")
    return repartitioned_df.dropDuplicates(["content", "file_id"]).drop("content")


def read_landed_files(
    spark: SparkSession, location: str, feeds: Feeds | None = None
) -> DataFrame:
    """Read and deduplicate the files at a location, optionally filtered to the given feeds."""
    downloads_df = read_logged_downloads(spark, location)
    return deduplicate_files(
        filter_by_feeds(downloads_df, feeds) if feeds else downloads_df
    )


def read_typed_files(
    spark: SparkSession, location: str, feeds: Feeds = FEEDS
) -> DataFrame:
    """Read the feeds' files at a location and parse them into typed records, without validation."""
    return parse_files(read_landed_files(spark, location, feeds), feeds)


def read_accepted_files(
    spark: SparkSession, location: str, feeds: Feeds = FEEDS
) -> DataFrame:
    """Return the feeds' files at a location that pass validation, with their typed records."""
    validated_df = accept_files(
        read_landed_files(spark, location, feeds),
        Tables(spark, location).area_names(),
        feeds,
    )
    return validated_df.filter(isnull("fault"))


def list_landing_folder(
    spark: SparkSession,
    folder: str,
    selection: Selection = ALL_FILES,
    run_mode: str = "backfill",
    manifest_df: DataFrame | None = None,
) -> DataFrame:
    """List the selected files in a folder laid out as ``source/YYYY-MM-DD/name``, regardless of name or size.

    The listing runs on the executors and descends only into the selected dates. Dates need not be zero-padded. A file
    with no source and date in its path is listed with a null ``biz_date``, and a load assigns it the fault ``unplaced``.

    Args:
        run_mode: The run mode to record for the files.
        manifest_df: ``raw_relpath`` plus any of the `MANIFEST_DETAIL_COLUMNS`; the latest row per path is used. By
            default, ``fetched_at`` is the modification time and ``file_id`` is a hash of path, that time and length.

    Returns:
        The ``raw_files`` columns except ``body``, plus each file's ``modified_at`` and ``length``.
    """
    storage = Storage(spark, folder)
    if not storage.exists("."):
        raise ValueError(f"there is no folder {storage.root}")
    sources_df = expand_folders(
        create_literal_frame(spark, ENTRY_COLUMNS, [("", True, None, None)]),
        storage.root,
    )
    days_df = selection.apply(
        _parse_landing_paths(expand_folders(sources_df, storage.root), selection.feeds)
    ).select(*ENTRY_COLUMNS)
    entries_df = expand_folders(
        days_df.repartition(spark.sparkContext.defaultParallelism),
        storage.root,
        recursive=True,
    )
    files_df = _parse_landing_paths(entries_df, selection.feeds)

    detail_exprs = {name: lit(None) for name in MANIFEST_DETAIL_COLUMNS} | {
        "file_id": shiftrightunsigned(
            xxhash64("raw_relpath", "modified_at", "length"), 1
        ),
        "fetched_at": col("modified_at"),
        "run_mode": lit(run_mode),
    }
    if manifest_df is not None:
        provided_columns = [
            name for name in MANIFEST_DETAIL_COLUMNS if name in manifest_df.columns
        ]
        latest_df = keep_last_per_key(
            manifest_df,
            ["raw_relpath"],
            [
                name
                for name in (*FETCH_ORDER, *provided_columns)
                if name in provided_columns
            ],
        )
        files_df = files_df.join(
            latest_df.select("raw_relpath", *provided_columns), "raw_relpath", "left"
        )
        detail_exprs |= {
            name: coalesce(name, detail_exprs[name]) for name in provided_columns
        }
    files_df = files_df.withColumns(
        {name: expr.cast(FETCH_COLUMNS[name]) for name, expr in detail_exprs.items()}
    )

    base_metadata = {"requested_mode": col("run_mode")}
    annual_metadata = create_metadata_map(
        base_metadata | {"fiscal_year": fiscal_year(col("biz_date")).cast("string")}
    )
    metadata = when(
        per_feed(selection.feeds, lambda feed: feed.is_annual), annual_metadata
    ).otherwise(create_metadata_map(base_metadata))
    return files_df.withColumn("metadata", metadata).select(
        *FETCH_COLUMNS, "modified_at", "length"
    )


def read_listed_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the files from `list_landing_folder` as downloads, repartitioning by path to avoid skew from busy days."""
    spark = listing_df.sparkSession
    repartitioned_df = listing_df.select(*FETCH_COLUMNS).repartition(
        spark.sparkContext.defaultParallelism, "raw_relpath"
    )
    return with_bodies(repartitioned_df, Storage(spark, folder).root)


def _parse_landing_paths(entries_df: DataFrame, feeds: Feeds) -> DataFrame:
    path = concat("raw_relpath", when(col("is_folder"), "/").otherwise(""))
    path_columns = {
        "source_name": when(path.contains("/"), substring_index(path, "/", 1)),
        "biz_date": regexp_extract(
            path, r"^[^/]+/(\d{4}-\d{1,2}-\d{1,2})/", 1
        ).try_cast("date"),
    }
    short_names = {
        feed.long_name: feed.name for feed in (*FEEDS, *feeds) if feed.long_name
    }
    return entries_df.select("*", *named(path_columns)).replace(
        short_names, subset="source_name"
    )
