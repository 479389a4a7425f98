"""Lineage reports that trace stored values to their source files and track later revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wattmill.feeds import FEEDS, GENERATION
from wattmill.functions.metadata import sha256
from wattmill.operators.frames import struct_of, union_all
from wattmill.operators.normalize import to_long_rows, get_row_field
from wattmill.operators.series import find_runs, with_row_number, with_previous
from wattmill.operators.star import get_first_records
from wattmill.plans.load import Batch, stage_files
from wattmill.schema import FETCH_ORDER, SOURCE_SNAPSHOT, TS_COLUMN
from wattmill.sources.landing import (
    read_accepted_files,
    deduplicate_files,
    read_logged_downloads,
)
from wattmill.sources.storage import materialize
from wattmill.sources.tables import Tables
from wattmill.sources.views import READING_KEY, read_current_readings


def correction_history(spark: SparkSession, location: str) -> DataFrame:
    """Return every value change between consecutive accepted files for the same key."""
    readings = to_long_rows(
        read_accepted_files(spark, location), ["fetched_at"]
    ).select(*READING_KEY, *FETCH_ORDER, "main_value")
    is_change = col("main_value") != col("previous.main_value")
    # with_row_number scans its input twice, so materialize the changes to avoid reparsing the files.
    changes = materialize(
        with_previous(readings, READING_KEY, is_change, FETCH_ORDER, ["main_value"])
    )
    return with_row_number(changes, READING_KEY, FETCH_ORDER, "revision_no").select(
        "source_name",
        "series",
        TS_COLUMN,
        "revision_no",
        col("previous.file_id").alias("previous_file_id"),
        "file_id",
        "fetched_at",
        col("previous.main_value").alias("old_value"),
        col("main_value").alias("new_value"),
    )


def merge_preview(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the merge of each accepted file independently, counting new, stale, changed and unchanged rows.

    Files are staged as in a real load, so only the affected days are read. No tables are modified.
    """
    batch = Batch.of(stage_files(read_accepted_files(spark, location)), FEEDS)
    incoming = to_long_rows(batch.files, ["fetched_at"])
    stored = read_current_readings(
        Tables(spark, location), FEEDS, batch.row_days
    ).select(
        *READING_KEY,
        col("main_value").alias("stored_value"),
        col("fetched_at").alias("stored_at"),
    )
    change_type = (
        when(isnull("stored_at"), "new")
        .when(col("stored_at") > col("fetched_at"), "stale")
        .when(col("stored_value") != col("main_value"), "changed")
        .otherwise("same")
    )
    count_aggs = [
        count_if(change_type == name).alias(f"n_{name}")
        for name in ("new", "stale", "changed", "same")
    ]
    return (
        incoming.join(stored, list(READING_KEY), "left")
        .groupBy("file_id", "source_name")
        .agg(*count_aggs)
    )


def unit_attribute_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the SCD Type 2 history of each unit's plant name, area and fuel. The dimension keeps only the latest."""
    observations = get_first_records(
        read_accepted_files(spark, location, (GENERATION,))
    )
    attributes = struct_of(
        **{
            name: get_row_field(GENERATION, name)
            for name in ("plant_name", "area_name", "source_type")
        }
    )
    runs = materialize(
        find_runs(observations, ["series"], attributes, None, order=FETCH_ORDER)
    )
    return with_row_number(
        runs, ["series"], ["first_time", "run_order"], "version_no"
    ).select(
        col("series").alias("asset_code"),
        "version_no",
        "state.*",
        col("first_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        col("n_rows").alias("n_files"),
    )


def header_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return each feed's schema versions, with the date range, share of snapshots and current flag of each."""
    snapshots = Tables(spark, location).read(SOURCE_SNAPSHOT)
    latest_snapshot = F.max(
        struct(
            "fetched_at",
            "snapshot_id",
            array_join("observed_columns", ",").alias("headers"),
        )
    )
    schema_versions = snapshots.groupBy("source_name", "schema_signature").agg(
        count("*").alias("n_snapshots"),
        F.min("biz_date").alias("first_date"),
        F.max("biz_date").alias("last_date"),
        latest_snapshot.alias("latest"),
    )
    source_stats = snapshots.groupBy("source_name").agg(
        count("*").alias("n_all"),
        F.max(struct("fetched_at", "snapshot_id")).alias("current"),
    )
    return schema_versions.join(source_stats, "source_name").select(
        "source_name",
        "schema_signature",
        "n_snapshots",
        "first_date",
        "last_date",
        (col("n_snapshots") / col("n_all")).alias("share"),
        "latest.headers",
        (col("latest.snapshot_id") == col("current.snapshot_id")).alias("is_current"),
    )


def snapshot_usage(spark: SparkSession, location: str) -> DataFrame:
    """Count the current fact rows that reference each source snapshot, and flag superseded snapshots."""
    tables = Tables(spark, location)
    snapshot_refs = union_all(
        tables.read(fact).select("snapshot_id", TS_COLUMN) for fact in tables.facts
    )
    usage = snapshot_refs.groupBy("snapshot_id").agg(
        count("*").alias("n_facts"),
        F.min(TS_COLUMN).alias("min_ts_jst"),
        F.max(TS_COLUMN).alias("max_ts_jst"),
    )
    path_key = ["source_name", "biz_date", "raw_relpath"]
    versions = with_row_number(
        tables.read(SOURCE_SNAPSHOT),
        path_key,
        ["fetched_at", "snapshot_id"],
        "version_no",
    )
    return versions.join(usage, "snapshot_id", "left").select(
        "snapshot_id",
        "source_name",
        "version_no",
        isnotnull("next_time").alias("is_superseded"),
        coalesce("n_facts", lit(0)).alias("n_facts"),
        "min_ts_jst",
        "max_ts_jst",
    )


def snapshot_bytes_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check whether each snapshot's raw payload can still be recovered from the downloads of its path.

    The status is ``intact`` if the latest download matches the snapshot's hash, ``recoverable`` if only an
    earlier one does, ``overwritten`` if none does, and ``absent`` if the path has no downloads.
    """
    downloads = read_logged_downloads(spark, location).select(
        "raw_relpath", *FETCH_ORDER, sha256("body").alias("raw_sha256")
    )
    files = deduplicate_files(downloads)
    path_stats = files.groupBy("raw_relpath").agg(
        count("*").alias("n_files"),
        max_by("raw_sha256", struct(*FETCH_ORDER)).alias("current_sha256"),
    )
    # Read the same columns as above so that both aggregations share one scan of the payloads.
    versions = files.groupBy("raw_relpath", "raw_sha256").agg(
        F.max("fetched_at").alias("last_seen_at")
    )
    snapshots = Tables(spark, location).read(SOURCE_SNAPSHOT)
    status = (
        when(isnull("n_files"), "absent")
        .when(col("current_sha256") == col("raw_sha256"), "intact")
        .when(isnotnull("last_seen_at"), "recoverable")
        .otherwise("overwritten")
    )
    joined = snapshots.join(versions, ["raw_relpath", "raw_sha256"], "left").join(
        path_stats, "raw_relpath", "left"
    )
    n_files = coalesce("n_files", lit(0)).alias("n_files")
    return joined.select(
        "snapshot_id", "raw_relpath", n_files, "current_sha256", status.alias("status")
    )
