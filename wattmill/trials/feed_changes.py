"""Trial runs of feed configuration changes: updating validation rules and registering a new feed."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from wattmill.feeds import FEEDS, Feed, Feeds, Retention, resolve_feeds
from wattmill.operators.frames import create_literal_frame, per_feed, union_all
from wattmill.plans.ingest import ingest, reprocess
from wattmill.plans.registry import register
from wattmill.plans.retention import expire
from wattmill.plans.setup import create_scratch_copy
from wattmill.schema import LOAD_LOG, QUARANTINE, SOURCE_SNAPSHOT
from wattmill.sources.landing import read_logged_downloads
from wattmill.sources.selection import Selection
from wattmill.sources.tables import Tables
from wattmill.trials.loads import INTERTIE_PLAN
from wattmill.trials.summaries import accepted_rows, verdict, with_current_rows

# The standard feeds, relaxed to ignore a remarks or status column and accept a wider price range.
LENIENT_FEEDS = tuple(
    replace(
        feed,
        ignored_headers=("備考", "Status"),
        bounds={
            name: (-200.0, 1_000.0) if "_price_" in name else bounds
            for name, bounds in feed.bounds.items()
        },
    )
    for feed in FEEDS
)

# Plans are revised often, so superseded versions are retained for only a month.
SHORT_RETENTION_PLAN = replace(INTERTIE_PLAN, retention=Retention(snapshots_days=30))


def reprocess_quarantine(
    spark: SparkSession, location: str, updated_feeds: Feeds = LENIENT_FEEDS
) -> DataFrame:
    """Load all files, reprocess the quarantined ones with updated rules, and return each reprocessed file's outcome."""
    warehouse = create_scratch_copy(spark, location)
    initial_result = ingest(read_logged_downloads(spark, location), warehouse)
    reprocess_result = reprocess(warehouse, updated_feeds)
    rejected_df = initial_result.tables.read(QUARANTINE).select(
        "file_id", "source_name", col("fault").alias("old_fault")
    )
    still_rejected_df = reprocess_result.tables.read(QUARANTINE).select(
        "file_id", "fault"
    )
    row_counts_df = warehouse.tables().read(LOAD_LOG).select("file_id", "n_rows")
    files_df = rejected_df.join(still_rejected_df, "file_id", "left").join(
        row_counts_df, "file_id"
    )
    return with_current_rows(
        files_df, reprocess_result.tables, reprocess_result.row_days
    ).select(
        "file_id", "source_name", "old_fault", verdict(), accepted_rows(), "n_current"
    )


def register_feed(
    spark: SparkSession,
    location: str,
    feed: Feed = SHORT_RETENTION_PLAN,
    as_of: date = date(2034, 3, 30),
) -> DataFrame:
    """Register a feed, load it by name, apply retention to the warehouse, and return fact and snapshot counts per feed.

    The feed definition is not passed directly to the load or the retention job; both resolve it from the warehouse.
    """
    warehouse = create_scratch_copy(spark, location)
    default_policy = Retention()
    register(feed, warehouse)
    selection = Selection(resolve_feeds(feed.name, warehouse.tables().feeds))
    before_expiry = ingest(
        read_logged_downloads(spark, location, selection), warehouse, selection
    ).tables
    expire(warehouse, as_of, default_policy)
    tables = warehouse.tables()

    snapshots_df = tables.read(SOURCE_SNAPSHOT)
    cutoff = per_feed(
        tables.feeds,
        lambda registered_feed: as_of
        - timedelta((registered_feed.retention or default_policy).snapshots_days),
    )
    retained_df = _count_snapshot_references(tables).join(
        snapshots_df.select("snapshot_id", lit(True).alias("is_found")),
        "snapshot_id",
        "left",
    )
    count_dfs = [
        create_literal_frame(
            spark,
            {"source_name": "string"},
            [(registered_feed.name,) for registered_feed in tables.feeds],
        ),
        _count_snapshot_references(before_expiry).select(
            "source_name", col("count").alias("n_expired")
        ),
        retained_df.select(
            "source_name",
            (-col("count")).alias("n_expired"),
            col("count").alias("n_kept"),
            when(isnull("is_found"), col("count")).alias("n_orphans"),
        ),
        snapshots_df.filter(cutoff.isNotNull()).select(
            "source_name",
            lit(1).alias("n_snapshots"),
            (col("biz_date") < cutoff).cast("int").alias("n_spared"),
        ),
    ]
    combined_df = union_all(count_dfs, allow_missing=True)
    return (
        combined_df.groupBy("source_name")
        .agg(*(F.sum(name).alias(name) for name in combined_df.columns[1:]))
        .fillna(0)
    )


def _count_snapshot_references(tables: Tables) -> DataFrame:
    fact_dfs = [
        tables.read(feed.table).select(
            lit(feed.name).alias("source_name"), "snapshot_id"
        )
        for feed in tables.feeds
    ]
    return union_all(fact_dfs).groupBy("source_name", "snapshot_id").count()
