"""Trial runs of ingestion: by feed, by load mode, and as a historical replay."""

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from wattmill import schema
from wattmill.feeds import GENERATION, INTERTIE, INTRADAY, RESERVE, SPOT, TRUNK, Feed
from wattmill.operators.normalize import to_long_rows
from wattmill.operators.skew import salted_join
from wattmill.operators.star import filter_by_market
from wattmill.plans.ingest import ingest, replay
from wattmill.plans.setup import initialize, repartition_by_day, create_scratch_copy
from wattmill.schema import (
    DIM_AREA,
    DIM_ASSET,
    DIM_MARKET,
    INTERTIE_ENDS,
    SOURCE_SNAPSHOT,
    TS_COLUMN,
)
from wattmill.session import new_scratch_path
from wattmill.sources.landing import read_logged_downloads
from wattmill.sources.selection import Selection
from wattmill.sources.tables import Tables
from wattmill.sources.views import READING_KEY, read_current_readings
from wattmill.sources.warehouse import Warehouse
from wattmill.trials.summaries import (
    accepted_rows,
    fact_values,
    table_growth,
    verdict,
    with_current_rows,
)

# A custom feed in addition to the standard six: planned intertie flows, in the same file format as actual flows.
INTERTIE_PLAN = replace(
    INTERTIE,
    name="intertie_plan",
    long_name=None,
    table=replace(
        schema.FACT_INTERTIE,
        name="fact_intertie_plan",
        columns=schema.fact_columns(asset_code="string", planned_flow_mw="double"),
        key=(TS_COLUMN, "asset_code"),
        main_value="planned_flow_mw",
    ),
    required=("asset_code", "planned_flow_mw"),
    bounds={"planned_flow_mw": INTERTIE.bounds["actual_flow_mw"]},
    asset=None,
)


def ingest_feed(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    """Load all files for one feed and return its merged facts with dimension names and source file hashes."""
    warehouse = create_scratch_copy(spark, location)
    ingest(read_logged_downloads(spark, location), warehouse, Selection((feed,)))
    tables = warehouse.tables()
    facts_df = tables.read(feed.table)
    dimension_cols = []
    if feed.market:
        facts_df = filter_by_market(
            facts_df, tables.read(DIM_MARKET), feed.market.market_code
        )
    if feed.asset:
        assets_df = tables.read(DIM_ASSET).filter(
            col("asset_type") == feed.asset.asset_type
        )
        facts_df = facts_df.join(assets_df.select("asset_id", "asset_code"), "asset_id")
        dimension_cols = ["asset_code"]
    if "area_id" in feed.table.columns:
        facts_df = facts_df.join(tables.areas(), "area_id")
        dimension_cols = [*dimension_cols, "area_name"]
    hashes_df = tables.read(SOURCE_SNAPSHOT).select("snapshot_id", "raw_sha256")
    value_cols = [name for name in feed.table.columns if name in feed.fields]
    # A single bulk file can account for a large share of all rows, which skews the join key.
    key_counts_df = tables.read(feed.table).groupBy("snapshot_id").count()
    joined_df = salted_join(
        facts_df,
        hashes_df,
        ["snapshot_id"],
        struct(*feed.table.key),
        "left",
        sizes=key_counts_df,
    )
    return joined_df.select(
        TS_COLUMN, *dimension_cols, *value_cols, "raw_sha256", "fetched_at"
    )


def ingest_spot(spark: SparkSession, location: str) -> DataFrame:
    """Load the spot files, unpivoting each record into nine area rows, and return the main market's merged facts."""
    return ingest_feed(spark, location, SPOT)


def ingest_intraday(spark: SparkSession, location: str) -> DataFrame:
    """Load the intraday files and return the main market's merged facts."""
    return ingest_feed(spark, location, INTRADAY)


def ingest_reserve_ratio(spark: SparkSession, location: str) -> DataFrame:
    """Load the zipped reserve files and return the merged facts."""
    return ingest_feed(spark, location, RESERVE)


def ingest_intertie_flow(spark: SparkSession, location: str) -> DataFrame:
    """Load the intertie files, registering each line with its two endpoints, and return the merged facts."""
    return ingest_feed(spark, location, INTERTIE)


def ingest_trunk_flow(spark: SparkSession, location: str) -> DataFrame:
    """Load the wide-format trunk files, registering each line, and return the merged facts."""
    return ingest_feed(spark, location, TRUNK)


def ingest_generation_unit(spark: SparkSession, location: str) -> DataFrame:
    """Load the wide-format generation files in any encoding, registering each unit, and return the merged facts."""
    return ingest_feed(spark, location, GENERATION)


def ingest_custom_feed(
    spark: SparkSession, location: str, feed: Feed = INTERTIE_PLAN
) -> DataFrame:
    """Load a caller-defined feed into a new fact table and return its rows with their source file ids."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if feed.asset or "area_id" in feed.table.columns:
        initialize(warehouse)
    ingest(read_logged_downloads(spark, location), warehouse, Selection((feed,)))
    data_cols = [
        name for name in feed.table.columns if name not in ("snapshot_id", "fetched_at")
    ]
    return (
        warehouse.tables()
        .stored(feed.table)
        .select(*data_cols, "file_id", "fetched_at")
    )


def ingest_dry_run(spark: SparkSession, location: str) -> DataFrame:
    """Validate the landed files from all sources without loading them, and return each file's validation result."""
    log_df = ingest(read_logged_downloads(spark, location), None, dry_run=True).log
    return log_df.select(
        "file_id",
        "source_name",
        "biz_date",
        verdict("valid"),
        "n_rows",
        "schema_signature",
    )


def load_star_schema(spark: SparkSession, location: str) -> DataFrame:
    """Load all files for all feeds in one run and report how much each of the ten tables grew."""
    warehouse = create_scratch_copy(spark, location)
    before = warehouse.tables()
    ingest(read_logged_downloads(spark, location), warehouse)
    return table_growth(before, warehouse.tables())


def ingest_backfill(
    spark: SparkSession,
    location: str,
    first_date: date = date(2024, 2, 26),
    last_date: date = date(2024, 4, 18),
    sources: str = "all",
) -> DataFrame:
    """Archive and load a range of business dates, and count the inserted and replaced rows per feed and day."""
    selection = Selection.for_mode(
        "backfill", sources=sources, first_date=first_date, last_date=last_date
    )
    warehouse = create_scratch_copy(spark, location)
    before_df = fact_values(warehouse.tables(), selection.feeds)
    result = ingest(
        read_logged_downloads(spark, location, selection),
        warehouse,
        selection,
        archive=True,
    )

    # Keys are never deleted, so counts distinguish inserts from updates without a row-level before/after join.
    group_cols = ["source_name", "day"]
    after_by_file = fact_values(warehouse.tables(), selection.feeds).groupBy(
        *group_cols, "file_id"
    )
    file_totals_df = after_by_file.agg(
        count("*").alias("n_rows"), F.sum("abs_value").alias("abs_value")
    )
    with_outcome_df = file_totals_df.join(
        result.loaded.select("file_id", "outcome"), "file_id", "left"
    )
    daily_totals_df = with_outcome_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(isnotnull("outcome"), col("n_rows")).otherwise(0)).alias("n_won"),
        F.sum("abs_value").alias("abs_value_sum"),
    )
    n_inserted = col("n_rows") - coalesce("count", lit(0))
    return daily_totals_df.join(
        before_df.groupBy(*group_cols).count(), group_cols, "left"
    ).select(
        *group_cols,
        "n_rows",
        n_inserted.alias("n_inserted"),
        (col("n_won") - n_inserted).alias("n_replaced"),
        "abs_value_sum",
    )


def ingest_daily(
    spark: SparkSession,
    location: str,
    run_time: datetime = datetime(2024, 3, 31, 17, 30, tzinfo=UTC),
    day: date | None = None,
) -> DataFrame:
    """Run the nightly load of yesterday's files and return each file's validation result and count of current rows.

    The copy is partitioned by day first, so the load rewrites only the affected partitions.
    """
    selection = Selection.for_mode("daily", day=day, clock=run_time)
    warehouse = create_scratch_copy(spark, location)
    if not Tables(spark, location).version:
        repartition_by_day(warehouse)
    result = ingest(
        read_logged_downloads(spark, location, selection), warehouse, selection
    )
    files_df = with_current_rows(result.files, result.tables, result.row_days)
    return files_df.select(
        "file_id", "source_name", verdict(), accepted_rows(), "n_current"
    )


def ingest_now(
    spark: SparkSession,
    location: str,
    sources: str = "reserve, intertie,trunk",
    run_time: datetime = datetime(2024, 4, 9, 15, 30, tzinfo=UTC),
    day: date | None = None,
) -> DataFrame:
    """Refresh today's data for the selected feeds and return the latest timestamp and value of each series."""
    selection = Selection.for_mode("now", sources=sources, day=day, clock=run_time)
    warehouse = create_scratch_copy(spark, location)
    result = ingest(
        read_logged_downloads(spark, location, selection), warehouse, selection
    )
    by_series = to_long_rows(result.loaded).groupBy("source_name", "series")
    coverage_df = by_series.agg(
        count_distinct(TS_COLUMN).alias("n_times"), F.max(TS_COLUMN).alias(TS_COLUMN)
    )
    latest_df = coverage_df.join(
        read_current_readings(result.tables, selection.feeds, result.row_days),
        list(READING_KEY),
    )
    return latest_df.select(
        "source_name",
        "series",
        "n_times",
        col(TS_COLUMN).alias("last_ts_jst"),
        "main_value",
    )


def ingest_fail_fast(spark: SparkSession, location: str) -> DataFrame:
    """Load in strict mode, stopping at the first invalid file per source and day, and return each file's outcome."""
    warehouse = create_scratch_copy(spark, location)
    files_df = ingest(
        read_logged_downloads(spark, location), warehouse, strict=True
    ).files
    outcome = col("outcome")
    return files_df.select(
        "file_id",
        "source_name",
        "biz_date",
        "outcome",
        when(outcome == "failed", col("fault")).alias("fault"),
        when(outcome == "loaded", col("n_rows")).otherwise(0).alias("n_rows"),
    )


def replay_archive(
    spark: SparkSession,
    location: str,
    as_of: datetime = datetime(2024, 4, 12, tzinfo=UTC),
) -> DataFrame:
    """Rebuild and return all facts as of a point in time, using only the raw files."""
    warehouse = create_scratch_copy(spark, location, [DIM_AREA, INTERTIE_ENDS])
    replay(read_logged_downloads(spark, location), warehouse, as_of)
    return read_current_readings(warehouse.tables())
