"""Trial runs of the individual upserts in a load. Each returns the merged table with its changes flagged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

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
from wattmill.functions.metadata import metadata_text
from wattmill.operators.frames import create_literal_frame, union_all
from wattmill.operators.star import with_area_name, with_endpoint_names
from wattmill.plans.load import (
    Batch,
    build_batch_fact_rows,
    load_assets,
    load_batch,
    load_markets,
    load_parent_tables,
    load_snapshots,
    stage_files,
)
from wattmill.plans.setup import create_scratch_copy
from wattmill.schema import DIM_ASSET, DIM_MARKET, SOURCE_SNAPSHOT, TS_COLUMN, Table
from wattmill.sources.landing import read_accepted_files
from wattmill.sources.tables import Tables


def upsert_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Record all accepted files in the audit table and return it with new versions flagged."""
    warehouse = create_scratch_copy(spark, location)
    load_snapshots(_build_accepted_batch(spark, location, FEEDS), warehouse)
    return _flag_new_rows(
        Tables(spark, location), warehouse.tables(), SOURCE_SNAPSHOT
    ).select(
        *SOURCE_SNAPSHOT.key,
        "run_mode",
        "text_encoding",
        "raw_size_bytes",
        "fetched_at",
        "schema_signature",
        "http_status",
        "content_type",
        metadata_text(col("metadata")).alias("metadata_text"),
        "is_new",
    )


def upsert_dim_asset(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the lines and units from all accepted files and return the dimension with new rows flagged."""
    warehouse = create_scratch_copy(spark, location)
    load_assets(
        _build_accepted_batch(
            spark, location, tuple(feed for feed in FEEDS if feed.asset)
        ),
        warehouse,
    )
    tables = warehouse.tables()
    assets_df = with_endpoint_names(
        _flag_new_rows(Tables(spark, location), tables, DIM_ASSET), tables.areas()
    )
    return with_area_name(assets_df, tables.areas(), "area_id", "area_name").select(
        *DIM_ASSET.key,
        "asset_name",
        "area_name",
        "from_area",
        "to_area",
        "voltage_kv",
        "source_type",
        metadata_text(col("metadata")).alias("metadata_text"),
        "updated_at",
        "is_new",
    )


def upsert_dim_market(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the markets that have accepted files and return the dimension with new rows flagged."""
    warehouse = create_scratch_copy(spark, location)
    load_markets(
        _build_accepted_batch(
            spark, location, tuple(feed for feed in FEEDS if feed.market)
        ),
        warehouse,
    )
    return _flag_new_rows(Tables(spark, location), warehouse.tables(), DIM_MARKET)


def resolve_fact_keys(spark: SparkSession, location: str) -> DataFrame:
    """Load the parent tables for all accepted files and return the resolved foreign keys of each fact row."""
    warehouse = create_scratch_copy(spark, location)
    batch = _build_accepted_batch(spark, location, FEEDS)
    load_parent_tables(batch, warehouse)
    id_cols = dict.fromkeys(
        ("file_id", "snapshot_id", "market_id", "asset_id", "area_id"), "bigint"
    )
    schema_df = create_literal_frame(
        spark, {"table_name": "string", TS_COLUMN: "timestamp_ntz", **id_cols}
    )
    fact_dfs = [
        build_batch_fact_rows(batch, warehouse, feed).withColumn(
            "table_name", lit(feed.table.name)
        )
        for feed in batch.feeds
    ]
    return union_all([schema_df, *fact_dfs], allow_missing=True).select(
        *schema_df.columns
    )


def upsert_facts(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    """Upsert one feed and return its full fact table with each row flagged as inserted, replaced or unchanged."""
    warehouse = create_scratch_copy(spark, location)
    key_cols = list(feed.table.key)
    before = (
        warehouse.tables()
        .stored(feed.table)
        .select(*key_cols, struct("file_id").alias("old"))
    )
    load_batch(_build_accepted_batch(spark, location, (feed,)), warehouse)
    is_unchanged = col("old.file_id").eqNullSafe(col("file_id"))
    change_type = (
        when(isnull("old"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("replaced")
    )
    joined_df = warehouse.tables().stored(feed.table).join(before, key_cols, "left")
    return joined_df.select(*feed.table.columns, change_type.alias("change"))


def upsert_fact_spot(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the spot rows by timestamp, market and area, and flag the changes."""
    return upsert_facts(spark, location, SPOT)


def upsert_fact_intraday(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the intraday rows by timestamp and market, and flag the changes."""
    return upsert_facts(spark, location, INTRADAY)


def upsert_fact_reserve(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the reserve rows by timestamp and area, and flag the changes."""
    return upsert_facts(spark, location, RESERVE)


def upsert_fact_intertie(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the intertie rows by timestamp and line, and flag the changes."""
    return upsert_facts(spark, location, INTERTIE)


def upsert_fact_trunk(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the trunk rows by timestamp and line, and flag the changes."""
    return upsert_facts(spark, location, TRUNK)


def upsert_fact_generation(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the generation rows by timestamp and unit, and flag the changes."""
    return upsert_facts(spark, location, GENERATION)


def _build_accepted_batch(spark: SparkSession, location: str, feeds: Feeds) -> Batch:
    return Batch.of(stage_files(read_accepted_files(spark, location, feeds)), feeds)


def _flag_new_rows(before: Tables, after: Tables, table: Table) -> DataFrame:
    existing_ids = before.read(table).select(
        table.surrogate, lit(False).alias("is_new")
    )
    return (
        after.read(table)
        .join(existing_ids, table.surrogate, "left")
        .fillna(True, "is_new")
    )
