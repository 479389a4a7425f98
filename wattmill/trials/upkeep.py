"""Trials for warehouse initialization, partitioning, archiving and retention."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    sort_array,
    struct,
)

from wattmill import schema
from wattmill.feeds import Retention
from wattmill.functions.market_time import chunk_start
from wattmill.functions.metadata import sha256
from wattmill.operators.frames import union_all
from wattmill.plans.archive import archive_downloads
from wattmill.plans.retention import expire
from wattmill.plans.setup import initialize, repartition_by_day, create_scratch_copy
from wattmill.schema import (
    DIM_AREA,
    FACT_TABLES,
    RAW_FILES,
    SOURCE_SNAPSHOT,
    TS_COLUMN,
    Table,
)
from wattmill.session import run_concurrently, new_scratch_path
from wattmill.sources.landing import read_logged_downloads
from wattmill.sources.tables import Tables
from wattmill.sources.warehouse import Warehouse
from wattmill.trials.summaries import before_and_after


def init_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Initialize an empty warehouse and a copy of the existing one, and return the row count of each table."""
    targets = {
        "empty": Warehouse(spark, new_scratch_path(spark, "warehouse")),
        "existing": create_scratch_copy(spark, location),
    }
    run_concurrently(
        spark, [partial(initialize, warehouse) for warehouse in targets.values()]
    )
    area_names = array_join(
        sort_array(collect_list(struct("area_code", "area_name")))["area_name"], ","
    )

    def summarize_table(target: str, tables: Tables, table: Table) -> DataFrame:
        return tables.read(table).agg(
            lit(target).alias("target"),
            lit(table.name).alias("table_name"),
            count("*").alias("n_rows"),
            (area_names if table is DIM_AREA else lit(None).cast("string")).alias(
                "area_names"
            ),
        )

    snapshots = {target: warehouse.tables() for target, warehouse in targets.items()}
    return union_all(
        summarize_table(target, snapshots[target], table)
        for target in snapshots
        for table in schema.STAR_SCHEMA
    )


def write_partitioned_facts(spark: SparkSession, location: str) -> DataFrame:
    """Partition the six fact tables by time so range scans skip old data, and return statistics per time chunk."""
    warehouse = create_scratch_copy(spark, location, FACT_TABLES)
    repartition_by_day(warehouse)
    tables = warehouse.tables()

    def read_with_chunk_start(fact: schema.Fact) -> DataFrame:
        chunk_start_col = chunk_start(col(TS_COLUMN), fact.chunk_days).alias(
            "chunk_start"
        )
        return tables.read(fact).select(
            lit(fact.name).alias("table_name"),
            chunk_start_col,
            TS_COLUMN,
            F.abs(fact.main_value).alias("abs_value"),
        )

    grouped_by_chunk = union_all(map(read_with_chunk_start, FACT_TABLES)).groupBy(
        "table_name", "chunk_start"
    )
    return grouped_by_chunk.agg(
        count("*").alias("n_rows"),
        F.min(TS_COLUMN).alias("min_ts_jst"),
        F.max(TS_COLUMN).alias("max_ts_jst"),
        F.sum("abs_value").alias("abs_value_sum"),
    )


def archive_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """Archive every version of every landed file, and return checksums and sizes computed from the stored bytes."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    archive_downloads(read_logged_downloads(spark, location), warehouse)
    tables = warehouse.tables()
    join_keys = list(schema.ARCHIVED_BYTES.key)
    first_fetches_df = (
        tables.read(schema.ARCHIVED_FETCHES)
        .groupBy(*join_keys)
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )
    versions_df = tables.read(schema.ARCHIVED_BYTES).select(
        *join_keys,
        sha256("body").alias("stored_sha256"),
        length("body").cast("long").alias("raw_size_bytes")
    )
    return versions_df.join(first_fetches_df, join_keys).select(
        "source_name",
        "biz_date",
        "raw_relpath",
        col("stored_sha256").alias("raw_sha256"),
        "raw_size_bytes",
        "first_fetched_at",
    )


def apply_retention(
    spark: SparkSession,
    location: str,
    as_of: date = date(2034, 3, 13),
    retention: Retention | None = None,
) -> DataFrame:
    """Expire old raw files, facts and snapshots, and return expired, retained and exempt counts per table."""
    retention = retention or Retention()
    target_tables = (RAW_FILES, SOURCE_SNAPSHOT, *FACT_TABLES)
    warehouse = create_scratch_copy(spark, location, target_tables)
    tables_before = warehouse.tables()
    expire(warehouse, as_of, retention)
    snapshot_cutoff = as_of - timedelta(retention.snapshots_days)

    def select_rows_to_count(df: DataFrame, table: Table) -> DataFrame:
        if table is SOURCE_SNAPSHOT:
            return df.select((col("biz_date") < snapshot_cutoff).alias("is_old"))
        return df.select("file_id").distinct() if table is RAW_FILES else df.select()

    is_retained = col("is_after")
    return before_and_after(
        tables_before, warehouse.tables(), target_tables, select_rows_to_count
    ).agg(
        (count_if(~is_retained) - count_if(is_retained)).alias("n_expired"),
        count_if(is_retained).alias("n_kept"),
        count_if(is_retained & col("is_old")).alias("n_spared"),
    )
