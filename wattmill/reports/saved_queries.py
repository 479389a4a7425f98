"""Saved queries and exports: common warehouse queries with preset parameters."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from wattmill import queries
from wattmill.schema import (
    DIM_ASSET,
    FACT_INTERTIE,
    FACT_RESERVE,
    SOURCE_SNAPSHOT,
    TS_COLUMN,
)
from wattmill.session import new_scratch_path
from wattmill.sources import exports
from wattmill.sources.tables import Tables

TOKYO = "東京"


def tokyo_spot_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return Tokyo's last 500 spot prices of March 2024."""
    return queries.spot(Tables(spark, location), "2024-03-01", "2024-04-01", area=TOKYO)


def recent_intraday_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest 500 intraday results across all markets, from 30 March 2024 onward."""
    return queries.intraday(Tables(spark, location), "2024-03-30")


def year_end_reserves(spark: SparkSession, location: str) -> DataFrame:
    """Return the last 1,234 reserve records across all areas up to the end of fiscal 2023."""
    return queries.reserve_ratio(
        Tables(spark, location), to_ts="2024-04-01", limit=1_234
    )


def year_end_intertie_flows(spark: SparkSession, location: str) -> DataFrame:
    """Return the last 5,000 flows across all interties in the final two days of fiscal 2023."""
    return queries.intertie_flow(
        Tables(spark, location), "2024-03-30", "2024-04-01", limit=queries.MAX_LIMIT
    )


def tokyo_trunk_flows(spark: SparkSession, location: str) -> DataFrame:
    """Return the last 2,000 flows on Tokyo's trunk lines from 15 March 2024 to noon on 1 April."""
    return queries.trunk_flow(
        Tables(spark, location),
        "2024-03-15",
        "2024-04-01 12:00",
        area=TOKYO,
        limit=2_000,
    )


def first_units_generation(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest 5,000 readings across all units named "Unit 1", a name that many plants use."""
    return queries.generation_unit(
        Tables(spark, location), asset="1号機", limit=queries.MAX_LIMIT
    )


def latest_area_prices(
    spark: SparkSession, location: str, limit: int = 48
) -> DataFrame:
    """Return the latest spot area prices, with ``limit`` applied across all areas."""
    return queries.spot(Tables(spark, location), limit=limit).select(
        "area_name", TS_COLUMN, "area_price_jpy_per_kwh"
    )


def intertie_day_profile(
    spark: SparkSession,
    location: str,
    line: str = "ヴァルダ連系線",
    day: date = date(2024, 3, 31),
) -> DataFrame:
    """Return one intertie's flows for one day in timestamp order, excluding the following midnight."""
    tables = Tables(spark, location)
    asset_df = tables.read(DIM_ASSET).filter(
        (col("asset_type") == "intertie") & (col("asset_code") == line)
    )
    flows_df = tables.read(FACT_INTERTIE, day, datetime.combine(day, time.max))
    # (asset_type, asset_code) is a unique key, so at most one row is broadcast.
    return (
        flows_df.join(broadcast(asset_df), "asset_id")
        .select("asset_name", TS_COLUMN, "actual_flow_mw")
        .orderBy(TS_COLUMN)
    )


def reserve_lineage(
    spark: SparkSession, location: str, area: str = TOKYO, limit: int = 96
) -> DataFrame:
    """Return an area's latest reserve rates, each with the hash and path of its source file."""
    tables = Tables(spark, location)

    def join_area_and_lineage(facts_df: DataFrame) -> DataFrame:
        area_facts_df = facts_df.join(
            tables.areas().filter(col("area_name") == area), "area_id"
        )
        return area_facts_df.join(tables.read(SOURCE_SNAPSHOT), "snapshot_id")

    latest_df = queries.newest(
        tables, FACT_RESERVE, None, None, limit, join_area_and_lineage, ()
    )
    return latest_df.select(
        "area_name", TS_COLUMN, "block_reserve_rate_pct", "raw_sha256", "raw_relpath"
    )


def year_end_spot_extract(spark: SparkSession, location: str) -> DataFrame:
    """Return all spot prices for the last week of fiscal 2023, including the midnight end boundary."""
    return queries.spot(Tables(spark, location), "2024-03-25", "2024-04-01", limit=None)


def tokyo_first_units_extract(spark: SparkSession, location: str) -> DataFrame:
    """Return all readings for units named "Unit 1" in the Tokyo area."""
    return queries.generation_unit(
        Tables(spark, location), area=TOKYO, asset="1号機", limit=None
    )


def trunk_extract(spark: SparkSession, location: str) -> DataFrame:
    """Return all trunk flows with their area, line and voltage, denormalized for tools that cannot join."""
    return queries.trunk_flow(Tables(spark, location), limit=None)


def intertie_extract(spark: SparkSession, location: str) -> DataFrame:
    """Return all intertie flows with their line and both endpoint areas."""
    return queries.intertie_flow(Tables(spark, location), limit=None)


def generation_csv_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export all unit generation as CSV and return the rows read back from the exported files."""
    generation_df = queries.generation_unit(Tables(spark, location), limit=None).drop(
        "asset_id"
    )
    output = output or new_scratch_path(spark, "export")
    exports.export(generation_df, output, "csv")
    return exports.read_csv(spark, output, generation_df.schema)


def intertie_json_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export all intertie flows as JSON and return the records read back from the exported files."""
    flows_df = intertie_extract(spark, location).drop("asset_id")
    output = output or new_scratch_path(spark, "export")
    exports.export(flows_df, output, "json")
    return exports.read_json(spark, output, flows_df.schema)
