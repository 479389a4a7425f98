"""Set up a warehouse."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from wattmill.geography import AREAS, INTERTIES
from wattmill.operators.frames import create_literal_frame
from wattmill.operators.star import missing_areas
from wattmill.schema import DIM_AREA, FACT_TABLES, INTERTIE_ENDS, STAR_SCHEMA, Table
from wattmill.session import run_concurrently, new_scratch_path
from wattmill.sources.tables import Tables
from wattmill.sources.warehouse import Warehouse

# All tables that a load reads or writes.
LOADED_TABLES = (*STAR_SCHEMA, INTERTIE_ENDS)


def initialize(warehouse: Warehouse) -> Warehouse:
    """Create missing tables and seed the standard areas and interties. Existing rows are not modified."""
    warehouse.create(STAR_SCHEMA)
    tables = warehouse.tables()
    if not set(AREAS) <= set(tables.area_names()):
        warehouse.append(DIM_AREA, missing_areas)
    if not tables.has(INTERTIE_ENDS):
        warehouse.insert_missing(
            INTERTIE_ENDS,
            create_literal_frame(warehouse.spark, INTERTIE_ENDS.columns, INTERTIES),
        )
    return warehouse


def import_tables(warehouse: Warehouse, source: Tables) -> None:
    """Import the source tables missing from the warehouse, copying their data into the warehouse's own files."""
    existing = warehouse.tables()
    missing = [
        table
        for table in LOADED_TABLES
        if source.has(table) and not existing.has(table)
    ]
    warehouse.create(missing, like=source)
    repartition_by_day(warehouse, missing)


def create_scratch_copy(
    spark: SparkSession, location: str, tables: Iterable[Table] = LOADED_TABLES
) -> Warehouse:
    """Clone tables into the shared scratch space so that a job can run without modifying the originals."""
    scratch_warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    scratch_warehouse.create(tables, like=Tables(spark, location))
    return scratch_warehouse


def repartition_by_day(
    warehouse: Warehouse, tables: Iterable[Table] = FACT_TABLES
) -> None:
    """Rewrite entire tables, partitioned by day. Use after an import, or to compact files after many appends."""
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.rewrite, table, lambda stored: stored) for table in tables],
    )
