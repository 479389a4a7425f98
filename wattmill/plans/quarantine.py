"""Quarantine rejected files, with their raw bytes and latest validation error, until they load successfully."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattmill.schema import QUARANTINE
from wattmill.sources.warehouse import Warehouse, collect_distinct_days


def quarantine_files(rejected: DataFrame, warehouse: Warehouse) -> None:
    """Upsert staged, rejected files into the quarantine table with their ``fault``, headers and raw bytes."""
    files = rejected.select(*QUARANTINE.columns)
    if days := collect_distinct_days(files, col("biz_date")):
        warehouse.rewrite(
            QUARANTINE,
            lambda stored: _exclude_files(stored, files).unionByName(files),
            days,
        )


def release_files(
    loaded: DataFrame, warehouse: Warehouse, biz_days: Collection[int]
) -> None:
    """Remove loaded files from the quarantine table. ``biz_days`` must cover all of their business dates."""
    to_release = (
        warehouse.tables()
        .stored(QUARANTINE, biz_days)
        .join(loaded, "file_id", "left_semi")
    )
    if days := collect_distinct_days(to_release, col("biz_date")):
        warehouse.rewrite(
            QUARANTINE, lambda stored: _exclude_files(stored, loaded), days
        )


def _exclude_files(stored: DataFrame, files: DataFrame) -> DataFrame:
    return stored.join(files.select("file_id"), "file_id", "left_anti")
