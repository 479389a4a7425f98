"""Archive raw files for audit and replay.

The content of each file version is stored once, by business date and source. Every fetch is also logged,
so the downloads can be reconstructed exactly as they arrived.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattmill.functions.metadata import sha256
from wattmill.operators.frames import broadcast_if_small
from wattmill.schema import ARCHIVED_BYTES, ARCHIVED_FETCHES, FETCH_COLUMNS
from wattmill.sources.storage import materialize, scratch_folder
from wattmill.sources.warehouse import Warehouse, collect_distinct_days


def archive_downloads(downloads: DataFrame, warehouse: Warehouse) -> None:
    """Archive new file versions and fetches, regardless of their source or validity."""
    with scratch_folder(warehouse.spark, "hashes") as folder:
        hashed = materialize(
            downloads.select(*FETCH_COLUMNS, sha256("body").alias("raw_sha256")), folder
        )
        archive_hashed(hashed, downloads, warehouse)


def archive_hashed(
    hashed: DataFrame, downloads: DataFrame, warehouse: Warehouse
) -> None:
    """Archive downloads like `archive_downloads`, using a precomputed ``raw_sha256`` for each fetch.

    New versions are identified from the fetch metadata alone, so only their bodies are transferred, and only once.
    Files without a business date are not archived; they stay in the landing location and the load reports them.
    """
    fetches = hashed.select(*ARCHIVED_FETCHES.columns).dropna(subset="biz_date")
    key = list(ARCHIVED_BYTES.key)
    days = collect_distinct_days(fetches, col("biz_date"))

    def find_new_versions(stored: DataFrame) -> DataFrame:
        missing = (
            fetches.groupBy(*key)
            .agg(F.min("file_id").alias("file_id"))
            .join(stored, key, "left_anti")
        )
        new_hashes = broadcast_if_small(missing.select("file_id", "raw_sha256"))
        return (
            downloads.drop("raw_sha256")
            .join(new_hashes, "file_id")
            .select(*ARCHIVED_BYTES.columns)
        )

    # Write the content first so that a logged fetch never references missing bytes.
    warehouse.append(ARCHIVED_BYTES, find_new_versions, days)
    warehouse.upsert(ARCHIVED_FETCHES, fetches, days)
