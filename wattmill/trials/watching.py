"""Trial for the landing folder watcher, using real files that are overwritten by later fetches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wattmill.operators.merge import keep_last_per_key
from wattmill.plans.setup import create_scratch_copy
from wattmill.plans.watch import load_changes
from wattmill.schema import FETCH_ORDER, LOAD_LOG
from wattmill.sources.files import write_files
from wattmill.sources.landing import MANIFEST_DETAIL_COLUMNS, read_logged_downloads
from wattmill.sources.storage import Storage, scratch_folder
from wattmill.trials.summaries import verdict, with_current_rows


def watch_landing_folder(
    spark: SparkSession,
    location: str,
    second_batch_start: datetime = datetime(2024, 4, 9, tzinfo=UTC),
) -> DataFrame:
    """Write the logged downloads to a folder in two batches, run the watcher after each, and return the load log.

    Each batch writes its latest fetch per path, overwriting any existing file. The download log serves as the
    manifest, and the watcher must detect changed paths itself. ``n_current`` counts a file's rows that have not
    been superseded by a later fetch.
    """
    warehouse = create_scratch_copy(spark, location)
    downloads_df = read_logged_downloads(spark, location)
    batch_number_col = when(col("fetched_at") < lit(second_batch_start), 1).otherwise(2)
    with scratch_folder(spark, "landing") as landing_dir:
        for batch_number in (1, 2):
            write_files(
                keep_last_per_key(
                    downloads_df.filter(batch_number_col == batch_number),
                    ["raw_relpath"],
                    FETCH_ORDER,
                ),
                landing_dir,
            )
            if Storage(spark, landing_dir).exists("."):
                manifest_df = downloads_df.filter(
                    batch_number_col <= batch_number
                ).select("raw_relpath", *MANIFEST_DETAIL_COLUMNS)
                load_changes(landing_dir, warehouse, manifest=manifest_df)
    tables = warehouse.tables()
    return with_current_rows(tables.read(LOAD_LOG), tables).select(
        batch_number_col.alias("wave_no"),
        "raw_relpath",
        "raw_sha256",
        verdict(),
        "n_current",
        "snapshot_id",
        "http_status",
        "content_type",
        col("metadata")["fiscal_year"].cast("int").alias("fiscal_year"),
    )
