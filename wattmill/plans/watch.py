"""Incrementally load a warehouse from a landing folder where each re-fetch overwrites the previous file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattmill.plans.ingest import IngestResult, select_all_files, ingest, log_day
from wattmill.schema import SEEN_FILES
from wattmill.session import new_scratch_path
from wattmill.sources.landing import list_landing_folder, read_listed_files
from wattmill.sources.selection import Selection
from wattmill.sources.storage import materialize
from wattmill.sources.warehouse import Warehouse, collect_distinct_days


def load_changes(
    folder: str,
    warehouse: Warehouse,
    selection: Selection | None = None,
    *,
    manifest: DataFrame | None = None,
    archive: bool = False,
    strict: bool = False,
    staging: str | None = None,
) -> IngestResult | None:
    """Load and log the files added or modified since the last call, or return None if there are none.

    Files are tracked by path, modification time, length and id in a warehouse table. This checkpoint is written
    last, so an interrupted call loses no data. Files that failed or were skipped in strict mode are not
    checkpointed, and are retried on every call until the failure for their business date is fixed.
    """
    selection = selection or select_all_files(warehouse)
    staging = staging or new_scratch_path(warehouse.spark, "staging")
    listing = list_landing_folder(warehouse.spark, folder, selection, "now", manifest)
    unseen = listing.join(
        warehouse.tables().read(SEEN_FILES), list(SEEN_FILES.columns), "left_anti"
    )
    changed = materialize(unseen, f"{staging}/changed")
    if changed.isEmpty():
        return None
    options = {
        "archive": archive,
        "strict": strict,
        "keep_log": True,
        "has_repeats": False,
    }
    result = ingest(
        read_listed_files(changed, folder),
        warehouse,
        selection,
        staging=f"{staging}/files",
        **options,
    )

    to_retry = result.files.filter(col("outcome").isin("failed", "skipped"))
    processed = changed.join(to_retry, "file_id", "left_anti").select(
        *SEEN_FILES.columns, log_day()
    )
    days = collect_distinct_days(processed, col("log_day"))
    warehouse.rewrite(
        SEEN_FILES,
        lambda seen: seen.join(processed, "raw_relpath", "left_anti").unionByName(
            processed
        ),
        days,
    )
    return result
