"""Ingestion pipeline: select, validate and archive files, and load the valid ones."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from wattmill.feeds import Feed, Feeds
from wattmill.functions.market_time import EPOCH
from wattmill.functions.metadata import header_signature, sha256
from wattmill.operators.gate import accept_files, validate_files
from wattmill.plans.archive import archive_hashed
from wattmill.plans.load import Batch, load_batch, stage_files
from wattmill.plans.quarantine import quarantine_files, release_files
from wattmill.plans.registry import register
from wattmill.schema import (
    FETCH_ORDER,
    LOAD_LOG,
    QUARANTINE,
    RAW_FILES,
    SOURCE_SNAPSHOT,
)
from wattmill.session import run_concurrently
from wattmill.sources.landing import deduplicate_files
from wattmill.sources.selection import ALL_FILES, Selection
from wattmill.sources.tables import Tables
from wattmill.sources.warehouse import Warehouse, collect_distinct_days

# Strict mode groups files into one run per source and business date.
STRICT_RUN_KEY = ("source_name", "biz_date")


@dataclass(frozen=True)
class IngestResult:
    """Per-file outcomes of an ingest run.

    Attributes:
        files: One row per file, with its ``fault`` and its ``outcome``: ``loaded`` or ``quarantined``;
            in strict mode ``loaded``, ``failed`` or ``skipped``; in a dry run ``checked``. A file with no
            business date in its path is only ``reported``.
        tables: A snapshot of the warehouse tables after the run.
        biz_days: The business dates of the loaded files.
        row_days: The days covered by the loaded rows, per feed.
    """

    files: DataFrame
    tables: Tables | None = None
    biz_days: set[int] = field(default_factory=set)
    row_days: Mapping[Feed, set[int]] = field(default_factory=dict)

    @property
    def loaded(self) -> DataFrame:
        """The files loaded into the warehouse, with their typed records."""
        return self.files.filter(col("outcome") == "loaded")

    @property
    def log(self) -> DataFrame:
        """One `LOAD_LOG` row per file, for review and monitoring. Only loaded files have a ``snapshot_id``."""
        files = self.files.withColumn(
            "schema_signature", when(isnull("fault"), header_signature("headers"))
        )
        if not self.tables:
            return files.withColumn("snapshot_id", lit(None).cast("bigint")).select(
                *LOAD_LOG.columns
            )
        snapshots = self.tables.stored(SOURCE_SNAPSHOT, self.biz_days).select(
            *SOURCE_SNAPSHOT.key, "snapshot_id", lit("loaded").alias("outcome")
        )
        return files.join(snapshots, [*SOURCE_SNAPSHOT.key, "outcome"], "left").select(
            *LOAD_LOG.columns
        )

    @property
    def failed_runs(self) -> DataFrame:
        """The aborted strict-mode runs, each with the file that caused the failure."""
        return self.files.filter(col("outcome") == "failed").select(
            *STRICT_RUN_KEY, "file_id", "raw_relpath", "fault"
        )


def ingest(
    downloads: DataFrame,
    warehouse: Warehouse | None,
    selection: Selection | None = None,
    *,
    archive: bool = False,
    keep_log: bool = False,
    strict: bool = False,
    dry_run: bool = False,
    has_repeats: bool = True,
    staging: str | None = None,
) -> IngestResult:
    """Validate the selected downloads and load them into the warehouse.

    Each file is loaded in full or not at all. Ingestion is idempotent, and the resulting tables do not depend
    on how files are ordered or batched into runs. The downloads are read and hashed exactly once.

    Args:
        downloads: Rows with the ``raw_files`` schema, read from that table or from a landing folder.
        warehouse: The target warehouse. May be None for a dry run.
        selection: The files to ingest. Defaults to all files; those from unregistered feeds are quarantined.
            Explicitly selected feeds are registered with the warehouse if needed.
        archive: Also archive the raw bytes of all selected files.
        keep_log: Also write the result's log to the `LOAD_LOG` table, one row per file.
        strict: Stop at the first invalid file per source and business date instead of quarantining invalid files.
        dry_run: Only validate the files against their feeds' rules, without writing anything.
        has_repeats: Whether a file may have duplicate rows. If False, deduplication is skipped and the bodies
            are parsed in place.
        staging: A new folder in shared storage for the parsed files, from which the result is read. Defaults
            to a folder in the session's scratch space.
    """
    if warehouse is None and not dry_run:
        raise ValueError("only a dry run can do without a warehouse")
    selection = selection or (select_all_files(warehouse) if warehouse else ALL_FILES)
    files = (
        deduplicate_files(selection.apply(downloads))
        if has_repeats
        else selection.apply(downloads)
    )
    if dry_run:
        validated = validate_files(files, selection.feeds)
        return IngestResult(
            validated.withColumns(
                {"outcome": lit("checked"), "raw_sha256": sha256("body")}
            )
        )

    initial_tables = warehouse.tables()
    for feed in selection.feeds:
        if feed.name not in [registered.name for registered in initial_tables.feeds]:
            register(feed, warehouse)
    staged = stage_files(
        accept_files(files, initial_tables.area_names(), selection.feeds),
        staging,
        keep_bodies=archive,
    )
    classified = (
        _with_strict_outcome(staged) if strict else _with_lenient_outcome(staged)
    )

    def load_accepted_files() -> Batch:
        batch = Batch.of(classified.filter(col("outcome") == "loaded"), selection.feeds)
        load_batch(batch, warehouse)
        return batch

    quarantine_tasks = (
        []
        if strict
        else [
            partial(
                quarantine_files,
                classified.filter("outcome = 'quarantined'"),
                warehouse,
            )
        ]
    )
    archive_tasks = (
        [partial(archive_hashed, staged, staged, warehouse)] if archive else []
    )
    batch, *_ = run_concurrently(
        warehouse.spark, [load_accepted_files, *quarantine_tasks, *archive_tasks]
    )
    if initial_tables.chunks(QUARANTINE, batch.all_biz_days):
        release_files(batch.files, warehouse, batch.all_biz_days)
    result = IngestResult(
        classified, warehouse.tables(), batch.all_biz_days, batch.row_days
    )
    if keep_log:
        _write_log(result, warehouse)
    return result


def replay(
    downloads: DataFrame, warehouse: Warehouse, as_of: datetime, **options
) -> IngestResult:
    """Load the files fetched at or before ``as_of`` to rebuild the facts as of that point in time.

    ``options`` are passed to `ingest`.
    """
    if not as_of.tzinfo:
        raise ValueError("the instant needs a time zone")
    return ingest(
        downloads.filter(col("fetched_at") <= lit(as_of)), warehouse, **options
    )


def reprocess(
    warehouse: Warehouse, feeds: Feeds | None = None, staging: str | None = None
) -> IngestResult:
    """Revalidate quarantined files against ``feeds`` (by default the registered feeds) and log the outcomes.

    Valid files are loaded with their original fetch times and then removed from quarantine. The rest stay
    quarantined with an updated ``fault``.
    """
    tables = warehouse.tables()
    files = tables.read(QUARANTINE).select(*RAW_FILES.columns)
    selection = Selection(feeds or tables.feeds, other_sources=True)
    return ingest(
        files, warehouse, selection, keep_log=True, has_repeats=False, staging=staging
    )


def select_all_files(warehouse: Warehouse) -> Selection:
    """Select all files for validation against the warehouse's registered feeds."""
    return Selection(warehouse.tables().feeds, other_sources=True)


def log_day() -> Column:
    """Return a file's log partition date: its business date, or 1970-01-01 if that is null."""
    return coalesce("biz_date", lit(EPOCH)).alias("log_day")


def _write_log(result: IngestResult, warehouse: Warehouse) -> None:
    entries = result.log.select("*", log_day())
    file_ids = result.files.select("file_id")
    days = collect_distinct_days(result.files, log_day())
    warehouse.rewrite(
        LOAD_LOG,
        lambda stored: stored.join(file_ids, "file_id", "left_anti").unionByName(
            entries
        ),
        days,
    )


def _with_lenient_outcome(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "outcome",
        _report_if_undated().when(isnull("fault"), "loaded").otherwise("quarantined"),
    )


def _with_strict_outcome(files: DataFrame) -> DataFrame:
    sort_key = struct(*FETCH_ORDER)
    first_failures = (
        files.filter(isnotnull("fault"))
        .groupBy(*STRICT_RUN_KEY)
        .agg(F.min(sort_key).alias("failure"))
    )
    outcome = (
        _report_if_undated()
        .when(sort_key == col("failure"), "failed")
        .when(sort_key > col("failure"), "skipped")
    )
    joined = files.join(first_failures, list(STRICT_RUN_KEY), "left")
    return joined.withColumn("outcome", outcome.otherwise("loaded")).drop("failure")


def _report_if_undated() -> Column:
    return when(isnull("biz_date"), "reported")
