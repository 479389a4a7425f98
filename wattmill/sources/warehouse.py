"""Table writes: write new Parquet folders first, then commit them as a new version.

Overwriting Parquet in place loses rows if a job fails midway and exposes partial loads to readers. Instead,
a change writes the affected day partitions to a new folder and then commits a new version, a small JSON
manifest of the folders that make up each table. If a concurrent run changed some of the same days, those
days are recomputed on top of its result. Stored files are never modified or deleted.
"""

import json
import logging
import math
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wattmill.functions.market_time import chunk_start, epoch_day
from wattmill.operators.frames import broadcast_if_small, create_literal_frame
from wattmill.operators.merge import keep_last_per_key, with_surrogate_ids
from wattmill.schema import FETCH_ORDER, Table
from wattmill.session import run_concurrently
from wattmill.sources.storage import Storage
from wattmill.sources.tables import (
    CHUNK,
    DAY,
    LISTING,
    WRITE,
    TablePartition,
    Listing,
    Tables,
    get_version_folder,
)

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 20
MAX_SALTS = 5

type Days = Collection[int] | None
type Change = Callable[[DataFrame], DataFrame]
type Scope = Callable[[Tables], list[TablePartition]]


class WriteConflictError(RuntimeError):
    """A change could not be committed because concurrent runs kept modifying the same partitions."""


def collect_distinct_days(df: DataFrame, time_col: Column) -> set[int]:
    """Collect the distinct epoch days to the driver. The result is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(epoch_day(time_col)).distinct().collect()}


class Warehouse:
    """A writable set of tables. An empty warehouse is created if none exists at the location.

    Methods that take ``days`` read and write only the partitions for those days, given as days since
    1970-01-01; None means the whole table. New rows must fall on those days, and a transform's output
    for one day must not depend on the existing rows of another.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.storage = Storage(spark, location)
        self.location = self.storage.root
        self._publishing = threading.Lock()
        if not self.storage.exists(get_version_folder(1)):
            if self.storage.matches("*.parquet"):
                raise ValueError(
                    f"{self.location} holds plain tables; import them into a warehouse elsewhere"
                )
            self.storage.claim(get_version_folder(1), LISTING, "{}")

    def tables(self) -> Tables:
        """Return a snapshot of the latest version of the tables."""
        return Tables(self.spark, self.location)

    def create(self, tables: Iterable[Table], like: Tables | None = None) -> None:
        """Create any missing tables, either empty or as shallow clones of the tables in ``like``.

        Stored files are immutable, so a clone shares the source's files until it is first written to.
        """

        def create_initial_partitions(table: Table) -> list[TablePartition]:
            if like and like.has(table):
                return [
                    part._replace(path=like.storage.resolve(part.path))
                    for part in like.chunks(table)
                ]
            # Write an empty file to record the schema.
            return self._write(
                replace(table, time_column=None),
                create_literal_frame(self.spark, table.columns),
            )

        existing = self.tables()
        missing = [table for table in tables if not existing.has(table)]
        initial_partitions = run_concurrently(
            self.spark, [partial(create_initial_partitions, table) for table in missing]
        )
        created = {
            table.name: partitions
            for table, partitions in zip(missing, initial_partitions, strict=True)
        }
        self._publish(lambda current: created | dict(current.listing))

    def upsert(
        self,
        table: Table,
        updates_df: DataFrame,
        days: Days = None,
        order: Sequence[str] = FETCH_ORDER,
    ) -> None:
        """Upsert by key, keeping the entire row, existing or new, that sorts last by ``order``."""
        self.rewrite(
            table,
            lambda existing_df: self._last_per_key(
                table, existing_df.unionByName(updates_df), days, order
            ),
            days,
        )

    def rewrite(self, table: Table, transform: Change, days: Days = None) -> None:
        """Replace the existing rows with the output of ``transform``. Rows without a surrogate id get an unused one."""
        self._apply(
            table,
            lambda snapshot: snapshot.chunks(table, days),
            transform,
            replaces=True,
        )

    def append(self, table: Table, build_new_rows: Change, days: Days = None) -> None:
        """Deduplicate and append the rows ``build_new_rows`` derives from the existing ones, which are not rewritten."""
        self._apply(
            table,
            lambda snapshot: snapshot.chunks(table, days),
            lambda existing_df: self._last_per_key(
                table, build_new_rows(existing_df), days, table.key
            ),
            replaces=False,
        )

    def insert_missing(self, table: Table, df: DataFrame, days: Days = None) -> None:
        """Insert the rows whose key is not already in the table."""
        self.append(
            table,
            lambda existing_df: df.join(existing_df, list(table.key), "left_anti"),
            days,
        )

    def drop_before(self, table: Table, cutoff_day: int) -> None:
        """Delete the rows before ``cutoff_day``. No data is read unless the table is still an unpartitioned import."""

        def get_partitions_to_trim(snapshot: Tables) -> list[TablePartition]:
            return [
                part for part in snapshot.chunks(table) if part.first_day < cutoff_day
            ]

        self._publish(
            lambda current: {
                **current.listing,
                table.name: [
                    p for p in current.chunks(table) if p.last_day >= cutoff_day
                ],
            }
        )
        if get_partitions_to_trim(self.tables()):
            is_retained = epoch_day(col(table.time_column)) >= cutoff_day
            self._apply(
                table,
                get_partitions_to_trim,
                lambda existing_df: existing_df.filter(is_retained),
                replaces=True,
            )

    def retired_folders(self, min_age: timedelta = timedelta(days=7)) -> list[str]:
        """List folders that no version has referenced for ``min_age``: replaced or expired partitions and failed writes.

        They are safe to delete as long as no reader or load runs longer than ``min_age`` and no clone shares them.
        """
        cutoff = datetime.now(UTC) - min_age
        latest = self.tables()
        referenced = set()
        for version in range(latest.version, 0, -1):
            listing = Tables(self.spark, self.location, version).listing
            referenced.update(
                part.path for partitions in listing.values() for part in partitions
            )
            if self.storage.modified_at(get_version_folder(version)) < cutoff:
                break
        partly_referenced = {
            path.partition(f"/{CHUNK}=")[0] for path in referenced
        } - referenced
        write_folders = [
            folder
            for name in latest.listing
            for folder in self.storage.matches(f"{name}/*")
        ]
        candidates = [
            path
            for folder in write_folders
            for path in (
                self._day_folders(folder) if folder in partly_referenced else [folder]
            )
        ]
        return sorted(
            self.storage.resolve(path)
            for path in {*candidates} - referenced
            if self.storage.modified_at(path) < cutoff
        )

    def _apply(
        self, table: Table, scope: Scope, transform: Change, replaces: bool
    ) -> None:
        """Transform the partitions in scope, write the result and commit it with optimistic concurrency control.

        After a conflict, only the days changed by the concurrent writer are recomputed. This lets a multi-year
        backfill complete even while a refresh updates the latest day every few minutes.
        """
        read, written = None, []
        for _ in range(MAX_ATTEMPTS):
            snapshot = self.tables()
            read, previously_read = scope(snapshot), read
            if conflicting_days := _get_conflicting_days(previously_read, read):
                existing_df = snapshot.scan(
                    table, [part for part in read if part.first_day in conflicting_days]
                )
                result_df = transform(existing_df.drop(DAY)).filter(
                    epoch_day(col(table.time_column)).isin(conflicting_days)
                )
                written = [
                    part for part in written if part.first_day not in conflicting_days
                ]
            else:
                result_df, written = transform(snapshot.scan(table, read).drop(DAY)), []
            replaced = read if replaces else []
            written += self._store(
                table,
                result_df,
                beside=_replace_partitions(snapshot.chunks(table), replaced, written),
            )
            if self._publish(
                partial(_apply_change, table, scope, read, replaced, written)
            ):
                logger.info("published %d folder(s) of %s", len(written), table.name)
                return
            logger.info("another run changed %s; merging again", table.name)
        raise WriteConflictError(
            f"gave up on {table.name} after {MAX_ATTEMPTS} attempts"
        )

    def _publish(self, build_listing: Callable[[Tables], Listing | None]) -> bool:
        """Commit the listing that ``build_listing`` derives from the latest version. Return False if it is None."""
        with self._publishing:
            while True:
                current = self.tables()
                listing = build_listing(current)
                if listing is None:
                    return False
                if listing == current.listing:
                    return True
                if self.storage.claim(
                    get_version_folder(current.version + 1),
                    LISTING,
                    json.dumps(listing),
                ):
                    return True

    def _store(
        self, table: Table, df: DataFrame, beside: Sequence[TablePartition]
    ) -> list[TablePartition]:
        """Write rows. If a generated id collides within them or with ``beside``, regenerate all new ids with a new salt."""
        if not table.surrogate:
            return self._write(table, df)
        for salt in range(MAX_SALTS):
            written, snapshot = (
                self._write(table, with_surrogate_ids(df, table, salt)),
                self.tables(),
            )
            written_ids, existing_ids = (
                snapshot.scan(table, partitions).select(table.surrogate)
                for partitions in (written, beside)
            )
            id_occurrences = written_ids.union(
                existing_ids.join(
                    broadcast_if_small(written_ids), table.surrogate, "left_semi"
                )
            )
            if (
                id_occurrences.groupBy(table.surrogate)
                .count()
                .filter("count > 1")
                .isEmpty()
            ):
                return written
        raise ValueError(f"{table.name} holds a {table.surrogate} more than once")

    def _write(self, table: Table, df: DataFrame) -> list[TablePartition]:
        if not table.time_column:
            folder = f"{table.name}/{uuid.uuid4().hex}"
            df.write.parquet(self.storage.resolve(folder))
            return [TablePartition(folder)]
        folder, partition_cols = (
            f"{table.name}/{WRITE}={uuid.uuid4().hex}",
            _get_partition_columns(table),
        )
        if DAY not in df.columns:
            df = (
                df.withColumns(partition_cols)
                .hint("rebalance", *partition_cols)
                .sortWithinPartitions(*partition_cols, table.time_column)
            )
        df.write.partitionBy(*partition_cols).parquet(self.storage.resolve(folder))
        # NumPy can parse dates beyond year 9999, which is needed because that year's last half hour ends in the next.
        day_by_path = {
            path: int(np.datetime64(path.rpartition("=")[2], "D").astype(int))
            for path in self._day_folders(folder)
        }
        return [TablePartition(path, day, day) for path, day in day_by_path.items()]

    def _last_per_key(
        self, table: Table, df: DataFrame, days: Days, order: Sequence[str]
    ) -> DataFrame:
        """Deduplicate by key, using the same shuffle and sort that partition the rows for writing.

        Each day is hash-bucketed by series, with enough buckets to use all shuffle partitions even for a few days.
        Unlike range partitioning, this needs no sampling pass, so the rows are computed only once.
        """
        if not table.time_column:
            return keep_last_per_key(df, table.key, order)
        partition_cols = _get_partition_columns(table)
        series_cols = [name for name in table.key if name != table.time_column]
        n_days = len(days) if days else table.chunk_days
        n_buckets = math.ceil(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) / n_days
        )
        bucketed_df = df.withColumns(
            partition_cols
            | {"bucket": pmod(xxhash64(*series_cols or table.key), lit(n_buckets))}
        )
        repartitioned_df = bucketed_df.repartition(*partition_cols, "bucket")
        return keep_last_per_key(
            repartitioned_df, [*partition_cols, "bucket", *table.key], order
        ).drop("bucket")

    def _day_folders(self, write_folder: str) -> list[str]:
        return self.storage.matches(f"{write_folder}/{CHUNK}=*/{DAY}=*")


def _get_partition_columns(table: Table) -> dict[str, Column]:
    time_col = col(table.time_column)
    time_partition_cols = {
        CHUNK: chunk_start(time_col, table.chunk_days),
        DAY: time_col.cast("date"),
    }
    return time_partition_cols | {
        label: col(column) for label, column in table.subfolders.items()
    }


def _apply_change(
    table: Table,
    scope: Scope,
    read: list[TablePartition],
    replaced: list[TablePartition],
    written: list[TablePartition],
    current: Tables,
) -> Listing | None:
    """Return the current listing with the change applied, or None if the change was computed from stale partitions."""
    if set(scope(current)) != set(read):
        return None
    return {
        **current.listing,
        table.name: _replace_partitions(current.chunks(table), replaced, written),
    }


def _replace_partitions(
    partitions: Iterable[TablePartition],
    removed: Iterable[TablePartition],
    added: Iterable[TablePartition],
) -> list[TablePartition]:
    return sorted(set(partitions).difference(removed).union(added))


def _get_conflicting_days(
    previous: list[TablePartition] | None, current: list[TablePartition]
) -> set[int]:
    """Return the days a concurrent writer changed. Empty means recompute all, as on a first attempt or unpartitioned table."""
    if previous is None or any(
        part.first_day != part.last_day for part in (*previous, *current)
    ):
        return set()
    return {part.first_day for part in set(previous) ^ set(current)}
