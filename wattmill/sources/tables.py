"""Read tables from a warehouse, or from a plain folder with one ``<table>.parquet`` per table."""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_from_unix_date, lit

from wattmill.declarations import feed_from_json
from wattmill.feeds import FEEDS, Feeds
from wattmill.functions.market_time import (
    EPOCH,
    Moment,
    epoch_day,
    to_naive_jst,
    market_time_lit,
)
from wattmill.operators.frames import create_literal_frame, union_all
from wattmill.schema import DIM_AREA, REGISTERED_FEEDS, Fact, Table, to_ddl
from wattmill.sources.storage import Storage

VERSIONS = "_versions"
LISTING = "tables.json"

# Partition columns of a time-partitioned table: the write that created the folder, its multi-week chunk, and its day.
WRITE = "write_id"
CHUNK = "chunk_start"
DAY = "stored_day"

# Days since 1970-01-01, as Spark stores dates. These bounds cover every date it can represent.
FIRST_DAY, LAST_DAY = -(2**31), 2**31 - 1

# Japan has ten supply areas and a handful of feeds. Jobs assume these tables are small, so larger ones are rejected.
MAX_DECLARED_ROWS = 1_000


class TablePartition(NamedTuple):
    """A Parquet folder holding a table's rows for one day or, by default, for all dates."""

    path: str
    first_day: int = FIRST_DAY
    last_day: int = LAST_DAY


type Listing = Mapping[str, Sequence[TablePartition]]


class Tables:
    """A point-in-time snapshot of all tables at a location, unaffected by loads that commit later.

    Args:
        version: The warehouse version to read. Defaults to the latest.
    """

    def __init__(
        self, spark: SparkSession, location: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.storage = Storage(spark, location)
        self.version = get_latest_version(self.storage) if version is None else version
        self.listing: Listing = {}
        if self.version:
            raw_listing = json.loads(
                self.storage.read_text(f"{get_version_folder(self.version)}/{LISTING}")
            )
            self.listing = {
                name: [TablePartition(*entry) for entry in entries]
                for name, entries in raw_listing.items()
            }

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return (
            table.name in self.listing
            if self.version
            else self.storage.exists(f"{table.name}.parquet")
        )

    def chunks(
        self, table: Table, days: Collection[int] | None = None
    ) -> list[TablePartition]:
        """Return the table's partitions, optionally only those that overlap the given days."""
        partitions = (
            self.listing.get(table.name, [])
            if self.version
            else [TablePartition(f"{table.name}.parquet")]
        )
        if days is None:
            return list(partitions)
        sorted_days = sorted(days)
        return [
            p
            for p in partitions
            if bisect_left(sorted_days, p.first_day)
            < bisect_left(sorted_days, p.last_day + 1)
        ]

    def partitioned(self, table: Table) -> DataFrame:
        """Read the table, including `DAY` if it is time-partitioned. Any filter on that column prunes partitions."""
        return self.scan(table, self.chunks(table)).drop(*table.provenance)

    def read(
        self, table: Table, start: Moment | None = None, end: Moment | None = None
    ) -> DataFrame:
        """Read the table within optional, inclusive time bounds. Partitions outside the range are pruned."""
        return between(self.partitioned(table), table, start, end)

    def stored(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        """Read the table with its provenance columns, optionally filtered to the given days."""
        df = self.scan(table, self.chunks(table, days)).drop(DAY)
        if not days:
            return df
        time_col = col(table.time_column)
        data_type = table.stored_columns[table.time_column]
        start, end = (
            date_from_unix_date(lit(day)).cast(data_type)
            for day in (min(days), max(days) + 1)
        )
        return df.filter(
            (time_col >= start)
            & (time_col < end)
            & epoch_day(time_col).isin(list(days))
        )

    def scan(self, table: Table, partitions: Sequence[TablePartition]) -> DataFrame:
        """Read the given partitions of the table, including the provenance columns and `DAY`."""
        columns = table.stored_columns | ({DAY: "date"} if table.time_column else {})
        if not partitions:
            return create_literal_frame(self.spark, columns)

        def read_partitions(base_path: str, paths: list[str]) -> DataFrame:
            if base_path:
                partition_columns = dict.fromkeys(
                    (WRITE, CHUNK, *table.subfolders), "string"
                )
                return (
                    self.spark.read.schema(to_ddl(columns | partition_columns))
                    .option("basePath", base_path)
                    .parquet(*paths)
                )
            df = self.spark.read.schema(to_ddl(table.stored_columns)).parquet(*paths)
            return (
                df.withColumn(DAY, col(table.time_column).cast("date"))
                if table.time_column
                else df
            )

        paths = sorted(self.storage.resolve(partition.path) for partition in partitions)
        paths_by_base = groupby(paths, lambda path: path.rpartition(f"/{WRITE}=")[0])
        return union_all(
            read_partitions(base_path, list(group)).select(*columns)
            for base_path, group in paths_by_base
        )

    def areas(self) -> DataFrame:
        """Read the area dimension with a broadcast hint, since it is the only table that never grows."""
        return broadcast(self.read(DIM_AREA))

    def area_ids(self) -> dict[str, int]:
        """Return a mapping of area name to area id."""
        return dict(self._few_rows(DIM_AREA, "area_name", "area_id"))

    def area_names(self) -> tuple[str, ...]:
        """Return the names of the known areas."""
        return tuple(self.area_ids())

    @cached_property
    def feeds(self) -> Feeds:
        """The standard and registered feeds. A registered feed overrides a standard feed with the same name."""
        rows = (
            self._few_rows(REGISTERED_FEEDS, "source_name", "declaration")
            if self.has(REGISTERED_FEEDS)
            else []
        )
        registered_feeds = {
            name: feed_from_json(declaration) for name, declaration in rows
        }
        return tuple(({feed.name: feed for feed in FEEDS} | registered_feeds).values())

    @property
    def facts(self) -> tuple[Fact, ...]:
        """The fact tables of the standard and registered feeds."""
        return tuple(
            {feed.table.name: feed.table for feed in (*FEEDS, *self.feeds)}.values()
        )

    def _few_rows(self, table: Table, *columns: str) -> list[tuple]:
        rows = self.read(table).select(*columns).take(MAX_DECLARED_ROWS + 1)
        if len(rows) > MAX_DECLARED_ROWS:
            raise ValueError(f"{table.name} has more than {MAX_DECLARED_ROWS} rows")
        return sorted(rows)


def between(
    df: DataFrame, table: Table, start: Moment | None, end: Moment | None
) -> DataFrame:
    """Filter the output of `Tables.partitioned` to optional, inclusive time bounds and drop `DAY`."""
    if start is not None:
        bound = market_time_lit(start)
        df = df.filter(
            (col(DAY) >= bound.cast("date")) & (col(table.time_column) >= bound)
        )
    if end is not None:
        bound = market_time_lit(end)
        df = df.filter(
            (col(DAY) <= bound.cast("date")) & (col(table.time_column) <= bound)
        )
    return df.drop(DAY)


def to_epoch_day(moment: Moment) -> int:
    """Convert a date or local timestamp to days since 1970-01-01."""
    return (to_naive_jst(moment).date() - EPOCH).days


def get_version_folder(version: int) -> str:
    """Return the folder that holds the partition listing for a warehouse version."""
    return f"{VERSIONS}/{version:010d}"


def get_latest_version(storage: Storage) -> int:
    """Return the latest warehouse version, or 0 if there is none. Uses binary search, as versions are contiguous."""
    upper_bound = 1
    while storage.exists(get_version_folder(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not storage.exists(get_version_folder(n)),
        )
        - 1
    )
