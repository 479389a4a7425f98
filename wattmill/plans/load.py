"""Load validated files into the star schema.

Files are parsed once and staged as a table in shared storage, which survives executor loss and lets each
later step read only the columns it needs. Parent tables are committed before the facts that reference them,
and each table is updated atomically, so an interrupted load leaves the warehouse consistent and can be
completed by rerunning it.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    isnull,
    length,
    lit,
    sequence,
    unix_date,
    when,
)

from wattmill.feeds import Feed, Feeds
from wattmill.functions.market_time import MINUTES_PER_DAY, floor_divide
from wattmill.functions.metadata import sha256
from wattmill.operators import star
from wattmill.operators.merge import keep_last_per_key
from wattmill.schema import (
    DIM_ASSET,
    DIM_MARKET,
    FETCH_COLUMNS,
    FETCH_ORDER,
    INTERTIE_ENDS,
    SOURCE_SNAPSHOT,
)
from wattmill.session import run_concurrently
from wattmill.sources.storage import materialize
from wattmill.sources.warehouse import Warehouse


def stage_files(
    validated: DataFrame, folder: str | None = None, keep_bodies: bool = False
) -> DataFrame:
    """Write validated files to a new staging folder and read them back.

    Accepted files keep their parsed records. Raw bytes are kept for rejected files, or for all if ``keep_bodies``.
    """
    is_accepted = isnull("fault")
    first_day, last_day = (
        floor_divide(agg_fn("minutes"), MINUTES_PER_DAY)
        for agg_fn in (array_min, array_max)
    )
    staged = validated.select(
        *FETCH_COLUMNS,
        "fault",
        "n_rows",
        "headers",
        "text_encoding",
        "zip_member",
        "update_line",
        "value_offsets",
        "value_series",
        sha256("body").alias("raw_sha256"),
        length("body").cast("long").alias("raw_size_bytes"),
        when(is_accepted, sequence(first_day, last_day)).alias("row_days"),
        when(is_accepted, col("records")).alias("records"),
        when(~is_accepted | lit(keep_bodies), col("body")).alias("body"),
        when(is_accepted, col("source_name")).alias("accepted_for"),
    )
    return materialize(staged, folder, "accepted_for")


@dataclass(frozen=True)
class Batch:
    """Staged files to load, and the days covered by each feed's files."""

    files: DataFrame
    biz_days: dict[Feed, set[int]]
    row_days: dict[Feed, set[int]]

    @classmethod
    def of(cls, files: DataFrame, feeds: Feeds) -> "Batch":
        """Build a batch from staged, accepted files. The data collected to the driver is bounded by feeds x days."""
        days = files.select(
            "source_name",
            unix_date("biz_date").alias("biz_day"),
            explode("row_days").alias("day"),
        )
        collected = (
            days.groupBy("source_name")
            .agg(collect_set("biz_day"), collect_set("day"))
            .collect()
        )
        by_name = {
            name: (set(biz_days), set(row_days))
            for name, biz_days, row_days in collected
        }
        batch_feeds = [feed for feed in feeds if feed.name in by_name]
        return cls(
            files,
            {f: by_name[f.name][0] for f in batch_feeds},
            {f: by_name[f.name][1] for f in batch_feeds},
        )

    @property
    def feeds(self) -> Feeds:
        """The feeds that have files in the batch."""
        return tuple(self.row_days)

    @property
    def all_biz_days(self) -> set[int]:
        """The business dates of all files in the batch."""
        return set().union(*self.biz_days.values())


def load_batch(batch: Batch, warehouse: Warehouse) -> None:
    """Load the snapshot and dimension tables, then the fact tables."""
    load_parent_tables(batch, warehouse)
    run_concurrently(
        warehouse.spark,
        [partial(load_facts, batch, warehouse, feed) for feed in batch.feeds],
    )


def load_parent_tables(batch: Batch, warehouse: Warehouse) -> None:
    """Load the three tables that the batch's facts reference. They are independent, so they load concurrently."""
    loaders = (load_snapshots, load_markets, load_assets)
    run_concurrently(
        warehouse.spark, [partial(loader, batch, warehouse) for loader in loaders]
    )


def load_snapshots(batch: Batch, warehouse: Warehouse) -> None:
    """Record each of the batch's file versions in the audit trail."""
    if batch.feeds:
        versions = star.build_snapshot_versions(batch.files, batch.feeds)
        warehouse.rewrite(
            SOURCE_SNAPSHOT,
            lambda stored: star.merge_snapshots(stored, versions),
            batch.all_biz_days,
        )


def load_markets(batch: Batch, warehouse: Warehouse) -> None:
    """Upsert the markets of the batch's feeds into the market dimension."""
    markets = sorted({feed.market for feed in batch.feeds if feed.market})
    if markets and star.count_registered_markets(
        warehouse.tables().read(DIM_MARKET), markets
    ) < len(markets):
        warehouse.rewrite(
            DIM_MARKET, lambda stored: star.merge_markets(stored, markets)
        )


def load_assets(batch: Batch, warehouse: Warehouse) -> None:
    """Upsert the lines and units in the batch's files into the asset dimension."""
    if any(feed.asset for feed in batch.feeds):
        tables = warehouse.tables()
        versions = star.build_asset_versions(
            batch.files, batch.feeds, tables.areas(), tables.read(INTERTIE_ENDS)
        )
        area_ids = tables.area_ids().values()
        warehouse.rewrite(
            DIM_ASSET, lambda stored: star.merge_assets(stored, versions, area_ids)
        )


def build_batch_fact_rows(batch: Batch, warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Build one feed's rows in its fact table's schema. The batch's parent tables must already be loaded."""
    tables = warehouse.tables()
    join_keys = list(SOURCE_SNAPSHOT.key)
    snapshots = tables.stored(SOURCE_SNAPSHOT, batch.biz_days[feed]).select(
        *join_keys, "snapshot_id"
    )
    feed_files = batch.files.filter(col("accepted_for") == feed.name).join(
        snapshots, join_keys
    )
    return star.build_fact_rows(
        feed_files,
        feed,
        tables.areas(),
        tables.read(DIM_MARKET),
        tables.read(DIM_ASSET),
    )


def load_facts(batch: Batch, warehouse: Warehouse, feed: Feed) -> None:
    """Upsert one feed's rows into its fact table, keeping the most recently fetched row per key."""
    # Identical content produces identical rows, so deduplicate to the latest fetch before building fact rows.
    versions = keep_last_per_key(
        batch.files.filter(col("accepted_for") == feed.name),
        SOURCE_SNAPSHOT.key,
        FETCH_ORDER,
    )
    warehouse.upsert(
        feed.table,
        build_batch_fact_rows(replace(batch, files=versions), warehouse, feed),
        batch.row_days[feed],
    )
