"""Views over the stored tables, shared by several jobs."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattmill.feeds import FEEDS, SPOT, Feed, Feeds
from wattmill.operators.frames import union_all
from wattmill.operators.star import filter_by_market, get_stored_readings
from wattmill.schema import (
    AREA_PRICE_COLUMN,
    DIM_ASSET,
    DIM_MARKET,
    FACT_SPOT,
    TS_COLUMN,
)
from wattmill.sources.tables import Tables

# Unique key of a reading across feeds. The timestamp is first because Spark sorts fastest on a selective numeric column.
READING_KEY = (TS_COLUMN, "source_name", "series")

type FeedDays = Mapping[Feed, Collection[int]] | None


def read_facts(tables: Tables, feed: Feed, days_by_feed: FeedDays = None) -> DataFrame:
    """Read a feed's fact table with its provenance columns, optionally filtered to its days in ``days_by_feed``."""
    return tables.stored(
        feed.table, None if days_by_feed is None else days_by_feed.get(feed, ())
    )


def read_current_readings(
    tables: Tables, feeds: Feeds = FEEDS, days_by_feed: FeedDays = None
) -> DataFrame:
    """Return the primary measure from `read_facts` for each feed, by series name and timestamp."""
    dimensions = tables.areas(), tables.read(DIM_MARKET), tables.read(DIM_ASSET)
    return union_all(
        get_stored_readings(read_facts(tables, feed, days_by_feed), feed, *dimensions)
        for feed in feeds
    )


def read_main_exchange_spot(tables: Tables) -> DataFrame:
    """Read the spot rows of the main exchange, whose prices are used to value the other feeds."""
    return filter_by_market(
        tables.read(FACT_SPOT), tables.read(DIM_MARKET), SPOT.market.market_code
    )


def area_prices(tables: Tables) -> DataFrame:
    """Return the main exchange's half-hourly ``price`` by ``area_id`` and ``start_ts_jst``."""
    return read_main_exchange_spot(tables).select(
        "area_id",
        col(TS_COLUMN).alias("start_ts_jst"),
        col(AREA_PRICE_COLUMN).alias("price"),
    )


def read_line_endpoints(tables: Tables) -> DataFrame:
    """Return ``from_area_id`` and ``to_area_id`` for each asset that has both endpoints set."""
    return (
        tables.read(DIM_ASSET).select("asset_id", "from_area_id", "to_area_id").dropna()
    )
