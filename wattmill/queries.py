"""Query the latest rows of each of the six feeds, optionally filtered by time range, area and asset.

Each query takes a table snapshot and returns a DataFrame, which `wattmill.sources.exports` can write out.
Both time bounds are inclusive wall-clock times. An area is matched by its exact name, and an asset by its
exact name or code. ``limit`` applies to the whole result; ``None`` returns all rows, unordered, for exports.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from wattmill import schema
from wattmill.feeds import SPOT
from wattmill.functions.market_time import EPOCH, Moment
from wattmill.operators.star import filter_by_market, with_endpoint_names
from wattmill.schema import DIM_ASSET, DIM_MARKET, TS_COLUMN, Fact
from wattmill.sources.tables import Tables, between, to_epoch_day

DEFAULT_LIMIT = 500
MAX_LIMIT = 5_000

_AREA_ORDER = ("display_order", "area_id")
_ASSET_ORDER = ("display_order", "asset_name", "asset_code", "asset_id")


def spot(
    tables: Tables,
    from_ts: Moment | None = None,
    to_ts: Moment | None = None,
    *,
    area: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return day-ahead prices and volumes for the main exchange. Volumes are market-wide and repeat per area."""

    def join_dimensions(facts: DataFrame) -> DataFrame:
        return filter_by_market(
            facts, tables.read(DIM_MARKET), SPOT.market.market_code
        ).join(_filter_areas(tables, area), "area_id")

    return newest(
        tables, schema.FACT_SPOT, from_ts, to_ts, limit, join_dimensions, _AREA_ORDER
    ).select(
        TS_COLUMN,
        "area_name",
        "system_price_jpy_per_kwh",
        "area_price_jpy_per_kwh",
        "sell_bid_volume_kwh",
        "buy_bid_volume_kwh",
        "contracted_volume_kwh",
    )


def intraday(
    tables: Tables,
    from_ts: Moment | None = None,
    to_ts: Moment | None = None,
    *,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return intraday prices, volumes and trade counts for all markets."""
    rows = newest(
        tables,
        schema.FACT_INTRADAY,
        from_ts,
        to_ts,
        limit,
        lambda facts: facts,
        ["market_id"],
    )
    return rows.drop("snapshot_id", "fetched_at")


def reserve_ratio(
    tables: Tables,
    from_ts: Moment | None = None,
    to_ts: Moment | None = None,
    *,
    area: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return demand, supply and reserve for each area, along with the pooled reserve of its block."""

    def join_dimensions(facts: DataFrame) -> DataFrame:
        return facts.join(_filter_areas(tables, area), "area_id")

    return newest(
        tables, schema.FACT_RESERVE, from_ts, to_ts, limit, join_dimensions, _AREA_ORDER
    ).select(
        TS_COLUMN,
        "area_name",
        "block_no",
        "block_reserve_rate_pct",
        "block_reserve_mw",
        "area_reserve_mw",
        "area_demand_mw",
        "area_supply_mw",
    )


def intertie_flow(
    tables: Tables,
    from_ts: Moment | None = None,
    to_ts: Moment | None = None,
    *,
    asset: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return five-minute flows between areas. Lines with unknown endpoints are included with null area names."""

    def join_dimensions(facts: DataFrame) -> DataFrame:
        return with_endpoint_names(
            facts.join(_filter_assets(tables, asset), "asset_id"), tables.areas()
        )

    rows = newest(
        tables,
        schema.FACT_INTERTIE,
        from_ts,
        to_ts,
        limit,
        join_dimensions,
        ["asset_name", "asset_id"],
    )
    return rows.select(
        TS_COLUMN, "asset_id", "asset_name", "from_area", "to_area", "actual_flow_mw"
    )


def trunk_flow(
    tables: Tables,
    from_ts: Moment | None = None,
    to_ts: Moment | None = None,
    *,
    area: str | None = None,
    asset: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return half-hourly flows on the trunk lines within each area."""
    join_dimensions = _with_area_and_asset(tables, area, asset)
    rows = newest(
        tables, schema.FACT_TRUNK, from_ts, to_ts, limit, join_dimensions, _ASSET_ORDER
    )
    return rows.select(
        TS_COLUMN, "area_name", "asset_id", "asset_name", "voltage_kv", "flow_mw"
    )


def generation_unit(
    tables: Tables,
    from_ts: Moment | None = None,
    to_ts: Moment | None = None,
    *,
    area: str | None = None,
    asset: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return half-hourly output per unit. The area comes from the published reading, not the asset dimension."""
    join_dimensions = _with_area_and_asset(tables, area, asset)
    return newest(
        tables,
        schema.FACT_GENERATION,
        from_ts,
        to_ts,
        limit,
        join_dimensions,
        _ASSET_ORDER,
    ).select(
        TS_COLUMN,
        "area_name",
        "asset_id",
        "asset_code",
        "asset_name",
        "source_type",
        "generation_kwh",
        "daily_total_kwh",
        "updated_at_jst",
    )


def newest(
    tables: Tables,
    fact: Fact,
    from_ts: Moment | None,
    to_ts: Moment | None,
    limit: int | None,
    transform: Callable[[DataFrame], DataFrame],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` to a fact table and return the latest rows, using a top-k instead of a full sort.

    The latest day often has enough rows, so it is scanned first and the lookback window is widened only as needed.
    This lets a query without a lower bound read just the recent partitions instead of the full history.
    """
    if limit is None:
        return transform(tables.read(fact, from_ts, to_ts))
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_LIMIT}, not {limit}")
    facts = tables.partitioned(fact)
    first_day = to_epoch_day(from_ts or date.min)
    last_day = to_epoch_day(to_ts or date.max)
    days = sorted(
        {
            chunk.first_day
            for chunk in tables.chunks(fact)
            if first_day < chunk.first_day <= last_day
        }
    )
    n_days = 1
    while n_days < len(days):
        window_start = EPOCH + timedelta(days=days[-n_days])
        if (
            transform(between(facts, fact, window_start, to_ts)).limit(limit).count()
            == limit
        ):
            from_ts = window_start
            break
        n_days *= 4
    return (
        transform(between(facts, fact, from_ts, to_ts))
        .orderBy(desc(TS_COLUMN), *tiebreakers)
        .limit(limit)
    )


def _filter_areas(tables: Tables, area: str | None) -> DataFrame:
    return (
        tables.areas()
        if area is None
        else tables.areas().filter(col("area_name") == area)
    )


def _filter_assets(tables: Tables, asset: str | None) -> DataFrame:
    assets = tables.read(DIM_ASSET).drop("area_id")
    return (
        assets
        if asset is None
        else assets.filter((col("asset_name") == asset) | (col("asset_code") == asset))
    )


def _with_area_and_asset(
    tables: Tables, area: str | None, asset: str | None
) -> Callable[[DataFrame], DataFrame]:
    return lambda facts: facts.join(_filter_areas(tables, area), "area_id").join(
        _filter_assets(tables, asset), "asset_id"
    )
