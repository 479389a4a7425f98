"""Reports on the spot and intraday markets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_overlap,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    hour,
    inline,
    least,
    lit,
    make_date,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from wattmill.functions.market_time import business_date, fiscal_year, business_month
from wattmill.operators.frames import named, struct_of
from wattmill.operators.series import RunAggregate, find_runs
from wattmill.operators.star import with_area_name
from wattmill.schema import (
    AREA_PRICE_COLUMN,
    DIM_ASSET,
    DIM_MARKET,
    FACT_INTRADAY,
    FACT_SPOT,
    TS_COLUMN,
)
from wattmill.sources.tables import Tables
from wattmill.sources.views import read_main_exchange_spot

SYSTEM_PRICE_COLUMN = "system_price_jpy_per_kwh"


def spot_daily_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily mean, minimum, maximum and volume-weighted spot price per market and area."""
    tables = Tables(spark, location)
    metrics = {
        "n_slots": count("*"),
        "mean_price": avg(AREA_PRICE_COLUMN),
        "min_price": F.min(AREA_PRICE_COLUMN),
        "max_price": F.max(AREA_PRICE_COLUMN),
        "weighted_price": _weighted_mean(AREA_PRICE_COLUMN, "contracted_volume_kwh"),
    }
    by_day = tables.read(FACT_SPOT).groupBy(
        "market_id", "area_id", business_date(FACT_SPOT)
    )
    daily_df = by_day.agg(*named(metrics))
    enriched_df = daily_df.join(tables.areas(), "area_id").join(
        tables.read(DIM_MARKET), "market_id"
    )
    return enriched_df.select("market_code", "area_name", "day", *metrics)


def spot_volume_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return each spot market's bid volumes, contracted volume and turnover by month and by fiscal year.

    Volumes and the system price are market-wide but repeat on every area's row, so rows are deduplicated
    to one per market and half hour. Summing all rows would count everything nine times.
    """
    tables = Tables(spark, location)
    measures = {
        "sell_bid_kwh": col("sell_bid_volume_kwh"),
        "buy_bid_kwh": col("buy_bid_volume_kwh"),
        "contracted_kwh": col("contracted_volume_kwh"),
        "turnover_jpy": col("contracted_volume_kwh") * col(SYSTEM_PRICE_COLUMN),
    }
    dedup_aggs = [
        min_by(measure, "area_id").alias(name) for name, measure in measures.items()
    ]
    slots_df = tables.read(FACT_SPOT).groupBy("market_id", TS_COLUMN).agg(*dedup_aggs)
    year_start = make_date(fiscal_year(col(TS_COLUMN).cast("date")), lit(4), lit(1))
    periods = array(
        struct_of(period_kind=lit("month"), period_start=business_month(FACT_SPOT)),
        struct_of(period_kind=lit("fiscal_year"), period_start=year_start),
    )
    totals_df = (
        slots_df.select("market_id", *measures, inline(periods))
        .groupBy("market_id", "period_kind", "period_start")
        .agg(
            count("*").alias("n_slots"), *(F.sum(name).alias(name) for name in measures)
        )
    )
    enriched_df = totals_df.join(tables.read(DIM_MARKET), "market_id")
    return enriched_df.select(
        "market_code", "period_kind", "period_start", "n_slots", *measures
    )


def market_splitting(spark: SparkSession, location: str) -> DataFrame:
    """Return the frequency and size of price spreads for each pair of areas, by market and month.

    Each half hour's prices are collected into one array, bounded by the size of the fixed area dimension.
    The 45 pairs are generated from that array and partially aggregated in the same task, which avoids
    shuffling the exploded pairs.
    """
    tables = Tables(spark, location)
    quote = struct("area_code", "area_id", col(AREA_PRICE_COLUMN).alias("price"))
    prices_df = tables.read(FACT_SPOT).join(tables.areas(), "area_id")
    slots_df = prices_df.groupBy("market_id", TS_COLUMN).agg(
        sort_array(collect_list(quote)).alias("quotes")
    )
    exploded_df = slots_df.select(
        "market_id",
        business_month(FACT_SPOT),
        "quotes",
        posexplode("quotes").alias("index", "a"),
    )
    remaining_quotes = F.slice("quotes", col("index") + 2, size("quotes"))
    pairs_df = exploded_df.select(
        "market_id", "month", "a", explode(remaining_quotes).alias("b")
    )
    spread = col("a.price") - col("b.price")
    metrics = {
        "n_slots": count("*"),
        "n_split": count_if(spread != 0),
        "n_a_higher": count_if(spread > 0),
        "mean_abs_spread": avg(F.abs(spread)),
        "max_abs_spread": F.max(F.abs(spread)),
    }
    by_month = pairs_df.groupBy(
        "market_id",
        "month",
        col("a.area_id").alias("a_id"),
        col("b.area_id").alias("b_id"),
    )
    monthly_df = by_month.agg(*named(metrics))
    for side in "ab":
        monthly_df = with_area_name(
            monthly_df, tables.areas(), f"{side}_id", f"area_{side}"
        )
    return monthly_df.join(tables.read(DIM_MARKET), "market_id").select(
        "market_code", "month", "area_a", "area_b", *metrics
    )


def price_zones(spark: SparkSession, location: str) -> DataFrame:
    """Find the groups of intertie-connected areas that cleared at the same price, per market and half hour.

    Areas with the same price in a half hour (at most ten) are collected into one row and split into connected
    components within it. This reads and shuffles the prices only once and needs no join.
    """
    tables = Tables(spark, location)
    by_price = tables.read(FACT_SPOT).groupBy(
        "market_id", TS_COLUMN, col(AREA_PRICE_COLUMN).alias("zone_price")
    )
    price_groups_df = by_price.agg(sort_array(collect_list("area_id")).alias("areas"))
    interties_df = tables.read(DIM_ASSET).filter(
        (col("asset_type") == "intertie") & (col("from_area_id") != col("to_area_id"))
    )
    links = interties_df.select(
        collect_set(sort_array(array("from_area_id", "to_area_id")))
    )
    components = when(size("areas") == 1, array("areas")).otherwise(
        _find_connected_components(col("areas"), col("links"))
    )
    zones_df = price_groups_df.withColumn("links", links.scalar()).withColumn(
        "zone", explode(components)
    )
    zone_area_id = array_min("zone").alias("zone_area_id")
    n_areas = size("zone").cast("long").alias("n_areas")
    return zones_df.select("market_id", TS_COLUMN, zone_area_id, n_areas, "zone_price")


def price_spike_episodes(
    spark: SparkSession, location: str, threshold: float = 30.0
) -> DataFrame:
    """Find runs of consecutive slots where an area's spot price was at least ``threshold``, with their peaks."""
    price = col(AREA_PRICE_COLUMN)
    aggregates = {
        "peak": RunAggregate(
            F.min, struct_of(negated_price=-price, time=col(TS_COLUMN))
        ),
        "price_sum": RunAggregate(F.sum, price),
    }
    spot_df = Tables(spark, location).read(FACT_SPOT)
    episodes_df = find_runs(
        spot_df,
        ["market_id", "area_id"],
        when(price >= threshold, True),
        FACT_SPOT.step_minutes,
        aggregates,
    )
    return episodes_df.select(
        "market_id",
        "area_id",
        col("first_time").alias("first_ts_jst"),
        col("last_time").alias("last_ts_jst"),
        col("n_rows").alias("n_slots"),
        (-col("peak.negated_price")).alias("peak_price"),
        col("peak.time").alias("peak_ts_jst"),
        (col("price_sum") / col("n_rows")).alias("mean_price"),
    )


def intraday_daily_candles(spark: SparkSession, location: str) -> DataFrame:
    """Return each intraday market's daily open, high, low, close and volume (OHLCV).

    ``n_inconsistent`` counts the half hours whose open, close or average price is outside their low-high range.
    """
    opening, high, low, closing, average = (
        col(f"{name}_price_jpy_per_kwh")
        for name in ("open", "high", "low", "close", "average")
    )
    is_inconsistent = (least(opening, closing, average) < low) | (
        greatest(opening, closing, average) > high
    )
    by_day = (
        Tables(spark, location)
        .read(FACT_INTRADAY)
        .groupBy("market_id", business_date(FACT_INTRADAY))
    )
    return by_day.agg(
        min_by(opening, TS_COLUMN).alias("open_price"),
        F.max(high).alias("high_price"),
        F.min(low).alias("low_price"),
        max_by(closing, TS_COLUMN).alias("close_price"),
        F.sum("total_contracted_volume_kwh").alias("volume_kwh"),
        F.sum("contract_count").alias("n_contracts"),
        _weighted_mean(FACT_INTRADAY.main_value, "total_contracted_volume_kwh").alias(
            "weighted_price"
        ),
        count_if(is_inconsistent).alias("n_inconsistent"),
    )


def intraday_spot_spread(spark: SparkSession, location: str) -> DataFrame:
    """Return each intraday market's spread against the day-ahead system price, by hour of day."""
    tables = Tables(spark, location)
    day_ahead_df = (
        read_main_exchange_spot(tables)
        .groupBy(TS_COLUMN)
        .agg(min_by(SYSTEM_PRICE_COLUMN, "area_id").alias("day_ahead_price"))
    )
    spread = col(FACT_INTRADAY.main_value) - col("day_ahead_price")
    by_hour = (
        tables.read(FACT_INTRADAY)
        .join(day_ahead_df, TS_COLUMN)
        .groupBy("market_id", hour(TS_COLUMN).alias("hour_of_day"))
    )
    metrics = {
        "n_slots": count("*"),
        "n_above": count_if(spread > 0),
        "mean_spread": avg(spread),
        "mean_abs_spread": avg(F.abs(spread)),
    }
    hourly_df = by_hour.agg(*named(metrics))
    return hourly_df.join(tables.read(DIM_MARKET), "market_id").select(
        "market_code", "hour_of_day", *metrics
    )


def _weighted_mean(value: str, weight: str) -> Column:
    return try_divide(F.sum(col(value) * col(weight)), F.sum(weight))


def _find_connected_components(nodes: Column, links: Column) -> Column:
    """Find the connected components of a small graph by merging the components at each edge's endpoints."""

    def merge_components(components: Column, link: Column) -> Column:
        linked = F.filter(components, lambda component: arrays_overlap(component, link))
        unlinked = F.filter(
            components, lambda component: ~arrays_overlap(component, link)
        )
        return when(
            size(linked) > 1, concat(unlinked, array(flatten(linked)))
        ).otherwise(components)

    return aggregate(
        links, transform(nodes, lambda node: array(node)), merge_components
    )
