"""Reports on the output of generating units.

Generation timestamps mark the end of a half-hour interval, so a midnight reading belongs to the previous day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from wattmill.functions.market_time import business_date, business_month, interval_start
from wattmill.operators.frames import broadcast_if_small, struct_of
from wattmill.operators.quantiles import exact_percentiles
from wattmill.operators.series import RunAggregate, find_runs, with_offset_values
from wattmill.schema import DIM_ASSET, FACT_GENERATION, KWH_PER_MW_SLOT, TS_COLUMN
from wattmill.sources.storage import materialize
from wattmill.sources.tables import Tables
from wattmill.sources.views import area_prices

KWH_COLUMN = "generation_kwh"
STEP_MINUTES = FACT_GENERATION.step_minutes

# 2 ** 14 registers: a sketch is at most 16 KB and has a standard error below 1%.
SKETCH_PRECISION = 14


def generation_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return daily generation by area and fuel, with subtotals by area, by fuel and overall.

    Readings are pre-aggregated per unit and day before the dimension joins and grouping set expansion.
    """
    tables = Tables(spark, location)
    by_unit_day = tables.read(FACT_GENERATION).groupBy(
        business_date(FACT_GENERATION), "area_id", "asset_id"
    )
    fuels = tables.read(DIM_ASSET).select("asset_id", "source_type")
    enriched = (
        by_unit_day.agg(F.sum(KWH_COLUMN).alias(KWH_COLUMN))
        .join(tables.areas(), "area_id")
        .join(fuels, "asset_id", "left")
    )
    levels = {
        "area_fuel": ["area_name", "source_type"],
        "area": ["area_name"],
        "fuel": ["source_type"],
        "total": [],
    }
    grouped = enriched.fillna("unknown", "source_type").groupingSets(
        [["day", *columns] for columns in levels.values()],
        "day",
        "area_name",
        "source_type",
    )
    totals = grouped.agg(
        lit(list(levels))[grouping_id()].alias("level"),
        F.sum(KWH_COLUMN).alias("energy_kwh"),
        count_distinct("asset_id").alias("n_units"),
    )
    day_total = F.max(when(col("level") == "total", col("energy_kwh"))).over(
        Window.partitionBy("day")
    )
    share = try_divide("energy_kwh", day_total).alias("share")
    return totals.select(
        "day", "level", "area_name", "source_type", "energy_kwh", "n_units", share
    )


def plant_daily_generation(spark: SparkSession, location: str) -> DataFrame:
    """Return each plant's daily energy, coincident peak output and top unit's share of energy.

    Grouping sets aggregate by timestamp and by unit in a single scan. This limits skew: even a plant with
    a large share of all units reaches the final aggregation as a few partial results.
    """
    tables = Tables(spark, location)
    plants = (
        tables.read(DIM_ASSET)
        .select("asset_id", col("metadata")["plant_code"].alias("plant_code"))
        .dropna()
    )
    readings = (
        tables.read(FACT_GENERATION)
        .withColumn("day", business_date(FACT_GENERATION))
        .join(plants, "asset_id")
    )
    key = ["plant_code", "day"]
    subtotals = readings.groupingSets(
        [[*key, TS_COLUMN], [*key, "asset_id"]], *key, TS_COLUMN, "asset_id"
    ).agg(F.sum(KWH_COLUMN).alias(KWH_COLUMN))
    unit_kwh, interval_kwh = (
        when(isnotnull(column), col(KWH_COLUMN)) for column in ("asset_id", TS_COLUMN)
    )
    return subtotals.groupBy(*key).agg(
        count("asset_id").alias("n_units"),
        F.sum(unit_kwh).alias("energy_kwh"),
        (F.max(interval_kwh) / KWH_PER_MW_SLOT).alias("peak_mw"),
        try_divide(F.max(unit_kwh), F.sum(unit_kwh)).alias("top_unit_share"),
    )


def unit_capture_price(spark: SparkSession, location: str) -> DataFrame:
    """Return each unit's monthly output, revenue and capture price based on its area's spot price.

    A capture price above the mean price indicates that the unit generates more when prices are high.
    """
    tables = Tables(spark, location)
    readings = tables.read(FACT_GENERATION).withColumn(
        "start_ts_jst", interval_start(FACT_GENERATION)
    )
    priced_readings = readings.join(
        broadcast_if_small(area_prices(tables)), ["area_id", "start_ts_jst"], "left"
    )
    priced_kwh = F.sum(when(isnotnull("price"), col(KWH_COLUMN)).otherwise(0.0))
    revenue = coalesce(F.sum(col(KWH_COLUMN) * col("price")), lit(0.0))
    return priced_readings.groupBy("asset_id", business_month(FACT_GENERATION)).agg(
        F.sum(KWH_COLUMN).alias("energy_kwh"),
        priced_kwh.alias("priced_kwh"),
        revenue.alias("revenue_jpy"),
        try_divide(revenue, priced_kwh).alias("capture_price"),
        avg("price").alias("mean_price"),
    )


def unit_stop_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Return contiguous zero-output episodes for each unit.

    The readings just before and after an episode distinguish an observed stop or restart from missing data.
    """
    readings = Tables(spark, location).read(FACT_GENERATION)
    with_adjacent = with_offset_values(
        readings,
        ["asset_id"],
        KWH_COLUMN,
        {"before": -STEP_MINUTES, "after": STEP_MINUTES},
    )
    boundary_aggs = {
        "opening": RunAggregate(F.min, struct(TS_COLUMN, "before")),
        "closing": RunAggregate(F.max, struct(TS_COLUMN, "after")),
    }
    stops = find_runs(
        with_adjacent,
        ["asset_id"],
        when(col(KWH_COLUMN) == 0, True),
        STEP_MINUTES,
        boundary_aggs,
    )
    return stops.select(
        "asset_id",
        col("first_time").alias("first_ts_jst"),
        col("last_time").alias("last_ts_jst"),
        col("n_rows").alias("n_slots"),
        col("opening.before").alias("kwh_before"),
        col("closing.after").alias("kwh_after"),
    )


def unit_operating_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each unit's utilization and start count, with its peak, exact median and maximum half-hour ramps in MW."""
    readings = Tables(spark, location).read(FACT_GENERATION)
    lagged = with_offset_values(
        readings, ["asset_id"], KWH_COLUMN, {"before": -STEP_MINUTES}
    )
    delta_kwh = col(KWH_COLUMN) - col("before")
    unit_stats = lagged.groupBy("asset_id").agg(
        count("*").alias("n_slots"),
        (F.max(KWH_COLUMN) / KWH_PER_MW_SLOT).alias("peak_mw"),
        try_divide(avg(KWH_COLUMN), F.max(KWH_COLUMN)).alias("utilization"),
        count_if((col("before") == 0) & (col(KWH_COLUMN) > 0)).alias("n_starts"),
        (greatest(lit(0.0), F.max(delta_kwh)) / KWH_PER_MW_SLOT).alias("max_rise_mw"),
        (greatest(lit(0.0), F.max(-delta_kwh)) / KWH_PER_MW_SLOT).alias("max_fall_mw"),
    )
    median = ((col("p50_low") + col("p50_high")) / 2 / KWH_PER_MW_SLOT).alias(
        "median_mw"
    )
    return unit_stats.join(
        exact_percentiles(readings, ["asset_id"], KWH_COLUMN, [50]), "asset_id"
    ).select(
        "asset_id",
        "n_slots",
        "peak_mw",
        "utilization",
        median,
        "n_starts",
        "max_rise_mw",
        "max_fall_mw",
    )


def build_running_unit_sketches(readings: DataFrame) -> DataFrame:
    """Count readings with positive output and build a HyperLogLog sketch of their units, per area and day."""
    by_area_day = readings.filter(col(KWH_COLUMN) > 0).groupBy(
        "area_id", business_date(FACT_GENERATION)
    )
    return by_area_day.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("asset_id", SKETCH_PRECISION).alias("units"),
    )


def running_units_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches by day, week (starting Monday) and month without rescanning the readings."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = array(
        *(
            struct_of(period_kind=lit(kind), period_start=start)
            for kind, start in period_starts.items()
        )
    )
    by_area_period = sketches.select("*", inline(periods)).groupBy(
        "area_id", "period_kind", "period_start"
    )
    return by_area_period.agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("units")).alias("n_units"),
    )


def running_units_estimate(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct running units per area by day, week and month."""
    sketches = build_running_unit_sketches(
        Tables(spark, location).read(FACT_GENERATION)
    )
    return running_units_by_period(materialize(sketches, output))
