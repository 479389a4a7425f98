"""Reports on power flows over interties (between areas) and trunk lines (within an area)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    when,
)

from wattmill.functions.market_time import (
    business_date,
    floor_time,
    minutes,
    minutes_between,
    business_month,
    interval_start,
)
from wattmill.operators.frames import broadcast_if_small, struct_of, union_all
from wattmill.operators.series import find_gaps
from wattmill.operators.star import with_endpoint_names
from wattmill.schema import (
    DIM_ASSET,
    FACT_INTERTIE,
    FACT_RESERVE,
    FACT_SPOT,
    FACT_TRUNK,
    TS_COLUMN,
    Fact,
)
from wattmill.sources.tables import Tables
from wattmill.sources.views import area_prices, read_line_endpoints

FLOW_COLUMN = "actual_flow_mw"
DURATION_PERCENTS = (5, 25, 50, 75, 95, 99)

# Long gaps are split into chunks of this many slots so that separate tasks can fill them.
FILL_CHUNK_SLOTS = 10_000


def half_hourly_flows(tables: Tables) -> DataFrame:
    """Aggregate five-minute intertie flows per line and half hour."""
    half_hour = floor_time(col(TS_COLUMN), FACT_SPOT.step_minutes).alias("start_ts_jst")
    by_line_interval = tables.read(FACT_INTERTIE).groupBy("asset_id", half_hour)
    return by_line_interval.agg(
        count("*").alias("n_rows"),
        avg(FLOW_COLUMN).alias("mean_mw"),
        F.min(FLOW_COLUMN).alias("min_mw"),
        F.max(FLOW_COLUMN).alias("max_mw"),
        *_sum_energy_by_direction(),
    )


def intertie_half_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Downsample intertie flows to the half-hour grain of the other feeds, with energy totals per direction."""
    return half_hourly_flows(Tables(spark, location))


def area_exchange_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily energy exported from each area to each neighbour. Opposite directions are not netted."""
    tables = Tables(spark, location)
    daily_energy = (
        tables.read(FACT_INTERTIE)
        .groupBy("asset_id", business_date(FACT_INTERTIE))
        .agg(*_sum_energy_by_direction())
    )
    with_endpoints = with_endpoint_names(
        daily_energy.join(read_line_endpoints(tables), "asset_id"), tables.areas()
    )
    directions = array(
        struct_of(
            sender=col("from_area"), receiver=col("to_area"), mwh=col("forward_mwh")
        ),
        struct_of(
            sender=col("to_area"), receiver=col("from_area"), mwh=col("reverse_mwh")
        ),
    )
    exports = (
        with_endpoints.filter(col("from_area") != col("to_area"))
        .select("day", inline(directions))
        .filter("mwh > 0")
    )
    return exports.groupBy("day", "sender", "receiver").agg(
        F.sum("mwh").alias("energy_mwh"), count("*").alias("n_lines")
    )


def congestion_rent(spark: SparkSession, location: str) -> DataFrame:
    """Return each intertie's daily congestion rent in yen, using the spot price spread between its endpoints.

    Flow toward the higher-priced area is a gain, and flow toward the lower-priced area is a loss.
    """
    tables = Tables(spark, location)
    prices = broadcast_if_small(area_prices(tables))
    flows = tables.read(FACT_INTERTIE).withColumn(
        "start_ts_jst", floor_time(col(TS_COLUMN), FACT_SPOT.step_minutes)
    )
    flows = flows.join(read_line_endpoints(tables), "asset_id", "left")
    for endpoint in ("from", "to"):
        endpoint_prices = prices.withColumnsRenamed(
            {"area_id": f"{endpoint}_area_id", "price": f"{endpoint}_price"}
        )
        flows = flows.join(
            endpoint_prices, [f"{endpoint}_area_id", "start_ts_jst"], "left"
        )
    rent = (
        col(FLOW_COLUMN)
        * 1_000
        / FACT_INTERTIE.steps_per_hour
        * (col("to_price") - col("from_price"))
    )
    return flows.groupBy("asset_id", business_date(FACT_INTERTIE)).agg(
        count("*").alias("n_rows"),
        count(rent).alias("n_priced"),
        _positive_sum(rent).alias("gain_jpy"),
        _positive_sum(-rent).alias("loss_jpy"),
    )


def intertie_flow_reversals(spark: SparkSession, location: str) -> DataFrame:
    """Count flow reversals per intertie and day. Zero flows and data gaps do not reset the direction.

    Intraday reversals use a window partitioned by line and day. Reversals across day boundaries are then
    detected from the daily aggregates, which avoids sorting a line's full history in a single partition.
    """
    flow = col(FLOW_COLUMN)
    readings = Tables(spark, location).read(FACT_INTERTIE)
    directions = readings.select(
        "asset_id",
        business_date(FACT_INTERTIE),
        TS_COLUMN,
        when(flow != 0, flow > 0).alias("is_forward"),
    )

    def get_previous_non_null(column: str, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    intraday_window = Window.partitionBy("asset_id", "day").orderBy(TS_COLUMN)
    flagged = directions.withColumn(
        "turns",
        col("is_forward") != get_previous_non_null("is_forward", intraday_window),
    )
    active_time = when(isnotnull("is_forward"), col(TS_COLUMN))
    daily_stats = flagged.groupBy("asset_id", "day").agg(
        count_if("is_forward").alias("n_forward"),
        count_if(~col("is_forward")).alias("n_reverse"),
        count_if(isnull("is_forward")).alias("n_idle"),
        count_if("turns").alias("n_turns"),
        F.min(when(col("turns"), col(TS_COLUMN))).alias("first_turn"),
        F.min(active_time).alias("first_active"),
        min_by("is_forward", active_time).alias("opens_forward"),
        max_by("is_forward", active_time).alias("closes_forward"),
    )
    cross_day_window = Window.partitionBy("asset_id").orderBy("day")
    is_overnight_reversal = col("opens_forward") != get_previous_non_null(
        "closes_forward", cross_day_window
    )
    return daily_stats.select(
        "asset_id",
        "day",
        "n_forward",
        "n_reverse",
        "n_idle",
        (col("n_turns") + when(is_overnight_reversal, 1).otherwise(0)).alias(
            "n_reversals"
        ),
        when(is_overnight_reversal, col("first_active"))
        .otherwise(col("first_turn"))
        .alias("first_reversal_jst"),
    )


def trunk_peak_ranking(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Return the top trunk lines per area, voltage and month, ranked by peak absolute flow."""
    tables = Tables(spark, location)
    abs_flow = F.abs("flow_mw")
    by_line_month = tables.read(FACT_TRUNK).groupBy(
        "asset_id", "area_id", business_month(FACT_TRUNK)
    )
    peaks = by_line_month.agg(
        F.min(struct_of(negated=-abs_flow, time=col(TS_COLUMN))).alias("peak"),
        avg(abs_flow).alias("mean_abs_mw"),
    )
    enriched = peaks.join(tables.areas(), "area_id").join(
        tables.read(DIM_ASSET).drop("area_id"), "asset_id"
    )
    partition_cols = ["area_name", "voltage_kv", "month"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        "peak.negated", "asset_code", "asset_id"
    )
    ranked = enriched.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top
    )
    return ranked.select(
        *partition_cols,
        "place",
        "asset_code",
        F.abs("peak.negated").alias("peak_mw"),
        col("peak.time").alias("peak_ts_jst"),
        "mean_abs_mw",
    )


def fill_trunk_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return forward-filled and linearly interpolated flows for each trunk line's missing half hours."""
    step = minutes(FACT_TRUNK.step_minutes)
    gaps = find_gaps(
        Tables(spark, location).read(FACT_TRUNK),
        ["asset_id"],
        FACT_TRUNK.step_minutes,
        ["flow_mw"],
    )
    previous_flow = col("previous.flow_mw")
    previous_time = col("previous")[TS_COLUMN]
    n_missing = col("n_missing")
    n_steps = minutes_between(previous_time, col(TS_COLUMN)) / FACT_TRUNK.step_minutes
    chunks = gaps.select(
        "asset_id",
        "previous",
        "n_missing",
        ((col("flow_mw") - previous_flow) / n_steps).alias("slope"),
        explode(sequence(lit(1), n_missing, lit(FILL_CHUNK_SLOTS))).alias("first_slot"),
    )
    last_slot = least(col("first_slot") + FILL_CHUNK_SLOTS - 1, n_missing)
    slots = chunks.hint("rebalance").withColumn(
        "slot", explode(sequence("first_slot", last_slot))
    )
    return slots.select(
        "asset_id",
        (previous_time + step * col("slot")).alias(TS_COLUMN),
        previous_flow.alias("carried_mw"),
        (previous_flow + col("slope") * col("slot")).alias("interpolated_mw"),
        n_missing.alias("gap_slots"),
    )


def flow_duration_quantiles(
    spark: SparkSession, location: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate each line's flow duration percentiles using a mergeable sketch with rank error ``1 / accuracy``."""
    tables = Tables(spark, location)
    probabilities = [percent / 100 for percent in DURATION_PERCENTS]

    def compute_duration_curves(fact: Fact) -> DataFrame:
        percentiles = percentile_approx(F.abs(fact.main_value), probabilities, accuracy)
        line_stats = (
            tables.read(fact)
            .groupBy("asset_id")
            .agg(count("*").alias("n_rows"), percentiles.alias("abs_flow_mw"))
        )
        return line_stats.withColumn("table_name", lit(fact.name))

    curves = union_all(map(compute_duration_curves, (FACT_INTERTIE, FACT_TRUNK)))
    points = inline(
        arrays_zip(lit(list(DURATION_PERCENTS)).alias("pct"), "abs_flow_mw")
    )
    return curves.select("table_name", "asset_id", "n_rows", points).select(
        "table_name", "asset_id", "pct", "n_rows", "abs_flow_mw"
    )


def trunk_demand_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Fit a least-squares regression of each trunk line's flow on its area's demand in the same half hour.

    All regressions are computed from running moments in a single aggregation. The fit is undefined for
    constant demand, and R-squared is undefined for constant flow.
    """
    tables = Tables(spark, location)
    demand = tables.read(FACT_RESERVE).select(
        "area_id", interval_start(FACT_RESERVE).alias(TS_COLUMN), "area_demand_mw"
    )
    pairs = tables.read(FACT_TRUNK).join(
        broadcast_if_small(demand), ["area_id", TS_COLUMN]
    )
    regression_cols = ("flow_mw", "area_demand_mw")
    flow_varies, demand_varies = (F.min(name) < F.max(name) for name in regression_cols)
    return pairs.groupBy("asset_id").agg(
        count("*").alias("n_pairs"),
        when(demand_varies, regr_intercept(*regression_cols)).alias("intercept_mw"),
        when(demand_varies, regr_slope(*regression_cols)).alias("slope"),
        when(demand_varies & flow_varies, regr_r2(*regression_cols)).alias("r_squared"),
    )


def _positive_sum(amount: Column) -> Column:
    return F.sum(when(amount > 0, amount).otherwise(0.0))


def _sum_energy_by_direction() -> list[Column]:
    return [
        (_positive_sum(col(FLOW_COLUMN)) / FACT_INTERTIE.steps_per_hour).alias(
            "forward_mwh"
        ),
        (_positive_sum(-col(FLOW_COLUMN)) / FACT_INTERTIE.steps_per_hour).alias(
            "reverse_mwh"
        ),
    ]
