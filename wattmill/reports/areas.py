"""Area-level reports that combine multiple feeds.

Reserve and generation timestamps mark the end of a half-hour interval, while the other feeds mark the start.
Equal timestamps can therefore refer to different intervals, so these reports align them first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    inline,
    sequence,
    when,
)

from wattmill.functions.market_time import minutes, interval_start
from wattmill.operators.frames import broadcast_if_small, named, struct_of, union_all
from wattmill.operators.series import RunAggregate, find_runs
from wattmill.reports.grid import half_hourly_flows
from wattmill.schema import (
    FACT_GENERATION,
    FACT_RESERVE,
    KWH_PER_MW_SLOT,
    RESERVE_RATE_COLUMN,
    LOW_RESERVE_PCT,
    TS_COLUMN,
    Table,
)
from wattmill.session import new_scratch_path
from wattmill.sources.storage import materialize
from wattmill.sources.tables import Tables
from wattmill.sources.views import area_prices, read_line_endpoints
from wattmill.sources.warehouse import Warehouse

START_COLUMN = "start_ts_jst"

_PANEL_VALUE_COLUMNS = (
    "area_price",
    "demand_mw",
    "reserve_rate_pct",
    "generation_mw",
    "net_import_mw",
)
AREA_PANEL = Table(
    name="area_half_hour_panel",
    columns={
        "area_name": "string",
        START_COLUMN: "timestamp_ntz",
        **dict.fromkeys(_PANEL_VALUE_COLUMNS, "double"),
    },
    key=(START_COLUMN, "area_name"),
    time_column=START_COLUMN,
)


def area_half_hour_panel(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a table of price, demand, reserve, generation and net imports per area and half hour.

    The feeds are unioned and aggregated once to avoid a chain of full outer joins. Values missing from
    a feed remain null. ``output`` is a warehouse path; any existing panel table there is overwritten.
    """
    tables = Tables(spark, location)
    prices = area_prices(tables).withColumnRenamed("price", "area_price")
    reserve = tables.read(FACT_RESERVE).select(
        "area_id",
        interval_start(FACT_RESERVE).alias(START_COLUMN),
        col("area_demand_mw").alias("demand_mw"),
        col(RESERVE_RATE_COLUMN).alias("reserve_rate_pct"),
    )
    generation = tables.read(FACT_GENERATION).select(
        "area_id",
        interval_start(FACT_GENERATION).alias(START_COLUMN),
        (col("generation_kwh") / KWH_PER_MW_SLOT).alias("generation_mw"),
    )
    endpoint_flows = array(
        struct_of(area_id=col("to_area_id"), net_import_mw=col("mean_mw")),
        struct_of(area_id=col("from_area_id"), net_import_mw=-col("mean_mw")),
    )
    imports = (
        half_hourly_flows(tables)
        .join(read_line_endpoints(tables), "asset_id")
        .select(START_COLUMN, inline(endpoint_flows))
    )
    combined = union_all([prices, reserve, generation, imports], allow_missing=True)
    area_totals = combined.groupBy("area_id", START_COLUMN).agg(
        *named({name: F.sum(name) for name in _PANEL_VALUE_COLUMNS})
    )
    panel = area_totals.join(tables.areas(), "area_id").select(*AREA_PANEL.columns)

    warehouse = Warehouse(spark, output or new_scratch_path(spark, "panel"))
    warehouse.rewrite(AREA_PANEL, lambda _: panel)
    return warehouse.tables().read(AREA_PANEL)


def tight_reserve_episodes(
    spark: SparkSession, location: str, below_pct: float = LOW_RESERVE_PCT
) -> DataFrame:
    """Return contiguous low-reserve episodes per area, with the maximum price and total generation of each.

    Episodes are exploded to one row per date and equi-joined to prices and readings on area and date, so
    the time range filter only checks a few candidates per row. The episode count is bounded by the number
    of areas and dates, so episodes can be broadcast to avoid shuffling the readings.
    """
    tables = Tables(spark, location)
    reserve_rate = col(RESERVE_RATE_COLUMN)
    step_minutes = FACT_RESERVE.step_minutes
    run_aggs = {"min_rate_pct": RunAggregate(F.min, reserve_rate)}
    is_low_reserve = when(reserve_rate < below_pct, True)
    episodes = materialize(
        find_runs(
            tables.read(FACT_RESERVE),
            ["area_id"],
            is_low_reserve,
            step_minutes,
            run_aggs,
        )
    )
    dates = sequence(col("first_time").cast("date"), col("last_time").cast("date"))
    episode_dates = episodes.select(
        "area_id", "first_time", "last_time", explode(dates).alias("date")
    )

    prices = area_prices(tables).select(
        "area_id", (col(START_COLUMN) + minutes(step_minutes)).alias(TS_COLUMN), "price"
    )
    readings = tables.read(FACT_GENERATION).select(
        "area_id", TS_COLUMN, "asset_id", "generation_kwh"
    )
    events = union_all([prices, readings], allow_missing=True).withColumn(
        "date", col(TS_COLUMN).cast("date")
    )
    episode_events = events.join(
        broadcast_if_small(episode_dates), ["area_id", "date"]
    ).filter(col(TS_COLUMN).between(col("first_time"), col("last_time")))
    episode_key = ["area_id", "first_time"]
    episode_stats = episode_events.groupBy(*episode_key).agg(
        F.max("price").alias("max_price"),
        F.sum("generation_kwh").alias("generation_kwh"),
        count_distinct(when(col("generation_kwh") > 0, col("asset_id"))).alias(
            "n_running_units"
        ),
    )
    enriched = episodes.join(episode_stats, episode_key, "left").fillna(
        0, ["generation_kwh", "n_running_units"]
    )
    return enriched.select(
        "area_id",
        col("first_time").alias("first_ts_jst"),
        col("last_time").alias("last_ts_jst"),
        col("n_rows").alias("n_slots"),
        "min_rate_pct",
        "max_price",
        "generation_kwh",
        "n_running_units",
    )
