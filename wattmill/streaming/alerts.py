"""Alerts raised from streams of fact rows, which may arrive out of order and arbitrarily late."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, struct
from pyspark.sql.streaming import StreamingQuery

from wattmill.functions.market_time import minutes, interval_start
from wattmill.schema import (
    AREA_PRICE_COLUMN,
    FACT_INTERTIE,
    FACT_RESERVE,
    RESERVE_RATE_COLUMN,
    LOW_RESERVE_PCT,
    TS_COLUMN,
    Table,
)
from wattmill.session import run_concurrently
from wattmill.sources.warehouse import Warehouse, collect_distinct_days
from wattmill.streaming.runtime import make_foreach_batch_sink, start

SEEN_FLOWS = Table(
    name="seen_flows",
    columns={
        "asset_id": "bigint",
        TS_COLUMN: "timestamp_ntz",
        "actual_flow_mw": "double",
    },
    key=(TS_COLUMN, "asset_id"),
    time_column=TS_COLUMN,
    chunk_days=FACT_INTERTIE.chunk_days,
)

SWING_ALERTS = Table(
    name="swing_alerts",
    columns={
        "asset_id": "bigint",
        TS_COLUMN: "timestamp_ntz",
        "previous_mw": "double",
        "actual_flow_mw": "double",
    },
    key=(TS_COLUMN, "asset_id"),
    time_column=TS_COLUMN,
)

SCARCITY_ALERT_COLUMNS = {
    "market_id": "bigint",
    "area_id": "bigint",
    "start_ts_jst": "timestamp_ntz",
    AREA_PRICE_COLUMN: "double",
    RESERVE_RATE_COLUMN: "double",
}


def detect_flow_swings(
    new_df: DataFrame, known_df: DataFrame, threshold_mw: float
) -> DataFrame:
    """Return flow changes above ``threshold_mw`` between a new reading and a known one in an adjacent interval."""
    step = minutes(FACT_INTERTIE.step_minutes)
    reading = struct(TS_COLUMN, "actual_flow_mw")
    adjacent_ts = explode(array(col(TS_COLUMN) - step, col(TS_COLUMN) + step)).alias(
        "wanted"
    )
    probe_df = new_df.select("asset_id", reading.alias("own"), adjacent_ts)
    pairs_df = probe_df.join(
        known_df.select(
            "asset_id", col(TS_COLUMN).alias("wanted"), reading.alias("other")
        ),
        ["asset_id", "wanted"],
    )
    earlier = least("own", "other")
    later = greatest("own", "other")
    swings_df = pairs_df.filter(
        F.abs(col("own.actual_flow_mw") - col("other.actual_flow_mw")) > threshold_mw
    ).select(
        "asset_id",
        later[TS_COLUMN].alias(TS_COLUMN),
        earlier["actual_flow_mw"].alias("previous_mw"),
        later["actual_flow_mw"].alias("actual_flow_mw"),
    )
    return swings_df.dropDuplicates(list(SWING_ALERTS.key))


def alert_on_swings(
    flows_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    threshold_mw: float = 25.25,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write to `SWING_ALERTS` whenever a line's flow changes by more than ``threshold_mw`` in one interval.

    An adjacent reading may arrive years late, so all readings must be retained. They are stored in
    `SEEN_FLOWS` rather than a state store, and each batch reads only its own and the adjacent days. Both
    tables are partitioned by day and upserted by key, so replaying a batch creates no duplicate alerts.
    """

    def process_batch(batch_df: DataFrame) -> None:
        if not (days := collect_distinct_days(batch_df, col(TS_COLUMN))):
            return
        lookup_days = {day + offset for day in days for offset in (-1, 0, 1)}
        history_df = warehouse.tables().stored(SEEN_FLOWS, lookup_days)
        swings_df = detect_flow_swings(
            batch_df, history_df.unionByName(batch_df), threshold_mw
        )
        upserts = [
            (SWING_ALERTS, swings_df, days | {day + 1 for day in days}),
            (SEEN_FLOWS, batch_df, days),
        ]
        run_concurrently(
            warehouse.spark,
            [partial(warehouse.upsert, *args, ["actual_flow_mw"]) for args in upserts],
        )

    return start(
        flows_df.select(*SEEN_FLOWS.columns),
        make_foreach_batch_sink(process_batch),
        checkpoint,
        trigger_interval,
    )


def detect_scarcity(
    reserve_df: DataFrame,
    spot_df: DataFrame,
    min_price: float,
    reserve_threshold_pct: float,
) -> DataFrame:
    """Return the high-price spot rows whose area had a low reserve rate in the same half hour.

    Both sides are filtered before the join, so a stream-stream join keeps only the few qualifying rows in state.
    """
    low_reserve_df = reserve_df.filter(col(RESERVE_RATE_COLUMN) < reserve_threshold_pct)
    high_price_df = spot_df.filter(col(AREA_PRICE_COLUMN) >= min_price)
    rates_df = low_reserve_df.select(
        "area_id",
        interval_start(FACT_RESERVE).alias("start_ts_jst"),
        RESERVE_RATE_COLUMN,
    )
    prices_df = high_price_df.select(
        "market_id", "area_id", col(TS_COLUMN).alias("start_ts_jst"), AREA_PRICE_COLUMN
    )
    return prices_df.join(rates_df, ["area_id", "start_ts_jst"]).select(
        *SCARCITY_ALERT_COLUMNS
    )


def alert_on_scarcity(
    reserve_df: DataFrame,
    spot_df: DataFrame,
    output_path: str,
    checkpoint: str,
    *,
    min_price: float = 20.0,
    reserve_threshold_pct: float = LOW_RESERVE_PCT,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Join two streams with `detect_scarcity` and append each alert to a Parquet folder exactly once."""
    alerts_df = detect_scarcity(reserve_df, spot_df, min_price, reserve_threshold_pct)
    return start(
        alerts_df,
        lambda writer: writer.format("parquet").option("path", output_path),
        checkpoint,
        trigger_interval,
        state_partitions,
    )
