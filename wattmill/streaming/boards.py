"""Live dashboard tables: small tables updated incrementally from a stream of downloads.

Files may arrive out of order and more than once. The final tables are unaffected by ordering, duplicates or restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    length,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from wattmill.feeds import FEEDS, GENERATION
from wattmill.functions.market_time import (
    MICROS_PER_DAY,
    epoch_day,
    floor_divide,
    floor_time,
    interval_start,
)
from wattmill.operators.gate import accept_files, validate_files
from wattmill.operators.normalize import select_feed_rows, to_latest_long_rows
from wattmill.operators.scan import filter_by_feeds
from wattmill.schema import FETCH_ORDER, TS_COLUMN, Table
from wattmill.sources.warehouse import Warehouse, collect_distinct_days
from wattmill.streaming.runtime import make_foreach_batch_sink, start

FILE_VERDICTS = Table(
    name="file_verdicts",
    columns={
        "source_name": "string",
        "window_start": "timestamp",
        "verdict": "string",
        "n_files": "bigint",
        "n_bytes": "bigint",
    },
    key=("source_name", "window_start", "verdict"),
    time_column="utc_day",
    provenance={"utc_day": "date"},
)

LATEST_READINGS = Table(
    name="latest_readings",
    columns={
        "source_name": "string",
        "series": "string",
        TS_COLUMN: "timestamp_ntz",
        "main_value": "double",
        "file_id": "bigint",
        "fetched_at": "timestamp",
    },
    key=("source_name", "series"),
)

UNIT_READINGS = Table(
    name="unit_readings",
    columns={
        "hour_jst": "timestamp_ntz",
        TS_COLUMN: "timestamp_ntz",
        "asset_code": "string",
        "area_name": "string",
        "generation_kwh": "double",
        "file_id": "bigint",
        "fetched_at": "timestamp",
    },
    key=(TS_COLUMN, "asset_code"),
    time_column="hour_jst",
)

AREA_GENERATION = Table(
    name="area_generation",
    columns={
        "area_name": "string",
        "hour_jst": "timestamp_ntz",
        "energy_kwh": "double",
        "n_rows": "bigint",
        "n_units": "bigint",
    },
    key=("hour_jst", "area_name"),
    time_column="hour_jst",
)


def monitor_quality(
    downloads_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    window: str = "3 hours",
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain `FILE_VERDICTS`: file and byte counts by source, fetch-time window and validation result.

    Files are validated before deduplication, so the state holds ids and counts but never file contents.
    """
    validated_df = validate_files(downloads_df.withColumn("n_bytes", length("body")))
    verdict = coalesce("fault", lit("valid")).alias("verdict")
    files_df = validated_df.select(
        "file_id", "source_name", "fetched_at", "n_bytes", verdict
    ).dropDuplicates(["file_id"])
    by_window = files_df.groupBy(
        "source_name",
        F.window("fetched_at", window)["start"].alias("window_start"),
        "verdict",
    )
    counts_df = by_window.agg(
        count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )
    utc_day = date_from_unix_date(
        floor_divide(unix_micros("window_start"), MICROS_PER_DAY).cast("int")
    )

    def process_batch(batch_df: DataFrame) -> None:
        # Counts only increase, so the version of a row with the higher count is the newer one.
        warehouse.upsert(
            FILE_VERDICTS,
            batch_df,
            collect_distinct_days(batch_df, col("utc_day")),
            order=["n_files"],
        )

    return start(
        counts_df.withColumn("utc_day", utc_day),
        make_foreach_batch_sink(process_batch, "update"),
        checkpoint,
        trigger_interval,
        state_partitions,
    )


def track_latest_readings(
    downloads_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `LATEST_READINGS`: the latest value for each area, line and unit across all accepted files.

    Late data for an earlier timestamp never overwrites a reading, but a correction for the same timestamp
    does. The target table is the only state required.
    """
    order = [TS_COLUMN, *FETCH_ORDER]
    accepted_df = accept_files(
        filter_by_feeds(downloads_df, FEEDS), warehouse.tables().area_names()
    )
    readings_df = to_latest_long_rows(accepted_df, ["fetched_at"]).select(
        *LATEST_READINGS.columns
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest_df = batch_df.groupBy(*LATEST_READINGS.key).agg(
            F.max(struct(*order, "main_value")).alias("newest")
        )
        warehouse.upsert(
            LATEST_READINGS,
            latest_df.select(*LATEST_READINGS.key, "newest.*"),
            order=order,
        )

    return start(
        readings_df,
        lambda writer: writer.foreachBatch(process_batch),
        checkpoint,
        trigger_interval,
    )


def track_area_generation(
    downloads_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `AREA_GENERATION`: hourly energy per area, retracting values superseded by corrections.

    A correction may arrive years late and may move a unit to another area, so a running sum is not enough.
    Current readings are kept in `UNIT_READINGS`, on shared storage rather than in executor state, and the
    days affected by each batch are re-aggregated from that table.
    """
    feeds = (GENERATION,)
    accepted_df = accept_files(
        filter_by_feeds(downloads_df, feeds), warehouse.tables().area_names(), feeds
    )
    hour = floor_time(interval_start(GENERATION.table), 60)
    readings_df = (
        select_feed_rows(accepted_df, GENERATION, ["fetched_at"])
        .withColumn("hour_jst", hour)
        .select(*UNIT_READINGS.columns)
    )

    def process_batch(batch_df: DataFrame) -> None:
        if not (days := collect_distinct_days(batch_df, col("hour_jst"))):
            return
        warehouse.upsert(UNIT_READINGS, batch_df, days)
        is_affected_day = epoch_day(col("hour_jst")).isin(days)
        by_hour_and_area = (
            warehouse.tables().stored(UNIT_READINGS, days).groupBy(*AREA_GENERATION.key)
        )
        totals_df = by_hour_and_area.agg(
            F.sum("generation_kwh").alias("energy_kwh"),
            count("*").alias("n_rows"),
            count_distinct("asset_code").alias("n_units"),
        )
        warehouse.rewrite(
            AREA_GENERATION,
            lambda existing_df: existing_df.filter(~is_affected_day).unionByName(
                totals_df
            ),
            days,
        )

    return start(
        readings_df,
        make_foreach_batch_sink(process_batch),
        checkpoint,
        trigger_interval,
    )
