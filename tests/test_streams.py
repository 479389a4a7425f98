"""Test that streaming output matches a single batch run regardless of batching, duplicates or crashes."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests import samples
from tests import brute_force as model
from tests.helpers import assert_same_rows, collect_rows
from tests.samples import BASE_FETCH_TIME, make_raw_file_row, make_feed_records
from wattmill.schema import (
    FACT_INTERTIE,
    FACT_RESERVE,
    FACT_SPOT,
    FACT_TRUNK,
    RAW_FILES,
)
from wattmill.streaming import alerts, boards
from wattmill.streaming.runtime import read_parquet_stream

pytestmark = pytest.mark.writes


def copy_checkpoint_without_last_commit(checkpoint: Path) -> Path:
    """Copy a checkpoint, omitting its last commit to simulate a crash between writing and committing a batch."""
    crashed_checkpoint = checkpoint.with_name(f"{checkpoint.name}-crashed")
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for path in (path for path in checkpoint.rglob("*") if path.is_file()):
        if not (
            path.parent.name == "commits"
            and path.name.strip(".").split(".")[0] == str(last_batch_id)
        ):
            target_path = crashed_checkpoint / path.relative_to(checkpoint)
            target_path.parent.mkdir(parents=True, exist_ok=True)
            target_path.write_bytes(path.read_bytes())
    return crashed_checkpoint


def run_with_crash_recovery(
    spark, base_dir: Path, table, job, first_batch: list[dict], second_batch: list[dict]
) -> None:
    """Stream the first batch, simulate a crash before its commit, then restart with the second batch available."""
    samples.write_rows(base_dir / "in" / "first.parquet", table, first_batch)
    job(
        read_parquet_stream(spark, table, str(base_dir / "in")),
        str(base_dir / "checkpoint"),
    ).awaitTermination()
    samples.write_rows(base_dir / "in" / "second.parquet", table, second_batch)
    job(
        read_parquet_stream(spark, table, str(base_dir / "in")),
        str(copy_checkpoint_without_last_commit(base_dir / "checkpoint")),
    ).awaitTermination()


def test_quality_monitor_counts_each_file_once_after_crash(spark, warehouse, tmp_path):
    def job(downloads_df, checkpoint):
        return boards.monitor_quality(downloads_df, warehouse, checkpoint)

    blank_files = [make_raw_file_row(n, "trunk", b"\n") for n in (1, 2)]
    run_with_crash_recovery(
        spark, tmp_path, RAW_FILES, job, blank_files[:1], blank_files
    )
    assert collect_rows(warehouse.tables().read(boards.FILE_VERDICTS)) == [
        ("trunk", BASE_FETCH_TIME, "unreadable", 2, 2)
    ]


def test_late_file_does_not_overwrite_latest_reading(spark, warehouse, tmp_path):
    def job(downloads_df, checkpoint):
        return boards.track_latest_readings(downloads_df, warehouse, checkpoint)

    previous_day_records = make_feed_records(
        "trunk", samples.SAMPLE_DATE - timedelta(1), value=70
    )
    late_files = [
        make_raw_file_row(2, "trunk", make_feed_records("trunk", value=50), hours=-1),
        make_raw_file_row(3, "trunk", previous_day_records, hours=9),
    ]
    run_with_crash_recovery(
        spark, tmp_path, RAW_FILES, job, [make_raw_file_row(1, "trunk")], late_files
    )
    assert collect_rows(
        warehouse.tables().read(boards.LATEST_READINGS).select("main_value", "file_id")
    ) == [(12.0, 1)]


def test_correction_removes_unit_from_previous_area(spark, warehouse, tmp_path):
    def job(downloads_df, checkpoint):
        return boards.track_area_generation(downloads_df, warehouse, checkpoint)

    corrected_file = make_raw_file_row(
        2,
        "generation",
        make_feed_records("generation", value=100, area="九州"),
        hours=1,
    )
    run_with_crash_recovery(
        spark,
        tmp_path,
        RAW_FILES,
        job,
        [make_raw_file_row(1, "generation")],
        [corrected_file],
    )
    expected = [
        ("九州", datetime(2024, 3, 31, 22), 100.0, 1, 1),
        ("九州", datetime(2024, 3, 31, 23), 203.0, 2, 1),
    ]
    assert_same_rows(warehouse.tables().read(boards.AREA_GENERATION), expected)


def test_swing_alert_is_emitted_once_for_out_of_order_readings(
    spark, warehouse, tmp_path
):
    def job(flows_df, checkpoint):
        return alerts.alert_on_swings(flows_df, warehouse, checkpoint)

    chunk_boundary = datetime(2024, 3, 21)
    flows = [
        {
            "asset_id": 1,
            "market_ts_jst": chunk_boundary + timedelta(minutes=5 * n),
            "actual_flow_mw": 30.0 * n,
        }
        for n in (-1, 0, 1)
    ]
    run_with_crash_recovery(spark, tmp_path, FACT_INTERTIE, job, flows[1:], flows[:1])
    expected = [
        (1, chunk_boundary, -30.0, 0.0),
        (1, chunk_boundary + timedelta(minutes=5), 0.0, 30.0),
    ]
    assert_same_rows(warehouse.tables().read(alerts.SWING_ALERTS), expected)


def test_scarcity_alert_is_not_duplicated_after_crash(spark, tmp_path):
    timestamps = [datetime(2024, 3, 1, hour) for hour in (17, 18)]
    prices = [
        {
            "market_id": 1,
            "area_id": 3,
            "market_ts_jst": ts,
            "area_price_jpy_per_kwh": 20.0,
        }
        for ts in timestamps
    ]
    rates = [
        {
            "area_id": 3,
            "market_ts_jst": ts.replace(minute=30),
            "block_reserve_rate_pct": 7.0,
        }
        for ts in timestamps
    ]
    samples.write_rows(tmp_path / "spot" / "prices.parquet", FACT_SPOT, prices)

    def job(reserve_df, checkpoint):
        spot_df = read_parquet_stream(spark, FACT_SPOT, str(tmp_path / "spot"))
        return alerts.alert_on_scarcity(
            reserve_df, spot_df, str(tmp_path / "alerts"), checkpoint
        )

    run_with_crash_recovery(spark, tmp_path, FACT_RESERVE, job, rates[1:], rates[:1])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "alerts")),
        [(1, 3, ts, 20.0, 7.0) for ts in timestamps],
    )
