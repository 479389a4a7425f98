"""Reports match hand-computed results on two hours of synthetic warehouse data spanning a fiscal year boundary."""

import math
from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from tests.helpers import assert_same_rows
from tests.samples import BASE_FETCH_TIME, make_raw_file_row, write_tables
from wattmill.reports import (
    areas,
    generation,
    grid,
    landing,
    lineage,
    markets,
    saved_queries,
    warehouse_quality,
)
from wattmill.schema import TS_COLUMN

MARCH = date(2024, 3, 1)
LAST_DAY = date(2024, 3, 31)
APRIL = date(2024, 4, 1)
PATH = "trunk/2024-03-31/trunk.csv"
OLD = sha256(b"old").hexdigest()
NEW = sha256(b"new").hexdigest()


def at(minutes: int) -> datetime:
    """Return the timestamp `minutes` after 2024-03-31 23:00, so `at(60)` is 2024-04-01 00:00."""
    return datetime(2024, 3, 31, 23) + timedelta(minutes=minutes)


def table(names: str, *rows: tuple, **constant_columns) -> list[dict]:
    return [
        dict(zip(names.split(), row, strict=True)) | constant_columns for row in rows
    ]


def facts(names: str, *rows: tuple, **constant_columns) -> list[dict]:
    return table(
        f"{TS_COLUMN} {names}",
        *((at(minute), *rest) for minute, *rest in rows),
        snapshot_id=2,
        fetched_at=BASE_FETCH_TIME,
        **constant_columns,
    )


TABLES = {
    "dim_area": table(
        "area_id area_code area_name display_order",
        (1, "01", "北", 1),
        (2, "02", "東京", 2),
        (3, "03", "南", 3),
    ),
    "dim_market": table("market_id market_code", (1, "spot"), (2, "intraday")),
    "dim_asset": table(
        "asset_id asset_type asset_code from_area_id to_area_id voltage_kv source_type metadata",
        (1, "intertie", "L", 1, 2, None, None, {}),
        (2, "trunk_line", "T", None, None, "275kV", None, {}),
        (3, "generation_unit", "U1", None, None, None, "hydro", {"plant_code": "007"}),
        (4, "generation_unit", "U2", None, None, None, None, {"plant_code": "007"}),
    ),
    "source_snapshot": table(
        "snapshot_id raw_sha256 fetched_at schema_signature observed_columns",
        (1, OLD, BASE_FETCH_TIME, "x", ["a", "b"]),
        (2, NEW, BASE_FETCH_TIME + timedelta(hours=1), "y", ["b", "a"]),
        source_name="trunk",
        biz_date=LAST_DAY,
        raw_relpath=PATH,
    ),
    "raw_files": [
        make_raw_file_row(1, "trunk", b"old"),
        make_raw_file_row(2, "trunk", b"new", hours=1),
    ],
    "fact_spot": facts(
        "area_id area_price_jpy_per_kwh system_price_jpy_per_kwh contracted_volume_kwh",
        *((0, area, 10, 10, 100) for area in (1, 2, 3)),
        (30, 1, 10, 20, 300),
        (30, 2, 40, 20, 300),
        (60, 2, 30, 30, 0),
        market_id=1,
        sell_bid_volume_kwh=200,
        buy_bid_volume_kwh=300,
    ),
    "fact_intraday": facts(
        " ".join(
            f"{name}_price_jpy_per_kwh"
            for name in ("open", "high", "low", "close", "average")
        )
        + " total_contracted_volume_kwh contract_count",
        (0, 9, 12, 8, 11, 12, 1, 2),
        (30, 15, 18, 14, 19, 16, 3, 5),
        market_id=2,
    ),
    "fact_intertie": facts(
        "actual_flow_mw", (25, 12), (30, 24), (35, 0), (50, -12), (60, 36), asset_id=1
    ),
    "fact_trunk": facts(
        "flow_mw", (0, 10), (30, -30), (120, 30), asset_id=2, area_id=2
    ),
    "fact_reserve": facts(
        "area_demand_mw area_supply_mw block_demand_mw block_supply_mw block_reserve_mw block_reserve_rate_pct",
        (30, 100, 105, 100, 105, 5, 5),
        (60, 120, 130, 121, 130, 10, 7),
        area_id=2,
        block_no=1,
    ),
    "fact_generation": facts(
        "asset_id generation_kwh daily_total_kwh",
        (30, 3, 500, 500),
        (60, 3, 0, 500),
        (90, 3, 1_000, None),
        (60, 4, 1_500, None),
        area_id=2,
    ),
}

EXPECTED = {
    markets.spot_daily_prices: [
        ("spot", "北", LAST_DAY, 2, 10.0, 10.0, 10.0, 10.0),
        ("spot", "東京", LAST_DAY, 2, 25.0, 10.0, 40.0, 32.5),
        ("spot", "南", LAST_DAY, 1, 10.0, 10.0, 10.0, 10.0),
        ("spot", "東京", APRIL, 1, 30.0, 30.0, 30.0, None),
    ],
    markets.spot_volume_summary: [
        ("spot", "month", MARCH, 2, 400.0, 600.0, 400.0, 7_000.0),
        ("spot", "fiscal_year", date(2023, 4, 1), 2, 400.0, 600.0, 400.0, 7_000.0),
        ("spot", "month", APRIL, 1, 200.0, 300.0, 0.0, 0.0),
        ("spot", "fiscal_year", APRIL, 1, 200.0, 300.0, 0.0, 0.0),
    ],
    markets.market_splitting: [
        ("spot", MARCH, "北", "東京", 2, 1, 0, 15.0, 30.0),
        ("spot", MARCH, "北", "南", 1, 0, 0, 0.0, 0.0),
        ("spot", MARCH, "東京", "南", 1, 0, 0, 0.0, 0.0),
    ],
    markets.price_zones: [
        (1, at(0), 1, 2, 10.0),
        (1, at(0), 3, 1, 10.0),
        (1, at(30), 1, 1, 10.0),
        (1, at(30), 2, 1, 40.0),
        (1, at(60), 2, 1, 30.0),
    ],
    markets.price_spike_episodes: [(1, 2, at(30), at(60), 2, 40.0, at(30), 35.0)],
    markets.intraday_daily_candles: [
        (2, LAST_DAY, 9.0, 18.0, 8.0, 19.0, 4.0, 7, 15.0, 1)
    ],
    markets.intraday_spot_spread: [("intraday", 23, 2, 1, -1.0, 3.0)],
    grid.intertie_half_hourly: [
        (1, at(0), 1, 12.0, 12.0, 12.0, 1.0, 0.0),
        (1, at(30), 3, 4.0, -12.0, 24.0, 2.0, 1.0),
        (1, at(60), 1, 36.0, 36.0, 36.0, 3.0, 0.0),
    ],
    grid.area_exchange_matrix: [
        (LAST_DAY, "北", "東京", 3.0, 1),
        (LAST_DAY, "東京", "北", 1.0, 1),
        (APRIL, "北", "東京", 3.0, 1),
    ],
    grid.congestion_rent: [
        (1, LAST_DAY, 4, 4, 60_000.0, 30_000.0),
        (1, APRIL, 1, 0, 0.0, 0.0),
    ],
    grid.intertie_flow_reversals: [
        (1, LAST_DAY, 2, 1, 1, 1, at(50)),
        (1, APRIL, 1, 0, 0, 1, at(60)),
    ],
    grid.fill_trunk_gaps: [(2, at(60), -30.0, -10.0, 2), (2, at(90), -30.0, 10.0, 2)],
    grid.trunk_peak_ranking: [
        ("東京", "275kV", MARCH, 1, "T", 30.0, at(30), 20.0),
        ("東京", "275kV", APRIL, 1, "T", 30.0, at(120), 30.0),
    ],
    grid.trunk_demand_sensitivity: [(2, 2, 210.0, -2.0, 1.0)],
    generation.generation_mix: [
        (LAST_DAY, "area_fuel", "東京", "hydro", 500.0, 1, 0.25),
        (LAST_DAY, "area_fuel", "東京", "unknown", 1_500.0, 1, 0.75),
        (LAST_DAY, "area", "東京", None, 2_000.0, 2, 1.0),
        (LAST_DAY, "fuel", None, "hydro", 500.0, 1, 0.25),
        (LAST_DAY, "fuel", None, "unknown", 1_500.0, 1, 0.75),
        (LAST_DAY, "total", None, None, 2_000.0, 2, 1.0),
        (APRIL, "area_fuel", "東京", "hydro", 1_000.0, 1, 1.0),
        (APRIL, "area", "東京", None, 1_000.0, 1, 1.0),
        (APRIL, "fuel", None, "hydro", 1_000.0, 1, 1.0),
        (APRIL, "total", None, None, 1_000.0, 1, 1.0),
    ],
    generation.plant_daily_generation: [
        ("007", LAST_DAY, 2, 2_000.0, 3.0, 0.75),
        ("007", APRIL, 1, 1_000.0, 2.0, 1.0),
    ],
    generation.unit_capture_price: [
        (3, MARCH, 500.0, 500.0, 5_000.0, 10.0, 25.0),
        (3, APRIL, 1_000.0, 1_000.0, 30_000.0, 30.0, 30.0),
        (4, MARCH, 1_500.0, 1_500.0, 60_000.0, 40.0, 40.0),
    ],
    generation.unit_operating_profile: [
        (3, 3, 2.0, 0.5, 1.0, 1, 2.0, 1.0),
        (4, 1, 3.0, 1.0, 3.0, 0, 0.0, 0.0),
    ],
    generation.unit_stop_episodes: [(3, at(60), at(60), 1, 500.0, 1_000.0)],
    areas.tight_reserve_episodes: [(2, at(30), at(60), 2, 5.0, 40.0, 2_000.0, 2)],
    areas.area_half_hour_panel: [
        ("北", at(0), 10.0, None, None, None, -12.0),
        ("北", at(30), 10.0, None, None, None, -4.0),
        ("北", at(60), None, None, None, None, -36.0),
        ("東京", at(0), 10.0, 100.0, 5.0, 1.0, 12.0),
        ("東京", at(30), 40.0, 120.0, 7.0, 3.0, 4.0),
        ("東京", at(60), 30.0, None, None, 2.0, 36.0),
        ("南", at(0), 10.0, None, None, None, None),
    ],
    warehouse_quality.series_gaps: [
        ("fact_intertie", 1, at(35), at(50), 2),
        ("fact_intertie", 1, at(50), at(60), 1),
        ("fact_trunk", 2, at(30), at(120), 2),
    ],
    warehouse_quality.reserve_block_reconciliation: [
        (at(30), 1, 1, 100.0, 105.0, True, True, True),
        (at(60), 1, 1, 120.0, 130.0, False, True, False),
    ],
    warehouse_quality.daily_total_reconciliation: [
        (3, LAST_DAY, 2, 500.0, 500.0, "incomplete"),
        (3, APRIL, 1, 1_000.0, None, "no_total"),
        (4, LAST_DAY, 1, 1_500.0, None, "no_total"),
    ],
    warehouse_quality.asset_freshness: [
        (1, "intertie", "L", at(60), 36.0, 0, False),
        (2, "trunk_line", "T", at(120), 30.0, 0, False),
        (3, "generation_unit", "U1", at(90), 1_000.0, 0, False),
        (4, "generation_unit", "U2", at(60), 1_500.0, 30, False),
    ],
    lineage.snapshot_usage: [
        (1, "trunk", 1, True, 0, None, None),
        (2, "trunk", 2, False, 22, at(0), at(120)),
    ],
    lineage.snapshot_bytes_audit: [
        (1, PATH, 2, NEW, "recoverable"),
        (2, PATH, 2, NEW, "intact"),
    ],
    lineage.header_versions: [
        ("trunk", "x", 1, LAST_DAY, LAST_DAY, 0.5, "a,b", False),
        ("trunk", "y", 1, LAST_DAY, LAST_DAY, 0.5, "b,a", True),
    ],
    landing.delivery_latency: [("trunk", "daily", 1, 0, 2_700, 2_700, 2_700)],
    landing.raw_manifest: [
        (
            PATH,
            "trunk",
            LAST_DAY,
            "trunk.csv",
            NEW,
            3,
            BASE_FETCH_TIME + timedelta(hours=1),
            2,
        )
    ],
    saved_queries.reserve_lineage: [
        ("東京", at(60), 7.0, NEW, PATH),
        ("東京", at(30), 5.0, NEW, PATH),
    ],
}


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), TABLES)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, small, report):
    assert_same_rows(report(spark, small), EXPECTED[report])


def test_detects_stuck_meter_runs_and_flow_spike(spark, tmp_path):
    flows = [
        (30 * slot, flow) for slot, flow in enumerate([9] * 12 + [11] * 12 + [100])
    ]
    location = write_tables(
        tmp_path, {"fact_trunk": facts("flow_mw", *flows, asset_id=2, area_id=2)}
    )
    expected_runs = [
        ("fact_trunk", 2, at(0), at(330), 12, 9.0),
        ("fact_trunk", 2, at(360), at(690), 12, 11.0),
    ]
    assert_same_rows(warehouse_quality.stuck_meter_runs(spark, location), expected_runs)
    stddev = math.sqrt(24 / 23)
    expected_spike = (2, at(720), 100.0, 24, 10.0, stddev, 90 / stddev)
    assert_same_rows(
        warehouse_quality.trunk_flow_anomalies(spark, location), [expected_spike]
    )
