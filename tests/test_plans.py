"""Physical plans retain the shuffle, join and pruning properties needed to scale to large inputs."""

import pytest
from pyspark.sql.functions import array_compact, isnull, lit, size

from tests import brute_force as model
from tests.helpers import get_executed_plan, collect_rows
from wattmill.feeds import INTRADAY, SPOT, TRUNK
from wattmill.operators.normalize import to_long_rows
from wattmill.operators.star import build_fact_rows
from wattmill.plans.archive import archive_downloads
from wattmill.reports import (
    areas,
    file_quality,
    generation,
    grid,
    lineage,
    markets,
    saved_queries,
    warehouse_quality,
)
from wattmill.schema import ARCHIVED_BYTES, DIM_ASSET, DIM_MARKET
from wattmill.sources.landing import (
    read_accepted_files,
    read_logged_downloads,
    read_typed_files,
)
from wattmill.sources.tables import Tables
from wattmill.sources.warehouse import Warehouse
from wattmill.trials import loads


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with automatic broadcast joins disabled, so small test tables do not hide shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize(
    "report", [loads.ingest_dry_run, file_quality.quality_gate, file_quality.time_gaps]
)
def test_file_validation_uses_one_shuffle_and_one_python_udf_pass(
    spark, typical, report
):
    plan = get_executed_plan(report(spark, typical))
    assert (plan.count("Exchange "), plan.count("EvalPython")) == (1, 1)


@pytest.mark.parametrize(
    "report", [file_quality.duplicate_keys, file_quality.table_constraints]
)
def test_filtering_on_validation_result_does_not_reparse_files(spark, typical, report):
    assert get_executed_plan(report(spark, typical)).count("EvalPython") == 1


@pytest.mark.parametrize("column", ["file_id", "series", "market_ts_jst", "main_value"])
def test_typed_rows_support_single_column_projection(spark, awkward, column):
    df = to_long_rows(read_accepted_files(spark, awkward)).select(column)
    assert len(collect_rows(df)) == sum(
        len(file.rows) for file in model.accepted(awkward)
    )


def test_feed_query_uses_top_k_over_pruned_scan(spark, typical):
    plan = get_executed_plan(saved_queries.tokyo_spot_prices(spark, typical))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "sell_block_bid_volume_kwh" not in plan


@pytest.mark.parametrize(
    "report",
    [
        warehouse_quality.series_gaps,
        warehouse_quality.stuck_meter_runs,
        warehouse_quality.trunk_flow_anomalies,
        markets.price_spike_episodes,
        generation.unit_stop_episodes,
        grid.fill_trunk_gaps,
    ],
)
def test_readings_are_shuffled_by_series_and_time_bucket(spark, typical, report):
    plan = get_executed_plan(report(spark, typical))
    first_shuffle = [line for line in plan.splitlines() if "Exchange " in line][-1]
    assert "time_bucket" in first_shuffle
    assert "Python" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "report",
    [
        grid.congestion_rent,
        generation.unit_capture_price,
        grid.trunk_demand_sensitivity,
    ],
)
def test_price_and_demand_joins_do_not_shuffle_facts(spark, typical, report):
    plan = get_executed_plan(report(spark, typical))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(
        join in plan for join in ("SortMergeJoin", "NestedLoop", "Cartesian")
    )


def test_episode_join_does_not_shuffle_readings(as_if_large, typical):
    plan_lines = get_executed_plan(
        areas.tight_reserve_episodes(as_if_large, typical)
    ).splitlines()
    assert not any(
        "Exchange hashpartitioning" in line and "date#" in line for line in plan_lines
    )
    assert not any("fact_reserve" in line for line in plan_lines)


def test_price_zones_scans_prices_once_without_joins(as_if_large, typical):
    plan = get_executed_plan(markets.price_zones(as_if_large, typical))
    assert (plan.count("fact_spot"), plan.count("Join")) == (1, 0)


def test_merge_preview_pushes_down_time_range_filters(as_if_large, typical):
    scans = [
        line
        for line in get_executed_plan(
            lineage.merge_preview(as_if_large, typical)
        ).splitlines()
        if "/fact_" in line
    ]
    assert len(scans) == 6
    assert all(
        "GreaterThanOrEqual(market_ts_jst" in scan and "LessThan(market_ts_jst" in scan
        for scan in scans
    )


def test_refresh_report_pushes_down_time_range_filters(as_if_large, typical):
    scans = [
        line
        for line in get_executed_plan(
            loads.ingest_now(as_if_large, typical)
        ).splitlines()
        if "/fact_" in line
    ]
    assert scans
    assert all(
        "GreaterThanOrEqual(market_ts_jst" in scan and "LessThan(market_ts_jst" in scan
        for scan in scans
    )


def test_daily_load_report_reads_only_affected_partitions(as_if_large, typical):
    fact_paths = [
        path
        for path in loads.ingest_daily(as_if_large, typical).inputFiles()
        if "/fact_" in path
    ]
    partition_dates = {
        path.partition("/stored_day=")[2].partition("/")[0] for path in fact_paths
    }
    # Feeds that label slots by end time put a day's last reading at midnight of the next day.
    assert partition_dates == {"2024-03-31", "2024-04-01"}


def test_fact_to_snapshot_join_is_salted(as_if_large, awkward):
    plan_lines = get_executed_plan(
        loads.ingest_generation_unit(as_if_large, awkward)
    ).splitlines()
    joins = [line for line in plan_lines if "SortMergeJoin [snapshot_id" in line]
    assert joins
    assert all("_salt" in join for join in joins)


def test_dimension_keys_are_joined_before_exploding_slots(as_if_large, typical):
    tables = Tables(as_if_large, typical)
    files_df = read_accepted_files(as_if_large, typical, (TRUNK,)).withColumn(
        "snapshot_id", lit(1)
    )
    plan = get_executed_plan(
        build_fact_rows(
            files_df,
            TRUNK,
            tables.areas(),
            tables.read(DIM_MARKET),
            tables.read(DIM_ASSET),
        )
    )
    assert plan.index("posexplode(values") < plan.index("Join")


def test_annual_files_are_filtered_to_business_date_inside_udf(spark, typical):
    files_df = read_typed_files(spark, typical, (SPOT, INTRADAY)).filter(
        isnull("fault")
    )
    sizes = collect_rows(
        files_df.select(size("cells"), size(array_compact("cells")), size("records"))
    )
    assert all(n_returned == n_selected for _, n_returned, n_selected in sizes)
    assert any(n_returned < n_total for n_total, n_returned, _ in sizes)


def test_archived_bodies_are_shuffled_and_sorted_once(as_if_large, awkward, tmp_path):
    plans = {}

    class PlanCapturingWarehouse(Warehouse):
        def _write(self, table, df):
            plans[table] = get_executed_plan(df)
            return []

    archive_downloads(
        read_logged_downloads(as_if_large, awkward),
        PlanCapturingWarehouse(as_if_large, str(tmp_path)),
    )
    plan_above_scan = plans[ARCHIVED_BYTES].partition("raw_files.parquet")[0]
    assert (
        plan_above_scan.count("Exchange "),
        plan_above_scan.count("- Sort "),
        plan_above_scan.count("sha2("),
    ) == (1, 1, 0)
