"""Test sketch error bounds and model quality targets against exact results or held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests import samples
from tests import brute_force as model
from tests.helpers import assert_same_rows, collect_rows
from wattmill.models import profile_clusters
from wattmill.models.flow_tracing import flow_tracing
from wattmill.models.fuel_classifier import source_type_classifier
from wattmill.reports import generation, grid, warehouse_quality
from wattmill.schema import FACT_GENERATION
from wattmill.sources.tables import Tables


def assert_near_rank(sorted_values, value, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def get_generation_date(row):
    return model.get_business_date("generation", row["market_ts_jst"])


def test_flow_duration_quantiles(spark, location):
    flows = defaultdict(list)
    for source in ("intertie", "trunk"):
        for row in model.table(location, f"fact_{source}"):
            flows[f"fact_{source}", row["asset_id"]].append(
                abs(row[model.FEED_SPECS[source].main])
            )
    curves = model.group_by_key(
        sorted(collect_rows(grid.flow_duration_quantiles(spark, location))),
        lambda row: row[:2],
    )
    assert curves.keys() == flows.keys()
    for key, points in curves.items():
        assert [point[2:4] for point in points] == [
            (pct, len(flows[key])) for pct in (5, 25, 50, 75, 95, 99)
        ]
        assert [point[4] for point in points] == sorted(point[4] for point in points)
        for *_, pct, _, value in points:
            assert_near_rank(sorted(flows[key]), value, pct / 100, 0.01)


def test_measure_range_profile(spark, location):
    monthly_values = defaultdict(list)
    for source, spec in model.FEED_SPECS.items():
        for row in model.table(location, f"fact_{source}"):
            monthly_values[
                f"fact_{source}",
                model.get_business_date(source, row["market_ts_jst"]).replace(day=1),
            ].append(row[spec.main])
    profiles = collect_rows(warehouse_quality.measure_range_profile(spark, location))
    assert sorted(row[:2] for row in profiles) == sorted(monthly_values)
    for table_name, month, n_rows, min_value, *estimates, max_value in profiles:
        sorted_values = sorted(monthly_values[table_name, month])
        assert (n_rows, min_value, max_value, estimates) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
            sorted(estimates),
        )
        for value, quantile in zip(estimates, (0.001, 0.5, 0.999), strict=True):
            assert_near_rank(sorted_values, value, quantile, 0.0002)


def test_running_units_estimate(spark, location):
    units = defaultdict(list)
    for row in model.table(location, "fact_generation"):
        day = get_generation_date(row)
        periods = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in periods.items() if row["generation_kwh"] > 0 else ():
            units[row["area_id"], *period].append(row["asset_id"])
    estimates = collect_rows(generation.running_units_estimate(spark, location))
    assert_same_rows(
        [row[:4] for row in estimates], [(*key, len(ids)) for key, ids in units.items()]
    )
    for *key, _, n_units in estimates:
        assert n_units == pytest.approx(len(set(units[*key])), rel=0.05, abs=2)


def compute_shares_iteratively(location):
    """Yield supply shares by iteratively propagating the generation mix, converging to the least fixed point."""
    endpoints = {
        row["asset_id"]: (row["from_area_id"], row["to_area_id"])
        for row in model.table(location, "dim_asset")
    }
    daily_generation = defaultdict(Counter)
    net_flows = defaultdict(Counter)
    for row in model.table(location, "fact_generation"):
        daily_generation[get_generation_date(row)][row["area_id"]] += (
            max(row["generation_kwh"], 0) / 1_000
        )
    for row in model.table(location, "fact_intertie"):
        pair = endpoints.get(row["asset_id"], (None, None))
        if None not in pair:
            net_flows[row["market_ts_jst"].date()][pair] += row["actual_flow_mw"] / 12
            net_flows[row["market_ts_jst"].date()][pair[::-1]] -= (
                row["actual_flow_mw"] / 12
            )
    for day, local_mwh in daily_generation.items():
        flows = {pair: mwh for pair, mwh in net_flows[day].items() if mwh > 0.001}
        supply = sum(
            (Counter({receiver: mwh}) for (_, receiver), mwh in flows.items()),
            +local_mwh,
        )
        transfer_matrix = np.array(
            [[flows.get((b, a), 0) / supply[a] for b in supply] for a in supply]
        )
        shares = np.diag([local_mwh[area] / supply[area] for area in supply])
        for _ in range(40 if supply else 0):
            shares = shares + transfer_matrix @ shares
            transfer_matrix = transfer_matrix @ transfer_matrix
        for (i, area), (j, origin) in (
            (x, y)
            for x in enumerate(supply)
            for y in enumerate(supply)
            if local_mwh[y[1]] > 0
        ):
            yield day, area, origin, float(shares[i, j]), supply[area]


def test_flow_tracing(spark, location):
    assert_same_rows(
        flow_tracing(spark, location), compute_shares_iteratively(location)
    )


def test_flow_cycle_without_generation_has_zero_shares(spark, tmp_path):
    base_row = {"market_ts_jst": datetime(2024, 3, 1, 12)}
    edges = [(1, 2), (2, 3), (3, 1), (3, 4)]
    tables = {
        "dim_asset": [
            {"asset_id": n, "from_area_id": a, "to_area_id": b}
            for n, (a, b) in enumerate(edges)
        ],
        "fact_intertie": [
            base_row | {"asset_id": n, "actual_flow_mw": 12.0}
            for n in range(len(edges))
        ],
        "fact_generation": [
            base_row | {"asset_id": 9, "area_id": 4, "generation_kwh": 3_000.0}
        ],
    }
    shares_df = flow_tracing(spark, samples.write_tables(tmp_path, tables)).select(
        "area_id", "origin_area_id", "share"
    )
    assert_same_rows(shares_df, [(1, 4, 0.0), (2, 4, 0.0), (3, 4, 0.0), (4, 4, 0.75)])


def test_profile_clusters(spark, location, tmp_path):
    rows = sorted(
        model.table(location, "fact_generation"), key=lambda row: row["market_ts_jst"]
    )
    rows_by_unit_day = model.group_by_key(
        rows, lambda row: (row["asset_id"], get_generation_date(row))
    )
    outputs = {
        key: np.array([row["generation_kwh"] for row in group])
        for key, group in rows_by_unit_day.items()
        if len(group) == 48
    }
    curves = {
        key: values / values.max()
        for key, values in outputs.items()
        if values.max() > 0
    }
    output_dir = tmp_path / Path(location).name
    result = collect_rows(
        profile_clusters.unit_profile_clusters(spark, location, output=str(output_dir))
    )
    assert sorted(row[:2] for row in result) == sorted(curves)
    if not curves:
        return
    points = np.array([curves[row[:2]] for row in result])
    labels = np.array([row[2] for row in result])
    cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
    distances = np.array(
        [
            ((points - points[labels == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
            for cluster_id in cluster_ids
        ]
    )
    assigned_distances = distances[cluster_indices, np.arange(len(points))]
    assert {*cluster_ids} <= {*range(8)}
    assert [row[3] for row in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.isclose(assigned_distances, distances.min(axis=0)).mean() >= 0.95
    assert len(
        {(*point, label) for point, label in zip(points, labels, strict=True)}
    ) == len({*map(tuple, points)})
    assert (
        len(points) < 500
        or assigned_distances.sum()
        <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )

    curves_df = profile_clusters.build_daily_curves(
        Tables(spark, location).read(FACT_GENERATION)
    )
    reassigned_df = profile_clusters.assign_nearest_cluster(
        curves_df, spark.read.parquet(str(output_dir / "centres"))
    )
    assert sum(row[3] for row in collect_rows(reassigned_df)) == pytest.approx(
        distances.min(axis=0).sum()
    )


def test_classifier_predicts_every_unit_out_of_fold(spark, location):
    ids_with_facts = {
        row["asset_id"] for row in model.table(location, "fact_generation")
    }
    assets = [
        row
        for row in model.table(location, "dim_asset")
        if row["asset_type"] == "generation_unit"
    ]
    units = [
        (row["asset_id"], row["source_type"], row["asset_id"] % 5)
        for row in assets
        if row["asset_id"] in ids_with_facts
    ]
    result = collect_rows(source_type_classifier(spark, location))
    assert_same_rows([row[:3] for row in result], units)
    for _, _, fold, predicted, confidence in result:
        assert predicted in {
            label
            for _, label, other_fold in units
            if other_fold != fold and label is not None
        }
        assert 0 < confidence <= 1


def test_classifier_accuracy_on_held_out_units(spark, typical, tmp_path):
    result = collect_rows(
        source_type_classifier(
            spark, str(Path(typical).with_name("sf0.1")), str(tmp_path)
        )
    )
    is_correct = [
        label == predicted for _, label, _, predicted, _ in result if label is not None
    ]
    assert len(is_correct) >= 300
    assert np.mean(is_correct) >= 0.9
    accuracy_rows = collect_rows(spark.read.parquet(str(tmp_path / "accuracy")))
    assert sum(
        n_units * accuracy for _, n_units, accuracy in accuracy_rows
    ) == pytest.approx(sum(is_correct))
    assert spark.read.parquet(str(tmp_path / "models")).count() == 5


def test_classifier_has_no_label_leakage(spark, tmp_path):
    labels = {0: "水力", 1: None}
    tables = {
        "dim_asset": [
            {"asset_id": n, "asset_type": "generation_unit", "source_type": labels[n]}
            for n in labels
        ],
        "fact_generation": [
            {
                "market_ts_jst": datetime(2024, 3, 1),
                "asset_id": n,
                "generation_kwh": 0.0,
            }
            for n in labels
        ],
    }
    predictions_df = source_type_classifier(
        spark, samples.write_tables(tmp_path, tables)
    )
    assert_same_rows(
        predictions_df, [(0, "水力", 0, None, None), (1, None, 1, "水力", 1.0)]
    )


def test_clustering_warns_at_max_iterations(spark, typical, caplog):
    profile_clusters.unit_profile_clusters(spark, typical, max_iterations=1)
    assert "stopped after 1 iterations" in caplog.text
