"""Test end-to-end loads, replays and retention runs against the brute-force reference model."""

from collections import Counter
from copy import copy
from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from tests import brute_force as model
from tests.helpers import assert_same_rows
from wattmill.session import run_concurrently
from wattmill.trials import loads, merges

pytestmark = pytest.mark.writes

FEED_TRIALS = {
    "spot": loads.ingest_spot,
    "intraday": loads.ingest_intraday,
    "reserve": loads.ingest_reserve_ratio,
    "intertie": loads.ingest_intertie_flow,
    "trunk": loads.ingest_trunk_flow,
    "generation": loads.ingest_generation_unit,
}
PARENT_TABLES = ("source_snapshot", "dim_area", "dim_market", "dim_asset")
FACT_TABLES = tuple(f"fact_{source}" for source in model.FEED_SPECS)


def get_merged_facts(location, source, loaded_files):
    return model.upsert_facts(
        model.read_stored_facts(location, source), source, loaded_files
    )


def group_by_day(source, facts):
    return model.group_by_key(
        facts.values(),
        lambda row: model.get_business_date(source, row["market_ts_jst"]),
    ).items()


def abs_sum(source, rows):
    return float(sum(abs(row[model.FEED_SPECS[source].main]) for row in rows))


def get_snapshot_key(file):
    return file.source_name, file.biz_date, file.raw_relpath, file.sha


def read_stored_snapshots(location):
    rows = model.table(location, "source_snapshot")
    return {
        (
            row["source_name"],
            row["biz_date"],
            row["raw_relpath"],
            row["raw_sha256"],
        ): row
        for row in rows
    }


def read_stored_assets(location):
    return {
        (row["asset_type"], row["asset_code"]): row
        for row in model.table(location, "dim_asset")
    }


def merge_metadata(versions):
    return model.metadata_text(
        {
            key: value
            for version in versions
            for key, value in dict(version["metadata"]).items()
        }
    )


def test_fact_upserts_label_rows_with_change_type(spark, location):
    def check_source(source):
        stored_facts = model.read_stored_facts(location, source)
        value_col = model.FEED_SPECS[source].main
        expected = []
        for key, row in get_merged_facts(
            location, source, model.accepted(location)
        ).items():
            change_type = "replaced" if key in stored_facts else "inserted"
            expected.append(
                (
                    key[1],
                    row[value_col],
                    "unchanged" if row["file_id"] is None else change_type,
                )
            )
        result_df = getattr(merges, f"upsert_fact_{source}")(spark, location)
        assert_same_rows(
            result_df.select("market_ts_jst", value_col, "change"), expected
        )

    run_concurrently(
        spark, [partial(check_source, source) for source in model.FEED_SPECS]
    )


def count_merged_rows_by_file(location, loaded_files):
    return Counter(
        row["file_id"]
        for source in model.FEED_SPECS
        for row in get_merged_facts(location, source, loaded_files).values()
    )
