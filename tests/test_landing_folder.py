"""Every file in a landing folder is tracked, regardless of its name, size, path or how often it is overwritten."""

import threading
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows, collect_rows
from tests.samples import (
    SAMPLE_DATE,
    BASE_FETCH_TIME,
    make_raw_file_row,
    make_feed_records,
    write_landing_file,
)
from wattmill.declarations import feed_from_json, feed_to_json
from wattmill.feeds import FEEDS, INTERTIE, TRUNK
from wattmill.plans.ingest import reprocess
from wattmill.plans.registry import register
from wattmill.plans.watch import load_changes
from wattmill.reports.landing import raw_manifest
from wattmill.schema import FACT_TRUNK, LOAD_LOG, QUARANTINE, RAW_FILES, SOURCE_SNAPSHOT
from wattmill.sources.files import write_files
from wattmill.sources.landing import read_logged_downloads
from wattmill.sources.selection import Selection
from wattmill.trials.feed_changes import SHORT_RETENTION_PLAN


def read_trunk_flows(warehouse):
    return sorted(
        flow
        for (flow,) in collect_rows(
            warehouse.tables().read(FACT_TRUNK).select("flow_mw")
        )
    )


def test_landing_folder_is_read_as_raw_files_table(spark, tmp_path):
    files_by_path = {
        "trunk/2024-03-31/東京 100%.csv": ("trunk", SAMPLE_DATE, b"abc"),
        "trunk/2024-03-31/_late.csv.gz": ("trunk", SAMPLE_DATE, b"ab"),
        "occto_trunk/2024-3-31/.hidden": ("trunk", SAMPLE_DATE, b"a"),
        "spot/2024-04-01/empty.csv": ("spot", date(2024, 4, 1), b""),
        "trunk/2024-02-30/no-such-day.csv": ("trunk", None, b"a"),
        "notes/readme.txt": ("notes", None, b"no download"),
        "stray.csv": (None, None, b"a"),
    }
    for relpath, (*_, body) in files_by_path.items():
        write_landing_file(
            tmp_path, make_raw_file_row(1, "trunk", body, raw_relpath=relpath)
        )
    assert read_logged_downloads(spark, str(tmp_path)).dtypes == list(
        RAW_FILES.columns.items()
    )
    expected = [
        (path, source, day, path.split("/")[-1], len(body), BASE_FETCH_TIME, 1)
        for path, (source, day, body) in files_by_path.items()
    ]
    assert_same_rows(raw_manifest(spark, str(tmp_path)).drop("raw_sha256"), expected)

    def list_downloads(first_date, last_date):
        files_df = read_logged_downloads(
            spark, str(tmp_path), Selection(FEEDS, first_date, last_date)
        ).dropna(subset="biz_date")
        return sorted(
            collect_rows(files_df.select("source_name", col("metadata")["fiscal_year"]))
        )

    assert list_downloads(SAMPLE_DATE, SAMPLE_DATE) == [("trunk", None)] * 3
    assert list_downloads(SAMPLE_DATE, SAMPLE_DATE + timedelta(1)) == [
        ("spot", "2024"),
        *[("trunk", None)] * 3,
    ]
    assert list_downloads(date(2020, 1, 1), date(2020, 1, 1)) == []


def test_watcher_logs_every_file_and_reloads_overwritten_files(warehouse, tmp_path):
    write_landing_file(
        tmp_path,
        make_raw_file_row(1, "trunk", raw_relpath="trunk/2024-3-31/_first.csv"),
    )
    write_landing_file(tmp_path, make_raw_file_row(2, "spot", b""))
    write_landing_file(tmp_path, make_raw_file_row(3, "weather", b"sunny"))
    write_landing_file(
        tmp_path, make_raw_file_row(4, "trunk", raw_relpath="trunk/someday/lost.csv")
    )
    load_changes(str(tmp_path), warehouse, archive=True)
    tables = warehouse.tables()
    ((snapshot_id,),) = collect_rows(tables.read(SOURCE_SNAPSHOT).select("snapshot_id"))
    expected = [
        ("trunk", "loaded", None, snapshot_id),
        ("spot", "quarantined", "unreadable", None),
        ("weather", "quarantined", "unreadable", None),
        ("trunk", "reported", "unplaced", None),
    ]
    assert_same_rows(
        tables.read(LOAD_LOG).select("source_name", "outcome", "fault", "snapshot_id"),
        expected,
    )
    assert tables.read(QUARANTINE).count() == 2

    assert load_changes(str(tmp_path), warehouse) is None
    assert warehouse.tables().version == tables.version
    write_landing_file(
        tmp_path,
        make_raw_file_row(
            1,
            "trunk",
            make_feed_records("trunk", value=50),
            hours=1,
            raw_relpath="trunk/2024-3-31/_first.csv",
        ),
    )
    assert load_changes(str(tmp_path), warehouse).files.count() == 1
    assert read_trunk_flows(warehouse) == [50, 51, 52]


def test_reprocess_loads_quarantined_file_after_feed_update(warehouse, tmp_path):
    for name, flow in (("good", 10), ("huge", 99_000)):
        header, record = make_feed_records("trunk", value=flow, name=name)
        write_landing_file(
            tmp_path,
            make_raw_file_row(
                1,
                "trunk",
                [[*header, "備考"], [*record, "x"]],
                raw_relpath=f"trunk/{SAMPLE_DATE}/{name}.csv",
            ),
        )
    load_changes(str(tmp_path), warehouse)
    assert (
        collect_rows(warehouse.tables().read(QUARANTINE).select("fault"))
        == [("drift",)] * 2
    )

    register(replace(TRUNK, ignored_headers=("備考",)), warehouse)
    version = warehouse.tables().version
    register(replace(TRUNK, ignored_headers=("備考",)), warehouse)
    assert warehouse.tables().version == version
    for _ in range(2):
        reprocess(warehouse)
        assert collect_rows(warehouse.tables().read(QUARANTINE).select("fault")) == [
            ("out_of_range",)
        ]
        assert read_trunk_flows(warehouse) == [10, 11, 12]


def test_register_rejects_changing_feed_target_table(warehouse):
    with pytest.raises(ValueError, match="does not fit"):
        register(replace(SHORT_RETENTION_PLAN, name=INTERTIE.name), warehouse)


@pytest.mark.parametrize(
    "feed", [*FEEDS, SHORT_RETENTION_PLAN], ids=lambda feed: feed.name
)
def test_feed_declaration_round_trips_through_json(feed):
    restored = feed_from_json(feed_to_json(feed))
    assert vars(restored) | {"table": vars(restored.table)} == vars(feed) | {
        "table": vars(feed.table)
    }


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.range(1).select(
        lit("../escaped").alias("raw_relpath"), lit(b"x").alias("body")
    )
    with pytest.raises(Exception, match="leads out of"):
        write_files(files_df, f"file:{tmp_path}/landing")
    assert not any(tmp_path.iterdir())
