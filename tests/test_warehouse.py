"""Test warehouse commits, partition pruning, write conflicts, surrogate keys and initialization."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    input_file_name,
    lit,
    raise_error,
    udf,
)

from tests import samples
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    count_files_read,
    collect_rows,
)
from wattmill.operators.frames import create_literal_frame
from wattmill.operators.merge import with_surrogate_ids
from wattmill.plans.setup import import_tables, initialize, create_scratch_copy
from wattmill.reports.warehouse_quality import stored_constraints
from wattmill.schema import DIM_AREA, FACT_TRUNK, STAR_SCHEMA, Table
from wattmill.sources.storage import Storage, scratch_folder
from wattmill.sources.tables import DAY, Tables, to_epoch_day
from wattmill.sources.warehouse import Warehouse

NOTES_TABLE = Table(
    name="notes",
    columns={"at": "timestamp_ntz", "rank": "int"},
    key=("at",),
    time_column="at",
    chunk_days=10,
)
NAMES_TABLE = Table(
    name="names",
    columns={"id": "bigint", "name": "string"},
    key=("name",),
    surrogate="id",
)


def from_epoch_day(epoch_day: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(epoch_day)


def upsert_ranks(warehouse: Warehouse, ranks: dict[int, int]) -> None:
    df = create_literal_frame(
        warehouse.spark,
        NOTES_TABLE.columns,
        [(from_epoch_day(day), rank) for day, rank in ranks.items()],
    )
    warehouse.upsert(NOTES_TABLE, df, ranks.keys(), order=["rank"])


def read_ranks(tables: Tables) -> dict[int, int]:
    rows = collect_rows(tables.read(NOTES_TABLE))
    assert len(rows) == len(dict(rows))
    return {to_epoch_day(ts): rank for ts, rank in rows}


@pytest.fixture
def bare(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "bare"))


def test_upsert_rewrites_only_affected_partitions(bare):
    upsert_ranks(bare, {-1: 1, 4: 1, 5: 1, 15: 1})
    previous_snapshot = bare.tables()
    upsert_ranks(bare, {5: 2, 6: 2})
    assert (
        len(
            {*previous_snapshot.chunks(NOTES_TABLE)}
            & {*bare.tables().chunks(NOTES_TABLE)}
        )
        == 3
    )
    assert read_ranks(bare.tables()) == {-1: 1, 4: 1, 5: 2, 6: 2, 15: 1}
    assert read_ranks(previous_snapshot) == {-1: 1, 4: 1, 5: 1, 15: 1}


def test_upsert_evaluates_input_once(spark, bare):
    evaluations = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: evaluations.add(1) or value, "int")
    days_df = spark.range(20).select(
        date_from_unix_date(col("id").cast("int")).cast("timestamp_ntz").alias("at"),
        "id",
    )
    bare.upsert(
        NOTES_TABLE,
        days_df.select("at", counting_udf("id").alias("rank")),
        range(20),
        order=["rank"],
    )
    assert evaluations.value == 20


def test_range_reads_and_caller_filters_prune_partitions(bare):
    upsert_ranks(bare, {5: 1, 10: 1, 19: 1})
    upsert_ranks(bare, {18: 1, 20: 1})
    df = bare.tables().read(NOTES_TABLE, from_epoch_day(10), from_epoch_day(18))
    assert f"PartitionFilters: [isnotnull({DAY}" in get_executed_plan(df)
    assert count_files_read(df) == 2
    assert all(
        "chunk_start=1970-01-11" in path
        for (path,) in collect_rows(df.select(input_file_name()))
    )
    assert (
        count_files_read(
            bare.tables().partitioned(NOTES_TABLE).filter(dayofmonth(DAY) == 6)
        )
        == 1
    )


@pytest.mark.parametrize(("rival_day", "n_attempts"), [(2, 2), (3, 1)])
def test_rewrite_retries_only_when_concurrent_write_overlaps(
    spark, bare, rival_day, n_attempts
):
    upsert_ranks(bare, {1: 1})
    attempts = []

    def update_rank(stored_df):
        attempts.append(stored_df)
        if len(attempts) == 1:
            upsert_ranks(Warehouse(spark, bare.location), {rival_day: 7})
        return stored_df.replace(1, 5, "rank")

    bare.rewrite(NOTES_TABLE, update_rank, [1, 2])
    assert len(attempts) == n_attempts
    assert read_ranks(bare.tables()) == {1: 5, rival_day: 7}


def test_retry_rewrites_only_conflicting_partition(spark, bare):
    upsert_ranks(bare, {1: 1, 11: 1, 21: 1})
    n_rows_read = []

    def update_rank(stored_df):
        n_rows_read.append(stored_df.count())
        if len(n_rows_read) == 1:
            upsert_ranks(Warehouse(spark, bare.location), {22: 1})
        return stored_df.replace(1, 5, "rank")

    bare.rewrite(NOTES_TABLE, update_rank)
    assert n_rows_read == [3, 1]
    assert read_ranks(bare.tables()) == {1: 5, 11: 5, 21: 5, 22: 5}


def test_warehouse_rejects_folder_of_plain_tables(spark, empty):
    with pytest.raises(ValueError, match="plain tables"):
        Warehouse(spark, empty)


def test_exactly_one_concurrent_writer_claims_folder(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    for version in range(5):
        with ThreadPoolExecutor(8) as pool:
            claim_results = list(
                pool.map(
                    storage.claim,
                    [f"v{version}"] * 8,
                    ["owner"] * 8,
                    map(str, range(8)),
                )
            )
        assert [
            str(writer_id) for writer_id, claimed in enumerate(claim_results) if claimed
        ] == [storage.read_text(f"v{version}/owner")]


def test_failed_write_is_not_committed(bare):
    upsert_ranks(bare, {1: 1})
    with pytest.raises(Exception, match="disk on fire"):
        bare.rewrite(
            NOTES_TABLE,
            lambda stored_df: stored_df.withColumn(
                "rank", raise_error("disk on fire").cast("int")
            ),
        )
    assert read_ranks(bare.tables()) == {1: 1}


def test_uncommitted_folder_is_retired_only_after_min_age(bare):
    upsert_ranks(bare, {1: 1})
    Path(bare.location.removeprefix("file:"), NOTES_TABLE.name, "abandoned").mkdir()
    assert bare.retired_folders() == []
    assert bare.retired_folders(timedelta(0)) == [
        f"{bare.location}/{NOTES_TABLE.name}/abandoned"
    ]


def test_retired_folder_age_is_measured_from_replacement(bare):
    def backdate_files():
        for path in Path(bare.location.removeprefix("file:")).rglob("*"):
            os.utime(path, (1_000, 1_000))

    upsert_ranks(bare, {1: 1})
    (original_chunk,) = bare.tables().chunks(NOTES_TABLE)
    backdate_files()
    upsert_ranks(bare, {1: 2})
    assert bare.retired_folders() == []
    backdate_files()
    assert [
        f"{bare.location}/{original_chunk.path}".startswith(folder)
        for folder in bare.retired_folders()
    ] == [True]


def test_expired_partitions_are_retired_but_not_deleted(bare):
    upsert_ranks(bare, {5: 1, 12: 1, 15: 1, 25: 1})
    bare.drop_before(NOTES_TABLE, 15)
    assert read_ranks(bare.tables()) == {15: 1, 25: 1}
    retired_folders = [
        Path(folder.removeprefix("file:"))
        for folder in bare.retired_folders(timedelta(0))
    ]
    assert [folder.name for folder in retired_folders] == [
        f"{DAY}=1970-01-06",
        f"{DAY}=1970-01-13",
    ]
    assert all(folder.exists() for folder in retired_folders)


def test_surrogate_key_is_regenerated_on_collision(spark, bare):
    new_df = create_literal_frame(spark, {"name": "string"}, [("new",)]).select(
        lit(None).cast("long").alias("id"), "name"
    )
    ((colliding_id, _),) = collect_rows(with_surrogate_ids(new_df, NAMES_TABLE))
    bare.insert_missing(
        NAMES_TABLE,
        create_literal_frame(spark, NAMES_TABLE.columns, [(colliding_id, "old")]),
    )
    bare.insert_missing(NAMES_TABLE, new_df)
    ids_by_name = {
        name: surrogate_id
        for surrogate_id, name in collect_rows(bare.tables().read(NAMES_TABLE))
    }
    assert ids_by_name["old"] == colliding_id
    assert ids_by_name["new"] not in (None, colliding_id)


def test_initialize_inserts_only_missing_areas_and_is_idempotent(spark, tmp_path):
    existing_areas = [
        samples.AREA_ROWS[0] | {"area_id": 3, "area_name": "蝦夷"},
        samples.AREA_ROWS[1] | {"area_code": "XX"},
    ]
    warehouse = initialize(
        create_scratch_copy(
            spark, samples.write_tables(tmp_path, {"dim_area": existing_areas})
        )
    )
    first_run_rows = collect_rows(warehouse.tables().read(DIM_AREA))
    assert {tuple(row.values()) for row in existing_areas} < {*first_run_rows}
    assert len({row[0] for row in first_run_rows}) == len(first_run_rows) == 10
    assert_same_rows(initialize(warehouse).tables().read(DIM_AREA), first_run_rows)


def test_new_tables_match_reference_schemas(spark, warehouse, typical):
    for table in STAR_SCHEMA:
        assert (
            warehouse.tables().read(table).dtypes
            == spark.read.parquet(f"{typical}/{table.name}.parquet").dtypes
        )


def test_import_copies_data_without_referencing_source_files(spark, bare, awkward):
    import_tables(bare, Tables(spark, awkward))
    imported_df = bare.tables().read(FACT_TRUNK)
    assert not any(awkward in path for path in imported_df.inputFiles())
    assert_same_rows(imported_df, collect_rows(Tables(spark, awkward).read(FACT_TRUNK)))


def test_scratch_folder_is_removed_on_context_exit(spark):
    with scratch_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
    assert not Path(folder.removeprefix("file:")).exists()


def test_counts_constraint_violations(spark, awkward, tmp_path):
    snapshot = samples.make_edge_case_tables()["source_snapshot"][0]
    reading = {
        "market_ts_jst": from_epoch_day(0),
        "snapshot_id": 1,
        "asset_id": 1,
        "area_id": 1,
        "fetched_at": samples.BASE_FETCH_TIME,
    }
    tables = {
        "source_snapshot": [
            snapshot,
            snapshot
            | {"raw_relpath": "other", "run_mode": "weekly", "raw_size_bytes": -1},
        ],
        "fact_trunk": [reading, reading | {"flow_mw": 1.0}, reading | {"flow_mw": 2.0}],
    }
    expected = [
        ("source_snapshot", "check", "run_mode", 1),
        ("source_snapshot", "check", "raw_size_bytes", 1),
        ("source_snapshot", "unique", "snapshot_id", 1),
        ("fact_trunk", "not_null", "flow_mw", 1),
        ("fact_trunk", "unique", "market_ts_jst,asset_id", 2),
    ]
    assert_same_rows(
        stored_constraints(spark, samples.write_tables(tmp_path, tables)).filter(
            "n_violations > 0"
        ),
        expected,
    )
    assert stored_constraints(spark, awkward).filter("n_violations > 0").isEmpty()
