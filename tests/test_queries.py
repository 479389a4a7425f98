"""Tests for feed query arguments, partition pruning and exports."""

import csv
import json
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import input_file_name, lit, udf

from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from wattmill import queries
from wattmill.cli import FEED_QUERIES
from wattmill.plans.setup import import_tables
from wattmill.schema import TS_COLUMN
from wattmill.sources import exports
from wattmill.sources.tables import Tables
from wattmill.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def plain(spark, awkward):
    return Tables(spark, awkward)


@pytest.fixture(scope="module")
def chunked(spark, plain, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("chunked")))
    import_tables(warehouse, plain)
    return warehouse.tables()


@pytest.mark.parametrize("limit", [0, -1, 5_001])
def test_rejects_out_of_range_limit(plain, limit):
    with pytest.raises(ValueError, match="limit"):
        queries.spot(plain, limit=limit)


@pytest.mark.parametrize("feed", FEED_QUERIES)
@pytest.mark.parametrize(
    "arguments",
    [
        {"limit": 3},
        {"limit": 400, "to_ts": "2024-04-01"},
        {"from_ts": "2024-03-10 02:30"},
    ],
)
def test_partitioning_does_not_change_query_results(plain, chunked, feed, arguments):
    query = FEED_QUERIES[feed]
    assert_same_rows(
        query(chunked, **arguments),
        collect_rows(query(plain, **arguments)),
        ordered=True,
    )


def test_latest_row_query_reads_only_latest_partition(chunked):
    latest_df = queries.trunk_flow(chunked, limit=1)
    partition_filter = re.search(
        r"PartitionFilters: \[[^]]*>= ([\d-]+)", get_executed_plan(latest_df)
    )
    assert partition_filter[1] == str(collect_rows(latest_df)[0][0].date())


def test_time_range_bounds_are_inclusive(spark, typical):
    df = queries.reserve_ratio(
        Tables(spark, typical), "2024-03-10 02:00", "2024-03-10 02:30", area="沖縄"
    )
    assert collect_rows(df.select(TS_COLUMN)) == [
        (datetime(2024, 3, 10, 2, 30),),
        (datetime(2024, 3, 10, 2),),
    ]


def test_asset_filter_matches_name_or_code(spark, typical):
    def get_asset_codes(asset):
        df = queries.generation_unit(Tables(spark, typical), asset=asset, limit=None)
        return {code for (code,) in collect_rows(df.select("asset_code").distinct())}

    assert (
        get_asset_codes("0000001|1号機") == {"0000001|1号機"} < get_asset_codes("1号機")
    )
    assert not get_asset_codes("1号")


def test_csv_export_is_readable_by_standard_parser(plain, tmp_path):
    df = queries.generation_unit(plain, limit=None)
    exports.export(df, str(tmp_path / "out"), "csv")
    records = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        assert header == df.columns
        records += [
            (datetime.fromisoformat(row[0]), row[4], row[5], float(row[6]))
            for row in rows
        ]
    assert_same_rows(
        df.select(TS_COLUMN, "asset_name", "source_type", "generation_kwh").fillna(""),
        records,
    )


def test_json_export_is_readable_by_standard_parser(plain, tmp_path):
    df = queries.intertie_flow(plain, limit=None)
    exports.export(df, str(tmp_path / "out"))
    records = [
        json.loads(line)
        for path in (tmp_path / "out").glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert {tuple(record) for record in records} == {tuple(df.columns)}
    assert_same_rows(
        [record.values() for record in records],
        [(ts.isoformat(), *rest) for ts, *rest in collect_rows(df)],
    )


@pytest.mark.parametrize("file_format", exports.FORMATS)
def test_empty_result_exports_empty_output(plain, tmp_path, file_format):
    exports.export(
        queries.spot(plain, area="Atlantis"), str(tmp_path / "out"), file_format
    )
    assert not any(path.read_bytes() for path in (tmp_path / "out").glob("part-*"))


def test_export_fails_if_output_path_exists(plain, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        exports.export(queries.spot(plain), str(tmp_path))


def test_export_evaluates_query_once(spark, tmp_path):
    evaluations = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda x: evaluations.add(1) or x % 3, "int")
    exports.write_csv(
        spark.range(20).groupBy(counting_udf("id").alias("remainder")).count(),
        str(tmp_path / "out"),
    )
    assert evaluations.value == 20


def test_large_partition_is_exported_as_multiple_csv_files(spark, tmp_path):
    source_df = spark.range(600_000, numPartitions=1).withColumn(
        "name", lit("two\nlines")
    )
    exports.write_csv(source_df, str(tmp_path / "out"))
    exported_df = exports.read_csv(spark, str(tmp_path / "out"), source_df.schema)
    rows_per_file_df = (
        exported_df.withColumn("file", input_file_name()).groupBy("file").count()
    )
    assert_same_rows(
        rows_per_file_df.select("count"), [(250_000,), (250_000,), (100_000,)]
    )
    assert source_df.exceptAll(exported_df).isEmpty()
