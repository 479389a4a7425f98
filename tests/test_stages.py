"""Each ingestion stage, run in isolation, matches the brute-force reference model."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests import brute_force as model
from tests.helpers import assert_same_rows, collect_rows
from wattmill.reports import landing, spellings, stages

NORMALIZERS = {
    "spot": stages.normalize_spot,
    "intraday": stages.normalize_intraday,
    "reserve": stages.normalize_reserve,
    "intertie": stages.normalize_intertie,
    "trunk": stages.normalize_trunk,
    "generation": stages.normalize_generation,
}


def get_intertie_endpoints(location, line_name):
    matches = [
        row
        for row in model.table(location, "intertie_ends")
        if row["line_name"] == line_name
    ]
    return {
        endpoint: matches[0][endpoint] if matches else None
        for endpoint in ("from_area", "to_area")
    }


def get_expected_rows(location, *sources):
    return [
        row | vars(file)
        for file in model.get_parsed_files(location)
        if file.source_name in sources
        for row in file.rows
    ]


@pytest.mark.parametrize("source", NORMALIZERS)
def test_normalized_rows_include_all_fields(spark, awkward, source):
    result_df = NORMALIZERS[source](spark, awkward)
    spec = model.FEED_SPECS[source]
    assert {spec.main, *spec.texts.values(), *spec.numbers.values()} <= {
        *result_df.columns
    }
    rows = [
        row | get_intertie_endpoints(awkward, row["series"])
        for row in get_expected_rows(awkward, source)
    ]
    assert_same_rows(
        result_df, [[row[name] for name in result_df.columns] for row in rows]
    )


def test_csv_scan_maps_columns_by_header(spark, awkward, tmp_path):
    landing.csv_scan(spark, awkward, str(tmp_path))
    for source, spec in model.FEED_SPECS.items():
        expected = [
            (
                file.file_id,
                record_no,
                {header: record[header] for header in file.headers},
            )
            for file in model.files(awkward)
            if file.source_name == source
            for record_no, record in enumerate(file.records or [], 1)
        ]
        actual = [
            (
                row["file_id"],
                row["record_no"],
                {h: row[h] for h in spec.expected} | dict(row.get("slots", [])),
            )
            for row in spark.read.parquet(str(tmp_path / source)).toArrow().to_pylist()
        ]
        assert_same_rows(actual, expected)


def test_file_banner_parses_update_timestamp(spark, typical):
    expected = [
        (
            f.file_id,
            f.biz_date,
            f.fetched_at,
            f.zip_member,
            f.update_line,
            datetime.strptime(f.update_line, "%Y/%m/%d %H:%M UPDATE"),
        )
        for f in model.files(typical)
        if f.zip_member
    ]
    assert_same_rows(stages.file_banner(spark, typical), expected)


def test_file_banner_returns_null_for_incomplete_timestamp(spark, awkward):
    assert {row[-2:] for row in collect_rows(stages.file_banner(spark, awkward))} == {
        ("02:30 UPDATE", None)
    }


def test_normalize_headers(spark, awkward):
    def classify_header(file, header):
        spec = model.FEED_SPECS[file.source_name]
        if header in spec.expected:
            return "declared"
        return "slot" if header in model.get_slot_headers(file, spec) else "unexpected"

    occurrences = [
        (f.source_name, h, classify_header(f, h), f.biz_date)
        for f in model.files(awkward)
        for h in set(f.headers or ())
    ]
    groups = model.group_by_key(occurrences, lambda item: item[:3])
    expected = [
        (*key[:2], len(items), min(items)[3], max(items)[3], key[2])
        for key, items in groups.items()
    ]
    assert_same_rows(stages.normalize_headers(spark, awkward), expected)


def test_business_date_filter(spark, typical):
    def count_matching_records(file):
        dates = [
            record[model.FEED_SPECS[file.source_name].date] for record in file.records
        ]
        return dates.count(file.biz_date.strftime("%Y/%m/%d"))

    annual_files = [
        f
        for f in model.files(typical)
        if f.source_name in ("spot", "intraday") and f.records is not None
    ]
    expected = [
        (
            file.file_id,
            file.source_name,
            file.biz_date,
            len(file.records),
            count_matching_records(file),
        )
        for file in annual_files
    ]
    assert_same_rows(stages.filter_business_date(spark, typical), expected)


def test_intertie_endpoint_lookup(spark, awkward):
    rows_by_line = model.group_by_key(
        get_expected_rows(awkward, "intertie"), lambda row: row["series"]
    )
    expected = [
        (
            name,
            len({row["file_id"] for row in rows}),
            *get_intertie_endpoints(awkward, name).values(),
        )
        for name, rows in rows_by_line.items()
        if name is not None
    ]
    assert_same_rows(stages.lookup_intertie_ends(spark, awkward), expected)


def test_area_lookup(spark, awkward):
    area_ids = model.read_lookup(awkward, "dim_area", "area_name", "area_id")
    rows = get_expected_rows(awkward, "reserve", "trunk", "generation")
    groups = model.group_by_key(
        rows, lambda row: (row["source_name"], row["area_name"])
    )
    expected = [
        (*key, area_ids.get(key[1]), len({row["file_id"] for row in rows}))
        for key, rows in groups.items()
    ]
    assert_same_rows(stages.resolve_area_keys(spark, awkward), expected)


def test_asset_versions_use_first_record_per_asset(spark, typical):
    expected = [
        (
            file.file_id,
            asset_type,
            code,
            first_row["asset_name"],
            first_row.get("voltage_kv"),
            first_row.get("source_type"),
        )
        for file in model.accepted(typical)
        if (asset_type := model.FEED_SPECS[file.source_name].asset_type)
        for code, (first_row, *_) in model.group_by_key(
            file.rows, lambda row: row["series"]
        ).items()
    ]
    versions_df = stages.derive_assets(spark, typical)
    assert_same_rows(
        versions_df.select(*versions_df.columns[:4], "voltage_kv", "source_type"),
        expected,
    )


def test_delivery_calendar(spark, awkward):
    deliveries = model.group_by_key(
        model.files(awkward), lambda file: (file.source_name, file.biz_date)
    )
    days = [date(2024, 2, 12) + timedelta(n) for n in range(77)]
    expected = [
        (source, day, file and file.file_id)
        for source in model.FEED_SPECS
        for day in days
        for file in deliveries[source, day] or [None]
    ]
    assert_same_rows(
        stages.delivery_calendar(spark, awkward).select(
            "source_name", "biz_date", "file_id"
        ),
        expected,
    )


def test_detects_new_schema_signatures(spark, typical):
    known_signatures = {
        (row["source_name"], row["schema_signature"])
        for row in model.table(typical, "source_snapshot")
    }
    signature_counts = Counter(
        (file.source_name, file.signature)
        for file in model.files(typical)
        if file.headers
    )
    assert_same_rows(
        stages.schema_signature(spark, typical),
        [(*k, n, k not in known_signatures) for k, n in signature_counts.items()],
    )


@pytest.mark.parametrize(
    ("report", "sources"),
    [
        (stages.unpivot_mapped, ["spot"]),
        (stages.unpivot_slots, ["trunk", "generation"]),
    ],
)
def test_unpivot_preserves_cell_lineage(spark, awkward, report, sources):
    expected = []
    for file in (
        file for file in model.get_parsed_files(awkward) if file.source_name in sources
    ):
        spec = model.FEED_SPECS[file.source_name]
        for record_no in {row["record_no"] for row in file.rows}:
            for header in model.get_slot_headers(file, spec) or spec.others:
                cell = file.records[record_no - 1][header]
                expected.append(
                    (
                        file.file_id,
                        file.source_name,
                        record_no,
                        header,
                        cell,
                        model.number(cell),
                    )
                )
    assert_same_rows(report(spark, awkward), expected)


def test_asset_codes(spark, awkward):
    rows = get_expected_rows(awkward, "intertie", "trunk", "generation")
    records = {
        (
            row["source_name"],
            row["series"],
            row["biz_date"],
            row["file_id"],
            row["record_no"],
        )
        for row in rows
    }
    records_by_asset = model.group_by_key(records, lambda record: record[:2])
    expected = [
        (*key, len(group), min(group)[2], max(group)[2])
        for key, group in records_by_asset.items()
    ]
    assert_same_rows(stages.asset_keys(spark, awkward), expected)


def test_counts_are_truncated_toward_zero(spark, typical):
    rows = [row for file in model.accepted(typical) for row in file.rows]
    value_counts = Counter(
        (name, row[name])
        for row in rows
        for name in ("contract_count", "block_no")
        if name in row
    )
    expected = [
        (name, value, int(value or 0), n_rows)
        for (name, value), n_rows in value_counts.items()
    ]
    assert_same_rows(stages.coerce_counts(spark, typical), expected)


def test_file_metadata(spark, awkward):
    readable_files = [file for file in model.files(awkward) if file.headers]
    expected = [
        (file.file_id, file.source_name, model.metadata_text(file.full_metadata))
        for file in readable_files
    ]
    assert_same_rows(stages.merge_metadata(spark, awkward), expected)


@pytest.mark.parametrize(
    ("report", "kind", "read"),
    [
        (spellings.clean_numerics, "numbers", model.number),
        (
            spellings.normalize_dates,
            "dates",
            lambda cell: model.midnight(cell) and model.midnight(cell).date(),
        ),
        (spellings.normalize_update_times, "update_times", model.update_time),
    ],
)
def test_counts_and_parses_distinct_raw_values(spark, awkward, report, kind, read):
    value_counts = Counter()
    for file in (file for file in model.files(awkward) if file.records):
        spec = model.FEED_SPECS[file.source_name]
        headers = {"dates": {spec.date}, "update_times": {"更新日時"} & {*file.headers}}
        headers["numbers"] = {*file.headers} - {
            spec.date,
            spec.time,
            "更新日時",
            *spec.texts,
        }
        value_counts.update(
            (file.source_name, record[h])
            for record in file.records
            for h in headers[kind]
            if record[h]
        )
    assert_same_rows(
        report(spark, awkward),
        [(*key, n_cells, read(key[1])) for key, n_cells in value_counts.items()],
    )


@pytest.mark.parametrize(
    ("report", "sources", "read"),
    [
        (spellings.timestamp_from_slot, ["spot", "intraday"], model.code_minutes),
        (
            spellings.timestamp_from_label,
            ["reserve", "intertie", "trunk", "generation"],
            model.label_minutes,
        ),
    ],
)
def test_counts_and_parses_distinct_date_time_pairs(
    spark, awkward, report, sources, read
):
    pair_counts = Counter()
    for file in (
        file
        for file in model.files(awkward)
        if file.records and file.source_name in sources
    ):
        spec = model.FEED_SPECS[file.source_name]
        for record in file.records:
            raw_times = model.get_slot_headers(file, spec) or [record[spec.time]]
            pair_counts.update(
                (file.source_name, record[spec.date], raw_time)
                for raw_time in raw_times
            )

    def parse_timestamp(raw_date, raw_time):
        start = model.midnight(raw_date)
        offset = read(raw_time)
        return None if None in (start, offset) else start + timedelta(minutes=offset)

    assert_same_rows(
        report(spark, awkward),
        [
            (*key, n_cells, parse_timestamp(*key[1:]))
            for key, n_cells in pair_counts.items()
        ],
    )
