"""Test the reports on landed files against the brute-force reference implementation."""

import hashlib
from collections import Counter
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest

from tests import brute_force as model
from tests.helpers import assert_same_rows
from wattmill.reports import file_quality, landing, lineage
from wattmill.trials import loads

REJECTION_REASONS = {
    "unreadable",
    "drift",
    "malformed",
    "no_rows",
    "bad_time",
    "duplicate_key",
    "null_value",
    "out_of_range",
    "time_gap",
    "unknown_area",
    "constraint",
}


def test_edge_case_files_cover_all_rejection_reasons(awkward):
    assert {file.verdict for file in model.files(awkward)} == {*REJECTION_REASONS, None}


def test_dry_run(spark, location):
    expected = [
        (
            f.file_id,
            f.source_name,
            f.biz_date,
            f.fault or "valid",
            len(f.rows or ()) or None,
            None if f.fault else f.signature,
        )
        for f in model.files(location)
    ]
    assert_same_rows(loads.ingest_dry_run(spark, location), expected)


def test_quality_gate(spark, location):
    expected = [
        (f.file_id, f.source_name, f.biz_date, f.raw_relpath, f.verdict or "accepted")
        for f in model.files(location)
    ]
    assert_same_rows(file_quality.quality_gate(spark, location), expected)


def test_unreadable_times(spark, location):
    expected = []
    for file in (file for file in model.files(location) if file.fault == "bad_time"):
        spec, is_annual = model.FEED_SPECS[file.source_name], file.source_name in (
            "spot",
            "intraday",
        )
        cells = [
            (None, "label", header) for header in model.get_slot_headers(file, spec)
        ]
        for record_no, record in enumerate(file.records, 1):
            if not is_annual or record[spec.date] == file.biz_date.strftime("%Y/%m/%d"):
                cells.append((record_no, "date", record[spec.date]))
                cells += (
                    [(record_no, "code" if is_annual else "label", record[spec.time])]
                    if spec.time
                    else []
                )
        parsers = {
            "date": model.midnight,
            "code": model.code_minutes,
            "label": model.label_minutes,
        }
        expected += [
            (file.file_id, file.source_name, *cell)
            for cell in cells
            if parsers[cell[1]](cell[2]) is None
        ]
    assert_same_rows(file_quality.unreadable_times(spark, location), expected)


def test_decode_payloads(spark, location):
    def summarize_text(text):
        return (
            (True, None, None)
            if "\N{REPLACEMENT CHARACTER}" in text
            else (
                False,
                len(text),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )

    decoded_files = [
        file for file in model.files(location) if file.body and file.text is not None
    ]
    expected = [
        (file.file_id, file.source_name, file.encoding, *summarize_text(file.text))
        for file in decoded_files
    ]
    assert_same_rows(landing.decode_payloads(spark, location), expected)


def test_zip_member_scan(spark, location):
    def get_status(file):
        return (
            "broken"
            if file.n_members is None
            else "found" if file.member_no else "no_match"
        )

    archives = [file for file in model.files(location) if file.source_name == "reserve"]
    expected = [
        (
            f.file_id,
            get_status(f),
            f.n_members,
            f.member_no,
            f.zip_member,
            f.update_line,
        )
        for f in archives
    ]
    assert_same_rows(landing.zip_member_scan(spark, location), expected)


def test_csv_scan(spark, location):
    expected = []
    for file in model.files(location):
        for column_no, header in enumerate(
            file.headers if file.records is not None else [], 1
        ):
            values = [
                record[header] for record in file.records if record[header] is not None
            ]
            counts = (
                len(file.records),
                len(file.records) - len(values),
                sum(map(len, values)),
            )
            expected.append(
                (
                    file.file_id,
                    header,
                    column_no,
                    *counts,
                    min(values, default=None),
                    max(values, default=None),
                )
            )
    assert_same_rows(landing.csv_scan(spark, location), expected)


def test_normalize_feeds(spark, location):
    expected = [
        (
            file.file_id,
            file.source_name,
            row["record_no"],
            row["series"],
            row["market_ts_jst"],
            row["main_value"],
        )
        for file in model.get_parsed_files(location)
        for row in file.rows
    ]
    assert_same_rows(landing.normalize_feeds(spark, location), expected)


def test_missing_deliveries(spark, location):
    files_by_source_date = model.group_by_key(
        model.files(location), lambda file: (file.source_name, file.biz_date)
    )
    snapshot_counts = Counter(
        (row["source_name"], row["biz_date"])
        for row in model.table(location, "source_snapshot")
    )
    expected = []
    for source in model.FEED_SPECS:
        for day in (date(2024, 2, 12) + timedelta(n) for n in range(77)):
            files = files_by_source_date[source, day]
            n_accepted = sum(not file.verdict for file in files)
            states = {
                "ready": n_accepted,
                "loaded": snapshot_counts[source, day],
                "no_file": not files,
                "empty_file": not any(file.body for file in files),
                "no_rows": all(file.fault == "no_rows" for file in files if file.body),
                "rejected": True,
            }
            fiscal_year = (
                day.year - (day.month < 4) if source in ("spot", "intraday") else None
            )
            expected.append(
                (
                    source,
                    day,
                    fiscal_year,
                    snapshot_counts[source, day],
                    len(files),
                    n_accepted,
                    next(filter(states.get, states)),
                )
            )
    assert_same_rows(landing.missing_deliveries(spark, location), expected)


def test_missing_deliveries_rejects_reversed_date_range(spark, empty):
    with pytest.raises(ValueError, match="before it starts"):
        landing.missing_deliveries(spark, empty, date(2024, 3, 2), date(2024, 3, 1))


def test_schema_drift(spark, location):
    expected = []
    for file in (file for file in model.files(location) if file.fault != "unreadable"):
        spec = model.FEED_SPECS[file.source_name]
        missing = ",".join(sorted({*spec.expected} - {*file.headers}))
        unexpected = ",".join(
            sorted(
                {*file.headers} - {*spec.expected, *model.get_slot_headers(file, spec)}
            )
        )
        header_details = (
            (None, None)
            if "\N{REPLACEMENT CHARACTER}" in "".join(file.headers)
            else (unexpected, file.signature)
        )
        expected.append(
            (
                file.file_id,
                file.source_name,
                file.fault == "drift",
                missing,
                *header_details,
            )
        )
    assert_same_rows(file_quality.schema_drift(spark, location), expected)


def test_duplicate_keys(spark, location):
    expected = [
        (
            file.file_id,
            file.source_name,
            *key,
            len(rows),
            len({row["main_value"] for row in rows}),
        )
        for file in model.get_parsed_files(location)
        for key, rows in model.group_by_key(
            file.rows, lambda row: (row["market_ts_jst"], row["series"])
        ).items()
        if len(rows) > 1
    ]
    assert_same_rows(file_quality.duplicate_keys(spark, location), expected)


def test_null_check(spark, location):
    expected = [
        (file.file_id, file.source_name, name, n_null, len(file.rows))
        for file in model.get_parsed_files(location)
        for name in model.FEED_SPECS[file.source_name].required
        if (n_null := sum(row[name] is None for row in file.rows))
    ]
    assert_same_rows(file_quality.null_check(spark, location), expected)


def test_range_check(spark, location):
    expected = []
    for file in model.get_parsed_files(location):
        for name, (low, high) in model.FEED_SPECS[file.source_name].bounds.items():
            if out_of_range := [
                row[name]
                for row in file.rows
                if row[name] is not None and not low <= row[name] <= high
            ]:
                n_below = sum(value < low for value in out_of_range)
                expected.append(
                    (
                        file.file_id,
                        file.source_name,
                        name,
                        n_below,
                        len(out_of_range) - n_below,
                        min(out_of_range),
                        max(out_of_range),
                    )
                )
    assert_same_rows(file_quality.range_check(spark, location), expected)


def test_time_gaps(spark, location):
    expected = [
        (
            file.file_id,
            file.source_name,
            previous_ts,
            next_ts,
            (next_ts - previous_ts) // timedelta(minutes=1),
        )
        for file in model.get_parsed_files(location)
        for previous_ts, next_ts in pairwise(
            sorted({row["market_ts_jst"] for row in file.rows})
        )
        if next_ts - previous_ts != model.FEED_SPECS[file.source_name].step
    ]
    assert_same_rows(file_quality.time_gaps(spark, location), expected)


def test_table_constraints(spark, location):
    areas = set(model.read_lookup(location, "dim_area", "area_name", "area_id"))
    expected = [
        (file.file_id, file.source_name, *violation, count)
        for file in model.files(location)
        if not file.fault
        for violation, count in Counter(
            model.find_constraint_violations(file, file.source_name, areas)
        ).items()
    ]
    assert_same_rows(file_quality.table_constraints(spark, location), expected)


def test_unparsable_cells(spark, location):
    parse_failures = [
        (file.source_name, *cell, file.file_id)
        for file in model.get_parsed_files(location)
        for cell in file.lost
    ]
    expected = [
        (*key, len(cells), len({*cells}))
        for key, cells in model.group_by_key(
            parse_failures, lambda cell: cell[:3]
        ).items()
    ]
    assert_same_rows(file_quality.unparsable_cells(spark, location), expected)


def test_correction_history(spark, location):
    latest_by_key = {}
    revision_counts = Counter()
    expected = []
    for file in model.accepted(location):
        for row in file.rows:
            key = file.source_name, row["series"], row["market_ts_jst"]
            previous_id, previous_value = latest_by_key.get(
                key, (None, row["main_value"])
            )
            if previous_value != row["main_value"]:
                revision_counts[key] += 1
                expected.append(
                    (
                        *key,
                        revision_counts[key],
                        previous_id,
                        file.file_id,
                        file.fetched_at,
                        previous_value,
                        row["main_value"],
                    )
                )
            latest_by_key[key] = file.file_id, row["main_value"]
    assert_same_rows(lineage.correction_history(spark, location), expected)


def test_merge_preview(spark, location):
    stored_facts = {
        source: model.read_stored_facts(location, source) for source in model.FEED_SPECS
    }

    def get_merge_outcome(file, row):
        existing_row = stored_facts[file.source_name].get(
            (row["series"], row["market_ts_jst"])
        )
        if not existing_row or existing_row["fetched_at"] > file.fetched_at:
            return "stale" if existing_row else "new"
        return (
            "same"
            if existing_row[model.FEED_SPECS[file.source_name].main]
            == row["main_value"]
            else "changed"
        )

    expected = []
    for file in model.accepted(location):
        outcome_counts = Counter(get_merge_outcome(file, row) for row in file.rows)
        expected.append(
            (
                file.file_id,
                file.source_name,
                *(outcome_counts[name] for name in ("new", "stale", "changed", "same")),
            )
        )
    assert_same_rows(lineage.merge_preview(spark, location), expected)


def test_unit_attribute_history(spark, location):
    observations = [
        (
            code,
            (rows[0]["plant_name"], rows[0]["area_name"], rows[0]["source_type"]),
            file.fetched_at,
        )
        for file in model.accepted(location)
        if file.source_name == "generation"
        for code, rows in model.group_by_key(
            file.rows, lambda row: row["series"]
        ).items()
    ]
    expected = []
    for code, history in model.group_by_key(observations, lambda item: item[0]).items():
        versions = [
            (attributes, [item[2] for item in group])
            for attributes, group in groupby(history, lambda item: item[1])
        ]
        end_times = [*(times[0] for _, times in versions[1:]), None]
        expected += [
            (code, n + 1, *attributes, times[0], end_times[n], len(times))
            for n, (attributes, times) in enumerate(versions)
        ]
    assert_same_rows(lineage.unit_attribute_history(spark, location), expected)
