"""Sample files and tables for the tests. All names, values and corruptions are synthetic."""

import csv
import io
import os
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import FEED_SPECS, SPOT_AREAS
from wattmill import schema

SAMPLE_DATE = date(2024, 3, 31)
BASE_FETCH_TIME = datetime(2024, 4, 1, 12, tzinfo=UTC)
AREA_ROWS = [
    {
        "area_id": 20 - n,
        "area_code": f"{n:02d}",
        "area_name": name,
        "display_order": n,
        "is_market_area": n < 10,
    }
    for n, name in enumerate([*SPOT_AREAS, "沖縄"], 1)
]
TOKYO_ID = 17

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}

# Synthetic cell values and names that a naive parser mishandles.
EDGE_CASE_CELLS = [
    *(
        "",
        "-",
        "－",
        " ",
        " - ",
        "abc",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1_0",
        "１２",
        "1e999",
        "1e2",
        "-0",
        ".5",
        "5.",
    ),
    *(
        "+7",
        "1,234.5",
        " 1 2\u3000",
        "-3.9",
        "500",
        "500.01",
        "32767.9",
        "32768",
        "-32768.9",
        "9e9",
        "49",
        "0",
        "12345",
    ),
    *(
        "24:00",
        "24:30",
        "0:30",
        " 01:00[kWh] ",
        "00:15",
        "2024/2/30",
        "2024-3-31",
        " 2024/03/31",
        "2024/03-31",
    ),
    *(
        "0000/01/01",
        "2024/4/1\u30009:5",
        "2024/04/01 24:00",
        "2024/04/01 09:00:00",
        "東京 ",
        "沖縄",
        'a"b',
        "a,b\r\nc",
    ),
    "12\n",
]
EDGE_CASE_NAMES = [
    "1号機",
    'The "North", unit',
    " padded ",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "back\\slash\\",
    "",
    "#1",
]


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table to a folder of plain Parquet files. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (*schema.STAR_SCHEMA, schema.INTERTIE_ENDS, schema.RAW_FILES):
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def write_rows(path: Path, table: schema.Table, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def make_feed_records(
    source: str,
    day: date = SAMPLE_DATE,
    value: float = 10,
    name: str = "甲",
    area: str = "東京",
    fuel="水力",
) -> list[list]:
    """Return the header and records of a valid file covering the last three time slots of the day."""
    spec = FEED_SPECS[source]
    date_text = day.strftime("%Y/%m/%d")
    labels = ["23:00", "23:30", "24:00"]
    measures = [
        str(value + index) for index in range(len(spec.numbers) + len(spec.others))
    ]
    slot_values = [str(value + index) for index in range(3)]
    if source == "trunk":
        return [
            spec.expected + labels,
            [date_text, area, "275kV", name, "北→南", *slot_values],
        ]
    if source == "generation":
        record = [
            date_text,
            "007",
            area,
            f"{name}発電所",
            name,
            fuel,
            "33",
            "2024/4/1 3:00",
            *slot_values,
        ]
        return [spec.expected + [f"{label}[kWh]" for label in labels], record]
    times = {"reserve": labels, "intertie": ["23:45", "23:50", "23:55"]}.get(
        source, ["46", "47", "48"]
    )
    key_cells = {"reserve": [area], "intertie": [name]}.get(source, [])
    return [
        spec.expected,
        *([date_text, time, *key_cells, *measures] for time in times),
    ]


def to_csv_text(
    records: list[list], line_terminator: str = "\r\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue()


def make_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_file_body(source: str, text: str, encoding: str = "cp932") -> bytes:
    """Encode text in the feed's file format. Reserve text gets a banner line and becomes the second member of a ZIP."""
    if source != "reserve":
        return text.encode(encoding, "replace")
    return make_zip(
        {
            "lines.csv": b"other",
            "blocks.csv": f'"02:30" UPDATE\r\n{text}'.encode(encoding, "replace"),
        }
    )


def make_raw_file_row(
    file_id: int,
    source: str,
    content: bytes | list[list] | None = None,
    hours: int = 0,
    **columns,
) -> dict:
    """Build a ``raw_files`` row fetched ``hours`` after ``BASE_FETCH_TIME``. The body defaults to a valid file."""
    day = columns.get("biz_date", SAMPLE_DATE)
    body = (
        content
        if isinstance(content, bytes)
        else make_file_body(
            source, to_csv_text(content or make_feed_records(source, day))
        )
    )
    return {
        "file_id": file_id,
        "source_name": source,
        "biz_date": day,
        "run_mode": "daily",
        "raw_relpath": f"{source}/{day}/{source}.csv",
        "fetched_at": BASE_FETCH_TIME + timedelta(hours=hours),
        "http_status": 200,
        "content_type": None,
        "metadata": {},
        "body": body,
    } | columns


def write_landing_file(folder: Path, row: dict) -> None:
    """Write a download to a landing folder and set its modification time to the fetch time."""
    path = folder / row["raw_relpath"]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(row["body"])
    os.utime(path, (row["fetched_at"].timestamp(),) * 2)


def make_edge_case_downloads(seed: int = 5, files_per_feed: int = 70) -> list[dict]:
    """Generate downloads for all feeds with random corruption, corrections, duplicates and tied fetch times."""
    rng, rows = random.Random(seed), []
    days = [
        date(2024, 3, 10),
        date(2024, 3, 14),
        SAMPLE_DATE,
        SAMPLE_DATE,
        date(2024, 4, 10),
        date(2024, 4, 20),
    ]
    for source in [*FEED_SPECS, "intertie_plan"] * files_per_feed:
        feed = source.removesuffix("_plan")
        day = rng.choice(days)
        record_args = (
            rng.choice([10, 10, 11.5]),
            rng.choice(["甲", "乙", "丙,\n"]),
            rng.choice(["東京", "九州"]),
            rng.choice(["", "水力", "風力"]),
        )
        columns = {
            "biz_date": day,
            "run_mode": rng.choice(["now", "daily", "backfill"]),
            "http_status": rng.choice([200, None]),
            "metadata": {
                key: rng.choice(["a", "b", None])
                for key in rng.sample(["x", "x=", "y", "biz_date"], rng.randrange(3))
            },
        }
        body = _make_corrupted_body(
            rng, feed, make_feed_records(feed, day, *record_args)
        )
        rows.append(
            make_raw_file_row(
                rng.randrange(-(10**12), 10**12),
                source,
                body,
                rng.choice([-900, -1, 0, 0, 1, 252, 253]),
                **columns,
            )
        )
    rows.append(make_raw_file_row(1, "", b"?", raw_relpath="no folder"))
    rows.append(make_raw_file_row(2, "spot", b"", biz_date=date(2024, 2, 12)))
    rows.append(
        make_raw_file_row(
            3, "spot", make_feed_records("spot"), biz_date=date(2024, 2, 13)
        )
    )
    rows.append(
        make_raw_file_row(
            4, "reserve", make_zip({"a.csv": b"nothing"}), biz_date=date(2024, 2, 14)
        )
    )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate tables with orphaned and negative IDs, misaligned times, long gaps, ties, zeros and edge-case names."""
    rng = random.Random(seed)
    downloads = make_edge_case_downloads(seed)
    area_ids = [TOKYO_ID, 18, 19, 11, 12, 99]
    endpoints = [
        (17, 18),
        (18, 17),
        (18, 19),
        (19, 17),
        (11, 12),
        (12, 19),
        (11, 11),
        (None, 17),
        (99, 11),
    ]
    line_names = ["ヴァルダ連系線", "甲", *EDGE_CASE_NAMES]
    assets = [
        _make_asset_row(n, "intertie", line_names[n], from_area_id=a, to_area_id=b)
        for n, (a, b) in enumerate(endpoints)
    ]
    assets += [
        _make_asset_row(
            20 + n, "trunk_line", f"t{n % 7}{n}", voltage_kv="275kV" if n > 1 else None
        )
        for n in range(14)
    ]
    assets += [
        _make_asset_row(
            34,
            "trunk_line",
            "東京|275kV|甲",
            area_id=99,
            updated_at=BASE_FETCH_TIME + timedelta(30),
        )
    ]
    for n, name in enumerate([*EDGE_CASE_NAMES, "007|甲"]):
        metadata = [
            {"plant_code": "007"},
            {"plant_code": "7"},
            {"plant_code": "007"},
            {"plant_code": None},
            {},
        ][n % 5]
        assets.append(
            _make_asset_row(
                -1 - n,
                "generation_unit",
                name,
                source_type=[None, "水力", "", "unknown"][n % 4],
                metadata=metadata,
            )
        )

    def make_fact_rows(
        table: schema.Fact, series_keys: list[dict], value_choices: list[float]
    ) -> list[dict]:
        return [
            row
            for key in series_keys
            for row in _make_time_series_rows(rng, table, key, value_choices, area_ids)
        ]

    tables = {
        "raw_files": downloads,
        "dim_area": AREA_ROWS,
        "dim_market": [
            {"market_id": n, "market_code": code, "market_name": code}
            for n, code in enumerate(["spot", "other"])
        ],
        "dim_asset": assets,
        "intertie_ends": [
            {"line_name": "乙", "from_area": "東京", "to_area": "Atlantis"}
        ],
        "source_snapshot": _make_snapshot_rows(rng, downloads),
        "fact_spot": make_fact_rows(
            schema.FACT_SPOT,
            [{"market_id": m, "area_id": a} for m in (0, 1, 7) for a in area_ids],
            [0.0, -0.0, 20, 30, 41.5],
        ),
        "fact_intraday": make_fact_rows(
            schema.FACT_INTRADAY, [{"market_id": m} for m in (0, 1, 7)], [0, 20, 30]
        ),
        "fact_reserve": make_fact_rows(
            schema.FACT_RESERVE, [{"area_id": a} for a in area_ids], [0, 7.5, 8, 100]
        ),
        "fact_intertie": make_fact_rows(
            schema.FACT_INTERTIE,
            [{"asset_id": n} for n in (*range(9), 20, 77)],
            [0, 25.25, -40, 60],
        ),
        "fact_trunk": make_fact_rows(
            schema.FACT_TRUNK,
            [{"asset_id": n} for n in (*range(20, 35), 77)],
            [0, 5, -5, 6, 900],
        ),
        "fact_generation": make_fact_rows(
            schema.FACT_GENERATION,
            [{"asset_id": n} for n in (*range(-10, 0), 77)],
            [0, 0, 250, 1e7, -3],
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _make_corrupted_body(rng: random.Random, feed: str, records: list[list]) -> bytes:
    """Serialize records to a file body, often corrupting a cell, a header, the quoting or the bytes at random."""
    header = records[0]
    last_record = records[-1]
    corruption_type = rng.randrange(30)
    if corruption_type < 12:
        rng.choice(records[1:])[rng.randrange(len(header))] = rng.choice(
            EDGE_CASE_CELLS
        )
    elif corruption_type == 12:
        header[rng.randrange(len(header))] = rng.choice(
            ["備考", header[0], "", "25:00", "25:00[kWh]"]
        )
    elif corruption_type == 13:
        records.append([*last_record[:-1], rng.choice([last_record[-1], "-0", ""])])
    elif corruption_type == 14:
        del records[rng.randrange(1, len(records))]
    elif corruption_type == 15:
        records[-1] = rng.choice([last_record[:-1], [*last_record, ""]])
    elif corruption_type == 16:
        records[0] = [
            f"\u3000{name} ".replace("(", "（").replace("2", "２") for name in header
        ]
    if corruption_type != 15 and rng.random() < 0.3:
        column_order = rng.sample(range(len(header)), len(header))
        records = [[record[index] for index in column_order] for record in records]
    text = to_csv_text(
        records,
        rng.choice(["\n", "\r\n", "\r\n\n"]),
        rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    if corruption_type in (17, 18):
        offset = rng.randrange(len(text) // 2, len(text))
        text = text[:offset] + rng.choice(['"', '"x"', "\r", ',"']) + text[offset:]
    detects_encoding = feed in ("reserve", "generation")
    body = make_file_body(
        feed,
        text,
        (
            rng.choice(["utf-8", "utf-8-sig", "cp932", "euc_jp"])
            if detects_encoding
            else "cp932"
        ),
    )
    if corruption_type == 19:
        return body[: rng.randrange(len(body))]
    return (
        body.replace("甲".encode("cp932"), b"\x81 ")
        if corruption_type == 20 and feed != "reserve"
        else body
    )


def _make_asset_row(asset_id: int, asset_type: str, code: str, **columns) -> dict:
    identity = {
        "asset_id": asset_id,
        "asset_type": asset_type,
        "asset_code": code,
        "asset_name": code[:12],
    }
    return (
        identity
        | {"metadata": {}, "created_at": BASE_FETCH_TIME, "updated_at": BASE_FETCH_TIME}
        | columns
    )


def _make_snapshot_rows(rng: random.Random, downloads: list[dict]) -> list[dict]:
    versions = {}
    for row in rng.sample(downloads, 60):
        path = rng.choice([row["raw_relpath"]] * 5 + ["gone"])
        digest = sha256(row["body"] + rng.choice([b"", b"", b"!"])).hexdigest()
        versions[row["source_name"], row["biz_date"], path, digest] = row
    string_columns = (
        "source_domain",
        "page_url",
        "fetch_mode",
        "file_format",
        "raw_filename",
        "text_encoding",
    )
    return [
        row
        | dict.fromkeys(string_columns, "stored")
        | {
            "snapshot_id": n,
            "raw_relpath": path,
            "raw_sha256": digest,
            "raw_size_bytes": 1,
            "metadata": {"x": "old", "z": None},
        }
        | {
            "expected_columns": [],
            "observed_columns": rng.choice([[], ["b", None, "a"]]),
            "schema_signature": rng.choice("st"),
        }
        | {
            "fetched_at": BASE_FETCH_TIME + timedelta(hours=rng.randrange(2)),
            "created_at": BASE_FETCH_TIME,
        }
        for n, ((_, _, path, digest), row) in enumerate(versions.items())
    ]


def _make_time_series_rows(
    rng: random.Random,
    table: schema.Fact,
    series_key: dict,
    value_choices: list[float],
    area_ids: list[int],
) -> list[dict]:
    """Generate bursts of readings around a DST transition, a week boundary and the fiscal year end."""
    step, rows, values = timedelta(minutes=table.step_minutes), [], {}
    for start in (
        datetime(2024, 3, 10),
        datetime(2024, 3, 13, 20),
        datetime(2024, 3, 31, 20),
    ):
        is_regular = rng.random() < 0.5
        change_rate = rng.choice([0.02, 0.1, 0.5])
        for index in range(rng.choice([0, 1, 60, 90, 90])):
            if not values or rng.random() < change_rate:
                values = {
                    name: float(rng.choice(value_choices))
                    for name, data_type in table.columns.items()
                    if data_type == "double"
                }
                values |= {
                    "area_id": rng.choice([TOKYO_ID, *area_ids]),
                    "block_no": rng.randrange(2),
                    "contract_count": 2**31 - 1,
                }
                values |= {
                    "daily_total_kwh": rng.choice([None, 0.0, 12_000.5]),
                    "updated_at_jst": rng.choice([None, start]),
                }
            offsets = (
                [0]
                if is_regular
                else rng.choice([[0]] * 20 + [[], [0, 60.25], [0.000001]])
            )
            lineage = {
                "snapshot_id": rng.choice([1, 2, 3, 5, 8, 13, 900, 901]),
                "fetched_at": BASE_FETCH_TIME,
            }
            rows += [
                values
                | series_key
                | lineage
                | {schema.TS_COLUMN: start + index * step + timedelta(seconds=s)}
                for s in offsets
            ]
    return rows
