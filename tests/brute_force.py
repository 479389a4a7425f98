"""A slow, plain model of reading, judging and merging files, one cell at a time.

It shares no code or declaration with the library, so the two can be checked against each other.
"""

import hashlib
import io
import math
import re
import unicodedata
import zipfile
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cache
from itertools import pairwise

import pyarrow.parquet as pq

SPOT_AREAS = ["北海道", "東北", "東京", "中部", "北陸", "関西", "中国", "四国", "九州"]


@dataclass
class Layout:
    """What the model knows about a feed."""

    date: str
    main: str
    required: list[str]
    bounds: dict[str, tuple[float, float]]
    time: str | None = None
    texts: dict[str, str] = field(default_factory=dict)
    numbers: dict[str, str] = field(default_factory=dict)
    others: list[str] = field(default_factory=list)
    ignored: list[str] = field(default_factory=list)
    slots: str | None = None
    code: list[str] = field(default_factory=list)
    asset_type: str | None = None
    step: timedelta = timedelta(minutes=30)

    @property
    def expected(self) -> list[str]:
        return [
            header
            for header in (
                self.date,
                self.time,
                *self.texts,
                *self.numbers,
                *self.others,
            )
            if header
        ]


FEED_SPECS = {
    "spot": Layout(
        date="受渡日",
        time="時刻コード",
        numbers={
            "システムプライス(円/kWh)": "system_price_jpy_per_kwh",
            "売り入札量(kWh)": "sell_bid_volume_kwh",
            "買い入札量(kWh)": "buy_bid_volume_kwh",
            "約定総量(kWh)": "contracted_volume_kwh",
            "売りブロック入札総量(kWh)": "sell_block_bid_volume_kwh",
            "売りブロック約定総量(kWh)": "sell_block_contract_volume_kwh",
            "買いブロック入札総量(kWh)": "buy_block_bid_volume_kwh",
            "買いブロック約定総量(kWh)": "buy_block_contract_volume_kwh",
        },
        others=[f"エリアプライス{area}(円/kWh)" for area in SPOT_AREAS],
        main="area_price_jpy_per_kwh",
        required=["area_name", "system_price_jpy_per_kwh"],
        bounds={
            "system_price_jpy_per_kwh": (-100, 500),
            "area_price_jpy_per_kwh": (-100, 500),
            "contracted_volume_kwh": (0, 1e9),
        },
    ),
    "intraday": Layout(
        date="年月日",
        time="時刻コード",
        numbers={
            "始値(円/kWh)": "open_price_jpy_per_kwh",
            "高値(円/kWh)": "high_price_jpy_per_kwh",
            "安値(円/kWh)": "low_price_jpy_per_kwh",
            "終値(円/kWh)": "close_price_jpy_per_kwh",
            "平均(円/kWh)": "average_price_jpy_per_kwh",
            "約定量合計(kWh)": "total_contracted_volume_kwh",
            "約定件数": "contract_count",
        },
        main="average_price_jpy_per_kwh",
        required=["average_price_jpy_per_kwh"],
        bounds={
            "average_price_jpy_per_kwh": (-100, 500),
            "total_contracted_volume_kwh": (0, 1e9),
            "contract_count": (0, 1e6),
        },
    ),
    "reserve": Layout(
        date="対象年月日",
        time="時刻",
        texts={"エリア名": "area_name"},
        numbers={
            "ブロックNo": "block_no",
            "広域ブロック需要(MW)": "block_demand_mw",
            "広域ブロック供給力(MW)": "block_supply_mw",
            "広域ブロック予備力(MW)": "block_reserve_mw",
            "広域予備率(%)": "block_reserve_rate_pct",
            "広域使用率(%)": "block_usage_rate_pct",
            "エリア需要(MW)": "area_demand_mw",
            "エリア供給力(MW)": "area_supply_mw",
            "エリア予備力(MW)": "area_reserve_mw",
        },
        main="area_reserve_mw",
        required=["area_name", "block_reserve_rate_pct"],
        bounds={
            "area_reserve_mw": (-50_000, 100_000),
            "block_reserve_rate_pct": (-100, 1_000),
        },
    ),
    "intertie": Layout(
        date="対象日付",
        time="対象時刻",
        texts={"連系線": "asset_name"},
        numbers={"潮流実績": "actual_flow_mw"},
        code=["asset_name"],
        main="actual_flow_mw",
        required=["asset_code", "actual_flow_mw"],
        bounds={"actual_flow_mw": (-20_000, 20_000)},
        asset_type="intertie",
        step=timedelta(minutes=5),
    ),
    "trunk": Layout(
        date="対象年月日",
        texts={
            "対象エリア": "area_name",
            "電圧": "voltage_kv",
            "送電線名": "asset_name",
            "潮流方向(正方向)": "positive_direction_label",
        },
        slots=r"[0-9]{2}:[0-9]{2}",
        code=["area_name", "voltage_kv", "asset_name"],
        main="flow_mw",
        required=["area_name", "asset_code"],
        bounds={"flow_mw": (-50_000, 50_000)},
        asset_type="trunk_line",
    ),
    "generation": Layout(
        date="対象日",
        texts={
            "発電所コード": "plant_code",
            "エリア": "area_name",
            "発電所名": "plant_name",
            "ユニット名": "unit_name",
            "発電方式・燃種": "source_type",
        },
        numbers={"日量[kWh]": "daily_total_kwh"},
        others=["更新日時"],
        slots=r"[0-9]{2}:[0-9]{2}\[kWh\]",
        code=["plant_code", "unit_name"],
        main="generation_kwh",
        required=["asset_code", "plant_code", "plant_name", "unit_name"],
        bounds={"generation_kwh": (0, 1e8), "daily_total_kwh": (0, 2e9)},
        asset_type="generation_unit",
    ),
}


@dataclass
class File:
    """A download and everything that the model finds out about it."""

    file_id: int
    source_name: str
    biz_date: date
    run_mode: str
    raw_relpath: str
    fetched_at: datetime
    http_status: int | None
    content_type: str | None
    metadata: list
    body: bytes
    n_members: int | None = None
    member_no: int | None = None
    zip_member: str | None = None
    update_line: str | None = None
    encoding: str | None = None
    text: str | None = None
    headers: list[str] | None = None
    records: list[dict] | None = None
    rows: list[dict] | None = None
    lost: list[tuple[str, str]] = field(default_factory=list)
    fault: str | None = None
    load_fault: str | None = None

    @property
    def sha(self) -> str:
        return hashlib.sha256(self.body).hexdigest()

    @property
    def signature(self) -> str:
        return hashlib.sha256(",".join(self.headers).encode()).hexdigest()

    @property
    def full_metadata(self) -> dict:
        member = (
            {"zip_member": self.zip_member, "update_line": self.update_line}
            if self.zip_member
            else {}
        )
        dated = (
            {"biz_date": str(self.biz_date)}
            if self.source_name in ("intertie", "trunk")
            else {}
        )
        return dict(self.metadata) | member | dated

    @property
    def verdict(self) -> str | None:
        return self.fault or self.load_fault


@cache
def table(location: str, name: str) -> list[dict]:
    """The rows of a stored table."""
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def read_lookup(location: str, name: str, key: str, value: str) -> dict:
    """Two columns of a stored table as a mapping."""
    return {row[key]: row[value] for row in table(location, name)}


def group_by_key(items, key) -> dict:
    """Lists of the items by key, each in the given order."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@cache
def files(location: str) -> list[File]:
    """All landed files, judged, in fetch order."""
    areas = set(read_lookup(location, "dim_area", "area_name", "area_id"))
    distinct = {row["file_id"]: File(**row) for row in table(location, "raw_files")}
    judged = [
        validate_file(file, file.source_name, areas) for file in distinct.values()
    ]
    return sorted(judged, key=lambda file: (file.fetched_at, file.file_id))


def get_parsed_files(location: str) -> list[File]:
    return [file for file in files(location) if file.rows]


def accepted(location: str) -> list[File]:
    return [file for file in files(location) if not file.verdict]


def read_stored_facts(location: str, source: str) -> dict[tuple, dict]:
    """A fact table by series and time. Rows that no file can reach get a tuple of their ids as series."""
    areas = read_lookup(location, "dim_area", "area_id", "area_name")
    markets = read_lookup(location, "dim_market", "market_id", "market_code")
    hashes = read_lookup(location, "source_snapshot", "snapshot_id", "raw_sha256")
    kind = FEED_SPECS[source].asset_type
    codes = {
        row["asset_id"]: row["asset_code"]
        for row in table(location, "dim_asset")
        if row["asset_type"] == kind
    }
    facts = {}
    for row in table(location, f"fact_{source}"):
        area_name = areas.get(row.get("area_id"))
        series = (
            codes.get(row["asset_id"])
            if kind
            else "intraday" if source == "intraday" else area_name
        )
        if series is None or (
            "market_id" in row and markets.get(row["market_id"]) != source
        ):
            series = (row.get("market_id"), row.get("asset_id", row.get("area_id")))
        known = {
            "area_name": area_name,
            "sha": hashes.get(row["snapshot_id"]),
            "file_id": None,
            "series": series,
        }
        facts[series, row["market_ts_jst"]] = row | known
    return facts


def upsert_facts(
    stored: dict[tuple, dict], source: str, loaded: list[File]
) -> dict[tuple, dict]:
    """The facts after loading files one by one, in fetch order."""
    facts = dict(stored)
    for file in loaded:
        lineage = {
            "fetched_at": file.fetched_at,
            "file_id": file.file_id,
            "sha": file.sha,
        }
        for row in file.rows if file.source_name == source else []:
            key = row["series"], row["market_ts_jst"]
            if key not in facts or facts[key]["fetched_at"] <= file.fetched_at:
                counts = {
                    name: int(row[name] or 0)
                    for name in ("contract_count", "block_no")
                    if name in row
                }
                facts[key] = row | counts | lineage
    return facts


def get_business_date(source: str, time: datetime) -> date:
    return (
        time - timedelta(minutes=30 if source in ("reserve", "generation") else 0)
    ).date()


def metadata_text(metadata: dict) -> str:
    return ";".join(
        key if value is None else f"{key}={value}"
        for key, value in sorted(metadata.items())
    )


def find_constraint_violations(
    file: File, feed: str, areas: set[str]
) -> list[tuple[str, str]]:
    """A rule and column for each time that a row of the file does not fit the warehouse."""
    layout = FEED_SPECS[feed]
    needed = {layout.main, *layout.numbers.values()} - {
        "daily_total_kwh",
        "contract_count",
    }
    found = []
    for row in file.rows:
        if "area_name" in row and row["area_name"] not in areas:
            found.append(("unknown_area", "area_name"))
        found += [("not_null", name) for name in needed if row[name] is None]
        if not -32_768 <= int(row.get("block_no") or 0) <= 32_767:
            found.append(("overflow", "block_no"))
    return found


def validate_file(
    file: File, feed: str, areas: set[str], layouts: dict[str, Layout] = FEED_SPECS
) -> File:
    """Fill in the file's findings, reading it as the given feed."""
    file.fault = (
        _parse_payload(file, feed, layouts)
        or _cast_rows(file, feed)
        or _validate(file.rows, layouts[feed])
    )
    if not file.fault and (
        rules := {rule for rule, _ in find_constraint_violations(file, feed, areas)}
    ):
        file.load_fault = "unknown_area" if "unknown_area" in rules else "constraint"
    return file


def number(cell: str | None) -> float | None:
    cleaned = "".join((cell or "").replace(",", "").split())
    is_decimal = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, re.ASCII
    )
    return float(cleaned) if is_decimal and math.isfinite(float(cleaned)) else None


def midnight(cell: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})([/-])(\d\d?)\2(\d\d?)", (cell or "").strip(), re.ASCII
    )
    try:
        return match and datetime(int(match[1]), int(match[3]), int(match[4]))
    except ValueError:
        return None


def update_time(cell: str | None) -> datetime | None:
    parts = (cell or "").split()
    clock = len(parts) == 2 and re.fullmatch(r"(\d\d?):(\d\d?)", parts[1], re.ASCII)
    if not clock or int(clock[1]) > 23 or int(clock[2]) > 59 or not midnight(parts[0]):
        return None
    return midnight(parts[0]).replace(hour=int(clock[1]), minute=int(clock[2]))


def code_minutes(cell: str | None) -> int | None:
    return (
        (int(cell) - 1) * 30
        if re.fullmatch("[0-9]{1,4}", (cell or "").strip())
        else None
    )


def label_minutes(cell: str | None) -> int | None:
    match = re.fullmatch(
        "([0-9]{2}):([0-5][0-9])", (cell or "").replace("[kWh]", "").strip()
    )
    return (
        count
        if match and (count := int(match[1]) * 60 + int(match[2])) <= 1_440
        else None
    )


def split_records(text: str) -> list[tuple[list[str], bool]]:
    """Each record's cells and whether its quoting is broken, found character by character."""
    records = []
    cells = []
    cell = ""
    state = "start"
    is_broken = False
    is_blank = True
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), None]:
        if state == "quoted" and token is not None:
            state, cell = ("closed", cell) if token == '"' else (state, cell + token)
        elif token in ("\n", "\r\n", None):
            if not is_blank:
                records.append(([*cells, cell], is_broken or state == "quoted"))
            cells = []
            cell = ""
            state = "start"
            is_broken = False
            is_blank = True
            continue
        elif token == ",":
            cells, cell, state = [*cells, cell], "", "start"
        elif token == '"' and state != "plain":
            cell = cell + '"' * (state == "closed")
            state = "quoted"
        else:
            cell, state, is_broken = (
                cell + token,
                "plain",
                is_broken or state == "closed",
            )
        is_blank = False
    return records


def _decode(payload: bytes, feed: str) -> tuple[str, str]:
    if feed not in ("reserve", "generation"):
        fits = ["cp932"]
    elif payload[:3] == b"\xef\xbb\xbf":
        fits = ["utf-8-sig"]
    else:
        names = ("utf-8", "cp932", "shift_jis", "euc_jp")
        fits = [
            name
            for name in names
            if payload.decode(name, "ignore") == payload.decode(name, "replace")
        ]
    encoding = [*fits, "utf-8"][0]
    return encoding, payload.decode(encoding, "replace").replace(
        "\N{BYTE ORDER MARK}", ""
    )


def _parse_payload(file: File, feed: str, layouts: dict[str, Layout]) -> str | None:
    if feed == "reserve" and zipfile.is_zipfile(io.BytesIO(file.body)):
        with zipfile.ZipFile(io.BytesIO(file.body)) as bundle:
            members = [
                (entry.filename, *_decode(bundle.read(entry), feed))
                for entry in bundle.infolist()
            ]
        file.n_members = len(members)
        if matches := [
            (place, *member)
            for place, member in enumerate(members, 1)
            if "エリア名" in member[2]
        ]:
            file.member_no, file.zip_member, file.encoding, file.text = matches[0]
    elif feed != "reserve" and feed in FEED_SPECS:
        file.encoding, file.text = _decode(file.body, feed)
    text = file.text or ""
    if file.zip_member:
        banner, text = [*re.split(r"\r?\n", text, maxsplit=1), ""][:2]
        file.update_line = banner.replace('"', "")
    if not (records := split_records(text)):
        return "unreadable"

    layout = FEED_SPECS[feed]
    file.headers = [
        unicodedata.normalize("NFKC", cell).strip().strip('"') for cell in records[0][0]
    ]
    slots = get_slot_headers(file, layout)
    ignored = {*layouts[feed].ignored} & {*file.headers}
    if sorted(file.headers) != sorted({*layout.expected, *slots, *ignored}) or (
        layout.slots and not slots
    ):
        return "drift"
    if any(
        is_broken or len(cells) > len(file.headers) for cells, is_broken in records[1:]
    ):
        return "malformed"
    file.records = [
        dict.fromkeys(file.headers)
        | {
            h: c
            for h, c in zip(file.headers, cells, strict=False)
            if c not in ("", "-", "－")
        }
        for cells, _ in records[1:]
    ]
    return None


def get_slot_headers(file: File, layout: Layout) -> list[str]:
    return [
        header
        for header in file.headers
        if layout.slots and re.fullmatch(layout.slots, header)
    ]


def _cast_rows(file: File, feed: str) -> str | None:
    layout, rows = FEED_SPECS[feed], []
    # A copy that is judged again must not add to the list of its cached original.
    file.lost = []

    def read(cell: str | None, reader=number):
        if cell is not None and reader(cell) is None:
            file.lost.append((reader.__name__, cell))
        return reader(cell)

    for record_no, record in enumerate(file.records, 1):
        if feed in ("spot", "intraday") and record[
            layout.date
        ] != file.biz_date.strftime("%Y/%m/%d"):
            continue
        base = {"record_no": record_no} | {
            name: record[header] for header, name in layout.texts.items()
        }
        base |= {name: read(record[header]) for header, name in layout.numbers.items()}
        if feed == "generation":
            base |= {
                "updated_at_jst": read(record["更新日時"], update_time),
                "asset_name": base["unit_name"],
            }
        if layout.code:
            parts = [base[name] for name in layout.code]
            base["asset_code"] = None if None in parts else "|".join(parts)
        if layout.slots:
            points = [
                (label_minutes(slot), {layout.main: read(record[slot])})
                for slot in get_slot_headers(file, layout)
            ]
        elif feed == "spot":
            prices = zip(SPOT_AREAS, layout.others, strict=True)
            offset = code_minutes(record[layout.time])
            points = [
                (offset, {"area_name": area, layout.main: read(record[header])})
                for area, header in prices
            ]
        else:
            points = [
                (
                    (code_minutes if feed == "intraday" else label_minutes)(
                        record[layout.time]
                    ),
                    {},
                )
            ]
        day = midnight(record[layout.date])
        for offset, own in points:
            if day is None or offset is None:
                return "bad_time"
            row = base | own | {"market_ts_jst": day + timedelta(minutes=offset)}
            series = (
                row["asset_code"] if layout.code else row.get("area_name", "intraday")
            )
            rows.append(row | {"series": series, "main_value": row[layout.main]})
    file.rows = rows
    return None if rows else "no_rows"


def _validate(rows: list[dict], layout: Layout) -> str | None:
    times = sorted({row["market_ts_jst"] for row in rows})
    bounded = [
        (row[name], *layout.bounds[name]) for row in rows for name in layout.bounds
    ]
    findings = {
        "duplicate_key": len({(row["series"], row["market_ts_jst"]) for row in rows})
        < len(rows),
        "null_value": any(
            row[name] is None for row in rows for name in layout.required
        ),
        "out_of_range": any(
            value is not None and not low <= value <= high
            for value, low, high in bounded
        ),
        "time_gap": any(
            later - earlier != layout.step for earlier, later in pairwise(times)
        ),
    }
    return next((fault for fault, applies in findings.items() if applies), None)
