"""Feed declarations: file layouts, validation rules and target tables.

Parsing, type conversion, validation and loading are all driven by these declarations. To add a
feed, define a `Feed` and register it once with the warehouse.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto
from typing import NamedTuple

from wattmill import schema
from wattmill.geography import MARKET_AREAS

TEN_YEARS_IN_DAYS = 3_650


class ColumnRole(Enum):
    """How the values in a source column are interpreted."""

    DATE = auto()
    CODE = auto()  # 1-based half-hour slot of the day
    LABEL = auto()  # time of day as HH:MM
    TEXT = auto()
    NUMBER = auto()
    UPDATE_TIME = auto()
    VALUE = (
        auto()
    )  # main measure; each value column is unpivoted into one row per record


class Header(NamedTuple):
    """An expected column header. ``name`` is the target field, or the series name for one of several value columns."""

    text: str
    role: ColumnRole
    name: str | None = None


class Market(NamedTuple):
    """The market that a feed's rows belong to."""

    market_code: str
    market_name: str
    description: str


@dataclass(frozen=True)
class AssetSpec:
    """How a feed's series are registered as assets.

    Attributes:
        name_field: Text field containing the asset name.
        metadata_fields: Text fields copied into the asset's metadata.
        has_ends: Whether the asset connects two areas, which are looked up by asset name.
    """

    asset_type: str
    name_field: str = "asset_name"
    metadata_fields: tuple[str, ...] = ()
    has_ends: bool = False


@dataclass(frozen=True)
class Retention:
    """Retention periods in days for raw files, snapshots and facts."""

    raw_days: int = TEN_YEARS_IN_DAYS
    snapshots_days: int = TEN_YEARS_IN_DAYS
    facts_days: int = TEN_YEARS_IN_DAYS

    def __post_init__(self) -> None:
        if min(self.raw_days, self.snapshots_days, self.facts_days) < 0:
            raise ValueError("a retention period cannot be negative")


@dataclass(frozen=True, eq=False, kw_only=True)
class Feed:
    """Ingestion configuration for one type of source file.

    Attributes:
        name: The ``source_name`` of the feed's files.
        long_name: Alias that includes the publisher, accepted for landing folders and in source lists.
        table: Target fact table.
        headers: Required headers, in any order.
        ignored_headers: Additional allowed headers whose columns are not read.
        slot_pattern: Regular expression matching additional time-of-day headers. A file needs at
            least one, and each is a value column.
        series_field: Field that identifies each series in a file. If unset, the feed has a single
            series named after the feed.
        series_parts: Text fields joined with ``|`` to form the series key.
        required: Fields that must be non-null in a valid file.
        bounds: Inclusive lower and upper bounds per measure. Either bound may be None.
        optional: Measures that may be null at load time, mapped to their fill values.
        encoding: File encoding, or None to detect it per file.
        member_hint: Text used to identify which member of a ZIP archive to read.
        has_banner: Whether the first line is a banner rather than the header row.
        is_annual: Whether each file covers a fiscal year. Only rows for the business date are loaded.
        notes_biz_date: Whether to add the business date to the snapshot metadata.
        retention: Feed-specific override of the default retention policy.
        page_url: URL where the files are published, recorded for auditing.
        fetch_mode: Download method, recorded for auditing.
    """

    name: str
    long_name: str | None = None
    table: schema.Fact
    headers: tuple[Header, ...]
    ignored_headers: tuple[str, ...] = ()
    slot_pattern: str | None = None
    series_field: str | None = None
    series_parts: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    bounds: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )
    optional: Mapping[str, float | None] = field(default_factory=dict)
    market: Market | None = None
    asset: AssetSpec | None = None
    encoding: str | None = None
    member_hint: str | None = None
    has_banner: bool = False
    is_annual: bool = False
    notes_biz_date: bool = False
    retention: Retention | None = None
    page_url: str = ""
    fetch_mode: str = "http"

    def __post_init__(self) -> None:
        if bool(self.slot_pattern) == bool(self.header_texts(ColumnRole.VALUE)):
            raise ValueError(
                f"feed {self.name} needs either value headers or a slot pattern"
            )
        if len(self.header_texts(ColumnRole.DATE)) != 1:
            raise ValueError(f"feed {self.name} needs exactly one date header")
        if unknown_fields := {
            *self.series_parts,
            *self.required,
            *self.bounds,
            *self.optional,
        } - {*self.fields}:
            raise ValueError(f"feed {self.name} has no fields {sorted(unknown_fields)}")

    def header_texts(self, *roles: ColumnRole) -> list[str]:
        """Return the expected headers with any of the given roles, or all headers if no role is given."""
        return [
            header.text for header in self.headers if not roles or header.role in roles
        ]

    def field_names(self, role: ColumnRole) -> list[str]:
        """Return the field names for headers with the given role, in declaration order."""
        return [header.name for header in self.headers if header.role is role]

    @property
    def names(self) -> list[str]:
        """The feed's name and its alias, if any."""
        return [name for name in (self.name, self.long_name) if name]

    @property
    def measures(self) -> list[str]:
        """The numeric field names, starting with the main measure."""
        return [self.table.main_value, *self.field_names(ColumnRole.NUMBER)]

    @property
    def fields(self) -> list[str]:
        """The field names of a typed row, excluding its market timestamp."""
        names = [
            self.series_field,
            *self.field_names(ColumnRole.TEXT),
            *self.measures,
            *self.field_names(ColumnRole.UPDATE_TIME),
        ]
        return [name for name in dict.fromkeys(names) if name]


# The headers below match the publishers' files. Bounds define the range of plausible values.
PRICE_BOUNDS = (-100.0, 500.0)
VOLUME_BOUNDS = (0.0, 1e9)
GRID_PORTAL_URL = "https://occtonet3.occto.or.jp/public/dfw/RP11/OCCTO/SD/LOGIN_login#"

SPOT = Feed(
    name="spot",
    long_name="jepx_spot",
    table=schema.FACT_SPOT,
    headers=(
        Header("受渡日", ColumnRole.DATE),
        Header("時刻コード", ColumnRole.CODE),
        Header("売り入札量(kWh)", ColumnRole.NUMBER, "sell_bid_volume_kwh"),
        Header("買い入札量(kWh)", ColumnRole.NUMBER, "buy_bid_volume_kwh"),
        Header("約定総量(kWh)", ColumnRole.NUMBER, "contracted_volume_kwh"),
        Header(
            "システムプライス(円/kWh)", ColumnRole.NUMBER, "system_price_jpy_per_kwh"
        ),
        *(
            Header(f"エリアプライス{area}(円/kWh)", ColumnRole.VALUE, area)
            for area in MARKET_AREAS
        ),
        Header(
            "売りブロック入札総量(kWh)", ColumnRole.NUMBER, "sell_block_bid_volume_kwh"
        ),
        Header(
            "売りブロック約定総量(kWh)",
            ColumnRole.NUMBER,
            "sell_block_contract_volume_kwh",
        ),
        Header(
            "買いブロック入札総量(kWh)", ColumnRole.NUMBER, "buy_block_bid_volume_kwh"
        ),
        Header(
            "買いブロック約定総量(kWh)",
            ColumnRole.NUMBER,
            "buy_block_contract_volume_kwh",
        ),
    ),
    series_field="area_name",
    required=("area_name", "system_price_jpy_per_kwh"),
    bounds={
        "system_price_jpy_per_kwh": PRICE_BOUNDS,
        "area_price_jpy_per_kwh": PRICE_BOUNDS,
        "contracted_volume_kwh": VOLUME_BOUNDS,
    },
    market=Market("spot", "Main Spot", "Main spot market"),
    encoding="cp932",
    is_annual=True,
    page_url="https://www.jepx.jp/electricpower/market-data/spot/",
)

INTRADAY = Feed(
    name="intraday",
    long_name="jepx_intraday",
    table=schema.FACT_INTRADAY,
    headers=(
        Header("年月日", ColumnRole.DATE),
        Header("時刻コード", ColumnRole.CODE),
        Header("始値(円/kWh)", ColumnRole.NUMBER, "open_price_jpy_per_kwh"),
        Header("高値(円/kWh)", ColumnRole.NUMBER, "high_price_jpy_per_kwh"),
        Header("安値(円/kWh)", ColumnRole.NUMBER, "low_price_jpy_per_kwh"),
        Header("終値(円/kWh)", ColumnRole.NUMBER, "close_price_jpy_per_kwh"),
        Header("平均(円/kWh)", ColumnRole.VALUE),
        Header("約定量合計(kWh)", ColumnRole.NUMBER, "total_contracted_volume_kwh"),
        Header("約定件数", ColumnRole.NUMBER, "contract_count"),
    ),
    required=("average_price_jpy_per_kwh",),
    bounds={
        "average_price_jpy_per_kwh": PRICE_BOUNDS,
        "total_contracted_volume_kwh": VOLUME_BOUNDS,
        "contract_count": (0.0, 1e6),
    },
    optional={"contract_count": 0},
    market=Market("intraday", "Main Intraday", "Main intraday market"),
    encoding="cp932",
    is_annual=True,
    page_url="https://www.jepx.jp/electricpower/market-data/intraday/",
)

RESERVE = Feed(
    name="reserve",
    long_name="occto_reserve_ratio",
    table=schema.FACT_RESERVE,
    headers=(
        Header("対象年月日", ColumnRole.DATE),
        Header("時刻", ColumnRole.LABEL),
        Header("ブロックNo", ColumnRole.NUMBER, "block_no"),
        Header("エリア名", ColumnRole.TEXT, "area_name"),
        Header("広域ブロック需要(MW)", ColumnRole.NUMBER, "block_demand_mw"),
        Header("広域ブロック供給力(MW)", ColumnRole.NUMBER, "block_supply_mw"),
        Header("広域ブロック予備力(MW)", ColumnRole.NUMBER, "block_reserve_mw"),
        Header("広域予備率(%)", ColumnRole.NUMBER, "block_reserve_rate_pct"),
        Header("広域使用率(%)", ColumnRole.NUMBER, "block_usage_rate_pct"),
        Header("エリア需要(MW)", ColumnRole.NUMBER, "area_demand_mw"),
        Header("エリア供給力(MW)", ColumnRole.NUMBER, "area_supply_mw"),
        Header("エリア予備力(MW)", ColumnRole.VALUE),
    ),
    series_field="area_name",
    series_parts=("area_name",),
    required=("area_name", "block_reserve_rate_pct"),
    bounds={
        "area_reserve_mw": (-50_000.0, 100_000.0),
        "block_reserve_rate_pct": (-100.0, 1_000.0),
    },
    member_hint="エリア名",
    has_banner=True,
    page_url="https://web-kohyo.occto.or.jp/kks-web-public/",
)

INTERTIE = Feed(
    name="intertie",
    long_name="occto_intertie",
    table=schema.FACT_INTERTIE,
    headers=(
        Header("連系線", ColumnRole.TEXT, "asset_name"),
        Header("対象日付", ColumnRole.DATE),
        Header("対象時刻", ColumnRole.LABEL),
        Header("潮流実績", ColumnRole.VALUE),
    ),
    series_field="asset_code",
    series_parts=("asset_name",),
    required=("asset_code", "actual_flow_mw"),
    bounds={"actual_flow_mw": (-20_000.0, 20_000.0)},
    asset=AssetSpec("intertie", has_ends=True),
    encoding="cp932",
    notes_biz_date=True,
    page_url=GRID_PORTAL_URL,
    fetch_mode="browser_csv",
)

TRUNK = Feed(
    name="trunk",
    long_name="occto_trunk",
    table=schema.FACT_TRUNK,
    headers=(
        Header("対象年月日", ColumnRole.DATE),
        Header("対象エリア", ColumnRole.TEXT, "area_name"),
        Header("電圧", ColumnRole.TEXT, "voltage_kv"),
        Header("送電線名", ColumnRole.TEXT, "asset_name"),
        Header("潮流方向(正方向)", ColumnRole.TEXT, "positive_direction_label"),
    ),
    slot_pattern=r"\d{2}:\d{2}",
    series_field="asset_code",
    series_parts=("area_name", "voltage_kv", "asset_name"),
    required=("area_name", "asset_code"),
    bounds={"flow_mw": (-50_000.0, 50_000.0)},
    asset=AssetSpec("trunk_line", metadata_fields=("positive_direction_label",)),
    encoding="cp932",
    notes_biz_date=True,
    page_url=GRID_PORTAL_URL,
    fetch_mode="browser_csv",
)

GENERATION = Feed(
    name="generation",
    long_name="occto_generation_unit",
    table=schema.FACT_GENERATION,
    headers=(
        Header("発電所コード", ColumnRole.TEXT, "plant_code"),
        Header("エリア", ColumnRole.TEXT, "area_name"),
        Header("発電所名", ColumnRole.TEXT, "plant_name"),
        Header("ユニット名", ColumnRole.TEXT, "unit_name"),
        Header("発電方式・燃種", ColumnRole.TEXT, "source_type"),
        Header("対象日", ColumnRole.DATE),
        Header("日量[kWh]", ColumnRole.NUMBER, "daily_total_kwh"),
        Header("更新日時", ColumnRole.UPDATE_TIME, "updated_at_jst"),
    ),
    slot_pattern=r"\d{2}:\d{2}\[kWh\]",
    series_field="asset_code",
    series_parts=("plant_code", "unit_name"),
    required=("asset_code", "plant_code", "plant_name", "unit_name"),
    bounds={"generation_kwh": (0.0, 1e8), "daily_total_kwh": (0.0, 2e9)},
    optional={"daily_total_kwh": None},
    asset=AssetSpec(
        "generation_unit", "unit_name", ("plant_code", "plant_name", "unit_name")
    ),
    page_url="https://hatsuden-kokai.occto.or.jp/hks-web-public/disclaimer-agree",
    fetch_mode="browser_csv",
)

type Feeds = tuple[Feed, ...]

FEEDS: Feeds = (SPOT, INTRADAY, RESERVE, INTERTIE, TRUNK, GENERATION)


def resolve_feeds(
    sources: str | Iterable[str] = "all", known_feeds: Sequence[Feed] = FEEDS
) -> Feeds:
    """Resolve ``"all"``, a comma-separated string or an iterable of names to feeds. Unknown names raise ValueError."""
    if sources == "all":
        return tuple(known_feeds)
    names = {
        name.strip()
        for name in (sources.split(",") if isinstance(sources, str) else sources)
    }
    if not names:
        raise ValueError("no source is named")
    if unknown_names := names - {name for feed in known_feeds for name in feed.names}:
        raise ValueError(
            f"unknown sources {sorted(unknown_names)}; choose from {[feed.name for feed in known_feeds]}"
        )
    return tuple(feed for feed in known_feeds if names.intersection(feed.names))
