"""Warehouse table definitions: columns, keys and time partitioning.

Columns named ``*_jst`` hold Japanese local time without a time zone, and columns named ``*_at`` hold
instants. Ids have no business meaning.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

TS_COLUMN = "market_ts_jst"
AREA_PRICE_COLUMN = "area_price_jpy_per_kwh"
RESERVE_RATE_COLUMN = "block_reserve_rate_pct"
METADATA_TYPE = "map<string,string>"

# A unit that runs at 1 MW produces this many kWh in half an hour.
KWH_PER_MW_SLOT = 500

# Reserve rates below this threshold, in percent, are considered low.
LOW_RESERVE_PCT = 8.0

# Why a file was fetched: to refresh today, to finalize yesterday, or to backfill a range of past days.
RUN_MODES = ("now", "daily", "backfill")

# Sort order for file precedence: later files supersede earlier ones.
FETCH_ORDER = ("fetched_at", "file_id")

# Which fetch wrote a row, and which wrote each of its attributes. Merges store this so that a
# late-arriving file produces exactly the same result as if it had arrived on time.
ROW_PROVENANCE = {"file_id": "bigint"}
ATTRIBUTE_PROVENANCE = ROW_PROVENANCE | {
    "stamps": "map<string,struct<at:timestamp,file_id:bigint>>"
}


@dataclass(frozen=True, eq=False, kw_only=True)
class Table:
    """The definition of a stored table.

    Attributes:
        columns: Mapping of column name to Spark SQL type.
        key: Columns that uniquely identify a row.
        surrogate: Surrogate key column that other tables reference.
        also_unique: Additional columns that must each be unique.
        nullable: Columns that may be null.
        time_column: Date or local timestamp column used to partition the table by day, if any.
        chunk_days: Number of daily partitions per parent folder. Chunks are aligned to 1970-01-01.
        subfolders: Subpartitions within a day, as a mapping of partition name to source column.
        provenance: Internal columns that are visible only to merges.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    surrogate: str | None = None
    also_unique: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    time_column: str | None = None
    chunk_days: int = 30
    subfolders: Mapping[str, str] = field(default_factory=dict)
    provenance: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        """The public columns followed by the provenance columns."""
        return {**self.columns, **self.provenance}

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """Every set of columns that uniquely identifies a row."""
        return [
            self.key,
            *((name,) for name in (self.surrogate, *self.also_unique) if name),
        ]


@dataclass(frozen=True, eq=False, kw_only=True)
class Fact(Table):
    """A fact table: a fixed-interval time series that holds the current value for each key.

    Attributes:
        main_value: The primary measure, used in cross-feed reports.
        step_minutes: Interval between consecutive readings of a series.
        names_step_end: Whether the published timestamp marks the end of its interval rather than the start.
    """

    main_value: str
    step_minutes: int = 30
    names_step_end: bool = False
    time_column: str | None = TS_COLUMN
    provenance: Mapping[str, str] = field(default_factory=ROW_PROVENANCE.copy)

    @property
    def steps_per_hour(self) -> int:
        """The number of readings per hour. Divide a sum of MW readings by this to get MWh."""
        return 60 // self.step_minutes

    @property
    def steps_per_day(self) -> int:
        """The number of readings in a complete day."""
        return 24 * self.steps_per_hour


def fact_columns(**columns: str) -> dict[str, str]:
    """Return the given columns plus the timestamp and lineage columns common to all fact tables."""
    return {
        TS_COLUMN: "timestamp_ntz",
        "snapshot_id": "bigint",
        **columns,
        "fetched_at": "timestamp",
    }


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


SOURCE_SNAPSHOT = Table(
    name="source_snapshot",
    columns={
        "snapshot_id": "bigint",
        "source_name": "string",
        "biz_date": "date",
        "run_mode": "string",
        "source_domain": "string",
        "page_url": "string",
        "fetch_mode": "string",
        "file_format": "string",
        "raw_relpath": "string",
        "raw_filename": "string",
        "raw_sha256": "string",
        "raw_size_bytes": "bigint",
        "text_encoding": "string",
        "fetched_at": "timestamp",
        "expected_columns": "array<string>",
        "observed_columns": "array<string>",
        "schema_signature": "string",
        "http_status": "int",
        "content_type": "string",
        "metadata": METADATA_TYPE,
        "created_at": "timestamp",
    },
    key=("source_name", "biz_date", "raw_relpath", "raw_sha256"),
    surrogate="snapshot_id",
    nullable=("http_status", "content_type"),
    time_column="biz_date",
    provenance=ATTRIBUTE_PROVENANCE,
)

DIM_AREA = Table(
    name="dim_area",
    columns={
        "area_id": "bigint",
        "area_code": "string",
        "area_name": "string",
        "display_order": "smallint",
        "is_market_area": "boolean",
    },
    key=("area_code",),
    surrogate="area_id",
    also_unique=("area_name",),
)

DIM_MARKET = Table(
    name="dim_market",
    columns={
        "market_id": "bigint",
        "market_code": "string",
        "market_name": "string",
        "description": "string",
    },
    key=("market_code",),
    surrogate="market_id",
    also_unique=("market_name",),
    nullable=("description",),
)

DIM_ASSET = Table(
    name="dim_asset",
    columns={
        "asset_id": "bigint",
        "asset_type": "string",
        "asset_code": "string",
        "asset_name": "string",
        "area_id": "bigint",
        "from_area_id": "bigint",
        "to_area_id": "bigint",
        "voltage_kv": "string",
        "source_type": "string",
        "metadata": METADATA_TYPE,
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("asset_type", "asset_code"),
    surrogate="asset_id",
    nullable=("area_id", "from_area_id", "to_area_id", "voltage_kv", "source_type"),
    provenance=ATTRIBUTE_PROVENANCE,
)

FACT_SPOT = Fact(
    name="fact_spot",
    columns=fact_columns(
        market_id="bigint",
        area_id="bigint",
        system_price_jpy_per_kwh="double",
        area_price_jpy_per_kwh="double",
        sell_bid_volume_kwh="double",
        buy_bid_volume_kwh="double",
        contracted_volume_kwh="double",
        sell_block_bid_volume_kwh="double",
        sell_block_contract_volume_kwh="double",
        buy_block_bid_volume_kwh="double",
        buy_block_contract_volume_kwh="double",
    ),
    key=(TS_COLUMN, "market_id", "area_id"),
    main_value="area_price_jpy_per_kwh",
)

FACT_INTRADAY = Fact(
    name="fact_intraday",
    columns=fact_columns(
        market_id="bigint",
        open_price_jpy_per_kwh="double",
        high_price_jpy_per_kwh="double",
        low_price_jpy_per_kwh="double",
        close_price_jpy_per_kwh="double",
        average_price_jpy_per_kwh="double",
        total_contracted_volume_kwh="double",
        contract_count="int",
    ),
    key=(TS_COLUMN, "market_id"),
    main_value="average_price_jpy_per_kwh",
)

FACT_RESERVE = Fact(
    name="fact_reserve",
    columns=fact_columns(
        area_id="bigint",
        block_no="smallint",
        block_demand_mw="double",
        block_supply_mw="double",
        block_reserve_mw="double",
        block_reserve_rate_pct="double",
        block_usage_rate_pct="double",
        area_demand_mw="double",
        area_supply_mw="double",
        area_reserve_mw="double",
    ),
    key=(TS_COLUMN, "area_id"),
    main_value="area_reserve_mw",
    names_step_end=True,
)

FACT_INTERTIE = Fact(
    name="fact_intertie",
    columns=fact_columns(asset_id="bigint", actual_flow_mw="double"),
    key=(TS_COLUMN, "asset_id"),
    main_value="actual_flow_mw",
    step_minutes=5,
    chunk_days=14,
)

FACT_TRUNK = Fact(
    name="fact_trunk",
    columns=fact_columns(asset_id="bigint", area_id="bigint", flow_mw="double"),
    key=(TS_COLUMN, "asset_id"),
    main_value="flow_mw",
)

FACT_GENERATION = Fact(
    name="fact_generation",
    columns=fact_columns(
        asset_id="bigint",
        area_id="bigint",
        generation_kwh="double",
        daily_total_kwh="double",
        updated_at_jst="timestamp_ntz",
    ),
    key=(TS_COLUMN, "asset_id"),
    nullable=("daily_total_kwh", "updated_at_jst"),
    main_value="generation_kwh",
    names_step_end=True,
)

PARENT_TABLES = (SOURCE_SNAPSHOT, DIM_AREA, DIM_MARKET, DIM_ASSET)
FACT_TABLES = (
    FACT_SPOT,
    FACT_INTRADAY,
    FACT_RESERVE,
    FACT_INTERTIE,
    FACT_TRUNK,
    FACT_GENERATION,
)
STAR_SCHEMA = (*PARENT_TABLES, *FACT_TABLES)

# The table that each foreign key column references.
FOREIGN_KEYS = {
    "snapshot_id": SOURCE_SNAPSHOT,
    "market_id": DIM_MARKET,
    "asset_id": DIM_ASSET,
    "area_id": DIM_AREA,
    "from_area_id": DIM_AREA,
    "to_area_id": DIM_AREA,
}

INTERTIE_ENDS = Table(
    name="intertie_ends",
    columns={"line_name": "string", "from_area": "string", "to_area": "string"},
    key=("line_name",),
)

# The metadata of one download, excluding the file content.
FETCH_COLUMNS = {
    "file_id": "bigint",
    "source_name": "string",
    "biz_date": "date",
    "run_mode": "string",
    "raw_relpath": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "content_type": "string",
    "metadata": METADATA_TYPE,
}

RAW_FILES = Table(
    name="raw_files",
    columns=FETCH_COLUMNS | {"body": "binary"},
    key=("file_id",),
    time_column="biz_date",
)

ARCHIVED_FETCHES = Table(
    name="archived_fetches",
    columns=FETCH_COLUMNS | {"raw_sha256": "string"},
    key=("file_id",),
    time_column="biz_date",
)

ARCHIVED_BYTES = Table(
    name="archived_bytes",
    columns={
        "source_name": "string",
        "biz_date": "date",
        "raw_relpath": "string",
        "raw_sha256": "string",
        "body": "binary",
    },
    key=SOURCE_SNAPSHOT.key,
    time_column="biz_date",
    subfolders={"source": "source_name"},
)

QUARANTINE = Table(
    name="quarantine",
    columns=FETCH_COLUMNS
    | {"fault": "string", "headers": "array<string>", "body": "binary"},
    key=("file_id",),
    time_column="biz_date",
)

RAW_TABLES = (RAW_FILES, ARCHIVED_FETCHES, ARCHIVED_BYTES, QUARANTINE)

# The latest load outcome for each file.
LOAD_LOG = Table(
    name="load_log",
    columns=FETCH_COLUMNS
    | {
        "raw_sha256": "string",
        "outcome": "string",
        "fault": "string",
        "n_rows": "bigint",
        "schema_signature": "string",
        "snapshot_id": "bigint",
    },
    key=("file_id",),
    time_column="log_day",
    provenance={"log_day": "date"},
)

# The state of each path in a watched landing folder as of its last load.
SEEN_FILES = Table(
    name="seen_files",
    columns={
        "raw_relpath": "string",
        "modified_at": "timestamp",
        "length": "bigint",
        "file_id": "bigint",
    },
    key=("raw_relpath",),
    time_column="log_day",
    provenance={"log_day": "date"},
)

REGISTERED_FEEDS = Table(
    name="registered_feeds",
    columns={"source_name": "string", "declaration": "string"},
    key=("source_name",),
)
