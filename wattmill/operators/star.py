"""Transform accepted files into star schema rows, and map stored facts back to named series."""

from collections.abc import Collection, Sequence
from functools import cache
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_concat,
    min_by,
    when,
)

from wattmill.feeds import Feed, Feeds, Market, ColumnRole
from wattmill.functions.metadata import (
    file_name,
    header_signature,
    create_metadata_map,
    merge_metadata,
)
from wattmill.geography import AREAS, MARKET_AREAS
from wattmill.operators.frames import any_of, create_literal_frame, named, per_feed
from wattmill.operators.merge import merge_attributes
from wattmill.operators.normalize import (
    VALUE_LAYOUT_COLUMNS,
    explode_records,
    get_row_field,
    build_series_key,
    unpivot_values,
    get_text_field,
)
from wattmill.operators.scan import expected_headers, filter_by_feeds
from wattmill.schema import (
    DIM_AREA,
    DIM_ASSET,
    DIM_MARKET,
    FOREIGN_KEYS,
    SOURCE_SNAPSHOT,
    TS_COLUMN,
)

# Snapshot columns updated when identical content is re-fetched. The others keep their values from the first fetch.
REFETCH_UPDATE_COLUMNS = (
    "fetched_at",
    "expected_columns",
    "observed_columns",
    "schema_signature",
    "http_status",
    "content_type",
    "metadata",
)


def missing_areas(stored: DataFrame) -> DataFrame:
    """Return the standard areas whose code and name are both missing. Each uses its ordinal as its id, if unused."""
    rows = [
        (index, f"{index:02d}", name, index, name in MARKET_AREAS)
        for index, name in enumerate(AREAS, start=1)
    ]
    standard_areas = create_literal_frame(stored.sparkSession, DIM_AREA.columns, rows)
    missing = standard_areas.join(stored, "area_code", "left_anti").join(
        stored, "area_name", "left_anti"
    )
    flagged = missing.join(
        stored.select("area_id", lit(True).alias("is_taken")), "area_id", "left"
    )
    return flagged.withColumn(
        "area_id", when(isnull("is_taken"), col("area_id"))
    ).select(*DIM_AREA.columns)


def count_registered_markets(stored: DataFrame, markets: Sequence[Market]) -> int:
    """Count the markets whose stored row already matches their declaration exactly."""
    return stored.filter(
        any_of(array(*Market._fields) == lit(list(market)) for market in markets)
    ).count()


def merge_markets(stored: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Upsert market names and descriptions, preserving existing market ids."""
    declared = create_literal_frame(
        stored.sparkSession, dict.fromkeys(Market._fields, "string"), markets
    )
    is_declared = col("market_code").isin([market.market_code for market in markets])
    existing_ids = stored.filter(is_declared).select("market_code", "market_id")
    return stored.filter(~is_declared).unionByName(
        declared.join(broadcast(existing_ids), "market_code", "left")
    )


def build_snapshot_versions(files: DataFrame, feeds: Feeds) -> DataFrame:
    """Build one audit row per scanned file. The input must include ``raw_sha256``."""
    return files.select("file_id", *_snapshot_columns(feeds))


def build_snapshot_metadata(feeds: Feeds) -> Column:
    """Merge a scanned file's logged metadata with its ZIP member, banner or business date, which take precedence."""
    return merge_metadata(col("metadata"), per_feed(feeds, _added_metadata))


def merge_snapshots(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert one audit row per file version. Re-fetching identical content updates the existing row."""
    excluded_columns = (
        *SOURCE_SNAPSHOT.key,
        SOURCE_SNAPSHOT.surrogate,
        *REFETCH_UPDATE_COLUMNS,
    )
    preserved_columns = [
        name for name in SOURCE_SNAPSHOT.columns if name not in excluded_columns
    ]
    return merge_attributes(
        stored,
        versions,
        SOURCE_SNAPSHOT,
        time_column="fetched_at",
        kept=preserved_columns,
    )


def get_first_records(files: DataFrame) -> DataFrame:
    """Return the ``texts`` of the first record for each accepted file and series."""
    records = explode_records(files, ["fetched_at"]).groupBy(
        "file_id", "source_name", "fetched_at", "series"
    )
    return records.agg(min_by("texts", "record_no").alias("texts"))


def with_line_endpoints(
    lines: DataFrame, endpoints: DataFrame, line_name: Column
) -> DataFrame:
    """Add the line's endpoints as ``from_area`` and ``to_area``. Both are null if the line is not in the lookup."""
    return lines.join(endpoints, line_name == col("line_name"), "left").drop(
        "line_name"
    )


def with_area_id(
    df: DataFrame, areas: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    """Add the area id, looked up by name. It is null for an unknown name."""
    area_ids = areas.select(
        col("area_name").alias(name_column), col("area_id").alias(id_column)
    )
    return df.join(area_ids, name_column, "left")


def with_area_name(
    df: DataFrame, areas: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add the area name, looked up by id. It is null for a null or unknown id."""
    area_names = areas.select(
        col("area_id").alias(id_column), col("area_name").alias(name_column)
    )
    return df.join(area_names, id_column, "left")


def with_endpoint_names(assets: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the area names of each asset's endpoints as ``from_area`` and ``to_area``."""
    return with_area_name(
        with_area_name(assets, areas, "from_area_id", "from_area"),
        areas,
        "to_area_id",
        "to_area",
    )


def build_asset_versions(
    files: DataFrame, feeds: Feeds, areas: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Build one row per accepted file and asset (line or unit) from the asset's first record in that file."""
    feeds = tuple(feed for feed in feeds if feed.asset)
    assets = get_first_records(filter_by_feeds(files, feeds)).select(
        "file_id", *_asset_columns(feeds)
    )
    assets = with_line_endpoints(
        assets, endpoints, when(col("has_ends"), col("asset_name"))
    )
    for name_column, id_column in (
        ("area_name", "area_id"),
        ("from_area", "from_area_id"),
        ("to_area", "to_area_id"),
    ):
        assets = with_area_id(assets, areas, name_column, id_column)
    endpoint_metadata = create_metadata_map(
        {"source_area_name": col("from_area"), "target_area_name": col("to_area")}
    )
    metadata = when(
        col("has_ends"), map_concat("metadata", endpoint_metadata)
    ).otherwise(col("metadata"))
    columns = [name for name in DIM_ASSET.columns if name != DIM_ASSET.surrogate]
    return assets.withColumn("metadata", metadata).select("file_id", *columns)


def merge_assets(
    stored: DataFrame, versions: DataFrame, area_ids: Collection[int]
) -> DataFrame:
    """Upsert one row per line or unit. Null attributes and unknown area ids never overwrite existing values."""
    return merge_attributes(
        stored,
        versions,
        DIM_ASSET,
        time_column="updated_at",
        kept=["created_at"],
        filled=DIM_ASSET.nullable,
        is_usable=lambda name: (
            col(name).isin(list(area_ids)) if name in FOREIGN_KEYS else isnotnull(name)
        ),
    )


def stored_value(feed: Feed, name: str, value: Column) -> Column:
    """Apply a typed field's default, if any, and cast it to its fact column type, truncating counts toward zero."""
    default = feed.optional.get(name)
    return (value if default is None else coalesce(value, lit(default))).cast(
        feed.table.stored_columns[name]
    )


def build_fact_rows(
    files: DataFrame,
    feed: Feed,
    areas: DataFrame,
    markets: DataFrame,
    assets: DataFrame,
) -> DataFrame:
    """Build fact rows from accepted files that have a ``snapshot_id``, resolving names and codes to dimension ids.

    Ids are looked up once per record, before unpivoting its slots, unless each value column is a separate series.
    """

    def with_dimension_ids(df: DataFrame) -> DataFrame:
        if "area_id" in feed.table.columns:
            df = with_area_id(
                df.withColumn("area_name", get_row_field(feed, "area_name")),
                areas,
                "area_name",
                "area_id",
            )
        if feed.asset:
            df = df.join(
                _get_feed_assets(feed, assets).withColumnRenamed(
                    "asset_code", "series"
                ),
                "series",
            )
        return (
            df.withColumn("market_id", market_id(markets, feed.market.market_code))
            if feed.market
            else df
        )

    lineage_columns = ["snapshot_id", "fetched_at"]
    records = explode_records(
        filter_by_feeds(files, (feed,)), [*lineage_columns, *VALUE_LAYOUT_COLUMNS]
    )
    if any(feed.field_names(ColumnRole.VALUE)):
        rows = with_dimension_ids(unpivot_values(records, lineage_columns))
    else:
        rows = unpivot_values(
            with_dimension_ids(records),
            [
                "fetched_at",
                *(name for name in feed.table.columns if name in FOREIGN_KEYS),
            ],
        )
    values = {
        name: get_row_field(feed, name) if name in feed.fields else col(name)
        for name in feed.table.stored_columns
    }
    return rows.select(
        *(stored_value(feed, name, value).alias(name) for name, value in values.items())
    )


def market_id(markets: DataFrame, market_code: str) -> Column:
    """Look up a market's id, or null if there is no match. Codes are unique, so a scalar subquery is safe."""
    return (
        markets.filter(col("market_code") == market_code)
        .select(DIM_MARKET.surrogate)
        .scalar()
    )


def filter_by_market(
    facts: DataFrame, markets: DataFrame, market_code: str
) -> DataFrame:
    """Filter fact rows to a single market."""
    return facts.filter(col("market_id") == market_id(markets, market_code))


def get_stored_readings(
    facts: DataFrame,
    feed: Feed,
    areas: DataFrame,
    markets: DataFrame,
    assets: DataFrame,
) -> DataFrame:
    """Return a feed's stored facts, keyed by timestamp and ``series`` to match the rows of its source files."""
    if feed.market:
        facts = filter_by_market(facts, markets, feed.market.market_code)
    if feed.asset:
        facts = facts.join(_get_feed_assets(feed, assets), "asset_id")
    elif "area_id" in feed.table.key:
        facts = facts.join(areas, "area_id")
    return facts.select(
        lit(feed.name).alias("source_name"),
        build_series_key(feed),
        TS_COLUMN,
        col(feed.table.main_value).alias("main_value"),
        "file_id",
        "fetched_at",
    )


def _get_feed_assets(feed: Feed, assets: DataFrame) -> DataFrame:
    return assets.filter(col("asset_type") == feed.asset.asset_type).select(
        "asset_id", "asset_code"
    )


def _added_metadata(feed: Feed) -> Column:
    enabled = {
        "zip_member": feed.member_hint,
        "update_line": feed.has_banner,
        "biz_date": feed.notes_biz_date,
    }
    return create_metadata_map(
        {name: col(name).cast("string") for name in enabled if enabled[name]}
    )


@cache
def _snapshot_columns(feeds: Feeds) -> list[Column]:
    derived = {
        "source_domain": per_feed(feeds, lambda feed: urlsplit(feed.page_url).netloc),
        "page_url": per_feed(feeds, lambda feed: feed.page_url),
        "fetch_mode": per_feed(feeds, lambda feed: feed.fetch_mode),
        "file_format": per_feed(
            feeds, lambda feed: "zip" if feed.member_hint else "csv"
        ),
        "raw_filename": file_name("raw_relpath"),
        "expected_columns": expected_headers(feeds),
        "observed_columns": col("headers"),
        "schema_signature": header_signature("headers"),
        "metadata": build_snapshot_metadata(feeds),
        "created_at": col("fetched_at"),
    }
    names = [
        name for name in SOURCE_SNAPSHOT.columns if name != SOURCE_SNAPSHOT.surrogate
    ]
    return named({name: derived.get(name, col(name)) for name in names})


@cache
def _asset_columns(feeds: Feeds) -> list[Column]:
    def build_asset_metadata(feed: Feed) -> Column:
        return create_metadata_map(
            {name: get_row_field(feed, name) for name in feed.asset.metadata_fields}
        )

    return named(
        {
            "asset_type": per_feed(feeds, lambda feed: feed.asset.asset_type),
            "asset_code": col("series"),
            "asset_name": per_feed(
                feeds, lambda feed: get_row_field(feed, feed.asset.name_field)
            ),
            **{
                name: get_text_field(feeds, name)
                for name in ("area_name", "voltage_kv", "source_type")
            },
            "metadata": per_feed(feeds, build_asset_metadata),
            "has_ends": per_feed(feeds, lambda feed: feed.asset.has_ends),
            "created_at": col("fetched_at"),
            "updated_at": col("fetched_at"),
        }
    )
