"""Helpers for metadata maps, file checksums and header signatures."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_keys,
    sha2,
    sort_array,
    substring_index,
    transform,
)

from wattmill.schema import METADATA_TYPE


def create_metadata_map(entries: Mapping[str, Column]) -> Column:
    """Build a metadata map column from ``entries``, which may be empty."""
    return create_map(
        *(part for key, value in entries.items() for part in (lit(key), value))
    ).cast(METADATA_TYPE)


def merge_metadata(existing: Column, updates: Column) -> Column:
    """Merge two metadata maps. Values in ``updates`` overwrite existing values, even when null."""
    return map_concat(
        map_filter(existing, lambda key, _: ~array_contains(map_keys(updates), key)),
        updates,
    )


def metadata_text(metadata: Column) -> Column:
    """Serialise metadata as ``key=value;key=value``, sorted by key. Null values emit only the key."""
    entries = sort_array(map_entries(metadata))
    return array_join(
        transform(entries, lambda entry: concat_ws("=", entry["key"], entry["value"])),
        ";",
    )


def sha256(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of binary data or UTF-8 text."""
    return sha2(value, 256)


def header_signature(headers: Column | str) -> Column:
    """Return an order-sensitive hash of the headers that identifies a file's layout."""
    return sha256(array_join(headers, ","))


def file_name(path: Column | str) -> Column:
    """Extract the file name, the part of a path after the last slash."""
    return substring_index(path, "/", -1)
