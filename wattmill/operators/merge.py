"""Deduplication and merge rules that reduce multiple versions of a row to one.

All of them are idempotent and independent of how the versions are ordered or batched, which makes a load
safe to rerun, resume, or overlap with another.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    desc_nulls_last,
    explode_outer,
    isnotnull,
    lit,
    map_concat,
    map_from_entries,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattmill.operators.frames import named, struct_of
from wattmill.schema import Table


def keep_last_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row when sorted by ``order`` with nulls first.

    Spark also applies the one-row limit before the shuffle, so keys with many versions stay cheap.
    """
    latest_first = Window.partitionBy(*key_columns).orderBy(
        *(desc_nulls_last(name) for name in order)
    )
    return (
        df.withColumn("place", row_number().over(latest_first))
        .filter("place = 1")
        .drop("place")
    )


def with_surrogate_ids(df: DataFrame, table: Table, salt: int = 0) -> DataFrame:
    """Fill null surrogate ids with a hash of the natural key, so that no sequence is needed."""
    generated_id = shiftrightunsigned(xxhash64(lit(salt), *table.key), 1)
    return df.withColumn(table.surrogate, coalesce(table.surrogate, generated_id))


def merge_attributes(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    table: Table,
    *,
    time_column: str,
    kept: Sequence[str],
    filled: Sequence[str] = (),
    is_usable: Callable[[str], Column] = isnotnull,
) -> DataFrame:
    """Upsert incoming row versions into the stored rows, resolving each attribute separately.

    A key's versions are ordered by ``time_column``, then ``file_id``, which is null in externally written
    rows. Each attribute takes its value from the latest version, except that:

    * the stored surrogate id is preserved;
    * columns in ``kept`` come from the earliest version, or stay unchanged in an externally written row;
    * columns in ``filled`` take the latest value that satisfies ``is_usable``, or else the latest non-null value;
    * ``metadata`` is merged entry by entry, and a later value overwrites an earlier one even if it is null.

    Attributes can come from different versions, so ``stamps`` tracks their source versions. Versions are
    aggregated rather than collected, so a key can have any number of them. Stored rows with no incoming
    version are returned unchanged.

    Args:
        stored_df: Existing rows, with the table's stored columns.
        incoming_df: New versions, with ``file_id`` and all table columns except the surrogate id.
    """
    special_columns = {
        *table.key,
        table.surrogate,
        time_column,
        *kept,
        *filled,
        "metadata",
    }
    overwrite_columns = [name for name in table.columns if name not in special_columns]
    incoming_keys_df = incoming_df.select(*table.key).distinct()
    matched_df = stored_df.join(
        incoming_keys_df, list(table.key), "left_semi"
    ).withColumn("is_new", lit(False))
    versions_df = matched_df.unionByName(
        incoming_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    row_stamp = struct_of(at=col(time_column), file_id=col("file_id"))
    # Null for externally written rows, so they sort before every fetched version.
    first_stamp = when(col("is_new"), row_stamp).otherwise(col("stamps")["first"])

    def build_versioned_value(stamp_key: Column, value: Column) -> Column:
        return struct_of(
            stamp=coalesce(col("stamps")[stamp_key], row_stamp),
            is_new=col("is_new"),
            value=value,
        )

    def build_fill_candidate(name: str) -> Column:
        return when(
            isnotnull(name),
            struct_of(
                is_usable=is_usable(name),
                claim=build_versioned_value(lit(name), col(name)),
            ),
        )

    entry_stamp_key = concat(lit("metadata."), "entry_key")
    candidates = {
        "last": struct(row_stamp.alias("stamp"), "is_new", *overwrite_columns)
    } | {name: build_fill_candidate(name) for name in filled}
    candidates[table.surrogate] = col(table.surrogate)
    per_entry_df = (
        versions_df.select(
            "*", explode_outer("metadata").alias("entry_key", "entry_value")
        )
        .groupBy(*table.key, "entry_key")
        .agg(
            F.min(struct(first_stamp.alias("stamp"), "is_new", *kept)).alias("first"),
            *(F.max(value).alias(name) for name, value in candidates.items()),
            F.max(build_versioned_value(entry_stamp_key, col("entry_value"))).alias(
                "entry"
            ),
        )
    )

    def collect_map(key: Column, value: Column) -> Column:
        return map_from_entries(
            sort_array(collect_list(when(isnotnull("entry_key"), struct(key, value))))
        )

    per_key_df = per_entry_df.groupBy(*table.key).agg(
        F.min("first").alias("first"),
        *(F.max(name).alias(name) for name in candidates),
        collect_map(col("entry_key"), col("entry.value")).alias("metadata"),
        collect_map(entry_stamp_key, col("entry.stamp")).alias("stamps"),
    )
    filled_stamps = [
        create_map(lit(name), col(f"{name}.claim.stamp")) for name in filled
    ]
    merged_columns = {
        **{name: col("first")[name] for name in kept},
        **{name: col("last")[name] for name in overwrite_columns},
        **{name: col(f"{name}.claim.value") for name in filled},
        time_column: col("last.stamp.at"),
        "file_id": col("last.stamp.file_id"),
        "stamps": map_concat(
            "stamps", create_map(lit("first"), col("first.stamp")), *filled_stamps
        ),
    }
    merged_df = per_key_df.select(
        *named(
            {name: merged_columns.get(name, col(name)) for name in table.stored_columns}
        )
    )
    return merged_df.unionByName(
        stored_df.join(incoming_keys_df, list(table.key), "left_anti")
    )
