"""Helpers for reading documents, building row keys, and filtering or updating rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    first,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from wattmill.llm.staging import stage
from wattmill.operators.frames import broadcast_if_small, struct_of

ROW_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``documents.parquet`` from a directory."""
    return spark.read.parquet(f"{directory}/documents.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a compact key for joining results back to their source rows, even with null or duplicate ids.

    Rows share a key if they have the same id, text and ``extra_cols`` values. Keys sort by id first.
    """
    return struct_of(doc_id=doc_id(), digest=xxhash64("text", *extra_cols)).alias(
        "row_key"
    )


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by ``keep_flags`` (``row_key``, ``kept``). A key with mixed flags keeps exactly one row.

    Only keys with a dropped row are joined, so texts are not shuffled if those keys are few enough to broadcast.
    """
    flags_by_key = keep_flags.groupBy("row_key").agg(
        bool_and("kept").alias("all_kept"), bool_or("kept").alias("one_kept")
    )
    keys_with_drops = stage(flags_by_key.filter(~col("all_kept")))
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    unaffected = keyed_docs.join(
        broadcast_if_small(keys_with_drops), "row_key", "left_anti"
    )
    duplicates = keyed_docs.join(
        broadcast_if_small(keys_with_drops.filter("one_kept")), "row_key", "left_semi"
    )
    return unaffected.unionByName(
        duplicates.groupBy("row_key").agg(first("row").alias("row"))
    ).select("row.*")


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct into document columns, replacing the text wherever ``new_text`` is not null.

    If the documents have an ``n_chars`` column, it is updated to the length of the new text.
    """
    row_schema = df.schema["row"].dataType
    updated_row = col("row").withField("text", coalesce("text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", coalesce(length, "row.n_chars"))
    return df.select("row", new_text.alias("text")).select(inline(array(updated_row)))
