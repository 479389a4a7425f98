"""Sort-based exact deduplication using only DataFrame functions.

Normalised texts are range-partitioned using sampled bounds. Spark's external sort makes identical texts adjacent
within each partition, and adjacent rows are compared by their full content, so hash collisions cannot cause false
matches. The texts are shuffled once.

A range bound may fall inside a duplicate group, which spreads even very large groups evenly. The first and last
runs of each partition are therefore compared across partitions afterwards, again by full content.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    replace,
    sha2,
    substring,
    when,
    xxhash64,
)

from wattmill.llm.corpus import doc_id, filter_documents, row_key, sanitized_text
from wattmill.llm.spans import typed_literal, let
from wattmill.llm.staging import get_shuffle_partitions, stage
from wattmill.operators.frames import struct_of

WHITE_SPACE = " \t\n\x0b\x0c\r"
SAMPLES_PER_RANGE = 40
RANGE_BOUND_BYTES = 24


def find_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITE_SPACE, ranges: int | None = None
) -> DataFrame:
    """Map each row to the canonical document of its duplicate group.

    The canonical document has the most code points before normalisation, with ties broken by smallest id, nulls
    last. Null, empty and blank texts are treated as equal. Exactly one row is kept per group, even if rows repeat.

    Args:
        ignored_chars: Characters to remove before comparing texts.
        ranges: Number of range partitions. Defaults to the session's shuffle partition count.

    Returns:
        One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
        normalised text) and ``row_key``.
    """
    ranges = ranges or get_shuffle_partitions(docs.sparkSession)
    bounds = _sample_range_bounds(docs, ignored_chars, ranges)
    with_range = _normalise_documents(docs, ignored_chars).withColumn(
        "range", _range_partition_id(_sort_key(), bounds)
    )
    runs = stage(_assign_run_ids(with_range.repartitionById(len(bounds) + 1, "range")))
    merged_runs = runs.join(
        broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    )
    canonical = coalesce("group_best", "run_best")
    return merged_runs.select(
        "doc_id",
        canonical.doc_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("opens_run") & (canonical.range == col("range"))).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITE_SPACE
) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs, ignored_chars))


def _normalise_documents(docs: DataFrame, ignored_chars: str) -> DataFrame:
    texts = docs.select(doc_id(), row_key(), sanitized_text())
    content = reduce(
        lambda text, char: replace(text, lit(char)), ignored_chars, col("text")
    )
    normalised = texts.select(
        "doc_id",
        "row_key",
        length("text").alias("n_chars"),
        content.cast("binary").alias("content"),
    )
    return normalised.withColumn("text_sha256", sha2("content", 256))


def _sort_key() -> Column:
    """Build the range partitioning key, which must stay short regardless of text length.

    The digest separates texts with a long common prefix, and the row key hash separates duplicates of the same text.
    """
    prefix = F.hex(substring("content", 1, RANGE_BOUND_BYTES))
    return concat_ws(
        " ", prefix, substring("text_sha256", 1, 16), F.hex(xxhash64("row_key"))
    )


def _sample_range_bounds(docs: DataFrame, ignored_chars: str, ranges: int) -> list[str]:
    """Pick evenly spaced bounds from about `SAMPLES_PER_RANGE` sampled rows per range. They only affect balance."""
    fraction = min(1.0, SAMPLES_PER_RANGE * ranges / max(docs.count(), 1))
    sample = _normalise_documents(docs.sample(fraction, seed=0), ignored_chars).select(
        _sort_key()
    )
    keys = sorted(key for (key,) in sample.collect())
    return (
        sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
        if keys
        else []
    )


def _range_partition_id(key: Column, bounds: list[str]) -> Column:
    """Find the key's partition id, the number of bounds less than or equal to it, by binary search."""
    bounds_array = typed_literal(bounds, "array<string>")
    strides = typed_literal(
        [2**power for power in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds_array, index + stride - 1) <= target, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(key, binary_search)


def _assign_run_ids(df: DataFrame) -> DataFrame:
    """Sort each partition and number its runs of identical content. Only its first and last rows keep their content."""
    sort_key_cols = substring("content", 1, RANGE_BOUND_BYTES), "text_sha256"
    tie_breakers = desc("n_chars"), asc_nulls_last("doc_id"), "row_key"
    window = Window.partitionBy("range").orderBy(
        *sort_key_cols, "content", *tie_breakers
    )
    prev_content = lag("content").over(window)
    is_last = lead("range").over(window).isNull()
    is_run_start = ~prev_content.eqNullSafe(col("content"))
    flagged = df.withColumns(
        {"opens_run": is_run_start, "at_edge": prev_content.isNull() | is_last}
    )
    rank_key = struct_of(
        shortness=-col("n_chars"),
        unnamed=isnull("doc_id"),
        doc_id=col("doc_id"),
        digest=col("row_key.digest"),
        range=col("range"),
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_run_ids = flagged.select(
        "doc_id",
        "row_key",
        "text_sha256",
        "range",
        "opens_run",
        count_if("opens_run").over(running_window).alias("run"),
        last(when(col("opens_run"), rank_key), ignorenulls=True)
        .over(running_window)
        .alias("run_best"),
        when(col("at_edge"), col("content")).alias("edge_content"),
    )
    return with_run_ids.withColumn(
        "run_size", count("*").over(Window.partitionBy("range", "run"))
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Compute the overall group size and canonical row for boundary runs. Returns at most two rows per partition."""
    boundary_rows = runs.filter(col("edge_content").isNotNull())
    content_window = Window.partitionBy("edge_content")
    return (
        boundary_rows.select("range", "run", "run_size", "run_best", "edge_content")
        .distinct()
        .select(
            "range",
            "run",
            F.sum("run_size").over(content_window).alias("group_size"),
            F.min("run_best").over(content_window).alias("group_best"),
        )
    )
