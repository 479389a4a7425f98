"""Document quality metrics and per-host boilerplate removal.

A single pass computes each document's metrics and hashes its normalised lines, so the assessment shuffles hashes
instead of text. Spark counts the distinct documents containing each line per host, flags lines above the thresholds
as boilerplate, and rejects documents with too little remaining content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wattmill.llm.batches import (
    chunks,
    factorize,
    hash_segments,
    hash_strings,
    list_lengths,
    segment_ids,
    segment_positions,
    segment_sums,
    split_words,
    to_list_array,
)
from wattmill.llm.corpus import ROW_KEY_TYPE, row_key, sanitized_text, replace_text
from wattmill.llm.spans import let
from wattmill.llm.staging import stage
from wattmill.operators.skew import salted_join

SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_PROFILE_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, host bigint, content bigint, {', '.join(f'{name} bigint' for name in METRIC_COLUMNS)},"
    " lines array<struct<line_no: int, line: bigint, line_words: bigint>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    Attributes:
        min_words: Minimum word count for a document to pass.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated trigrams.
        max_line_docs: A line is boilerplate if its per-host document frequency exceeds both this count and
            ``max_line_share``.
        max_line_share: Threshold on the fraction of a host's documents that contain a line.
        line_docs_ceiling: Per-host document frequency above which a line is always boilerplate.
        min_words_left: A document that has lines removed is flagged ``depleted`` if fewer words than this remain.
        min_share_left: It is also flagged ``depleted`` if less than this fraction of its words remains.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 5
    max_line_share: float = 0.02
    min_words_left: int = 25
    min_share_left: float = 0.4
    line_docs_ceiling: int = 50


def assess_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, detect boilerplate lines and flag which documents to keep.

    Lines are normalised by lowercasing, replacing each run of digits with a single zero, and collapsing whitespace.
    Documents with identical normalised lines are counted once, so duplicate pages do not become boilerplate.
    Documents with a null host are grouped together. Null or blank text has no words and fails.

    Returns:
        One row per input row: ``doc_id``; ``n_words``; ``word_chars`` (code points in words); ``n_symbols``;
        ``n_dup_lines`` (non-blank exact duplicates of an earlier line); ``n_repeat_words``; ``base_failed``
        (too short or too repetitive); ``kept``; ``depleted``; ``n_words_left``; ``boilerplate_lines`` (zero-based
        line numbers); and ``row_key``.
    """
    texts = docs.select(
        row_key(host_col), xxhash64(host_col).alias("host"), sanitized_text()
    )
    profiles = stage(
        texts.mapInArrow(_profile_documents, _PROFILE_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    lines = profiles.select("row", "host", "content", inline("lines"))
    line_counts = stage(_count_documents_per_line(lines))
    boilerplate = _find_boilerplate_lines(line_counts, profiles, thresholds)
    removed_lines = salted_join(
        lines.drop("content"),
        boilerplate,
        ["host", "line"],
        "row",
        "left_semi",
        sizes=line_counts,
    )
    removal_stats = removed_lines.groupBy("row").agg(
        sort_array(collect_list("line_no")).alias("lost_lines"),
        F.sum("line_words").alias("lost_words"),
    )
    n_words = col("n_words")
    n_words_left = n_words - coalesce("lost_words", lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    depleted = (n_words_left < n_words) & (
        (n_words_left < thresholds.min_words_left)
        | (n_words_left < thresholds.min_share_left * n_words)
    )
    return profiles.join(removal_stats, "row", "left").select(
        "row_key.doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        n_words_left.alias("n_words_left"),
        coalesce("lost_lines", array()).alias("boilerplate_lines"),
        "row_key",
    )


def clean_documents(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with boilerplate lines removed and all columns preserved."""
    changes = assess_quality(docs, host_col, thresholds).filter(
        ~col("kept") | (size("boilerplate_lines") > 0)
    )
    changes = changes.select("row_key", "kept", "boilerplate_lines").distinct()
    joined = docs.select(row_key(host_col), struct("*").alias("row")).join(
        changes.hint("shuffle_hash"), "row_key", "left"
    )

    def remove_boilerplate(lines):
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "boilerplate_lines"
        )
        return array_join(transform(retained_indices, lambda idx: lines[idx]), "\n")

    cleaned_text = when(col("kept"), let(split("row.text", "\n"), remove_boilerplate))
    return replace_text(joined.filter(coalesce("kept", lit(True))), cleaned_text)


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    """Count distinct documents (``n_docs``) and occurrences (``count``) for each line repeated within a host."""
    per_document = lines.groupBy("host", "line", "content").count()
    per_line = per_document.groupBy("host", "line").agg(
        count("*").alias("n_docs"), F.sum("count").alias("count")
    )
    return per_line.filter(col("count") > 1)


def _find_boilerplate_lines(
    line_counts: DataFrame, profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    host_counts = profiles.groupBy("host").agg(
        count_distinct("content").alias("host_docs")
    )
    n_docs = col("n_docs")
    ceiling = thresholds.line_docs_ceiling
    frequent_lines = salted_join(
        line_counts.filter(n_docs > min(thresholds.max_line_docs, ceiling)),
        host_counts,
        ["host"],
        "line",
    )
    exceeds_share = n_docs > thresholds.max_line_share * col("host_docs")
    return frequent_lines.filter(exceeds_share | (n_docs > ceiling)).select(
        "host", "line"
    )


def _profile_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        lines_by_doc = pc.split_pattern(chunk["text"], "\n")
        lines = lines_by_doc.flatten()
        n_lines = list_lengths(lines_by_doc)
        words = split_words(lines)
        n_words = segment_sums(words.counts, n_lines)
        is_nonblank = words.counts > 0
        n_nonblank = segment_sums(is_nonblank, n_lines)

        normalised = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), "[0-9]+", "0"
        )
        line_hashes = hash_segments(
            hash_strings(normalised)[words.codes], words.counts[is_nonblank]
        )
        line_fields = [
            segment_positions(n_lines)[is_nonblank].astype(np.int32),
            line_hashes.view(np.int64),
            words.counts[is_nonblank],
        ]
        symbol_counts = pc.count_substring_regex(
            words.distinct, SYMBOL_PATTERN
        ).to_numpy()
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "host": chunk["host"],
                "content": hash_segments(line_hashes, n_nonblank).view(np.int64),
                "n_words": n_words,
                "word_chars": segment_sums(
                    pc.utf8_length(words.distinct).to_numpy()[words.codes], n_words
                ),
                "n_symbols": segment_sums(symbol_counts[words.codes], n_words),
                "n_dup_lines": n_nonblank
                - _count_distinct(factorize(lines)[is_nonblank], n_nonblank),
                "n_repeat_words": _count_repeat_words(words.codes, n_words),
                "lines": to_list_array(
                    pa.StructArray.from_arrays(
                        line_fields, ["line_no", "line", "line_words"]
                    ),
                    n_nonblank,
                ),
            }
        )


def _count_distinct(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.unique(segment_ids(lengths) << 32 | codes) >> 32, minlength=len(lengths)
    )


def _count_repeat_words(codes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count, per document, the words covered by a trigram that occurs more than once in that document."""
    doc_idx = segment_ids(n_words)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    ngram_ids = doc_idx[starts]
    for offset in range(3):
        ngram_ids = factorize(ngram_ids << 32 | codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return segment_sums(covered, n_words)
