"""Queries that run each corpus operator on a directory's full ``documents`` table and return a flat report.

Large outputs, such as token ids and span lists, are reported as digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from wattmill.llm import bpe, pii, pitman_yor
from wattmill.llm.corpus import read_documents
from wattmill.llm.exact_dedup import find_exact_duplicates
from wattmill.llm.jaccard_join import cluster_similar_documents
from wattmill.llm.license_scan import scan_licenses
from wattmill.llm.packing import pack_best_fit
from wattmill.llm.pieces import tokenize_and_split
from wattmill.llm.quality import assess_quality
from wattmill.llm.secret_rules import BASE_RULES
from wattmill.llm.secret_scan import find_secrets
from wattmill.llm.spans import listing

# DuckDB SQL equivalent of `exact_duplicates`. Assumes unique document ids.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW best AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(read_documents(spark, location), ranks).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    return (
        bpe.decode(encoded, ranks)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII regex match counts and digest, plus all spans including model detections."""
    return _build_span_report(
        pii.detect_pii(read_documents(spark, location)), list(pii.PATTERNS)
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's cluster and edge count at a Jaccard similarity threshold of 0.8 over word 5-grams."""
    return cluster_similar_documents(read_documents(spark, location)).drop("row_key")


def licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's base licence phrase positions and the labels from phrase and signature rule matches."""
    starts = col("phrases.start").cast("array<bigint>")
    return scan_licenses(read_documents(spark, location)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        _format_labels(col("phrases")).alias("base_labels"),
        _format_labels(concat("phrases", "detections")).alias("labels"),
        "score",
        _format_labels(col("detections")).alias("resolved_labels"),
    )


def secrets(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's base secret rule match counts and digest, plus all spans including paired weak matches."""
    return _build_span_report(
        find_secrets(read_documents(spark, location)),
        [rule.kind for rule in BASE_RULES],
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus, with the rest held out.

    Documents with a null id are never held out.
    """
    docs = read_documents(spark, location)
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = pitman_yor.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate line count and filter result."""
    results = assess_quality(read_documents(spark, location))
    return results.withColumn("n_boilerplate_lines", size("boilerplate_lines")).drop(
        "boilerplate_lines", "row_key"
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Run `build_packing_report` on all documents."""
    return build_packing_report(read_documents(spark, location))


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Return each document chunk's token id checksum and position in a packed 2,048-token sequence."""
    return pack_best_fit(
        tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, location)).drop("row_key")


def _format_labels(matches: Column) -> Column:
    return array_join(
        sort_array(array_distinct(transform(matches, lambda match: match.label))), ","
    )


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listing(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        listing(col("spans")).alias("spans"),
    )
