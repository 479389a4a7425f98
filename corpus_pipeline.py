"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All stages except the last
preserve the input schema. The first stage filters out null or empty text; later stages treat it as an empty
document if called with it directly. The second stage deduplicates repeated rows.
"""

from pyspark.sql import DataFrame, SparkSession

from wattmill.llm.corpus import read_documents
from wattmill.llm.exact_dedup import drop_exact_duplicates
from wattmill.llm.jaccard_join import drop_near_duplicates
from wattmill.llm.quality import clean_documents
from wattmill.llm.queries import build_packing_report
from wattmill.llm.secret_scan import redact_secrets
from wattmill.llm.staging import release_shuffles, stage
from wattmill.sources.storage import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate lines and drop documents that are short, repetitive or lose too much content."""
    return clean_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity of at least 0.8 over word 5-grams)."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return build_packing_report(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is materialized as Parquet; only the last is kept."""
    docs, (*cleaning_stages, packing_stage) = (
        read_documents(spark, sf_dir),
        dict(STAGES).values(),
    )
    with scratch_folder(spark, "pipeline") as scratch_dir:
        for transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir), scratch_dir)
            release_shuffles(spark)
        return stage(packing_stage(spark, docs, sf_dir))
