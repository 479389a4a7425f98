"""Intermediate tables in the folder that ``spark.checkpoint.dir`` names.

A staged table cuts the lineage, outlives any executor, and fixes whatever depended on the order of its input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattmill.session import new_scratch_path

# Some staged rows are megabytes wide. Parquet must check sizes from the first row to keep row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def stage(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a new directory under ``parent_dir`` (the scratch space by default) and read it back."""
    path = _new_staging_path(df.sparkSession, parent_dir)
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(
    df: DataFrame, key: str, n_buckets: int, parent_dir: str | None = None
) -> DataFrame:
    """Like `stage`, but bucketed, so that grouping by ``key`` later shuffles only the other side.

    Spark stores bucketing metadata in its catalog. The entry is only needed to plan the read, so it is dropped
    immediately.
    """
    spark = df.sparkSession
    table_name = f"wattmill_staged_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(n_buckets, key)
    writer.saveAsTable(
        table_name, path=_new_staging_path(spark, parent_dir), **_WRITE_OPTIONS
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of finished jobs' shuffle files without waiting for Spark's next periodic GC."""
    # Spark's listeners retain the last query, and therefore its shuffles, until another query runs.
    spark.range(0).collect()
    spark._jvm.System.gc()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _new_staging_path(spark: SparkSession, parent_dir: str | None) -> str:
    return (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_scratch_path(spark, "corpus")
    )
