"""Spark session setup, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A Python worker holds two batches of file bodies at a time, and the batch size can only be set on the session.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Performance tuning only: every job produces the same result without these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Each row sent to Python is a whole file that grows when decompressed, so keep batches small.
    ARROW_BATCH_BYTES: "16m",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even 1 MB is worth parallelizing: that is seconds of parsing for files, or many daily partitions for facts.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One load generates a few hundred classes, which the next batch can reuse if they all stay cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("wattmill").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_recommended_setting(spark: SparkSession, key: str) -> None:
    """Apply one of the `RECOMMENDED_SETTINGS` for the rest of the session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, RECOMMENDED_SETTINGS[key])


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which all executors share and outlive."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure if any."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="wattmill-")
