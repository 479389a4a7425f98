"""Shared streaming utilities: the file source, state store settings and query startup."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattmill.operators.frames import cached
from wattmill.schema import Table, to_ddl

# Corrections are accepted however late they arrive, so no watermark evicts state. RocksDB keeps it off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_LOCK = threading.Lock()

type Sink = Callable[[DataStreamWriter], DataStreamWriter]


def read_parquet_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, regardless of their age on arrival."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(to_ddl(table.columns))
        .options(**options)
        .parquet(folder)
    )


def start(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    Args:
        sink: Configures the writer's output destination.
        trigger_interval: How often to poll for new input, such as ``"1 minute"``. If omitted, the query
            processes all available input and stops, which suits scheduled runs.
        state_partitions: The number of state partitions for a new query; defaults to the session's shuffle
            partitions. Spark never coalesces them, so each adds overhead to every micro-batch.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    spark = stream_df.sparkSession
    settings = {
        name: spark.conf.get(name, default) for name, default in STATE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _SETTINGS_LOCK, _override_settings(spark, settings):
        return (
            sink(stream_df.writeStream)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def make_foreach_batch_sink(
    process_batch: Callable[[DataFrame], None], output_mode: str = "append"
) -> Sink:
    """Create a foreachBatch sink that caches each micro-batch so it is computed only once.

    Spark replays a batch after a failure, so ``process_batch`` must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df)

    return lambda writer: writer.outputMode(output_mode).foreachBatch(
        process_cached_batch
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
