"""Shuffle billions of small numeric records as compressed blocks, called parcels.

A record of three numbers takes about 40 bytes as a Spark row and about 5 in a parcel. A DataFrame of parcels
follows `SCHEMA`. Spark groups the parcels by shard, and a task reads all records of one shard as arrays.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattmill.llm.batches import segment_offsets, release_memory, find_runs
from wattmill.llm.staging import get_shuffle_partitions, stage_bucketed
from wattmill.operators.frames import union_all

SCHEMA = "shard bigint, kind string, parcel binary"
_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.string(), "parcel": pa.binary()}
)

ShardFunction = Callable[[int, pa.Table], Iterable[pa.Table]]


class RecordType:
    """A named record schema with a NumPy dtype for each field."""

    def __init__(self, name: str, **fields: str) -> None:
        self.name = name
        self._fields = {field: np.dtype(dtype) for field, dtype in fields.items()}

    def send(self, shard: int | np.ndarray, **columns: np.ndarray | float) -> pa.Table:
        """Serialize records into one parcel per target shard, preserving order. Scalars are broadcast to columns."""
        values = (
            np.atleast_1d(columns[field]).astype(dtype, copy=False)
            for field, dtype in self._fields.items()
        )
        shards, *arrays = np.broadcast_arrays(shard, *values)
        if np.ndim(shard):
            shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
            order = np.argsort(shards, stable=True)
            starts, _ = find_runs(shards[order])
            target_shards, row_indices = (
                shards[order[starts]],
                np.split(order, starts)[1:],
            )
        else:
            target_shards = shards[:1]
            row_indices = [slice(None)] * len(target_shards)
        compressor = zstandard.ZstdCompressor(level=1)
        parcels = [
            _compress_arrays(compressor, [array[indices] for array in arrays])
            for indices in row_indices
        ]
        return pa.table(
            [target_shards.astype(np.int64), [self.name] * len(parcels), parcels],
            schema=_ARROW_SCHEMA,
        )

    def read(self, parcels: pa.Table) -> SimpleNamespace:
        """Deserialize the parcels of this record type into one array per field."""
        record_size = sum(dtype.itemsize for dtype in self._fields.values())
        tagged_parcels = zip(
            parcels["kind"].to_pylist(), parcels["parcel"], strict=True
        )
        buffers = [
            parcel.as_buffer() for kind, parcel in tagged_parcels if kind == self.name
        ]
        offsets = segment_offsets(
            [zstandard.frame_content_size(parcel) // record_size for parcel in buffers]
        )
        records = {
            field: np.empty(offsets[-1], dtype) for field, dtype in self._fields.items()
        }
        decompressor = zstandard.ZstdDecompressor()
        for parcel, (start, end) in zip(buffers, pairwise(offsets), strict=True):
            with decompressor.stream_reader(parcel) as reader:
                for array in records.values():
                    if reader.readinto(array[start:end]) < array[start:end].nbytes:
                        raise ValueError(f"a parcel of {self.name} is cut short")
        return SimpleNamespace(**records)

    def among(self, parcels: pa.Table) -> pa.Table:
        """Filter an Arrow table to the parcels of this record type, without decompressing them."""
        return parcels.filter(pc.equal(parcels["kind"], self.name)).cast(_ARROW_SCHEMA)

    def of(self, parcels: DataFrame) -> DataFrame:
        """Filter a DataFrame to the parcels of this record type."""
        return parcels.filter(col("kind") == self.name)


def apply_per_shard(
    func: ShardFunction,
    *dfs: DataFrame,
    resident: DataFrame | None = None,
    schema: str = SCHEMA,
) -> DataFrame:
    """Shuffle the parcels by shard and call ``func`` with each shard's ID and parcels.

    Args:
        resident: Additional parcels from a table bucketed by `stage_by_shard`. They are cogrouped with the others
            without being shuffled.
    """

    def apply_grouped(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        for table in func(key[0].as_py(), pa.Table.from_batches(batches)):
            yield from table.to_batches()

    def apply_cogrouped(
        key: tuple[pa.Scalar, ...], resident_table: pa.Table, shuffled_table: pa.Table
    ) -> pa.Table:
        release_memory()
        parcels = pa.concat_tables(
            [resident_table.cast(_ARROW_SCHEMA), shuffled_table.cast(_ARROW_SCHEMA)]
        )
        return pa.concat_tables(func(key[0].as_py(), parcels))

    grouped = union_all(dfs).groupBy("shard")
    if resident is None:
        return grouped.applyInArrow(apply_grouped, schema)
    return (
        resident.groupBy("shard").cogroup(grouped).applyInArrow(apply_cogrouped, schema)
    )


def stage_by_shard(
    parcels: DataFrame, n_shards: int, within: str | None = None
) -> DataFrame:
    """Stage already shuffled parcels bucketed by shard, so that later steps can read them without a shuffle."""
    return stage_bucketed(
        parcels,
        "shard",
        max(n_shards, get_shuffle_partitions(parcels.sparkSession)),
        within,
    )


def _compress_arrays(
    compressor: zstandard.ZstdCompressor, arrays: list[np.ndarray]
) -> bytes:
    stream = compressor.compressobj(size=sum(array.nbytes for array in arrays))
    return b"".join(
        [
            *(stream.compress(np.ascontiguousarray(array)) for array in arrays),
            stream.flush(),
        ]
    )
