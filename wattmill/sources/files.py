"""List, read and write individual files on the executors.

Spark's built-in file source skips empty files and names that begin with ``_`` or ``.``, and in streaming mode it never
reprocesses a path. All of these cases matter in a landing folder, so it is read through Arrow's file systems: local
and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import posixpath
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wattmill.session import ARROW_BATCH_BYTES, apply_recommended_setting

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_COLUMNS = {
    "raw_relpath": "string",
    "is_folder": "boolean",
    "modified_at": "timestamp",
    "length": "bigint",
}

# Return file bodies and folder entries to Spark in small batches, since converting to Arrow holds two copies in memory.
_BATCH_BYTES = 2 * 2**20
_BATCH_ENTRIES = 1_000


def expand_folders(
    entries_df: DataFrame, root: str, recursive: bool = False
) -> DataFrame:
    """Replace each folder in an `ENTRY_COLUMNS` DataFrame with its children, or all nested files if ``recursive``."""
    return entries_df.mapInArrow(
        partial(_list_entries, root=root, recursive=recursive),
        entries_df.schema.simpleString(),
    )


def with_bodies(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``body`` column with the content of the file at each row's ``raw_relpath``."""
    schema = files_df.withColumn("body", lit(None).cast("binary")).schema
    return files_df.mapInArrow(partial(_read_bodies, root=root), schema)


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``body`` to its ``raw_relpath``, overwriting existing files. Paths must stay under ``root``."""
    apply_recommended_setting(files_df.sparkSession, ARROW_BATCH_BYTES)
    written_df = files_df.select("raw_relpath", "body").mapInArrow(
        partial(_write, root=root), "raw_relpath string"
    )
    written_df.write.format("noop").mode("append").save()


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path.strip('/')}"
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _list_entries(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    file_system, base = _resolve_file_system(root)
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
        for folder in batch.filter(batch["is_folder"])["raw_relpath"].to_pylist():
            entries = file_system.get_file_info(
                fs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=recursive)
            )
            rows = (
                (
                    entry.path.removeprefix(f"{base}/"),
                    not entry.is_file,
                    (entry.mtime_ns or 0) // 1_000,
                    entry.size,
                )
                for entry in entries
                if entry.is_file
                or (entry.type == fs.FileType.Directory and not recursive)
            )
            for records in batched(
                (dict(zip(ENTRY_COLUMNS, row, strict=True)) for row in rows),
                _BATCH_ENTRIES,
            ):
                yield pa.RecordBatch.from_pylist(list(records), batch.schema)


def _read_bodies(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, base = _resolve_file_system(root)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for end, relpath in enumerate(batch["raw_relpath"].to_pylist(), start=1):
            with file_system.open_input_file(f"{base}/{relpath}") as file:
                bodies.append(file.read())
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(bodies) : end].append_column(
                    "body", pa.array(bodies, pa.binary())
                )
                bodies, buffered_bytes = [], 0


def _write(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    file_system, base = _resolve_file_system(root)
    for batch in batches:
        for relpath, body in zip(
            batch["raw_relpath"].to_pylist(), batch["body"], strict=True
        ):
            path = posixpath.normpath(f"{base}/{relpath}")
            if not path.startswith(f"{base}/"):
                raise ValueError(f"{relpath} leads out of {root}")
            file_system.create_dir(posixpath.dirname(path))
            with file_system.open_output_stream(path, compression=None) as file:
                file.write(body.as_buffer())
        yield batch.select(["raw_relpath"])
