"""File operations missing from the DataFrame API, for any file system that Spark can read."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmill.session import run_concurrently, new_scratch_path


class Storage:
    """A root folder on a Hadoop-compatible file system. Relative paths are resolved against it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = self._files.makeQualified(self._path(str(root))).toString()

    def resolve(self, path: str) -> str:
        """Return the fully qualified path."""
        return path if ":/" in path else f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path(self.resolve(path)))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the root."""
        return [
            entry.getPath().toString().removeprefix(f"{self.root}/")
            for entry in self._glob(pattern)
        ]

    def modified_at(self, path: str) -> datetime:
        """Return the modification time of a file or folder."""
        millis = self._files.getFileStatus(
            self._path(self.resolve(path))
        ).getModificationTime()
        return datetime.fromtimestamp(millis / 1_000, UTC)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(self.resolve(path)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, folder: str, file_name: str, text: str) -> bool:
        """Create a folder containing one small file. Return False if another writer created it first.

        The folder is staged under a temporary name and renamed into place. Where folder renames are
        atomic, it is never partially visible and never overwrites a concurrent writer's folder.
        """
        token = uuid.uuid4().hex
        staging_folder = f"{folder}.{token}.draft"
        for name, content in ((file_name, text), (token, "")):
            stream = self._files.create(
                self._path(self.resolve(f"{staging_folder}/{name}")), False
            )
            try:
                stream.write(content.encode())
            finally:
                stream.close()
        self._files.rename(
            self._path(self.resolve(staging_folder)), self._path(self.resolve(folder))
        )
        if not self.exists(folder):
            raise OSError(f"could not create {self.resolve(folder)}")
        return self.exists(f"{folder}/{token}")

    def _glob(self, pattern: str) -> Iterable:
        return self._files.globStatus(self._path(self.resolve(pattern))) or ()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a new shared scratch folder and delete it on exit."""
    storage = Storage(spark, new_scratch_path(spark, purpose))
    try:
        yield storage.root
    finally:
        storage._files.delete(storage._path(storage.root), True)


def materialize(
    rows: DataFrame, folder: str | None = None, *partition_by: str
) -> DataFrame:
    """Write rows to a new Parquet folder, by default in the scratch space, and read them back."""
    folder = folder or new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_all(
    tables: Mapping[str, DataFrame], folder: str | None = None
) -> dict[str, DataFrame]:
    """`materialize` several tables concurrently, each in a subfolder named after the table."""
    spark = next(iter(tables.values())).sparkSession
    folder = folder or new_scratch_path(spark, "tables")
    materialized_dfs = run_concurrently(
        spark,
        [partial(materialize, df, f"{folder}/{name}") for name, df in tables.items()],
    )
    return dict(zip(tables, materialized_dfs, strict=True))
