"""Fixtures for building small test corpora. All text is synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "kept",
    "count",
    "ids",
    "spans",
    "range",
    "content",
    "host",
    "id",
    "_salt",
    "length",
)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for 3-partition DataFrames of (doc_id, text[, source]) rows plus conflicting extra columns."""

    def make_documents(rows):
        records = [
            dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows
        ]
        table = pa.Table.from_pylist(
            records,
            pa.schema({"doc_id": "int64", "text": "string", "source": "string"}),
        )
        extra_cols = {"n_chars": length("text").cast("long")} | dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, lit("extra")
        )
        return spark.createDataFrame(table).withColumns(extra_cols).repartition(3)

    return make_documents
