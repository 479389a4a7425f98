"""Export query results as CSV or JSON files that other tools can read back unchanged.

The output folder must not exist yet. Each task writes at least one file, so an export can be of any size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, rpad, when
from pyspark.sql.types import StructType, TimestampNTZType

from wattmill.operators.frames import cached

FORMATS = ("json", "csv")

# Fields may contain line breaks, so a CSV file is not splittable and is read by one task. This limit is about 25 MB.
CSV_MAX_ROWS_PER_FILE = 250_000

# Standard CSV: quotes are escaped by doubling, whitespace is preserved, and null is an empty field.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export(rows: DataFrame, folder: str, file_format: str = "json") -> None:
    """Write rows in one of the supported `FORMATS`."""
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose from {FORMATS}")
    (write_csv if file_format == "csv" else write_json)(rows, folder)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV with a header in each file and timestamps as ``YYYY-MM-DD HH:MM:SS``.

    Each file has at most `CSV_MAX_ROWS_PER_FILE` rows. An empty DataFrame produces empty output with no header.
    The input is cached so that the emptiness check does not run the query a second time.
    """
    with cached(rows):
        formatted_df = rows.withColumns(
            {
                name: col(name).cast("string")
                for name in _get_timestamp_ntz_columns(rows.schema)
            }
        )
        write_options = {
            "header": not rows.isEmpty(),
            "maxRecordsPerFile": CSV_MAX_ROWS_PER_FILE,
        }
        formatted_df.write.options(**_CSV_DIALECT | write_options).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` and cast it to ``schema``."""
    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    raw_df = (
        spark.read.schema(string_schema)
        .options(**_CSV_DIALECT, multiLine=True)
        .csv(folder)
    )
    return raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))


def write_json(rows: DataFrame, folder: str) -> None:
    """Write JSON Lines, keeping null fields and formatting timestamps as ISO 8601 without a time zone."""
    formatted_df = rows.withColumns(
        {
            name: _format_iso_timestamp(col(name))
            for name in _get_timestamp_ntz_columns(rows.schema)
        }
    )
    formatted_df.write.json(folder, ignoreNullFields=False)


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_json` using ``schema``, leaving ``timestamp_ntz`` columns as strings."""
    timestamp_columns = _get_timestamp_ntz_columns(schema)
    read_schema = StructType()
    for field in schema:
        read_schema.add(
            field.name, "string" if field.name in timestamp_columns else field.dataType
        )
    return spark.read.schema(read_schema).json(folder)


def _get_timestamp_ntz_columns(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]


def _format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``2024-03-31T00:05:00``, appending six-digit microseconds only if nonzero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)
