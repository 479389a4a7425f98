"""Reports. Each takes a SparkSession and the location of the tables, and returns a DataFrame.

A location is a warehouse or a plain folder with one ``<table>.parquet`` per table. Reports never modify it.
Any side outputs are written to ``output``, which defaults to a new folder in the scratch space.
"""

from importlib.resources import files


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB query used to verify the named report's results."""
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
