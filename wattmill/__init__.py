"""Spark jobs that load, validate and analyse Japanese electricity market and grid data."""

__version__ = "0.1.0"
