"""Structured Streaming jobs: continuous ingestion, live dashboard tables and alerts."""
