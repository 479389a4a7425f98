"""Column expressions for file decoding, cell parsing, market time and metadata maps."""
