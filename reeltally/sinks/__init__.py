"""Sinks for text reports, plain Parquet tables, and versioned tables with atomic commits."""
