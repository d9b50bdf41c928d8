"""Structured Streaming jobs that incrementally process Parquet files arriving in a directory."""
