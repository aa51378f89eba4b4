"""Data sinks: Parquet tables that support overwrite, append and merge."""
