"""Data sources: a broker topic, capture files or a folder of Parquet tables."""
