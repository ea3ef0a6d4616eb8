"""Parquet tables on a shared file system and the lakehouse storage layout."""
