"""Readers for landed files, raw feed tables and ingestion source lists."""
