"""Schedulable jobs. Each reads from and writes to a lakehouse."""
