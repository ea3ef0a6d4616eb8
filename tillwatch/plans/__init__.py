"""Definitions of every table and report, expressed as DataFrame transformations."""
