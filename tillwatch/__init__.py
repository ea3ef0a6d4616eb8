"""Tillwatch: a payment-risk lakehouse on open-source Spark.

Transactions, merchants and users land as files and move through bronze (raw), silver
(cleaned, deduplicated by ID, validated) and gold (risk KPIs). Rejected records are quarantined.
"""

__version__ = "0.1.0"
