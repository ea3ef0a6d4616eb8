"""Incremental flows that process new data, commit it exactly once and then stop."""
