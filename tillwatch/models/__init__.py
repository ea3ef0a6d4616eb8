"""Risk models trained on the silver and gold tables."""
