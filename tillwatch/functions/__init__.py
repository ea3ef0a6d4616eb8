"""Column expressions: cleaning, exact arithmetic, time and JSON."""
