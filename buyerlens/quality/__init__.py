"""Data quality checks, key audits and profiling for the exports and downstream tables."""
