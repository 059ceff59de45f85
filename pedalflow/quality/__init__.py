"""Data quality tests and table profiling."""
