"""Batch jobs that populate and maintain a warehouse. Each is safe to rerun after a failure."""
