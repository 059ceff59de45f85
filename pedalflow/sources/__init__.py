"""Readers and writers for CSV folders, API responses, input tables and the warehouse."""
