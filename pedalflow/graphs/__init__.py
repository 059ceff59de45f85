"""Iterative, join-based graph algorithms for the station network."""
