"""Predefined queries. Each takes (spark, folder) and returns a DataFrame.

The folder contains the input tables. If it is a built warehouse, its stored models are used. Queries that write
data take an optional `output` folder, which defaults to a scratch folder.
"""
