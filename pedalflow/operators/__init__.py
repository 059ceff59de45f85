"""DataFrame transformations for data cleaning, marts and downstream analytics."""
