"""Bike-share demand analytics on Spark: load, clean, enrich, aggregate, test and analyse trips."""
