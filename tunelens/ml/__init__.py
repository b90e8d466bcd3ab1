"""Popularity regression with Spark MLlib: training rows, encoding, models, metrics."""
