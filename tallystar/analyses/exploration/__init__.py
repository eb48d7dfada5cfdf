"""Exploratory warehouse profiling: schemas, distinct values, value ranges and data quality."""
