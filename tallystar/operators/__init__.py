"""Reusable DataFrame operators for building analyses.

Operators take DataFrames and column names and are independent of table storage. Each keeps its work distributed
across the cluster even under heavy key skew.
"""
