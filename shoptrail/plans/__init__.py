"""Batch reports, implemented as functions that take DataFrames and return a DataFrame."""
