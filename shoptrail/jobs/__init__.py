"""Batch jobs that write tables: reporting, loading and validation."""
