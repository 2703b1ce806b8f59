"""Batch and streaming analytics for an online shop's visit log and ad clicks, on PySpark."""
