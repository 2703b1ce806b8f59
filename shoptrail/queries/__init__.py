"""Predefined queries that run each job and report with the shop's default parameters.

Each takes a Spark session and a data directory (see :class:`shoptrail.sources.tables.Tables`) and
returns a DataFrame. Queries that write tables or run a stream use a new directory under
``spark.checkpoint.dir`` and return the stored output.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    ad_streams,
    ads,
    behaviour,
    catalogue,
    models,
    reports,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (reports, catalogue, behaviour, ads, ad_streams, streams, models)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
