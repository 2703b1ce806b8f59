"""Helpers for combining boolean predicates."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with AND. Empty input evaluates to true."""
    return reduce(and_, predicates, F.lit(True))


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with OR. Empty input evaluates to false."""
    return reduce(or_, predicates, F.lit(False))
