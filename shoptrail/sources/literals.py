"""Small DataFrames built from job parameters, such as the steps of a page flow."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame that embeds ``rows`` as literals in the query plan.

    Unlike ``createDataFrame``, this does not start a Python worker, and it lets the optimizer
    prune plan branches whose input is empty.
    """
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    struct_array = F.array(*structs).cast(f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(struct_array)).limit(len(structs))
