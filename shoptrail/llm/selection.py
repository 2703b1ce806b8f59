"""Filter a corpus by document ID without shuffling the text of unrelated documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup

# Maximum number of 64-bit words in the broadcast bitmap, regardless of the number of IDs.
FILTER_WORDS = 1 << 20


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for ``ids`` and definite non-matches.

    A null ``doc_id`` never matches. A bitmap of hashed IDs acts as a Bloom filter during the scan.
    With very many IDs the bitmap saturates and stops ruling rows out.
    """
    id_hash = F.when(
        F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long"))
    )
    word_index = F.pmod(F.shiftright(id_hash, 6), FILTER_WORDS).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, 64).cast("int")
    )
    bitmap = ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    probes = docs.select(F.struct("*").alias("doc"), word_index, bit_mask.alias("bit"))
    joined = probes.join(F.broadcast(bitmap), "word", "left")
    is_set = F.expr("coalesce(bits & bit, 0) != 0")
    return joined.filter(is_set).select("doc.*"), joined.filter(~is_set).select("doc.*")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    return _join_ids(split_by_ids(docs, ids)[0], ids, "left_semi").select(*docs.columns)


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``ids``."""
    candidates, unmatched = split_by_ids(docs, ids)
    return unmatched.unionByName(_join_ids(candidates, ids, "left_anti"))


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return lookup(docs, ids.select("doc_id").distinct(), "doc_id", how)
