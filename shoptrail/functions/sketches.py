"""Compact, mergeable set representations: approximate HyperLogLog sketches and exact bitmaps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 buckets use at most 16 kB and give a standard error of 0.8%, so a 5% error is six sigma.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a group's values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, HLL_LG_CONFIG_K)


def distinct_estimate(sketch: Column | str) -> Column:
    """Merge a group's sketches and return the approximate distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def bitmap_word_index(value: Column | str) -> Column:
    """Return the index of the 64-bit bitmap word that contains the bit for ``value``."""
    return F.shiftright(value, 6)


def bitmap_bit_mask(value: Column | str) -> Column:
    """Return the single-bit mask for ``value`` within its 64-bit bitmap word."""
    bit_position = F.pmod(value, F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
