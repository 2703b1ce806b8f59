"""Fingerprint documents with closed syncmers, using built-in Spark functions.

A k-mer is a sequence of k symbols. It is a closed syncmer if its first or last s-mer (s < k) has
the minimum hash (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection is
context-independent, so a passage has the same anchors in every document, and every passage of
``2k - s - 1`` symbols contains at least one anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup

# Thai, Lao, kana and Han are written without spaces, so each character is a separate symbol.
WORD_PATTERN = r"[^\s฀-໿⺀-鿿]+|\S"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths in symbols, and the regex that matches one symbol."""

    k: int = 6
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("An s-mer must be shorter than a k-mer, and not empty.")

    def anchors(self, text: Column) -> Column:
        """Return the zero-based symbol ``position`` and 64-bit ``hash`` of each closed syncmer."""
        return self._map_anchors(
            text,
            lambda pos, hashed: F.struct(pos.alias("position"), hashed.alias("hash")),
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the top 32 bits of each anchor hash as space-separated hex, in text order.

        Falls back to hashing the full text if it has no anchors. Null is treated as empty.
        """
        text = F.coalesce(text, F.lit(""))
        anchors = F.array_join(
            self._map_anchors(text, lambda _, hashed: _short_hex(hashed)), " "
        )
        text_hash = _short_hex(F.xxhash64(text))
        return _let(
            anchors, lambda joined: F.when(joined == "", text_hash).otherwise(joined)
        )

    def _map_anchors(
        self, text: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        last_offset = self.k - self.s

        def hash_smers(symbols: Column) -> Column:
            return F.transform(
                _window_starts(symbols, self.s),
                lambda pos: F.xxhash64(*(_get(symbols, pos, i) for i in range(self.s))),
            )

        def select_syncmers(smers: Column) -> Column:
            def is_minimum(pos: Column, offset: int) -> Column:
                others = (
                    _get(smers, pos, i) for i in range(last_offset + 1) if i != offset
                )
                return reduce(
                    and_, (_get(smers, pos, offset) <= other for other in others)
                )

            def hash_kmer(pos: Column) -> Column:
                covering_offsets = [*range(0, last_offset, self.s), last_offset]
                return F.xxhash64(*(_get(smers, pos, i) for i in covering_offsets))

            starts = _window_starts(smers, last_offset + 1)
            closed = F.filter(
                starts, lambda pos: is_minimum(pos, 0) | is_minimum(pos, last_offset)
            )
            return F.transform(closed, lambda pos: func(pos, hash_kmer(pos)))

        symbols = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbol), 0
        )
        return _let(_let(symbols, hash_smers), select_syncmers)


def fingerprint_documents(
    docs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add a ``fingerprint`` of each row's full text. Equal texts have equal fingerprints."""
    return docs.withColumn("fingerprint", syncmers.fingerprint(F.col("text")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets, from 0 to 1."""
    anchors = F.split(left, " "), F.split(right, " ")
    return F.size(F.array_intersect(*anchors)) / F.size(F.array_union(*anchors))


def copied_regions(
    docs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig(), min_anchors: int = 2
) -> DataFrame:
    """Find regions copied from earlier documents by matching anchors and their positions.

    Each anchor is joined to its first occurrence in the lowest-id document containing it, so the
    output grows linearly rather than quadratically with the number of copies. Matches with the same
    ``source_id`` and relative offset form a region, described by its symbol range [``start``,
    ``end``), its ``source_start`` and ``n_anchors``. Rows with a null id or text are ignored, and
    duplicate rows are counted once.
    """
    anchors = (
        docs.dropna(subset="doc_id")
        .select("doc_id", F.inline_outer(syncmers.anchors(F.col("text"))))
        .dropna(subset="hash")
    )
    sources = anchors.groupBy("hash").agg(
        F.min(F.struct("doc_id", "position")).alias("source"),
        F.max("doc_id").alias("last_id"),
    )
    shift = (F.col("source.position") - F.col("position")).alias("shift")
    return (
        lookup(anchors, sources.filter("source.doc_id < last_id"), "hash")
        .filter("source.doc_id < doc_id")
        .groupBy("doc_id", F.col("source.doc_id").alias("source_id"), shift)
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + syncmers.k).alias("end"),
            F.min("source.position").alias("source_start"),
            F.count_distinct("position").alias("n_anchors"),
        )
        .filter(F.col("n_anchors") >= min_anchors)
        .drop("shift")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _window_starts(items: Column, size: int) -> Column:
    """Return the start index of every sliding window of ``size`` items."""
    last = F.size(items) - size
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(
        F.array().cast("array<int>")
    )


def _get(items: Column, pos: Column, offset: int) -> Column:
    return items[pos + offset] if offset else items[pos]


def _short_hex(hashed: Column) -> Column:
    return F.hex(F.shiftrightunsigned(hashed, 32))
