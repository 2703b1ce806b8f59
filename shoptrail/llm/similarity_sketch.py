"""Shingle sets, fast similarity sketches and locality-sensitive hashing (LSH) bands.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sets match
in a coordinate with probability equal to their Jaccard similarity, and the number of matches obeys
Chernoff bounds as with independent MinHash functions. However, computing ``t`` coordinates for a
set of ``n`` elements takes ``n + t log t`` hashes instead of ``n * t``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shoptrail.llm.words import LOWER_CASED, Words, ngram_hashes

EMPTY_BIN = np.iinfo(np.uint64).max

# A bin value holds the hashing round in its high bits, followed by this many random bits.
_RANDOM_BITS = 48


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the shingle set for each text.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = Words(texts, LOWER_CASED)
        sizes = np.minimum(words.counts, shingle_words)
        counts = np.where(sizes, words.counts - sizes + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = ngram_hashes(words.hashes(), starts, np.repeat(sizes, counts))
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], sizes_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        bounds = zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        return [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in bounds]


def sketch(sets: ShingleSets, bins: int) -> np.ndarray:
    """Return one row of ``bins`` coordinates per set. All bins are filled unless the set is empty.

    Each round rehashes every element into a bin, and each bin keeps its minimum value. The first
    ``bins`` rounds choose bins at random, and the next ``bins`` visit each bin in turn. Earlier
    rounds always give smaller values, so a sketch is complete as soon as it has no empty bins.
    """
    sketches = np.full((len(sets.sizes), bins), EMPTY_BIN, np.uint64)
    pending = np.flatnonzero(sets.sizes)
    next_round = 0
    while len(pending):
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * bins), dtype=np.uint64
        )[:, None]
        sizes = sets.sizes[pending]
        elements = sets.hashes[concat_ranges(sets.offsets[pending], sizes)]
        hashes = mix64(elements + (rounds + 1) * GOLDEN_GAMMA)
        bin_indices = np.where(
            rounds < bins, (hashes >> 32) * bins >> 32, rounds - bins
        )
        values = rounds << _RANDOM_BITS | hashes & ((1 << _RANDOM_BITS) - 1)
        flat_indices = np.repeat(pending * bins, sizes) + bin_indices.view(np.int64)
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        pending = pending[sketches[pending].max(axis=1) == EMPTY_BIN]
        next_round += len(rounds)
    return sketches


@dataclass(frozen=True)
class Banding:
    """LSH banding for sketches of ``bands * rows`` coordinates.

    Two sketches form a candidate pair if they match on an entire band.
    """

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> "Banding":
        """Choose enough bands to meet ``false_negative_rate`` for pairs exactly at the threshold.

        Uses the most rows per band, up to 16, for which such a pair still matches on a band with
        probability at least 0.25.
        """
        rows = max(
            rows for rows in range(1, 17) if rows == 1 or threshold**rows >= 0.25
        )
        mismatch_prob = max(1 - threshold**rows, false_negative_rate)
        return cls(
            math.ceil(math.log(false_negative_rate) / math.log(mismatch_prob)), rows
        )

    def keys(self, sets: ShingleSets) -> np.ndarray:
        """Return one row of band keys per set."""
        bins = self.bands * self.rows
        coordinates = mix64(
            sketch(sets, bins) + np.arange(bins, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return coordinates.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
