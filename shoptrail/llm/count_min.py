"""A count-min sketch for duplicate detection, sharded because it is too large for one machine.

Each data partition builds a sparse sketch: a list of the cells it increments. One task per shard
merges the sketches from all partitions and reports back to each which of its cells have a count of
at least two. Every cell of a repeated item reaches two, so false positives are possible but false
negatives are not (Cormode and Muthukrishnan, "An Improved Data Stream Summary", 2005).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    run_offsets,
    run_start_mask,
)
from shoptrail.llm.packing import pack_flags, pack_numbers, unpack_flags, unpack_numbers

# Two rows with eight cells per item give a false positive rate of about 1 in 70.
DEPTH = 2
CELLS_PER_ITEM = 8
MAX_SHARD_CELLS = 1 << 24


@dataclass(frozen=True)
class CountMin:
    """A sketch with ``DEPTH`` rows of ``width`` cells, flattened and split into shards."""

    width: int
    shard_cells: int

    @classmethod
    def for_items(cls, expected_items: int, least_shards: int) -> "CountMin":
        width = CELLS_PER_ITEM * max(expected_items, 1)
        return cls(width, min(MAX_SHARD_CELLS, -(-DEPTH * width // least_shards)))

    @property
    def shards(self) -> int:
        return -(-DEPTH * self.width // self.shard_cells)

    def sketch(self, items: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return a partition's shard ids and their packed cells, listing a cell at most twice."""
        cells = np.sort(self._cells(items), axis=None)
        is_counted = np.ones(len(cells), bool)
        is_counted[2:] = cells[2:] != cells[:-2]
        shards, cells = np.divmod(cells[is_counted], self.shard_cells)
        offsets = run_offsets(shards)
        return shards[offsets[:-1]], pack_numbers(cells, offsets)

    def merge(self, sketches: pa.Array) -> pa.Array:
        """Merge one shard's sketches, returning for each a bitmap of its cells with count >= 2."""
        cells, offsets = unpack_numbers(sketches)
        counters = np.zeros(self.shard_cells, np.uint32)
        np.add.at(counters, cells, np.uint32(1))
        is_first = run_start_mask(cells)
        is_first[offsets[:-1]] = True
        return pack_flags(
            counters[cells[is_first]] > 1, sizes_to_offsets(is_first)[offsets]
        )

    def seem_repeated(self, items: np.ndarray, bitmaps: pa.Array) -> np.ndarray:
        """Flag a partition's items with an estimated count >= 2, given its per-shard bitmaps."""
        cells, inverse = np.unique(self._cells(items).ravel(), return_inverse=True)
        is_repeated = unpack_flags(bitmaps, run_offsets(cells // self.shard_cells))
        return is_repeated[inverse].reshape(DEPTH, -1).all(axis=0)

    def _cells(self, items: np.ndarray) -> np.ndarray:
        rows = np.arange(DEPTH, dtype=np.uint64)[:, None]
        return (
            mix64(items + rows * GOLDEN_GAMMA) % self.width + rows * self.width
        ).view(np.int64)
