"""Local alignment of two sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell packs its alignment's start index into this many low bits, with the score above them.
_START_BITS = 32


class Alignment(NamedTuple):
    """An alignment score and the aligned passage span, ``[start, end)``."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the highest-scoring local alignment of ``item`` and ``passage``.

    Only one row of the DP matrix is stored. The gap penalty is linear, so gaps within a row reduce
    to a cumulative maximum and the row update can be vectorized.
    """
    base_row = np.arange(len(passage) + 1)
    gap_penalties = base_row * (GAP << _START_BITS)
    row, best = base_row, Alignment(0, 0, 0)
    for element in item:
        diagonal = np.where(
            passage == element, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        diagonal += row[:-1]
        row = np.maximum(row + (GAP << _START_BITS), base_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
