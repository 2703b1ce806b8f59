"""A keyed permutation of an integer range that requires no lookup table or coordination."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shoptrail.llm.arrays import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``.

    An eight-round Feistel network permutes a domain rounded up to the next power of four.
    Out-of-range outputs are re-encrypted until they are in range (cycle-walking; Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002), which takes at most four passes on average.
    """

    size: int
    key: str

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encipher)

    def invert(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._decipher)

    def _walk(self, indices: np.ndarray, cipher: Callable) -> np.ndarray:
        indices = np.asarray(indices).astype(np.uint64)
        if (indices >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(indices))
        while len(pending):
            left, right = cipher(
                indices[pending] >> self._half_bits, indices[pending] & self._mask
            )
            indices[pending] = left << self._half_bits | right
            pending = pending[indices[pending] >= self.size]
        return indices.astype(np.int64)

    def _encipher(self, left: np.ndarray, right: np.ndarray) -> tuple:
        for round_key in self._layer_keys():
            left, right = right, left ^ (mix64(right + round_key) & self._mask)
        return left, right

    def _decipher(self, left: np.ndarray, right: np.ndarray) -> tuple:
        for round_key in self._layer_keys()[::-1]:
            left, right = right ^ (mix64(left + round_key) & self._mask), left
        return left, right

    def _layer_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _mask(self) -> int:
        return (1 << self._half_bits) - 1
