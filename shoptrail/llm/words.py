"""Split a block of texts into words and compute 64-bit hashes of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from shoptrail.llm.texts import text_bytes

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


@dataclass(frozen=True)
class WordRule:
    """Defines which bytes are word characters and whether ASCII letters are lowercased."""

    is_word_byte: bytes
    lower_case: bool


_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

VERBATIM = WordRule(_NON_SPACE_TABLE, lower_case=False)
LOWER_CASED = WordRule(_NON_SPACE_TABLE, lower_case=True)
ALPHANUMERIC = WordRule(_ALPHANUMERIC_TABLE, lower_case=True)


class Words:
    """The words in a block of texts, indexed consecutively across texts.

    ``data`` holds the texts at ``text_offsets``, each followed by a space. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, self.text_offsets = text_bytes(delimited)
        content = data.tobytes().lower() if rule.lower_case else data.tobytes()
        self.data = np.frombuffer(content, np.uint8)
        self._in_word = np.frombuffer(content.translate(rule.is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def strings(self) -> pa.BinaryArray:
        return to_binary_array(
            sizes_to_offsets(self.ends - self.starts), self.data[self._in_word]
        )

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their offsets."""
        data = self.data.copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Hash each word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(u64_view[self.starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        idx = np.repeat(long_words, extra_chunks)
        offset = 8 * concat_ranges(1, extra_chunks)
        chunks = (
            u64_view[self.starts[idx] + offset]
            & _BYTE_MASKS[np.minimum(sizes[idx] - offset, 8)]
        )
        np.add.at(hashes, idx, mix64(mix64(chunks) + offset.view(np.uint64)))
        return mix64(hashes + sizes.view(np.uint64) * GOLDEN_GAMMA)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))


def ngram_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Hash each word n-gram with a polynomial rolling hash, so the cost is independent of n."""
    powers = np.cumprod(np.full(len(word_hashes), GOLDEN_GAMMA))
    inverse_powers = np.cumprod(np.full(len(word_hashes), _GOLDEN_INVERSE))
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
    )
