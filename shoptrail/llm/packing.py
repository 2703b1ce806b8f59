"""Vectorized encoding of many short integer or boolean lists as compact binary values.

Integer lists are delta-encoded and stored as varints with seven bits per byte (LEB128). The
encoding is lossless for all 64-bit integers, and ascending values typically take one or two bytes.
"""

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from shoptrail.llm.texts import text_bytes

_CONTINUATION_BIT = 0x80


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    deltas = np.diff(values, prepend=0)
    list_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[list_starts] = values[list_starts]
    deltas = deltas.view(np.uint64)
    sizes = np.ones(len(deltas), np.uint8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        sizes += deltas >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(deltas):
        has_more = deltas >= _CONTINUATION_BIT
        data[positions] = deltas.astype(np.uint8) | has_more.view(np.uint8) << 7
        deltas = deltas[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(byte_offsets[offsets], data)


def unpack_numbers(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_numbers` into the original values and offsets."""
    data, byte_offsets = text_bytes(packed)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    deltas = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for i in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > i)
        deltas[pending] = (
            deltas[pending] << 7 | data[ends[pending] - i] - _CONTINUATION_BIT
        )
    offsets = np.searchsorted(ends, byte_offsets)
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def pack_flags(flags: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    byte_offsets = sizes_to_offsets(-(-np.diff(offsets) // 8))
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))] = flags
    return to_binary_array(byte_offsets, np.packbits(bits))


def unpack_flags(packed: pa.Array | pa.ChunkedArray, offsets: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`pack_flags`, given the offsets it was packed with."""
    data, byte_offsets = text_bytes(packed)
    return np.unpackbits(data).view(bool)[
        concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))
    ]
