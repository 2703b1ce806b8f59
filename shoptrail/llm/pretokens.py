r"""Split texts into the pre-tokens of byte-level tokenizers, and number the different ones.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but is found with array operations, so that no Python object is made for a pre-token.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.arrays import to_binary_array, concat_ranges, run_start_mask
from shoptrail.llm.texts import iter_text_blocks, text_bytes

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"
_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded texts, with the distinct pre-tokens in ``words``.

    Each entry in ``parts`` holds the pre-token ids and per-text offsets for one block of texts.
    """

    words: pa.BinaryArray
    parts: list[tuple[np.ndarray, np.ndarray]]


class PreTokenizer:
    """Splits texts into pre-tokens. Each of the ``special_tokens`` is always a single pre-token."""

    def __init__(self, special_tokens: Sequence[bytes] = ()):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(128)

    def split(self, texts: pa.Array | pa.ChunkedArray) -> PreTokens:
        chunks, text_offsets = [], []
        for block in iter_text_blocks(texts):
            data, offsets = text_bytes(block)
            boundaries = np.flatnonzero(self._cuts(data, offsets))
            chunks.append(to_binary_array(boundaries, data))
            text_offsets.append(np.searchsorted(boundaries, offsets))
        non_empty = pa.chunked_array(
            [chunk for chunk in chunks if len(chunk)], pa.binary()
        )
        encoded = non_empty.dictionary_encode().chunks
        ids = (chunk.indices.to_numpy() for chunk in encoded)
        parts = [
            (next(ids) if bounds[-1] else np.zeros(0, np.int32), bounds)
            for bounds in text_offsets
        ]
        return PreTokens(
            encoded[-1].dictionary if encoded else pa.array([], pa.binary()), parts
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, with a trailing end sentinel."""
        content = data.tobytes()
        special_spans = self._find_special(content, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans.ravel()] = True
        char_classes = self._byte_kinds(data, content)
        is_start = np.append(run_start_mask(char_classes), True) | is_hard_boundary

        # Split off the last whitespace character before a word. A plain space prefixes that word.
        is_whitespace = char_classes == _SPACE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_plain_space = data[:-1] == ord(" ")
        is_start[1:-1] &= ~(is_last_whitespace & is_plain_space)
        is_start[:-2] |= is_last_whitespace & is_plain_space
        other_whitespace = np.flatnonzero(is_last_whitespace & ~is_plain_space)
        while (is_continuation := data[other_whitespace] & 0xC0 == 0x80).any():
            other_whitespace -= is_continuation
        is_start[other_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, byte in enumerate(suffix, start=1):
                matches = matches[~is_hard_boundary[matches + distance]]
                matches = matches[data[matches + distance] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return is_start

    def _find_special(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of every special token match."""
        spans = []
        if self._special and self._special.search(content):
            for start, end in zip(offsets[:-1], offsets[1:]):
                spans += [
                    match.span()
                    for match in self._special.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, data: np.ndarray, content: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            content.translate(self._ascii_kinds), np.uint8
        ).copy()
        non_ascii = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[code_points]


def _classify_character(character: str) -> int:
    """Classify a character with ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in (_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE
