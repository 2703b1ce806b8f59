"""A word trie for running a left-to-right computation once per shared prefix."""

import gc
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.texts import iter_text_blocks, text_bytes

# Larger blocks put more text in each trie, so fewer words are processed more than once.
TRIE_BLOCK_BYTES = 32 << 20

State = TypeVar("State")
Value = TypeVar("Value")


class WordTrie:
    """A byte trie stored in depth-first order.

    Words are inserted in sorted order, so each one branches off the previous word's path and adds
    a chain of nodes for its remaining bytes. ``terminals`` maps each word's input index to the
    index of its terminal node in traversal order.
    """

    def __init__(self, words: pa.BinaryArray):
        order = pc.sort_indices(words).to_numpy()
        self.terminals = np.empty(len(words), np.int32)
        self.terminals[order] = np.arange(len(words))
        self.words = words.take(order)
        self._forks = _common_prefix_lengths(self.words)

    def walk(
        self, root_state: State, transition: Callable[[list[State], int], State]
    ) -> Iterator[list[State]]:
        """Visit every node once, depth first, and yield the path of states at each terminal.

        ``transition`` computes a node's state from its ancestors' states and its own byte.
        """
        # The traversal allocates Python objects, which cannot reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()
        path = [root_state]
        blocks = (
            block.to_numpy(zero_copy_only=False)
            for block in iter_text_blocks(self.words)
        )
        with _gc_disabled():
            for word, prefix_length in zip(
                chain.from_iterable(blocks), memoryview(self._forks)
            ):
                del path[prefix_length + 1 :]
                for byte in word[prefix_length:]:
                    path.append(transition(path, byte))
                yield path


class PieceFinder(Generic[Value]):
    """Finds the vocabulary pieces that end at a trie node."""

    def __init__(self, pieces: Mapping[bytes, Value]):
        self._pieces = dict(pieces)
        self._beginnings = {
            piece[:size] for piece in pieces for size in range(len(piece) + 1)
        }
        self._contexts: dict[bytes, _Context] = {}

    def context(self, path: bytes = b"") -> "_Context":
        """Return the context for the longest suffix of ``path`` that is a prefix of some piece."""
        while path not in self._beginnings:
            path = path[1:]
        if path not in self._contexts:
            suffixes = (path[start:] for start in range(len(path)))
            pieces = tuple(
                (len(s), self._pieces[s]) for s in suffixes if s in self._pieces
            )
            self._contexts[path] = _Context(self, path, pieces)
        return self._contexts[path]

    def __getstate__(self) -> dict:
        return {**vars(self), "_contexts": {}}


class _Context(dict):
    """A matcher state. ``pieces`` holds the matches ending here as (length, value), longest first.

    Indexing by a byte returns the next context, which is computed lazily and cached.
    """

    __slots__ = ("_finder", "_path", "pieces")

    def __init__(self, finder: PieceFinder, path: bytes, pieces: tuple):
        self._finder = finder
        self._path = path
        self.pieces = pieces

    def __missing__(self, byte: int) -> "_Context":
        return self.setdefault(byte, self._finder.context(self._path + bytes([byte])))


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause garbage collection: states are acyclic, but allocating millions triggers many scans."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _common_prefix_lengths(words: pa.BinaryArray) -> np.ndarray:
    """Return the byte length of each word's longest common prefix with the previous word."""
    data, offsets = text_bytes(words)
    lengths = np.diff(offsets)
    prefix_lengths = np.zeros(len(words), np.int64)
    matching, depth = np.arange(1, len(words)), 0
    while len(matching):
        matching = matching[
            np.minimum(lengths[matching], lengths[matching - 1]) > depth
        ]
        matching = matching[
            data[offsets[matching] + depth] == data[offsets[matching - 1] + depth]
        ]
        depth += 1
        prefix_lengths[matching] = depth
    return prefix_lengths
