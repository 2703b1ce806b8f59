"""Byte-level BPE encoding and decoding. The encoder traverses a trie of the distinct words.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that no merge crosses their boundary (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). A prefix's encoding is therefore determined by its last token: the only token ending there
that is compatible with the last token of the preceding prefix. This state is propagated down the
trie, and a word's encoding is recovered by backtracking along its path. Tasks run independently,
with no shuffle.
"""

from array import array
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import to_binary_array, to_list_array, sizes_to_offsets
from shoptrail.llm.pretokens import PreTokenizer
from shoptrail.llm.sharing import share
from shoptrail.llm.texts import annotate_in_batches, text_bytes
from shoptrail.llm.trie import TRIE_BLOCK_BYTES, PieceFinder, WordTrie
from shoptrail.llm.vocabulary import piece_bytes, read_tokenizer_file

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_MATCHING = "single_word", "lstrip", "rstrip"
_DECODE_BATCH_SIZE = 256

# A tokenizer caches the first words it encodes, up to this total word size in bytes.
REMEMBERED_BYTES = 6 << 20
# Maximum number of token pairs whose compatibility is cached.
BOUNDARY_CACHE_SIZE = 340_000


class _Encodings(NamedTuple):
    """Words with their flattened token ids and per-word offsets."""

    words: pa.BinaryArray
    tokens: np.ndarray
    offsets: np.ndarray

    def followed_by(self, other: "_Encodings") -> "_Encodings":
        return _Encodings(
            pa.concat_arrays([self.words, other.words]),
            np.append(self.tokens, other.tokens),
            np.append(self.offsets[:-1], other.offsets + len(self.tokens)),
        )

    def leading(self, max_word_bytes: int) -> "_Encodings":
        count = (
            int(np.searchsorted(text_bytes(self.words)[1], max_word_bytes, "right")) - 1
        )
        offsets = self.offsets[: count + 1]
        return _Encodings(self.words[:count], self.tokens[: offsets[-1]], offsets)


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from a vocabulary, ranked merges and special tokens."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int] | None = None,
    ):
        self.special = dict(special_tokens or {})
        pieces = {
            token: piece for piece, token in [*ids.items(), *self.special.items()]
        }
        self.size = max(pieces) + 1
        self._pieces = pa.array(
            [pieces.get(token, b"") for token in range(self.size + 1)]
        )
        reachable = {piece: token for piece, token in ids.items() if len(piece) == 1}
        if len(reachable) < 256:
            raise ValueError("Every byte needs a token.")
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {token: (-1, token, token) for token in reachable.values()}
        for rank, (left, right) in enumerate(merges):
            pair, token = (ids[left], ids[right]), ids[left + right]
            if token in self._origins or not all(
                part in self._origins for part in pair
            ):
                raise ValueError(
                    f"Merge {rank} must make a new token of two earlier ones."
                )
            if left in reachable and right in reachable and self._stay_apart(*pair):
                reachable[left + right] = token
            self._ranks[pair], self._origins[token] = rank, (rank, *pair)
        self._finder = PieceFinder(reachable)
        self._splitter = PreTokenizer(list(self.special))
        self._seams: dict[int, bool] = {}
        self._remembered = _Encodings(
            pa.array(list(self.special), pa.binary()),
            np.array(list(self.special.values()), np.int32),
            np.arange(len(self.special) + 1),
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairTokenizer":
        config = read_tokenizer_file(path)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [model.get(option) for option in _UNSUPPORTED_OPTIONS]
        unsupported += [
            token[option] for token in added_tokens for option in _UNSUPPORTED_MATCHING
        ]
        if model["type"] != "BPE" or any(unsupported):
            raise ValueError("Only plain byte-level BPE is supported.")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        regular_pieces = model["vocab"].keys() - special_tokens.keys()
        return cls(
            {piece_bytes(piece): model["vocab"][piece] for piece in regular_pieces},
            [(piece_bytes(left), piece_bytes(right)) for left, right in pairs],
            {text.encode(): token for text, token in special_tokens.items()},
        )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield offsets and token ids per batch of texts, using one trie for all uncached words."""
        split = self._splitter.split(texts)
        encodings = self._remembered
        indices = (
            pc.index_in(split.words, encodings.words).fill_null(-1).to_numpy().copy()
        )
        trie = WordTrie(split.words.filter(indices < 0))
        indices[indices < 0] = len(encodings.words) + trie.terminals
        encodings = encodings.followed_by(self._encode_terminals(trie))
        self._remembered = encodings.leading(REMEMBERED_BYTES)
        # View each word's tokens as one binary value so they are copied in a single operation.
        word_tokens = to_binary_array(
            encodings.offsets * encodings.tokens.itemsize, encodings.tokens
        ).take(indices)
        for word_indices, offsets in split.parts:
            data, word_offsets = text_bytes(word_tokens.take(word_indices))
            yield word_offsets[offsets] // encodings.tokens.itemsize, data.view(
                encodings.tokens.dtype
            )

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
        """Decode each list of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        piece_indices = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, piece_offsets = text_bytes(self._pieces.take(piece_indices))
        texts = to_binary_array(piece_offsets[offsets], data).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _encode_terminals(self, trie: WordTrie) -> _Encodings:
        boundary_cache = self._seams
        vocab_size = self.size

        def compute_state(path: list[tuple], byte: int) -> tuple:
            """Return a node's context, its last token and the state preceding that token."""
            context = path[-1][0][byte]
            for size, token in context.pieces:
                previous = path[-size]
                # One candidate is always compatible, so the shortest needs no check.
                if size == 1 or previous is root:
                    break
                pair_key = previous[1] * vocab_size + token
                if (is_compatible := boundary_cache.get(pair_key)) is None:
                    if len(boundary_cache) >= BOUNDARY_CACHE_SIZE:
                        boundary_cache.clear()
                    is_compatible = boundary_cache[pair_key] = self._stay_apart(
                        previous[1], token
                    )
                if is_compatible:
                    break
            return context, token, previous

        root = self._finder.context(), None, None
        tokens, offsets = array("i"), array("q", [0])
        for path in trie.walk(root, compute_state):
            state, reversed_tokens = path[-1], []
            while state is not root:
                _, token, state = state
                reversed_tokens.append(token)
            tokens.fromlist(reversed_tokens[::-1])
            offsets.append(len(tokens))
        return _Encodings(
            trie.words, np.array(tokens, np.int32), np.array(offsets, np.int64)
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Checks the boundary while undoing the tokens' merges in reverse order.
        """
        rank_limit = len(self._ranks)
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the cross-boundary one comes first.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def encode_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenize each row's full text into ``token_ids``. Null or empty text gives an empty array.

    Special tokens found in the text are mapped to their ids, but none are inserted.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode(texts: pa.ChunkedArray) -> Iterator[tuple]:
        for offsets, ids in shared_tokenizer.value.encode(texts):
            yield (to_list_array(offsets, ids),)

    return annotate_in_batches(docs, "token_ids array<int>", encode, TRIE_BLOCK_BYTES)


def decode_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                id_lists = batch[start : start + _DECODE_BATCH_SIZE]
                offsets = sizes_to_offsets(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                )
                ids = id_lists.flatten().fill_null(-1).to_numpy()
                yield pa.array(shared_tokenizer.value.decode(offsets, ids), pa.string())

    return docs.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode as in :func:`encode_documents` and decode the result in the same pass.

    Adds ``n_tokens``, the ids as little-endian 32-bit ``token_bytes``, and the ``decoded`` text.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def round_trip(texts: pa.ChunkedArray) -> Iterator[tuple]:
        for offsets, ids in shared_tokenizer.value.encode(texts):
            token_bytes = to_binary_array(4 * offsets, ids.astype("<u4"))
            yield np.diff(offsets), token_bytes, shared_tokenizer.value.decode(
                offsets, ids
            )

    fields = "n_tokens long, token_bytes binary, decoded string"
    return annotate_in_batches(docs, fields, round_trip, TRIE_BLOCK_BYTES)
