"""Count tokens under a unigram model without materializing them.

The distinct pre-tokens in a block of texts are inserted into a trie. The Viterbi forward pass
computes the best score and its piece count at each node, once for all words sharing that prefix.
A text's token count is the sum over the terminal nodes of its words.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import list_sums
from shoptrail.llm.pretokens import PreTokenizer
from shoptrail.llm.sharing import share
from shoptrail.llm.texts import annotate_in_batches
from shoptrail.llm.trie import TRIE_BLOCK_BYTES, PieceFinder, WordTrie
from shoptrail.llm.vocabulary import piece_bytes, read_tokenizer_file

# Rank-based scores are quantized to this step so that their sums are exact in any order.
_SCORE_STEP = 2.0**-16


class UnigramModel:
    """A vocabulary of byte strings with log probabilities. Must include all 256 single bytes."""

    def __init__(self, scores: Mapping[bytes, float]):
        if sum(len(piece) == 1 for piece in scores) < 256:
            raise ValueError("Every byte needs a score.")
        self._finder = PieceFinder(scores)
        self._splitter = PreTokenizer()

    @classmethod
    def from_file(cls, path: str | None = None) -> "UnigramModel":
        return cls(
            {
                piece_bytes(piece): score
                for piece, score in load_piece_scores(path).items()
            }
        )

    def count(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple]:
        """Yield batches of per-text pre-token counts, token counts and log probabilities."""
        pretokens = self._splitter.split(texts)
        trie = WordTrie(pretokens.words)
        terminals = self._score_terminals(trie)[trie.terminals]
        for word_ids, offsets in pretokens.parts:
            counts = list_sums(terminals["count"][word_ids], offsets)
            yield np.diff(offsets), counts, list_sums(
                terminals["score"][word_ids], offsets
            )

    def _score_terminals(self, trie: WordTrie) -> np.ndarray:
        def score_node(path: list[tuple], byte: int) -> tuple:
            """Return a node's best score, that segmentation's piece count, and its context."""
            context = path[-1][2][byte]
            best_score, count = -math.inf, 0
            for size, score in context.pieces:
                prev_state = path[-size]
                if prev_state[0] + score > best_score:
                    best_score = prev_state[0] + score
                    count = prev_state[1]
            return best_score, count + 1, context

        terminal_states = (
            path[-1][:2]
            for path in trie.walk((0.0, 0, self._finder.context()), score_node)
        )
        return np.fromiter(
            terminal_states, [("score", np.float64), ("count", np.int64)]
        )


def load_piece_scores(path: str | None = None) -> dict[str, float]:
    """The log probabilities of a byte-level tokenizer file's pieces, special tokens aside.

    A unigram file states them. A BPE file only ranks its pieces, so there they follow Zipf's law:
    a piece's probability is inversely proportional to its rank. Nothing is trained.
    """
    config = read_tokenizer_file(path)
    special_tokens = {token["content"] for token in config["added_tokens"]}
    vocab = dict(config["model"]["vocab"])
    pieces = sorted(vocab.keys() - special_tokens, key=vocab.get)
    if config["model"]["type"] == "Unigram":
        return {piece: vocab[piece] for piece in pieces}
    weights = 1 / np.arange(1, len(pieces) + 1)
    scores = np.round(np.log(weights / weights.sum()) / _SCORE_STEP) * _SCORE_STEP
    return dict(zip(pieces, scores.tolist()))


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pretokens``, plus ``n_tokens`` and ``log_prob`` for each text's best segmentation.

    Ties are broken in favor of the longer final piece. Special tokens are treated as ordinary text,
    and null or empty texts produce zeros. Rows are processed independently, without a shuffle.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema_ddl = "n_pretokens long, n_tokens long, log_prob double"
    return annotate_in_batches(
        docs,
        schema_ddl,
        lambda texts: broadcast_model.value.count(texts),
        TRIE_BLOCK_BYTES,
    )
