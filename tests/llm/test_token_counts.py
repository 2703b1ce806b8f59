import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.queries import unigram_token_counts
from shoptrail.llm.token_counts import UnigramModel, count_tokens, load_piece_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents


@pytest.fixture(scope="module")
def library_unigram():
    tokenizer = Tokenizer(Unigram(list(load_piece_scores().items())))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    return tokenizer


def segmentations(word, pieces):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[-size:] in pieces:
            yield from (
                [word[-size:], *rest] for rest in segmentations(word[:-size], pieces)
            )


def test_selects_best_segmentation_and_breaks_ties_by_longest_last_piece():
    rng = random.Random(0)
    scores = {bytes([byte]): -3.0 for byte in range(256)}
    for _ in range(30):
        scores[bytes(rng.choices(b"ab", k=rng.randint(2, 5)))] = -rng.randint(3, 12)
    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 10))) for _ in range(200)]
    [(_, counts, log_probs)] = UnigramModel(scores).count(
        pa.array(words).cast(pa.string())
    )
    for word, count, log_prob in zip(words, counts, log_probs, strict=True):
        candidates = segmentations(word, scores)
        best_score, sizes = max(
            (sum(map(scores.get, pieces)), list(map(len, pieces)))
            for pieces in candidates
        )
        assert (count, log_prob) == (len(sizes), best_score)


def test_model_loaded_from_file_matches_library_on_edge_cases(
    spark, library_unigram, tmp_path
):
    library_unigram.save(str(tmp_path / "unigram.json"))
    model = UnigramModel.from_file(str(tmp_path / "unigram.json"))
    rows = collect_sorted_by_id(
        count_tokens(make_documents(spark, EDGE_CASE_TEXTS), model)
    )
    scores = load_piece_scores()
    assert tuple(rows[0])[2:] == tuple(rows[1])[2:] == (0, 0, 0)
    for row in rows:
        tokens = library_unigram.encode(row.text or "").tokens
        assert (row.n_tokens, row.log_prob) == (
            len(tokens),
            sum(map(scores.get, tokens)),
        )


def test_sample_token_counts_match_library(
    spark, sample_data, sample_documents, library_unigram
):
    expected = library_unigram.encode_batch(
        [doc.text or "" for doc in sample_documents]
    )
    rows = collect_sorted_by_id(unigram_token_counts(spark, sample_data))
    assert [row.n_tokens for row in rows] == list(map(len, expected))
