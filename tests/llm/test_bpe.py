import hashlib
import os
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.bpe import BytePairTokenizer, decode_documents, encode_documents
from shoptrail.llm.pretokens import PreTokenizer
from shoptrail.llm.queries import bpe_digests
from shoptrail.llm.trie import WordTrie
from shoptrail.llm.vocabulary import piece_bytes
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
)

FRAGMENTS = [
    *"'' stmdS1!é٣\n\t\x1c\x85\u00a0\u3000🙂",
    "  ",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=5,
)
PRE_TOKENIZER = PreTokenizer()


def encode(tokenizer, texts):
    parts = tokenizer.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for offsets, ids in parts
        for start, end in zip(offsets, offsets[1:])
    ]


@given(TEXTS)
@settings(max_examples=1000, deadline=None)
def test_pre_tokenization_matches_library(texts):
    split = PRE_TOKENIZER.split(pa.array(texts, pa.string()))
    actual = [
        word
        for indices, _ in split.parts
        for word in split.words.take(indices).to_pylist()
    ]
    pieces_per_text = map(ByteLevel(add_prefix_space=False).pre_tokenize_str, texts)
    assert actual == [
        piece_bytes(piece) for pieces in pieces_per_text for piece, _ in pieces
    ]


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None)
def test_token_ids_match_library(tokenizer, library_tokenizer, texts):
    assert encode(tokenizer, texts) == [
        library_tokenizer.encode(text).ids for text in texts
    ]


def test_encoding_matches_library_across_vocab_and_token_boundaries(
    tokenizer, library_tokenizer
):
    rng = random.Random(0)
    id_lists = [
        [token, *rng.choices(range(50_257), k=token % 3)] for token in range(50_257)
    ]
    texts = library_tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert encode(tokenizer, texts) == [
        encoding.ids for encoding in library_tokenizer.encode_batch(texts)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_rules_match_brute_force_bpe(seed):
    rng = random.Random(seed)
    vocab = {bytes([byte]): byte for byte in range(256)}
    merges = []
    pieces = [b"a", b"b"]
    while len(merges) < 25:
        left = rng.choice(pieces[:9])
        right = rng.choice(pieces[:9])
        if left + right not in vocab:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
            pieces.append(left + right)

    def encode_brute_force(text):
        parts = [bytes([byte]) for byte in text.encode()]
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(pairwise(parts))
            if pair in merges
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [vocab[part] for part in parts]

    texts = ["".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(300)]
    assert encode(BytePairTokenizer(vocab, merges), texts) == list(
        map(encode_brute_force, texts)
    )


def test_word_cache_overflow_does_not_change_token_ids(library_tokenizer, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.bpe.REMEMBERED_BYTES", 300)
    tokenizer = BytePairTokenizer.from_file()
    for length in 10, 50, 90:
        text = " ".join([*random_words(0, length), "<|endoftext|>"])
        assert encode(tokenizer, [text]) == [library_tokenizer.encode(text).ids]


def test_trie_visits_shared_prefix_once():
    words = [b"tea", b"to", b"team", b"t", b"ten"]
    visited = []

    def visit_child(path, byte):
        visited.append(path[-1] + bytes([byte]))
        return visited[-1]

    trie = WordTrie(pa.array(words))
    terminal_words = [path[-1] for path in trie.walk(b"", visit_child)]
    assert visited == [b"t", b"te", b"tea", b"team", b"ten", b"to"]
    assert [terminal_words[terminal] for terminal in trie.terminals] == words


def test_edge_case_texts_round_trip(spark, tokenizer, library_tokenizer):
    encoded_df = encode_documents(make_documents(spark, EDGE_CASE_TEXTS * 2), tokenizer)
    for row in decode_documents(encoded_df, tokenizer).collect():
        assert row.token_ids == library_tokenizer.encode(row.text or "").ids
        assert row.decoded == (row.text or "")


def test_encoding_matches_library_across_arrow_batches_and_trie_blocks(
    spark, tokenizer, library_tokenizer, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    monkeypatch.setattr("shoptrail.llm.bpe.TRIE_BLOCK_BYTES", 1000)
    docs = make_documents(
        spark, [random_words(seed, seed % 9) for seed in range(100)]
    ).coalesce(1)
    rows = encode_documents(docs, tokenizer).collect()
    assert [row.token_ids for row in rows] == [
        library_tokenizer.encode(row[1]).ids for row in rows
    ]


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library_tokenizer):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 260), 50_256, 60_000], k=8) for _ in range(600)]
    expected = library_tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    rows = list(enumerate([*id_lists, None, [], [None, 64, -1]]))
    decoded_df = decode_documents(
        make_df(spark, "doc_id int, token_ids array<int>", rows), tokenizer
    )
    assert [row.decoded for row in collect_sorted_by_id(decoded_df)] == [
        *expected,
        "",
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level tokenizer"):
        BytePairTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_data_digests_match_library(
    spark, sample_data, sample_documents, library_tokenizer
):
    for row, doc in zip(
        collect_sorted_by_id(bpe_digests(spark, sample_data)),
        sample_documents,
        strict=True,
    ):
        ids = library_tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        assert row == (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
