import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm.arrays import sizes_to_offsets
from shoptrail.llm.packing import pack_flags, pack_numbers, unpack_flags, unpack_numbers
from shoptrail.llm.selection import filter_by_ids, exclude_by_ids
from shoptrail.llm.texts import annotate, iter_text_blocks
from shoptrail.llm.words import ALPHANUMERIC, VERBATIM, Words, ngram_hashes
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents, lower_ascii, split_words

TEXTS = st.lists(st.text("aaaaaaAb1é\x00\x1c.\u00a0 \n", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_reference_patterns(texts):
    block = pa.array(["skipped", *texts], pa.string())[1:]
    alphanumeric_words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        for text in texts
    ]
    for rule, expected in (VERBATIM, list(map(split_words, texts))), (
        ALPHANUMERIC,
        alphanumeric_words,
    ):
        words = Words(block, rule)
        assert words.counts.tolist() == list(map(len, expected))
        assert words.strings().to_pylist() == [
            word.encode() for doc_words in expected for word in doc_words
        ]


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = Words(pa.array(texts * 2, pa.string()), VERBATIM)
    starts = words.windows(ngram_size)
    strings = words.strings().to_pylist()
    ngrams = [tuple(strings[start : start + ngram_size]) for start in starts]
    hashes = ngram_hashes(words.hashes(), starts, ngram_size).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
@settings(deadline=None)
def test_pack_unpack_round_trip(lists):
    numbers = np.array(sum(lists, []), np.int64)
    offsets = sizes_to_offsets(list(map(len, lists)))
    unpacked = unpack_numbers(pack_numbers(numbers, offsets))
    assert all(map(np.array_equal, unpacked, (numbers, offsets)))
    assert np.array_equal(
        unpack_flags(pack_flags(numbers > 0, offsets), offsets), numbers > 0
    )


def test_blocks_are_size_bounded_without_splitting_texts():
    texts = pa.array(["ab", "", "cd", "e" * 9, "f"])
    assert [block.to_pylist() for block in iter_text_blocks(texts, 4)] == [
        ["ab", "", "cd"],
        ["e" * 9],
        ["f"],
    ]


def test_annotate_sanitizes_null_and_invalid_utf8_texts(spark):
    # The second text is deliberately invalid UTF-8.
    docs = spark.range(2).select(
        F.when(F.col("id") == 1, F.unhex(F.lit("61FF"))).alias("text")
    )
    annotated_df = annotate(docs, "seen string", lambda texts: [texts.to_pylist()])
    assert_rows_equal(annotated_df.select("seen"), [("",), ("a\ufffd",)])


@pytest.mark.parametrize("words", [1, 10, 1 << 20])
def test_id_filters_are_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("shoptrail.llm.selection.FILTER_WORDS", words)
    ids = [None, *range(900)]
    selected_ids = range(0, 900, 3)
    docs = make_documents(spark, ["t"] * len(ids), ids).select("text", "doc_id")
    ids_df = make_documents(spark, ["t"] * 601, [None, *selected_ids, *selected_ids])
    assert_rows_equal(
        filter_by_ids(docs, ids_df), [("t", doc_id) for doc_id in selected_ids]
    )
    assert_rows_equal(
        exclude_by_ids(docs, ids_df),
        [("t", doc_id) for doc_id in set(ids) - set(selected_ids)],
    )
