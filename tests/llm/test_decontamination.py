import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm import decontamination
from shoptrail.llm.alignment import GAP, MATCH, MISMATCH, align
from shoptrail.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from shoptrail.llm.queries import benchmark_contamination, read_corpus_table
from tests.builders import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_text,
    collect_sorted_by_id,
    make_documents,
    replace_words,
    random_words,
    split_words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        gap_score = max(scores[i, j + 1], scores[i + 1, j]) + GAP
        scores[i + 1, j + 1] = max(0, diagonal_score, gap_score)
    return scores.max()


def make_benchmark(spark, items, ids=None):
    return make_documents(spark, items, ids).withColumnRenamed("doc_id", "item_id")


@given(SEQUENCES, SEQUENCES)
@settings(max_examples=300, deadline=None)
def test_alignment_matches_full_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


def test_finds_verbatim_edited_and_partial_copies_but_not_near_misses(
    spark, no_broadcast
):
    item = random_words(1, 40)
    long_filler = random_words(2, 30_000)
    short_filler = random_words(3, 50)
    texts = [
        long_filler + item + short_filler,
        ", ".join(item).upper(),
        short_filler + [word if i % 5 != 2 else "other" for i, word in enumerate(item)],
        item[:10] + ["two", "more"] + item[10:25] + item[28:],
        short_filler + item[5:18],
        short_filler + item[5:12] + long_filler[:50],
        random.Random(0).sample(item, 40),
        *EDGE_CASE_TEXTS,
    ]
    assert_rows_equal(
        find_benchmark_matches(
            make_documents(spark, texts), make_benchmark(spark, [item], [7])
        ),
        [
            (0, 7, 1.0, 30_000, 30_039),
            (1, 7, 1.0, 0, 39),
            (2, 7, 56 / 80, 50, 89),
            (3, 7, 69 / 80, 0, 38),
            (4, 7, 26 / 80, 50, 62),
        ],
    )


def test_finds_all_matches_for_high_frequency_item(spark):
    item = random_words(0, 12)
    texts = [
        random_words(doc_id + 1, 5) + replace_words(item, 1, doc_id) * (doc_id % 3 == 0)
        for doc_id in range(3000)
    ]
    matches_df = find_benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, [item])
    )
    assert_rows_equal(
        matches_df.select("doc_id"), [(doc_id,) for doc_id in range(0, 3000, 3)]
    )


def test_long_items_and_multi_item_documents_do_not_inflate_other_alignments(
    spark, monkeypatch
):
    items = [random_words(seed, 20) for seed in range(50)]
    long_item = random_words(50, 2000)
    texts = [
        sum(items, []),
        random_words(51, 5000) + items[3] + random_words(52, 5000),
        items[4] + long_item,
    ]
    original_pairs_to_align = decontamination._pairs_to_align
    passage_sizes = {}
    pair_sizes = []

    def spy_pairs_to_align(passages_df, *args):
        pairs_df = original_pairs_to_align(passages_df, *args)
        passage_sizes.update(
            passages_df.groupBy("doc_id").agg(F.sum(F.size("words"))).collect()
        )
        pair_sizes.extend(pairs_df.select("item_id", F.size("words")).collect())
        return pairs_df

    monkeypatch.setattr(decontamination, "_pairs_to_align", spy_pairs_to_align)
    assert_rows_equal(
        find_benchmark_matches(
            make_documents(spark, texts), make_benchmark(spark, [*items, long_item])
        ),
        [(0, item_id, 1.0, 20 * item_id, 20 * item_id + 19) for item_id in range(50)]
        + [(1, 3, 1.0, 5000, 5019), (2, 4, 1.0, 0, 19), (2, 50, 1.0, 20, 2019)],
    )
    assert passage_sizes[1] <= 7 * 20
    assert max(size for item_id, size in pair_sizes if item_id < 50) <= 7 * 20


def test_common_phrase_does_not_cause_false_positives(spark):
    phrase = "which of the following is".split()
    texts = [random_words(doc_id + 1, 5) + phrase * 3 for doc_id in range(300)]
    assert find_benchmark_matches(
        make_documents(spark, texts),
        make_benchmark(spark, [phrase + random_words(0, 5)]),
    ).isEmpty()


def test_handles_ties_duplicates_and_nulls(spark):
    item = as_text(random_words(1, 20))
    items = make_benchmark(
        spark, [*[item] * 4, None, "", "two words"], [5, 4, 4, None, 1, 2, 3]
    )
    docs = make_documents(
        spark, [item, item, item, None, "two words"], [1, 1, None, 2, 3]
    )
    clean_rows = [(doc_id, False, 0, 0.0, None, None, None) for doc_id in (None, 2, 3)]
    assert_rows_equal(
        contamination_report(docs, items),
        [(1, True, 2, 1.0, 4, 0, 19)] * 2 + clean_rows,
    )
    decontaminated_df = drop_contaminated(
        docs.select(F.lit(0).alias("item_id"), "*"), items
    )
    assert_rows_equal(
        decontaminated_df, [(0, None, item), (0, 2, None), (0, 3, "two words")]
    )


@pytest.mark.parametrize(("texts", "items"), [([], ["a b c"]), (["a b c"], [])])
def test_empty_input_returns_no_matches(spark, texts, items):
    items = make_df(
        spark, "item_id string, text string", [("name", item) for item in items]
    )
    assert find_benchmark_matches(make_documents(spark, texts), items).isEmpty()


def test_flags_sample_documents_with_long_ngram_overlap(
    spark, sample_data, sample_documents
):
    def get_ngrams(text, n):
        words = split_words(text)
        return set(zip(*(words[start:] for start in range(n))))

    items = [
        row.text for row in read_corpus_table(spark, sample_data, "benchmark").collect()
    ]
    long_ngrams, short_ngrams = (
        set().union(*(get_ngrams(item, n) for item in items)) for n in (13, 4)
    )
    rows = collect_sorted_by_id(benchmark_contamination(spark, sample_data))
    assert any(row.contaminated for row in rows)
    for row, doc in zip(rows, sample_documents, strict=True):
        must_flag = bool(get_ngrams(doc.text, 13) & long_ngrams)
        may_flag = bool(get_ngrams(doc.text, 4) & short_ngrams)
        assert must_flag <= row.contaminated <= may_flag
