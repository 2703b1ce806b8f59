import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import near_duplicates
from shoptrail.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from shoptrail.llm.similarity_sketch import EMPTY_BIN, Banding, ShingleSets, sketch
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_text,
    make_documents,
    replace_words,
    lower_ascii,
    random_words,
    split_words,
)


def brute_force(texts, shingle_size, threshold):
    shingle_sets = []
    for text in texts:
        words = split_words(lower_ascii(as_text(text)))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(shingle_sets)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_shingle_sets(word_lists):
    return ShingleSets.of(pa.array(map(as_text, word_lists)), 1)


def make_near_duplicate_corpus():
    """Build a corpus of near-threshold duplicates, transitive chains and texts sharing a passage."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One", "a b", "A\tb", "b a"]
    original = random_words(1, 120)
    passage = random_words(2, 60)
    texts += [replace_words(original, rng.randint(1, 4), seed) for seed in range(120)]
    texts += [
        passage + random_words(100 + seed, rng.randint(3, 14)) for seed in range(60)
    ]
    chain_words = random_words(3, 400)
    texts += [chain_words[start : start + 100] for start in rng.sample(range(300), 60)]
    texts += [original[:50]] * 40
    rng.shuffle(texts)
    return texts


def test_sketch_fills_all_bins_for_nonempty_sets():
    sketches = sketch(
        make_shingle_sets(
            [random_words(size, size) for size in (0, 1, 2, 7, 300, 5000)]
        ),
        256,
    )
    assert (sketches == EMPTY_BIN).sum(axis=1).tolist() == [256, 0, 0, 0, 0, 0]


def test_union_sketch_equals_elementwise_minimum():
    small_set = random_words(1, 3)
    large_set = random_words(2, 200)
    small_sketch, large_sketch, union_sketch = sketch(
        make_shingle_sets([small_set, large_set, small_set + large_set]), 128
    )
    assert np.array_equal(np.minimum(small_sketch, large_sketch), union_sketch)


@pytest.mark.parametrize("union", [10, 1000])
def test_jaccard_estimate_is_as_accurate_as_independent_hashes(union):
    word_lists = [random_words(seed, union) for seed in range(200)]
    left = make_shingle_sets([words[: union * 9 // 10] for words in word_lists])
    right = make_shingle_sets([words[union // 10 :] for words in word_lists])
    estimates = (sketch(left, 256) == sketch(right, 256)).mean(axis=1)
    banding = Banding.for_threshold(0.8, 1e-6)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(0.8 * 0.2 / 256)
    assert (banding.keys(left) == banding.keys(right)).any(axis=1).all()


@pytest.mark.parametrize(
    ("size", "threshold", "tile"), [(3, "0.85", 2000), (5, "0.8", 10**6)]
)
def test_components_match_brute_force(spark, no_broadcast, size, threshold, tile):
    texts = make_near_duplicate_corpus()
    docs = make_documents(spark, texts)
    components_df = near_duplicate_components(
        docs, size, float(threshold), tile_elements=tile
    )
    assert_rows_equal(components_df, brute_force(texts, size, Fraction(threshold)))


def test_similarity_threshold_is_inclusive(spark):
    boundary = random_words(1, 20)
    below = random_words(2, 19)
    components_df = near_duplicate_components(
        make_documents(spark, [boundary, boundary[:17], below, below[:16]]), 1, 0.85
    )
    assert_rows_equal(
        components_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_keeps_one_row_per_component_and_preserves_extra_columns(spark):
    duplicate = as_text(random_words(1, 30))
    unique = as_text(random_words(2, 30))
    ids = [-5, -5, 2**62, None, 7, 7, 8, 9]
    docs = make_documents(
        spark,
        [duplicate, duplicate, duplicate, duplicate, unique, "short", None, None],
        ids,
    )
    deduped_df = drop_near_duplicates(
        docs.withColumns({"kept": F.lit(1), "size": F.lit(2)})
    )
    expected = [(-5, duplicate), (None, duplicate), (7, unique), (8, None), (9, None)]
    assert_rows_equal(deduped_df, [(*row, 1, 2) for row in expected])


def test_heavily_duplicated_row_appears_once_per_bucket(
    spark, monkeypatch, no_broadcast
):
    original = random_words(1, 200)
    unrelated = random_words(2, 200)
    texts = [original, unrelated] * 500 + [replace_words(original, 1, seed=0)]
    ids = [1, 2] * 500 + [3]
    real_linkable_members = near_duplicates._linkable_members
    members = []

    def spy_linkable_members(buckets_df, *args):
        members.extend(buckets_df.collect())
        return real_linkable_members(buckets_df, *args)

    monkeypatch.setattr(near_duplicates, "_linkable_members", spy_linkable_members)
    deduped_df = drop_near_duplicates(make_documents(spark, texts, ids))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2]
    assert len(members) == len(set(members)) and {row.doc_id for row in members} == {
        1,
        3,
    }
