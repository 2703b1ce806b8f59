import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.count_min import CountMin
from shoptrail.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.comparing import assert_rows_equal, to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_text,
    make_documents,
    random_words,
    split_words,
)


def brute_force(ids, texts, window):
    docs = [(doc_id, split_words(as_text(text))) for doc_id, text in zip(ids, texts)]
    min_doc_id = defaultdict(lambda: math.inf)

    def iter_ngrams(words):
        return enumerate(zip(*(words[start:] for start in range(window))))

    for doc_id, words in docs:
        for _, ngram in iter_ngrams(words):
            min_doc_id[ngram] = min(
                min_doc_id[ngram], math.inf if doc_id is None else doc_id
            )
    for doc_id, words in docs:
        rank = math.inf if doc_id is None else doc_id
        removed = {
            pos + i
            for pos, ngram in iter_ngrams(words)
            if min_doc_id[ngram] < rank
            for i in range(window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, remaining_words, len(words), len(removed)


@pytest.mark.parametrize(("expected", "most_false"), [(20_000, 0.03), (10, 1)])
def test_merged_sketch_has_no_false_negatives_at_any_size(expected, most_false):
    items = np.random.default_rng(0).integers(0, 100_000, (4, 5000)).astype(np.uint64)
    sketch = CountMin.for_items(expected, least_shards=7)
    partial_sketches = [sketch.sketch(partition)[1].to_pylist() for partition in items]
    merged = [
        sketch.merge(pa.array(shard)).to_pylist()
        for shard in zip(*partial_sketches, strict=True)
    ]
    bitmaps = map(pa.array, zip(*merged))
    is_flagged = np.array([sketch.seem_repeated(*pair) for pair in zip(items, bitmaps)])
    is_duplicate = np.bincount(items.ravel().astype(int))[items] > 1
    assert (
        is_flagged[is_duplicate].all()
        and is_flagged[~is_duplicate].mean() <= most_false
    )


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(1, 10**7), (4, 10**4), (13, 10**7)]
)
def test_removed_words_match_brute_force(spark, window, bucket_bytes):
    rng = random.Random(window)
    passage = random_words(0, 20)
    texts = [
        rng.choices("aAb", k=rng.randint(0, 60)) for _ in range(100)
    ] + EDGE_CASE_TEXTS * 3
    texts += [
        random_words(seed, seed % 9) + passage[seed % 10 :] * (seed % 3)
        for seed in range(1, 150)
    ]
    ids = [
        rng.choice([None, 5, *rng.sample(range(-(2**61), 2**61), 20)]) for _ in texts
    ]
    rows = remove_repeated_passages(
        make_documents(spark, texts, ids), window, bucket_bytes
    ).collect()
    actual = [
        (row.doc_id, tuple(split_words(row.text)), row.n_words, row.n_removed)
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force(ids, texts, window))


def test_duplicate_rows_are_processed_once_and_all_returned(spark, no_broadcast):
    passage = random_words(0, 30)
    texts = [passage, None, "", passage] + [passage + random_words(1, 20)] * 3000
    ids = [0, 1, 1, None] + [2] * 3000
    docs = make_documents(spark, texts, ids).withColumn("key", F.col("doc_id") + 1)
    deduped_df = remove_repeated_passages(docs, window=13, bucket_bytes=10**4)
    rows = deduped_df.collect()
    actual = [
        (row.doc_id, tuple(split_words(row.text)), row.n_words, row.n_removed)
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force(ids, texts, 13))
    assert {(row.text, row.key) for row in rows if row.doc_id == 1} == {
        (None, 2),
        ("", 2),
    }
    intermediate_files = [
        path for path in deduped_df.inputFiles() if "cut-texts" in path
    ]
    assert spark.read.parquet(*intermediate_files).count() == 5


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    texts = ["a b c", " x\n\na  b\tc\ny é\n", "z a b c ", "a b c", None, ""]
    extra_columns = {
        "bucket": F.lit(1),
        "n_words": F.lit(2),
        "odd.`name": F.lit(None).cast("int"),
    }
    docs = make_documents(spark, texts).withColumns(extra_columns)
    deduped_df = drop_repeated_passages(docs, window=3)
    expected = [(0, "a b c"), (1, " x\n\ny é\n"), (2, "z "), (4, None), (5, "")]
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df, [(*row, 1, 2, None) for row in expected])


def test_texts_are_shuffled_once(spark, sample_data):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
