import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shoptrail.llm.fingerprints import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    copied_regions,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
)


def smer_hash(symbols):
    """Reproduce Spark's ``xxhash64`` over a sequence of strings."""
    state = 42
    for symbol in symbols:
        state = xxhash.xxh64_intdigest(symbol.encode(), state)
    return state - (state >> 63 << 64)


def anchors(spark, texts, syncmers=SyncmerConfig()):
    docs = make_documents(spark, texts).withColumn(
        "anchors", syncmers.anchors(F.col("text"))
    )
    return [row.anchors for row in collect_sorted_by_id(docs)]


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(12, 5, CHARACTER_PATTERN)]
)
def test_anchors_are_closed_syncmers(spark, syncmers):
    k, s = syncmers.k, syncmers.s
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 300) * 2),
        "天地玄黄宇宙洪荒日月盈昃辰宿列张",
    ]
    for text, actual_anchors in zip(texts, anchors(spark, texts, syncmers)):
        symbols = re.findall(syncmers.symbol, text or "", re.ASCII)
        smer_hashes = [
            smer_hash(symbols[i : i + s]) for i in range(len(symbols) - s + 1)
        ]
        windows = [smer_hashes[i : i + k - s + 1] for i in range(len(symbols) - k + 1)]
        positions = [
            i
            for i, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]
        kmers = [tuple(symbols[i : i + k]) for i in positions]
        hashes = [anchor.hash for anchor in actual_anchors]
        assert [anchor.position for anchor in actual_anchors] == positions
        assert len(set(kmers)) == len(set(hashes)) == len(set(zip(kmers, hashes)))


def test_short_passage_anchors_are_context_independent(spark):
    passages = [
        random_words(seed, 2 * SyncmerConfig.k - SyncmerConfig.s - 1)
        for seed in range(200)
    ]
    standalone = anchors(spark, passages)
    embedded = anchors(
        spark,
        [random_words(-1, 7) + passage + random_words(900, 5) for passage in passages],
    )
    for passage_anchors, doc_anchors in zip(standalone, embedded):
        assert passage_anchors and {
            (pos + 7, kmer_hash) for pos, kmer_hash in passage_anchors
        } <= set(map(tuple, doc_anchors))


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    rows = collect_sorted_by_id(
        fingerprint_documents(make_documents(spark, EDGE_CASE_TEXTS * 2))
    )
    fingerprints = [row.fingerprint for row in rows]
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )


def test_similarity_reflects_text_overlap(spark):
    words = random_words(1, 3000)
    texts = [words, words[:2000] + random_words(2, 1000), random_words(3, 3000), None]
    fingerprints_df = fingerprint_documents(make_documents(spark, texts))
    original = F.lit(collect_sorted_by_id(fingerprints_df)[0].fingerprint)
    rows = collect_sorted_by_id(
        fingerprints_df.withColumn(
            "near", fingerprint_similarity(F.col("fingerprint"), original)
        )
    )
    assert [row.near for row in rows] == [1, pytest.approx(0.5, abs=0.03), 0, 0]


def test_copied_regions_report_offsets_in_both_documents(spark, no_broadcast):
    source = random_words(1, 300)
    copy = random_words(2, 20) + source[200:280] + random_words(3, 9) + source[10:60]
    docs = make_documents(
        spark,
        [source, copy, copy, copy, None, random_words(4, 50)],
        [1, 2, 2, None, 3, 4],
    )
    regions = sorted(copied_regions(docs).collect(), key=lambda row: row.start)
    assert [
        (row.doc_id, row.source_id, row.source_start - row.start) for row in regions
    ] == [
        (2, 1, 180),
        (2, 1, -99),
    ]
    for region, (start, end) in zip(regions, [(20, 100), (109, 159)]):
        assert start <= region.start <= start + 3 and end - 3 <= region.end <= end


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_data):
    fingerprints_df = fingerprint_documents(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
