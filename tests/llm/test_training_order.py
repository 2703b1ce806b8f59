from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shoptrail.llm.bpe import BytePairTokenizer
from shoptrail.llm.feistel import FeistelPermutation
from shoptrail.llm.queries import training_sequences
from shoptrail.llm.shards import read_layout, read_sequences
from shoptrail.llm.training_order import write_training_order
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, as_text, make_documents, random_words

EOS_TOKEN_ID = 50_256
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(as_text(random_words(seed % 20, 40)) for seed in range(30)),
]


def read_shard_files(folder):
    files = Path(folder.path).glob("shards/shard=*/part-*")
    return {
        int(file.parent.name.removeprefix("shard=")): file.read_bytes()
        for file in files
    }


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.apply(np.arange(size))
    assert sorted(slots) == permutation.invert(slots).tolist() == list(range(size))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).apply(indices) for key in "ab"
    )
    correlations = np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_permutation_supports_huge_range_and_rejects_out_of_range_index():
    permutation = FeistelPermutation(10**15, "key")
    indices = [0, 10**15 - 1]
    assert permutation.invert(permutation.apply(indices)).tolist() == indices
    with pytest.raises(ValueError, match="Only the numbers"):
        permutation.apply([-1])


def test_shards_store_full_corpus_at_fixed_stride(folder, tokenizer, library_tokenizer):
    layout = write_training_order(
        make_documents(folder.spark, TEXTS), tokenizer, folder, "key", 97, 50
    )
    files = read_shard_files(folder)
    expected_tokens = [
        token
        for text in TEXTS
        for token in [*library_tokenizer.encode(text or "").ids, EOS_TOKEN_ID]
    ]
    actual_tokens = []
    for slot in layout.permutation.apply(np.arange(layout.sequence_count)):
        shard, offset = layout.locate(slot)
        actual_tokens += np.frombuffer(files[shard], "<u2", 97, offset).tolist()

    assert read_layout(folder) == layout
    assert actual_tokens == expected_tokens + [EOS_TOKEN_ID] * (
        -len(expected_tokens) % 97
    )
    assert {len(files[shard]) for shard in range(layout.shard_count - 1)} == {
        50 * layout.stride
    }
    assert sum(map(len, files.values())) == layout.sequence_count * layout.stride


def test_reading_resumes_at_any_slot(folder, tokenizer):
    docs = make_documents(folder.spark, TEXTS[10:])
    layout = write_training_order(docs, tokenizer, folder, "key", 64, 9)
    all_rows = sorted(read_sequences(folder).collect())
    resumed_df = read_sequences(folder, 31)
    assert [row.slot for row in all_rows] == list(range(layout.sequence_count))
    assert sorted(resumed_df.collect()) == all_rows[31:]
    assert read_sequences(folder, layout.sequence_count).isEmpty()


def test_shard_bytes_are_independent_of_row_order_and_partitioning(folder, tokenizer):
    docs = make_documents(folder.spark, TEXTS[10:], [None, None, 7, 7, 7, *range(25)])
    write_training_order(docs, tokenizer, folder / "many", "key", 64, 40)
    write_training_order(
        docs.orderBy("text").coalesce(1), tokenizer, folder / "one", "key", 64, 40
    )
    assert read_shard_files(folder / "many") == read_shard_files(folder / "one") != {}


def test_document_offsets_follow_id_order_across_range_partitions(
    folder, tokenizer, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_documents(
        folder.spark, ["word"] * 50, [doc_id * 7 % 50 for doc_id in range(50)]
    )
    write_training_order(docs, tokenizer, folder, "key")
    offsets_df = folder.spark.read.parquet((folder / "documents").path)
    assert_rows_equal(offsets_df, [(doc_id, 2 * doc_id, 2) for doc_id in range(50)])


def test_large_vocabulary_uses_four_bytes_per_token(folder):
    large_vocab_tokenizer = BytePairTokenizer(
        {bytes([byte]): byte for byte in range(256)}, [], {b"$": 70_000}
    )
    write_training_order(
        make_documents(folder.spark, ["a\n"]),
        large_vocab_tokenizer,
        folder,
        "key",
        4,
        end_of_text="$",
    )
    token_bytes = read_sequences(folder).first().token_bytes
    assert np.frombuffer(token_bytes, "<u4").tolist() == [97, 10, 70_000, 70_000]


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    folder, tokenizer
):
    layout = write_training_order(
        make_documents(folder.spark, []), tokenizer, folder, "key"
    )
    assert (layout.shard_count, read_sequences(folder).collect()) == (0, [])
    with pytest.raises(AnalysisException, match="already exists"):
        write_training_order(
            make_documents(folder.spark, ["more"]), tokenizer, folder, "key"
        )


def test_sample_sequences_have_expected_token_count_and_contiguous_ids(
    spark, sample_data, sample_documents, library_tokenizer
):
    rows = training_sequences(spark, sample_data).collect()
    encodings = library_tokenizer.encode_batch(
        [doc.text or "" for doc in sample_documents]
    )
    assert sum(row.n_tokens for row in rows) == sum(
        len(encoding) + 1 for encoding in encodings
    )
    assert sorted(row.sequence_id for row in rows) == list(range(len(rows)))
