"""Write a corpus as token IDs in shuffled training order.

Texts are tokenized once, and only their keys and sizes are sorted to assign offsets in a global
token stream. A keyed permutation lets each task compute the slots of its sequences without a lookup
table, and a single shuffle sends each range of slots to the task that writes its shard.
"""

from collections.abc import Iterator
from itertools import count, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import to_list_array, concat_ranges
from shoptrail.llm.bpe import BytePairTokenizer
from shoptrail.llm.shards import ShardLayout, write_shards
from shoptrail.llm.sharing import share
from shoptrail.llm.texts import buffer_batches, map_text_batches, text_or_empty
from shoptrail.llm.trie import TRIE_BLOCK_BYTES
from shoptrail.storage import Folder, Workspace, materialize

END_OF_TEXT = "<|endoftext|>"

_DICTIONARY_BYTES = 1 << 16
_COMPRESSION_LEVEL = 6
_RECORD_BATCH_SIZE = 512


def write_training_order(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    folder: Folder,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    end_of_text: str = END_OF_TEXT,
) -> ShardLayout:
    """Write shards in the :mod:`shoptrail.llm.shards` format to a folder with no existing shards.

    Each row's full text is followed by the ``end_of_text`` token, so a null or empty text produces
    only that token. Duplicate rows are kept. The stream is ordered by ``doc_id`` (nulls first),
    then by text hash, and split into sequences, the last of which is padded with end tokens. The
    same rows and ``key`` therefore produce identical bytes regardless of how the input is stored.
    The ``documents`` Parquet table in the folder records each row's ``start`` and ``size`` in the
    stream. Empty input produces a layout with no shards.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("Sequences and shards cannot be empty.")
    end_token = tokenizer.special[end_of_text.encode()]
    token_width = 2 if tokenizer.size <= 1 << 16 else 4
    with Workspace() as workspace:
        runs = workspace.store(
            _tokenize_in_runs(docs, tokenizer, end_token, token_width), "tokens", "zstd"
        )
        doc_offsets = workspace.store(_assign_stream_offsets(runs, workspace), "places")
        doc_offsets.select("doc_id", "start", "size").write.parquet(
            (folder / "documents").path
        )
        token_count = doc_offsets.agg(F.sum("size")).first()[0] or 0
        layout = ShardLayout(
            token_count, token_width, sequence_length, shard_sequences, end_token, key
        )
        # A sequence is too short to compress well alone, so use sample tokens as a zstd dictionary.
        samples = runs.select(F.substring("tokens", 1, _DICTIONARY_BYTES)).take(1)
        dictionary = b"".join(row[0] for row in samples)
        fragments = _split_into_slots(
            _with_contiguous_spans(runs, doc_offsets), layout, dictionary
        )
        partitioned = fragments.repartitionById(max(1, layout.shard_count), "shard")
        write_shards(_assemble_records(partitioned, layout, dictionary), layout, folder)
    return layout


def _tokenize_in_runs(
    docs: DataFrame, tokenizer: BytePairTokenizer, end_token: int, token_width: int
) -> DataFrame:
    """Tokenize documents in small batches (runs), returning one row per run.

    Each row has the concatenated ``tokens`` and its ``documents`` with their offsets and sizes.
    """
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_ids = count(TaskContext.get().partitionId() << 32)
        for rows in map(
            pa.Table.from_batches, buffer_batches(batches, TRIE_BLOCK_BYTES)
        ):
            keys = rows["key"].combine_chunks()
            for offsets, token_ids in broadcast_tokenizer.value.encode(rows["text"]):
                tokens = np.insert(
                    token_ids.astype(f"<u{token_width}"), offsets[1:], end_token
                )
                yield _build_run_batch(
                    next(run_ids), keys, offsets + np.arange(len(offsets)), tokens
                )
                keys = keys[len(offsets) - 1 :]

    sort_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )
    doc_schema = (
        "struct<key: struct<doc_id: long, hash: long>, offset: long, size: long>"
    )
    keyed_docs = docs.select(sort_key.alias("key"), text_or_empty().alias("text"))
    return map_text_batches(
        keyed_docs, encode, f"run long, documents array<{doc_schema}>, tokens binary"
    )


def _build_run_batch(
    run_id: int, keys: pa.Array, offsets: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    fields = {
        "key": keys[: len(offsets) - 1],
        "offset": offsets[:-1],
        "size": np.diff(offsets),
    }
    documents = pa.record_batch(fields).to_struct_array()
    document_list = to_list_array(np.array([0, len(documents)]), documents)
    return pa.record_batch(
        {"run": [run_id], "documents": document_list, "tokens": [tokens.tobytes()]}
    )


def _assign_stream_offsets(runs: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each document's ``start`` in the stream with a prefix sum over range partitions."""
    sort_columns = ["doc_id", "hash", "run", "offset"]
    documents = runs.select("run", F.inline("documents")).select(
        "key.*", "run", "offset", "size"
    )
    partitioned = documents.repartitionByRange(*sort_columns).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = workspace.store(partitioned, "ranges")

    def sum_preceding_sizes(window: Window) -> Column:
        return F.sum("size").over(window) - F.col("size")

    # There is at most one range per shuffle partition.
    totals = partitioned.groupBy("range").agg(F.sum("size").alias("size"))
    range_starts = totals.select(
        "range", sum_preceding_sizes(Window.orderBy("range")).alias("start")
    )
    start = F.col("start") + sum_preceding_sizes(
        Window.partitionBy("range").orderBy(*sort_columns)
    )
    return (
        partitioned.join(F.broadcast(range_starts), "range")
        .withColumn("start", start)
        .drop("hash")
    )


def _with_contiguous_spans(runs: DataFrame, doc_offsets: DataFrame) -> DataFrame:
    """Return each run's tokens with the ``offsets`` and ``shifts`` of its contiguous spans.

    A shift converts an offset in the run to an offset in the stream. A run of consecutive IDs forms
    a single span. Spark broadcasts the spans when they are small enough, which avoids shuffling the
    tokens for this join.
    """
    span = F.struct("offset", (F.col("start") - F.col("offset")).alias("shift"))

    def is_span_start(entry: Column, index: Column) -> Column:
        return ~entry["shift"].eqNullSafe(F.get("stretches", index - 1)["shift"])

    spans = (
        doc_offsets.groupBy("run")
        .agg(F.sort_array(F.collect_list(span)).alias("stretches"))
        .select("run", F.filter("stretches", is_span_start).alias("stretches"))
        .selectExpr("run", "stretches.offset AS offsets", "stretches.shift AS shifts")
    )
    joined = runs.join(materialize(spans, "stretches"), "run")
    return joined.select("tokens", "offsets", "shifts")


def _split_into_slots(
    runs: DataFrame, layout: ShardLayout, dictionary: bytes
) -> DataFrame:
    """Split spans at sequence boundaries and assign each compressed fragment to its slot."""
    seq_len = layout.sequence_length

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, _to_zstd_dictionary(dictionary)
        ).compress
        for tokens, offsets, shifts in _iter_rows(batches):
            starts = np.add(offsets, shifts)
            ends = np.add([*offsets[1:], len(tokens) // layout.token_width], shifts)
            counts = -(-ends // seq_len) - starts // seq_len
            sequence_ids = concat_ranges(starts // seq_len, counts)
            positions = np.maximum(sequence_ids * seq_len, np.repeat(starts, counts))
            byte_offsets = [
                *(positions - np.repeat(shifts, counts)) * layout.token_width,
                len(tokens),
            ]
            slots = layout.permutation.apply(sequence_ids)
            yield pa.record_batch(
                {
                    "shard": layout.locate(slots)[0].astype(np.int32),
                    "slot": slots,
                    "position": positions % seq_len,
                    "piece": [
                        compress(tokens[start:end])
                        for start, end in pairwise(byte_offsets)
                    ],
                }
            )

    return runs.mapInArrow(
        split_spans, "shard int, slot long, position long, piece binary"
    )


def _assemble_records(
    fragments: DataFrame, layout: ShardLayout, dictionary: bytes
) -> DataFrame:
    """Decompress and concatenate each slot's fragments into a single record."""

    def concat_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            dict_data=_to_zstd_dictionary(dictionary)
        ).decompress
        records = (
            (
                shard,
                slot,
                layout.record_line(b"".join(decompress(row[-1]) for row in rows)),
            )
            for (shard, slot), rows in groupby(_iter_rows(batches), itemgetter(0, 1))
        )
        while chunk := list(islice(records, _RECORD_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["shard", "slot", "line"]
            )

    sorted_fragments = fragments.sortWithinPartitions("slot", "position")
    return sorted_fragments.mapInArrow(
        concat_fragments, "shard long, slot long, line binary"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]


def _to_zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
