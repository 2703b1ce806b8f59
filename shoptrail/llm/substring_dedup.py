"""Substring deduplication: remove passages that also appear in an earlier document.

One shuffle hash-partitions the documents into buckets of bounded size, and three passes reuse it:

1. Each bucket adds its word windows to a count-min sketch to identify possible duplicates.
2. It emits those as candidates, keyed by a 128-bit digest of their words. Candidates are grouped by
   exact digest and marked as duplicates if another has a smaller ``doc_id``. Each bucket first
   deduplicates locally and emits one candidate per distinct window, so even a passage that appears
   in a third of all documents does not create a hot key.
3. It removes the words covered by duplicate windows.

The sketch's width scales with the corpus, and it stays sharded across the cluster.

Rows with the same ID and text hash to the same bucket. If they would exceed the bucket size, the
passes run on distinct rows only, and a salted join maps the results back to the duplicates.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import (
    to_binary_array,
    list_sums,
    sizes_to_offsets,
    run_offsets,
)
from shoptrail.llm.count_min import CountMin
from shoptrail.llm.packing import pack_numbers, unpack_numbers
from shoptrail.llm.texts import get_shuffle_partitions, temp_column_name, text_bytes
from shoptrail.llm.words import VERBATIM, Words, ngram_hashes
from shoptrail.operators.joins import salted_join
from shoptrail.storage import materialize

BUCKET_BYTES = 4 << 20
# Approximate maximum number of buckets or shards per task. They are processed one at a time.
GROUPS_PER_TASK = 32

# Estimates used to size the buckets and the sketch. They do not affect the result.
_BYTES_PER_WORD = 6
_BYTES_PER_ROW = 64

_NUMBER, _BYTES = pa.int64(), pa.binary()
_SKETCH_SCHEMA = pa.schema({"shard": _NUMBER, "bucket": _NUMBER, "cells": _BYTES})
_DUPLICATE_SCHEMA = pa.schema({"bucket": _NUMBER, "starts": _BYTES, "leaders": _BYTES})
_CANDIDATE_SCHEMA = pa.schema(
    [*_DUPLICATE_SCHEMA, ("shard", _NUMBER), ("digests", _BYTES), ("doc_ids", _BYTES)]
)
_RESULT_SCHEMA = pa.schema(
    {"text": pa.string(), "n_words": _NUMBER, "n_removed": _NUMBER}
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Cut repeated passages out of ``text``, and add ``n_words`` before and ``n_removed``.

    Words are split at ASCII white space and compared unchanged. A word goes, with the white space
    after it, if it lies in a run of ``window`` words that a document with a smaller ``doc_id`` has
    too. Runs are judged on the input. Repeats within one document or among rows with one id stay, a
    null id comes after all others, and a null text stays null and has no words.
    """
    if window < 1:
        raise ValueError("A window needs a word.")
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max)).alias(
            "doc_id"
        ),
        F.col("text").cast("string"),
        F.struct(
            *map(_quote_identifier, docs.drop(*_RESULT_SCHEMA.names).columns)
        ).alias("others"),
    )
    total_bytes, distinct_bytes, max_duplicate_bytes = _measure_input_bytes(rows)
    if max_duplicate_bytes <= bucket_bytes:
        deduped = _dedup_in_buckets(rows, window, total_bytes, bucket_bytes)
    else:
        deduped = _dedup_distinct_rows(rows, window, distinct_bytes, bucket_bytes)
    input_columns = [
        _quote_identifier(name) for name in docs.drop("n_words", "n_removed").columns
    ]
    return deduped.select("others.*", *_RESULT_SCHEMA.names).select(
        *input_columns, "n_words", "n_removed"
    )


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Apply :func:`remove_repeated_passages`, returning only the input columns.

    Documents that had all their words removed are dropped.
    """
    struct_name = temp_column_name()
    passthrough = F.struct(*map(_quote_identifier, docs.drop("text").columns)).alias(
        struct_name
    )
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough), window
    )
    retained = deduped.where("n_removed = 0 OR n_removed < n_words").select(
        f"{struct_name}.*", "text"
    )
    return retained.select(*map(_quote_identifier, docs.columns))


def _measure_input_bytes(rows: DataFrame) -> list[int]:
    """Return total bytes, bytes of distinct rows, and the maximum bytes of one row's duplicates."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _BYTES_PER_ROW
    sizes_by_hash = rows.groupBy(_row_hash()).agg(
        F.sum(size).alias("all"), F.max(size).alias("one")
    )
    sizes = sizes_by_hash.agg(
        F.sum("all"), F.sum("one"), F.max(F.col("all") - F.col("one"))
    ).first()
    return [size or 0 for size in sizes]


def _dedup_distinct_rows(
    rows: DataFrame, window: int, distinct_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Run :func:`_dedup_in_buckets` on distinct rows to avoid skew, then join the results back."""
    join_key = F.concat_ws(":", "doc_id", F.sha2("text", 256))
    distinct_rows = (
        rows.select("doc_id", "text").distinct().withColumn("others", join_key)
    )
    deduped = _dedup_in_buckets(distinct_rows, window, distinct_bytes, bucket_bytes)
    results_by_key = materialize(
        deduped.withColumnRenamed("others", "key"), "cut-texts"
    )
    return salted_join(
        rows.select(join_key.alias("key"), "others"), results_by_key, "key"
    )


def _dedup_in_buckets(
    rows: DataFrame, window: int, total_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Run the three passes over ``doc_id`` and ``text``, passing ``others`` through unchanged."""
    min_partitions = get_shuffle_partitions(rows)
    bucket_count = max(min_partitions, -(-total_bytes // bucket_bytes))
    sketch = CountMin.for_items(total_bytes // _BYTES_PER_WORD, min_partitions)
    bucketed = rows.withColumn("bucket", F.pmod(_row_hash(), bucket_count))
    buckets = _repartition_and_group(bucketed, "bucket", bucket_count)

    def apply_by_shard(
        messages: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        shards = _repartition_and_group(messages, "shard", sketch.shards)
        return shards.applyInArrow(lambda rows: func(rows), from_arrow_schema(schema))

    def apply_by_bucket(
        messages: DataFrame, func: Callable, schema: StructType
    ) -> DataFrame:
        cogrouped = buckets.cogroup(
            _repartition_and_group(messages, "bucket", bucket_count)
        )
        # Input timestamps carry the session time zone, but output timestamps must be tagged as UTC.
        output_schema = to_arrow_schema(schema)
        return cogrouped.applyInArrow(
            lambda rows, sent: func(_DocumentBucket(rows, window), sent).cast(
                output_schema
            ),
            schema,
        )

    sketches = buckets.applyInArrow(
        lambda rows: _DocumentBucket(rows, window).add_to(sketch),
        from_arrow_schema(_SKETCH_SCHEMA),
    )
    estimates = apply_by_shard(
        sketches, partial(_merge_sketches, sketch), _SKETCH_SCHEMA
    )
    candidates = apply_by_bucket(
        estimates,
        partial(_DocumentBucket.claim, sketch=sketch),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    duplicates = apply_by_shard(candidates, _resolve_candidates, _DUPLICATE_SCHEMA)
    return apply_by_bucket(
        duplicates,
        _DocumentBucket.cut,
        from_arrow_schema(_RESULT_SCHEMA).add(rows.schema["others"]),
    )


class _DocumentBucket:
    """A bucket of documents, sorted so that word indices are consistent across passes."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["bucket"][0].as_py()
        self.window = window
        self.words = Words(self.rows["text"].combine_chunks().fill_null(""), VERBATIM)

    def add_to(self, sketch: CountMin) -> pa.Table:
        shards, cells = sketch.sketch(self._windows()[1])
        return self._messages(_SKETCH_SCHEMA, shards, cells=cells)

    def claim(self, estimates: pa.Table, sketch: CountMin) -> pa.Table:
        """Emit the first occurrence (the leader) of each possibly repeated window as a candidate.

        Other occurrences are emitted as pass-through rows. Those in later documents are known
        duplicates, while those in the same document inherit their leader's outcome.
        """
        starts, hashes = self._windows()
        starts = starts[
            sketch.seem_repeated(hashes, estimates.sort_by("shard")["cells"])
        ]
        digests = self._digests(starts)
        doc_ids = self.rows["doc_id"].to_numpy()[self.words.text_of(starts)]
        leaders = _min_by_digest(digests, np.arange(len(starts)))
        is_leader = starts == starts[leaders]
        is_duplicate = doc_ids > doc_ids[leaders]
        is_same_doc_repeat = ~is_leader & ~is_duplicate
        shards = digests.view(np.int64)[::2] % sketch.shards
        candidate_indices = np.flatnonzero(is_leader)[
            np.argsort(shards[is_leader], kind="stable")
        ]
        offsets = run_offsets(shards[candidate_indices])
        candidates = self._messages(
            _CANDIDATE_SCHEMA,
            shards[candidate_indices[offsets[:-1]]],
            starts=pack_numbers(starts[candidate_indices], offsets),
            doc_ids=pack_numbers(doc_ids[candidate_indices], offsets),
            digests=to_binary_array(
                offsets * digests.itemsize, digests[candidate_indices].tobytes()
            ),
        )
        build_passthrough = partial(
            self._messages, _CANDIDATE_SCHEMA, [self.number % sketch.shards]
        )
        duplicates = build_passthrough(starts=_pack_single_list(starts[is_duplicate]))
        leader_starts = starts[leaders[is_same_doc_repeat]]
        same_doc_repeats = build_passthrough(
            starts=_pack_single_list(starts[is_same_doc_repeat]),
            leaders=_pack_single_list(leader_starts),
        )
        return pa.concat_tables([candidates, duplicates, same_doc_repeats])

    def cut(self, duplicates: pa.Table) -> pa.Table:
        words = self.words
        same_doc_repeats = duplicates.filter(duplicates["leaders"].is_valid())
        is_duplicate = np.zeros(len(words), bool)
        is_duplicate[
            unpack_numbers(
                duplicates["starts"].filter(duplicates["leaders"].is_null())
            )[0]
        ] = True
        is_duplicate[unpack_numbers(same_doc_repeats["starts"])[0]] = is_duplicate[
            unpack_numbers(same_doc_repeats["leaders"])[0]
        ]
        coverage = np.cumsum(is_duplicate)
        coverage[self.window :] -= coverage[: -self.window].copy()
        removed = np.flatnonzero(coverage)

        text_ends = words.text_offsets[1:]
        next_starts = np.append(words.starts[1:], len(words.data))[removed]
        span_deltas = np.zeros(len(words.data) + 1, np.int8)
        span_deltas[words.starts[removed]] += 1
        span_deltas[np.minimum(next_starts, text_ends[words.text_of(removed)])] -= 1
        keep_mask = np.cumsum(span_deltas[:-1], dtype=np.int8) == 0
        keep_mask[text_ends - 1] = False
        retained = to_binary_array(
            sizes_to_offsets(list_sums(keep_mask, words.text_offsets)),
            words.data[keep_mask],
        )
        is_null = self.rows["text"].is_null().to_numpy()
        texts = retained.view(pa.string()).take(
            pa.array(np.arange(len(retained)), mask=is_null)
        )
        columns = [
            texts,
            words.counts,
            list_sums(coverage > 0, words.offsets),
            self.rows["others"],
        ]
        return pa.table(columns, [*_RESULT_SCHEMA.names, "others"])

    def _messages(
        self, schema: pa.Schema, shards: Sequence[int], **payload: pa.Array
    ) -> pa.Table:
        """Build one row from this bucket for each of ``shards``. Omitted columns are null."""
        columns = {
            "shard": shards,
            "bucket": np.full(len(shards), self.number),
            **payload,
        }
        nulls = pa.nulls(len(shards), _BYTES)
        return pa.table(
            [columns.get(name, nulls) for name in schema.names], schema=schema
        )

    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        starts = self.words.windows(self.window)
        return starts, ngram_hashes(self.words.hashes(), starts, self.window)

    def _digests(self, starts: np.ndarray) -> np.ndarray:
        text, offsets = self.words.single_spaced()
        bounds = zip(
            memoryview(offsets[starts]), memoryview(offsets[starts + self.window])
        )
        digests = (xxhash.xxh3_128_digest(text[start:end]) for start, end in bounds)
        return np.fromiter(digests, "V16", len(starts))


def _pack_single_list(numbers: np.ndarray) -> pa.Array:
    return pack_numbers(numbers, np.array([0, len(numbers)]))


def _merge_sketches(sketch: CountMin, parts: pa.Table) -> pa.Table:
    return pa.table(
        [parts["shard"], parts["bucket"], sketch.merge(parts["cells"])],
        schema=_SKETCH_SCHEMA,
    )


def _resolve_candidates(sent: pa.Table) -> pa.Table:
    """Return one shard's confirmed duplicates, along with its pass-through rows."""
    candidates = sent.filter(sent["digests"].is_valid())
    (starts, offsets), (doc_ids, _) = map(
        unpack_numbers, (candidates["starts"], candidates["doc_ids"])
    )
    is_duplicate = doc_ids > _min_by_digest(
        text_bytes(candidates["digests"])[0].view("V16"), doc_ids
    )
    duplicate_starts = pack_numbers(
        starts[is_duplicate], sizes_to_offsets(is_duplicate)[offsets]
    )
    resolved = pa.table(
        [candidates["bucket"], duplicate_starts, candidates["leaders"]],
        schema=_DUPLICATE_SCHEMA,
    )
    return pa.concat_tables(
        [
            resolved,
            sent.filter(sent["digests"].is_null()).select(_DUPLICATE_SCHEMA.names),
        ]
    )


def _min_by_digest(digests: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, return the minimum value among entries with the same digest."""
    keys = to_binary_array(
        np.arange(len(digests) + 1) * digests.itemsize, digests.view(np.uint8)
    )
    group_ids = keys.dictionary_encode().indices.to_numpy()
    min_values = np.full(len(digests), np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values[group_ids]


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _repartition_and_group(rows: DataFrame, key: str, group_count: int) -> GroupedData:
    partition_count = max(get_shuffle_partitions(rows), group_count // GROUPS_PER_TASK)
    return rows.repartition(partition_count, key).groupBy(key)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
