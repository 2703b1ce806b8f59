"""Helpers for processing full document texts within tasks, in blocks of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import sizes_to_offsets

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    annotator: Callable[[pa.Array], Sequence],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``annotator`` to each block of texts.

    Only the text, as returned by :func:`text_or_empty`, is sent to Python. No shuffle is needed.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        return (
            annotator(block)
            for texts in batches
            for block in iter_text_blocks(texts, block_bytes)
        )

    return _with_annotations(docs, schema_ddl, process_batches)


def annotate_in_batches(
    docs: DataFrame,
    schema_ddl: str,
    annotator: Callable[[pa.ChunkedArray], Iterable[Sequence]],
    buffer_bytes: int,
) -> DataFrame:
    """Like :func:`annotate`, but ``annotator`` takes buffered texts and yields chunked results."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for buffered in buffer_batches(batches, buffer_bytes):
            yield from annotator(pa.chunked_array(buffered))

    return _with_annotations(docs, schema_ddl, process_batches)


def map_text_batches(docs: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to rows containing full texts."""
    _limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Tasks hold several copies of a batch."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def _with_annotations(
    docs: DataFrame, schema_ddl: str, process_batches: Callable
) -> DataFrame:
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def annotate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in process_batches(batches):
            arrays = [
                pa.array(column, arrow_field.type)
                for column, arrow_field in zip(columns, arrow_fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    annotations = annotate_texts.asNondeterministic()(text_or_empty())
    struct_name = temp_column_name()
    unpacked = {field: F.col(struct_name)[field] for field in schema.names}
    return (
        docs.withColumn(struct_name, annotations)
        .withColumns(unpacked)
        .drop(struct_name)
    )


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``block_bytes``. An oversized text gets its own slice."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        offsets = sizes_to_offsets(pc.binary_length(chunk).to_numpy())
        start = 0
        while start < len(chunk):
            end_within_limit = (
                np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1
            )
            end = max(start + 1, int(end_within_limit))
            yield chunk[start:end]
            start = end


def buffer_batches(
    batches: Iterable[pa.Array | pa.RecordBatch], min_bytes: int
) -> Iterator[list]:
    """Yield lists of consecutive batches as they reach ``min_bytes``. The last may be smaller.

    The yielded list is cleared when the next is requested, so only one is held in memory.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield buffered
            buffered.clear()
            buffered_bytes = 0
    if buffered:
        yield buffered
        buffered.clear()
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets."""
    texts = texts.cast(pa.binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
