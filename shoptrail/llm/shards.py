"""Training shard file format, with a reader that can resume from any slot.

A folder contains ``shards/shard=<number>/`` partitions with one file each, and JSON ``layout``
metadata that is written last. Each file consists of fixed-size records: a sequence's token IDs as
little-endian unsigned integers, followed by a terminator one token wide. A slot's byte offset can
therefore be computed directly, and a file can be memory-mapped as a matrix.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import to_binary_array
from shoptrail.llm.feistel import FeistelPermutation
from shoptrail.sources.literals import literal_rows
from shoptrail.storage import Folder

_SEQUENCE_SCHEMA = (
    "slot long, sequence_id long, shard long, byte_offset long, token_bytes binary"
)
_RECORD_BATCH_SIZE = 512


@dataclass(frozen=True)
class ShardLayout:
    """Metadata required to read a folder of shards."""

    token_count: int
    token_width: int
    sequence_length: int
    shard_sequences: int
    end_token: int
    key: str

    @property
    def sequence_count(self) -> int:
        return -(-self.token_count // self.sequence_length)

    @property
    def shard_count(self) -> int:
        return -(-self.sequence_count // self.shard_sequences)

    @property
    def stride(self) -> int:
        return (self.sequence_length + 1) * self.token_width

    @property
    def permutation(self) -> FeistelPermutation:
        """The mapping from a sequence's index in the corpus to its slot in the training order."""
        return FeistelPermutation(self.sequence_count, self.key)

    def locate(self, slot: int | np.ndarray) -> tuple:
        """Return the shard number and byte offset of a slot's record."""
        return slot // self.shard_sequences, slot % self.shard_sequences * self.stride

    def record_line(self, token_bytes: bytes) -> bytes:
        """Build a record without its trailing newline, padding short sequences with end tokens."""
        pad_length = self.sequence_length - len(token_bytes) // self.token_width
        padding = self.end_token.to_bytes(self.token_width, "little") * pad_length
        return token_bytes + padding + bytes(self.token_width - 1)


def write_shards(lines: DataFrame, layout: ShardLayout, folder: Folder) -> None:
    """Write (``shard``, ``slot``, ``line``) rows. Each shard must be within a single partition.

    The text writer copies bytes unchanged and uses Spark's commit protocol on any file system, so
    failed or repeated task attempts leave no partial or duplicate files.
    """
    sorted_lines = lines.sortWithinPartitions("shard", "slot")
    writer = sorted_lines.select(
        "shard", F.col("line").cast("string")
    ).write.partitionBy("shard")
    writer.options(maxRecordsPerFile=0).text(
        (folder / "shards").path, "none", lineSep="\n"
    )
    layout_df = literal_rows(
        folder.spark, [[json.dumps(asdict(layout))]], "value string"
    )
    layout_df.write.text((folder / "layout").path)


def read_layout(folder: Folder) -> ShardLayout:
    layout_row = folder.spark.read.text((folder / "layout").required().path).first()
    return ShardLayout(**json.loads(layout_row.value))


def read_sequences(folder: Folder, first_slot: int = 0) -> DataFrame:
    """Read sequences starting at ``first_slot``, without opening earlier shards.

    Each row has ``slot``, ``sequence_id`` (the index in corpus order), ``shard``, ``byte_offset``
    and ``token_bytes``.
    """
    layout = read_layout(folder)
    if first_slot >= layout.sequence_count:
        return literal_rows(folder.spark, [], _SEQUENCE_SCHEMA)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                yield from _parse_shard(layout, shard, content.as_buffer())

    files = folder.spark.read.format("binaryFile").load((folder / "shards").path)
    selected_files = files.filter(
        F.col("shard") >= layout.locate(first_slot)[0]
    ).select("shard", "content")
    return selected_files.mapInArrow(parse_files, _SEQUENCE_SCHEMA).filter(
        F.col("slot") >= first_slot
    )


def _parse_shard(
    layout: ShardLayout, shard: int, content: pa.Buffer
) -> Iterator[pa.RecordBatch]:
    records = np.frombuffer(content, np.uint8).reshape(-1, layout.stride)
    for start in range(0, len(records), _RECORD_BATCH_SIZE):
        tokens = records[start : start + _RECORD_BATCH_SIZE, : -layout.token_width]
        slots = shard * layout.shard_sequences + start + np.arange(len(tokens))
        token_bytes = to_binary_array(
            np.arange(len(tokens) + 1) * tokens.shape[1], tokens.tobytes()
        )
        columns = [
            slots,
            layout.permutation.invert(slots),
            *layout.locate(slots),
            token_bytes,
        ]
        names = ["slot", "sequence_id", "shard", "byte_offset", "token_bytes"]
        yield pa.record_batch(columns, names)
