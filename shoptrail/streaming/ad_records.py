"""Ad job reports that store individual records or track their topic offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.sketches import bitmap_bit_mask, bitmap_word_index
from shoptrail.operators.joins import lookup
from shoptrail.sinks.batch_logs import BatchLog
from shoptrail.sinks.batch_tables import MergeTable
from shoptrail.sources.ad_log import (
    CLICK_SCHEMA,
    FIELD_SCHEMA,
    POSITION_SCHEMA,
    ad_clicks,
    malformed_records,
    parse_records,
)
from shoptrail.sources.schemas import AD_LOG
from shoptrail.storage import Folder, cached
from shoptrail.streaming.ad_job import LIVE_INTERVAL, AdBatch, start_ad_job

# Offsets that differ only in this many low-order bits share a segment and are looked up together.
_SEGMENT_BITS = 26


class _AppendOnlyReport:
    """Base class for reports backed by an append-only log."""

    def __init__(self, folder: Folder, schema: str):
        self._log = BatchLog(folder, schema)

    def read(self) -> DataFrame:
        return self._log.read()

    def compact(self) -> None:
        self._log.compact()


class Quarantine(_AppendOnlyReport):
    """Stores malformed records with their raw line and rejection reason."""

    def __init__(self, folder: Folder):
        super().__init__(folder / "quarantine", f"{AD_LOG.ddl}, reason string")

    def update(self, batch: AdBatch) -> bool:
        """Append the batch's malformed records. On replay, return False without reading any."""
        return self._log.add(malformed_records(batch.records), batch.id)


class ParsedLog(_AppendOnlyReport):
    """Stores every record with its parse status, plus typed fields for valid clicks."""

    def __init__(self, folder: Folder):
        schema = f"{POSITION_SCHEMA}, status string, {FIELD_SCHEMA}, day string, minute string"
        super().__init__(folder / "parsed", schema)

    def update(self, batch: AdBatch) -> None:
        self._log.add(parse_records(batch.records), batch.id)


class AcceptedClicks(_AppendOnlyReport):
    """Provides downstream jobs with the clicks that passed the blacklist and were not retracted."""

    def __init__(self, folder: Folder):
        super().__init__(folder / "admitted_clicks", f"{CLICK_SCHEMA}, change int")

    def update(self, batch: AdBatch) -> None:
        self._log.add(batch.changes(), batch.id)

    def read(self) -> DataFrame:
        changes = super().read()
        join_keys = ["log_shard", "log_offset"]
        retractions = changes.filter(F.col("change") < 0)
        if retractions.isEmpty():
            return changes.drop("change")
        return changes.join(
            retractions.select(*join_keys), join_keys, "left_anti"
        ).drop("change")


class TopicOffsets:
    """Tracks the first and last consumed offset and record count per shard, for lag monitoring."""

    def __init__(self, folder: Folder):
        self._shards = MergeTable(
            folder / "positions",
            "log_shard bigint, first_offset bigint, last_offset bigint, record_count bigint",
            {"first_offset": F.min, "last_offset": F.max, "record_count": F.sum},
        )

    def update(self, batch: AdBatch) -> None:
        offset = F.col("log_offset")
        measures = {
            "first_offset": offset,
            "last_offset": offset,
            "record_count": F.lit(1),
        }
        self._shards.add(batch.records.withColumns(measures), batch.id)

    def read(self) -> DataFrame:
        return self._shards.read()


class TopicConsumer:
    """Ingests a live topic, storing its clicks, malformed records and per-shard offsets."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._positions = TopicOffsets(folder)
        self.clicks = AcceptedClicks(folder)
        self.quarantine = Quarantine(folder)

    def start(
        self, records: DataFrame, interval: str | None = LIVE_INTERVAL
    ) -> StreamingQuery:
        reports = [self.clicks, self.quarantine, self._positions]
        return start_ad_job(records, self._folder, reports, interval=interval)

    def read(self) -> DataFrame:
        return self._positions.read()


class Archive:
    """Archives each record exactly once, partitioning clicks by day and quarantining the rest.

    Records are deduplicated by shard and offset. Seen offsets are tracked in 64-bit bitmaps, so
    redeliveries are detected however late they arrive, at a cost of about one bit per record.
    """

    def __init__(self, folder: Folder):
        schema = f"{CLICK_SCHEMA}, arrival_time timestamp, day string"
        self._clicks = BatchLog(folder / "archive" / "clicks", schema, folders_by="day")
        self.quarantine = Quarantine(folder / "archive")
        self._seen = MergeTable(
            folder / "archive" / "seen",
            "log_shard bigint, segment bigint, word bigint, bits bigint",
            {"bits": F.bit_or},
            cluster_by="segment",
        )

    def update(self, batch: AdBatch) -> None:
        indexed_records = batch.records.withColumns(
            {
                "segment": F.shiftright("log_offset", _SEGMENT_BITS),
                "word": bitmap_word_index("log_offset"),
                "bits": bitmap_bit_mask("log_offset"),
            }
        )
        self._seen.add(indexed_records, batch.id)
        bitmap_keys = self._seen.batch(batch.id).select(*self._seen.keys)
        seen_bitmaps = self._seen.earlier(batch.id, bitmap_keys).withColumnRenamed(
            "bits", "seen"
        )
        is_new = F.coalesce(F.col("seen").bitwiseAND(F.col("bits")) == 0, F.lit(True))
        new_records = (
            lookup(indexed_records, seen_bitmaps, self._seen.keys, "left")
            .filter(is_new)
            .select(*batch.records.columns)
            .distinct()
        )
        with cached(new_records):
            self._clicks.add(ad_clicks(new_records), batch.id)
            self.quarantine.update(
                AdBatch(batch.id, new_records, ad_clicks(new_records))
            )

    def clicks(self) -> DataFrame:
        return self._clicks.read()

    def compact(self) -> None:
        self._clicks.compact()
        self.quarantine.compact()

    def read(self) -> DataFrame:
        """Return the record count and time range per day. Quarantined records have a null day."""
        return (
            self.clicks()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("day")
            .agg(
                F.count("*").alias("record_count"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
