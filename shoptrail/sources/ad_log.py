"""The ad log: records from a message topic whose line is ``ts,area,city,user,ad``.

Fields are neither quoted nor trimmed, and any after the fifth are ignored. A record is a click if
its ``ts`` is 1 to 13 digits of epoch milliseconds and it names an ad. The functions here work on
batches and streams alike.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import clock_text, day_text

DEFAULT_TOPIC = "ads_log"
POSITION_SCHEMA = "log_shard bigint, log_offset bigint"
FIELD_SCHEMA = "ts bigint, area string, city string, user_id string, ad_id string"
CLICK_SCHEMA = f"{POSITION_SCHEMA}, {FIELD_SCHEMA}"

_TEXT_FIELDS = ("area", "city", "user_id", "ad_id")
_TS_PATTERN = r"\A[0-9]{1,13},"
_FIVE_FIELDS_PATTERN = r"\A(?:[^,]*+,){4}"
_CLICK_PATTERN = _TS_PATTERN + r"(?:[^,]*+,){3}[^,]"


def ad_clicks(records: DataFrame) -> DataFrame:
    """Parse valid records into typed clicks, adding ``arrival_ms`` and ``day`` (from ``ts``)."""
    return (
        records.filter(_is_click())
        # Use explode so that the split is not re-evaluated in every filter on a field.
        .withColumn("fields", F.explode(F.array(_split_line())))
        .select(
            "log_shard", "log_offset", "arrival_time", *_typed_columns(F.col("fields"))
        )
        .withColumns(
            {"arrival_ms": F.unix_millis("arrival_time"), "day": day_text(F.col("ts"))}
        )
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the raw records that are not valid clicks, with a ``reason`` column."""
    return records.filter(F.col("line").isNull() | ~_is_click()).withColumn(
        "reason", _malformed_reason()
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse every record and add a ``status``. Typed fields are null unless it is ``ok``."""
    return records.select(
        "log_shard",
        "log_offset",
        F.when(_is_click(), "ok").otherwise(_malformed_reason()).alias("status"),
        *_typed_columns(F.when(_is_click(), _split_line())),
    ).withColumns({"day": day_text(F.col("ts")), "minute": clock_text(F.col("ts"))})


def stream_topic(
    spark: SparkSession,
    brokers: str,
    topic: str = DEFAULT_TOPIC,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the ad log from Kafka. Requires the ``spark-sql-kafka`` package.

    A new job starts from the latest offsets, and a restarted job resumes from its checkpointed
    offsets. ``options`` are passed to the connector and override the defaults set here.
    """
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
        **(options or {}),
    }
    return records_from_messages(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def records_from_messages(messages: DataFrame) -> DataFrame:
    """Map Kafka messages to the ad log schema."""
    return messages.select(
        F.col("partition").cast("bigint").alias("log_shard"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("line"),
    )


def _is_click() -> Column:
    return F.col("line").rlike(_CLICK_PATTERN)


def _split_line() -> Column:
    return F.split("line", ",", len(_TEXT_FIELDS) + 2)


def _typed_columns(fields: Column) -> list[Column]:
    return [
        F.get(fields, 0).try_cast("bigint").alias("ts"),
        *(
            F.get(fields, index).alias(name)
            for index, name in enumerate(_TEXT_FIELDS, start=1)
        ),
    ]


def _malformed_reason() -> Column:
    line = F.col("line")
    return (
        F.when(line.isNull() | (line == ""), "empty")
        .when(~line.rlike(_FIVE_FIELDS_PATTERN), "too_few_fields")
        .when(~line.rlike(_TS_PATTERN), "bad_ts")
        .otherwise("no_ad")
    )
