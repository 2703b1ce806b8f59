from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shoptrail.sinks.batch_tables import BatchTable
from shoptrail.sources.ad_log import (
    ad_clicks,
    malformed_records,
    parse_records,
    stream_topic,
)
from shoptrail.sources.schemas import AD_LOG, TEXT_LINES, VISITS, SchemaError
from shoptrail.sources.tables import Tables, read_table
from shoptrail.sources.text import stream_socket
from shoptrail.streaming.ad_records import TopicConsumer
from shoptrail.streaming.runner import start_stream
from tests.builders import (
    NOON_MS,
    make_click,
    make_df,
    datetime_from_millis,
    make_record,
    make_input_df,
    make_visit,
)
from tests.comparing import assert_rows_equal
from tests.feeding import Feed, running

# Synthetic log lines, most deliberately malformed, mapped to their expected parse status.
EXPECTED_STATUS_BY_LINE = {
    "5,,,,1": "ok",
    "0000000000005,a,b,c,d,more,fields": "ok",
    None: "empty",
    "": "empty",
    "x,a,b,c": "too_few_fields",
    ",a,b,c,": "bad_ts",
    "+5,a,b,c,d": "bad_ts",
    "5\n,a,b,c,d": "bad_ts",
    "00000000000005,a,b,c,d": "bad_ts",
    "5,a,b,c,,d": "no_ad",
}


def test_records_are_parsed_as_clicks_or_rejected_with_reason(spark):
    records_df = make_input_df(
        spark, AD_LOG, [make_record(line) for line in EXPECTED_STATUS_BY_LINE]
    )
    parsed = parse_records(records_df).orderBy("log_offset").collect()
    assert [row.status for row in parsed] == list(EXPECTED_STATUS_BY_LINE.values())
    assert_rows_equal(
        ad_clicks(records_df).select("ts", "area", "ad_id"),
        [(5, "", "1"), (5, "a", "d")],
    )
    malformed = [
        (line, status)
        for line, status in EXPECTED_STATUS_BY_LINE.items()
        if status != "ok"
    ]
    assert_rows_equal(malformed_records(records_df).select("line", "reason"), malformed)


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    visits_df = make_input_df(spark, VISITS, [make_visit()])
    visits_df.drop("city_id").withColumn("page_id", F.lit("1")).write.parquet(
        f"{tmp_path}/visits"
    )
    with pytest.raises(
        SchemaError, match="page_id is string, expected bigint; city_id is missing"
    ):
        read_table(spark, f"{tmp_path}/visits", VISITS)


def test_reads_date_partitioned_table_with_extra_columns(spark, folder):
    visits_df = make_input_df(spark, VISITS, [make_visit(), make_visit(second=86_400)])
    tables = Tables(spark, folder.path)
    sink = BatchTable(folder / "streamed", VISITS.ddl)
    visits_df.withColumn("note", F.lit(1)).write.partitionBy("date").parquet(
        tables.path(VISITS)
    )
    start_stream(
        tables.stream(VISITS), sink.add, folder, interval=None
    ).awaitTermination()

    assert_rows_equal(tables.visits, visits_df.collect())
    assert_rows_equal(sink.read(), visits_df.collect())


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    noon = F.lit("2019-07-22 12:00:00").cast("timestamp_ntz")
    records_df = make_input_df(spark, AD_LOG, [make_click()]).withColumn(
        "arrival_time", noon
    )
    records_df.write.parquet(f"{tmp_path}/log")
    assert (
        ad_clicks(read_table(spark, f"{tmp_path}/log", AD_LOG)).first().arrival_ms
        == NOON_MS
    )


def test_kafka_source_starts_at_latest_offsets_and_matches_ad_log_schema(spark):
    # The session is mocked and the broker address is fake, so no connection is made.
    mock_spark = Mock()
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = make_df(
        spark,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [(None, "5,区,b,c,d".encode(), 3, 17, datetime_from_millis(NOON_MS))],
    )
    records_df = stream_topic(
        mock_spark, "broker:9092", options={"maxOffsetsPerTrigger": "9"}
    )

    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ads_log",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }
    assert_rows_equal(
        AD_LOG.check(records_df).drop("arrival_time"), [(3, 17, "5,区,b,c,d")]
    )


def test_consumer_resumes_from_saved_offsets(folder):
    feed = Feed(folder, AD_LOG)
    first = make_click()
    second = make_record("noise")
    for record in (first, second):
        with running(TopicConsumer(folder).start(feed.add([record]).stream())) as query:
            query.processAllAvailable()

    consumer = TopicConsumer(folder)
    assert_rows_equal(
        consumer.read(), [(0, first["log_offset"], second["log_offset"], 2)]
    )
    assert (consumer.clicks.read().count(), consumer.quarantine.read().count()) == (
        1,
        1,
    )


def test_socket_source_matches_text_lines_schema(spark):
    # The stream is never started, so no connection is made to the fake host.
    assert TEXT_LINES.check(stream_socket(spark, "feed.invalid", 9999)).isStreaming
