"""Contract tests for all operators: empty input, column name collisions and SQL parity."""

import duckdb
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import definitions, queries
from shoptrail.llm.bpe import encode_and_decode, encode_documents
from shoptrail.llm.fingerprints import copied_regions, fingerprint_documents
from shoptrail.llm.language_id import LanguageModel, identify_languages
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.near_duplicates import near_duplicate_components
from shoptrail.llm.substring_dedup import remove_repeated_passages
from shoptrail.llm.token_counts import UnigramModel, count_tokens
from tests.comparing import assert_rows_equal
from tests.llm.corpus import collect_sorted_by_id, make_documents

ANNOTATORS = {
    "languages": lambda docs, _: identify_languages(docs, LanguageModel()),
    "encoding": encode_documents,
    "encoding and decoding": encode_and_decode,
    "fingerprints": lambda docs, _: fingerprint_documents(docs),
    "token counts": lambda docs, _: count_tokens(docs, UnigramModel.from_file()),
    "licenses": lambda docs, _: scan_licenses(docs),
    "repeated passages": lambda docs, _: remove_repeated_passages(docs),
}


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotator_overwrites_existing_output_columns_and_preserves_rows(
    spark, tokenizer, name
):
    docs = make_documents(spark, ["some words", "some words", None], [1, 1, None])
    baseline_df = ANNOTATORS[name](docs, tokenizer)
    output_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    conflicting_df = docs.withColumns(
        dict.fromkeys([*output_columns, "others"], F.lit("old"))
    )
    result = ANNOTATORS[name](conflicting_df, tokenizer)
    expected = [(*row, "old") for row in baseline_df.collect()]
    assert (
        sorted(result.columns) == sorted(conflicting_df.columns) and len(expected) == 3
    )
    actual = result.select(*baseline_df.columns, "others").collect()
    assert sorted(map(str, map(tuple, actual))) == sorted(map(str, expected))


def test_substring_dedup_preserves_columns_of_any_type(spark):
    docs = make_documents(spark, ["some words", None]).selectExpr(
        "*",
        "timestamp_micros(1234567) AS fetched",
        "map('sizes', array(1.50, NULL)) AS notes",
        "named_struct('at', array(timestamp_micros(1)), 'day', DATE '2020-02-29') AS nested",
        "NULL AS nothing",
    )
    assert collect_sorted_by_id(
        remove_repeated_passages(docs).select(*docs.columns)
    ) == collect_sorted_by_id(docs)


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotator_handles_empty_input(spark, tokenizer, name):
    assert ANNOTATORS[name](make_documents(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize("operator", [near_duplicate_components, copied_regions])
def test_duplicate_detection_handles_empty_input(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, definitions.URL_VERDICTS_SQL),
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_window_removal, definitions.REPEATED_WINDOW_REMOVAL_SQL),
    ],
    ids=["url verdicts", "near-duplicate groups", "repeated windows"],
)
def test_query_matches_sql_definition(spark, sample_data, query, sql):
    connection = duckdb.connect()
    for table in "documents", "pages":
        connection.read_parquet(f"{sample_data}/{table}.parquet").to_view(table)
    result = query(spark, sample_data)
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())
