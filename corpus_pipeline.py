"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Every stage tolerates nulls, empty text, duplicate rows
and empty input; see the underlying operator for how each case is handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.bpe import BytePairTokenizer, encode_and_decode
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.language_id import fit_language_model, filter_by_language_score
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.queries import read_corpus_table
from shoptrail.llm.substring_dedup import drop_repeated_passages
from shoptrail.session import build_session
from shoptrail.storage import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and keep text mostly in a known language.

    Text that is null, empty or has no letters is dropped. Unlabelled documents can still pass.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the lowest id of each.

    Duplicate rows collapse to one. Documents with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the document with the lowest id.

    Documents that lose all their words are dropped. ``n_chars`` is recomputed (null for null text).
    """
    return drop_repeated_passages(docs, window=50).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null text or a null id are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as little-endian 32-bit token ids and flag whether the round trip is lossless.

    Null text is encoded as an empty string.
    """
    encoded_df = encode_and_decode(
        docs.select("doc_id", "text"), BytePairTokenizer.from_file()
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id", "n_tokens", "token_bytes", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor only recomputes part of one stage. A checkpoint is deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace = Workspace()
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir), "corpus")
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
