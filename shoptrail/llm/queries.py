"""Predefined queries that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.bpe import BytePairTokenizer, encode_and_decode
from shoptrail.llm.decontamination import contamination_report
from shoptrail.llm.language_id import fit_language_model, identify_languages
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.near_duplicates import near_duplicate_components
from shoptrail.llm.shards import read_sequences
from shoptrail.llm.substring_dedup import remove_repeated_passages
from shoptrail.llm.token_counts import UnigramModel, count_tokens
from shoptrail.llm.training_order import write_training_order
from shoptrail.llm.url_filter import RULE_SCHEMA, apply_url_rules
from shoptrail.sources.literals import literal_rows
from shoptrail.storage import create_scratch_folder

# Default URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
TRAINING_ORDER_KEY = "epoch-0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``, with the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, literal_rows(spark, URL_RULES, RULE_SCHEMA))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out"),
        "text",
        "lang",
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled training shards and read back one row per sequence."""
    output_dir = create_scratch_folder(spark, "training-order")
    tokenizer = BytePairTokenizer.from_file()
    layout = write_training_order(
        _read_texts(spark, data_dir), tokenizer, output_dir, TRAINING_ORDER_KEY
    )
    remaining_tokens = (
        layout.token_count - F.col("sequence_id") * layout.sequence_length
    )
    summary_cols = {
        "n_tokens": F.least(remaining_tokens, F.lit(layout.sequence_length)),
        "tokens_sha256": F.sha2("token_bytes", 256),
    }
    return read_sequences(output_dir).withColumns(summary_cols).drop("token_bytes")


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        _read_texts(spark, data_dir), BytePairTokenizer.from_file()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of three-word shingles and flag those to keep."""
    return near_duplicate_components(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.85
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(_read_texts(spark, data_dir), benchmark)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model with the default vocabulary."""
    return count_tokens(_read_texts(spark, data_dir), UnigramModel.from_file()).drop(
        "text"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and hash the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=13)
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.withColumn("kept_sha256", F.sha2(normalized, 256)).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
