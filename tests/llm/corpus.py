"""Helpers for building synthetic test documents."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

# Covers blank, unspaced and very long texts, plus unusual whitespace and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\u00a0two\u2003three\x1cfour\x85five",
    "nul\x00 nul\x00\x00 nul",
    "Straße İstanbul ÉCOLE école 東京タワー 🙂🙂 1²³ e\u0301",
    "it's they're 'tis I'LL we've ''s \n's <|endoftext|>'d  <|endoftext|> <|endof",
    "x" * 70_000,
    "la " * 30_000,
]


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words that are very unlikely to collide with any other test text."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(5, 19)))
        for _ in range(length)
    ]


def replace_words(words: list[str], num_changes: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_changes`` random positions."""
    positions = random.Random(seed).sample(range(len(words)), num_changes)
    replacements = dict(zip(positions, random_words(seed + 10**6, num_changes)))
    return [replacements.get(i, word) for i, word in enumerate(words)]


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a documents DataFrame. IDs default to 0, 1, ...; word lists are joined with spaces."""
    rows = list(
        zip(range(len(texts)) if ids is None else ids, map(as_text, texts), strict=True)
    )
    return make_df(spark, "doc_id bigint, text string", rows)


def as_text(text: list[str] | str | None) -> str | None:
    return " ".join(text) if isinstance(text, list) else text


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
