"""Identify languages with a byte-level recurrent neural network.

The model is trained on a bounded sample of labelled documents. At inference, full texts are split
into segments that are batched and processed bidirectionally. Document probabilities are the mean
of the per-byte probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from shoptrail.llm.byte_gru import Weights, init_weights, predict_probabilities, train
from shoptrail.llm.texts import annotate, temp_column_name, text_bytes

UNDETERMINED_LANGUAGE = "und"
SEGMENT_BYTES = 256

_LETTER_PATTERN = r"\p{L}"
_SEGMENT_BATCH_SIZE = 1024
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, model and training hyperparameters.

    Up to ``sample_rows`` labelled documents are sampled, roughly balanced by language, and a random
    excerpt of ``excerpt_chars`` is taken from each. Each of the ``steps`` trains on ``batch_size``
    sequences of ``piece_bytes``, with the learning rate decaying linearly to zero.
    """

    sample_rows: int = 8000
    excerpt_chars: int = 512
    hidden_size: int = 12
    embedding_size: int = 8
    steps: int = 200
    batch_size: int = 96
    piece_bytes: int = 48
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and network weights. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    weights: Weights | None = None


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on rows that have a ``lang`` label and at least one letter in ``text``.

    Sampling uses a hash of the text, so it is independent of row order and partitioning. Duplicate
    texts appear only once in the sample.
    """
    sample = _sample_excerpts(labelled, config)
    if not sample.num_rows:
        return LanguageModel()
    languages = sorted(sample["lang"].unique().to_pylist())
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    rng = np.random.default_rng(config.seed)
    weights = init_weights(
        len(languages), config.hidden_size, config.embedding_size, rng
    )
    batches = _training_batches(sample["excerpt"].combine_chunks(), labels, config, rng)
    train(
        weights,
        batches,
        np.linspace(config.learning_rate, 0, config.steps, endpoint=False),
    )
    return LanguageModel(tuple(languages), weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    label_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted language as ``label_col`` and its probability as ``score_col``.

    Ties resolve to the first language in code point order. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model is untrained. Rows are scored independently.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        if not model.languages:
            return [UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))
        data, offsets = text_bytes(texts)
        prob_sums = np.zeros((len(texts), len(model.languages)))
        for text_ids, _, probabilities in _predict_segments(model, data, offsets):
            np.add.at(prob_sums, text_ids, probabilities.sum(axis=0).T)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        labels = pa.array(model.languages).take(prob_sums.argmax(axis=1))
        scores = np.minimum(
            prob_sums.max(axis=1) / np.maximum(np.diff(offsets), 1), 1
        ).round(4)
        return pc.if_else(has_letter, labels, UNDETERMINED_LANGUAGE), pc.if_else(
            has_letter, scores, 0.0
        )

    return annotate(
        docs, f"`{label_col}` string, `{score_col}` double", predict_batch, _BLOCK_BYTES
    )


def add_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``, the byte ranges that share a predicted language, for multilingual documents.

    Each span has ``start`` and ``end`` UTF-8 byte offsets and a ``lang``. Null and empty texts have
    no spans.
    """
    if not model.languages:
        raise ValueError("The model has learned no language.")

    def find_spans(texts: pa.Array) -> tuple:
        data, offsets = text_bytes(texts)
        labels = [np.zeros(0, np.int64)]
        for _, mask, probabilities in _predict_segments(model, data, offsets):
            labels.append(probabilities.argmax(axis=1).T[mask.T > 0])
        labels = np.concatenate(labels)
        boundaries = np.union1d(np.flatnonzero(run_start_mask(labels)), offsets)
        span_offsets = np.searchsorted(boundaries, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        languages = pa.array(model.languages).take(labels[boundaries[:-1]])
        fields = [
            boundaries[:-1] - text_starts,
            boundaries[1:] - text_starts,
            languages,
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return (to_list_array(span_offsets, spans),)

    return annotate(
        docs, "spans array<struct<start: long, end: long, lang: string>>", find_spans
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least ``min_score``.

    If the model is untrained, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    label_col = temp_column_name()
    score_col = temp_column_name()
    scored = identify_languages(docs, model, label_col, score_col)
    return scored.filter((F.col(score_col) > 0) & (F.col(score_col) >= min_score)).drop(
        label_col, score_col
    )


def _sample_excerpts(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    labelled = labelled.select(F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    counts = dict(lang_counts.take(config.sample_rows))
    if not counts:
        return pa.table({})
    # A uniform hash scaled by the language's row count approximates the rank within that language.
    count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    uniform_hash = F.pmod(F.xxhash64("text", F.lit(config.seed)), 1 << 53) / (1 << 53)
    n_starts = F.greatest(F.length("text") - config.excerpt_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), n_starts) + 1, config.excerpt_chars
    )
    return (
        labelled.withColumn("rank", uniform_hash * count)
        .filter(
            (F.col("rank") < config.sample_rows / len(counts))
            & F.col("text").rlike(_LETTER_PATTERN)
        )
        .select("rank", "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(config.sample_rows)
        .toArrow()
    )


def _training_batches(
    excerpts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple]:
    """Yield batches of random byte sequences indefinitely, sampling languages uniformly."""
    data, offsets = text_bytes(excerpts)
    sizes = np.diff(offsets)
    weights = sizes / np.bincount(labels, sizes)[labels]
    while True:
        rows = rng.choice(len(labels), config.batch_size, p=weights / weights.sum())
        seq_lengths = np.minimum(sizes[rows], config.piece_bytes)
        starts = offsets[rows] + rng.integers(0, sizes[rows] - seq_lengths + 1)
        yield *_build_padded_batch(data, starts, seq_lengths), labels[rows]


def _predict_segments(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple]:
    """Yield the text indices, valid-byte mask and probabilities for each batch of segments."""
    segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
    text_ids = parent_indices(segment_counts)
    starts = offsets[text_ids] + SEGMENT_BYTES * concat_ranges(0, segment_counts)
    sizes = np.minimum(offsets[text_ids + 1] - starts, SEGMENT_BYTES)
    for batch_start in range(0, len(text_ids), _SEGMENT_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
        byte_ids, mask = _build_padded_batch(data, starts[batch], sizes[batch])
        yield text_ids[batch], mask, predict_probabilities(
            model.weights, byte_ids, mask
        )


def _build_padded_batch(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple:
    positions = np.arange(sizes.max())[:, None]
    return data.take(starts + positions, mode="clip"), (positions < sizes).astype(
        np.float32
    )
