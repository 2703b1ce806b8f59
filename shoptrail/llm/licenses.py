"""Detect license notices by exact phrase matching and approximate template matching.

The first pass computes the corpus frequency of each template word, which sets the token order for
the join in :mod:`shoptrail.llm.containment`. The second pass joins each text's blocks to the
templates locally within each task. Blocks overlap by 50%, so a notice always fits in a single block
regardless of its position or line wrapping.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import distinct, sizes_to_offsets, parent_indices
from shoptrail.llm.containment import ContainmentIndex
from shoptrail.llm.texts import (
    annotate,
    iter_text_blocks,
    map_text_batches,
    text_or_empty,
)
from shoptrail.llm.words import ALPHANUMERIC, Words

# Phrases matched as exact word sequences, mapped to their license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notice texts for common licenses, mapped to their labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "licensed under the GNU General Public License, version 2": "gpl-2.0",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "GNU Lesser General Public License": "lgpl",
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

# Phrases and templates are shipped to every task, so their total size is capped.
MAX_TEMPLATE_WORDS = 1_000_000
MIN_HALF_BLOCK_WORDS = 32

_LICENSE_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, n_blocks long"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan each row's full text and add license detection columns.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Adds:

    - ``n_words``: the word count.
    - ``n_base``: the number of phrase matches.
    - ``first_word``, ``last_word``: the starts of the first and last phrase match, or null.
    - ``base_labels``: the labels of the matched phrases.
    - ``n_blocks``: the number of blocks with at least ``threshold`` of a template's distinct words.
    - ``labels``: the labels of the matched phrases and templates.
    - ``score``: the highest containment found, 1 for a phrase match, or 0 if nothing matched.

    Labels are deduplicated, sorted and comma-separated. Null text is treated as empty, and
    duplicate rows get identical results.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be a share.")
    phrase_words = _tokenize_patterns(phrases)
    template_words = _tokenize_patterns(templates)
    word_lists = phrase_words + template_words
    if not all(word_lists) or sum(map(len, word_lists)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Each wording needs a word, and all may have {MAX_TEMPLATE_WORDS}."
        )
    vocabulary = _sort_by_corpus_frequency(
        docs, sorted({word for words in word_lists for word in words})
    )
    word_to_id = {word: i for i, word in enumerate(vocabulary.to_pylist())}
    index = ContainmentIndex(
        [{word_to_id[word] for word in words} for words in template_words],
        Fraction(threshold).limit_denominator(1_000_000),
    )
    patterns = [[word_to_id[word] for word in words] for words in phrase_words]
    stride = max([MIN_HALF_BLOCK_WORDS, *map(len, template_words)])
    phrase_labels = np.array(list(phrases.values()), object)
    template_labels = np.array(list(templates.values()), object)

    def scan_batch(texts: pa.Array) -> tuple:
        words = Words(texts, ALPHANUMERIC)
        tokens = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
        phrase_text_ids, phrase_ids, starts = _find_phrase_matches(
            words, tokens, patterns
        )
        block_text_ids, *entries = _block_entries(words, tokens, stride)
        block_ids, template_ids, containment = index.join(*entries)

        match_counts = np.bincount(phrase_text_ids, minlength=len(texts))
        first_word = words.counts.copy()
        last_word = np.zeros(len(texts), np.int64)
        np.minimum.at(first_word, phrase_text_ids, starts)
        np.maximum.at(last_word, phrase_text_ids, starts)
        scores = (match_counts > 0).astype(float)
        np.maximum.at(scores, block_text_ids[block_ids], containment)
        phrase_hits = set(zip(phrase_text_ids.tolist(), phrase_labels[phrase_ids]))
        template_hits = set(
            zip(block_text_ids[block_ids].tolist(), template_labels[template_ids])
        )
        return (
            words.counts,
            match_counts,
            pa.array(first_word, mask=match_counts == 0),
            pa.array(last_word, mask=match_counts == 0),
            _format_labels(phrase_hits, len(texts)),
            _format_labels(phrase_hits | template_hits, len(texts)),
            scores,
            np.bincount(block_text_ids[distinct(block_ids)], minlength=len(texts)),
        )

    return annotate(docs, _LICENSE_SCHEMA, scan_batch)


def _tokenize_patterns(patterns: Mapping[str, str]) -> list[list[bytes]]:
    words = Words(pa.array(list(patterns), pa.string()), ALPHANUMERIC)
    strings = words.strings().to_pylist()
    return [strings[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


def _sort_by_corpus_frequency(docs: DataFrame, words: list[bytes]) -> pa.Array:
    """Return the words sorted by ascending corpus frequency."""
    vocabulary = pa.array(words, pa.binary())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in iter_text_blocks(batch.column(0)):
                tokens = pc.index_in(Words(block, ALPHANUMERIC).strings(), vocabulary)
                np.add.at(counts, tokens.drop_null().to_numpy(), 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"token": seen, "count": counts[seen]})

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = map_text_batches(texts, count_words, "token long, count long")
    counts = dict(partial_counts.groupBy("token").sum("count").collect())
    order = sorted(range(len(words)), key=lambda token: counts.get(token, 0))
    return vocabulary.take(pa.array(order, pa.int64()))


def _find_phrase_matches(
    words: Words, tokens: np.ndarray, patterns: list[list[int]]
) -> np.ndarray:
    """Return the text index, phrase index and word offset within the text of each phrase match."""
    matches = [np.zeros((3, 0), np.int64)]
    for phrase_id, pattern in enumerate(patterns):
        starts = np.flatnonzero(tokens == pattern[0])
        starts = starts[
            starts + len(pattern) <= words.offsets[words.text_of(starts) + 1]
        ]
        for offset, token in enumerate(pattern):
            starts = starts[tokens[starts + offset] == token]
        text_ids = words.text_of(starts)
        matches.append(
            np.stack(
                [
                    text_ids,
                    np.full(len(text_ids), phrase_id),
                    starts - words.offsets[text_ids],
                ]
            )
        )
    return np.concatenate(matches, axis=1)


def _block_entries(words: Words, tokens: np.ndarray, stride: int) -> tuple:
    """Return each block's text index, plus the block and token ids of in-vocabulary words."""
    block_counts = np.maximum(-(-words.counts // stride) - 1, 1)
    positions = np.flatnonzero(tokens >= 0)
    text_ids = words.text_of(positions)
    stride_ids = (positions - words.offsets[text_ids]) // stride
    local_blocks = [
        np.maximum(stride_ids - 1, 0),
        np.minimum(stride_ids, block_counts[text_ids] - 1),
    ]
    block_ids = np.concatenate(local_blocks + sizes_to_offsets(block_counts)[text_ids])
    return parent_indices(block_counts), block_ids, np.tile(tokens[positions], 2)


def _format_labels(hits: set[tuple[int, str]], n_texts: int) -> list[str]:
    labels = [[] for _ in range(n_texts)]
    for text_id, label in sorted(hits):
        labels[text_id].append(label)
    return list(map(",".join, labels))
