"""Detect documents that contain a benchmark item, including edited or partial copies.

1. Select seeds: item n-grams that are unlikely to occur by chance, based on corpus word
   frequencies. N-gram counts would not work, as all n-grams of a widely copied item are frequent.
2. Scan documents against a Bloom filter of the seeds and extract the passages around the hits.
3. Join passages to items on the seed, and align each item only with the words around its own
   seeds. This keeps a long item, or a page with many items, from lengthening other alignments.

Only fixed-size tables are broadcast, so the benchmark can be of any size. Document text is not
shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.alignment import MATCH, align
from shoptrail.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shoptrail.llm.selection import exclude_by_ids
from shoptrail.llm.sharing import share
from shoptrail.llm.texts import (
    annotate,
    iter_text_blocks,
    map_text_batches,
    text_or_empty,
)
from shoptrail.llm.words import ALPHANUMERIC, Words, ngram_hashes
from shoptrail.operators.joins import salted_join
from shoptrail.storage import Workspace, materialize

# Number of hash slots for word counts. A collision only overestimates a word's frequency.
FREQUENCY_SLOTS = 1 << 16
BITMAP_BITS = 1 << 26
# An alignment with a positive score spans fewer than this many words per item word.
ALIGNMENT_RADIUS_PER_WORD = 3


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and matching.

    A seed is an n-gram of ``seed_words`` words whose probabilities multiply to at most
    ``seed_chance``. The rarest n-gram in each of an item's ``sections`` is also a seed, so items
    made of common words still have seeds throughout.

    An alignment is a match if it reaches a ``share`` fraction of the item's maximum score, or the
    score of ``sure_words`` verbatim words. In either case it must reach the score of
    ``least_words`` verbatim words, or of the whole item if that is shorter.
    """

    seed_words: int = 3
    seed_chance: float = 1e-8
    sections: int = 4
    share: float = 0.5
    sure_words: int = 13
    least_words: int = 8

    def needed_score(self, item_length: Column) -> Column:
        required_words = F.least(item_length * self.share, F.lit(self.sure_words))
        return MATCH * F.greatest(
            required_words, F.least(item_length, F.lit(self.least_words))
        )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document contains the item.

    Words are alphanumeric runs, with only A-Z lowercased. ``similarity`` is the best alignment's
    score as a fraction of an exact match's score. That alignment spans ``first_word`` to
    ``last_word`` of the document, inclusive. Rows with a null id or text are skipped in both
    inputs, as are items shorter than a seed. For duplicate ids, only the best alignment is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = texts.dropna(subset="doc_id")
    with Workspace() as workspace:
        items = workspace.store(
            _build_item_seeds(benchmark, _estimate_word_probabilities(texts), config),
            "items",
        )
        seeds = items.select(
            "item_id", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        passages = _find_candidate_passages(
            texts, _SeedFilter.of(items), config.seed_words
        )
        pairs = _pairs_to_align(workspace.store(passages, "passages"), seeds, items)
        return materialize(_select_best_matches(pairs, config), "copies")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and match details for each row of ``docs``.

    ``n_items`` counts the items matched by :func:`find_benchmark_matches`. The remaining columns
    describe the most similar item, with ties broken by the lowest ``item_id``. Clean documents
    have a similarity of 0 and null match details.
    """
    sort_key = F.struct(-F.col("similarity"), "item_id", "first_word", "last_word")
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            F.min(sort_key).alias("closest"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
            "closest.item_id",
            "closest.first_word",
            "closest.last_word",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is matched by :func:`find_benchmark_matches`."""
    return exclude_by_ids(docs, find_benchmark_matches(docs, benchmark, config))


def _estimate_word_probabilities(texts: DataFrame) -> np.ndarray:
    """Estimate the corpus word probability of each hash slot, with add-one smoothing."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                np.add.at(counts, _slots(Words(block, ALPHANUMERIC).hashes()), 1)
        used_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": used_slots, "value": counts[used_slots]})

    partial_counts = map_text_batches(
        texts.select("text"), count_words, "slot long, value long"
    )
    total_counts = (
        partial_counts.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    )
    counts = _collect_dense_array(total_counts, "value", FREQUENCY_SLOTS) + 1
    return counts / counts.sum()


def _build_item_seeds(
    benchmark: DataFrame, word_probs: np.ndarray, config: MatchConfig
) -> DataFrame:
    """Compute the hashed ``item_words`` and ``seeds`` of each benchmark item."""

    def extract_seeds(block: pa.Array) -> tuple:
        words = Words(block, ALPHANUMERIC)
        hashes, starts = words.hashes(), words.windows(config.seed_words)
        probs = word_probs[_slots(hashes)]
        probs = np.prod(
            [probs[starts + offset] for offset in range(config.seed_words)], axis=0
        )
        item_idx = words.text_of(starts)
        section_in_item = (
            (starts - words.offsets[item_idx])
            * config.sections
            // np.bincount(item_idx)[item_idx]
        )
        section_ids = item_idx * config.sections + section_in_item
        is_seed = probs <= config.seed_chance
        is_seed[np.lexsort((probs, section_ids))[run_start_mask(section_ids)]] = True
        starts = starts[is_seed]
        seeds = ngram_hashes(hashes, starts, config.seed_words)
        return (
            to_list_array(words.offsets, hashes.view(np.int64)),
            to_list_array(np.searchsorted(starts, words.offsets), seeds.view(np.int64)),
        )

    items = benchmark.select("item_id", "text").dropna().distinct()
    return annotate(
        items, "item_words array<long>, seeds array<long>", extract_seeds
    ).drop("text")


@dataclass(frozen=True)
class _SeedFilter:
    """A Bloom filter in which each 32-bit half of a seed hash sets one bit.

    For each 64-bit slot, ``reaches`` stores the maximum alignment radius of the items whose seeds
    set a bit in that slot.
    """

    bits: np.ndarray
    reaches: np.ndarray

    @classmethod
    def of(cls, items: DataFrame) -> "_SeedFilter":
        hash_halves = F.explode(F.array("seed", F.shiftrightunsigned("seed", 32)))
        slots = (
            items.select(
                _alignment_radius().alias("reach"), F.explode("seeds").alias("seed")
            )
            .withColumn("half", hash_halves)
            .withColumn("bit", F.pmod("half", BITMAP_BITS).cast("int"))
            .groupBy(F.expr("bit div 64 AS slot"))
            .agg(
                F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits"),
                F.max("reach").alias("reach"),
            )
            .toArrow()
        )
        return cls(
            *(
                _collect_dense_array(slots, name, BITMAP_BITS // 64)
                for name in ("bits", "reach")
            )
        )

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of possible seeds and upper bounds on their items' alignment radii."""
        indices, shifts = np.arange(len(ngrams)), (0, 32)
        for shift in shifts:
            bit = ngrams >> shift & BITMAP_BITS - 1
            is_set = self.bits[bit >> 6] >> (bit & 63) & 1 == 1
            indices, ngrams = indices[is_set], ngrams[is_set]
        radii = [
            self.reaches[(ngrams >> shift & BITMAP_BITS - 1) >> 6] for shift in shifts
        ]
        return indices, np.minimum(*radii)


def _find_candidate_passages(
    texts: DataFrame, seeds: _SeedFilter, ngram_size: int
) -> DataFrame:
    """Return the ``start``, hashed ``words`` and ``hits`` of each passage around a seed hit."""
    shared_filter = share(texts.sparkSession, seeds)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for block in iter_text_blocks(batch["text"]):
                yield _extract_block_passages(
                    ids[: len(block)], block, shared_filter.value, ngram_size
                )
                ids = ids[len(block) :]

    hit_type = "struct<seed: long, place: long>"
    return map_text_batches(
        texts,
        scan_batches,
        f"doc_id long, start long, words array<long>, hits array<{hit_type}>",
    )


def _extract_block_passages(
    ids: pa.Array, texts: pa.Array, seeds: _SeedFilter, ngram_size: int
) -> pa.RecordBatch:
    words = Words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    ngram_starts = words.windows(ngram_size)
    ngrams = ngram_hashes(hashes, ngram_starts, ngram_size).view(np.int64)
    hit_idx, radii = seeds.find(ngrams)
    hits = ngram_starts[hit_idx]
    doc_idx = words.text_of(hits)
    # Merge overlapping hit intervals. A new passage starts where neither this interval nor any
    # later one overlaps an earlier one.
    lower_bounds = np.minimum.accumulate(
        np.maximum(hits - radii, words.offsets[doc_idx])[::-1]
    )[::-1]
    upper_bounds = np.maximum.accumulate(
        np.minimum(hits + radii, words.offsets[doc_idx + 1])
    )
    is_passage_start = lower_bounds >= np.append(0, upper_bounds)[:-1]
    hit_offsets = np.flatnonzero(np.append(is_passage_start, True))
    starts = lower_bounds[is_passage_start]
    doc_idx = doc_idx[is_passage_start]
    sizes = upper_bounds[hit_offsets[1:] - 1] - starts
    hit_fields = {
        "seed": ngrams[hit_idx],
        "place": hits - np.repeat(starts, np.diff(hit_offsets)),
    }
    return pa.record_batch(
        {
            "doc_id": ids.take(doc_idx),
            "start": starts - words.offsets[doc_idx],
            "words": to_list_array(
                sizes_to_offsets(sizes),
                hashes[concat_ranges(starts, sizes)].view(np.int64),
            ),
            "hits": to_list_array(
                hit_offsets, pa.record_batch(hit_fields).to_struct_array()
            ),
        }
    )


def _pairs_to_align(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Join passages to items on the seed.

    Trims ``words`` to the alignment radius around the item's hits and adjusts ``start`` to match.
    """
    hits = passages.select("doc_id", "start", F.inline("hits"))
    spans = (
        salted_join(hits, seeds, "seed")
        .groupBy("doc_id", "start", "item_id")
        .agg(F.min("place").alias("first_hit"), F.max("place").alias("last_hit"))
    )
    offset = F.greatest(F.col("first_hit") - _alignment_radius(), F.lit(0))
    trimmed_words = F.slice(
        "words", offset + 1, F.col("last_hit") + _alignment_radius() - offset
    )
    return (
        salted_join(spans, items.drop("seeds"), "item_id")
        .join(passages.drop("hits"), ["doc_id", "start"])
        .withColumns({"words": trimmed_words, "start": F.col("start") + offset})
    )


def _alignment_radius() -> Column:
    """Return the maximum distance, in words, that an item's alignment can extend from a seed."""
    return ALIGNMENT_RADIUS_PER_WORD * F.size("item_words")


def _select_best_matches(pairs: DataFrame, config: MatchConfig) -> DataFrame:
    @F.arrow_udf("score long, start long, end long")
    def align_all(items: pa.Array, passages: pa.Array) -> pa.Array:
        batch_pairs = zip(items, passages)
        alignments = [
            align(item.values.to_numpy(), words.values.to_numpy())
            for item, words in batch_pairs
        ]
        return pa.array(
            alignments, pa.struct(dict.fromkeys(["score", "start", "end"], pa.int64()))
        )

    item_length = F.size("item_words")
    match_struct = F.struct(
        (F.col("found.score") / (MATCH * item_length)).alias("similarity"),
        (F.col("start") + F.col("found.start")).alias("first_word"),
        (F.col("start") + F.col("found.end") - 1).alias("last_word"),
    )
    return (
        pairs.withColumn("found", align_all.asNondeterministic()("item_words", "words"))
        .filter(F.col("found.score") >= config.needed_score(item_length))
        .groupBy("doc_id", "item_id")
        .agg(F.max(match_struct).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def _slots(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & FREQUENCY_SLOTS - 1


def _collect_dense_array(rows: pa.Table, column: str, size: int) -> np.ndarray:
    """Scatter ``column`` into a zero-filled array of length ``size``, indexed by ``slot``."""
    values = rows[column].to_numpy()
    dense = np.zeros(size, values.dtype)
    dense[rows["slot"].to_numpy()] = values
    return dense
