"""Find exact similarity edges between components in a group of sets, without listing all pairs.

Most of a group usually belongs to one component already, the host, whose members do not need to be
compared with each other. Host and non-host members are partitioned into tiles of bounded size.
Each task compares a pair of tiles, at least one of them non-host, and returns only the edges that
merge components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    distinct,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from shoptrail.llm.texts import get_shuffle_partitions
from shoptrail.operators.joins import lookup

# Target number of elements per tile. Tiles shrink if needed to keep all tasks busy.
TILE_ELEMENTS = 1 << 20
MIN_TILE_ELEMENTS = 1 << 13


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold. Accepts integer arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def component_links(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    tile_elements: int = TILE_ELEMENTS,
) -> DataFrame:
    """Return edges (``item``, ``other``) connecting all components with similar sets in a group.

    ``members`` holds each member's ``doc_id``, ``component`` and ``size`` along with its group's
    ``host``. ``sets`` holds the ``shingles`` for each ``doc_id``.
    """
    elements_per_partition = (
        members.agg(F.sum("size")).first()[0] or 0
    ) // get_shuffle_partitions(members)
    tile_elements = min(tile_elements, max(elements_per_partition, MIN_TILE_ELEMENTS))
    is_guest = F.col("component") != F.col("host")
    guest_tiles = F.col("guest_tiles")
    host_tiles = F.col("host_tiles")
    tile = F.col("tile")
    tile_counts = members.groupBy("host").agg(
        *(
            F.ceil(
                F.sum(F.when(condition, F.col("size")).otherwise(0)) / tile_elements
            ).alias(name)
            for condition, name in [
                (is_guest, "guest_tiles"),
                (~is_guest, "host_tiles"),
            ]
        )
    )
    id_hash = F.xxhash64("doc_id")
    host_tile = guest_tiles + F.pmod(id_hash, host_tiles)
    assigned_tile = F.when(is_guest, F.pmod(id_hash, guest_tiles)).otherwise(host_tile)
    partner_count = guest_tiles + F.when(is_guest, host_tiles).otherwise(0)
    replicated = (
        lookup(members, tile_counts, "host")
        .select(
            "host",
            "doc_id",
            "component",
            assigned_tile.alias("tile"),
            partner_count.alias("partners"),
        )
        .join(sets, "doc_id")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select(
            "host",
            F.least(tile, "partner").alias("first_tile"),
            F.greatest(tile, "partner").alias("second_tile"),
            (tile <= F.col("partner")).alias("is_probe"),
            "component",
            "shingles",
        )
    )

    def find_edges(tile_pair: pa.Table) -> pa.Table:
        shingles = tile_pair["shingles"].combine_chunks()
        edges = spanning_links(
            shingles.flatten().to_numpy(),
            shingles.value_lengths().to_numpy().astype(np.int64),
            tile_pair["component"].to_numpy(),
            np.flatnonzero(tile_pair["is_probe"].to_numpy()),
            threshold,
        )
        return pa.table({"item": edges[:, 0], "other": edges[:, 1]})

    tile_pairs = replicated.groupBy("host", "first_tile", "second_tile")
    return tile_pairs.applyInArrow(find_edges, "item long, other long")


def spanning_links(
    elements: np.ndarray,
    sizes: np.ndarray,
    components: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Compare each of the ``probes`` with all sets and return the edges that merge components.

    Each set is encoded as its symmetric difference from the elements found in most sets. This
    preserves distances and reduces near-duplicates to a few rare elements, which an inverted index
    can count quickly.
    """
    set_ids, element_ids = _differences_from_majority(elements, sizes)
    diff_sizes = np.bincount(set_ids, minlength=len(sizes))
    elements_by_set = element_ids[np.argsort(set_ids, kind="stable")]
    set_offsets = sizes_to_offsets(diff_sizes)
    posting_sizes = np.bincount(element_ids)
    postings = set_ids[np.argsort(element_ids)]
    posting_offsets = sizes_to_offsets(posting_sizes)
    components, edges = components.copy(), []
    for probe in probes.tolist():
        probe_diff = elements_by_set[set_offsets[probe] : set_offsets[probe + 1]]
        matches = postings[
            concat_ranges(posting_offsets[probe_diff], posting_sizes[probe_diff])
        ]
        distances = (
            len(probe_diff)
            + diff_sizes
            - 2 * np.bincount(matches, minlength=len(sizes))
        )
        overlap = (sizes[probe] + sizes - distances) // 2
        similar = is_similar(overlap, sizes[probe], sizes, threshold)
        neighbors = distinct(components[similar & (components != components[probe])])
        if len(neighbors):
            edges += [(components[probe], neighbor) for neighbor in neighbors]
            components[np.isin(components, neighbors)] = components[probe]
    return np.array(edges, np.int64).reshape(-1, 2)


def _differences_from_majority(elements: np.ndarray, sizes: np.ndarray) -> tuple:
    """Return (set IDs, element IDs) for each set's uncommon elements and missing common ones."""
    element_ids = pa.array(elements).dictionary_encode().indices.to_numpy()
    set_ids = parent_indices(sizes).astype(np.int32)
    is_common = np.bincount(element_ids) * 2 > len(sizes)
    common_ids = np.flatnonzero(is_common)
    entry_is_common = is_common[element_ids]
    is_missing = np.ones((len(sizes), len(common_ids)), bool)
    is_missing[
        set_ids[entry_is_common],
        (np.cumsum(is_common) - 1)[element_ids[entry_is_common]],
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return (
        np.concatenate([set_ids[~entry_is_common], missing_rows], dtype=np.int32),
        np.concatenate(
            [element_ids[~entry_is_common], common_ids[missing_cols]], dtype=np.int32
        ),
    )
