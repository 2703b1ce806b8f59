"""Cluster near-duplicate documents with MinHash LSH, verifying each link on full shingle sets.

1. Compute a similarity sketch per document and keep one representative per distinct shingle set.
2. Bucket together documents that match on a band of the sketch.
3. Prune documents with too many unshared shingles to reach the threshold. This eliminates buckets
   caused only by shared boilerplate.
4. Compare each document with one candidate, the most representative member of its buckets.
5. Resolve buckets that still span multiple components exactly with :mod:`set_links`.

Bucket sizes are not capped and their pairs are never enumerated, so the cost of a duplicate cluster
is linear in its size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import to_list_array
from shoptrail.llm.selection import split_by_ids, filter_by_ids
from shoptrail.llm.set_links import TILE_ELEMENTS, component_links, is_similar
from shoptrail.llm.similarity_sketch import Banding, ShingleSets
from shoptrail.llm.texts import annotate, temp_column_name
from shoptrail.operators.components import non_root_components
from shoptrail.operators.joins import lookup
from shoptrail.storage import Workspace, materialize


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_chance: float = 1e-6,
    tile_elements: int = TILE_ELEMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Each text becomes a set of
    shingles of ``shingle_words`` words; a shorter text becomes a single shingle. Documents are
    linked if their Jaccard similarity is at least ``threshold``. ``miss_chance`` is the approximate
    LSH false negative rate at the threshold, and is far lower for more similar pairs. Each
    connected component is identified by its smallest id, and that document is kept.

    Null texts and texts without words are never linked. Rows with a null id are dropped. Rows that
    share an id are treated as one document, represented by the text with the most shingles.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_chance < 1:
        raise ValueError(
            "Shingles need a word, and the threshold and chance must be shares."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    banding = Banding.for_threshold(threshold, miss_chance)
    with Workspace() as workspace:
        sketches = workspace.store(
            _compute_sketches(texts, shingle_words, banding), "sketches"
        )
        exact_groups = workspace.store(_group_identical_sets(sketches), "classes")
        buckets = workspace.store(
            _find_candidate_buckets(sketches, exact_groups), "buckets"
        )
        sets = workspace.store(
            _shingle_sets(filter_by_ids(texts, buckets), shingle_words), "sets"
        )
        members = workspace.store(
            _linkable_members(buckets, sets, exact_threshold), "members"
        )
        links = workspace.store(
            _link_to_bucket_centres(members, sets, exact_threshold), "centre-links"
        )
        components = non_root_components(links)
        unresolved = workspace.store(
            _find_unresolved_groups(members, components), "groups"
        )
        result = _relabel_components(
            exact_groups.withColumn("component", F.col("first")), components
        )
        if not unresolved.isEmpty():
            links = component_links(unresolved, sets, exact_threshold, tile_elements)
            result = _relabel_components(
                result, non_root_components(workspace.store(links, "further-links"))
            )
        result = result.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("component").alias("component_id"),
            (F.col("doc_id") == F.col("component")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_components` cluster.

    Duplicate rows are reduced to one. Rows with a null id cannot be clustered and pass through.
    """
    duplicates = near_duplicate_components(docs, shingle_words, threshold).filter(
        "NOT kept"
    )
    repeated_ids = docs.groupBy("doc_id").count().filter("count > 1")
    candidates, unaffected = split_by_ids(
        docs, duplicates.select("doc_id").union(repeated_ids.select("doc_id"))
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.octet_length("text").desc(), "text"
    )
    row_number_col = temp_column_name()
    deduplicated = (
        candidates.join(duplicates, "doc_id", "left_anti")
        .withColumn(row_number_col, F.row_number().over(longest_first))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return unaffected.unionByName(deduplicated)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_block(block: pa.Array) -> tuple:
        sets = ShingleSets.of(block, shingle_words)
        keys = to_list_array(
            np.arange(len(block) + 1) * banding.bands, banding.keys(sets).ravel()
        )
        return sets.sizes, sets.digests(), keys

    return annotate(
        texts, "size long, digest binary, keys array<long>", sketch_block
    ).drop("text")


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Add ``first``: the smallest id with the same shingle set, or the row's own id if empty."""
    documents = (
        sketches.groupBy("doc_id")
        .agg(F.max(F.struct("size", "digest")).alias("largest"))
        .select("doc_id", "largest.*")
    )
    representatives = documents.groupBy("digest").agg(F.min("doc_id").alias("first"))
    representative_id = F.when(F.col("size") > 0, F.col("first")).otherwise(
        F.col("doc_id")
    )
    return lookup(documents, representatives, "digest").withColumn(
        "first", representative_id
    )


def _find_candidate_buckets(sketches: DataFrame, exact_groups: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``bucket`` pairs of buckets with multiple distinct shingle sets.

    Pairs are deduplicated so that a heavily duplicated row cannot become a hot key in later joins.
    """
    representatives = exact_groups.filter("doc_id = first AND size > 0")
    entries = sketches.join(representatives, ["doc_id", "digest"], "left_semi").select(
        "doc_id", F.explode("keys").alias("bucket")
    )
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    shared_buckets = (
        entries.groupBy("bucket").agg(is_shared).filter("is_shared").select("bucket")
    )
    return lookup(entries, shared_buckets, "bucket", "left_semi").distinct()


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_block(block: pa.Array) -> tuple:
        sets = ShingleSets.of(block, shingle_words)
        return (
            sets.sizes,
            sets.digests(),
            to_list_array(sets.offsets, sets.hashes.view(np.int64)),
        )

    largest_first = Window.partitionBy("doc_id").orderBy(
        F.desc("size"), F.desc("digest")
    )
    return (
        annotate(texts, "size long, digest binary, shingles array<long>", shingle_block)
        .select("doc_id", "shingles", F.row_number().over(largest_first).alias("place"))
        .filter("place = 1")
        .drop("place")
    )


def _linkable_members(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members that could match within each bucket, with ``size`` and ``oddness``.

    A set's overlap with any other is limited to its shingles that also occur elsewhere. This gives
    ``reach``, an upper bound on the size of a similar set. ``oddness`` is the fraction of a set's
    shingles that occur in no other set.
    """
    sets_with_size = sets.withColumn("size", F.size("shingles").cast("long"))
    unshared_counts = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    size = F.col("size")
    n_unshared = F.coalesce("own", F.lit(0))
    doc_stats = (
        sets_with_size.select("doc_id", "size")
        .join(unshared_counts, "doc_id", "left")
        .filter(is_similar(size - n_unshared, size, size - n_unshared, threshold))
        .select(
            "doc_id",
            "size",
            F.ceil((size - n_unshared) * float(1 + 1 / threshold) - size).alias(
                "reach"
            ),
            (n_unshared / size).alias("oddness"),
        )
    )
    members = buckets.join(doc_stats, "doc_id")
    bucket_bounds = members.groupBy("bucket").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    return (
        lookup(members, bucket_bounds, "bucket")
        .filter("reach >= least_size AND size <= most_reach")
        .select("bucket", "doc_id", "size", "oddness")
    )


def _link_to_bucket_centres(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Link each document to its best bucket centre (lowest ``oddness``) if the two are similar."""
    centres = members.groupBy("bucket").agg(
        F.min(F.struct("oddness", "doc_id")).alias("centre")
    )
    pairs = (
        lookup(members, centres, "bucket")
        .filter("doc_id != centre.doc_id")
        .groupBy("doc_id")
        .agg(F.min("centre")["doc_id"].alias("other"))
    )
    pair_sets = pairs.join(sets, "doc_id").join(
        sets.toDF("other", "other_shingles"), "other"
    )
    set_cols = [
        F.array_intersect("shingles", "other_shingles"),
        "shingles",
        "other_shingles",
    ]
    matches = pair_sets.filter(
        is_similar(*(F.size(c).cast("long") for c in set_cols), threshold)
    )
    return matches.select(F.col("doc_id").alias("item"), "other")


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, keyed by the bucket centre's component."""
    labelled = _relabel_components(
        members.withColumn("component", F.col("doc_id")), components
    )
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg(
            F.min(F.struct("oddness", "doc_id", "component"))["component"].alias(
                "host"
            ),
            (F.min("component") < F.max("component")).alias("is_unsettled"),
        )
        .filter("is_unsettled")
    )
    grouped = lookup(labelled, unresolved_buckets, "bucket")
    return grouped.select("host", "doc_id", "component", "size").distinct()


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    joined = lookup(rows, components.toDF("component", "larger"), "component", "left")
    return joined.withColumn("component", F.coalesce("larger", "component")).drop(
        "larger"
    )
