"""Find items that share multiple groups without a full self-join of large groups.

The input is a membership table with columns ``item``, ``group``, the group's ``size`` and the
group's ``weight`` (how many times it is counted). Results are exact.

This uses prefix filtering from set-similarity joins (Chaudhuri et al., 2006; Bayardo et al.,
2007). If two items must share a weight of three, each can exclude its two largest groups from
candidate generation: neither excludes the smallest group they share, so the pair is still found.
Only candidate pairs are then verified against the excluded groups. A group that contains a large
fraction of all items is the largest for nearly all of them, so it generates very few candidates.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import top_per_group
from shoptrail.storage import materialize

# Up to this size, self-joining a group is cheaper than verifying candidates against it later.
SMALL_GROUP = 16
# The remaining members of a large group are joined in tiles of this size, one tile per task.
TILE_SIZE = 256
MAX_TILES = 1024
# Members of groups above this size are pre-clustered using their few largest groups.
CROWD = 128
HOT_GROUPS_PER_ITEM = 6
# An item's group combinations are always enumerated up to FEW_GROUPS groups and never above
# MANY_GROUPS. In between, they are enumerated if they do not outnumber its candidate pairs.
FEW_GROUPS = 12
MANY_GROUPS = 200

# Member roles: enumerated, in the group's largest cluster, or neither. Within a group, members
# are paired with those of a lower role, and members of the last role also with each other.
_LISTED, _IN_CLAN, _STRANGER = range(3)


def shared_groups(members: DataFrame, min_weight: int) -> DataFrame:
    """Return one row per pair (``item`` < ``other``) and shared ``group``, with its ``weight``.

    A pair is returned with all its shared groups or not at all. Pairs with a total weight of at
    least ``min_weight`` are always returned. Materialize ``members``, as it is read several times.
    """
    with_roles = members.withColumn("standing", F.lit(_STRANGER))
    return _shared_groups_by_role(
        with_roles.withColumn("meets", F.array("standing")), min_weight
    )


def linked_components(members: DataFrame, min_groups: int) -> DataFrame:
    """Find connected components of items that share at least ``min_groups`` groups of weight 1.

    For most items, every combination of ``min_groups`` groups is enumerated and the item is linked
    to the smallest item with the same combination. This is exact, and its cost is independent of
    group size. Only items with too many groups to enumerate are compared pairwise. Those sharing
    the same large groups are pre-clustered, and members known to be connected are not compared.
    """
    members = materialize(_with_enumeration_flag(members, min_groups), "memberships")
    hot_members = members.filter(~F.col("lists") & (F.col("size") > CROWD))
    top_n = max(HOT_GROUPS_PER_ITEM, min_groups)
    largest = top_per_group(
        hot_members, ["item"], [F.desc("size"), "group"], top_n
    ).drop("rank")
    links = _combination_links(members.filter("lists").unionByName(largest), min_groups)
    role = F.when(F.col("lists"), _LISTED)
    if not hot_members.isEmpty():
        clusters = connected_components(links)
        links = clusters.withColumnRenamed("component", "other")
        flags = _largest_cluster_members(hot_members, clusters).withColumn(
            "in_clan", F.lit(True)
        )
        members = materialize(
            members.join(flags, ["item", "group"], "left"), "memberships"
        )
        role = role.when(F.col("in_clan"), _IN_CLAN)
    members = members.withColumn("standing", role.otherwise(_STRANGER))
    overlaps = _shared_groups_by_role(
        members.withColumn("meets", _roles_to_match()), min_groups
    )
    return connected_components(_build_links(overlaps, min_groups).unionByName(links))


def _with_enumeration_flag(members: DataFrame, min_groups: int) -> DataFrame:
    """Add a ``lists`` flag marking the items whose group combinations should be enumerated."""
    group_count = F.count("*")
    combos = math.prod((group_count - i) / (i + 1) for i in range(min_groups))
    flag = (group_count <= FEW_GROUPS) | (
        (group_count <= MANY_GROUPS) & (combos <= F.sum("size"))
    )
    items = members.groupBy("item").agg(
        group_count.alias("groups"), flag.alias("lists")
    )
    return lookup(
        members, items.filter(F.col("groups") >= min_groups).drop("groups"), "item"
    )


def _roles_to_match() -> Column:
    role = F.col("standing")
    all_roles = F.lit([_LISTED, _IN_CLAN, _STRANGER])
    return F.when(role == _STRANGER, all_roles).when(role == _IN_CLAN, F.lit([_LISTED]))


def _shared_groups_by_role(members: DataFrame, min_weight: int) -> DataFrame:
    """Like :func:`shared_groups`, but each member probes only the roles in its ``meets`` column."""
    in_large = members.filter(F.col("size") > SMALL_GROUP)
    largest = top_per_group(
        in_large, ["item"], [F.desc("size"), "group"], min_weight - 1
    )
    size_window = Window.partitionBy("item").orderBy("rank")
    excluded = (
        largest.withColumn("spent", F.sum("weight").over(size_window))
        .filter(F.col("spent") < min_weight)
        .select("item", "group")
    )
    candidates = _generate_candidate_pairs(
        members.filter(F.col("size") <= SMALL_GROUP).unionByName(
            in_large.join(excluded, ["item", "group"], "left_anti")
        )
    )
    excluded_matches = (
        symmetrize_pairs(candidates.select("item", "other"))
        .transform(lookup, excluded, "item")
        .distinct()
        .join(
            in_large.select(F.col("item").alias("other"), "group", "weight"),
            ["other", "group"],
        )
        .withColumns(
            {"item": F.least("item", "other"), "other": F.greatest("item", "other")}
        )
        .distinct()
    )
    return candidates.unionByName(excluded_matches)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row of ``pairs`` twice, once with ``item`` and ``other`` swapped."""
    swapped = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    extra_cols = [column for column in pairs.columns if column not in ("item", "other")]
    return pairs.select(
        F.inline(F.array(F.struct("item", "other"), swapped)), *extra_cols
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    num_tiles = F.least(F.ceil(F.col("size") / TILE_SIZE), F.lit(MAX_TILES))
    salted = members.select(
        "group",
        F.pmod(F.xxhash64("item"), num_tiles).alias("tile"),
        F.col("item").alias("host"),
        F.col("standing").alias("met"),
    )
    replicated = members.withColumn("met", F.explode("meets")).select(
        "group",
        "met",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        F.col("item").alias("guest"),
        "weight",
    )
    return (
        replicated.join(salted.hint("merge"), ["group", "tile", "met"])
        .filter((F.col("met") != _STRANGER) | (F.col("guest") < F.col("host")))
        .select(
            F.least("guest", "host").alias("item"),
            F.greatest("guest", "host").alias("other"),
            "group",
            "weight",
        )
    )


def _build_links(overlaps: DataFrame, min_groups: int) -> DataFrame:
    pair_counts = overlaps.groupBy("item", "other").count()
    return materialize(
        pair_counts.filter(F.col("count") >= min_groups).drop("count"), "links"
    )


def _combination_links(members: DataFrame, min_groups: int) -> DataFrame:
    """Link each item to the smallest item with the same combination of ``min_groups`` groups."""
    combos = members.groupBy("item").agg(
        F.sort_array(F.collect_list("group")).alias("rest")
    )
    group_cols = [f"pick_{i}" for i in range(min_groups)]
    for group_col in group_cols:
        combos = combos.select("*", F.posexplode("rest").alias("place", group_col))
        remaining = F.slice("rest", F.col("place") + 2, F.size("rest"))
        combos = combos.withColumn("rest", remaining).drop("place")
    combos = combos.select("item", F.struct(*group_cols).alias("selection"))
    hubs = combos.groupBy("selection").agg(
        F.min("item").alias("other"), F.count("*").alias("items")
    )
    hubs = hubs.filter(F.col("items") > 1).drop("items")
    return materialize(
        lookup(combos, hubs, "selection").drop("selection").distinct(), "links"
    )


def _largest_cluster_members(hot_members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return, for each group, the memberships of the cluster with the most members in it."""
    labelled = hot_members.join(clusters, "item").select("item", "group", "component")
    cluster_sizes = labelled.groupBy("group", "component").count()
    largest = top_per_group(cluster_sizes, ["group"], [F.desc("count"), "component"], 1)
    return labelled.join(largest, ["group", "component"], "left_semi").select(
        "item", "group"
    )
