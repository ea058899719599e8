"""Find item pairs that co-occur in at least two groups, without self-joining very large groups.

A placeholder such as the strain ``unknown`` may contain millions of items, nearly all of whose
pairs co-occur nowhere else. Pairs are therefore enumerated directly only for groups within a size
threshold. Larger groups are only probed for candidate pairs that also co-occur in another group.
No group is truncated and counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
)

from seqlake.operators.skew import (
    explode_shards,
    assign_shard,
    shard_count,
    with_group_aggregates,
)
from seqlake.runtime import checkpoint

LARGE_GROUP_THRESHOLD = 256

_ITEMS_PER_SHARD = 2000


def find_cooccurrences(
    memberships: DataFrame, large_group_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return one row per item pair and shared group, for all pairs that co-occur at least twice.

    ``memberships`` has one row per ``group`` and ``item``, with a ``value``. The result has the
    structs ``a`` and ``b``, each holding an item and its value in that group, smaller item first.
    Pairs that co-occur only once may or may not appear.
    """
    members = checkpoint(
        memberships.select("group", struct("item", "value").alias("member"))
    )
    large_groups = (
        members.groupBy("group").count().filter(col("count") > large_group_threshold)
    )
    if large_groups.isEmpty():
        return _pair_small_groups(members)
    with_sizes = checkpoint(
        with_group_aggregates(members, "group", ["member"], size=count("*"))
    )
    small_group_pairs = _pair_small_groups(
        with_sizes.filter(col("size") <= large_group_threshold)
    )
    large_group_members = with_sizes.filter(
        col("size") > large_group_threshold
    ).withColumn("item", col("member.item"))
    large_group_members = checkpoint(
        with_group_aggregates(large_group_members, "item", ["group"], crowds=count("*"))
    )
    large_group_members = large_group_members.withColumn(
        "is_hub", col("crowds") > large_group_threshold
    )
    large_group_pairs = _find_large_group_cooccurrences(
        large_group_members.filter(~col("is_hub")), small_group_pairs
    )
    return small_group_pairs.unionByName(large_group_pairs).unionByName(
        _pair_hubs(large_group_members)
    )


def _pair_small_groups(members: DataFrame) -> DataFrame:
    groups = members.groupBy("group").agg(
        sort_array(collect_list("member")).alias("members")
    )
    return _explode_pairs(groups, col("members")).select("a", "b")


def _pair_hubs(large_group_members: DataFrame) -> DataFrame:
    """Join hubs (the few items in very many large groups) directly to their groups' other members."""
    pairs = _join_group_members(
        large_group_members.filter("is_hub"), large_group_members
    )
    deduplicated = pairs.filter(~col("is_hub") | (col("visitor") < col("member")))
    return deduplicated.select(
        least("visitor", "member").alias("a"), greatest("visitor", "member").alias("b")
    )


def _find_large_group_cooccurrences(
    large_group_members: DataFrame, small_group_pairs: DataFrame
) -> DataFrame:
    """Find large-group co-occurrences of pairs that share a small group or two large groups."""
    entries = sort_array(collect_list(struct("group", "member")))
    groups_by_item = large_group_members.groupBy("item").agg(
        map_from_entries(entries).alias("crowds")
    )
    groups_by_item = checkpoint(groups_by_item)
    overlaps = _explode_pairs(groups_by_item, map_keys("crowds")).select(
        struct("a", "b").alias("group"), col("item").alias("member")
    )
    overlaps = checkpoint(
        with_group_aggregates(overlaps, "group", ["member"], size=count("*"))
    )
    overlap_pairs = _join_group_members(overlaps, overlaps).filter(
        col("visitor") < col("member")
    )
    candidates = small_group_pairs.select("a.item", "b.item").toDF("one", "other")
    candidates = candidates.union(overlap_pairs.select("visitor", "member")).distinct()
    joined = candidates.join(groups_by_item.toDF("one", "mine"), "one").join(
        groups_by_item.toDF("other", "theirs"), "other"
    )
    shared_group = explode(array_intersect(map_keys("mine"), map_keys("theirs")))
    return joined.withColumn("group", shared_group).select(
        col("mine")[col("group")].alias("a"), col("theirs")[col("group")].alias("b")
    )


def _explode_pairs(df: DataFrame, sorted_array: Column) -> DataFrame:
    """Explode a bounded-size array into all element pairs, with ``a`` preceding ``b``."""
    exploded = df.select("*", posexplode(sorted_array).alias("place", "a"))
    return exploded.withColumn(
        "b", explode(F.slice(sorted_array, col("place") + 2, size(sorted_array)))
    )


def _join_group_members(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join each left member, aliased as ``visitor``, to every right member of the same group.

    Large groups are sharded across tasks.
    """
    num_shards = shard_count("size", _ITEMS_PER_SHARD)
    replicated = left.select(
        "group",
        col("member").alias("visitor"),
        explode_shards(num_shards).alias("shard"),
    )
    sharded = right.withColumn("shard", assign_shard("member", num_shards))
    return replicated.join(sharded, ["group", "shard"])
