"""Community detection with a synchronous Louvain method (Blondel et al., 2008).

Each iteration uses joins to find the best neighbouring community for every vertex, then moves many
vertices at once. An iteration that fails to raise modularity is rolled back and retried with half
the move probability, which prevents oscillation. Once a level converges, its communities become
the vertices of the next level. When no move improves modularity, a final pass refines the labels
of the original vertices. No task holds a whole component, a whole community or all edges of a hub.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    max_by,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seqlake.operators.graph.basics import symmetrize_edges
from seqlake.operators.skew import (
    explode_shards,
    salted_join,
    assign_shard,
    shard_count,
    with_group_aggregates,
)
from seqlake.runtime import checkpoint, stage

# A level has converged when the total modularity gain of all candidate moves is below this.
LEVEL_TOLERANCE = 0.01
FINAL_LEVEL_TOLERANCE = 0.002

_ARCS_PER_SHARD = 2000
_MIN_TASK_ARCS, _MAX_TASK_ARCS = 20_000, 2_000_000


def louvain_communities(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``community`` (its smallest vertex ID) and its size, ``members``.

    Edge weights are ignored. The result does not depend on row order or partitioning.
    """
    directed_edges = stage(symmetrize_edges(edges.select("src", "dst"))).toDF(
        "src", "id"
    )
    # Zero-weight self-loops make each vertex's current community one of its candidates.
    self_loops = directed_edges.withColumns(
        {"id": col("src"), "weight": lit(0)}
    ).distinct()
    weighted_edges = directed_edges.withColumn("weight", lit(1)).union(self_loops)
    links = stage(
        with_group_aggregates(weighted_edges, "id", ["src"], strength=F.sum("weight"))
    )
    total = directed_edges.count()
    initial_state = (
        _init_singleton_communities(links)
        .drop("label")
        .join(_detect_communities(links, total), "id")
    )
    labels, _ = _move_vertices(
        links, stage(initial_state), total, FINAL_LEVEL_TOLERANCE
    )
    communities = with_group_aggregates(
        labels, "label", ["id"], community=F.min("id"), members=count("*")
    )
    return communities.drop("strength", "label", "volume")


def with_communities(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Add the ``src_community`` and ``dst_community`` of each edge. Only hubs are sharded."""
    labeled_edges = edges
    num_shards = _num_shards("_load")
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        degrees = edges.groupBy(endpoint).agg(count("*").alias("_load"))
        hubs = broadcast(checkpoint(degrees.filter(col("_load") > _ARCS_PER_SHARD)))
        labels = communities.select("id", "community").toDF(
            endpoint, f"{endpoint}_community"
        )
        replicated_labels = labels.join(hubs, endpoint, "left").withColumn(
            "_shard", explode_shards(num_shards)
        )
        sharded_edges = labeled_edges.join(hubs, endpoint, "left").withColumn(
            "_shard", assign_shard(other_endpoint, num_shards)
        )
        labeled_edges = sharded_edges.join(
            replicated_labels, [endpoint, "_shard"]
        ).drop("_load", "_shard")
    return labeled_edges


def count_community_edges(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Count the edges with both endpoints in each ``community`` and those with exactly one."""
    is_internal = col("src_community") == col("dst_community")
    labeled_edges = with_communities(edges, communities)
    community_pairs = symmetrize_edges(
        labeled_edges.select("src_community", "dst_community")
    )
    return community_pairs.groupBy(col("src_community").alias("community")).agg(
        shiftright(count_if(is_internal), 1).alias("inner_links"),
        count_if(~is_internal).alias("outer_links"),
    )


def modularity(links: DataFrame) -> float | None:
    """Return the modularity from `count_community_edges` output, or ``None`` without edges."""
    volume = 2.0 * col("inner_links") + col("outer_links")
    total = F.sum(volume)
    return links.agg(
        2 * F.sum("inner_links") / total - F.sum(volume**2) / total**2
    ).first()[0]


def _detect_communities(links: DataFrame, total: int) -> DataFrame:
    """Run the Louvain levels recursively and return each vertex's community ``label``.

    ``links`` are weighted edges from ``src`` to ``id``, each with the ``strength`` of ``id``.
    """
    labels, has_moved = _move_vertices(
        links, _init_singleton_communities(links), total, LEVEL_TOLERANCE
    )
    if not has_moved:
        return labels.select("id", "label")
    parent_labels = _detect_communities(
        stage(_contract_graph(links, labels)), total
    ).toDF("label", "top")
    return salted_join(labels, parent_labels, ["label"], ["id"]).select(
        "id", col("top").alias("label")
    )


def _move_vertices(
    links: DataFrame, state: DataFrame, total: int, tolerance: float
) -> tuple[DataFrame, bool]:
    """Move vertices until convergence; return labels with volumes, and whether any vertex moved.

    Modularity is scaled by ``total`` squared to an integer, so summation order does not matter.
    """
    gain = 2 * (col("best.worth") - col("own.worth"))
    # Up to a per-level constant, modularity is the sum of the vertices' current community scores.
    metrics = F.sum("own.worth"), F.sum(gain), max_by("id", struct(gain, "id"))
    best_score, move_probability = None, 1.0
    with _cache_sharded_edges(links) as sharded_edges:
        for iteration in itertools.count():
            candidate_moves = stage(_wishes(sharded_edges, state, total))
            score, remaining_gain, max_gain_vertex = candidate_moves.agg(
                *metrics
            ).first()
            if best_score is None or score > best_score:
                if (
                    not remaining_gain
                    or iteration
                    and remaining_gain < tolerance * total**2
                ):
                    return (
                        candidate_moves.select(
                            "id", "strength", "own.label", "own.volume"
                        ),
                        iteration > 0,
                    )
                best_moves, best_score, forced_vertex = (
                    candidate_moves,
                    score,
                    max_gain_vertex,
                )
            else:
                move_probability /= 2
            should_move = (col("id") == forced_vertex) | _is_move_allowed(
                iteration, move_probability
            )
            label = when(should_move, col("best.label")).otherwise(col("own.label"))
            state = best_moves.select("id", "strength", label.alias("label"))


def _is_move_allowed(iteration: int, move_probability: float) -> Column:
    """Sample moves. To avoid swaps, moves to smaller communities are rarer and skip singletons."""
    current_key, best_key = (
        struct(community["volume"], xxhash64(community["label"]))
        for community in map(col, ("own", "best"))
    )
    threshold = when(best_key > current_key, move_probability).when(
        col("own.volume") > col("strength"), move_probability / 2
    )
    return (
        shiftrightunsigned(xxhash64(lit(str(iteration)), "id"), 11) / 2**53 < threshold
    )


@contextmanager
def _cache_sharded_edges(links: DataFrame) -> Iterator[DataFrame]:
    """Cache the sharded edges, partitioned and sorted by join key so no iteration shuffles them."""
    num_edges = links.count()
    num_cores = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(1 + num_edges // _MIN_TASK_ARCS, num_cores) * (
        1 + num_edges // (num_cores * _MAX_TASK_ARCS)
    )
    # Spark does not treat a single partition as hash-partitioned, and would shuffle it again.
    partitioned_edges = _shard_edges(links).repartition(
        max(num_partitions, 2), "src", "shard"
    )
    cached_edges = partitioned_edges.sortWithinPartitions("src", "shard").persist()
    try:
        # The planner only knows a cache's partitioning once it is materialized.
        cached_edges.count()
        yield cached_edges
    finally:
        cached_edges.unpersist()


def _shard_edges(links: DataFrame) -> DataFrame:
    """Split the edges of each ``src`` across a number of shards that scales with its strength."""
    hubs = (
        _init_singleton_communities(links)
        .filter(col("strength") > _ARCS_PER_SHARD)
        .select("id", "strength")
    )
    edges_with_load = links.join(broadcast(hubs.toDF("src", "load")), "src", "left")
    return edges_with_load.select(
        *links.columns, assign_shard("id", _num_shards("load")).alias("shard")
    )


def _num_shards(degree_col: str) -> Column:
    return shard_count(degree_col, _ARCS_PER_SHARD)


def _wishes(sharded_edges: DataFrame, state: DataFrame, total: int) -> DataFrame:
    """Score each vertex's current (``own``) and ``best`` community, assuming no others move."""
    labels = with_group_aggregates(state, "label", ["id"], volume=F.sum("strength"))
    shard = explode_shards(_num_shards("strength")).alias("shard")
    replicated_labels = labels.select(col("id").alias("src"), shard, "label", "volume")
    is_self_loop = col("src") == col("id")
    grouped_edges = sharded_edges.join(replicated_labels, ["src", "shard"]).groupBy(
        "id", "strength", "label", "volume"
    )
    candidates = grouped_edges.agg(
        zeroifnull(F.sum(when(~is_self_loop, col("weight")))).alias("tie"),
        bool_or(is_self_loop).alias("stays"),
    )
    edge_weight, strength, volume = (
        col(name).cast("decimal(17)") for name in ("tie", "strength", "volume")
    )
    volume_without_vertex = volume - when(col("stays"), strength).otherwise(0)
    score = (edge_weight * total - strength * volume_without_vertex).alias("worth")
    candidate = struct(
        score, "stays", xxhash64("label").alias("lot"), "label", "volume"
    )
    return candidates.groupBy("id", "strength").agg(
        F.max(when(col("stays"), candidate)).alias("own"),
        F.max(candidate).alias("best"),
    )


def _contract_graph(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract communities into vertices: internal edges become self-loops, volumes strengths."""
    replicated_labels = labels.select(
        "id", explode_shards(_num_shards("strength")).alias("shard"), "label", "volume"
    )
    src_labels = replicated_labels.drop("volume").toDF("src", "shard", "sender")
    src_labeled_edges = _shard_edges(links).join(src_labels, ["src", "shard"])
    resharded_edges = src_labeled_edges.withColumn(
        "shard", assign_shard("src", _num_shards("strength"))
    )
    grouped_edges = resharded_edges.join(replicated_labels, ["id", "shard"]).groupBy(
        "sender", "label", "volume"
    )
    return grouped_edges.agg(F.sum("weight")).toDF("src", "id", "strength", "weight")


def _init_singleton_communities(links: DataFrame) -> DataFrame:
    self_loops = links.filter(col("src") == col("id"))
    return self_loops.select("id", "strength", col("id").alias("label"))
