"""Connected components by repeated local contraction.

Each task contracts its edges into star graphs. Vertices that appear in several tasks link those
stars into a much smaller graph, which is solved recursively. Star roots are chosen by random
rank, so each level removes a constant fraction of the vertices, and long chains take a
logarithmic number of levels (Lacki, Mirrokni and Wlodarczyk, 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, min_by, xxhash64

from seqlake.kernels import graphs
from seqlake.operators.skew import salted_join, with_group_aggregates
from seqlake.runtime import checkpoint, stage

EDGE_BATCH_SIZE = 500_000


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each vertex's ``component`` (its smallest vertex ID) and its size, ``members``.

    Vertex IDs may be strings or numbers, and duplicate edges are allowed. Each task buffers at
    most about ``edges_at_once`` edges in memory.
    """
    roots = _find_component_roots(edges.select("src", "dst"), edges_at_once, level=0)
    components = with_group_aggregates(
        roots, "root", ["id"], component=F.min("id"), members=count("*")
    )
    return components.drop("root")


def _find_component_roots(
    edges: DataFrame, edges_at_once: int, level: int, is_last_level: bool = False
) -> DataFrame:
    """Map each vertex to an arbitrary ``root`` that uniquely identifies its component."""
    rank = partial(xxhash64, lit(level))
    ranked_edges = edges.withColumns({"src_rank": rank("src"), "dst_rank": rank("dst")})
    ranked_edges = ranked_edges.withColumn("follower", greatest("src_rank", "dst_rank"))
    partitioned_edges = (
        ranked_edges.repartition(1)
        if is_last_level
        else ranked_edges.hint("rebalance", "follower")
    )
    contract_to_stars = partial(_contract_partition, edges_at_once=edges_at_once)
    vertex_type = edges.schema["src"].dataType.simpleString()
    stars = checkpoint(
        partitioned_edges.mapInArrow(
            contract_to_stars, f"id {vertex_type}, root {vertex_type}"
        )
    )
    if is_last_level:
        return stars
    local_roots = with_group_aggregates(
        stars, "id", ["root"], first=min_by("root", rank("root"))
    )
    local_roots = stage(local_roots)
    is_min_rank_root = col("root") == col("first")
    roots = local_roots.filter(is_min_rank_root).select("id", "root").distinct()
    root_edges = local_roots.filter(~is_min_rank_root).select(
        col("root").alias("src"), col("first").alias("dst")
    )
    num_root_edges = root_edges.count()
    if num_root_edges == 0:
        return roots
    parent_roots = _find_component_roots(
        root_edges.distinct(), edges_at_once, level + 1, num_root_edges <= edges_at_once
    )
    joined = salted_join(
        roots, parent_roots.toDF("root", "top"), ["root"], ["id"], "left"
    )
    return checkpoint(joined.select("id", coalesce("top", "root").alias("root")))


def _contract_partition(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) >= edges_at_once:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
        buffer.append(batch)
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    vertex_ids, src, dst = graphs.index_vertices(edges)
    ranks = np.empty(len(vertex_ids), np.int64)
    ranks[src], ranks[dst] = edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()
    rank_order = np.argsort(ranks, kind="stable")
    vertex_ids = vertex_ids.take(rank_order)
    sorted_positions = np.argsort(rank_order)
    roots = graphs.label_connected_components(
        len(vertex_ids), sorted_positions[src], sorted_positions[dst]
    )
    return pa.record_batch({"id": vertex_ids, "root": vertex_ids.take(roots)})
