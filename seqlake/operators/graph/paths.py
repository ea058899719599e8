"""Path queries on a directed graph. Paths are aggregated after each hop, never enumerated."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, struct

from seqlake.runtime import checkpoint


def count_short_paths(edges: DataFrame) -> DataFrame:
    """Count ``paths`` of one to three hops with no repeated edge, per pair of distinct vertices."""
    one_hop = checkpoint(edges.select("src", "dst")).withColumn("paths", lit(1))
    two_hop = _sum_path_counts(_extend_paths(one_hop, one_hop))
    three_hop = _extend_paths(two_hop, one_hop)
    # Without self-loops, the only three-hop walk that repeats an edge is a -> b -> a -> b.
    reciprocal_edges = one_hop.join(
        one_hop.select("dst", "src").toDF("src", "dst"), ["src", "dst"], "left_semi"
    )
    walks = one_hop.unionByName(two_hop).unionByName(three_hop)
    corrected_counts = walks.unionByName(reciprocal_edges.withColumn("paths", lit(-1)))
    return _sum_path_counts(corrected_counts.filter(col("src") != col("dst")))


def shortest_routes(edges: DataFrame) -> DataFrame:
    """Return each reachable pair's shortest ``route`` and ``hops``; ties break alphabetically."""
    one_hop = checkpoint(edges.select("src", "dst", array("src", "dst").alias("route")))
    routes = frontier = one_hop.withColumn("hops", lit(1))
    for hops in count(2):
        if frontier.isEmpty():
            return routes.select("src", "dst", "hops", "route")
        extended_routes = _extend_paths(frontier, one_hop).filter(
            col("src") != col("dst")
        )
        extended_routes = extended_routes.withColumns(
            {"route": concat("route", array("dst")), "hops": lit(hops)}
        )
        shortest_route = F.min(struct("hops", "route")).alias("best")
        merged_routes = (
            routes.unionByName(extended_routes)
            .groupBy("src", "dst")
            .agg(shortest_route)
        )
        routes = checkpoint(merged_routes.select("src", "dst", "best.*"))
        frontier = routes.filter(col("hops") == hops)


def _extend_paths(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each walk along every outgoing edge of its last vertex."""
    next_hops = edges.select("src", "dst").toDF("via", "next")
    joined = walks.withColumnRenamed("dst", "via").join(next_hops, "via")
    return joined.drop("via").withColumnRenamed("next", "dst")


def _sum_path_counts(walks: DataFrame) -> DataFrame:
    return walks.groupBy("src", "dst").agg(F.sum("paths").alias("paths"))
