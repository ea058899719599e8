"""Edge symmetrization and vertex degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, posexplode, struct

_OPPOSITE_ENDPOINT = {"src": "dst", "dst": "src"}


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two arcs in one scan, also swapping ``src_*`` and ``dst_*`` columns."""

    def swap_endpoint(name: str) -> str:
        prefix, separator, suffix = name.partition("_")
        return _OPPOSITE_ENDPOINT.get(prefix, prefix) + separator + suffix

    reverse_arc = struct(
        *(col(swap_endpoint(name)).alias(name) for name in edges.columns)
    )
    return edges.select(inline(array(struct(*edges.columns), reverse_arc)))


def directed_degrees(arcs: DataFrame) -> DataFrame:
    """Compute ``out_degree``, ``in_degree`` and ``balance`` (out minus in) per vertex."""
    endpoints = arcs.select(posexplode(array("src", "dst")).alias("end", "id"))
    out_degree = count_if(col("end") == 0)
    in_degree = count_if(col("end") == 1)
    return endpoints.groupBy("id").agg(
        out_degree.alias("out_degree"),
        in_degree.alias("in_degree"),
        (out_degree - in_degree).alias("balance"),
    )
