"""Keyed vertex and edge tables exposing the top-weighted edges of both networks to graph tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, lit, when

from seqlake.errors import ensure
from seqlake.functions.labels import gene_from_segment
from seqlake.operators import networks
from seqlake.operators.ranking import limit_ordered
from seqlake.plans import layout
from seqlake.runtime import run_concurrently
from seqlake.sources.keyed import KeyedTable
from seqlake.sources.lake import Lake

MAX_REASSORTMENT_EDGES = 200_000
MAX_SPREAD_EDGES = 50_000

LINEAGE, COUNTRY = "lineage", "country"
PAIRS_WITH, PRECEDES = "pairs_with", "precedes"


class GraphStore:
    """Stores vertices keyed by ``(kind, name)`` and edges keyed by ``(kind, src, dst)``."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self.vertices = KeyedTable(lake, layout.GRAPH_VERTICES, ["kind", "name"])
        self.edges = KeyedTable(lake, layout.GRAPH_EDGES, ["kind", "src", "dst"])

    def load(
        self,
        members: DataFrame,
        max_pairs: int = MAX_REASSORTMENT_EDGES,
        max_arcs: int = MAX_SPREAD_EDGES,
    ) -> None:
        """Overwrite the graph with all lineages and the top-weighted edges of both networks."""
        reassortment_edges, spread_edges = run_concurrently(
            self._lake.spark,
            lambda: _top_edges_by_weight(
                networks.reassortment_edges(members), "strains", max_pairs
            ),
            lambda: _top_edges_by_weight(
                networks.build_spread_edges(members), "shared_lineages", max_arcs
            ),
        )
        reassortment_edges = reassortment_edges.select(
            lit(PAIRS_WITH).alias("kind"), "src", "dst", "weight"
        )
        spread_edges = spread_edges.withColumn("kind", lit(PRECEDES))
        lineages = members.select(
            lit(LINEAGE), "lineage_id", gene_from_segment(col("segment"))
        )
        vertices = (
            lineages.toDF("kind", "name", "gene")
            .unionByName(_get_endpoints(spread_edges), True)
            .distinct()
        )
        self.upsert(
            vertices,
            reassortment_edges.unionByName(spread_edges, allowMissingColumns=True),
            clear=True,
        )

    def upsert(
        self, vertices: DataFrame, edges: DataFrame, clear: bool = False
    ) -> None:
        """Upsert a batch idempotently. Raises before writing edges if any endpoint is missing."""
        self.vertices.upsert(vertices, clear=clear)
        missing_vertices = _get_endpoints(edges).join(
            self.vertices.read(), self.vertices.keys, "left_anti"
        )
        ensure(
            missing_vertices.isEmpty(),
            "an edge names a vertex that is not in the graph",
        )
        self.edges.upsert(edges, clear=clear)
        counts = self.contents().groupBy("kind").count()
        self._lake.write_report("graph_store", counts=dict(sorted(counts.collect())))

    def contents(self) -> DataFrame:
        """Union vertices and edges. Vertex rows have their name in ``src`` and an empty ``dst``."""
        vertices = self.vertices.read().select("kind", "name", lit(""), "gene")
        vertex_rows = vertices.toDF("kind", "src", "dst", "gene")
        return vertex_rows.unionByName(self.edges.read(), allowMissingColumns=True)


def _top_edges_by_weight(edges: DataFrame, weight_col: str, limit: int) -> DataFrame:
    weighted_edges = edges.withColumnRenamed(weight_col, "weight")
    return limit_ordered(weighted_edges, limit, [desc("weight"), "src", "dst"])


def _get_endpoints(edges: DataFrame) -> DataFrame:
    vertex_kind = when(col("kind") == PAIRS_WITH, LINEAGE).otherwise(COUNTRY)
    return edges.select(
        vertex_kind.alias("kind"), explode(array("src", "dst")).alias("name")
    )
