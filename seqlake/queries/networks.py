"""Queries on the lineage reassortment network and the country spread network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from seqlake.operators import networks
from seqlake.operators.graph import communities, paths
from seqlake.operators.graph.basics import directed_degrees
from seqlake.operators.graph.betweenness import betweenness
from seqlake.operators.ranking import rank_top_n
from seqlake.plans import graph_zone
from seqlake.plans.graph_store import GraphStore
from seqlake.queries.scoring import confident_mistakes
from seqlake.runtime import checkpoint, run_concurrently
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake


def lineage_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reassortment edges: lineages of different segments that co-occur in several strains."""
    return networks.reassortment_edges(_members(spark, data_dir))


def top_connected_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 lineages by degree."""
    neighbour_stats = networks.summarize_lineage_neighbours(
        lineage_cooccurrence(spark, data_dir)
    )
    top_lineages = rank_top_n(neighbour_stats, 10, [desc("degree"), "lineage_id"])
    return top_lineages.select(
        "lineage_id", "position", "gene", "degree", "total_strains"
    )


def bridging_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lineages whose neighbours span two or more genes."""
    neighbour_stats = networks.summarize_lineage_neighbours(
        lineage_cooccurrence(spark, data_dir)
    )
    bridges = neighbour_stats.filter(col("partner_genes") >= 2)
    return bridges.select("lineage_id", "gene", "partner_genes", "total_strains")


def lineage_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank and degree of each lineage in the reassortment network."""
    return networks.compute_lineage_pagerank(_load_cooccurrence_edges(spark, data_dir))


def lineage_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each lineage with edges weighted by strain count."""
    return networks.compute_weighted_lineage_pagerank(
        _load_cooccurrence_edges(spark, data_dir)
    )


def centrality_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 15 lineages by unweighted and weighted PageRank."""
    edges = _load_cooccurrence_edges(spark, data_dir)
    unweighted, weighted = run_concurrently(
        spark,
        lambda: networks.get_top_lineages(networks.compute_lineage_pagerank(edges), 15),
        lambda: networks.get_top_lineages(
            networks.compute_weighted_lineage_pagerank(edges), 15
        ),
    )
    return networks.compare_rankings(unweighted, weighted)


def central_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph induced by the top 60 lineages by PageRank, small enough to plot."""
    edges = _load_cooccurrence_edges(spark, data_dir)
    return networks.get_induced_subgraph(
        edges, networks.get_top_lineages(networks.compute_lineage_pagerank(edges), 60)
    )


def lineage_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect Louvain communities of co-circulating lineages (genome constellations)."""
    edges = _load_cooccurrence_edges(spark, data_dir)
    assignments = checkpoint(communities.louvain_communities(edges))
    modularity = communities.modularity(
        communities.count_community_edges(edges, assignments)
    )
    lineage_assignments = assignments.withColumnRenamed("id", "lineage_id")
    return lineage_assignments.withColumn("modularity", lit(modularity).cast("double"))


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 10 largest communities, including sample genes and external edges."""
    edges = _load_cooccurrence_edges(spark, data_dir)
    return networks.summarize_largest_communities(
        edges, checkpoint(communities.louvain_communities(edges))
    )


def constellation_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inter-community edges, which indicate reassortment between genome constellations."""
    edges = _load_cooccurrence_edges(spark, data_dir)
    labelled_edges = communities.with_communities(
        edges, checkpoint(communities.louvain_communities(edges))
    )
    crossing_edges = labelled_edges.filter(col("src_community") != col("dst_community"))
    return crossing_edges.select(*edges.columns, "src_community", "dst_community")


def lineage_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lineage's betweenness centrality to identify reassortment intermediaries."""
    return betweenness(lineage_cooccurrence(spark, data_dir)).withColumnRenamed(
        "id", "lineage_id"
    )


def candidate_centrality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lineages of model-flagged strains have above-average centrality."""
    candidates = confident_mistakes(spark, data_dir)
    members = _members(spark, data_dir)
    scores = checkpoint(lineage_centrality(spark, data_dir))
    return graph_zone.compare_candidate_centrality(
        Lake.scratch(spark), candidates, members, scores
    )


def country_spread_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build spread edges from countries that detected a lineage first to those that did later."""
    return networks.build_spread_edges(_members(spark, data_dir))


def country_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each country in the spread network."""
    return networks.compute_country_pagerank(country_spread_edges(spark, data_dir))


def country_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries to monitor to cover 80% of total PageRank in the spread network."""
    return networks.compute_coverage_curve(country_centrality(spark, data_dir))


def country_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directed paths of up to three hops between each pair of countries."""
    return paths.count_short_paths(country_spread_edges(spark, data_dir))


def country_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path from each country to every reachable country."""
    return paths.shortest_routes(country_spread_edges(spark, data_dir))


def country_source_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's in-degree and out-degree to identify net sources and sinks."""
    degrees = directed_degrees(country_spread_edges(spark, data_dir))
    return degrees.withColumnRenamed("id", "country")


def build_graph_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lineages and both networks from sequences; return edges with their source PageRank."""
    lake = Lake.scratch(spark)
    sequences = read_input(spark, data_dir, "curated_sequences")
    reassortment, spread = graph_zone.build_networks(lake, sequences)
    graph_zone.check_stored_candidates(lake)

    def score_edges(
        name: str, network: graph_zone.Network, id_col: str, weight_col: str
    ) -> DataFrame:
        scored_edges = network.edges.join(
            network.scores.withColumnRenamed(id_col, "src"), "src"
        )
        return scored_edges.select(lit(name), "src", "dst", weight_col, "score")

    all_edges = score_edges(
        "reassortment", reassortment, "lineage_id", "strains"
    ).union(score_edges("spread", spread, "country", "shared_lineages"))
    return all_edges.toDF("graph", "src", "dst", "weight", "src_score")


def load_graph_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lineages, countries and the highest-weight edges into keyed tables and return them."""
    store = GraphStore(Lake.scratch(spark))
    store.load(_members(spark, data_dir))
    return store.contents()


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lineage_members")


def _load_cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(lineage_cooccurrence(spark, data_dir))
