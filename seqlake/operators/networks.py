"""Build and analyze two lineage networks: reassortment between segments and spread between countries.

Both are built from lineage membership records with the columns ``lineage_id``, ``segment``,
``strain``, ``country`` and ``collection_year``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)

from seqlake.functions.labels import gene_from_segment
from seqlake.operators.graph.basics import symmetrize_edges
from seqlake.operators.graph.communities import count_community_edges
from seqlake.operators.graph.pagerank import pagerank
from seqlake.operators.lineages import find_first_occurrences
from seqlake.operators.pairing import LARGE_GROUP_THRESHOLD, find_cooccurrences
from seqlake.operators.ranking import (
    rank_top_n_per_group,
    rank_top_n,
    with_running_totals,
)
from seqlake.operators.skew import salted_join
from seqlake.runtime import checkpoint, stage

MIN_STRAINS = 2
MIN_SHARED_LINEAGES = 3
LINEAGE_ITERATIONS = 10
WEIGHTED_ITERATIONS = 20
COUNTRY_ITERATIONS = 12


def reassortment_edges(
    members: DataFrame, large_group_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Link lineages of different segments that share ``MIN_STRAINS`` or more strains.

    ``src`` is the lineage with the lower segment number.
    """
    strain_lineages = members.select("strain", "lineage_id", "segment").distinct()
    cooccurrences = find_cooccurrences(
        strain_lineages.toDF("group", "item", "value"), large_group_threshold
    )
    edges = symmetrize_edges(cooccurrences.toDF("src", "dst")).filter(
        col("src.value") < col("dst.value")
    )
    pairs = edges.select("src.item", "dst.item", "src.value", "dst.value").toDF(
        "src", "dst", "src_segment", "dst_segment"
    )
    counts = pairs.groupBy(*pairs.columns).agg(count("*").alias("strains"))
    return counts.filter(col("strains") >= MIN_STRAINS)


def build_spread_edges(
    members: DataFrame, large_group_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Build directed edges between countries, with the mean detection lag as ``lag_years``.

    An edge needs ``MIN_SHARED_LINEAGES`` lineages first seen in ``dst`` no earlier than in ``src``.
    """
    first_seen = find_first_occurrences(members, "country").select(
        "lineage_id", "country", "first_year"
    )
    cooccurrences = find_cooccurrences(
        first_seen.toDF("group", "item", "value"), large_group_threshold
    )
    lag = col("dst.value").cast("bigint") - col("src.value")
    edges = symmetrize_edges(cooccurrences.toDF("src", "dst")).select(
        "src.item", "dst.item", lag
    )
    forward_edges = edges.toDF("src", "dst", "lag").filter(col("lag") >= 0)
    counts = forward_edges.groupBy("src", "dst").agg(
        count("*").alias("shared_lineages"), F.round(avg("lag"), 2).alias("lag_years")
    )
    return counts.filter(col("shared_lineages") >= MIN_SHARED_LINEAGES)


def summarize_lineage_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each linked lineage's ``degree``, ``total_strains`` and ``partner_genes`` count."""
    partner_segment_mask = bit_or(expr("shiftleft(1L, dst_segment)"))
    src_renames = {"src": "lineage_id", "src_segment": "segment"}
    symmetric_edges = symmetrize_edges(edges).withColumnsRenamed(src_renames)
    return symmetric_edges.groupBy("lineage_id", "segment").agg(
        gene_from_segment(col("segment")).alias("gene"),
        count("*").alias("degree"),
        F.sum("strains").alias("total_strains"),
        bit_count(partner_segment_mask).alias("partner_genes"),
    )


def compute_lineage_pagerank(edges: DataFrame) -> DataFrame:
    """Return the ``segment``, ``degree`` and PageRank ``score`` of each linked lineage."""
    return _score_lineages(edges, LINEAGE_ITERATIONS, None).select(
        "lineage_id", "segment", "degree", "score"
    )


def compute_weighted_lineage_pagerank(edges: DataFrame) -> DataFrame:
    """Compute lineage PageRank weighted by strain count; ``strength`` is the weighted degree."""
    return _score_lineages(edges, WEIGHTED_ITERATIONS, "strains").select(
        "lineage_id", "segment", col("total_strains").alias("strength"), "score"
    )


def compute_country_pagerank(edges: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of each ``country`` in the `build_spread_edges` graph."""
    return pagerank(edges, COUNTRY_ITERATIONS).withColumnRenamed("id", "country")


def get_top_lineages(scores: DataFrame, limit: int) -> DataFrame:
    """Return the ``lineage_id`` and ``position`` of the ``limit`` highest-scoring lineages."""
    scores = checkpoint(scores.select("lineage_id", "score"))
    order_by = [_score_sort_key(scores.count()), "lineage_id"]
    return rank_top_n(scores, limit, order_by).drop("score")


def compare_rankings(unweighted: DataFrame, weighted: DataFrame) -> DataFrame:
    """Full outer join two `get_top_lineages` rankings and add the size of their ``overlap``."""
    joined = unweighted.toDF("lineage_id", "plain_position").join(
        weighted.toDF("lineage_id", "weighted_position"), "lineage_id", "full"
    )
    in_both = col("plain_position").isNotNull() & col("weighted_position").isNotNull()
    overlap = count_if(in_both).over(Window.partitionBy()).cast("int")
    return joined.withColumns({"in_both": in_both, "overlap": overlap})


def get_induced_subgraph(edges: DataFrame, top_lineages: DataFrame) -> DataFrame:
    """Return edges with both endpoints in a `get_top_lineages` ranking, adding their positions."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            broadcast(top_lineages.toDF(endpoint, f"{endpoint}_position")), endpoint
        )
    return edges.select("src", "dst", "strains", "src_position", "dst_position")


def compute_coverage_curve(scores: DataFrame, target_pct: float = 80) -> DataFrame:
    """Rank countries with their cumulative score share; flag those ``needed`` to reach the target."""
    scores = checkpoint(scores)
    num_countries, total_score = scores.agg(count("*"), F.sum("score")).first()
    order_by = [_score_sort_key(num_countries), "country"]
    running_totals = with_running_totals(
        scores, order_by, position=lit(1), covered=col("score")
    )
    preceding_pct = 100 * (col("covered") - col("score")) / total_score
    return running_totals.select(
        "country",
        col("position").cast("int"),
        "score",
        (100 * col("covered") / total_score).alias("cumulative_pct"),
        (F.round(preceding_pct, 6) < target_pct).alias("needed"),
    )


def summarize_largest_communities(
    edges: DataFrame, assignments: DataFrame, limit: int = 10, sample_size: int = 8
) -> DataFrame:
    """Summarize the largest communities with edge counts and the genes of their lowest-ID lineages."""
    sizes = assignments.filter(col("id") == col("community")).select(
        "community", "members"
    )
    largest = broadcast(rank_top_n(sizes, limit, [desc("members"), "community"]))
    members = assignments.join(largest, "community", "left_semi")
    sample_members = rank_top_n_per_group(members, ["community"], sample_size, ["id"])
    genes = summarize_lineage_neighbours(edges).select(
        col("lineage_id").alias("id"), "gene"
    )
    ordered_genes = sort_array(collect_list(struct("id", "gene")))["gene"].alias(
        "sample_genes"
    )
    gene_samples = (
        genes.join(broadcast(sample_members), "id")
        .groupBy("community")
        .agg(ordered_genes)
    )
    community_stats = count_community_edges(edges, assignments).join(
        largest, "community"
    )
    return community_stats.join(gene_samples, "community").select(
        "position", "community", "members", "sample_genes", "inner_links", "outer_links"
    )


def candidate_lineages(
    candidates: DataFrame, members: DataFrame, scores: DataFrame
) -> DataFrame:
    """Join each ``algorithm``'s candidate strains to their lineages and scores (null if unlinked)."""
    strains = candidates.select("algorithm", "strain").distinct()
    strain_lineages = members.select("strain", "lineage_id").distinct()
    lineage_scores = scores.select("lineage_id", "degree", "score")
    candidate_pairs = stage(
        salted_join(strain_lineages, strains, ["strain"], ["lineage_id"])
    )
    return salted_join(
        candidate_pairs, lineage_scores, ["lineage_id"], ["strain"], "left"
    )


def candidate_centrality(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare the mean score of each algorithm's `candidate_lineages` with that of all lineages."""
    overall_mean = lit(scores.agg(avg("score")).first()[0]).cast("double")
    return pairs.groupBy("algorithm").agg(
        count_distinct("strain").alias("strains"),
        count("*").alias("pairs"),
        count("score").alias("scored_pairs"),
        avg("score").alias("candidate_mean"),
        overall_mean.alias("overall_mean"),
        (avg("score") / overall_mean).alias("ratio"),
    )


def _score_lineages(
    edges: DataFrame, iterations: int, weight_col: str | None
) -> DataFrame:
    scores = pagerank(symmetrize_edges(edges), iterations, weight_col)
    return summarize_lineage_neighbours(edges).join(
        scores.withColumnRenamed("id", "lineage_id"), "lineage_id"
    )


def _score_sort_key(num_vertices: int) -> Column:
    """Sort by descending score, rounded so that floating-point summation order cannot break ties."""
    return F.round(col("score") * num_vertices, 6).desc()
