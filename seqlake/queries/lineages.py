"""Queries for finding near-duplicate sequences and clustering them into lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlake.operators import genotypes, lineages
from seqlake.operators.copies import get_labelled_representatives, representatives
from seqlake.operators.similarity import SimilaritySearch, prune_edges
from seqlake.plans import graph_zone, landing, layout, silver
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-segment pairs of unique sequences with 8-mer Jaccard similarity of at least 0.9."""
    sequences = read_input(spark, data_dir, "curated_sequences")
    return SimilaritySearch().pairs(get_labelled_representatives(sequences, "seq"))


def similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similarity graph: each sequence's 20 nearest neighbours where ``src < dst``."""
    sequences = read_input(spark, data_dir, "curated_sequences")
    return graph_zone.store_similarity_edges(Lake.scratch(spark), sequences)


def build_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign lineages by sequence similarity alone and propagate them to exact duplicates."""
    sequences = read_input(spark, data_dir, "curated_sequences")
    members = graph_zone.discover_lineages(Lake.scratch(spark), sequences)
    return members.select("accession", "lineage_id", "segment")


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many unique sequences per segment have no lineage in the similarity graph."""
    lake = Lake.scratch(spark)
    sequences = read_input(spark, data_dir, "curated_sequences")
    unique_sequences = representatives(sequences, "segment", "seq")
    graph_zone.discover_lineages(lake, sequences, unique=unique_sequences)
    return graph_zone.report_lineage_coverage(lake, unique_sequences)


def place_new_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each newly cleaned record to the lineage of its nearest archive sequence, if any."""
    staging_lake = Lake.scratch(spark)
    archive = read_input(spark, data_dir, "curated_sequences")
    landing.import_tables(staging_lake, data_dir)
    records = silver.build_clean_table(staging_lake)
    return graph_zone.place_records(
        Lake.configured(spark).within(layout.CURATED), records, archive
    )


def trace_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eight-lineage genotype, its closest predecessor and the reassorted segments."""
    members = read_input(spark, data_dir, "lineage_members")
    return genotypes.trace_descent(genotypes.assemble_genotypes(members))


def nearest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune precomputed similarity edges to the 20 nearest neighbours of each source vertex."""
    return prune_edges(read_input(spark, data_dir, "similarity_links"))


def similarity_edge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's similarity graph size, maximum degree and reduction over all pairs."""
    return lineages.summarize_edges(read_input(spark, data_dir, "similarity_links"))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked record's lineage (connected component), lineage size and degree."""
    edges = read_input(spark, data_dir, "similarity_links")
    degrees = lineages.compute_degrees(edges)
    return lineages.assign_lineages(edges).join(degrees, ["segment", "accession"])


def lineage_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lineages per size bucket and identify the largest in each."""
    members = read_input(spark, data_dir, "lineage_members")
    return graph_zone.describe_lineage_sizes(Lake.scratch(spark), members)


def host_jump_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lineages that jumped from their earliest hosts to others, with first-seen years."""
    return lineages.find_host_jumps(read_input(spark, data_dir, "lineage_members"))


def region_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each region detects multi-region lineages first, and its average lag."""
    return lineages.summarize_regional_origins(
        read_input(spark, data_dir, "lineage_members")
    )
