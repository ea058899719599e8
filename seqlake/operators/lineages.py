"""Lineages: connected components of near-identical sequences within a segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    md5,
    min_by,
    shiftright,
    split,
    struct,
    unhex,
    when,
    zeroifnull,
)

from seqlake.functions.labels import gene_from_segment, strain_key
from seqlake.functions.numbers import percent
from seqlake.operators.copies import with_sequence_hash
from seqlake.operators.graph.components import connected_components
from seqlake.operators.skew import salted_join, with_group_aggregates
from seqlake.runtime import checkpoint, stage

# Inclusive upper bounds and labels of the size classes; larger sizes fall into LARGEST_CLASS.
SIZE_CLASSES = {1: "1", 5: "2-5", 20: "6-20", 100: "21-100"}
LARGEST_CLASS = ">100"


def assign_lineages(edges: DataFrame) -> DataFrame:
    """Return ``lineage_id`` and its size, ``members``, per linked ``segment`` and ``accession``.

    All segments are processed as one graph, with vertex IDs prefixed by segment.
    """
    prefixed_edges = edges.select(
        *(
            concat_ws("_", "segment", endpoint).alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )
    id_parts = split("id", "_", 2)
    return connected_components(prefixed_edges).select(
        id_parts[0].cast("int").alias("segment"),
        id_parts[1].alias("accession"),
        concat(lit("S_"), "component").alias("lineage_id"),
        "members",
    )


def propagate_lineages_to_duplicates(
    lineages: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Return every record whose sequence has a lineage, along with its sample metadata."""
    metadata_cols = ["subtype", "host", "country", "region", "collection_year"]
    hashed = with_sequence_hash(sequences).withColumn("strain", strain_key())
    # Use a compact binary join key; the full hash string would dominate the shuffle size.
    digest = unhex(md5(col("seq_hash").cast("string"))).alias("digest")
    records = stage(hashed.select("accession", digest, "strain", *metadata_cols))
    lineages_by_digest = lineages.join(records, "accession").select(
        "digest", "lineage_id", "segment"
    )
    members = salted_join(records, lineages_by_digest, ["digest"], ["accession"])
    return members.select(
        "accession", "lineage_id", "segment", "strain", *metadata_cols
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` (distinct neighbour count) per ``segment`` and ``accession``."""
    distinct_edges = edges.select("segment", "src", "dst").distinct()
    endpoints = distinct_edges.select(
        "segment", explode(array("src", "dst")).alias("accession")
    )
    return endpoints.groupBy("segment", "accession").agg(count("*").alias("degree"))


def summarize_edges(edges: DataFrame) -> DataFrame:
    """Compare the size of each segment's similarity graph with that of the complete graph."""
    num_vertices = count("*")
    num_edges = shiftright(F.sum("degree"), 1)
    num_pairs = _count_possible_pairs(num_vertices)
    degrees_by_segment = compute_degrees(edges).groupBy(
        "segment", gene_from_segment(col("segment")).alias("gene")
    )
    return degrees_by_segment.agg(
        num_vertices.alias("vertices"),
        num_edges.alias("edges"),
        num_pairs.try_cast("bigint").alias("all_pairs"),
        (num_pairs.cast("double") / num_edges).alias("saving"),
        F.max("degree").alias("max_degree"),
    )


def coverage(
    unique_sequences: DataFrame, edges: DataFrame, members: DataFrame
) -> DataFrame:
    """Report how many unique sequences the graph covers, for each segment with at least two."""
    num_vertices = col("archive_vertices")
    num_linked = col("linked_vertices")
    labeled_sequences = unique_sequences.join(
        members.select("accession", "lineage_id"), "accession", "left"
    )
    vertex_counts = labeled_sequences.groupBy("segment").agg(
        count("*").alias("archive_vertices"),
        count("lineage_id").alias("linked_vertices"),
        count_distinct("lineage_id").alias("lineages"),
    )
    segment_counts = vertex_counts.filter(num_vertices > 1).join(
        edges.groupBy("segment").count(), "segment", "left"
    )
    return segment_counts.select(
        "segment",
        gene_from_segment(col("segment")).alias("gene"),
        num_vertices,
        _count_possible_pairs(num_vertices).try_cast("bigint").alias("all_pairs"),
        zeroifnull("count").alias("edges"),
        num_linked,
        "lineages",
        (100 * (num_vertices - num_linked) / num_vertices).alias("unlinked_pct"),
    )


def lineage_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("lineage_id").agg(count("*").alias("size"))


def compute_size_histogram(sizes: DataFrame) -> DataFrame:
    """Bin `lineage_sizes` by size class, with lineage and member counts and the largest lineage."""
    size = col("size")
    size_class_cases = (
        when(size <= upper_bound, label) for upper_bound, label in SIZE_CLASSES.items()
    )
    return sizes.groupBy(
        coalesce(*size_class_cases, lit(LARGEST_CLASS)).alias("size_class")
    ).agg(
        count("*").alias("lineages"),
        F.sum(size).alias("members"),
        min_by("lineage_id", struct(-size, "lineage_id")).alias("largest_lineage"),
        F.max(size).alias("largest_size"),
    )


def find_first_occurrences(members: DataFrame, group_col: str) -> DataFrame:
    """Return the ``first_year`` and count of dated ``records`` per lineage and ``group_col``."""
    dated_members = members.filter(
        col(group_col).isNotNull() & col("collection_year").isNotNull()
    )
    return dated_members.groupBy("lineage_id", group_col).agg(
        F.min("collection_year").alias("first_year"),
        count("*").alias("records"),
        F.min("segment").alias("segment"),
    )


def summarize_regional_origins(members: DataFrame) -> DataFrame:
    """Count each region's multi-region lineages, and those seen there strictly before elsewhere."""
    first_year = col("first_year")
    regions = checkpoint(find_first_occurrences(members, "region"))
    # The min and max break ties in opposite alphabetical order, so they match only without a tie.
    earliest = F.min(struct(first_year, "region"))
    has_single_origin = (
        earliest["region"] == F.max(struct(-first_year, "region"))["region"]
    )
    regions_with_stats = with_group_aggregates(
        regions,
        "lineage_id",
        ["region"],
        start=F.min(first_year),
        alone=has_single_origin,
        reach=count("*"),
    )
    num_originated = count_if(col("alone") & (first_year == col("start")))
    shared_by_region = regions_with_stats.filter(col("reach") > 1).groupBy("region")
    return shared_by_region.agg(
        count("*").alias("shared_lineages"),
        num_originated.alias("originated"),
        percent(num_originated, count("*"), 1).alias("originated_pct"),
        F.round(avg(first_year - col("start")), 2).alias("lag_years"),
    )


def find_host_jumps(members: DataFrame) -> DataFrame:
    """Pair each lineage's earliest hosts with every host it first appeared in during a later year."""
    hosts = checkpoint(find_first_occurrences(members, "host"))
    hosts = with_group_aggregates(
        hosts, "lineage_id", ["host"], from_year=F.min("first_year")
    )
    is_origin = col("first_year") == col("from_year")
    origins = hosts.filter(is_origin).select(
        "lineage_id", col("host").alias("from_host")
    )
    return origins.join(hosts.filter(~is_origin), "lineage_id").select(
        "lineage_id",
        "from_host",
        col("host").alias("to_host"),
        "segment",
        "from_year",
        col("first_year").alias("to_year"),
        col("records").alias("to_records"),
    )


def _count_possible_pairs(num_vertices: Column) -> Column:
    return num_vertices.cast("decimal(18)") * (num_vertices - 1).cast("decimal(18)") / 2
