"""Build lineages, reassortment and spread networks, and centrality scores from clean sequences."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from seqlake.genome import ALL_SEGMENTS
from seqlake.operators import lineages, networks
from seqlake.operators.copies import get_labelled_representatives, representatives
from seqlake.operators.similarity import SimilaritySearch
from seqlake.operators.skew import salted_join
from seqlake.operators.transport import compress_sequences, decompress_sequences
from seqlake.plans import layout
from seqlake.runtime import checkpoint, run_concurrently, stage
from seqlake.sources.lake import Lake, collect_report_rows


class Network(NamedTuple):
    edges: DataFrame
    scores: DataFrame


def store_similarity_edges(
    lake: Lake,
    sequences: DataFrame,
    segments: Collection[int] | None = None,
    search: SimilaritySearch = SimilaritySearch(),
) -> DataFrame:
    """Rebuild the similarity edges for the given ``segments``, or for all segments by default."""
    table = lake.table(layout.SIMILARITY_EDGES, "segment")
    unique = get_labelled_representatives(sequences, "seq")
    if segments is None:
        return table.write(search.nearest(unique))
    edges = search.nearest(unique.filter(col("segment").isin(*segments)))
    table.replace_partitions(edges, segments)
    return table.read()


def discover_lineages(
    lake: Lake,
    sequences: DataFrame,
    search: SimilaritySearch = SimilaritySearch(),
    unique: DataFrame | None = None,
) -> DataFrame:
    """Write the similarity edges and the lineage memberships derived from them.

    To reuse precomputed `representatives`, pass them as ``unique``, including their ``segment``
    and ``seq`` columns.
    """
    edges = store_similarity_edges(
        lake, sequences if unique is None else unique, search=search
    )
    members = lineages.propagate_lineages_to_duplicates(
        lineages.assign_lineages(edges), sequences
    )
    return lake.table(layout.LINEAGE_MEMBERS).write(members)


def build_networks(
    lake: Lake, sequences: DataFrame, search: SimilaritySearch = SimilaritySearch()
) -> tuple[Network, Network]:
    """Rebuild the lineages and both networks, and return ``(reassortment, spread)``."""
    unique = representatives(sequences, "segment", "seq")
    members = discover_lineages(lake, sequences, search, unique)

    def build_reassortment() -> Network:
        edges = lake.table(layout.REASSORTMENT_EDGES).write(
            networks.reassortment_edges(members)
        )
        scores = lake.table(layout.LINEAGE_CENTRALITY).write(
            networks.compute_lineage_pagerank(edges)
        )
        return Network(edges, scores)

    def build_spread() -> Network:
        edges = lake.table(layout.SPREAD_EDGES).write(
            networks.build_spread_edges(members)
        )
        scores = lake.table(layout.COUNTRY_CENTRALITY).write(
            networks.compute_country_pagerank(edges)
        )
        return Network(edges, scores)

    reassortment, spread, coverage = run_concurrently(
        lake.spark,
        build_reassortment,
        build_spread,
        lambda: collect_report_rows(_compute_coverage(lake, unique)),
    )
    edge_counts = {
        "reassortment_edges": reassortment.edges.count(),
        "spread_edges": spread.edges.count(),
    }
    _write_summary(lake, coverage, **edge_counts)
    return reassortment, spread


def report_lineage_coverage(lake: Lake, sequences: DataFrame) -> DataFrame:
    """Compute per-segment coverage of the stored lineages and write it to the graph summary."""
    coverage = checkpoint(_compute_coverage(lake, sequences))
    _write_summary(lake, collect_report_rows(coverage))
    return coverage


def place_records(
    lake: Lake,
    new: DataFrame,
    archive: DataFrame,
    search: SimilaritySearch = SimilaritySearch(),
) -> DataFrame:
    """Write the ``nearest`` archive sequence and its lineage, if any, for each new clean record.

    Archive lineages are built only if missing; existing ones are never modified. Duplicate new
    records are searched once. Records with an unknown segment are searched against all segments.
    """
    unique = representatives(archive, "segment", "seq")
    members = lake.table(layout.LINEAGE_MEMBERS).read_if_exists()
    if members is None:
        members = discover_lineages(lake, archive, search, unique)
    keyed_records = new.withColumn("question", concat_ws("_", "segment", "seq_hash"))
    unique_queries = _deduplicate_queries(keyed_records)
    segment = col("segment")
    search_segments = when(segment.isNull(), lit(list(ALL_SEGMENTS))).otherwise(
        array(segment)
    )
    queries = unique_queries.withColumn("segment", explode(search_segments))
    matches = search.closest(queries, get_labelled_representatives(unique, "seq")).drop(
        "segment"
    )
    matches = stage(
        matches.join(
            unique_queries.select(col("accession").alias("src"), "question"), "src"
        )
    )

    lineage_lookup = members.select(col("accession").alias("dst"), "lineage_id")
    matches = salted_join(
        matches, lineage_lookup, ["dst"], ["src"], "left"
    ).withColumnRenamed("dst", "nearest")
    placements = salted_join(
        keyed_records, matches, ["question"], ["accession"], "left"
    )
    status = (
        when(col("nearest").isNull(), "novel")
        .when(col("lineage_id").isNull(), "unlinked")
        .otherwise("placed")
    )
    columns = (
        "accession",
        "segment",
        "nearest",
        "similarity",
        "lineage_id",
        status.alias("status"),
    )
    return lake.table(layout.PLACEMENTS).write(placements.select(*columns))


def compare_candidate_centrality(
    lake: Lake, candidates: DataFrame, members: DataFrame, scores: DataFrame
) -> DataFrame:
    """Write the lineages of flagged strains and compare their centrality with the average.

    A ratio above 1 means that the model and the network identify the same strains.
    """
    pairs = networks.candidate_lineages(candidates, members, scores)
    return networks.candidate_centrality(
        lake.table(layout.CANDIDATE_LINEAGES).write(pairs), scores
    )


def check_stored_candidates(lake: Lake) -> None:
    """Report `compare_candidate_centrality` for the stored networks, if candidates are stored."""
    candidates = lake.table(layout.CANDIDATES).read_if_exists()
    if candidates is not None:
        members = lake.table(layout.LINEAGE_MEMBERS).read()
        scores = lake.table(layout.LINEAGE_CENTRALITY).read()
        comparison = compare_candidate_centrality(lake, candidates, members, scores)
        lake.write_report(
            "candidate_centrality", algorithms=collect_report_rows(comparison)
        )


def describe_lineage_sizes(
    lake: Lake, members: DataFrame, top_n: int = 12
) -> DataFrame:
    """Report the ``top_n`` largest lineages and return a histogram of all lineage sizes."""
    sizes = checkpoint(lineages.lineage_sizes(members))
    largest_lineages = sizes.orderBy(desc("size"), "lineage_id").limit(top_n)
    lake.write_report("lineage_sizes", largest=collect_report_rows(largest_lineages))
    return lineages.compute_size_histogram(sizes)


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Return one row per ``question`` key, with a short surrogate ID as its ``accession``.

    The search shuffles the ID with every band, so a full hash would cost more than the sequence.
    """
    unique_queries = compress_sequences(
        queries.select("question", "segment", "seq")
    ).distinct()
    surrogate_id = conv(monotonically_increasing_id(), 10, 36)
    return stage(
        decompress_sequences(unique_queries).withColumn("accession", surrogate_id)
    )


def _compute_coverage(lake: Lake, sequences: DataFrame) -> DataFrame:
    edges = lake.table(layout.SIMILARITY_EDGES)
    members = lake.table(layout.LINEAGE_MEMBERS)
    return lineages.coverage(
        get_labelled_representatives(sequences), edges.read(), members.read()
    )


def _write_summary(lake: Lake, segments: list[dict], **sizes: int) -> None:
    lake.write_report(
        "graph",
        similarity_edges=sum(segment["edges"] for segment in segments),
        lineages=sum(segment["lineages"] for segment in segments),
        **sizes,
        segments=segments,
    )
