"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector keeps a short list of its nearest known neighbours. In each iteration (sweep),
a vector's neighbours and reverse neighbours are compared pairwise to update their lists. Blocks of
vectors with similar random projections initialize the lists and add candidates in every iteration.
A link is a pair that meets the similarity threshold. A list filled with links is saturated and
doubles in size. The search runs until the links converge and an audit against brute-force search
reaches the target recall.

A vector that saturates the maximum list size is *dense*. Dense vectors and their linked neighbours
are merged into a region, whose internal links are counted exactly but never stored. This frees its
members' lists for cross-region links, so no link is dropped because a list is full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    floor,
    forall,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from seqlake.llm import arrays
from seqlake.llm.frames import bounded_sample, materialize, with_component_minimum
from seqlake.llm.vectors import count_links_within_regions, normalize_rows
from seqlake.operators.graph.components import connected_components
from seqlake.operators.ranking import rank_top_n_per_group
from seqlake.operators.skew import salted_join

_EDGE_SCHEMA = "src long, dst long, cosine double, fresh boolean"
_MEMBER_COLUMNS = ["pivot", "id", "region", "fresh", "bar", "vector"]
_ROW_BATCH_SIZE = 4096
_AUDIT_BATCH_SIZE = 512
_SIGNATURE_BITS = 64


class RecallTooLowError(RuntimeError):
    """Raised when the audited recall is still below the minimum after the last iteration."""


@dataclass(frozen=True)
class NeighbourGraph:
    """Distinct vectors with their ``region``, the cross-region ``links`` and the audited recall."""

    nodes: DataFrame
    links: DataFrame
    recall: float
    sweeps: int


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with a cosine similarity of at least ``threshold``, with no false positives.

    Neighbour lists start with ``neighbours`` entries and double up to ``doublings`` times. Each
    iteration samples ``neighbours`` edges per vector in each direction and adds candidates from
    ``trees`` random-projection orderings, split into blocks of ``block_rows``. The search has
    converged when at most ``settled_share`` of the links are new. The audit compares
    ``audit_queries`` vectors with all others and must reach ``min_recall`` within ``max_sweeps``.
    """

    threshold: float = 0.9
    neighbours: int = 8
    doublings: int = 3
    trees: int = 4
    block_rows: int = 512
    settled_share: float = 0.001
    audit_queries: int = 4096
    min_recall: float = 0.95
    max_sweeps: int = 40
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or min(self.neighbours, self.trees, self.max_sweeps) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1); lists, trees and sweeps positive"
            )

    def groups(self, df: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` per row.

        An ``embedding`` that is null, empty or zero, or has a null or non-finite element, has no
        links. Vectors of different dimensions are never linked. Identical vectors and duplicate
        rows link to each other, and each gets an output row. Null IDs are ignored when choosing a
        component's minimum ID. Empty input gives empty output. Other columns are ignored.
        """
        df = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
        is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
        is_valid = (is_finite & exists("vector", lambda x: x != 0)).eqNullSafe(True)
        valid_df = df.filter(is_valid)
        invalid_df = df.filter(~is_valid)
        distinct = valid_df.groupBy("vector").agg(
            count("*").alias("copies"), F.min("vec_id").alias("first")
        )
        graph = self.search(
            materialize(distinct.withColumn("id", monotonically_increasing_id()))
        )

        joined = salted_join(valid_df, self._summary(graph), ["vector"], ["vec_id"])
        result = joined.select(
            "vec_id", "n_links", col("smallest").alias("component_id")
        ).union(invalid_df.select("vec_id", lit(0), "vec_id"))
        is_canonical = col("vec_id").eqNullSafe(col("component_id"))
        return result.withColumns(
            {"kept": is_canonical, "audit_recall": lit(graph.recall)}
        )

    def search(self, nodes: DataFrame) -> NeighbourGraph:
        """Build the graph from materialized, distinct, valid ``vector`` values keyed by ``id``."""
        nodes = nodes.withColumns({"region": col("id"), "dense": lit(False)})
        vector_dim = F.size("vector")
        dims = [
            row[0]
            for row in nodes.groupBy(vector_dim).count().filter("count > 1").collect()
        ]
        empty_links = nodes.select(
            col("id").alias("src"), col("id").alias("dst")
        ).limit(0)
        graphs = [
            NeighbourGraph(nodes.filter(~vector_dim.isin(dims)), empty_links, 1.0, 0)
        ]
        graphs += [self._descend(nodes.filter(vector_dim == dim)) for dim in dims]
        return NeighbourGraph(
            reduce(DataFrame.unionByName, (graph.nodes for graph in graphs)),
            reduce(DataFrame.unionByName, (graph.links for graph in graphs)),
            min(graph.recall for graph in graphs),
            max(graph.sweeps for graph in graphs),
        )

    def _descend(self, nodes: DataFrame) -> NeighbourGraph:
        ground_truth = materialize(self._true_links(nodes))
        initial_nodes = nodes.withColumn("bar", lit(None).cast("double"))
        edges = materialize(self._best(self._compare(self._blocks(initial_nodes, 0))))
        for iteration in range(self.max_sweeps + 1):
            links = edges.filter(col("cosine") >= self.threshold)
            if not (dense_links := self._spilled(nodes, links)).isEmpty():
                nodes = materialize(self._regrouped(nodes, dense_links))
                edges = materialize(
                    self._best(_filter_cross_region_edges(edges, nodes))
                )
                links = edges.filter(col("cosine") >= self.threshold)
            num_new, total = links.agg(count_if("fresh"), count("*")).first()
            if (
                iteration == self.max_sweeps
                or iteration
                and num_new <= self.settled_share * total
            ):
                endpoints = least("src", "dst").alias("src"), greatest(
                    "src", "dst"
                ).alias("dst")
                pairs = materialize(links.select(*endpoints).distinct())
                recall = _compute_recall(ground_truth.select(*endpoints), pairs, nodes)
                if recall >= self.min_recall:
                    return NeighbourGraph(nodes, pairs, recall, iteration)
            if iteration < self.max_sweeps:
                edges = materialize(self._sweep(nodes, edges, iteration + 1))
        raise RecallTooLowError(
            f"recall is {recall:.3f} after {self.max_sweeps} sweeps"
        )

    def _sweep(self, nodes: DataFrame, edges: DataFrame, iteration: int) -> DataFrame:
        """Run one NN-descent iteration and return the updated neighbour lists.

        ``bar`` is a vector's similarity cutoff: the lowest cosine in its list, if the list is full.
        """
        cutoffs = edges.filter("is_last").select(
            col("src").alias("id"), col("cosine").alias("bar")
        )
        with_cutoffs = nodes.join(cutoffs, "id", "left")
        members = self._neighbourhoods(with_cutoffs, edges, iteration).union(
            self._blocks(with_cutoffs, iteration)
        )
        existing_edges = edges.select("src", "dst", "cosine", lit(False))
        return self._best(self._compare(members).union(existing_edges))

    def _neighbourhoods(
        self, nodes: DataFrame, edges: DataFrame, iteration: int
    ) -> DataFrame:
        """Group each ``pivot`` with a bounded sample of its forward and reverse neighbours.

        New edges are sampled first.
        """
        order = [desc("fresh"), xxhash64("src", "dst", lit(self.seed + iteration))]
        sample = edges.select("src", "dst", "fresh")
        for endpoint in ("src", "dst"):
            sample = rank_top_n_per_group(
                sample, [endpoint], self.neighbours, order
            ).drop("position")
        self_loops = nodes.select("id", "id", lit(False))
        adjacency = sample.union(sample.select("dst", "src", "fresh")).union(self_loops)
        members = (
            adjacency.toDF("pivot", "id", "fresh")
            .join(nodes, "id")
            .select(*_MEMBER_COLUMNS)
        )
        return members.repartition("pivot").sortWithinPartitions("pivot")

    def _blocks(self, nodes: DataFrame, iteration: int) -> DataFrame:
        """Sort vectors by random-projection signature and split them into blocks by ``pivot``."""

        def compute_signatures(vectors: pa.Array) -> pa.Array:
            normalized = normalize_rows(vectors)
            shape = normalized.shape[1], self.trees * _SIGNATURE_BITS
            hyperplanes = np.random.default_rng([self.seed, iteration]).standard_normal(
                shape
            )
            packed_signs = (
                np.packbits(normalized @ hyperplanes > 0).view(">i8").astype(np.int64)
            )
            return arrays.lists(
                np.arange(len(normalized) + 1) * self.trees, packed_signs
            )

        signatures = posexplode(arrow_udf(compute_signatures, "array<long>")("vector"))
        order = "tree", "signature", xxhash64("id", "tree", lit(iteration))
        ordered = nodes.select("*", signatures.alias("tree", "signature")).orderBy(
            *order
        )
        pivot = floor(monotonically_increasing_id() / self.block_rows)
        return ordered.withColumns({"pivot": pivot, "fresh": lit(True)}).select(
            *_MEMBER_COLUMNS
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        return members.mapInArrow(self._propose, _EDGE_SCHEMA)

    def _propose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each pivot's members pairwise and yield only edges that could enter a list."""
        for batch in arrays.rebatch_by_key(batches, "pivot", _ROW_BATCH_SIZE):
            ids, region, is_new = (
                np.asarray(batch[name]) for name in ("id", "region", "fresh")
            )
            cutoffs = np.minimum(batch["bar"].fill_null(-2.0), self.threshold)
            normalized = normalize_rows(batch["vector"])
            offsets = arrays.find_run_offsets(batch["pivot"].to_numpy())
            sizes, candidates = np.diff(offsets), []
            for size in np.unique(sizes):
                member_idx = offsets[:-1][sizes == size, None] + np.arange(size)
                left = member_idx[:, :, None]
                right = member_idx[:, None, :]
                cosines = normalized[member_idx] @ normalized[member_idx].swapaxes(1, 2)
                cosines[
                    (region[left] == region[right]) | ~(is_new[left] | is_new[right])
                ] = -np.inf
                ranked = np.sort(cosines, axis=2)
                short_cutoff, long_cutoff = (
                    ranked[..., -min(size, k)] for k in self._list_lengths
                )
                min_cosine = np.maximum(
                    np.minimum(short_cutoff, np.maximum(long_cutoff, self.threshold)),
                    cutoffs[member_idx],
                )
                group, row, column = np.nonzero(cosines >= min_cosine[..., None])
                candidates.append(
                    (
                        member_idx[group, row],
                        member_idx[group, column],
                        cosines[group, row, column],
                    )
                )
            src, dst, cosine = map(np.concatenate, zip(*candidates))
            columns = [ids[src], ids[dst], cosine, np.ones(len(src), bool)]
            yield pa.record_batch(columns, ["src", "dst", "cosine", "fresh"])

    @property
    def _list_lengths(self) -> tuple[int, int]:
        return self.neighbours, self.neighbours << self.doublings

    def _best(self, edges: DataFrame) -> DataFrame:
        """Keep each vector's top-k edges, doubling k up to its limit while links fill the list."""
        merged = edges.repartition("src").groupBy("src", "dst")
        merged = merged.agg(
            F.max("cosine").alias("cosine"), bool_and("fresh").alias("fresh")
        )
        by_cosine = Window.partitionBy("src").orderBy(desc("cosine"), "dst")
        full_frame = by_cosine.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        num_links = count_if(col("cosine") >= self.threshold).over(full_frame)
        ranked = merged.withColumns(
            {"rank": row_number().over(by_cosine), "links": num_links}
        )
        *smaller_sizes, max_size = (
            self.neighbours << i for i in range(self.doublings + 1)
        )
        unsaturated = (when(col("links") < size, size) for size in smaller_sizes)
        k = coalesce(*unsaturated, lit(max_size))
        top_k = ranked.filter(col("rank") <= k).withColumn("is_last", col("rank") == k)
        return top_k.drop("rank", "links")

    def _spilled(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        """Return the links whose ``src`` is already dense or has a saturated neighbour list."""
        dense_ids = (
            links.filter("is_last")
            .select("src")
            .union(nodes.filter("dense").select("id"))
        )
        symmetric_links = links.select("src", "dst").union(links.select("dst", "src"))
        return symmetric_links.join(dense_ids, "src", "left_semi")

    def _regrouped(self, nodes: DataFrame, dense_links: DataFrame) -> DataFrame:
        regions = connected_components(
            dense_links.union(_get_region_edges(nodes))
        ).drop("members")
        dense_ids = dense_links.groupBy(col("src").alias("id")).agg(
            lit(True).alias("spills")
        )
        updates = {
            "region": coalesce("component", "id"),
            "dense": coalesce("spills", "dense"),
        }
        joined = nodes.join(regions.join(dense_ids, "id", "left"), "id", "left")
        return joined.withColumns(updates).select(*nodes.columns)

    def _true_links(self, nodes: DataFrame) -> DataFrame:
        """Find one random ground-truth link per sampled vector, if any, by batched brute force."""
        hashed = nodes.select(
            "id", "vector", xxhash64("vector", lit(self.seed)).alias("draw")
        )
        queries = bounded_sample(hashed, self.audit_queries, col("draw")).toArrow()
        sample_links = partial(
            self._pick_partners, queries=pa.concat_batches(queries.to_batches())
        )
        candidates = hashed.mapInArrow(sample_links, "src long, dst long, luck long")
        return candidates.groupBy("src").agg(max_by("dst", "luck").alias("dst"))

    def _pick_partners(
        self, batches: Iterator[pa.RecordBatch], queries: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        query_ids = queries["id"].to_numpy()
        query_hashes = queries["draw"].to_numpy()
        query_vectors = normalize_rows(queries["vector"])
        for batch in arrays.rebatch_by_key(batches, "id", _AUDIT_BATCH_SIZE):
            ids = batch["id"].to_numpy()
            hashes = batch["draw"].to_numpy()
            query_idx, match_idx = np.nonzero(
                query_vectors @ normalize_rows(batch["vector"]).T >= self.threshold
            )
            priority = (
                query_hashes[query_idx] ^ hashes[match_idx]
            ) * arrays.HASH_MULTIPLIER.astype(np.int64)
            order = np.lexsort((priority, query_idx))
            order = order[query_ids[query_idx[order]] != ids[match_idx[order]]]
            best = order[arrays.find_run_offsets(query_idx[order])[1:] - 1]
            columns = [query_ids[query_idx[best]], ids[match_idx[best]], priority[best]]
            yield pa.record_batch(columns, ["src", "dst", "luck"])

    def _summary(self, graph: NeighbourGraph) -> DataFrame:
        """Return ``n_links`` and the component's ``smallest`` ID for each distinct ``vector``."""
        nodes = graph.nodes
        region_edges = _get_region_edges(graph.nodes)
        symmetric_links = graph.links.union(graph.links.select("dst", "src")).toDF(
            "id", "partner"
        )
        copies = nodes.select(col("id").alias("partner"), col("copies").alias("links"))
        partial_counts = symmetric_links.join(copies, "partner").select("id", "links")
        if not region_edges.isEmpty():
            member_ids = region_edges.select("id").union(
                region_edges.select("region").distinct()
            )
            members = materialize(nodes.join(member_ids, "id", "left_semi"))
            partial_counts = partial_counts.union(
                count_links_within_regions(members, self.threshold, 4 * self.block_rows)
            )
        counts = partial_counts.groupBy("id").agg(F.sum("links").alias("links"))
        min_vec_ids = nodes.select("id", "first")
        components = with_component_minimum(
            min_vec_ids, graph.links.union(region_edges), "first"
        )
        n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
        summary = nodes.join(components.select("id", "smallest"), "id").join(
            counts, "id", "left"
        )
        return summary.select("vector", n_links, "smallest")


def _get_region_edges(nodes: DataFrame) -> DataFrame:
    return nodes.filter(col("id") != col("region")).select("id", "region")


def _filter_cross_region_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("src", "dst"):
        joined = joined.join(
            nodes.select("id", "region").toDF(endpoint, f"{endpoint}_region"), endpoint
        )
    return joined.filter(col("src_region") != col("dst_region")).select(*edges.columns)


def _compute_recall(
    ground_truth: DataFrame, links: DataFrame, nodes: DataFrame
) -> float:
    """Return the fraction of true links in ``links`` or within a region, or 1 if there are none."""
    if not (total := ground_truth.count()):
        return 1.0
    unmatched = ground_truth.join(links, ["src", "dst"], "left_anti")
    return 1 - _filter_cross_region_edges(unmatched, nodes).count() / total
