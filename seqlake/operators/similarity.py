"""Find pairs of near-duplicate sequences by the Jaccard similarity of their k-mer sets.

Joining sequences to candidate pairs would shuffle two sequences per pair, and the number of pairs
is quadratic in the number of near-duplicates. The search therefore works on blocks of sequences:

1. Banded MinHash (LSH) puts similar sequences of a segment in the same bucket.
2. Sequences whose bucket leaders resolve to the same root form a cluster (the ``family`` column),
   which is split into a few blocks. A bucket's leader is its smallest accession hash.
3. Each block forms a tile, as do the members of two blocks that share a bucket.
4. A task encodes a tile's members once, compares them exactly and emits only the qualifying pairs.

A sequence is shuffled once per block of its cluster, so blocks grow with the cluster until they
fill a task's memory, and only then are more added. No bucket is truncated or sampled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    left,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    substr,
    xxhash64,
)

from seqlake.kernels import jaccard, kmers
from seqlake.operators.kmers import DEFAULT_K
from seqlake.operators.ranking import rank_top_n_per_group, limit_ordered
from seqlake.operators.skew import (
    salted_join,
    assign_shard,
    shard_count,
    with_group_aggregates,
    with_small_group_aggregates,
)
from seqlake.runtime import checkpoint

MAX_NEIGHBOURS = 20
MAX_EDGES_PER_SEGMENT = 3_000_000

# Sequences of the same segment from different clusters rarely exceed this similarity.
_UNRELATED_SIMILARITY = 0.45
_MAX_TASKS_PER_CORE = 64
_BLOCKS_PER_CLUSTER = 4
_HOPS_TO_ROOT = 2

_MEMBER_COLUMNS = ["accession", "segment"]
_PAIRS_SCHEMA = "src string, dst string, segment int, shared_kmers int, union_kmers int"


@dataclass(frozen=True)
class SimilaritySearch:
    """Similarity search over rows of ``accession``, ``segment`` and ``seq``. Reads ``seq`` twice.

    Every reported pair is verified exactly. A pair right at the ``threshold`` is missed with a
    probability of at most ``miss_rate``, and more similar pairs far less often. LSH bands are sized
    for segments of ``design_size`` sequences. They don't depend on the data, so whether a pair is
    found depends on that pair alone. Blocks have from ``block_size`` to ``max_block_size`` members
    and are compared in chunks of ``block_size``; neither setting affects the results.
    """

    k: int = DEFAULT_K
    threshold: float = 0.9
    miss_rate: float = 0.001
    block_size: int = 2000
    max_block_size: int = 16_000
    design_size: int = 1_000_000

    def pairs(self, sequences: DataFrame) -> DataFrame:
        """Return all similar pairs (``src`` < ``dst``) with their k-mer overlap and ``similarity``."""
        return _with_similarity(self._compare(sequences, None))

    def nearest(self, sequences: DataFrame, limit: int = MAX_NEIGHBOURS) -> DataFrame:
        """Return the ``limit`` nearest neighbours of each ``src`` among accessions sorting after it."""
        return _best(self._compare(sequences, limit), limit)

    def closest(self, queries: DataFrame, archive: DataFrame) -> DataFrame:
        """Return the best archive match ``dst`` for each query ``src`` that has one.

        A query may be listed under several segments. Neither input is compared with itself.
        """
        prefixed_accessions = (
            concat(lit(side), "accession").alias("accession") for side in "01"
        )
        tagged_queries, tagged_archive = (
            df.select(accession, "segment", "seq")
            for df, accession in zip((queries, archive), prefixed_accessions)
        )
        matches = _best(
            self._compare(tagged_queries.union(tagged_archive), 1, two_sided=True), 1
        )
        return matches.withColumns(
            {endpoint: substr(endpoint, lit(2)) for endpoint in ("src", "dst")}
        )

    def banding(self) -> tuple[int, int]:
        """Return rows per band and the permutation count. Longer bands reduce false positives."""
        unrelated_similarity = min(_UNRELATED_SIMILARITY, self.threshold**4)
        rows_per_band = math.ceil(
            math.log(self.design_size) / -math.log(unrelated_similarity)
        )
        band_miss_rate = max(1 - self.threshold**rows_per_band, self.miss_rate)
        num_bands = math.log(self.miss_rate) / math.log(band_miss_rate)
        return rows_per_band, math.ceil(num_bands / jaccard.BANDS_PER_PERMUTATION)

    def tiles(self, sequences: DataFrame, two_sided: bool = False) -> DataFrame:
        """Return the rows to shuffle: one per sequence and tile that it belongs to.

        The ``seq`` column is packed. In a two-sided search, both an accession's first digit and its
        block's parity identify its side.
        """
        sequences = sequences.select(*_MEMBER_COLUMNS, "seq")
        side = left("accession", lit(1)).cast("int") if two_sided else lit(0)
        blocks = self._blocks(self._buckets(sequences), side)
        packed = sequences.withColumn("seq", arrow_udf(kmers.pack, "string")("seq"))
        members = packed.join(
            _assign_tiles(blocks, two_sided).hint("shuffle_hash"), _MEMBER_COLUMNS
        )
        # Sorting by block keeps near-duplicates adjacent, which improves shuffle compression.
        members = members.sortWithinPartitions("block")
        return members.withColumn("other", explode("others")).select(
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            (col("block") > col("other")).alias("in_high"),
            *sequences.columns,
        )

    def _compare(
        self, sequences: DataFrame, limit: int | None, two_sided=False
    ) -> DataFrame:
        # Dense tiles compress best but take longest, so partitions must not be sized by bytes.
        num_cores = sequences.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(sequences.count() // self.block_size, num_cores),
            _MAX_TASKS_PER_CORE * num_cores,
        )
        tile_keys = ["low", "high", "segment"]
        settings = (self.k, self.threshold, self.block_size)

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _compare_tile(pa.concat_batches(list(batches)), *settings, limit)

        partitioned = self.tiles(sequences, two_sided).repartition(
            num_partitions, *tile_keys
        )
        return partitioned.groupBy(*tile_keys).applyInArrow(
            compare_batches, _PAIRS_SCHEMA
        )

    def _buckets(self, sequences: DataFrame) -> DataFrame:
        """Return one row per sequence and band, with its LSH ``bucket``."""
        settings = self.k, *self.banding()

        def hash_bands(batch: pa.Array) -> pa.Array:
            keys = np.vstack(
                [
                    jaccard.compute_band_keys(chunk, *settings)
                    for chunk in kmers.iter_slices(batch)
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )

        keys = arrow_udf(hash_bands, "array<bigint>")("seq").alias("keys")
        hashed = checkpoint(sequences.select("accession", "segment", keys))
        bands = hashed.select(
            "accession", "segment", posexplode("keys").alias("band", "key")
        )
        return bands.select(
            *_MEMBER_COLUMNS, xxhash64("segment", "band", "key").alias("bucket")
        )

    def _blocks(self, buckets: DataFrame, side: Column) -> DataFrame:
        """Return the ``block`` and shared ``buckets`` of each accession in a non-singleton bucket.

        Buckets with identical members are redundant, so they are deduplicated under one ID.
        """
        accession_hash = xxhash64("accession")
        size = count("*")
        aggregates = {
            "leader": F.min(accession_hash),
            "size": size,
            "members": bit_xor(accession_hash),
        }
        with_stats = with_small_group_aggregates(
            buckets, "bucket", ["accession"], **aggregates
        )
        bucket_id = xxhash64("segment", "leader", "members")
        members = checkpoint(
            with_stats.filter(col("size") > 1)
            .groupBy(*_MEMBER_COLUMNS)
            .agg(
                F.min("leader").alias("leader"), collect_set(bucket_id).alias("buckets")
            )
            .withColumn("side", side)
        )
        clustered = salted_join(
            members, _assign_clusters(members), ["leader", "side"], ["accession"]
        )
        min_blocks = least(
            shard_count("size", self.block_size), lit(_BLOCKS_PER_CLUSTER)
        )
        shard = assign_shard(
            "accession", greatest(min_blocks, shard_count("size", self.max_block_size))
        )
        block = shiftleft(xxhash64("family", shard), 1) + side
        return checkpoint(
            clustered.select(*_MEMBER_COLUMNS, "buckets", block.alias("block"))
        )


def prune_edges(
    edges: DataFrame,
    limit: int = MAX_NEIGHBOURS,
    segment_limit: int = MAX_EDGES_PER_SEGMENT,
) -> DataFrame:
    """Keep the ``limit`` most similar edges per source, then the top ``segment_limit`` per segment.

    ``position`` is an edge's rank within its segment and source.
    """
    distinct_edges = edges.select("src", "dst", "segment", "similarity").distinct()
    nearest = rank_top_n_per_group(
        distinct_edges, ["segment", "src"], limit, [desc("similarity"), "dst"]
    )
    return limit_ordered(
        nearest, segment_limit, [desc("similarity"), "src", "dst"], ["segment"]
    )


def _assign_clusters(members: DataFrame) -> DataFrame:
    """Map each ``leader`` and ``side`` to a cluster ID (``family``) and that cluster's ``size``.

    As near-duplicates accumulate, so do their local leaders, and a member would be replicated to a
    tile for each. These groups are therefore merged by following each leader to its own leader.
    """
    parents = members.groupBy(xxhash64("accession").alias("head")).agg(F.min("leader"))
    groups = members.groupBy("leader", "side").count().withColumn("head", col("leader"))
    for _ in range(_HOPS_TO_ROOT):
        with_parent = groups.join(parents.toDF("head", "superior"), "head").drop("head")
        groups = with_parent.withColumnRenamed("superior", "head")
    groups = checkpoint(groups.withColumn("family", xxhash64("head", "side")))
    with_sizes = with_group_aggregates(
        groups, "family", ["leader"], size=F.sum("count")
    )
    return with_sizes.select("leader", "side", "family", "size")


def _assign_tiles(blocks: DataFrame, two_sided: bool) -> DataFrame:
    """Return each sequence's ``block`` and the blocks it must be compared with (``others``).

    Most buckets fall within one block and add no comparisons. A cluster's remaining buckets mostly
    span the same blocks, so each distinct block list is joined to a member only once.
    """
    memberships = blocks.select(
        *_MEMBER_COLUMNS, "block", explode("buckets").alias("bucket")
    )
    bounds = {"low": F.min("block"), "high": F.max("block")}
    with_bounds = with_small_group_aggregates(
        memberships, "bucket", ["accession"], **bounds
    )
    memberships = checkpoint(
        with_bounds.filter(col("low") != col("high")).drop(*bounds)
    )
    bucket_blocks = sort_array(collect_set("block"))
    with_list_hash = with_group_aggregates(
        memberships, "bucket", ["accession"], company=xxhash64(bucket_blocks)
    )
    block_lists = (
        memberships.groupBy("bucket")
        .agg(bucket_blocks.alias("present"))
        .select("present")
        .distinct()
    )
    block_lists = block_lists.withColumn("company", xxhash64("present"))
    linked_blocks = salted_join(
        checkpoint(with_list_hash.drop("bucket").distinct()),
        block_lists,
        ["company"],
        ["accession"],
    )
    own_blocks = blocks.select(
        *_MEMBER_COLUMNS, "block", array("block").alias("present")
    )
    target_blocks = array_distinct(flatten(collect_list("present")))
    if two_sided:
        target_blocks = F.filter(
            target_blocks, lambda target: target.bitwiseXOR(col("block")) % 2 != 0
        )
    combined = linked_blocks.drop("company").unionByName(own_blocks)
    return combined.groupBy(*_MEMBER_COLUMNS, "block").agg(
        target_blocks.alias("others")
    )


def _best(pairs: DataFrame, limit: int) -> DataFrame:
    order_by = [(col("shared_kmers") / col("union_kmers")).desc(), "dst"]
    top_pairs = rank_top_n_per_group(pairs, ["src"], limit, order_by)
    return _with_similarity(top_pairs).select("src", "dst", "segment", "similarity")


def _compare_tile(
    tile: pa.RecordBatch, k: int, threshold: float, chunk_size: int, limit: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the qualifying pairs between a tile's two blocks, or within its single block.

    ``low_idx`` and ``high_idx`` are chunks of the blocks' row indices in the accession-sorted tile.
    """
    tile = tile.sort_by("accession")
    sequences = kmers.unpack(tile["seq"])
    in_high = np.asarray(tile["in_high"])
    consensus = jaccard.compute_consensus(sequences, k)

    def encode_chunks(
        indices: np.ndarray,
    ) -> list[tuple[np.ndarray, jaccard.ConsensusDiffs]]:
        chunks = (
            indices[start : start + chunk_size]
            for start in range(0, len(indices), chunk_size)
        )
        return [
            (chunk, jaccard.diff_from_consensus(sequences.take(chunk), k, consensus))
            for chunk in chunks
        ]

    low_chunks = encode_chunks(np.flatnonzero(~in_high))
    high_chunks = encode_chunks(np.flatnonzero(in_high))
    chunk_pairs = (
        product(low_chunks, high_chunks)
        if high_chunks
        else combinations_with_replacement(low_chunks, 2)
    )
    for (low_idx, low_diffs), (high_idx, high_diffs) in chunk_pairs:
        shared, union = jaccard.compute_overlap_sizes(low_diffs, high_diffs)
        similarity = shared / np.maximum(union, 1)
        similarity[similarity < threshold] = 0
        keep_mask = jaccard.mask_top_k_per_row(
            similarity * (low_idx[:, None] < high_idx), limit
        )
        if high_chunks:
            keep_mask |= jaccard.mask_top_k_per_row(
                (similarity * (low_idx[:, None] > high_idx)).T, limit
            ).T
        row_idx, col_idx = np.nonzero(keep_mask)
        yield pa.record_batch(
            {
                "src": tile["accession"].take(
                    np.minimum(low_idx[row_idx], high_idx[col_idx])
                ),
                "dst": tile["accession"].take(
                    np.maximum(low_idx[row_idx], high_idx[col_idx])
                ),
                "segment": tile["segment"].take(row_idx),
                "shared_kmers": shared[row_idx, col_idx],
                "union_kmers": union[row_idx, col_idx],
            }
        )


def _with_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "similarity", F.round(col("shared_kmers") / col("union_kmers"), 4)
    )
