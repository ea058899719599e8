"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pigeonring filtering.

The bits form a ring of ``max_distance + 1`` segments. Any two fingerprints within ``max_distance``
have a starting segment from which every chain of consecutive segments differs in at most its
proportional share of ``max_distance`` bits (Qin and Xiao, 2018). A chain of length one must match
exactly, so that segment is the bucket key. Longer chains prune the bucket's candidate pairs before
the full Hamming distance check.

Oversized buckets are neither truncated nor compared exhaustively. The bits that still vary within
such a bucket form a new ring, which splits it in the same way without losing matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    concat,
    count,
    floor,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from seqlake.kernels.graphs import label_connected_components
from seqlake.llm import arrays, frames
from seqlake.llm.frames import ROW_KEY, materialize
from seqlake.operators.ranking import rank_top_n_per_group
from seqlake.operators.skew import salted_join

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_ROW_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class SimHashDedup:
    """Links documents whose fingerprints differ in at most ``max_distance`` of 64 bits.

    ``bucket_size`` affects only performance: larger buckets are split again.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 16:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 15 bits"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

        Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle
        is treated as one shingle. Null and blank texts have fingerprint zero and are matched like
        any other. Duplicate rows are preserved. ``component_id`` is the smallest non-null id in
        the connected component, or null if it has none. Other columns are ignored.
        """
        columns = "doc_id", "fingerprint", col("smallest.doc_id").alias("component_id")
        return self._members(docs).select(*columns)

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one unchanged row per component, choosing the smallest id."""
        canonical = self._classes(self._fingerprints(docs)).filter(
            col("first") == col("smallest")
        )
        canonical_keys = materialize(canonical.select("first.*").select(*ROW_KEY))
        distinct_rows = rank_top_n_per_group(
            frames.with_row_key(docs), ROW_KEY, 1, ROW_KEY
        )
        return distinct_rows.join(canonical_keys, ROW_KEY, "left_semi").select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Link distinct ``fingerprint`` values into the same components as all matching pairs."""
        root_bucket = lit(0).alias("bucket"), self._ring(lit(-1).cast("long")).alias(
            "split"
        )
        rows = fingerprints.select("fingerprint", *root_bucket)
        leaf_buckets = []
        # Above this size, a bucket's distinct members differ in enough bits to fill every segment.
        max_bucket_size = max(self.bucket_size, 1 << self.max_distance)
        varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        while True:
            rows = self._split(rows)
            sizes = rows.groupBy("bucket").agg(
                count("*").alias("size"), varying.alias("varying")
            )
            oversized = sizes.filter(col("size") > max_bucket_size)
            oversized = materialize(
                oversized.select("bucket", self._ring("varying").alias("split"))
            )
            if oversized.isEmpty():
                break
            joined = frames.broadcast_or_salted_join(
                rows, oversized, ["bucket"], ["fingerprint"], "left"
            )
            leaf_buckets.append(joined.filter(col("split").isNull()).drop("split"))
            rows = materialize(joined.filter(col("split").isNotNull()))
        buckets = reduce(DataFrame.unionByName, leaf_buckets, rows)
        partitioned = buckets.repartition("bucket").sortWithinPartitions("bucket")
        return partitioned.mapInArrow(self._link_buckets, "src long, dst long")

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(*frames.row_key(), "doc_id", "text")
        fingerprinted = frames.annotate(
            texts, self._fingerprint_texts, "fingerprint long", "text"
        )
        return materialize(fingerprinted.drop("text"))

    def _classes(self, fingerprints: DataFrame) -> DataFrame:
        """Return each fingerprint's ``first`` document and the ``smallest`` in its component."""
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        vertices = distinct.withColumnRenamed("fingerprint", "id")
        components = frames.with_component_minimum(
            vertices, self.links(distinct), "first"
        )
        return components.withColumnRenamed("id", "fingerprint")

    def _members(self, docs: DataFrame) -> DataFrame:
        fingerprints = self._fingerprints(docs)
        return salted_join(
            fingerprints, self._classes(fingerprints), ["fingerprint"], ["key_hash"]
        )

    def _ring(self, bits: Column | str) -> Column:
        """Split the set bits evenly into consecutive segments and return a bitmask for each."""
        n_segments = self.max_distance + 1
        single_bits = lit((np.int64(1) << np.arange(64)).tolist())
        bits = col(bits) if isinstance(bits, str) else bits
        set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)
        bounds = [
            floor(size(set_bits) * i / n_segments).cast("int")
            for i in range(n_segments + 1)
        ]
        parts = (
            F.slice(set_bits, start + 1, end - start)
            for start, end in zip(bounds, bounds[1:])
        )
        zero = lit(0).cast("long")
        return array(
            *(F.reduce(part, zero, lambda mask, bit: mask + bit) for part in parts)
        )

    def _split(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one sub-bucket per segment, rotating the ring to start there."""
        segments = rows.select("*", posexplode("split").alias("start", "mask"))
        segment_bits = col("fingerprint").bitwiseAND(col("mask"))
        ring = F.slice(
            concat("split", "split"), col("start") + 1, self.max_distance + 1
        )
        bucket = xxhash64("bucket", "start", segment_bits).alias("bucket")
        return segments.select(bucket, "fingerprint", ring.alias("ring"))

    def _link_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare within buckets, emitting at most one edge per member rather than per match."""
        for batch in arrays.rebatch_by_key(batches, "bucket", _ROW_BATCH_SIZE):
            fingerprints = batch["fingerprint"].to_numpy()
            rings = arrays.matrix(batch["ring"])
            offsets = arrays.find_run_offsets(batch["bucket"].to_numpy())
            bucket_end = np.repeat(offsets[1:], np.diff(offsets))
            left = np.arange(len(batch))
            gap = 1
            pairs = [np.empty((2, 0), int)]
            while len(left := left[left + gap < bucket_end[left]]):
                diff_bits = (fingerprints[left] ^ fingerprints[left + gap]).view(
                    np.uint64
                )
                viable = filter_viable_chains(
                    diff_bits, rings[left].view(np.uint64), self.max_distance
                )
                matches = left[
                    viable[np.bitwise_count(diff_bits[viable]) <= self.max_distance]
                ]
                pairs.append(np.stack([matches, matches + gap]))
                gap += 1
            root = label_connected_components(
                len(batch), *np.concatenate(pairs, axis=1)
            )
            non_root = root != np.arange(len(batch))
            yield pa.record_batch(
                {"src": fingerprints[non_root], "dst": fingerprints[root[non_root]]}
            )

    def _fingerprint_texts(self, texts: pa.Array) -> list[np.ndarray]:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [np.frombuffer(b"".join(map(self._fingerprint, raw)), "<i8")]

    def _fingerprint(self, text: bytes) -> bytes:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()


def filter_viable_chains(
    diff_bits: np.ndarray, rings: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of candidate pairs whose chains all stay within their distance bounds.

    Chains start at the first segment, which is assumed to match exactly.
    """
    n_segments = rings.shape[1]
    viable = np.arange(len(diff_bits))
    distances = np.zeros(len(diff_bits), np.uint8)
    for length in range(2, n_segments):
        distances = distances + np.bitwise_count(
            diff_bits[viable] & rings[viable, length - 1]
        )
        within_bound = distances <= length * max_distance // n_segments
        viable = viable[within_bound]
        distances = distances[within_bound]
    return viable
