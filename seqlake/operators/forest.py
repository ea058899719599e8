"""A random forest over the sparse TF-IDF vectors of sequences.

MLlib's trees store one value per row and feature, or 256 KB per sequence for 8-mers. Here each
level of all trees takes one scan of the sequences: tasks build class histograms for nonzero
features only, and Spark groups them by node to choose the splits. No vector is stored or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from seqlake.kernels import kmers
from seqlake.kernels import trees as kernel
from seqlake.operators.features import Vocabulary
from seqlake.runtime import create_broadcast_df, stage

TREES = 60
MAX_DEPTH = 12
MAX_BINS = 32

_SPLIT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "candidate": pa.int64(),
        "bin": pa.int64(),
        "above": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest over a vocabulary's features; ``sizes`` holds each node's class counts."""

    vocabulary: Vocabulary
    nodes: kernel.Nodes
    sizes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vocabulary: Vocabulary, classes: int, seed: int
    ) -> Forest:
        """Train a forest to predict ``label``, a class index, from ``seq``.

        Each tree draws its own bootstrap sample keyed by ``accession``, and each node considers
        sqrt(num_features) random features. The result is independent of partitioning.
        """
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        row_seed = xxhash64(lit(seed), "accession").alias("lot")
        repartitioned = df.select(
            row_seed, col("label").cast("int"), "seq"
        ).repartition(num_partitions)
        df = stage(repartitioned.withColumn("norm", vocabulary.norm()))
        class_counts = _count_root_classes(df, classes)
        scales = _compute_bin_scales(df, vocabulary)
        nodes = kernel.Nodes(
            np.zeros(TREES, np.int64), np.full(TREES, np.inf), np.arange(TREES)
        )
        forest = cls(vocabulary, nodes, class_counts)
        rng = np.random.default_rng(seed)
        level_start = 0
        for _ in range(MAX_DEPTH):
            impure_leaves = level_start + np.flatnonzero(
                np.count_nonzero(forest.sizes[level_start:], axis=1) > 1
            )
            if not len(impure_leaves):
                break
            level_start = len(forest.sizes)
            forest = forest._split(df, impure_leaves, scales, rng)
        return forest

    @classmethod
    def load(cls, path: str, vocabulary: Vocabulary) -> Forest:
        table = vocabulary.spark.read.parquet(path).toArrow().sort_by("node")
        nodes = kernel.Nodes(*(table[name].to_numpy() for name in kernel.Nodes._fields))
        class_counts = table["sizes"].combine_chunks().flatten().to_numpy()
        return cls(vocabulary, nodes, class_counts.reshape(len(table), -1))

    def save(self, path: str) -> None:
        columns = {
            "node": np.arange(len(self.sizes)),
            "sizes": _to_list_array(self.sizes),
        }
        table = pa.table(columns | self.nodes._asdict())
        create_broadcast_df(self.vocabulary.spark, table).write.parquet(path)

    @property
    def numFeatures(self) -> int:
        """The number of features, named to match the MLlib model API."""
        return len(self.vocabulary)

    def probabilities(self, seq: Column | str = "seq") -> Column:
        """Return class probabilities, averaged over the leaves that the sequence reaches."""
        model_broadcast = self._shared
        index_kmers = self.vocabulary.indexer()
        count_kmers = self.vocabulary.counter()

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            nodes, class_probs, idf = model_broadcast.value
            row_batch = kernel.RowBatch(idf, np.arange(len(idf)))
            for batch in batches:
                votes = []
                for chunk in _split_batch(pa.record_batch({"seq": batch})):
                    _, norms = count_kmers(chunk["seq"])
                    row_batch.load(*index_kmers(chunk["seq"]), norms)
                    votes.append(
                        class_probs[row_batch.descend(nodes, TREES)].sum(axis=1)
                    )
                votes = np.vstack(votes)
                yield _to_list_array(votes / votes.sum(axis=1, keepdims=True))

        return arrow_udf(predict_probabilities, "array<double>")(seq)

    @cached_property
    def _shared(self) -> Broadcast:
        class_probs = self.sizes / np.maximum(self.sizes.sum(axis=1, keepdims=True), 1)
        sc = self.vocabulary.spark.sparkContext
        return sc.broadcast((self.nodes, class_probs, self.vocabulary.idf))

    def _split(
        self,
        df: DataFrame,
        leaves: np.ndarray,
        scales: np.ndarray,
        rng: np.random.Generator,
    ) -> Forest:
        """Grow one level. A leaf's candidates are a random window of a new feature permutation."""
        num_features = self.numFeatures
        classes = self.sizes.shape[1]
        permutation = rng.permutation(num_features)
        window_starts = np.full(len(self.sizes), -1)
        window_starts[leaves] = rng.integers(num_features, size=len(leaves))
        level_state = (
            self.nodes,
            self.sizes,
            scales,
            permutation,
            window_starts,
            self.vocabulary.idf,
        )
        level_broadcast = df.sparkSession.sparkContext.broadcast(level_state)
        shape = math.ceil(math.sqrt(num_features)), MAX_BINS, classes
        splits_df = _find_best_splits(
            _build_histograms(df, self.vocabulary, level_broadcast, shape),
            level_broadcast,
            shape,
        )
        splits = splits_df.toArrow().sort_by("node")
        level_broadcast.unpersist()

        parents, candidates, bins = (
            splits[name].to_numpy() for name in _SPLIT_SCHEMA.names[:3]
        )
        nodes = self.nodes.with_leaves(2 * len(parents))
        nodes.feature[parents] = np.argsort(permutation)[
            (window_starts[parents] + candidates) % num_features
        ]
        nodes.threshold[parents] = bins / scales[nodes.feature[parents]]
        nodes.child[parents] = len(self.sizes) + 2 * np.arange(len(parents))
        right_counts = (
            splits["above"].combine_chunks().flatten().to_numpy().reshape(-1, classes)
        )
        child_counts = np.hstack(
            [self.sizes[parents] - right_counts, right_counts]
        ).reshape(-1, classes)
        return Forest(self.vocabulary, nodes, np.vstack([self.sizes, child_counts]))


def _count_root_classes(df: DataFrame, classes: int) -> np.ndarray:
    """Count the rows of each class in each tree's bootstrap sample."""

    def count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_counts = np.zeros((classes, TREES), np.int64)
        for batch in batches:
            sample_weights = kernel.bootstrap_counts(batch["lot"].to_numpy(), TREES)
            np.add.at(class_counts, batch["label"].to_numpy(), sample_weights)
        yield pa.record_batch(
            {"cell": np.arange(class_counts.size), "size": class_counts.T.ravel()}
        )

    partial_counts = df.select("lot", "label").mapInArrow(
        count_samples, "cell bigint, size bigint"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["size"].to_numpy().reshape(TREES, classes)


def _compute_bin_scales(df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute a scale per feature such that ``ceil(value * scale)`` is the value's bin.

    Bin 0 is reserved for rows without the feature. As in quantile binning, the remaining rows get
    bins in proportion to their count. Scales are powers of two, so bins and thresholds agree exactly.
    """
    compute_weights = vocabulary.weigher()
    num_features = len(vocabulary)

    def find_max_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_weights = np.zeros(num_features)
        for chunk in (
            chunk for batch in batches for chunk in kmers.iter_slices(batch["seq"])
        ):
            matrix, weights = compute_weights(chunk)
            np.maximum.at(max_weights, matrix.columns, weights)
        yield pa.record_batch({"feature": np.arange(num_features), "top": max_weights})

    partial_maxima = df.select("seq").mapInArrow(
        find_max_weights, "feature bigint, top double"
    )
    maxima = (
        partial_maxima.groupBy("feature")
        .agg(F.max("top").alias("top"))
        .toArrow()
        .sort_by("feature")
    )
    max_weights = maxima["top"].to_numpy()
    num_bins = np.clip(
        np.ceil(MAX_BINS * vocabulary.df / max(df.count(), 1)), 1, MAX_BINS - 1
    )
    return np.ldexp(
        0.5,
        np.frexp(np.nextafter(num_bins / np.where(max_weights > 0, max_weights, 1), 0))[
            1
        ],
    )


def _build_histograms(
    df: DataFrame,
    vocabulary: Vocabulary,
    level_broadcast: Broadcast,
    shape: tuple[int, int, int],
) -> DataFrame:
    """Build sparse histograms per task and ``node``.

    ``cells`` holds flattened (candidate, bin, class) indices and ``counts`` their nonzero counts.
    """
    index_kmers, (num_candidates, _, classes) = vocabulary.indexer(), shape

    def iter_cell_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        nodes, _, scales, permutation, window_starts, idf = level_broadcast.value
        row_batch = kernel.RowBatch(idf, permutation, num_candidates)
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            row_batch.load(*index_kmers(chunk["seq"]), chunk["norm"].to_numpy())
            leaves = row_batch.descend(nodes, TREES)
            sample_weights = kernel.bootstrap_counts(chunk["lot"].to_numpy(), TREES) * (
                window_starts[leaves] >= 0
            )
            row, tree = np.nonzero(sample_weights)
            leaf = leaves[row, tree]
            cell_offset = leaf * math.prod(shape) + chunk["label"].to_numpy()[row]
            sample_index, candidate, feature, value = row_batch.within(
                row, window_starts[leaf]
            )
            bins = np.ceil(value * scales[feature]).astype(np.int64)
            cells = cell_offset[sample_index] + (candidate * MAX_BINS + bins) * classes
            yield np.repeat(cells, sample_weights[row, tree][sample_index])

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in kernel.iter_key_counts(iter_cell_keys(batches)):
            node, cells = np.divmod(keys, math.prod(shape))
            offsets = np.flatnonzero(np.diff(node, prepend=-1, append=-1))
            yield pa.record_batch(
                {
                    "node": node[offsets[:-1]],
                    "cells": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
                    "counts": pa.ListArray.from_arrays(
                        offsets, pa.array(counts, pa.int32())
                    ),
                }
            )

    return df.mapInArrow(
        count_cells, "node bigint, cells array<int>, counts array<int>"
    )


def _find_best_splits(
    histograms: DataFrame, level_broadcast: Broadcast, shape: tuple[int, int, int]
) -> DataFrame:
    def find_node_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram, (_, class_counts, *_) = (
            np.zeros(shape, np.int64),
            level_broadcast.value,
        )
        for batch in batches:
            node = batch["node"][0].as_py()
            cells, counts = (
                batch[name].flatten().to_numpy() for name in ("cells", "counts")
            )
            np.add.at(histogram.reshape(-1), cells, counts.astype(np.int64))
        split = kernel.find_best_split(histogram, class_counts[node])
        split_rows = [dict(zip(_SPLIT_SCHEMA.names, (node, *split)))] if split else []
        yield pa.RecordBatch.from_pylist(split_rows, _SPLIT_SCHEMA)

    schema = "node bigint, candidate bigint, bin bigint, above array<bigint>"
    return histograms.groupBy("node").applyInArrow(find_node_split, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = kernel.ROW_BATCH_SIZE
    return (batch.slice(start, size) for start in range(0, len(batch), size))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
