"""Multinomial logistic regression over the wide, sparse TF-IDF vectors of sequences.

MLlib caches 12 bytes per vector entry and visits each entry twice per class and iteration. Here
Spark sorts similar sequences together and stages their counts as bundles, at under a byte per
entry. Each iteration scans the bundles once to sum per-task gradients, and executors cache nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from seqlake.kernels import bundles, descent, jaccard, kmers
from seqlake.operators.features import Vocabulary
from seqlake.runtime import create_broadcast_df, stage

REG_PARAM = 0.01

# Each task returns a full gradient, so it needs this many windows per feature to justify the cost.
_TASK_WINDOWS_PER_FEATURE = 64
_BLOCKS_PER_BATCH = 8
_MAX_COLLECTED_BYTES = 128 << 20
_PART_VALUES = 1 << 16

_BLOCK_TYPES = {
    "labels": np.uint8,
    "scales": np.float64,
    "features": np.int32,
    "sizes": np.int32,
    "holders": np.int64,
}
# Blocks are unique, so dictionary encoding does not help. Small row groups bound reader memory.
_BLOCK_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "64",
}


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Per-class ``intercepts`` and ``coefficients``, on the unstandardized feature scale."""

    vocabulary: Vocabulary
    coefficients: np.ndarray
    intercepts: np.ndarray
    losses: list[float] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        vocabulary: Vocabulary,
        class_sizes: list[int],
        max_iterations: int,
    ) -> LinearModel:
        """Fit a model that predicts the class index ``label`` from ``seq``.

        ``segment`` is only used to sort the rows. The loss is the mean cross-entropy plus an L2
        penalty on the standardized coefficients, weighted by `REG_PARAM`.
        """
        num_rows = sum(class_sizes)
        num_classes = len(class_sizes)
        num_full_tasks = int(vocabulary.occurrences.sum()) // (
            _TASK_WINDOWS_PER_FEATURE * len(vocabulary)
        )
        num_tasks = min(
            1 + num_full_tasks, rows.sparkSession.sparkContext.defaultParallelism
        )
        blocks = stage(_blocks(rows, vocabulary, num_tasks), _BLOCK_WRITE_OPTIONS)
        means, inv_stds = _compute_scaling_stats(
            blocks, vocabulary.idf, num_rows, num_tasks
        )

        def unstandardize(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            coefficients = params[num_classes:].reshape(num_classes, -1) * inv_stds
            return coefficients, params[:num_classes] - coefficients @ means

        def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            tf_coefficients, intercepts = unstandardize(params)
            tf_coefficients *= vocabulary.idf
            loss_and_gradient = (
                _compute_loss_and_gradient(
                    blocks, tf_coefficients, intercepts, num_tasks
                )
                / num_rows
            )
            loss = loss_and_gradient[0]
            gradient = loss_and_gradient[1:]
            weights = params[num_classes:]
            coefficient_gradient = gradient[num_classes:].reshape(num_classes, -1)
            coefficient_gradient *= vocabulary.idf * inv_stds
            coefficient_gradient -= np.outer(gradient[:num_classes], means * inv_stds)
            gradient[num_classes:] += REG_PARAM * weights
            return float(loss + REG_PARAM / 2 * (weights @ weights)), gradient

        log_priors = np.log1p(class_sizes)
        initial_params = np.append(
            log_priors - log_priors.mean(), np.zeros(num_classes * len(vocabulary))
        )
        params, losses = descent.minimize(
            evaluate_objective, initial_params, max_iterations
        )
        return cls(vocabulary, *unstandardize(params), losses)

    @classmethod
    def load(cls, path: str, vocabulary: Vocabulary) -> LinearModel:
        table = vocabulary.spark.read.parquet(path).toArrow().sort_by("label")
        coefficients = table["coefficients"].combine_chunks().flatten().to_numpy()
        return cls(
            vocabulary,
            coefficients.reshape(len(table), -1),
            table["intercept"].to_numpy(),
        )

    def save(self, path: str) -> None:
        columns = {
            "label": np.arange(len(self.intercepts)),
            "intercept": self.intercepts,
            "coefficients": list(self.coefficients),
        }
        create_broadcast_df(self.vocabulary.spark, pa.table(columns)).write.parquet(
            path
        )

    def probabilities(self, seq: Column | str = "seq") -> Column:
        """Return the softmax class probabilities. Each row is scored independently of its batch."""
        broadcast_params = self._shared
        compute_tfidf = self.vocabulary.weigher()

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coefficients_by_feature, intercepts = broadcast_params.value
            for chunk in (
                chunk for batch in batches for chunk in kmers.iter_slices(batch)
            ):
                matrix, tfidf = compute_tfidf(chunk)
                margins = (
                    tfidf[start:end]
                    @ coefficients_by_feature.take(matrix.columns[start:end], axis=0)
                    for start, end in pairwise(matrix.offsets())
                )
                yield pa.array(
                    [
                        np.exp(_log_softmax(row_margins + intercepts))
                        for row_margins in margins
                    ]
                )

        return arrow_udf(score, "array<double>")(seq)

    @cached_property
    def _shared(self) -> Broadcast:
        coefficients_by_feature = np.ascontiguousarray(self.coefficients.T)
        return self.vocabulary.spark.sparkContext.broadcast(
            (coefficients_by_feature, self.intercepts)
        )


def _compute_scaling_stats(
    blocks: DataFrame, idf: np.ndarray, num_rows: int, num_tasks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and inverse sample standard deviation (0 for zero variance)."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch], totals: np.ndarray
    ) -> None:
        for _, scales, stacked_blocks in _iter_block_batches(batches):
            for power, total in enumerate(totals.reshape(2, 1, -1), 1):
                stacked_blocks.add_to(total, scales[None] ** power, power)

    sums, sum_squares = _sum_partition_arrays(
        blocks, accumulate_moments, 2 * len(idf), num_tasks
    ).reshape(2, -1) * [idf, idf * idf]
    variances = np.maximum(sum_squares - sums * sums / num_rows, 0) / (num_rows - 1)
    return sums / num_rows, _safe_reciprocal(np.sqrt(variances))


def _blocks(rows: DataFrame, vocabulary: Vocabulary, num_tasks: int) -> DataFrame:
    """Return one row per `bundles.Block`, with its ``labels`` and L2 normalization ``scales``."""
    count_kmers = vocabulary.counter()

    def add_similarity_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in kmers.iter_slices(batch["seq"]):
                band_keys = jaccard.compute_band_keys(
                    chunk, kmers.MAX_WIDTH, 1, 2
                ).astype(np.uint16)
                similarity_keys = pa.array(
                    [row_keys.tobytes() for row_keys in band_keys], pa.binary()
                )
                metadata = batch[: len(chunk)].drop_columns("seq")
                batch = batch[len(chunk) :]
                yield metadata.append_column("kin", similarity_keys).append_column(
                    "seq", kmers.pack(chunk)
                )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), bundles.BLOCK_ROWS):
                chunk = batch.slice(start, bundles.BLOCK_ROWS)
                matrix, norms = count_kmers(kmers.unpack(chunk["seq"]))
                fields = (
                    chunk["label"].to_numpy(),
                    _safe_reciprocal(norms),
                    *bundles.bundle(matrix),
                )
                typed_arrays = map(np.asarray, fields, _BLOCK_TYPES.values())
                yield pa.record_batch(
                    [[array.tobytes()] for array in typed_arrays], list(_BLOCK_TYPES)
                )

    input_rows = rows.select(
        col("segment").cast("int"), col("label").cast("int"), "seq"
    )
    # Stage the rows because range partitioning reads its input twice.
    keyed_rows = stage(
        input_rows.mapInArrow(
            add_similarity_keys, "segment int, label int, kin binary, seq string"
        )
    )
    sort_cols = "segment", "kin", "seq"
    sorted_rows = keyed_rows.repartitionByRange(
        num_tasks, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return sorted_rows.mapInArrow(
        encode_blocks, ", ".join(f"{name} binary" for name in _BLOCK_TYPES)
    )


def _compute_loss_and_gradient(
    blocks: DataFrame,
    tf_coefficients: np.ndarray,
    intercepts: np.ndarray,
    num_tasks: int,
) -> np.ndarray:
    """Return the loss summed over all rows, followed by its intercept and coefficient gradients."""
    broadcast_params = blocks.sparkSession.sparkContext.broadcast(
        (tf_coefficients, intercepts)
    )

    def accumulate_loss_and_gradient(
        batches: Iterator[pa.RecordBatch], totals: np.ndarray
    ) -> None:
        coefficients, biases = broadcast_params.value
        loss, intercept_gradient, coefficient_gradient = np.split(
            totals, [1, 1 + len(biases)]
        )
        for labels, scales, stacked_blocks in _iter_block_batches(batches):
            log_probs = _log_softmax(
                stacked_blocks.times(coefficients) * scales + biases[:, None]
            )
            residuals = np.exp(log_probs)
            label_indices = (labels, np.arange(len(labels)))
            residuals[label_indices] -= 1
            loss -= log_probs[label_indices].sum()
            intercept_gradient += residuals.sum(axis=1)
            stacked_blocks.add_to(
                coefficient_gradient.reshape(coefficients.shape), residuals * scales
            )

    try:
        return _sum_partition_arrays(
            blocks,
            accumulate_loss_and_gradient,
            1 + intercepts.size + tf_coefficients.size,
            num_tasks,
        )
    finally:
        broadcast_params.destroy()


def _iter_block_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, bundles.StackedBlocks]]:
    """Deserialize `_blocks` output in small batches, yielding labels, scales and counts."""
    serialized_blocks = (row for batch in batches for row in zip(*batch.columns))
    for block_batch in batched(serialized_blocks, _BLOCKS_PER_BATCH):
        labels, scales, *fields = (
            [np.frombuffer(value.as_py(), dtype) for value in column]
            for column, dtype in zip(zip(*block_batch), _BLOCK_TYPES.values())
        )
        stacked_blocks = bundles.StackedBlocks(
            list(map(bundles.Block, *fields)), list(map(len, labels))
        )
        yield np.concatenate(labels), np.concatenate(scales), stacked_blocks


def _sum_partition_arrays(
    rows: DataFrame, accumulate: Callable, size: int, num_tasks: int
) -> np.ndarray:
    """Sum the per-partition arrays that ``accumulate`` builds in place from ``size`` zeros.

    If the arrays are too large to collect, they are first summed chunk by chunk on the executors.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulate(batches, sums := np.zeros(size))
        for start in range(0, size, _PART_VALUES):
            chunk = sums[start : start + _PART_VALUES]
            yield pa.record_batch({"start": [start], "sums": [chunk.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = 0.0
        for batch in batches:
            sums += sum(np.frombuffer(chunk.as_py()) for chunk in batch["sums"])
        yield pa.record_batch({"start": batch["start"][:1], "sums": [sums.tobytes()]})

    partial_sums = rows.coalesce(num_tasks).mapInArrow(
        aggregate_partition, "start bigint, sums binary"
    )
    if num_tasks > 1 and 8 * size * num_tasks > _MAX_COLLECTED_BYTES:
        partial_sums = (
            partial_sums.repartition(num_tasks, "start")
            .groupBy("start")
            .applyInArrow(merge_partial_sums, partial_sums.schema)
        )
    totals = np.zeros(size)
    collected = partial_sums.toArrow()
    for start, chunk in zip(collected["start"].to_pylist(), collected["sums"]):
        totals[start : start + _PART_VALUES] += np.frombuffer(chunk.as_buffer())
    return totals


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros(len(values)), where=values > 0)
