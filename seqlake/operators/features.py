"""Sparse k-mer vectors over a vocabulary that is fitted once and can be persisted.

Sequences are vectorized within a single task, with no intermediate string array and no shuffle.
The vocabulary is the only shared state, and its size is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_remove,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    lit,
    size,
    unwrap_udt,
    zeroifnull,
)
from pyspark.sql.types import DataType

from seqlake.kernels import coding
from seqlake.kernels import kmers as kernel
from seqlake.operators.kmers import TOTALS_CODE, DEFAULT_K, compute_kmer_statistics
from seqlake.runtime import create_broadcast_df

MAX_VOCABULARY_SIZE = 262_144
MIN_DOCUMENT_FREQUENCY = 2

WeightFunction = Callable[[pa.Array], tuple[kernel.KmerCounts, np.ndarray]]

_COMPACT_VECTOR_SCHEMA = "gaps binary, norm double"
_VECTOR_BATCH_SIZE = 64


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The k-mers used as features and their IDF weights, ordered by descending occurrences."""

    spark: SparkSession
    k: int
    codes: np.ndarray
    occurrences: np.ndarray
    df: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: DataFrame,
        k: int = DEFAULT_K,
        max_size: int = MAX_VOCABULARY_SIZE,
    ) -> Vocabulary:
        """Fit in one pass, keeping the most frequent k-mers found in at least two sequences."""
        statistics = compute_kmer_statistics(sequences, k).select(
            "code", "occurrences", "records"
        )
        frequent = statistics.filter(col("records") >= MIN_DOCUMENT_FREQUENCY)
        table = (
            frequent.orderBy(desc("occurrences"), "code").limit(max_size + 1).toArrow()
        )
        codes, occurrences, records = (column.to_numpy() for column in table.columns)
        is_kmer = codes != TOTALS_CODE
        num_docs = records[~is_kmer].sum()
        doc_freq = records[is_kmer]
        idf = np.log((num_docs + 1) / (doc_freq + 1))
        return cls(
            sequences.sparkSession,
            k,
            codes[is_kmer],
            occurrences[is_kmer],
            doc_freq,
            idf,
        )

    @classmethod
    def from_frame(cls, frame: DataFrame, k: int) -> Vocabulary:
        """Rebuild a vocabulary from the output of `to_frame`."""
        table = frame.toArrow().sort_by("kmer_index")
        _, codes = kernel.windows(table["kmer"].combine_chunks(), k)
        columns = (table[name].to_numpy() for name in ("occurrences", "df", "idf"))
        return cls(frame.sparkSession, k, codes, *columns)

    def to_frame(self) -> DataFrame:
        columns = {
            "kmer": kernel.words(self.codes, self.k),
            "kmer_index": np.arange(len(self), dtype=np.int32),
            "occurrences": self.occurrences,
            "df": self.df,
            "idf": self.idf,
        }
        return create_broadcast_df(self.spark, pa.table(columns))

    def __len__(self) -> int:
        return len(self.codes)

    def subset(self, indices: np.ndarray) -> Vocabulary:
        """Return a vocabulary of the selected entries, reindexed in the given order."""
        columns = (self.codes, self.occurrences, self.df, self.idf)
        return Vocabulary(self.spark, self.k, *(column[indices] for column in columns))

    def counts(self, seq: Column | str = "seq") -> Column:
        """Return a struct of the sequence's ascending k-mer ``indices`` and their ``counts``."""
        return self._encode(
            seq, _count_vectors, "indices array<int>, counts array<int>"
        )

    def tf_idf(self, seq: Column | str = "seq") -> Column:
        """Return an MLlib TF-IDF vector, L2-normalized unless it is all zeros."""
        return self._encode(seq, _unit_vectors, VectorUDT())

    def compact_tf_idf(self, seq: Column | str = "seq") -> Column:
        """Encode `tf_idf` losslessly for storage: `counts` as bytes, plus the vector's ``norm``.

        Weights are doubles that compress poorly, whereas nearly all counts are 1.
        """
        return self._encode(seq, _compact_vectors, _COMPACT_VECTOR_SCHEMA)

    def expand(self, compact: Column | str) -> Column:
        """Decode this vocabulary's `compact_tf_idf` output into the exact `tf_idf` vector."""
        vocab_broadcast = self._shared

        def expand(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            _, idf = vocab_broadcast.value
            for batch in batches:
                for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                    gaps, norms = batch.slice(start, _VECTOR_BATCH_SIZE).flatten()
                    fields = _scaled_vectors(
                        coding.from_bytes(gaps), idf, norms.to_numpy()
                    )
                    yield pa.record_batch(fields).to_struct_array()

        return arrow_udf(expand, VectorUDT())(compact)

    def unknown_windows(self, seq: Column | str = "seq") -> Column:
        """Count out-of-vocabulary (OOV) k-mers, including repeats."""
        return self._encode(seq, _count_oov_windows, "windows int")["windows"]

    def norm(self, seq: Column | str = "seq") -> Column:
        """Return the L2 norm of the raw TF-IDF vector, which `tf_idf` uses to normalize it."""
        return self._encode(seq, _vector_norms, "norm double")["norm"]

    def indexer(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return an executor-side function giving each window's row and feature (-1 if OOV)."""
        vocab_broadcast, k = self._shared, self.k

        def index_kmers(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            (code_to_index, _), (rows, codes) = vocab_broadcast.value, kernel.windows(
                chunk, k
            )
            return rows, code_to_index.take(codes)

        return index_kmers

    def weigher(self) -> WeightFunction:
        """Return an executor-side function giving a chunk's k-mer counts and `tf_idf` weights."""
        vocab_broadcast, k = self._shared, self.k

        def compute_weights(chunk: pa.Array) -> tuple[kernel.KmerCounts, np.ndarray]:
            code_to_index, idf = vocab_broadcast.value
            matrix, _ = _count_known_kmers(chunk, k, code_to_index)
            return matrix, _tfidf_weights(matrix, idf, _norms(matrix, idf))

        return compute_weights

    def counter(self) -> WeightFunction:
        """Like `weigher`, but the function returns each row's L2 norm instead of the weights."""
        vocab_broadcast, k = self._shared, self.k

        def count_kmers(chunk: pa.Array) -> tuple[kernel.KmerCounts, np.ndarray]:
            code_to_index, idf = vocab_broadcast.value
            matrix, _ = _count_known_kmers(chunk, k, code_to_index)
            return matrix, _norms(matrix, idf)

        return count_kmers

    @cached_property
    def _shared(self) -> Broadcast:
        code_to_index = np.full(kernel.num_possible_kmers(self.k), -1, np.int32)
        code_to_index[self.codes] = np.arange(len(self))
        return self.spark.sparkContext.broadcast((code_to_index, self.idf))

    def _encode(
        self, seq: Column | str, build_fields: Callable, return_type: DataType | str
    ) -> Column:
        vocab_broadcast, k = self._shared, self.k

        # Vectors are far larger than the input sequences, so yield per slice, not per batch.
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            code_to_index, idf = vocab_broadcast.value
            for chunk in (
                chunk for batch in batches for chunk in kernel.iter_slices(batch)
            ):
                matrix, missed_rows = _count_known_kmers(chunk, k, code_to_index)
                fields = build_fields(matrix, idf=idf, missed_rows=missed_rows)
                yield pa.record_batch(fields).to_struct_array()

        return arrow_udf(encode, return_type)(seq)


def weight_summary(features: Column | str = "features") -> list[Column]:
    """Return the ``nonzeros``, ``weight_sum`` and ``weight_max`` of a vector column."""
    weights = unwrap_udt(features)["values"]
    return [
        size(array_remove(weights, 0.0)).alias("nonzeros"),
        aggregate(weights, lit(0.0), lambda total, weight: total + weight).alias(
            "weight_sum"
        ),
        zeroifnull(array_max(weights)).alias("weight_max"),
    ]


def sparsity_profile(vectors: DataFrame, k: int) -> DataFrame:
    """Summarize vector density and size, at 8 bytes per sparse entry or 4 per dense cell."""
    num_dimensions = kernel.num_possible_kmers(k)
    num_entries = size("features.indices")
    total_entries = zeroifnull(F.sum(num_entries))
    return vectors.agg(
        lit(k).alias("k"),
        count("*").alias("vectors"),
        F.min(num_entries).alias("min_entries"),
        F.max(num_entries).alias("max_entries"),
        avg(num_entries).alias("mean_entries"),
        total_entries.alias("total_entries"),
        (100 * avg(num_entries) / num_dimensions).alias("density_pct"),
        (8 * total_entries).alias("sparse_bytes"),
        (4 * num_dimensions * count("*")).alias("dense_bytes"),
    )


def _count_known_kmers(
    chunk: pa.Array, k: int, code_to_index: np.ndarray
) -> tuple[kernel.KmerCounts, np.ndarray]:
    """Return in-vocabulary k-mer counts and the row index of each out-of-vocabulary window."""
    rows, codes = kernel.windows(chunk, k)
    indices = code_to_index.take(codes)
    is_known = indices >= 0
    return (
        kernel.count_entries(len(chunk), rows[is_known], indices[is_known]),
        rows[~is_known],
    )


def _count_vectors(matrix: kernel.KmerCounts, **_: np.ndarray) -> dict:
    offsets = matrix.offsets()
    return {
        "indices": pa.ListArray.from_arrays(offsets, matrix.columns),
        "counts": pa.ListArray.from_arrays(offsets, matrix.counts.astype(np.int32)),
    }


def _count_oov_windows(
    matrix: kernel.KmerCounts, missed_rows: np.ndarray, **_: np.ndarray
) -> dict:
    return {
        "windows": np.bincount(missed_rows, minlength=matrix.height).astype(np.int32)
    }


def _vector_norms(matrix: kernel.KmerCounts, idf: np.ndarray, **_: np.ndarray) -> dict:
    return {"norm": _norms(matrix, idf)}


def _norms(matrix: kernel.KmerCounts, idf: np.ndarray) -> np.ndarray:
    weights = matrix.counts * idf.take(matrix.columns)
    return np.sqrt(np.bincount(matrix.rows, weights * weights, matrix.height))


def _tfidf_weights(
    matrix: kernel.KmerCounts, idf: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    divisors = np.repeat(np.where(norms > 0, norms, 1), np.diff(matrix.offsets()))
    return matrix.counts * idf.take(matrix.columns) / divisors


def _compact_vectors(
    matrix: kernel.KmerCounts, idf: np.ndarray, **_: np.ndarray
) -> dict:
    return {"gaps": coding.to_bytes(matrix), "norm": _norms(matrix, idf)}


def _unit_vectors(matrix: kernel.KmerCounts, idf: np.ndarray, **_: np.ndarray) -> dict:
    return _scaled_vectors(matrix, idf, _norms(matrix, idf))


def _scaled_vectors(
    matrix: kernel.KmerCounts, idf: np.ndarray, norms: np.ndarray
) -> dict:
    offsets = matrix.offsets()
    return {
        "type": np.zeros(matrix.height, np.int8),
        "size": np.full(matrix.height, len(idf), np.int32),
        "indices": pa.ListArray.from_arrays(offsets, matrix.columns),
        "values": pa.ListArray.from_arrays(offsets, _tfidf_weights(matrix, idf, norms)),
    }
