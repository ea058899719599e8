"""Counting k-mers: the overlapping windows of ``seq`` that contain only A, C, G and T.

Exploding to one row per window would grow the data more than a thousandfold. Each task instead
pre-aggregates into a table of the 4^k possible k-mers, and only those tables are shuffled. Shuffle
size depends on the number of tasks, not on the number of bases, and no k-mer can become a hot key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    col,
    count,
    greatest,
    length,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from seqlake.functions.labels import segment_or_unknown
from seqlake.kernels import kmers as kernel

DEFAULT_K = 8
COMPARISON_K_VALUES = (4, 6, 8, 10)

TOTALS_CODE = -1


def compute_kmer_statistics(
    sequences: DataFrame, k: int, with_records: bool = True
) -> DataFrame:
    """Count ``occurrences`` and containing ``records`` per k-mer ``code``. Supports streaming.

    An extra row, keyed by `TOTALS_CODE`, holds the total window and record counts. Per-k-mer
    record counts require a sort and are left at 0 if ``with_records`` is false. ``shuffled_rows``
    is the number of partial counts that were merged.
    """
    num_kmers = kernel.num_possible_kmers(k)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, record_counts = np.zeros((2, num_kmers + 1), np.int64)
        for chunk in (
            chunk for batch in batches for chunk in kernel.iter_slices(batch["seq"])
        ):
            row_indices, codes = kernel.windows(chunk, k)
            np.add.at(occurrences, codes, 1)
            if with_records:
                np.add.at(
                    record_counts,
                    kernel.count_entries(len(chunk), row_indices, codes).columns,
                    1,
                )
            occurrences[TOTALS_CODE] += len(codes)
            record_counts[TOTALS_CODE] += len(chunk)
        codes = np.append(np.arange(num_kmers), TOTALS_CODE).astype(np.int32)
        counts = pa.record_batch(
            {"code": codes, "occurrences": occurrences, "records": record_counts}
        )
        yield counts.filter(occurrences + record_counts > 0)

    schema = "code int, occurrences bigint, records bigint"
    partial_counts = sequences.select("seq").mapInArrow(count_partition, schema)
    return partial_counts.groupBy("code").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("records").alias("records"),
        count("*").alias("shuffled_rows"),
    )


def decode_kmers(statistics: DataFrame, k: int) -> DataFrame:
    """Decode each `compute_kmer_statistics` code to its ``kmer`` string and drop the totals row."""

    def decode(codes: pa.Array) -> pa.Array:
        return kernel.words(codes.to_numpy(), k)

    kmer = arrow_udf(decode, "string")("code").alias("kmer")
    return statistics.filter(col("code") != TOTALS_CODE).select(
        kmer, "occurrences", "records"
    )


def kmer_counts(sequences: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each observed ``kmer`` with its occurrence count ``n``."""
    counts = decode_kmers(compute_kmer_statistics(sequences, k, with_records=False), k)
    return counts.select("kmer", col("occurrences").alias("n"))


def compare_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join two `kmer_counts` tables, adding ``difference`` and an ``agrees`` flag."""
    joined = left.withColumnRenamed("n", "left_n").join(
        right.withColumnRenamed("n", "right_n"), "kmer", "full"
    )
    return joined.withColumns(
        {
            "difference": zeroifnull("left_n") - zeroifnull("right_n"),
            "agrees": col("left_n").eqNullSafe(col("right_n")),
        }
    )


def summarize_windows(
    sequences: DataFrame, k: int = DEFAULT_K, preview_size: int = 5
) -> DataFrame:
    """Summarize each accession: kept and dropped windows; distinct, first and top k-mers."""
    num_kmers = kernel.num_possible_kmers(k)

    def summarize_chunk(chunk: pa.Array) -> pa.Array:
        row_indices, codes = kernel.windows(chunk, k)
        counts = kernel.count_entries(len(chunk), row_indices, codes)
        row_offsets = np.searchsorted(
            row_indices, np.arange(len(chunk) + 1, dtype=row_indices.dtype)
        )
        valid_counts = np.diff(row_offsets)
        preview_indices = (row_offsets[:-1, None] + np.arange(preview_size))[
            np.arange(preview_size) < valid_counts[:, None]
        ]
        preview_offsets = np.append(0, np.minimum(valid_counts, preview_size).cumsum())
        packed_top = np.zeros(len(chunk), np.int64)
        np.maximum.at(
            packed_top,
            counts.rows,
            counts.counts * num_kmers + (num_kmers - 1 - counts.columns),
        )
        columns = {
            "kept": valid_counts.astype(np.int32),
            "distinct_kmers": np.diff(counts.offsets()).astype(np.int32),
            "first_kmers": pa.ListArray.from_arrays(
                preview_offsets, kernel.words(codes[preview_indices], k)
            ),
            "top_kmer": kernel.words(num_kmers - 1 - packed_top % num_kmers, k),
            "top_count": (packed_top // num_kmers).astype(np.int32),
        }
        return pa.record_batch(columns).to_struct_array()

    def summarize_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [summarize_chunk(chunk) for chunk in kernel.iter_slices(batch)]
        )

    schema = """
        kept int, distinct_kmers int, first_kmers array<string>, top_kmer string, top_count int
    """
    valid_count = col("report.kept")
    return sequences.withColumn(
        "report", arrow_udf(summarize_batch, schema)("seq")
    ).select(
        "accession",
        valid_count,
        (greatest(length("seq") - k + 1, lit(0)) - valid_count).alias("dropped"),
        "report.distinct_kmers",
        "report.first_kmers",
        when(valid_count > 0, col("report.top_kmer")).alias("top_kmer"),
        "report.top_count",
    )


def distinct_kmers(
    sequences: DataFrame, widths: Sequence[int] = COMPARISON_K_VALUES
) -> DataFrame:
    """Count ``windows`` and ``distinct_kmers`` per ``k`` and ``segment`` in a single scan.

    Each task records its k-mers in a bitmap of 4^k bits, and the bitmaps are merged. This costs
    about as much as a cardinality sketch but is exact.
    """
    words_per_bitmap = {k: -(-kernel.num_possible_kmers(k) // 64) for k in widths}

    def build_partition_bitmaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmaps = defaultdict(
            lambda: {k: np.zeros(64 * words_per_bitmap[k], bool) for k in widths}
        )
        window_counts = defaultdict(int)
        for batch in batches:
            segments = batch["segment"].to_numpy()
            for segment in np.unique(segments):
                for chunk in kernel.iter_slices(
                    batch["seq"].filter(segments == segment)
                ):
                    for k, bitmap in bitmaps[segment].items():
                        _, codes = kernel.windows(chunk, k)
                        bitmap[codes] = True
                        window_counts[segment, k] += len(codes)
        for (segment, k), num_windows in window_counts.items():
            packed_bits = np.packbits(bitmaps[segment][k]).view(np.int64)
            row = {
                "k": np.int32(k),
                "segment": segment,
                "windows": num_windows,
                "bitmap": packed_bits,
            }
            yield pa.RecordBatch.from_pylist([row])

    partial_bitmaps = sequences.select(
        segment_or_unknown().alias("segment"), "seq"
    ).mapInArrow(
        build_partition_bitmaps,
        "k int, segment int, windows bigint, bitmap array<bigint>",
    )
    merged_bitmaps = (
        partial_bitmaps.select(
            "k", "segment", "windows", posexplode("bitmap").alias("word", "bits")
        )
        .groupBy("k", "segment", "word")
        .agg(F.sum("windows").alias("windows"), bit_or("bits").alias("bits"))
    )
    return merged_bitmaps.groupBy("k", "segment").agg(
        F.max("windows").alias("windows"),
        F.sum(bit_count("bits")).alias("distinct_kmers"),
    )
