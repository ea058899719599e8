"""Count k-mers in the raw archive and reconcile the counts with an external tool's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from seqlake.functions.numbers import percent
from seqlake.functions.sequences import extract_sequence
from seqlake.operators import kmers
from seqlake.plans import layout
from seqlake.runtime import checkpoint
from seqlake.sources.delimited import read_kmer_counts
from seqlake.sources.fasta import read_fasta
from seqlake.sources.lake import Lake


def count_landed_kmers(lake: Lake, k: int = kmers.DEFAULT_K) -> DataFrame:
    """Count k-mers in a single pass over all landed files and overwrite the stored counts."""
    raw = read_fasta(lake.spark, lake.folder(layout.FASTA_FILES).path)
    sequences = raw.select(extract_sequence(col("raw_text")).alias("seq"))
    kmer_stats = checkpoint(
        kmers.compute_kmer_statistics(sequences, k, with_records=False)
    )
    counts = kmers.decode_kmers(kmer_stats, k).select(
        "kmer", col("occurrences").alias("n")
    )
    stored_counts = lake.table(layout.KMER_COUNTS.format(k=k)).write(counts)
    total_windows = zeroifnull(F.max("occurrences"))
    summary = kmer_stats.agg(
        zeroifnull(F.max("records")).alias("records"),
        total_windows.alias("windows"),
        count_if(col("code") != kmers.TOTALS_CODE).alias("distinct_kmers"),
        percent(total_windows - F.sum("shuffled_rows"), total_windows, 2).alias(
            "shuffle_saved_pct"
        ),
    )
    lake.write_report("kmer_counts", k=k, **summary.first().asDict())
    return stored_counts


def crosscheck_counts(lake: Lake, counts: DataFrame, reference_path: str) -> DataFrame:
    """Compare ``counts`` with reference counts in TSV format and return the mismatched k-mers.

    In the result, ``left_n`` comes from ``counts`` and ``right_n`` from the reference.
    """
    comparison = checkpoint(
        kmers.compare_counts(counts, read_kmer_counts(lake.spark, reference_path))
    )
    mismatch_count = count_if(~col("agrees"))
    summary = comparison.agg(
        count("left_n").alias("own_keys"),
        zeroifnull(F.sum("left_n")).alias("own_total"),
        count("right_n").alias("other_keys"),
        zeroifnull(F.sum("right_n")).alias("other_total"),
        mismatch_count.alias("differing_keys"),
        when(mismatch_count == 0, "identical").otherwise("different").alias("verdict"),
    )
    lake.write_report("kmer_crosscheck", **summary.first().asDict())
    return comparison.filter(~col("agrees")).drop("agrees")
