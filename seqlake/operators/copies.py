"""Exact sequence deduplication.

Expensive work runs on one representative, while every duplicate still counts as an observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from seqlake.functions.sequences import sequence_hash
from seqlake.operators.skew import with_group_aggregates
from seqlake.operators.transport import compress_sequences, decompress_sequences
from seqlake.runtime import stage


def with_sequence_hash(sequences: DataFrame) -> DataFrame:
    """Add ``seq_hash`` unless the column already exists."""
    if "seq_hash" in sequences.columns:
        return sequences
    return sequences.withColumn("seq_hash", sequence_hash(col("seq")))


def compute_duplicate_stats(sequences: DataFrame) -> DataFrame:
    """Return each accession's ``seq_hash``, with that hash's ``copies`` and smallest accession.

    Each sequence is hashed once, and only accessions and hashes are shuffled, never sequence data.
    """
    keys = with_sequence_hash(sequences).select("accession", "seq_hash")
    keys = keys if "seq_hash" in sequences.columns else stage(keys)
    stats = with_group_aggregates(
        keys,
        "seq_hash",
        ["accession"],
        copies=count("*"),
        representative=F.min("accession"),
    )
    return stats.withColumn(
        "is_representative", col("accession") == col("representative")
    )


def with_duplicate_stats(sequences: DataFrame) -> DataFrame:
    """Add ``seq_hash``, ``copies`` and ``is_representative``, matching the stored table schema."""
    stats = compute_duplicate_stats(sequences).drop("representative")
    return sequences.drop("seq_hash").join(stats.hint("shuffle_hash"), "accession")


def representatives(sequences: DataFrame, *columns: str) -> DataFrame:
    """Return the smallest accession per distinct sequence, with duplicate stats and ``columns``.

    The result is cheap to read repeatedly. A table that already stores the stats is only filtered.
    Otherwise sequences are compressed, duplicates are combined map-side, and the result is staged.
    """
    row_columns = ["accession", *columns]
    stat_columns = ["seq_hash", "copies", "is_representative"]
    if "is_representative" in sequences.columns:
        return sequences.filter("is_representative").select(*row_columns, *stat_columns)
    hashed = with_sequence_hash(sequences).select(*row_columns, "seq_hash")
    groups = compress_sequences(hashed).groupBy("seq_hash")
    first_rows = groups.agg(
        F.min(struct(*row_columns)).alias("row"), count("*").alias("copies")
    )
    deduplicated = first_rows.withColumn("is_representative", lit(True)).select(
        "row.*", *stat_columns
    )
    return stage(decompress_sequences(deduplicated))


def get_labelled_representatives(sequences: DataFrame, *columns: str) -> DataFrame:
    """Return ``accession``, ``segment`` and ``columns`` for representatives that have a segment."""
    deduplicated = representatives(sequences, "segment", *columns)
    return deduplicated.filter(col("segment").isNotNull()).select(
        "accession", "segment", *columns
    )


def find_label_problems(sequences: DataFrame) -> DataFrame:
    """Find labels that deduplication would lose, per duplicate group and label ``kind``.

    The ``problem`` is ``conflict`` if the duplicates have different labels, and ``hidden`` if they
    agree on a label that is null on the representative.
    """
    labels = {kind: col(kind).cast("string") for kind in ("segment", "subtype")}
    hashed = with_sequence_hash(sequences).withColumns(labels)
    unpivoted = hashed.unpivot(["accession", "seq_hash"], list(labels), "kind", "label")
    label_counts = unpivoted.groupBy("seq_hash", "kind", "label").agg(
        count("*").alias("rows"), F.min("accession").alias("first")
    )
    n_labelled = when(col("label").isNotNull(), col("rows"))
    groups = label_counts.groupBy("seq_hash", "kind").agg(
        F.min("first").alias("representative"),
        F.sum("rows").alias("copies"),
        F.sum(n_labelled).alias("labelled"),
        sort_array(collect_list("label")).alias("labels"),
        min_by("label", "first").alias("representative_label"),
        min_by("label", struct(-zeroifnull(n_labelled), "label")).alias(
            "majority_label"
        ),
        F.max(n_labelled).alias("majority_count"),
    )
    is_hidden = (size("labels") == 1) & col("representative_label").isNull()
    problem = (
        when(size("labels") > 1, "conflict").when(is_hidden, "hidden").alias("problem")
    )
    detail_columns = groups.drop("seq_hash", "kind", "representative").columns
    return groups.select("representative", "kind", problem, *detail_columns).dropna(
        subset="problem"
    )
