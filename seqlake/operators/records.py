"""Parse raw FASTA text and metadata rows into records with an accession, sequence and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, substr

from seqlake.functions import labels, sequences
from seqlake.functions.numbers import percent
from seqlake.functions.text import with_columns_evaluated_once, empty_to_null, trim
from seqlake.operators.skew import max_struct, salted_join
from seqlake.schemas import METADATA_FIELDS

# Records of at most this many characters are treated as fragments of a corrupt download.
FRAGMENT_LENGTH = 20


def parse_headers(raw: DataFrame) -> DataFrame:
    """Add ``header``, ``accver``, ``accession`` and a ``readable`` flag to each record."""
    text = col("raw_text")
    header = sequences.extract_header(text)
    with_header = with_columns_evaluated_once(
        raw, header=header, accver=sequences.extract_versioned_accession(header)
    )
    accession = sequences.strip_accession_version(col("accver"))
    is_fragment = (F.length("header") <= FRAGMENT_LENGTH) & (
        F.length(trim(substr(text, lit(2)))) <= FRAGMENT_LENGTH
    )
    is_readable = accession.isNotNull() & ~is_fragment
    return with_header.withColumns({"accession": accession, "readable": is_readable})


def parse_records(raw: DataFrame) -> DataFrame:
    """Apply `parse_headers` and replace ``raw_text`` with the sequence and its metrics."""
    seq = sequences.extract_sequence(col("raw_text"))
    parsed = with_columns_evaluated_once(parse_headers(raw), seq=seq).drop("raw_text")
    length = F.length("seq")
    ambiguous_count = sequences.ambiguous_count(col("seq"))
    with_counts = with_columns_evaluated_once(
        parsed, seq_length=length, acgt_count=length - ambiguous_count
    )
    non_acgt_count = col("seq_length") - col("acgt_count")
    return with_counts.withColumns(
        {
            "ambiguous_pct": percent(non_acgt_count, greatest("seq_length", lit(1)), 3),
            "gc_pct": sequences.gc_percent(col("seq")),
        }
    )


def get_valid_records(raw: DataFrame) -> DataFrame:
    """Return the parsed records that have an accession and are not fragments."""
    return parse_records(raw).filter("readable").drop("readable")


def normalize_metadata(raw_metadata: DataFrame) -> DataFrame:
    """Key metadata by ``accession``, dropping rows without one and converting empty fields to null."""
    fields = (empty_to_null(name).alias(name) for name in METADATA_FIELDS)
    accession = sequences.strip_accession_version(col("accver_s")).alias("accession")
    normalized = raw_metadata.select(
        accession, *fields, lit(1).cast("bigint").alias("rows_seen")
    )
    return normalized.filter(col("accession").isNotNull())


def fullest_metadata(normalized: DataFrame) -> DataFrame:
    """Keep one row per accession, preferring the longest subtype, then the longest segment.

    Remaining ties go to the greatest field values, so results can be merged with new
    `normalize_metadata` output in any order.
    """
    lengths = [F.length("serotype_s"), F.length("segment_s")]
    deduplicated = normalized.groupBy("accession").agg(
        max_struct(*lengths, *METADATA_FIELDS).alias("best"),
        F.sum("rows_seen").alias("rows_seen"),
    )
    return deduplicated.select(
        "accession", *(f"best.{name}" for name in METADATA_FIELDS), "rows_seen"
    )


def deduplicate_metadata(raw_metadata: DataFrame) -> DataFrame:
    """Normalize raw metadata and keep the most complete row for each accession."""
    return fullest_metadata(normalize_metadata(raw_metadata)).drop("rows_seen")


def with_date_and_country(metadata: DataFrame) -> DataFrame:
    """Add collection year, release year, date precision and country, parsed from free text."""
    return metadata.withColumns(
        {
            "collection_year": labels.extract_year(col("collectiondate_s")),
            "date_precision": labels.date_precision(col("collectiondate_s")),
            "release_year": labels.extract_year(col("createdate_dt")),
            "country": labels.extract_country(col("countryfull_s")),
        }
    )


def with_labels(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join `deduplicate_metadata` output and resolve segment and subtype, recording their sources.

    Neither source is complete: old metadata rarely has the segment, and headers name it in
    several ways or not at all. Each label comes from the highest-priority source that provides it.
    Raw records can repeat an accession any number of times, so their join is salted by ``record_id``.
    """
    header = col("header")
    if "record_id" in records.columns:
        enriched = salted_join(records, metadata, ["accession"], ["record_id"], "left")
    else:
        enriched = records.join(metadata, "accession", "left")
    with_segment = labels.coalesce_with_source(
        enriched,
        "segment",
        "int",
        metadata=labels.segment_from_field(col("segment_s")),
        header_segment=labels.segment_from_phrase(header),
        header_gene=labels.segment_from_genes(header),
    )
    return labels.coalesce_with_source(
        with_segment,
        "subtype",
        "string",
        metadata=labels.extract_subtype(col("serotype_s")),
        header=labels.extract_subtype(header),
    )


def compute_yearly_label_recovery(labelled: DataFrame) -> DataFrame:
    """Compute the percentage of records labelled by metadata and by any source, per release year."""
    record_count = count("*")
    percentages = (
        percent(count_if(condition), record_count, 1).alias(f"{label}_{name}_pct")
        for label in ("segment", "subtype")
        for name, condition in (
            ("metadata", col(f"{label}_source") == "metadata"),
            ("resolved", col(label).isNotNull()),
        )
    )
    by_year = with_date_and_country(labelled).groupBy("release_year")
    return by_year.agg(record_count.alias("records"), *percentages)


def label_sources(labelled: DataFrame) -> DataFrame:
    """Count records by label source, separately for segment and subtype."""
    sources = labelled.select(
        col("segment_source").alias("segment"), col("subtype_source").alias("subtype")
    ).unpivot([], None, "kind", "source")
    counts = sources.groupBy("kind", "source").agg(count("*").alias("records"))
    total = F.sum("records").over(Window.partitionBy("kind"))
    return counts.withColumn("pct", percent(col("records"), total, 2))
